"""Daily traffic of each site: unusual days, forecasts, and sections of its urls."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from searchlake.functions.clock import date_literal
from searchlake.functions.ranking import KEYS
from searchlake.operators.performance import latest_loads
from searchlake.sources.workspace import stored

METRICS = ("clicks", "impressions", "rows")
FORECAST_WEEKS = (1, 2, 4, 8)


def _sum(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)


def daily_traffic(facts: DataFrame) -> DataFrame:
    """Clicks, impressions and rows of each site and date, repeated loads left out."""
    return (latest_loads(facts).where("data_date IS NOT NULL")
            .groupBy(*KEYS).agg(_sum("clicks"), _sum("impressions"), F.count("*").alias("rows")))


def median(values: Column) -> Column:
    """The median of an array, the mean of the middle two if their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def traffic_alerts(facts: DataFrame, history: int = 28, factor: float = 3) -> DataFrame:
    """Dates on which a metric lies further from its usual value than ``factor`` times its
    spread. Usual is the median over the site's latest ``history`` earlier dates that have
    rows, the spread the median distance from it; dates with a shorter history give no
    alert, so newer dates never change older alerts."""
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS]))
    before = Window.partitionBy("site_id", "metric").orderBy("data_date").rowsBetween(-history, -1)
    days = (daily_traffic(facts).select(*KEYS, values.alias("v")).select(*KEYS, "v.*")
            .withColumn("past", F.collect_list("value").over(before)).where(F.size("past") == history)
            .withColumn("usual", median(F.col("past")))
            .withColumn("spread", median(F.transform("past", lambda v: F.abs(v - F.col("usual"))))))
    return (days.where(F.abs(F.col("value") - F.col("usual")) > factor * F.col("spread"))
            .select(*KEYS, "metric", "value", "usual", "spread",
                    F.when(F.col("value") > F.col("usual"), "up").otherwise("down").alias("direction")))


def _same_weekday_mean(days: DataFrame, last_day: dt.date, ahead: int) -> DataFrame:
    """For each site and each of the ``ahead`` dates after ``last_day``: the mean clicks of
    its weekday over the last ``weeks`` weeks, for every choice of ``FORECAST_WEEKS``.
    Dates without rows count as 0; weeks before a site's first row don't count."""
    last = date_literal(last_day)
    past = days.where(F.col("data_date") <= last).withColumn("age", F.date_diff(last, F.col("data_date")))
    sites = past.groupBy("site_id").agg(F.max("age").alias("oldest"))
    by_weekday = past.groupBy("site_id", (F.col("age") % 7).alias("place")).agg(
        *[F.sum(F.when(F.col("age") < 7 * w, F.col("clicks"))).alias(f"clicks_{w}") for w in FORECAST_WEEKS])
    weeks = F.floor((F.col("oldest") - F.col("place")) / 7) + 1  # of this weekday since the first row
    mean = [F.struct(F.lit(w).alias("weeks"),
                     (F.coalesce(F.col(f"clicks_{w}"), F.lit(0)) / F.greatest(F.lit(1), F.least(F.lit(w), weeks))).alias("forecast"))
            for w in FORECAST_WEEKS]
    return (sites.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(ahead))))
            .withColumn("place", F.pmod(-F.col("ahead"), F.lit(7))).join(by_weekday, ["site_id", "place"], "left")
            .select("site_id", F.date_add(last, F.col("ahead")).alias("data_date"), F.inline(F.array(*mean))))


def click_forecast(facts: DataFrame, last_day: dt.date, days: int = 28) -> DataFrame:
    """Each site's expected clicks on the ``days`` dates after ``last_day``, learned from
    the dates up to it, beside the clicks it really had (null after the newest date).

    A forecast is the mean of the same weekday over some weeks. How many is tried out for
    each site on the ``days`` dates up to ``last_day``, forecast from those before."""
    daily = stored(daily_traffic(facts).select(*KEYS, "clicks"), "daily-clicks")  # read five times
    newest = daily.agg(F.max("data_date")).scalar()
    tried = _same_weekday_mean(daily, last_day - dt.timedelta(days), days)
    error = F.sum(F.abs(F.col("forecast") - F.coalesce("clicks", F.lit(0))))
    best = (tried.join(daily, KEYS, "left").groupBy("site_id", "weeks").agg(error.alias("error"))
            .groupBy("site_id").agg(F.min(F.struct("error", "weeks"))["weeks"].alias("best")))
    return (_same_weekday_mean(daily, last_day, days).join(best, "site_id", "left")
            .where(F.col("weeks") == F.coalesce("best", F.lit(FORECAST_WEEKS[0])))
            .join(daily, KEYS, "left")
            .select(*KEYS, "forecast", F.when(F.col("data_date") <= newest, F.coalesce("clicks", F.lit(0))).alias("clicks")))


def url_sections(url: Column) -> Column:
    """All beginnings of a url that end with a ``/`` after its first ``://``, shortest
    first; the url with a ``/`` added if there is none."""
    head = F.locate("://", url) + 2
    parts = F.split(F.substr(url, head + 1), "/")
    whole = F.greatest(F.size(parts) - 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), whole),
                       lambda n: F.concat(F.substr(url, F.lit(1), head), F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/")))


def url_section_report(facts: DataFrame) -> DataFrame:
    """Search performance by month of every section of a site, from its host down to the
    last folder (``depth`` 0, 1, ...). Repeated loads, dateless rows and urls without
    ``://`` are left out. Rows of one url and query are added up before they are dealt to
    the sections, so the report grows with different pairs, not with stored rows."""
    sums = ("clicks", "impressions", "positions", "placed")
    month, section = ["site_id", "month"], ["site_id", "month", "section", "depth"]
    sections = F.posexplode(url_sections(F.col("url"))).alias("depth", "section")
    pairs = stored(latest_loads(facts).where("data_date IS NOT NULL AND contains(url, '://')")
                   .groupBy("site_id", F.trunc("data_date", "month").alias("month"), "url", "query")
                   .agg(F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"),
                        F.sum("avg_position").alias("positions"), F.count("avg_position").alias("placed")), "url-queries")
    urls = pairs.groupBy(*month, "url").agg(*[F.sum(c).alias(c) for c in sums])
    queries = pairs.select(*month, "query", sections).distinct().groupBy(*section).agg(F.count("query").alias("queries"))
    return (urls.select("*", sections).groupBy(*section)
            .agg(F.count("*").alias("urls"), _sum("clicks"), _sum("impressions"),
                 F.try_divide(F.sum("positions"), F.sum("placed")).alias("position"))
            .join(queries, section).select(*section[:3], "depth", "urls", "queries", "clicks", "impressions", "position"))
