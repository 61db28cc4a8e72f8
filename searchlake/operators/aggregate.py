"""Aggregation of raw search records and of stored facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.functions.clock import ntz_literal, tokyo_wall_clock
from searchlake.functions.urls import with_normalized_url

DAY_KEYS = ["site_id", "data_date", "query", "url"]


def normalize_page_urls(raw: DataFrame) -> DataFrame:
    """Raw records with ``url``: the page without query string and fragment."""
    return with_normalized_url(raw, "page", "url")


def _metrics():
    return [F.sum("clicks").alias("clicks"),
            F.sum("impressions").alias("impressions"),
            F.avg(F.coalesce(F.col("position"), F.lit(0.0))).alias("avg_position")]


def daily_search_aggregate(raw: DataFrame) -> DataFrame:
    """Per site, day, query and normalized URL: summed clicks and
    impressions and the unweighted mean position (missing counts 0.0).

    Null query or url are ordinary group values.  One hash aggregate with a
    map-side partial step; the shuffle is on the full group key, so a hot
    date or query is spread over many reducers.
    """
    return (normalize_page_urls(raw)
            .groupBy(*DAY_KEYS).agg(*_metrics())
            .select(*DAY_KEYS, "clicks", "impressions", "avg_position"))


def per_page_search_aggregate(raw: DataFrame, row_limit_col: str = "row_limit") -> DataFrame:
    """The aggregate within each fetched page: ``page_start`` is an extra key.

    ``raw`` needs ``start_row`` (the landed page of each record) or, failing
    that, ``row_limit`` to derive it as ``row_index div row_limit * row_limit``.
    """
    if "start_row" in raw.columns:
        page_start = F.col("start_row")
    else:
        page_start = (F.floor(F.col("row_index") / F.col(row_limit_col)) * F.col(row_limit_col))
    keys = ["site_id", "data_date", "page_start", "query", "url"]
    return (normalize_page_urls(raw).withColumn("page_start", page_start.cast("long"))
            .groupBy(*keys).agg(*_metrics())
            .select(*keys, "clicks", "impressions", "avg_position"))


def shape_fact_rows(agg: DataFrame, now) -> DataFrame:
    """Project aggregated rows onto the fact schema, stamped with ``now`` as
    Tokyo wall-clock time (zoneless, whole seconds; one value for all rows)."""
    stamp = ntz_literal(tokyo_wall_clock(now))
    return agg.select("site_id", "data_date", "url", "query", "impressions", "clicks",
                      "avg_position", stamp.alias("insert_time_japan"))


def query_url_rollup(facts: DataFrame) -> DataFrame:
    """Stored per-page fact rows collapsed to one row per site, day, query
    and url; no position, since per-page means cannot be merged."""
    return (facts.groupBy(*DAY_KEYS)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("clicks"),
                 F.coalesce(F.sum("impressions"), F.lit(0)).cast("long").alias("impressions")))


def site_daily_totals(facts: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site and day: fact rows, summed clicks and impressions, and the
    exact numbers of distinct queries and urls.

    Spark plans the two distinct counts as one expanded aggregate that
    deduplicates on (site, day, value) first, so a hot date is deduplicated
    across many tasks before it is counted.
    """
    keys = ["site_id", "data_date"]
    totals = (facts.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("clicks"),
                   F.coalesce(F.sum("impressions"), F.lit(0)).cast("long").alias("impressions"),
                   F.count_distinct("query").alias("queries"),
                   F.count_distinct("url").alias("urls")))
    names = sites.select("site_id", "site_url")
    return (totals.join(names, "site_id", "left")
            .select("site_id", "data_date", "site_url", "rows", "clicks", "impressions",
                    "queries", "urls"))


def normalization_merge_report(raw: DataFrame) -> DataFrame:
    """Per site, day and normalized url: raw rows, distinct raw page strings
    merged into it, and rows that aggregation folds into others."""
    keyed = normalize_page_urls(raw.where(F.col("page").isNotNull()))
    return (keyed.groupBy("site_id", "data_date", "url")
            .agg(F.count(F.lit(1)).alias("raw_rows"),
                 F.count_distinct("page").alias("variants"),
                 F.count_distinct(F.struct("query")).alias("_pairs"))
            .select("site_id", "data_date", "url", "raw_rows", "variants",
                    (F.col("raw_rows") - F.col("_pairs")).alias("merged_rows")))
