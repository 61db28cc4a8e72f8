"""What the stored facts must keep to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from searchlake.functions.ranking import KEYS
from searchlake.functions.urls import with_normalized_url
from searchlake.schemas import FACT_COLUMNS

LEAST_LAG_DAYS = 2
STORED_AGAIN = "stored_again"


def checked_facts(facts: DataFrame) -> DataFrame:
    """Different rows of ``facts`` with their number of ``copies``, the rules that each copy
    breaks (``rules``), and ``kept``: whether one of the copies isn't stored again.

    Apart from ``stored_again``, a null breaks only the rule ``missing``."""
    column = F.col
    day = column("insert_time_japan").cast("date")
    position = column("avg_position")
    broken = {
        "missing": F.greatest(*[column(c).isNull() for c in FACT_COLUMNS]),
        "impossible_count": (F.coalesce(column("clicks") < 0, F.lit(False)) | F.coalesce(column("impressions") < 0, F.lit(False))
                             | F.coalesce(column("clicks") > column("impressions"), F.lit(False))),
        "impossible_position": (position < 1) | F.isnan(position) | (position == float("inf")),
        "raw_url": column("url") != column("normal_url"),
        "too_early": F.date_diff(day, column("data_date")) < LEAST_LAG_DAYS,
    }
    content = [c for c in FACT_COLUMNS if c != "insert_time_japan"]
    rows = (facts.groupBy(*FACT_COLUMNS).agg(F.count("*").alias("copies"))
            .withColumn("kept", day.eqNullSafe(F.max(day).over(Window.partitionBy(*content)))))
    return (with_normalized_url(rows, "url", "normal_url")
            .withColumn("rules", F.array_compact(F.array(*[F.when(b, F.lit(rule)) for rule, b in broken.items()])))
            .drop("normal_url"))


def broken_rules(checked: DataFrame) -> DataFrame:
    """Per site, date and rule broken: the rows that break it, among all stored rows."""
    again = F.col("copies") - F.col("kept").cast("long")
    counts = F.concat(F.transform("rules", lambda r: F.struct(r.alias("rule"), F.col("copies").alias("n"))),
                      F.array(F.struct(F.lit(STORED_AGAIN).alias("rule"), again.alias("n")),
                              F.struct(F.lit(None).cast("string").alias("rule"), F.col("copies").alias("n"))))
    by_rule = (checked.select(*KEYS, F.inline(counts)).groupBy(*KEYS, "rule").agg(F.sum("n").alias("failing_rows")))
    total = F.max(F.when(F.col("rule").isNull(), F.col("failing_rows"))).over(Window.partitionBy(*KEYS))
    return by_rule.withColumn("total_rows", total).where("rule IS NOT NULL AND failing_rows > 0")


def good_facts(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("kept") & (F.size("rules") == 0)).select(*FACT_COLUMNS)


def failing_facts(checked: DataFrame) -> DataFrame:
    """Every stored row that breaks a rule, with its ``rules``."""
    copy = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")
    first = F.col("kept") & (F.col("copy") == 1)
    rules = F.when(first, F.col("rules")).otherwise(F.array_append("rules", F.lit(STORED_AGAIN)))
    return (checked.select("*", copy).withColumn("rules", rules).where(F.size("rules") > 0).select(*FACT_COLUMNS, "rules"))
