"""Fixed schemas of the tables the jobs read and write.

Schemas are never inferred: every reader passes one of these, so a file
with a missing or extra column fails loudly or is projected consistently.
"""

from pyspark.sql import types as T

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_url", T.StringType()),
    T.StructField("row_limit", T.IntegerType()),
    T.StructField("page_budget", T.IntegerType()),
    T.StructField("window_days", T.IntegerType()),
    T.StructField("lag_days", T.IntegerType()),
    T.StructField("is_active", T.BooleanType()),
])

LANDED_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("data_date", T.DateType()),
    T.StructField("start_row", T.LongType()),
    T.StructField("row_limit", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FACTS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("data_date", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("avg_position", T.DoubleType()),
    T.StructField("insert_time_japan", T.TimestampNTZType()),
])

PROGRESS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("data_date", T.DateType()),
    T.StructField("record_position", T.LongType()),
    T.StructField("is_date_completed", T.BooleanType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

TABLES = {
    "sites": SITES,
    "landed_pages": LANDED_PAGES,
    "search_facts": FACTS,
    "legacy_facts": FACTS,
    "progress_log": PROGRESS,
}

FACT_COLUMNS = [f.name for f in FACTS.fields]
PROGRESS_COLUMNS = [f.name for f in PROGRESS.fields]
