"""Landed source responses: latest landing, body parsing, decoding, validation.

A landed page is one JSON response of the search-analytics source for one
site, date and offset.  The same page may land several times (refetches keep
the body under a new ``fetch_id``; insert retries repeat a row outright), so
every reader first keeps the latest landing of each (site_id, data_date,
start_row).
"""

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

PAGE_KEYS = ["site_id", "data_date", "start_row"]


def latest_landed_pages(landed: DataFrame, payload: tuple[str, ...] = ("row_limit", "body"),
                        with_landings: bool = True) -> DataFrame:
    """One row per page: the landing with the latest ``fetched_at``, ties to
    the larger ``fetch_id``; ``landings`` counts the group's rows.

    Expressed as a max over a struct so the choice is combined map-side:
    only each task's current winner per page crosses the shuffle.  Only the
    ``payload`` columns ride along, so the scan reads nothing else.
    """
    best = F.max(F.struct("fetched_at", "fetch_id", *payload)).alias("_b")
    aggs = [best, F.count(F.lit(1)).alias("landings")] if with_landings else [best]
    cols = [F.col("_b.fetch_id").alias("fetch_id"), *PAGE_KEYS,
            *[F.col(f"_b.{c}").alias(c) for c in payload],
            F.col("_b.fetched_at").alias("fetched_at")]
    return (landed.groupBy(*PAGE_KEYS).agg(*aggs)
            .select(*cols, *(["landings"] if with_landings else [])))


# So many places of replaced landings are sent to every task; more are matched by a shuffle.
MOST_REPLACED = 1 << 18


def current_landings(landed: DataFrame) -> DataFrame:
    """The rows of ``landed`` that are the latest landing of their page, left where they
    lie: which ones is decided on their keys, times and places in the files, so bodies
    are read once and not moved. Of copies of one landing, one stays.

    Looks at the landings' metadata at once. Only rows that don't come from files, or
    more than ``MOST_REPLACED`` replaced landings, make bodies move."""
    try:
        at = landed.select(*PAGE_KEYS, F.struct("fetched_at", "fetch_id", "_metadata.file_path", "_metadata.row_index").alias("at"))
    except AnalysisException:  # no files
        return latest_landed_pages(landed, tuple(c for c in landed.columns if c not in {*PAGE_KEYS, "fetch_id", "fetched_at"}),
                                   False).select(*landed.columns)
    latest = at.groupBy(*PAGE_KEYS).agg(F.max("at").alias("latest"), F.count("*").alias("n")).where("n > 1")
    replaced = at.join(latest, PAGE_KEYS).where("at != latest").select("at.file_path", "at.row_index")
    known = replaced.limit(MOST_REPLACED + 1).collect()
    if not known:
        return landed
    if len(known) <= MOST_REPLACED:
        replaced = F.broadcast(landed.sparkSession.createDataFrame(known, replaced.schema))
    place = (F.col("_metadata.file_path") == replaced["file_path"]) & (F.col("_metadata.row_index") == replaced["row_index"])
    return landed.join(replaced, place, "left_anti")


def rows_of(pages: DataFrame) -> DataFrame:
    """``pages`` with ``rows``, the records of each body as an array of variants: empty
    when the body has none, null when it is not a JSON object and nothing else.

    This is the one rule that sizing, decoding and quarantine share, and the only place
    where bodies are parsed. A body is read as the first of two array elements, so text
    after it shows; an odd record can't spoil its page."""
    both = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(',{"rows":"end"}]')),
                       "array<struct<rows:variant>>", {"allowSingleQuotes": "false"})
    body, end = F.get("_both", F.lit(0)), F.get("_both", F.lit(1))
    valid = (F.size("_both") == 2) & body.isNotNull() & (F.try_variant_get(end["rows"], "$", "string") == "end")
    rows = F.coalesce(F.try_variant_get(body["rows"], "$", "array<variant>"), F.array().cast("array<variant>"))
    return pages.withColumn("_both", both).withColumn("rows", F.when(valid, rows)).drop("_both")


def _records(parsed: DataFrame, *columns) -> DataFrame:
    """One row per record: its index ``_i`` and the record ``_r``."""
    # The outer form, as the inner one would parse the bodies once more to filter them.
    return parsed.select(*columns, F.posexplode_outer("rows").alias("_i", "_r")).where("_i is not null")


def page_sizes(pages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Page metadata for paging decisions: keys, fetch_id, row_limit, valid (the body is a
    JSON object) and n, its number of records (plus the ``extra`` columns)."""
    n = F.when(F.col("rows").isNotNull(), F.size("rows").cast("long"))
    return (rows_of(pages).select("fetch_id", *PAGE_KEYS, "row_limit", *extra, n.alias("n"))
            .select("fetch_id", *PAGE_KEYS, "row_limit", *extra, F.col("n").isNotNull().alias("valid"), "n"))


def _field(name: str, kind: str) -> Column:
    return F.try_variant_get("_r", f"$.{name}", kind)


def reported_count(record: Column | str, name: str) -> Column:
    """A count of a record as an integer: 10 and 10.0 give 10, absent or null 0."""
    return F.coalesce(F.try_variant_get(record, f"$.{name}", "double").try_cast("long"), F.lit(0).cast("long"))


def decode_records(pages: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Flatten pages (one row per page, with ``body``) into raw records.

    One row per element of the rows array: query = keys[0], page = keys[1]
    (null when missing), integer clicks and impressions (absent or null as
    0), position (absent or null as 0.0), row_index = start_row + element
    index.  A record that is no object, or whose keys are no array, gives a row
    without them.  Bodies that are not JSON objects give no rows; pass an
    ``Observation`` to count them while the job runs.
    """
    parsed = rows_of(pages)
    if observation is not None:
        parsed = parsed.observe(observation,
                                F.count(F.lit(1)).alias("bodies"),
                                F.count_if(F.col("rows").isNull()).alias("invalid_bodies"))
    return _records(parsed, *PAGE_KEYS).select(
        "site_id", "data_date",
        (F.col("start_row") + F.col("_i")).alias("row_index"),
        _field("keys[0]", "string").alias("query"),
        _field("keys[1]", "string").alias("page"),
        reported_count("_r", "clicks").alias("clicks"),
        reported_count("_r", "impressions").alias("impressions"),
        F.coalesce(_field("position", "double"), F.lit(0.0)).alias("position"),
        "start_row",
    )


def decode_landed_pages(landed: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Raw records of the latest landing of every landed page."""
    return decode_records(current_landings(landed).select(*PAGE_KEYS, "body"), observation).drop("start_row")


# Validation of landed bodies ------------------------------------------------

_METRICS = ["clicks", "impressions", "position"]


def quarantine_malformed_rows(landed: DataFrame) -> DataFrame:
    """Faults of the latest landing of each page, one row per (fetch_id, element, reason).

    Reasons: ``bad_body`` (element -1) when the body is not a JSON object;
    per record ``short_keys`` (keys absent or under two entries),
    ``null_metric`` (a metric present as null), ``fractional_count`` (clicks
    or impressions not whole) and ``negative`` (a metric below 0).  An absent
    metric is no fault.
    """
    pages = rows_of(current_landings(landed).select("fetch_id", *PAGE_KEYS, "body"))
    bad = (pages.where(F.col("rows").isNull())
           .select("fetch_id", *PAGE_KEYS, F.lit(-1).cast("long").alias("element"),
                   F.lit("bad_body").alias("reason")))
    null = [F.coalesce(F.is_variant_null(_field(k, "variant")), F.lit(False)) for k in _METRICS]
    value = {k: _field(k, "double") for k in _METRICS}
    fractional = [F.coalesce(value[k] != F.floor(value[k]), F.lit(False)) for k in ("clicks", "impressions")]
    negative = [F.coalesce(value[k] < 0, F.lit(False)) for k in _METRICS]
    keys = F.coalesce(F.size(_field("keys", "array<variant>")), F.lit(0))
    reasons = F.array(*[F.when(fault, F.lit(reason)) for fault, reason in [
        (keys < 2, "short_keys"), (reduce(or_, null), "null_metric"),
        (reduce(or_, fractional), "fractional_count"), (reduce(or_, negative), "negative")]])
    faults = (_records(pages, "fetch_id", *PAGE_KEYS)
              .select("fetch_id", *PAGE_KEYS, F.col("_i").cast("long").alias("element"),
                      F.explode(F.array_compact(reasons)).alias("reason")))
    return bad.unionByName(faults)


def rows_without_faults(landed: DataFrame, faults: DataFrame) -> DataFrame:
    """Raw records that ``faults`` (of ``quarantine_malformed_rows``) doesn't name. A page
    with an unreadable body has none, and takes none from its neighbours."""
    record = F.col("row_index") - F.col("start_row")
    named = faults.where("element >= 0").select(*PAGE_KEYS, "element").distinct()
    return (decode_records(current_landings(landed).select(*PAGE_KEYS, "body")).withColumn("element", record)
            .join(named, [*PAGE_KEYS, "element"], "left_anti").drop("start_row", "element"))
