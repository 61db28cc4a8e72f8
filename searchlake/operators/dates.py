"""Date windows of the daily run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlake.functions.clock import date_literal, to_date


def trailing_date_window(sites: DataFrame, as_of, days: int | None = None) -> DataFrame:
    """Per active site, the dates of its fetch window ending ``lag_days``
    before ``as_of``: ``window_days`` dates (or ``days`` for every site).

    end = as_of - lag_days, start = end - (days - 1); a site whose window is
    below one day gives no rows.
    """
    width = F.lit(days) if days is not None else F.col("window_days")
    end = F.date_sub(date_literal(as_of), F.col("lag_days"))
    start = F.date_sub(end, width - 1)
    return (sites.where(F.col("is_active") & (width >= 1))
            .select("site_id", F.explode(F.sequence(start, end)).alias("data_date")))


def in_window(df: DataFrame, window: DataFrame) -> DataFrame:
    """Rows of ``df`` whose data_date lies in their site's window."""
    return df.join(window, ["site_id", "data_date"], "left_semi")


def in_dates(values: list) -> Column:
    """data_date in ``values`` (null matches a null in ``values``), as a literal
    filter, so reads of a date-partitioned table prune to those partitions."""
    dated = [v for v in values if v is not None]
    cond = F.col("data_date").isin(dated) if dated else F.lit(False)
    return cond | F.col("data_date").isNull() if len(dated) < len(values) else cond


def explicit_date_range(df: DataFrame, as_of, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    """Rows with start <= data_date <= end (inclusive), both given as
    'YYYY-MM-DD' text; start defaults to as_of - 2 days, end to start.

    Literal bounds on the partition column prune partitions and push into
    the Parquet scan.  Invalid text raises ``ValueError``.
    """
    import datetime as dt
    first = to_date(start) if start is not None else to_date(as_of) - dt.timedelta(days=2)
    last = to_date(end) if end is not None else first
    return df.where(F.col("data_date").between(date_literal(first), date_literal(last)))
