"""Row selections of the fact-table migration."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.functions.clock import date_literal

EPOCH = dt.date(1900, 1, 1)


def relayout_rows(legacy: DataFrame) -> DataFrame:
    """Rows of the old fact table that move: every row with a date."""
    return legacy.where(F.col("data_date").isNotNull())


def high_water_mark(target: DataFrame) -> dt.date:
    """The target's greatest data_date over the whole table (1900-01-01 when
    empty): one scalar, so the selection below prunes partitions."""
    latest = target.agg(F.max("data_date")).first()[0]
    return latest or EPOCH


def rows_after(source: DataFrame, mark) -> DataFrame:
    """Source rows dated strictly after ``mark``; null dates never qualify."""
    return source.where(F.col("data_date") > date_literal(mark))
