"""The progress log's ranking of rows within one (site_id, data_date).

A date's state is its first-ranked progress row: a completed row first, then
the newest ``updated_at``, then the largest ``record_position``; nulls rank
last in every key.  Within one date the remaining columns are the date's own
keys, so rows still tied are identical and any of them gives the same output.

The first row is taken with an aggregate over a struct whose field order is
the ranking, not with a window: the aggregate combines rows map-side, so a
date holding a large share of the log never lands in one task whole.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ["site_id", "data_date"]


def completed_rank(flag: Column) -> Column:
    """2 for true, 1 for false, 0 for null: larger ranks first."""
    return F.when(flag, F.lit(2)).when(~flag, F.lit(1)).otherwise(F.lit(0))


def rank_struct(df: DataFrame, payload: list[str]) -> Column:
    """A struct ordering rows by the ranking; ``max`` picks the first row.

    Spark orders nulls below every value, so under ``max`` a null
    ``updated_at`` or ``record_position`` ranks last, as required.
    """
    return F.struct(
        completed_rank(F.col("is_date_completed")).alias("_c"),
        F.col("updated_at").alias("_u"),
        F.col("record_position").alias("_p"),
        *[F.col(c).alias(f"_v_{c}") for c in payload],
    )


def first_ranked(progress: DataFrame, keys: list[str] | None = None,
                 payload: list[str] | None = None) -> DataFrame:
    """One row per ``keys`` group: the first-ranked row's ``payload`` columns.

    The default payload is every progress column not in ``keys``.
    """
    keys = keys or KEYS
    if payload is None:
        payload = [c for c in progress.columns if c not in keys]
    best = F.max(rank_struct(progress, payload)).alias("_best")
    return (progress.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best._v_{c}").alias(c) for c in payload]))
