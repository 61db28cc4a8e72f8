"""Tables that are replaced in one step.

A live name is a view of the current version's table. A new version is written under a
name of its own; then the view is replaced, which the catalog does in one step: readers
always find the table, old or new. Writers go to the table behind the view.
"""

import uuid

from pyspark.sql import SparkSession

from searchlake.sources.workspace import utc_stamp

PROPERTY = "searchlake.table"


def stored_table(spark: SparkSession, name: str) -> str:
    """The table that holds the rows of ``name``: the current version, if it is a view of one."""
    if spark.catalog.getTable(name).tableType != "VIEW":
        return name
    found = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    if PROPERTY not in found:
        raise ValueError(f"{name} is a view that was not made for versions of a table")
    return found[PROPERTY]


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    names = [name for name, *_ in spark.sql(f"DESCRIBE TABLE {table}").collect()]
    return names[names.index("# col_name") + 1:] if "# col_name" in names else []


def _rename(spark: SparkSession, old: str, new: str) -> None:
    """Rename a table. The files move with it, but not every catalog then corrects where
    its partitions lie, so these are registered anew."""
    partitioned = partition_columns(spark, old)
    spark.sql(f"ALTER TABLE {old} RENAME TO {new.split('.')[-1]}")
    if partitioned:
        spark.sql(f"MSCK REPAIR TABLE {new} SYNC PARTITIONS")


def promote(spark: SparkSession, live: str, staged: str) -> str:
    """Make ``staged`` the current version of ``live``; returns the table with the rows
    until now, which stays. ``staged`` gets a new name, so its old one is free again.

    Only the first time, while ``live`` is still a table of its own, is it renamed to
    ``<live>_previous_<UTC stamp>`` before the view takes its place."""
    stamp = utc_stamp()
    version = f"{live}_version_{stamp}_{uuid.uuid4().hex[:6]}"
    _rename(spark, staged, version)
    previous = stored_table(spark, live)
    if previous == live:
        previous = f"{live}_previous_{stamp}"
        _rename(spark, live, previous)
    spark.sql(f"CREATE OR REPLACE VIEW {live} TBLPROPERTIES ('{PROPERTY}' = '{version}') AS SELECT * FROM {version}")
    return previous
