"""Tables that streams keep between batches and restarts.

A stream's state lies beside the table it maintains, under that table's name, so
a new process that starts the stream again finds it."""

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from searchlake.sources.sinks import table_exists


def require_state(spark: SparkSession, checkpoint_dir: str, *tables: str) -> None:
    """Refuse to continue from a checkpoint when a table of the stream is gone. The
    stream does not read earlier files again, so it would replace whole dates with
    only what arrives from now on."""
    missing = [table for table in tables if not table_exists(spark, table)]
    if not missing:
        return
    try:
        started = not spark.read.text(f"{checkpoint_dir.rstrip('/')}/offsets").isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        started = False
    if started:
        raise ValueError(f"{checkpoint_dir} has batches, but these tables are missing: {', '.join(missing)}. "
                         "Restore them, or start with a new checkpoint folder to read all files again")
