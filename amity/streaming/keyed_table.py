"""A Parquet table maintained by key from a stream, without a table format.

Every batch writes the full new rows of the keys it changes to its own ``batch=<id>`` folder, so
its cost follows those keys, and nothing that was written before is touched.  Readers take each
key's row from the latest batch.  A batch that was interrupted is written again to the same
folder with the same rows, so a restart neither loses nor repeats any.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"
_NO_TABLE = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}  # no folder, or a folder without any data file


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in _NO_TABLE:
            return None
        raise


def read_keyed_table(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current row of every key; a missing table is empty."""
    empty = spark.createDataFrame([], schema)
    rows = _stored(spark, path)
    if rows is None:
        return empty
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in empty.columns if c not in keys]), BATCH).alias("_row"))
    return latest.select(*keys, "_row.*").select(*empty.columns)


def next_batch(spark: SparkSession, path: str) -> int:
    """A batch number after all those in the table, for updates that do not come from a stream."""
    rows = _stored(spark, path)
    last = rows.agg(F.max(BATCH)).first()[0] if rows is not None else None
    return 0 if last is None else last + 1


def upsert_by_key(updates: DataFrame, path: str, batch_id: int) -> None:
    """Set the rows of ``updates``, one per key, as the current ones of the table at ``path``."""
    rows = _stored(updates.sparkSession, path)
    if rows is not None and set(rows.columns) - {BATCH} != set(updates.columns):
        raise ValueError(f"the table has the columns {sorted(set(rows.columns) - {BATCH})}, the updates {sorted(updates.columns)}")
    (
        updates.withColumn(BATCH, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )
