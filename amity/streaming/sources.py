"""Streaming readers for table files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amity.sources.schemas import TABLES


def table_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files below ``path`` with the declared schema of table ``name``.

    ``path`` may be a pattern.  ``files_per_batch`` caps how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stored_table_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Stream ``<name>.parquet`` of a folder of tables, be it a single file or a folder of part files.

    A stream's path must be a folder or a pattern, so the name is written as a pattern.
    """
    return table_stream(spark, f"{base}/{name}.[p]arquet", name)
