"""Batch and streaming scans of stored tables.

Tables are Parquet files or folders named ``<name>.parquet`` under a data folder.
A scan always carries the declared schema, so a stored column of the wrong type
fails the read instead of silently changing values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedscope.schemas import TABLE_SCHEMAS
from feedscope.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Batch scan of table ``name`` with its declared schema."""
    use_utc(spark)
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def _exact_glob(path: str) -> str:
    """A glob that matches exactly ``path`` (file stream sources need a pattern)."""
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def stream_files(spark: SparkSession, path: str, schema: StructType,
                 fmt: str = "parquet", max_files_per_trigger: int | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Streaming scan of a file table, folder or single file, with a fixed schema.

    Files are taken in modification-time order; ``max_files_per_trigger`` bounds
    each micro-batch.
    """
    use_utc(spark)
    reader = spark.readStream.format(fmt).schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stripped = path.rstrip("/")
    if os.path.isfile(stripped):
        # A single stored file: list it through an exact pattern under its folder.
        reader = reader.option("basePath", os.path.dirname(stripped))
        return reader.load(_exact_glob(stripped))
    return reader.load(stripped)


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of table ``name`` with its declared schema."""
    schema = schema or TABLE_SCHEMAS[name]
    return stream_files(spark, table_path(data_dir, name), schema,
                        max_files_per_trigger=max_files_per_trigger)
