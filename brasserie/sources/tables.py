"""Batch and streaming readers for the landed extracts.

Each input is one Parquet dataset named after its table inside a data folder. Readers apply
the declared schema so that no file footer decides a column type.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasserie.schemas import INPUT_SCHEMAS

TABLES = tuple(INPUT_SCHEMAS)


def table_location(data_dir: str, name: str) -> str:
    """Folder of one landed table inside a data folder."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_location(data_dir, name))


def files_digest(spark: SparkSession, locations: list[str]) -> str:
    """A text that changes when a file of these datasets is added, removed or rewritten.

    Only the files' names, sizes and times are read, not what they hold.
    """
    files = spark.read.format("binaryFile").load(locations).select("path", "length", "modificationTime")
    return str(tuple(files.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()))


def stream_table(
    spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of landed Parquet files of one table as a stream of new files.

    A micro-batch takes all new files unless one of the limits is given. Files differ in size, so a limit in
    bytes keeps batches worth their fixed cost when many small files have landed.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(location)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Several landed tables by name."""
    return {name: read_table(spark, data_dir, name) for name in names}
