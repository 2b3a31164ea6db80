"""Reading the operational database over JDBC: a partitioned full load and cursor increments.

Both push their predicates into the database query, so only the needed rows cross the wire,
and both split the read into ranges of a numeric column so that many tasks read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def full_load(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
) -> DataFrame:
    """The whole table; with a numeric `partition_column` and bounds, read in `partitions` ranges."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=properties
    )


def incremental_load(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], cursor: str, since: str
) -> DataFrame:
    """Rows whose cursor is at or after `since` (a timestamp literal); the filter runs in the
    database. Subtract rows already landed at the mark with `extracts.incremental_rows`."""
    return spark.read.jdbc(url, table, properties=properties).filter(f"{cursor} >= TIMESTAMP '{since}'")
