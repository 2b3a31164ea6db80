"""Helpers for DataFrames that hold a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasserie.session import shared_dir

BROADCAST_ROWS = 100_000
BATCH_BYTES = 8 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint folder once and go on from there.

    A later step then neither repeats the work nor depends on what an executor keeps.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def in_small_batches(df: DataFrame) -> DataFrame:
    """Let tasks of this session hand rows with long texts or sets to Python a few megabytes at a time."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def with_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns at the end; a column of the same name (in any case) is replaced."""
    names = {name.lower() for name in columns}
    own = [df[f"`{name.replace('`', '``')}`"] for name in df.columns if name.lower() not in names]
    return df.select(*own, *(column.alias(name) for name, column in columns.items()))


def small_side(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if a count shows that it has few rows.

    A larger one is left to a shuffled join, whose hot keys adaptive execution splits.
    """
    few = df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(df) if few else df


def with_running_total(df: DataFrame, group: str, part: str, order: list, value: Column, name: str) -> DataFrame:
    """Add the sum of `value` over the rows of a group that come before this one.

    Rows are ordered by `part`, then `order`. Sums are made per part first, so no task ever holds a
    whole group; `part` should split a large group into pieces of a bounded number of rows.
    """
    valued = df.withColumn("_value", value)
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = valued.groupBy(group, part).agg(F.sum("_value").alias("_sum"))
    offsets = offsets.select(F.col(group).alias("_group"), F.col(part).alias("_part"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = valued.join(offsets, (F.col(group) == F.col("_group")) & (F.col(part) == F.col("_part")))
    return joined.withColumn(name, F.col("_before") + F.coalesce(F.sum("_value").over(within), F.lit(0))).drop("_value", "_group", "_part", "_before")
