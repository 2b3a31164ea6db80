"""Storage of a table as a grid of files over two columns, so that a filter on either one skips most files.

Sorting by (a, b) serves filters on `a` alone. Here both columns are cut into the same number of ranges with
about equal numbers of rows, and every pair of ranges is a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_SIDE = 4


def _ranges(df: DataFrame, column: str) -> DataFrame:
    """Which part of all rows, from `low` to `high` in the unit interval, each value of a column takes up.

    The window runs over distinct values, so the column should have a bounded number, as dates and places do.
    """
    counts = df.groupBy(F.col(column).alias("_value")).agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.orderBy("_value").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(F.col("_value").alias(f"_{column}"), ((so_far - F.col("n")) / total).alias(f"_low_{column}"), (so_far / total).alias(f"_high_{column}"))


def write_grid(df: DataFrame, path: str, columns: tuple[str, str], spread_by: Column, side: int) -> None:
    """Write `df` to a new folder as up to side * side files, each with one range of both columns.

    The rows of a value that fills more than one range are dealt over its ranges by a hash of `spread_by`, so
    no file grows with a frequent value.
    """
    placed, steps = df, []
    for seed, column in enumerate(columns):
        placed = placed.join(_ranges(df, column), F.col(column).eqNullSafe(F.col(f"_{column}")))
        within = F.pmod(F.xxhash64(spread_by, F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
        place = F.col(f"_low_{column}") + within * (F.col(f"_high_{column}") - F.col(f"_low_{column}"))
        steps.append(F.least(F.floor(place * side), F.lit(side - 1)))
    cell = (steps[0] * side + steps[1]).cast("int")
    placed.repartitionById(side * side, cell).select(*df.columns).sortWithinPartitions(*columns).write.parquet(path)


def file_ranges(df: DataFrame, columns: tuple[str, str]) -> DataFrame:
    """Per file of a stored table: its rows, and the least and greatest value of each column."""
    ends = [end(column).alias(f"{name}_{column}") for column in columns for name, end in (("min", F.min), ("max", F.max))]
    return df.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count("*").alias("line_count"), *ends)


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether two tables hold the same rows, by their number and the sum of their hashes."""
    digest = lambda df: df.select(F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)").alias("h")).agg(F.count("*"), F.sum("h")).first()
    return digest(left) == digest(right)
