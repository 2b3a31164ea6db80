"""Row-level helpers shared by operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 200_000


def computed_once(df: DataFrame, keep: list, computed: dict) -> DataFrame:
    """Select `keep` plus columns whose expressions are evaluated exactly once per row.

    The expressions run inside a one-row generator, so neither a filter the optimizer derives
    from later steps nor a conditional branch that reads them several times can make Spark
    evaluate them again.
    """
    packed = F.struct(*[e.alias(n) for n, e in computed.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def tasks_for(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many tasks to deal the rows of a stored table to, so that what one task holds does not grow with the table."""
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_task))
