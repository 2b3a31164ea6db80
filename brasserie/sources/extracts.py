"""Cursor-based extraction and keyed copies of operational tables.

An extract is read incrementally by its change-time cursor: rows at or after the last mark,
minus the rows already landed at that boundary (stamps are coarse, so `>` alone could skip
rows), and the greatest cursor value becomes the next mark. A keyed copy keeps one current
row per primary key and folds each increment in (see `brasserie.streaming.tables`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def incremental_rows(source: DataFrame, landed: DataFrame, cursor: str, since) -> DataFrame:
    """Rows with cursor >= since that are not already landed, as a multiset.

    Only landed rows at or after the mark can match, so only they are compared; the cursor
    predicate reaches the scan of both sides.
    """
    mark = F.lit(since).cast("timestamp")
    fresh = source.filter(F.col(cursor) >= mark)
    boundary = landed.filter(F.col(cursor) >= mark).select(*source.columns)
    return fresh.exceptAll(boundary)


def next_mark(source: DataFrame, cursor: str) -> Column:
    """The greatest cursor value of the source, as a scalar column to attach to rows."""
    return source.select(F.max(cursor)).scalar()


def incremental_extract(source: DataFrame, landed: DataFrame, cursor: str, since) -> DataFrame:
    """The increment after `since` with the next mark on every row."""
    return incremental_rows(source, landed, cursor, since).withColumn("next_mark", next_mark(source, cursor))
