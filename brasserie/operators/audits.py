"""Source audits: key conflicts, orphaned references, out-of-domain values and load profiles.

Operational tables declare keys, foreign keys and check constraints; extracts landed as
append-only change rows cannot enforce them, so these audits report the violations instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_text(keys: Sequence[str]) -> Column:
    return F.concat_ws("|", *[F.col(k) for k in keys]) if len(keys) > 1 else F.col(keys[0])


def key_violations(df: DataFrame, table: str, keys: Sequence[str], sequence: str = "last_updated") -> DataFrame:
    """Null key parts (one row per table) and keys with two or more distinct rows sharing one
    sequence value. Exact repeats are not violations."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    nulls = df.filter(any_null).agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 0).select(
        F.lit(table).alias("table_name"), F.lit("null_key").alias("issue"), F.lit(None).cast("string").alias("key_value"), "row_count"
    )
    distinct_rows = df.filter(~any_null).distinct()
    conflicts = (
        distinct_rows.groupBy(*keys, sequence)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .groupBy(*keys)
        .agg(F.sum("row_count").alias("row_count"))
        .select(
            F.lit(table).alias("table_name"),
            F.lit("conflicting_versions").alias("issue"),
            _key_text(keys).alias("key_value"),
            F.col("row_count").cast("bigint"),
        )
    )
    return nulls.unionByName(conflicts)


def many_per_parent(df: DataFrame, table: str, parent: str, child: str, issue: str) -> DataFrame:
    """Parent values carried by two or more distinct child values."""
    pairs = df.filter(F.col(parent).isNotNull() & F.col(child).isNotNull()).select(parent, child).distinct()
    return (
        pairs.groupBy(parent)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(issue).alias("issue"), F.col(parent).alias("key_value"), "row_count")
    )


def orphans(child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null child values without a parent row (in any version), with the child rows carrying each.

    Child values are counted first, so the anti join sees one row per distinct value.
    """
    counts = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    parents = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull())
    return counts.join(parents, column, "left_anti").select(
        F.lit(f"{child_table}.{column}").alias("relation"), F.col(column).alias("missing_value"), "row_count"
    )


def domain_check(df: DataFrame, check_name: str, predicate: Column) -> DataFrame:
    """Rows failing a check constraint (a NULL outcome passes, as in a table check)."""
    return df.agg(
        F.lit(check_name).alias("check_name"),
        F.count_if(~F.coalesce(predicate, F.lit(True))).alias("violations"),
        F.count(F.lit(1)).alias("evaluated"),
    )


def load_profile(df: DataFrame, table: str, time_column: str, amount: str | None) -> DataFrame:
    """Row count, time range and (optionally) money total of one table."""
    total = F.sum(amount).cast("decimal(20,2)") if amount else F.lit(None).cast("decimal(20,2)")
    return df.agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.min(time_column).alias("min_time"),
        F.max(time_column).alias("max_time"),
        total.alias("total_amount"),
    )


def value_counts(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Frequency of each value of one column, null included as its own value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def row_count(df: DataFrame, table: str) -> DataFrame:
    """One row: the table's name and its row count."""
    return df.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("record_count"))
