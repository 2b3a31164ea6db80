"""Stored tables: Parquet folders written with overwrite semantics and read back.

Writing a table also cuts the lineage of everything that produced it, so later jobs start
from files instead of recomputing the whole plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from brasserie.session import run_path


def save(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write a whole table; an overwrite replaces every partition (static overwrite)."""
    writer = df.write.mode(mode).format("parquet").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def save_table(
    spark: SparkSession, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Store table `layer/name` in a folder of its own in the shared folder and return it as read back."""
    path = run_path(spark, layer, name)
    save(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(
    spark: SparkSession, df: DataFrame, name: str, path: str, comment: str = "", properties: dict | None = None
) -> DataFrame:
    """Store `df` as catalog table `name` at `path`, with a comment and table properties
    (such as the layer it belongs to)."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    props = {**({"comment": comment} if comment else {}), **(properties or {})}
    if props:
        pairs = ", ".join(f"'{k}' = '{str(v).replace(chr(39), chr(39) * 2)}'" for k, v in props.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({pairs})")
    return spark.table(name)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name an intermediate result for SQL and read it back by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def conform(df: DataFrame, schema) -> DataFrame:
    """Bring `df` to a declared column list and types (by name; missing columns fail)."""
    return df.to(schema)
