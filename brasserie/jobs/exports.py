"""Export, import, masking and compaction jobs."""

from __future__ import annotations

import math
import posixpath
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasserie.jobs.inputs import Inputs
from brasserie.operators.clustering import MIN_SIDE, file_ranges, same_rows, write_grid
from brasserie.operators.exports import compact, file_count_and_bytes, read_csv, write_csv
from brasserie.operators.masking import mask_columns
from brasserie.schemas import HISTORICAL_ORDERS
from brasserie.session import run_path

TARGET_FILE_BYTES = 128 * 1024 * 1024


def export_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order extract as headed CSV in event-time order and return it as read back."""
    path = run_path(spark, "exports", "historical_orders_csv")
    write_csv(Inputs(spark, data_dir).raw("historical_orders"), path, order_by=("order_timestamp", "order_id"))
    return read_csv(spark, path, HISTORICAL_ORDERS)


def import_orders_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read a headed CSV order export with the extract's fixed schema."""
    return read_csv(spark, csv_path, HISTORICAL_ORDERS)


def mask_customer_pii(spark: SparkSession, data_dir: str, salt: str | None = None) -> DataFrame:
    """The customer extract with names, emails (before the domain) and phones masked for sharing.

    Whoever knows the salt can find a phone number by trying them all, so keep it secret. Without
    one, a new random salt is used and forgotten; masks then match within the result only.
    """
    return mask_columns(Inputs(spark, data_dir).raw("customers"), salt or secrets.token_hex(16))


def compact_table(spark: SparkSession, source: str, target: str, cluster_by: tuple[str, ...]) -> DataFrame:
    """Rewrite the table at `source` into `target` with about 128 MB per file, clustered."""
    count, size = file_count_and_bytes(spark, source)
    files = max(1, min(count - 1 if count > 1 else 1, math.ceil(size / TARGET_FILE_BYTES)))
    compact(spark.read.parquet(source), target, cluster_by, files)
    return spark.read.parquet(target)


def compact_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored order fact, rewritten by order_date and restaurant_id into fewer files."""
    fact = Inputs(spark, data_dir).fact_orders
    source = posixpath.dirname(fact.inputFiles()[0])
    out = compact_table(spark, source, run_path(spark, "silver", "fact_orders_compacted"), ("order_date", "restaurant_id"))
    return out.select("order_id", "order_date", "restaurant_id", "customer_id", "total_amount", "order_status", "last_updated")


def clustered_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order lines so that a filter on date alone and one on restaurant alone both skip most files.

    Returns what each stored file covers, after a check that no line was lost or changed.
    """
    lines, columns = Inputs(spark, data_dir).fact_order_items, ("order_date", "restaurant_id")
    _, size = file_count_and_bytes(spark, posixpath.dirname(lines.inputFiles()[0]))
    path = run_path(spark, "silver", "fact_order_items_clustered")
    write_grid(lines, path, columns, F.struct("order_id", "item_id"), max(MIN_SIDE, math.ceil(math.sqrt(size / TARGET_FILE_BYTES))))
    clustered = spark.read.schema(lines.schema).parquet(path)
    if not same_rows(lines, clustered):
        raise ValueError(f"the lines stored at {path} differ from the order-line fact")
    return file_ranges(clustered, columns)
