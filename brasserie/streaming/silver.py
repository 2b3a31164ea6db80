"""Streaming maintenance of the silver layer from the bronze feeds.

Each stream applies the same rules and change logic as the batch builders in
`brasserie.plans.silver`, one micro-batch at a time: `foreachBatch` appends the batch's valid rows to a
table that is reduced when read. There is no watermark: a late or out-of-order version is still applied,
and only a newer sequence (or a tie won by the tie rule) replaces a row.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brasserie.operators.changes import version_history
from brasserie.operators.orders import event_versions, historical_versions, parse_order_events, standardize
from brasserie.operators.quality import REVIEW_RULES, passes_all
from brasserie.operators.review_model import analysed
from brasserie.operators.reviews import REVIEW_COLUMNS, attach_analysis, fact_reviews
from brasserie.plans import silver
from brasserie.schemas import CUSTOMERS, MENU_ITEMS, RESTAURANTS
from brasserie.streaming.tables import VersionedTable

# Microseconds before 1970: of equal versions the greatest row wins, which is then the one that came first.
EARLINESS = "_earliness"
# State of joined streams lives in RocksDB: one store for each partition instead of four, which writes only what changed.
JOIN_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
ORDER_BASE = ["source", *silver.FACT_ORDER_COLUMNS, EARLINESS]
ORDER_SCHEMA = (
    "source string, order_id string, order_timestamp timestamp, restaurant_id string, customer_id string, order_type string, "
    "total_amount decimal(10,2), payment_method string, order_status string, last_updated timestamp, items_count int, "
    f"order_date date, order_hour int, day_of_week string, is_weekend boolean, {EARLINESS} bigint"
)
ITEM_BASE = ["source", *silver.FACT_ITEM_COLUMNS, EARLINESS]

REVIEW_FACT_COLUMNS = (
    *REVIEW_COLUMNS,
    "sentiment",
    "issue_delivery",
    "issue_food_quality",
    "issue_pricing",
    "issue_portion_size",
)


def order_versions_stream(extract_rows: DataFrame, messages: DataFrame, with_lines: bool = True) -> DataFrame:
    """Order versions from a stream of extract rows and a stream of topic messages; `with_lines` as in `order_versions`."""
    return standardize(historical_versions(extract_rows, with_lines).unionByName(event_versions(parse_order_events(messages))))


def fact_orders_table(spark: SparkSession, path: str) -> VersionedTable:
    """Valid order versions by order date, and the feed each came from; read, the latest of every order."""
    return VersionedTable(spark, path, ORDER_BASE, silver.reduce_orders, by="order_date", schema=ORDER_SCHEMA)


def fact_order_items_table(spark: SparkSession, path: str) -> VersionedTable:
    """Valid line versions and the feed each came from; read, the latest of every line."""
    return VersionedTable(spark, path, ITEM_BASE, silver.reduce_lines)


def dimension_table(spark: SparkSession, path: str, name: str) -> VersionedTable:
    """History table of one dimension: restaurants, customers or menu_items."""
    keys, schema = {
        "restaurants": (["restaurant_id"], RESTAURANTS),
        "customers": (["customer_id"], CUSTOMERS),
        "menu_items": (["restaurant_id", "item_id"], MENU_ITEMS),
    }[name]
    return VersionedTable(spark, path, schema.names, lambda rows: version_history(rows, keys))


def _arrived_now() -> Column:
    return -F.unix_micros(F.current_timestamp())


def fold_orders(table: VersionedTable, versions: DataFrame, batch_id: int | str) -> None:
    """Add the valid orders of one batch of versions to the order fact."""
    candidates = silver.order_candidates(versions).withColumn(EARLINESS, _arrived_now())
    table.fold(candidates, f"batch-{batch_id}")


def fold_lines(table: VersionedTable, versions: DataFrame, batch_id: int | str) -> None:
    """Add the valid lines of one batch of order versions to the line fact."""
    candidates = silver.line_candidates(versions).withColumn(EARLINESS, _arrived_now())
    table.fold(candidates, f"batch-{batch_id}")


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the stream that a checkpoint belongs to; it outlives restarts."""
    return spark.read.schema("id string").json(posixpath.join(checkpoint, "metadata")).first().id


def start_fold(
    stream: DataFrame, fold: Callable[[DataFrame, str], object], checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Run `fold(batch, batch_name)` for every micro-batch, restartable from `checkpoint`.

    A batch that comes again has the same name; no batch of another checkpoint has it.
    """
    writer = stream.writeStream.foreachBatch(lambda df, i: fold(df, f"{stream_id(df.sparkSession, checkpoint)}-{i}")).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_fact_orders(versions: DataFrame, table: VersionedTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the order fact from a stream of order versions."""
    return start_fold(versions, lambda df, bid: fold_orders(table, df, bid), checkpoint, available_now)


def start_fact_order_items(versions: DataFrame, table: VersionedTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the line fact from a stream of order versions."""
    return start_fold(versions, lambda df, bid: fold_lines(table, df, bid), checkpoint, available_now)


def start_dimension(changes: DataFrame, table: VersionedTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain one dimension history from a stream of extract rows."""
    return start_fold(changes, lambda df, bid: table.fold(df, f"batch-{bid}"), checkpoint, available_now)


def fact_view(table: VersionedTable, columns) -> DataFrame:
    """The fact as a batch job returns it; a version keeps the time at which it first came."""
    return table.read().select(*columns, F.timestamp_micros(-F.col(EARLINESS)).alias("_ingestion_timestamp"))


def _append(rows: DataFrame, target: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Append a stream to a folder of files. The sink records each committed batch, so a restart or a replay adds no copies."""
    writer = rows.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.outputMode("append").start()


def start_fact_reviews(
    reviews: DataFrame, replies: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append accepted reviews as they arrive; replies are a static table joined per batch."""
    return _append(fact_reviews(reviews, replies).select(*REVIEW_FACT_COLUMNS), target, checkpoint, available_now)


def start_matched_reviews(reviews: DataFrame, replies: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every review once both it and the reply to its version have arrived, in either order.

    `accepted` tells whether the review rules pass. There is no time limit: reviews and replies wait in the
    stream's state, which lives in RocksDB and so may outgrow memory. Reviews that never get a reply stay there.
    """
    for key, value in JOIN_STATE.items():
        reviews.sparkSession.conf.set(key, value)
    replies = replies.where("review_id IS NOT NULL AND review_last_updated IS NOT NULL")
    matched = attach_analysis(reviews, replies, "inner", ("last_updated",)).withColumn("accepted", passes_all(REVIEW_RULES))
    return _append(matched.select(*REVIEW_FACT_COLUMNS, "last_updated", "accepted"), target, checkpoint, available_now)


def review_states(reviews: DataFrame, matched: DataFrame) -> DataFrame:
    """All landed reviews with what became of them: accepted, rejected, or still waiting for a reply."""
    columns = ["review_id", "last_updated", "restaurant_id", "rating"]
    state = F.when(F.col("accepted"), "accepted").otherwise("rejected").alias("state")
    waiting = reviews.join(matched.select("review_id", "last_updated").distinct(), ["review_id", "last_updated"], "left_anti")
    return matched.select(*columns, "sentiment", state).unionByName(waiting.select(*columns, F.lit(None).cast("string").alias("sentiment"), F.lit("waiting").alias("state")))


def start_scored_reviews(reviews: DataFrame, model: PipelineModel, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every rated review as it arrives, analysed by a stored model."""
    return _append(analysed(model, reviews.where("rating > 0")), target, checkpoint, available_now)
