"""Streams over landed files: restart from the checkpoint, replays, and the date refresh."""

import datetime as dt
import json
import os
from pathlib import Path
from rows import event_message, event_value, extract_row, extracts, messages

from brasserie.operators.orders import order_versions
from brasserie.operators.reviews import fact_reviews
from brasserie.plans import silver
from brasserie.schemas import RESTAURANTS, REVIEW_REPLIES, REVIEWS
from brasserie.sources.events import read_landed_messages
from brasserie.sources.tables import stream_table
from brasserie.streaming import silver as stream_silver


def _run(query):
    query.awaitTermination()
    query.stop()


def test_order_fact_stream_equals_batch_after_restart_and_replay(spark, scratch):
    land_h, land_e = os.path.join(scratch, "h"), os.path.join(scratch, "e")
    table = stream_silver.fact_orders_table(spark, os.path.join(scratch, "fact"))
    checkpoint = os.path.join(scratch, "cp")
    first = [extract_row("A", order_status="ready", last_updated="2025-03-07 12:05:00"), extract_row("B")]
    second = [extract_row("A", order_status="preparing", last_updated="2025-03-07 12:01:00")]
    msgs = [event_message(0, event_value("B", last_updated="2025-03-07T12:05:00Z", order_status="delivered"))]

    def start():
        v = stream_silver.order_versions_stream(
            stream_table(spark, land_h, "historical_orders"), read_landed_messages(spark, land_e)
        )
        return stream_silver.start_fact_orders(v, table, checkpoint)

    extracts(spark, *first).write.mode("append").parquet(land_h)
    messages(spark, event_message(9, None)).write.mode("append").parquet(land_e)
    _run(start())
    extracts(spark, *second).write.mode("append").parquet(land_h)
    messages(spark, *msgs).write.mode("append").parquet(land_e)
    _run(start())
    batch_table = stream_silver.fact_view(table, silver.FACT_ORDER_COLUMNS).drop("_ingestion_timestamp").collect()
    # the same batch folded again changes nothing
    v_all = order_versions(extracts(spark, *first, *second), messages(spark, *msgs, event_message(9, None)))
    stream_silver.fold_orders(table, v_all, 99)
    again = stream_silver.fact_view(table, silver.FACT_ORDER_COLUMNS).drop("_ingestion_timestamp").collect()
    want = silver.fact_orders(v_all).select(*silver.FACT_ORDER_COLUMNS).collect()
    assert sorted(batch_table) == sorted(want) == sorted(again)
    assert {r.order_id: r.order_status for r in want} == {"A": "ready", "B": "delivered"}


def _versions(spark, *rows):
    return order_versions(extracts(spark, *rows), messages(spark, event_message(9, None)))


def test_a_batch_that_comes_again_after_a_stop_changes_nothing(spark, scratch):
    table = stream_silver.fact_orders_table(spark, os.path.join(scratch, "fact"))
    stream_silver.fold_orders(table, _versions(spark, extract_row("A"), extract_row("B")), 0)
    before = sorted(stream_silver.fact_view(table, silver.FACT_ORDER_COLUMNS).collect())
    files = sorted(os.listdir(os.path.join(scratch, "fact", "_batch=batch-0")))
    stream_silver.fold_orders(table, _versions(spark, extract_row("A"), extract_row("B")), 0)
    assert sorted(os.listdir(os.path.join(scratch, "fact", "_batch=batch-0"))) == files
    # A stop while the batch's files were moved into place leaves no marker of success.
    os.remove(os.path.join(scratch, "fact", "_batch=batch-0", "_SUCCESS"))
    stream_silver.fold_orders(table, _versions(spark, extract_row("A"), extract_row("B")), 0)
    assert sorted(stream_silver.fact_view(table, silver.FACT_ORDER_COLUMNS).collect()) == before
    rewritten = table.rewrite(os.path.join(scratch, "fact-2"))
    assert sorted(stream_silver.fact_view(rewritten, silver.FACT_ORDER_COLUMNS).collect()) == before


def test_late_versions_reach_a_merged_history(spark, scratch):
    table = stream_silver.dimension_table(spark, os.path.join(scratch, "dim"), "restaurants")
    at = lambda minute: dt.datetime(2025, 3, 7, 12, minute)
    version = lambda minute: spark.createDataFrame([("R1", f"v{minute}", "City", None, None, None, None, at(minute))], RESTAURANTS)
    for minute in (1, 3, 2):
        table.fold(version(minute), f"b{minute}")
        assert table.merge(after=1)
    assert [(r.name, r["__END_AT"]) for r in table.read().orderBy("last_updated").collect()] == [("v1", at(2)), ("v2", at(3)), ("v3", None)]


def test_two_streams_feed_one_table(spark, scratch):
    """Each stream counts its batches from 0; a replayed one still changes nothing."""
    table = stream_silver.fact_orders_table(spark, os.path.join(scratch, "fact"))
    for name in ("A", "B"):
        land = os.path.join(scratch, name)
        extracts(spark, extract_row(name)).write.parquet(os.path.join(land, "h"))
        messages(spark, event_message(9, None)).write.parquet(os.path.join(land, "e"))
        for _ in range(2):
            versions = stream_silver.order_versions_stream(stream_table(spark, os.path.join(land, "h"), "historical_orders"), read_landed_messages(spark, os.path.join(land, "e")))
            _run(stream_silver.start_fact_orders(versions, table, os.path.join(land, "cp")))
            for marker in ("0", ".0.crc"):
                os.remove(os.path.join(land, "cp", "commits", marker))
    assert sorted(r.order_id for r in table.rows().collect()) == ["A", "B"]


def test_replies_that_land_late_or_first_find_their_review(spark, scratch):
    """Reviews and replies are made up; the reply to A lands a run later, that to B a run earlier, C gets none."""
    at = dt.datetime(2025, 1, 1, 12)
    review = lambda name, rating=4: spark.createDataFrame([(name, "O", "C", "R", "fine", rating, at, at)], REVIEWS)
    reply = lambda name, text: spark.createDataFrame([(name, at, "m", at, text)], REVIEW_REPLIES)
    good = json.dumps({"sentiment": "positive"})
    runs = [(review("A"), reply("B", good)), (review("B").union(review("C")).union(review("B")), reply("A", good)), (review("D", 0), reply("D", good)), (review("E"), reply("E", "no idea"))]
    land = {name: os.path.join(scratch, name) for name in ("reviews", "review_replies")}
    target = os.path.join(scratch, "matched")
    for rows in runs:
        for df, path in zip(rows, land.values(), strict=True):
            df.write.mode("append").parquet(path)
        _run(stream_silver.start_matched_reviews(*(stream_table(spark, path, name) for name, path in land.items()), target, os.path.join(scratch, "cp")))
    reviews, replies, matched = spark.read.parquet(land["reviews"]), spark.read.parquet(land["review_replies"]), spark.read.parquet(target)
    got = stream_silver.review_states(reviews, matched).collect()
    assert sorted((r.review_id, r.state, r.sentiment) for r in got) == [
        ("A", "accepted", "positive"), ("B", "accepted", "positive"), ("B", "accepted", "positive"), ("C", "waiting", None), ("D", "rejected", "positive"), ("E", "rejected", None),
    ]
    columns = stream_silver.REVIEW_FACT_COLUMNS
    assert sorted(matched.where("accepted").select(*columns).collect()) == sorted(fact_reviews(reviews, replies).select(*columns).collect())


def test_a_limit_in_bytes_takes_many_small_files_at_once(spark, scratch):
    land = os.path.join(scratch, "h")
    for name in "ABCD":
        extracts(spark, extract_row(name)).coalesce(1).write.mode("append").parquet(land)
    for limit, batches in ((1, 4), (1 << 20, 1)):
        seen = []
        rows = stream_table(spark, land, "historical_orders", max_bytes_per_trigger=limit)
        _run(stream_silver.start_fold(rows, lambda df, name, seen=seen: seen.append(df.count()), os.path.join(scratch, f"cp{limit}")))
        assert sum(seen) == 4 and sum(n > 0 for n in seen) == batches


def test_joined_streams_keep_one_state_store_per_partition(spark, scratch):
    """The review and its reply are made up."""
    at, land = dt.datetime(2025, 1, 1, 12), {name: os.path.join(scratch, name) for name in ("reviews", "review_replies")}
    spark.createDataFrame([("A", "O", "C", "R", "fine", 4, at, at)], REVIEWS).write.parquet(land["reviews"])
    spark.createDataFrame([("A", at, "m", at, json.dumps({"sentiment": "positive"}))], REVIEW_REPLIES).write.parquet(land["review_replies"])
    checkpoint = os.path.join(scratch, "cp")
    _run(stream_silver.start_matched_reviews(*(stream_table(spark, path, name) for name, path in land.items()), os.path.join(scratch, "matched"), checkpoint))
    first = Path(checkpoint, "state", "0", "0")
    assert first.is_dir() and not [p for p in first.iterdir() if p.is_dir() and p.name[0] != "_"]
