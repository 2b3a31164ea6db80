"""Texts that look like an order or a reply but are not; all are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F
from rows import event_message, event_value, messages

from brasserie.operators import json_text
from brasserie.operators.orders import parse_items, parse_order_events
from brasserie.sources.events import unparsed_messages


@pytest.mark.parametrize("text", ['{"a":1} Hope this helps!', '{"a":1},{"a":2}', '{"a":1}} x', '{"a":1},"b":{}', '{"a":1', "", "null and void", '{"a":1},7] and more prose', '{"a":1},"end-of-value"'])
def test_text_beyond_one_value_is_no_document(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(json_text.document(F.col("t")).isNull()).first()[0]


@pytest.mark.parametrize("text", ['[{"item_id":"I1"}] and more', '[{"item_id":"I1"}],"x":[]', '{"item_id":"I1"}', "[", '["x","y"] z', '[{"item_id":"I1"}],7] and more prose'])
def test_text_beyond_one_list_has_no_lines(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(parse_items(F.col("t")).alias("l")).first().l is None


def test_whole_values_are_read(spark):
    texts = ['{"a":1}', ' [1, "end-of-value"] ', "null", '"x"']
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(F.to_json(json_text.document(F.col("t"))).alias("j"), parse_items(F.lit('[{"item_id":"I1"}]')).alias("l")).collect()
    assert [r.j for r in got] == ['{"a":1}', '[1,"end-of-value"]', "null", '"x"'] and got[0].l[0].item_id == "I1"


def test_wrong_types_and_loose_times_are_null_and_reported(spark):
    values = [
        event_value(order_id=123),
        event_value(last_updated="10:00"),
        event_value(last_updated=1760000000),
        event_value(last_updated="2025-11-02"),
        json.dumps(event_value()) + " trailing",
        event_value(items=["x", "y"], total="20"),
        event_value(),
    ]
    sent = messages(spark, *(event_message(i, value) for i, value in enumerate(values)))
    got = {r.offset: r for r in parse_order_events(sent, ("offset",)).collect()}
    assert got[0].order_id is None and got[0].customer_id == "C1"
    assert [got[i].last_updated for i in (1, 2, 3)] == [None] * 3
    assert got[4].order_id is None and got[4].total_amount is None
    assert got[5]["items"] is None and got[5].total_amount is None
    assert got[6]["items"][0].quantity == 2 and got[6].last_updated is not None
    reasons = {r.offset: r.reason for r in unparsed_messages(sent).collect()}
    assert reasons == {0: "missing_order_id", 1: "bad_timestamp", 2: "bad_timestamp", 3: "bad_timestamp", 4: "malformed_json"}
