"""Order versions, validation and latest-state facts on small made-up rows."""

from decimal import Decimal

from rows import event_message, event_value, extract_row, extracts, lines_json, messages

from brasserie.operators.orders import order_versions
from brasserie.operators.quality import ORDER_RULES, rule_report
from brasserie.plans import silver


def _facts(spark, hist_rows, msg_rows=()):
    hist = extracts(spark, *hist_rows)
    msgs = messages(spark, *msg_rows) if msg_rows else messages(spark, event_message(0, None)).limit(0)
    v = order_versions(hist, msgs)
    return v, silver.fact_orders(v), silver.fact_order_items(v)


def test_bad_payloads_never_reach_the_facts(spark):
    hist = [
        extract_row("A", items='[{"item_id": "I1", "name": "So'),
        extract_row("B", items=None),
        extract_row("C", items="[]"),
    ]
    hist[1] = hist[1][:5] + (None,) + hist[1][6:]
    msgs = [event_message(0, '{"order_id": "E1", "order_ti'), event_message(1, None)]
    v, fo, fi = _facts(spark, hist, msgs)
    assert v.count() == 5
    assert fo.count() == 0 and fi.count() == 0
    counts = {r.order_id: r.items_count for r in v.collect()}
    assert counts["A"] is None and counts["B"] is None and counts["C"] == 0


def test_order_rules_do_not_parse_json_again(spark):
    v = order_versions(extracts(spark, extract_row("A")), messages(spark, event_message(0, event_value("E1"))), with_lines=False)
    plan = silver.fact_orders(v)._jdf.queryExecution().optimizedPlan().toString()
    filters = [step for step in plan.splitlines() if "Filter" in step]
    assert filters and not [f for f in filters if "variant" in f or "json" in f]


def test_amount_too_large_is_rejected_without_failing(spark):
    msgs = [event_message(0, event_value("E1", total=123456789012.5)), event_message(1, event_value("E2", total=1.005))]
    v, fo, _ = _facts(spark, [], msgs)
    amounts = {r.order_id: r.total_amount for r in v.collect()}
    assert amounts["E1"] is None and amounts["E2"] == Decimal("1.01")
    assert [r.order_id for r in fo.collect()] == ["E2"]


def test_status_rules_compare_lower_case_and_keep_values(spark):
    hist = [
        extract_row("A", order_status="received"),
        extract_row("B", order_status="COMPLETED"),
        extract_row("C", order_status=None),
    ]
    _, fo, _ = _facts(spark, hist)
    assert [(r.order_id, r.order_status) for r in fo.collect()] == [("B", "COMPLETED")]


def test_zero_quantity_line_dropped_but_counted(spark):
    items = lines_json(("I1", "Soup", 0, 5.0), ("I2", "Rice", 1, 4.0))
    _, fo, fi = _facts(spark, [extract_row("A", items=items, total_amount="4.00")])
    assert fo.first().items_count == 2
    assert [r.item_id for r in fi.collect()] == ["I2"]


def test_latest_version_wins_whatever_the_arrival_order(spark):
    rows = [
        extract_row("A", order_status="preparing", last_updated="2025-03-07 12:02:00"),
        extract_row("A", order_status="ready", last_updated="2025-03-07 12:01:00"),
        extract_row("A", order_status="preparing", last_updated="2025-03-07 12:02:00"),
    ]
    _, fo, _ = _facts(spark, rows)
    got = fo.collect()
    assert len(got) == 1 and str(got[0].last_updated) == "2025-03-07 12:02:00"


def test_invalid_newer_version_keeps_the_older_one(spark):
    rows = [
        extract_row("A", order_status="ready", last_updated="2025-03-07 12:01:00"),
        extract_row("A", order_status="received", last_updated="2025-03-07 12:09:00"),
    ]
    _, fo, _ = _facts(spark, rows)
    assert [r.order_status for r in fo.collect()] == ["ready"]


def test_event_wins_a_tie_with_the_extract(spark):
    hist = [extract_row("O1", order_status="ready", last_updated="2025-11-02 10:00:00")]
    msgs = [event_message(0, event_value("O1", last_updated="2025-11-02T10:00:00Z", order_status="delivered"))]
    _, fo, _ = _facts(spark, hist, msgs)
    assert [r.order_status for r in fo.collect()] == ["delivered"]


def test_removed_line_stays_in_the_line_fact(spark):
    rows = [
        extract_row("A", items=lines_json(("I1", "Soup", 1, 5.0), ("I2", "Rice", 1, 4.0)), last_updated="2025-03-07 12:01:00"),
        extract_row("A", items=lines_json(("I1", "Soup", 2, 5.0)), last_updated="2025-03-07 12:02:00"),
    ]
    _, _, fi = _facts(spark, rows)
    got = {r.item_id: r.quantity for r in fi.collect()}
    assert got == {"I1": 2, "I2": 1}


def test_weekend_boundary_and_calendar_columns(spark):
    rows = [
        extract_row("FRI", order_timestamp="2025-03-07 23:59:59"),
        extract_row("SAT", order_timestamp="2025-03-08 00:00:00"),
        extract_row("NUL", order_timestamp=None),
    ]
    v, _, _ = _facts(spark, rows)
    got = {r.order_id: (r.day_of_week, r.is_weekend, r.order_hour) for r in v.collect()}
    assert got["FRI"] == ("Friday", False, 23)
    assert got["SAT"] == ("Saturday", True, 0)
    assert got["NUL"] == (None, False, None)


def test_rule_report_counts_every_failure(spark):
    rows = [
        extract_row("A", order_status=None, payment_method="voucher"),
        extract_row("B"),
        extract_row(None, customer_id=None),
    ]
    v, _, _ = _facts(spark, rows)
    report = {r.rule: (r.failed, r.evaluated, r.passed_all) for r in rule_report(v, ORDER_RULES).collect()}
    assert report["valid_order_status"] == (1, 3, 1)
    assert report["valid_payment_method"] == (1, 3, 1)
    assert report["valid_order_id"] == (1, 3, 1)
    assert report["valid_customer_id"] == (1, 3, 1)


def test_unreadable_messages_get_the_first_reason_that_applies(spark):
    from brasserie.sources.events import unparsed_messages

    msgs = messages(
        spark,
        event_message(0, None),
        event_message(1, '{"order_id": "X", "items": ['),
        event_message(2, "[1, 2]"),
        event_message(3, event_value(None)),
        event_message(4, event_value("B", last_updated="yesterday")),
        event_message(5, event_value("C")),
        event_message(6, event_value("D", order_timestamp=None)),
    )
    got = {r.offset: r.reason for r in unparsed_messages(msgs).collect()}
    assert got == {0: "null_value", 1: "malformed_json", 2: "malformed_json", 3: "missing_order_id", 4: "bad_timestamp"}
