"""Round trips and laws: CSV, event encoding, event conforming, masking, sampling, dish lists."""

import datetime as dt
import json
import os
from decimal import ROUND_HALF_UP, Decimal

from conftest import data_dir
from pyspark.sql import functions as F
from rows import event_message, event_value, extract_row, extracts, lines_json, messages

from brasserie.jobs import dashboards, exports
from brasserie.operators.exports import read_csv, write_csv
from brasserie.operators.masking import mask_columns
from brasserie.operators.orders import parse_items, parse_order_events
from brasserie.plans.order_views import dish_lists, price_list, review_order_sample
from brasserie.schemas import CUSTOMERS, HISTORICAL_ORDERS
from brasserie.sources.events import conform_to_extract, encode_orders
from brasserie.sources.tables import read_table


def _tricky_rows():
    # Made-up rows with commas, quotes, line breaks, padding, Unicode, empty strings and nulls.
    return [
        extract_row("A", items=lines_json(("I1", 'Soup, "hot"', 1, 2.0)), customer_id="  padded  "),
        extract_row("B", order_type="", payment_method=None, items="line one\nline two"),
        extract_row("C", restaurant_id="Crème brûlée ✓", order_timestamp=None),
        extract_row("C", restaurant_id="Crème brûlée ✓", order_timestamp=None),
    ]


def _multiset(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_csv_round_trip_keeps_everything(spark, scratch):
    df = extracts(spark, *_tricky_rows())
    path = os.path.join(scratch, "csv")
    write_csv(df, path, order_by=("order_timestamp", "order_id"))
    back = read_csv(spark, path, HISTORICAL_ORDERS)
    assert _multiset(back) == _multiset(df)


def test_csv_files_stay_small_enough_to_be_read_whole(spark, scratch):
    df = extracts(spark, *_tricky_rows()).coalesce(1)
    path = os.path.join(scratch, "csv")
    write_csv(df, path, order_by=("order_id",), rows_per_file=1)
    back = read_csv(spark, path, HISTORICAL_ORDERS)
    assert len(back.inputFiles()) >= 4 and _multiset(back) == _multiset(df)


def test_csv_bad_cell_becomes_null(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as f:
        f.write(",".join(HISTORICAL_ORDERS.names) + "\n")
        f.write("O1,not a time,R1,C1,delivery,[],12.5x,card,completed,2025-01-01T00:00:00.000000Z\n")
    row = read_csv(spark, path, HISTORICAL_ORDERS).first()
    assert row.order_id == "O1" and row.order_timestamp is None and row.total_amount is None


def test_encoded_events_parse_back_to_the_extract_values(spark):
    rows = [
        extract_row("A", order_timestamp="2025-03-07 12:00:00.123456"),
        extract_row("B", items='[{"item_id": "I1", "na', customer_id=None),
    ]
    df = extracts(spark, *rows)
    enc = encode_orders(df)
    decoded = parse_order_events(enc.selectExpr("CAST(value AS BINARY) AS value"))
    got = {r.order_id: r for r in decoded.collect()}
    assert str(got["A"].order_timestamp) == "2025-03-07 12:00:00.123456"
    assert got["A"].items[0].unit_price == 10.0 and got["A"].total_amount == 20.0
    assert got["B"].items is None and got["B"].customer_id is None
    raw = json.loads(enc.filter("key = 'B'").first().value)
    assert "customer_id" in raw and raw["customer_id"] is None and raw["order_timestamp"].endswith("Z")


def test_conformed_events_keep_line_values(spark):
    msgs = messages(
        spark,
        event_message(0, event_value("E1", total=46.699999999999996, items=[
            {"item_id": "I1", "name": "Stew", "category": "Main", "quantity": 3, "unit_price": 15.566666666, "subtotal": 46.7}
        ])),
        event_message(1, event_value("E2", total=1e12)),
        event_message(2, None),
    )
    out = {r.order_id: r for r in conform_to_extract(msgs).collect()}
    assert out["E1"].total_amount == Decimal("46.70") and out["E2"].total_amount is None
    line = spark.createDataFrame([(out["E1"].items,)], "items string").select(parse_items("items").alias("l")).first().l[0]
    assert (line.unit_price, line.subtotal, line.quantity) == (Decimal("15.57"), Decimal("46.70"), 3)
    assert conform_to_extract(msgs).schema == HISTORICAL_ORDERS


def test_masks_hide_values_but_keep_equality_and_domains(spark):
    rows = [
        ("C1", "Ann Lee", "Ann.Lee@example.com", "555-1234", "X", dt.date(2020, 1, 1), None),
        ("C2", "Ann Lee", "ann.lee@example.com", "555-1234", "X", dt.date(2020, 1, 1), None),
        ("C3", None, "no-at-sign", None, "X", dt.date(2020, 1, 1), None),
    ]
    rows += [(i, None, email, None, "X", None, None) for i, email in (("C4", "a\nb@x@example.com"), ("C5", "a\nc@x@example.com"))]
    df = spark.createDataFrame(rows, CUSTOMERS)
    m = {r.customer_id: r for r in mask_columns(df, "salt").collect()}
    assert m["C1"].name == m["C2"].name and m["C1"].phone == m["C2"].phone
    assert m["C1"].email != m["C2"].email and m["C1"].email.endswith("@example.com")
    assert m["C4"].email != m["C5"].email and m["C4"].email.count("@") == 1 and m["C4"].email.endswith("@example.com")
    assert m["C3"].name is None and m["C3"].phone is None and "@" not in m["C3"].email
    for orig, masked in (("Ann Lee", m["C1"].name), ("555-1234", m["C1"].phone), ("Ann.Lee", m["C1"].email.split("@")[0])):
        assert all(orig[i : i + 4] not in masked for i in range(max(1, len(orig) - 3)))


def test_review_sample_is_repeatable_and_about_a_third(spark):
    d = data_dir("sf0.01")
    facts = dashboards.Inputs(spark, d).fact_orders
    a = review_order_sample(facts).collect()
    b = review_order_sample(facts.repartition(3)).collect()
    assert sorted(a) == sorted(b)
    frac = len(a) / facts.count()
    assert abs(frac - 0.35) <= 0.06


def test_dish_list_formats(spark):
    rows = [
        extract_row("ONE", items=lines_json(("I1", "Soup", 1, 1.0))),
        extract_row("TWO", items=lines_json(("I1", "Soup", 1, 1.0), ("I2", "Rice", 1, 1.0))),
        extract_row("THREE", items=lines_json(("I1", "Soup", 1, 1.0), ("I2", "Rice", 1, 1.0), ("I1", "Soup", 1, 1.0))),
        extract_row("EMPTY", items="[]"),
        extract_row("NULLNAME", items='[{"item_id": "I1", "name": null, "quantity": 1}]'),
        extract_row("OLD", items=lines_json(("I1", "Soup", 1, 1.0)), last_updated="2025-01-01 00:00:00"),
        extract_row("OLD", items="[]", last_updated="2025-02-01 00:00:00"),
    ]
    got = {r.order_id: r.dishes for r in dish_lists(extracts(spark, *rows)).collect()}
    assert got == {"ONE": "Soup", "TWO": "Soup and Rice", "THREE": "Soup, Rice, and Soup", "NULLNAME": None}


def test_price_list_matches_a_direct_computation(spark):
    """Every open restaurant has a price for every item of the current menu."""
    inp = dashboards.Inputs(spark, data_dir("sf0.001"))
    got = {(r.restaurant_id, r.item_id): (r.base_price, r.factor, r.price) for r in price_list(inp.dim_restaurants, inp.dim_menu_items).collect()}
    menu = [r for r in inp.dim_menu_items.filter("__END_AT IS NULL").collect() if r.price is not None]
    places = {r.restaurant_id for r in inp.dim_restaurants.filter("__END_AT IS NULL").collect()}
    up = lambda x, places: Decimal(x).quantize(Decimal(places), rounding=ROUND_HALF_UP)
    mean = lambda found: sum(found) / len(found)
    base = {i: up(mean([r.price for r in menu if r.item_id == i]), "0.01") for i in {r.item_id for r in menu}}
    factor = {p: up(mean([r.price / base[r.item_id] for r in menu if r.restaurant_id == p]), "0.0001") for p in places}
    assert got == {(p, i): (b, factor[p], up(b * factor[p], "0.01")) for p in places for i, b in base.items()}


def test_export_job_reads_back_the_whole_extract(spark):
    d = data_dir("sf0.001")
    back = exports.export_orders_csv(spark, d)
    assert _multiset(back) == _multiset(read_table(spark, d, "historical_orders"))


def test_compaction_reduces_files_and_clusters_by_date(spark, scratch):
    d = data_dir("sf0.01")
    source = os.path.join(scratch, "landed")
    dashboards.Inputs(spark, d).fact_orders.repartition(12).write.parquet(source)
    target = os.path.join(scratch, "compacted")
    from brasserie.operators.exports import compact

    compact(spark.read.parquet(source), target, ("order_date", "restaurant_id"), 3)
    files = spark.read.parquet(target).inputFiles()
    assert len(files) == 3 < len(spark.read.parquet(source).inputFiles())
    ranges = sorted(
        spark.read.parquet(f).agg(F.min("order_date"), F.max("order_date")).first() for f in files
    )
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert _multiset(spark.read.parquet(target)) == _multiset(spark.read.parquet(source))


def test_masks_without_a_salt_differ_between_runs(spark):
    names = lambda: {r.name for r in exports.mask_customer_pii(spark, data_dir("sf0.001")).where("length(name) > 0").collect()}
    assert names() and not names() & names()
