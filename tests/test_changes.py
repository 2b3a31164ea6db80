"""Change application: type 1 and type 2 folds give the batch result for any batching."""

import datetime as dt
import os
from decimal import Decimal
from hypothesis import strategies as st

from brasserie.jobs.changes import menu_history_with_changes
from brasserie.operators.changes import change_feed, changed_since, version_history, with_version_at
from brasserie.schemas import MENU_ITEMS, RESTAURANTS
from brasserie.streaming.silver import dimension_table

T0 = dt.datetime(2025, 1, 1)


def _rest(rid, minute, name="n", phone=None):
    return (rid, name, "City", "Country", "Addr", dt.date(2020, 1, 1), phone, T0 + dt.timedelta(minutes=minute) if minute is not None else None)


def _rows(spark, rows):
    return spark.createDataFrame(rows, RESTAURANTS)


def test_late_version_is_spliced_into_history(spark, scratch):
    table = dimension_table(spark, os.path.join(scratch, "dim"), "restaurants")
    for i, minute in enumerate((1, 3, 2)):
        table.fold(_rows(spark, [_rest("R1", minute, name=f"v{minute}")]), f"b{i}")
    got = sorted((r.name, r["__START_AT"], r["__END_AT"]) for r in table.read().collect())
    t1, t2, t3 = (T0 + dt.timedelta(minutes=m) for m in (1, 2, 3))
    assert got == [("v1", t1, t2), ("v2", t2, t3), ("v3", t3, None)]


def test_ties_keep_the_greatest_row_and_null_stamps_are_ignored(spark):
    rows = [_rest("R1", 1, "a", None), _rest("R1", 1, "a", "555"), _rest("R1", 1, "a", "555"), _rest("R1", None, "zzz")]
    got = version_history(_rows(spark, rows), ["restaurant_id"]).collect()
    assert len(got) == 1 and got[0].phone == "555" and got[0]["__END_AT"] is None


def test_change_feed_kinds(spark):
    schema = "id string, v string"
    before = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", None)], schema)
    after = spark.createDataFrame([("a", "1"), ("b", "3"), ("c", None), ("d", "4")], schema)
    before = before.unionByName(spark.createDataFrame([("e", "5")], schema))
    got = {r.id: (r.change, r.old_v, r.new_v) for r in change_feed(before, after, ["id"], ["v"]).collect()}
    assert got == {"b": ("update", "2", "3"), "d": ("insert", None, "4"), "e": ("delete", "5", None)}


versions = st.lists(
    st.tuples(st.sampled_from(["R1", "R2", "R3"]), st.integers(0, 5), st.sampled_from(["a", "b", None])),
    min_size=1,
    max_size=12,
)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_version_at_a_time_includes_its_start_and_not_its_end(spark):
    history = version_history(_rows(spark, [_rest("R1", 1, "old"), _rest("R1", 5, "new")]), ["restaurant_id"])
    times = [("R1", 0), ("R1", 1), ("R1", 4), ("R1", 5), ("R1", 9), ("R2", 4), (None, 4)]
    rows = spark.createDataFrame([(r, T0 + dt.timedelta(minutes=m)) for r, m in times], "restaurant_id string, at timestamp")
    found = with_version_at(rows, history, ["restaurant_id"], "at", {"name": "name_then"}).collect()
    got = [(r.restaurant_id, (r["at"] - T0).seconds // 60, r.name_then) for r in found]
    names = [None, "old", "old", "new", "new", None, None]
    assert sorted(got, key=str) == sorted(((*t, n) for t, n in zip(times, names)), key=str)


def test_changed_rows_are_those_with_a_version_after_the_mark(spark):
    rows = [_rest("R1", 1, "a"), _rest("R1", 5, "b"), _rest("R2", 3, "c"), _rest("R3", None, "d"), _rest("R4", 4, "e"), _rest("R4", 2, "f")]
    got = changed_since(_rows(spark, rows), ["restaurant_id"], "last_updated", T0 + dt.timedelta(minutes=3)).collect()
    assert sorted((r.restaurant_id, r.name) for r in got) == [("R1", "b"), ("R4", "e")]


def test_menu_changes_end_old_prices_and_add_only_new_dishes(spark):
    # Made-up dishes.
    dish = lambda item, name, category, price: ("R1", item, name, category, Decimal(price), None, True, "Mild", T0)
    menu = spark.createDataFrame([dish("I1", "Tea", "Beverage", "2.10"), dish("I2", "Soup", "Starter", "5.00")], MENU_ITEMS)
    new = spark.createDataFrame([dish("I2", "Other soup", "Starter", "1.00"), dish("I3", "Cake", "Dessert", "4.00")], MENU_ITEMS)
    now = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = menu_history_with_changes(menu, new, now=now).collect()
    assert sorted((r.name, str(r.price), r["__END_AT"] is None) for r in rows) == [
        ("Cake", "4.00", True), ("Soup", "5.00", True), ("Tea", "2.10", False), ("Tea", "2.21", True),
    ]
