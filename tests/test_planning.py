"""Price list, demand forecast and baskets against plain computations; small rows are made up for the test."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from conftest import data_dir

from brasserie.jobs import planning
from brasserie.jobs.inputs import Inputs
from brasserie.operators.common import tasks_for
from brasserie.plans import forecasts, order_views

OPEN = "restaurant_id string, __END_AT timestamp"
MENU = "restaurant_id string, item_id string, price decimal(10,2), __END_AT timestamp"


def test_every_open_restaurant_gets_a_price_for_every_item(spark):
    """S sells one item only, N none, X has no open row, and nobody has a price for i3."""
    closed, prices = dt.datetime(2025, 1, 1), [("R", "i1", "10.00"), ("R", "i2", "4.05"), ("S", "i1", "12.01"), ("X", "i2", "5.00"), ("R", "i3", None)]
    menu = spark.createDataFrame([(r, i, p and Decimal(p), None) for r, i, p in prices] + [("N", "old", Decimal(1), closed)], MENU)
    places = spark.createDataFrame([("R", None), ("S", None), ("N", None), ("X", closed)], OPEN)
    up = lambda x, places: None if x is None else Decimal(x).quantize(Decimal(places), ROUND_HALF_UP)
    base, factor, want = {"i3": None}, {"N": Decimal(1)}, []
    for item in ("i1", "i2"):
        found = [Decimal(p) for _, i, p in prices if i == item]
        base[item] = up(sum(found) / len(found), "0.01")
    for place in ("R", "S"):
        ratios = [Decimal(p) / base[i] for r, i, p in prices if r == place and p]
        factor[place] = up(sum(ratios) / len(ratios), "0.0001")
    for place in ("N", "R", "S"):
        want += [(place, i, b, factor[place], up(b and b * factor[place], "0.01")) for i, b in base.items()]
    assert sorted(map(tuple, order_views.price_list(places, menu).collect())) == sorted(want)


def test_forecast_beats_repeating_the_last_week(spark):
    orders = Inputs(spark, data_dir("sf0.01")).fact_orders
    known = orders.where("order_date <= '2025-12-02'")
    got = planning.demand_forecast(spark, data_dir("sf0.01"))
    assert got.count() == 28 * known.select("restaurant_id").distinct().count() and got.where("expected_orders IS NULL OR expected_orders < 0").count() == 0
    assert sorted(got.collect()) == sorted(forecasts.demand_forecast(known, planning.LAST_DAY).collect())
    tested = forecasts.backtest(orders, {"new": got, "plain": forecasts.repeated_week(orders, planning.LAST_DAY)})
    errors = {r.forecast: r.squared_error for r in tested.collect()}
    assert errors["new"] <= 0.8 * errors["plain"]


def test_pairs_of_dishes(spark):
    lines = spark.createDataFrame([("1", "a"), ("1", "b"), ("1", "a"), ("2", "b"), ("2", "a"), ("2", "c"), ("3", "a"), ("4", "a"), ("4", "b")], "order_id string, item_id string")
    orders = spark.createDataFrame([("1",), ("2",), ("3",)], "order_id string")
    got = sorted(map(tuple, forecasts.dishes_together(lines, orders).collect()))
    assert got == [("a", "b", 2, 3, 2, 1.0), ("a", "c", 1, 3, 1, 1.0), ("b", "c", 1, 2, 1, 1.5)]


def test_pairs_are_made_in_as_many_tasks_as_the_lines_need(spark, monkeypatch):
    lines = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "b"), ("2", "a")], "order_id string, item_id string")
    monkeypatch.setattr(forecasts, "tasks_for", lambda df: tasks_for(df, 1) + 33)
    got = forecasts.dishes_together(lines, lines.select("order_id").distinct())
    assert "hashpartitioning(order_id#" in (plan := got._jdf.queryExecution().executedPlan().toString()) and f", {tasks_for(lines, 1) + 33}), REPARTITION_BY_NUM" in plan
    assert tasks_for(spark.range(1000), 10) == 100 and [tuple(r) for r in got.collect()] == [("a", "b", 2, 2, 2, 1.0)]
