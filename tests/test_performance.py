"""Rolling customer counts and the grid of files, against exact computations on the given tables."""

import datetime as dt

from conftest import data_dir
from pyspark.sql import functions as F

from brasserie.jobs import exports, performance
from brasserie.jobs.inputs import Inputs
from brasserie.operators.clustering import file_ranges, same_rows, write_grid
from brasserie.plans import active_customers


def test_customers_of_any_range_come_from_daily_rows(spark):
    orders = Inputs(spark, data_dir("sf0.01")).fact_orders
    by_day = {r.order_date: (r.n, set(r.customers)) for r in orders.groupBy("order_date").agg(F.count("*").alias("n"), F.collect_set("customer_id").alias("customers")).collect()}

    def exact(first, last):
        days = [by_day[d] for d in by_day if first <= d <= last]
        return sum(n for n, _ in days), len(set().union(*(c for _, c in days)))

    got = performance.rolling_active_customers(spark, data_dir("sf0.01")).collect()
    assert {(r.period_end, r.days) for r in got} == {(d, n) for d in by_day for n in (7, 28, 90)} and len(got) == 3 * len(by_day)
    for r in got:
        orders_in, customers = exact(r.period_end - dt.timedelta(days=r.days - 1), r.period_end)
        assert r.total_orders == orders_in and abs(r.approx_customers - customers) <= 0.05 * customers
    first, last = dt.date(2024, 3, 5), dt.date(2025, 6, 1)
    (total, customers), found = exact(first, last), active_customers.customers_between(active_customers.daily_customers(orders), first, last).first()
    assert found.total_orders == total and abs(found.approx_customers - customers) <= 0.05 * customers


def _share_read(files, low, high, values):
    total = sum(f.line_count for f in files)
    return sum(f.line_count for v in values for f in files if f[low] <= v <= f[high]) / total / len(values)


def test_lookups_by_date_and_by_restaurant_skip_files(spark):
    lines = Inputs(spark, data_dir("sf0.01")).fact_order_items
    files = exports.clustered_order_lines(spark, data_dir("sf0.01")).collect()
    assert sum(f.line_count for f in files) == lines.count()
    for column in ("order_date", "restaurant_id"):
        values = [r[0] for r in lines.select(column).distinct().collect()]
        assert _share_read(files, f"min_{column}", f"max_{column}", values) <= 0.5


def test_a_frequent_value_is_spread_over_files(spark, scratch):
    """Half of all rows have one place and one day; some have none."""
    rows = [(i, "hot", 0) if i % 2 else (i, None if i % 10 == 0 else f"p{i % 7}", i % 50) for i in range(8000)]
    df = spark.createDataFrame(rows, "id long, place string, day int")
    write_grid(df, f"{scratch}/grid", ("day", "place"), F.col("id"), 8)
    stored = spark.read.parquet(f"{scratch}/grid")
    assert same_rows(df, stored) and not same_rows(df, stored.where("id > 0"))
    assert max(f.line_count for f in file_ranges(stored, ("day", "place")).collect()) < 800


def test_an_empty_table_has_no_files_with_lines(spark, scratch):
    df = spark.createDataFrame([], "id long, place string, day int")
    write_grid(df, f"{scratch}/grid", ("day", "place"), F.col("id"), 4)
    assert file_ranges(spark.read.schema(df.schema).parquet(f"{scratch}/grid"), ("day", "place")).count() == 0
