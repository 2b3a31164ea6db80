"""Dashboard metrics that no SQL statement states exactly."""

from conftest import data_dir
from pyspark.sql import functions as F

from brasserie.jobs import gold


def test_approximate_daily_uniques_are_within_five_percent(spark):
    d = data_dir("sf0.01")
    approx = gold.approx_daily_uniques(spark, d)
    facts = gold.Inputs(spark, d).fact_orders
    exact = facts.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("customer_id").alias("c"),
        F.countDistinct("restaurant_id").alias("r"),
    )
    j = approx.join(exact, "order_date", "full_outer").collect()
    assert j and all(r.total_orders == r.n for r in j)
    assert all(abs(r.approx_customers - r.c) <= 0.05 * r.c for r in j)
    assert all(abs(r.approx_restaurants - r.r) <= 0.05 * r.r for r in j)
