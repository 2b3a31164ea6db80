"""Source audits on made-up rows: key conflicts, orphans and domain checks."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from brasserie.operators import audits as A
from brasserie.schemas import MENU_ITEMS

T = dt.datetime(2025, 1, 1)


def _menu(spark, rows):
    full = [(r, i, "Soup", "Starter", Decimal(p), None, True, spice, T) for r, i, p, spice in rows]
    return spark.createDataFrame(full, MENU_ITEMS)


def test_conflicts_need_distinct_rows_and_composite_keys_are_joined(spark):
    menu = _menu(
        spark,
        [("R1", "I1", "1.00", "Mild"), ("R1", "I1", "1.00", "Mild"), ("R1", "I2", "1.00", "Hot"), ("R1", "I2", "2.00", "Hot"), (None, "I3", "1.00", None)],
    )
    got = {(r.issue, r.key_value): r.row_count for r in A.key_violations(menu, "menu_items", ["restaurant_id", "item_id"]).collect()}
    assert got == {("conflicting_versions", "R1|I2"): 2, ("null_key", None): 1}


def test_null_children_are_not_orphans(spark):
    child = spark.createDataFrame([("R1",), ("R9",), ("R9",), (None,)], "restaurant_id string")
    parent = spark.createDataFrame([("R1",)], "restaurant_id string")
    got = [(r.relation, r.missing_value, r.row_count) for r in A.orphans(child, "menu_items", "restaurant_id", parent, "restaurant_id").collect()]
    assert got == [("menu_items.restaurant_id", "R9", 2)]


def test_null_passes_a_domain_check(spark):
    menu = _menu(spark, [("R1", "I1", "1.00", "Mild"), ("R1", "I2", "1.00", "mild"), ("R1", "I3", "1.00", None)])
    row = A.domain_check(menu, "spice_level", F.col("spice_level").isin("None", "Mild", "Medium", "Hot")).first()
    assert (row.check_name, row.violations, row.evaluated) == ("spice_level", 1, 3)
