"""Stored tables: earlier results stay readable, changed inputs are noticed, catalog tables are described."""

import os
from types import SimpleNamespace

import pytest
from conftest import data_dir

from brasserie.jobs import gold, silver
from brasserie.jobs.inputs import Inputs
from brasserie.jobs.published import published_tables
from brasserie.session import shared_dir
from brasserie.sources.tables import read_table


def test_results_of_two_data_folders_can_be_used_at_once(spark):
    first = silver.dim_restaurants(spark, data_dir("sf0.001"))
    n = first.count()
    score = gold.restaurant_reviews(spark, data_dir("sf0.001"))
    rows = sorted(score.collect())
    assert silver.dim_restaurants(spark, data_dir("sf0.01")).count() > n
    gold.restaurant_reviews(spark, data_dir("sf0.01"))
    assert first.count() == n and sorted(score.collect()) == rows


def test_silver_is_stored_once_until_an_input_file_is_added(spark, scratch):
    rows = read_table(spark, data_dir("sf0.001"), "restaurants")
    low, high = rows.where("restaurant_id < 'REST-00000003'"), rows.where("restaurant_id >= 'REST-00000003'")
    low, high = (low, high) if low.count() else (rows.limit(1), rows)
    path = os.path.join(scratch, "restaurants.parquet")
    low.write.parquet(path)
    files = Inputs(spark, scratch).dim_restaurants.inputFiles()
    assert Inputs(spark, scratch).dim_restaurants.inputFiles() == files
    high.write.mode("append").parquet(path)
    everything = Inputs(spark, scratch).dim_restaurants
    assert everything.inputFiles() != files
    assert everything.select("restaurant_id").distinct().count() == rows.where("last_updated IS NOT NULL").select("restaurant_id").distinct().count()


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)


def test_published_tables_carry_comment_and_layer_and_can_be_replaced(spark):
    rows = sorted(published_tables(spark, data_dir("sf0.001")).collect())
    assert len(rows) == len({r.comment for r in rows}) == 10 and all(r.comment.strip() and r.row_count for r in rows)
    assert {r.table_name for r in rows if r.quality == "gold"} == {"sales_summary", "restaurant_reviews", "customer_360"}
    assert sorted(published_tables(spark, data_dir("sf0.001")).collect()) == rows
