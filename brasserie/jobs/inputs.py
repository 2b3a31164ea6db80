"""The landed inputs of one data folder and the silver tables derived from them."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from brasserie.operators.orders import event_versions, historical_versions, order_versions, standardize
from brasserie.operators.reviews import fact_reviews
from brasserie.plans import silver
from brasserie.session import path_exists, run_path, shared_dir
from brasserie.sources.events import bronze_orders
from brasserie.sources.store import save
from brasserie.sources.tables import files_digest, read_table, table_location

# Where this process has stored silver tables: by shared folder, table, and the input files it was built from.
_STORED: dict[tuple[str, str, str], str] = {}


class Inputs:
    """DataFrames over one data folder.

    Inputs are read lazily. A silver table is built and stored at its first use, and read from there
    until an input file of it changes, so that gold and dashboard jobs never repeat the parsing.

    Calendar columns and date filters are defined in UTC, so the session zone is pinned to UTC.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.data_dir = data_dir
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.data_dir, name)
        return self._raw[name]

    def _stored(self, name: str, sources: tuple[str, ...], build: Callable[[], DataFrame]) -> DataFrame:
        files = files_digest(self.spark, [table_location(self.data_dir, s) for s in sources])
        key = (shared_dir(self.spark), name, files)
        if key not in _STORED or not path_exists(self.spark, _STORED[key]):
            path = run_path(self.spark, "silver", name)
            save(build(), path)
            _STORED[key] = path
        return self.spark.read.parquet(_STORED[key])

    @cached_property
    def versions(self) -> DataFrame:
        return order_versions(self.raw("historical_orders"), self.raw("order_events"))

    @cached_property
    def order_headers(self) -> DataFrame:
        """Order versions without parsed extract lines: enough for order-level work."""
        return order_versions(self.raw("historical_orders"), self.raw("order_events"), with_lines=False)

    @cached_property
    def orders(self) -> DataFrame:
        """Parsed order messages, stored because both facts are built from them."""
        return self._stored("orders", ("order_events",), lambda: bronze_orders(self.raw("order_events")))

    def _versions(self, with_lines: bool) -> DataFrame:
        """All order versions, with messages as they were stored after parsing."""
        return standardize(historical_versions(self.raw("historical_orders"), with_lines).unionByName(event_versions(self.orders)))

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._stored("fact_orders", ("historical_orders", "order_events"), lambda: silver.fact_orders(self._versions(with_lines=False)))

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self._stored("fact_order_items", ("historical_orders", "order_events"), lambda: silver.fact_order_items(self._versions(with_lines=True)))

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return self._stored("fact_reviews", ("reviews", "review_replies"), lambda: fact_reviews(self.raw("reviews"), self.raw("review_replies")))

    @cached_property
    def dim_restaurants(self) -> DataFrame:
        return self._stored("dim_restaurants", ("restaurants",), lambda: silver.dim_restaurants(self.raw("restaurants")))

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._stored("dim_customers", ("customers",), lambda: silver.dim_customers(self.raw("customers")))

    @cached_property
    def dim_menu_items(self) -> DataFrame:
        return self._stored("dim_menu_items", ("menu_items",), lambda: silver.dim_menu_items(self.raw("menu_items")))
