"""Catalog of the ERP and cube tables read by the jobs.

Tables are Parquet files named ``<root>/<table>.parquet``.  Readers return
lazy DataFrames, so projections and filters of the jobs reach the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ERP_TABLES = (
    "customer_master", "product_packages", "invoice_lines", "order_lines",
    "budget_lines", "receivable_export", "journal_lines", "cube_facts",
    "cube_members", "rates", "stock_lots", "stock_moves",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the catalog below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def landed_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """One of the small feeds that land together, its fields as columns."""
    return read_table(spark, root, "landed_records").filter(F.col(feed).isNotNull()).select(f"{feed}.*")


class ErpTables:
    """Lazy accessors for every input table below one root folder; ``replaced`` tables take the place of stored ones."""

    def __init__(self, spark: SparkSession, root: str, **replaced: DataFrame):
        self.spark = spark
        self.root = root
        self.replaced = replaced

    def table(self, name: str) -> DataFrame:
        return self.replaced[name] if name in self.replaced else read_table(self.spark, self.root, name)

    def sales_tables(self) -> tuple[DataFrame, ...]:
        """What the sales tables are built from, in the order of their functions' arguments."""
        return self.invoice_lines, self.order_lines, self.product_packages, self.customer_master, self.rates

    @cached_property
    def customer_master(self) -> DataFrame:
        return self.table("customer_master")

    @cached_property
    def product_packages(self) -> DataFrame:
        return self.table("product_packages")

    @cached_property
    def invoice_lines(self) -> DataFrame:
        return self.table("invoice_lines")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @cached_property
    def budget_lines(self) -> DataFrame:
        return self.table("budget_lines")

    @cached_property
    def receivable_export(self) -> DataFrame:
        return self.table("receivable_export")

    @cached_property
    def journal_lines(self) -> DataFrame:
        return self.table("journal_lines")

    @cached_property
    def cube_facts(self) -> DataFrame:
        return self.table("cube_facts")

    @cached_property
    def cube_members(self) -> DataFrame:
        return self.table("cube_members")

    @cached_property
    def rates(self) -> DataFrame:
        return self.table("rates")

    @cached_property
    def stock_lots(self) -> DataFrame:
        return self.table("stock_lots")

    @cached_property
    def stock_moves(self) -> DataFrame:
        return self.table("stock_moves")
