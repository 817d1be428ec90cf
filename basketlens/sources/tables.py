"""Readers for the raw tables and stored results.

Only this module and :mod:`basketlens.sources.sinks` touch paths.  A table is
read by column name and cast to its declared type; a missing required column
raises :class:`MissingColumnsError` naming the table.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import REQUIRED, SCHEMAS


#: The job that writes each stored table.
WRITERS = {
    "order_products_full_with_price": "customers.write_enriched_fact",
    "customer_segments": "customers.write_segments",
    "segment_model": "customers.write_segments",
    "rules": "rule_reports.write_rule_table",
    "basket_matrix": "mining.write_basket_matrix",
    "association_rules_fp_all": "mining.write_revenue_rules",
    "business_ready_rules": "mining.write_revenue_rules",
    "top_rules_per_item": "mining.write_revenue_rules",
    "association_rules_final": "mining.write_validated_rules",
    "order_lines_clean": "customers.write_checked_lines",
}


class MissingTableError(FileNotFoundError):
    """A stored result is not there yet."""


class MissingColumnsError(ValueError):
    """A raw table lacks columns that the jobs need."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check the required columns of table ``name`` and cast them to the declared types.

    Extra columns are kept after the declared ones, unchanged.
    """
    schema = SCHEMAS[name]
    have = set(df.columns)
    missing = [c for c in REQUIRED[name] if c not in have]
    if missing:
        raise MissingColumnsError(f"table {name!r} lacks required column(s): {', '.join(missing)}")
    declared = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in have]
    extra = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*declared, *extra)


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw table ``name`` stored under ``base_dir`` as ``<name>.<fmt>``.

    CSV files are read by header with ``"`` as both quote and escape character, so
    doubled quotes inside product names parse; then cast by name like Parquet.
    """
    path = os.path.join(base_dir, f"{name}.{fmt}")
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        df = spark.read.csv(path, header=True, quote='"', escape='"', multiLine=True)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform(df, name)


def read_stored(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A result table that one of the ``write_*`` jobs stored under ``out_dir``, such as
    ``customer_segments``, ``order_products_full_with_price`` or ``association_rules_final``.  If it is missing, the
    error names the job to run first."""
    try:
        return spark.read.parquet(os.path.join(out_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        step = WRITERS.get(name, "stored_results.refresh_tables")
        raise MissingTableError(f"no stored table {name!r} in {out_dir}: run {step} first") from error


class Tables:
    """The raw tables of one data directory, read lazily and at most once each."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name, self.fmt)

    @cached_property
    def shop_orders(self) -> DataFrame:
        return self.read("shop_orders")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.read("order_lines")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def aisles(self) -> DataFrame:
        return self.read("aisles")

    @cached_property
    def departments(self) -> DataFrame:
        return self.read("departments")

    @cached_property
    def shelf_prices(self) -> DataFrame:
        return self.read("shelf_prices")

    @cached_property
    def cart_requests(self) -> DataFrame:
        return self.read("cart_requests")

    @cached_property
    def rule_exports(self) -> DataFrame:
        return self.read("rule_exports")

    @cached_property
    def segment_rule_exports(self) -> DataFrame:
        return self.read("segment_rule_exports")

    @cached_property
    def scenarios(self) -> DataFrame:
        return self.read("scenarios")

    @cached_property
    def segment_strategies(self) -> DataFrame:
        return self.read("segment_strategies")
