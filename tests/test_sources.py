"""Readers and writers: required columns, printed item sets and the CSV round trip."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketlens.sources import rule_text
from basketlens.sources.tables import MissingColumnsError, conform


def test_missing_column_names_the_table(spark):
    df = spark.createDataFrame([(1, 2)], "order_id long, product_id long")
    with pytest.raises(MissingColumnsError, match="order_lines"):
        conform(df, "order_lines")


def test_both_text_styles_parse_alike(spark):
    # made-up item sets for the test, quoted both ways
    rows = [
        ("frozenset({'Milk', \"Nana's Bread\"})", "['Milk', \"Nana's Bread\"]"),
        ("frozenset({'10\" Pizza', 'a, b'})", "['a, b', '10\" Pizza']"),
        ("frozenset()", "[]"),
    ]
    df = spark.createDataFrame(rows, "x string, y string")
    out = df.select(rule_text.parse_itemset("x").alias("a"), rule_text.parse_itemset("y").alias("b")).collect()
    assert [r.a for r in out] == [r.b for r in out]
    assert out[0].a == ["Milk", "Nana's Bread"]
    assert out[1].a == ['10" Pizza', "a, b"]
    assert out[2].a == []


def test_segment_of_file_name(spark):
    df = spark.createDataFrame([("rules_segment_10.csv",), ("rules_segment_0.csv",)], "f string")
    assert [r[0] for r in df.select(rule_text.segment_of(F.col("f"))).collect()] == ["10", "0"]
