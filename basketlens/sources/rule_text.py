"""Stored rule exports: item sets printed as text, turned back into sorted arrays.

Exports print a set as ``frozenset({'A', 'B'})`` or ``['A', 'B']``; an item
holding an apostrophe is quoted with ``"``.  Items are the exact text between a
pair of matching quotes, found by a regular expression scan; the text is never
evaluated as code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import item_label, sorted_set
from .sinks import CSV_OPTIONS

# A quoted item: '...' or "...", where a backslash escapes the next character
# (stored exports hold no backslashes; the writer escapes an item that holds both quote kinds).
QUOTED_ITEM = r"'(?:[^'\\]|\\.)*'" + "|" + r'"(?:[^"\\]|\\.)*"'


def parse_itemset(text: str | Column) -> Column:
    """Printed set -> distinct items sorted ascending (NULL text gives NULL)."""
    c = F.col(text) if isinstance(text, str) else text
    quoted = F.regexp_extract_all(c, F.lit(QUOTED_ITEM), 0)
    inner = F.transform(quoted, lambda q: F.regexp_replace(F.substring(q, F.lit(2), F.length(q) - 2), r"\\(.)", "$1"))
    return sorted_set(inner)


def segment_of(file_name: str | Column) -> Column:
    """The text between 'rules_segment_' and '.csv' of a per-segment rule file name."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"rules_segment_(.*)\.csv", 1)


RULE_EXPORT_METRICS = [
    "antecedent_support", "consequent_support", "support", "confidence", "lift", "leverage", "conviction",
    "jaccard", "kulczynski", "rule_utility", "expected_revenue",
]


def import_rules(rule_exports: DataFrame) -> DataFrame:
    """Parsed rule table: sorted arrays, labels, side lengths and the metrics, one row
    per distinct parsed row.
    """
    parsed = rule_exports.select(
        parse_itemset("antecedents").alias("antecedents"),
        parse_itemset("consequents").alias("consequents"),
        *RULE_EXPORT_METRICS,
    ).distinct()
    return parsed.select(
        "antecedents", "consequents",
        item_label("antecedents").alias("antecedents_str"),
        item_label("consequents").alias("consequents_str"),
        F.size("antecedents").cast("int").alias("antecedent_len"),
        F.size("consequents").cast("int").alias("consequent_len"),
        *RULE_EXPORT_METRICS,
    )


def import_segment_rules(segment_rule_exports: DataFrame) -> DataFrame:
    """Per-segment rules: the segment (as text) from the file name, parsed item sets."""
    return segment_rule_exports.select(
        segment_of("file_name").alias("segment"),
        parse_itemset("antecedents").alias("antecedents"),
        parse_itemset("consequents").alias("consequents"),
        "support", "confidence", "lift",
    ).distinct()


def read_segment_rule_files(spark, folder: str) -> DataFrame:
    """Read every ``rules_segment_<id>.csv`` under ``folder``, naming each row's file."""
    df = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(f"{folder}/rules_segment_*.csv")
    return df.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"(rules_segment_[^/]*\.csv)", 1).alias("file_name"),
        "antecedents", "consequents",
        F.col("support").cast("double"), F.col("confidence").cast("double"), F.col("lift").cast("double"),
    )


def read_rule_file(spark, path: str) -> DataFrame:
    """Read a rule table that was written as CSV, with the columns of a rule export."""
    df = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)
    return df.select("antecedents", "consequents", *[F.col(m).cast("double") for m in RULE_EXPORT_METRICS])
