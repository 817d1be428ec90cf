"""Parameterised forms of the stored-rule jobs: presets, lookups and the second sentence template."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from basketlens.operators import rule_analytics as RA
from basketlens.plans import rule_reports as jobs


@pytest.fixture(scope="module")
def rules(spark, data_root):
    return jobs.import_rule_exports(spark, os.path.join(data_root, "sf0.001")).persist()


@pytest.mark.parametrize("preset", sorted(RA.TOP_PRESETS))
def test_presets_sort_and_cut(rules, preset):
    n, cols = RA.TOP_PRESETS[preset]
    got = RA.top_rules(rules, preset).collect()
    every = rules.collect()
    assert len(got) == min(n, len(every))

    def key(r):
        return tuple(-r[c] if r[c] is not None else float("inf") for c in cols)

    keys = [key(r) for r in got]
    assert keys == sorted(keys)
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))


def _two_places(x):
    # halves away from zero on the shortest decimal text of the value
    return str(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_lift_first_sentence(rules):
    for r in RA.explain_rules(rules, "lift_first").collect():
        assert r.explanation == (
            f"When customers buy {r.antecedents_str}, they are {_two_places(r.lift)}× more likely to buy "
            f"{r.consequents_str} (confidence={_two_places(r.confidence)})."
        )


def test_redundancy_counts_add_up(spark, data_root, rules):
    counts = jobs.redundancy_counts(spark, os.path.join(data_root, "sf0.001")).first()
    assert counts.redundant + counts.kept == rules.count()


def test_summary_of_no_rules_has_only_a_count(rules):
    row = RA.rules_summary(rules.filter("false")).first()
    assert row.rules == 0 and all(v is None for v in row[1:])
