"""Licence scan: a trained classifier names the licence family that a paragraph states.

The classifier is a logistic regression over the word n-grams of known licence notices, one class for each
family and one for other text.  It is fitted on the notices, with words left out at random, against paragraphs drawn
from the documents.  The score from which a paragraph counts as a licence is calibrated on other paragraphs kept aside:
no more than one in a thousand of them may pass.  A paragraph that passes is then compared with the
family's notices, and confirmed if it holds most of one.

A paragraph is a line of text; its words are runs of letters and digits, lower-cased.  Null and empty texts state
nothing.  Every document gets a row, repeated rows each their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import read

#: Short notices by which texts state their licence.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License.",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    ),
    "CC-BY": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it under the terms of the GNU General Public License.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    ),
    "public-domain": ("This work is in the public domain.", "No rights reserved. Released under CC0 1.0 Universal."),
    "reserved": ("All rights reserved.", "Unauthorized copying or distribution of this text is prohibited."),
}
#: Paragraphs of other text that the classifier is fitted on.
SAMPLE_PARAGRAPHS = 4000
#: Share of a notice's n-grams that confirms it.
CONFIRMED = 0.7

_WORDS = re.compile(r"[^\W_]+")


def words_of(paragraph: str) -> list[str]:
    return _WORDS.findall(paragraph.lower())


def ngrams(paragraph: str) -> set[str]:
    """The paragraph's words and pairs of neighbouring words."""
    words = words_of(paragraph)
    return {*words, *map(" ".join, zip(words, words[1:]))}


@dataclass(frozen=True)
class LicenceModel:
    """Weights of the n-grams that occur in notices, for other text (class 0) and each family."""

    families: list[str]
    terms: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    least: float

    def chances(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.weights + self.bias
        odds = np.exp(z - z.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def _features(terms: dict[str, int], paragraphs: list[set[str]]) -> np.ndarray:
    """Presence of each known n-gram, scaled by how many n-grams the paragraph has."""
    x = np.zeros((len(paragraphs), len(terms)), np.float32)
    for i, found in enumerate(paragraphs):
        x[i, [terms[g] for g in found if g in terms]] = 4 / np.sqrt(max(1, len(found)))
    return x


def match_notice(found: set[str], family: str) -> float:
    """The largest share of a notice of ``family`` that the n-grams ``found`` hold."""
    return max(len(found & (own := ngrams(notice))) / len(own) for notice in NOTICES[family])


def fit_licences(others: list[str]) -> LicenceModel:
    """Fit on the notices and on paragraphs ``others``, of which those that hold a notice are left out."""
    families = sorted(NOTICES)
    terms = {g: i for i, g in enumerate(sorted(set().union(*(ngrams(n) for f in families for n in NOTICES[f]))))}
    grams = [g for g in map(ngrams, others) if all(match_notice(g, f) < CONFIRMED for f in families)]
    draw, rows, labels = np.random.default_rng(5), [set()], [0]
    for label, family in enumerate(families, 1):
        for notice in NOTICES[family]:
            words = notice.split()
            rows += [ngrams(" ".join(w for w in words if draw.random() > drop)) for drop in np.repeat((0, 0.1, 0.2), 10)]
            labels += [label] * 30
    train, aside = grams[::2], grams[1::2]
    x = _features(terms, rows + train)
    y = np.eye(len(families) + 1, dtype=np.float32)[labels + [0] * len(train)]
    model = LicenceModel(families, terms, np.zeros((len(terms), y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32), 0.5)
    w, b = model.weights, model.bias
    for _ in range(400):
        pull = (y - model.chances(x)) / len(x)
        w += 5 * (x.T @ pull - 1e-5 * w)
        b += 5 * pull.sum(axis=0)
    passed = 1 - model.chances(_features(terms, aside))[:, 0] if aside else np.zeros(1)
    return LicenceModel(families, terms, w, b, max(0.5, float(np.quantile(passed, 0.999))))


def other_paragraphs(docs: DataFrame, text: str = "text", size: int = SAMPLE_PARAGRAPHS) -> list[str]:
    """About ``size`` distinct paragraphs of up to 2,000 characters, drawn by a hash of the paragraph."""
    lines = docs.select(F.explode(F.split(F.col(text), "\n")).alias("line")).filter("length(line) BETWEEN 1 AND 2000")
    total = lines.count()
    drawn = lines.filter(F.pmod(F.xxhash64("line"), F.lit(1_000_003)) < 1_000_003 * size / max(total, 1))
    return sorted(r.line for r in drawn.distinct().collect())


FOUND = "array<struct<paragraph: int, family: string, score: double, confirmed: boolean>>"


def scan_licences(docs: DataFrame, model: LicenceModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, found): for each document, the paragraphs that state a licence, counted from 0."""
    kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("score", pa.float64()), ("confirmed", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = {tuple(t.split()) for t in model.terms if " " in t}
        for batch in batches:
            found = [[] for _ in range(batch.num_rows)]
            for row, value in enumerate(batch.column(1)):
                lines = (value.as_py() or "").split("\n")
                # Without any pair of words from a notice a paragraph is other text.
                near = [(i, ngrams(line)) for i, line in enumerate(lines) if not pairs.isdisjoint(zip(w := words_of(line), w[1:]))]
                if not near:
                    continue
                chances = model.chances(_features(model.terms, [g for _, g in near]))
                for (i, grams), chance in zip(near, chances):
                    if 1 - chance[0] > model.least:
                        family = model.families[int(chance[1:].argmax())]
                        confirmed = match_notice(grams, family) >= CONFIRMED
                        found[row].append({"paragraph": i, "family": family, "score": float(1 - chance[0]), "confirmed": confirmed})
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "found"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string")).mapInArrow(run, f"doc_id long, found {FOUND}")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence families that each document states, and its paragraphs that name them."""
    docs = read(spark, base_dir, "documents")
    found = scan_licences(docs, fit_licences(other_paragraphs(docs)))
    confirmed = F.filter("found", lambda f: f["confirmed"])
    return found.select("doc_id", F.array_sort(F.array_distinct(F.transform(confirmed, lambda f: f["family"]))).alias("licences"), "found")
