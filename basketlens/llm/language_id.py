"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit, a binary classifier over byte n-grams says on which side a
text lies.  The predicted language is the one whose codeword has the least loss against all answers, where a
bit counts by how well its classifier did on rows kept aside.  If no codeword is clearly nearest, the
result is flagged as ambiguous.

The classifiers are fitted on a bounded sample of labelled rows, with an equal share for each language.  They see
nothing but the text.  Prediction reads whole texts in one pass without a shuffle.

A null text, or one without letters, is ``und`` with score 0.  With no labelled row at all, every text is.
With one language, every other text gets that one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import fold, packed, read

UNKNOWN = "und"
#: Labelled rows that the classifiers are fitted on, over all languages.
SAMPLE_ROWS = 4000
FEATURES = 4096
#: Below this score no language is clearly nearest.
CLEAR = 0.5


def features(text: str) -> np.ndarray:
    """Square roots of the shares of the text's hashed byte trigrams and bigrams, lower-cased."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(FEATURES, np.float32)
    pairs = data[:-1] * np.uint32(0x9E3779B1) + data[1:] * np.uint32(0x85EBCA6B)
    triples = pairs[:-1] * np.uint32(0xC2B2AE35) + data[2:] * np.uint32(0x27D4EB2F)
    counts = np.bincount(pairs >> np.uint32(20), minlength=FEATURES) + np.bincount(triples >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages.

    Up to seven languages have every possible split as a column.  More have 12 log2(n) random columns, the
    best of 200 draws by the least distance between two rows.
    """
    if n <= 7:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(splits, np.float32).reshape(-1, n).T
    draw, best, most = np.random.default_rng(7), None, -1.0
    for _ in range(200):
        code = draw.choice(np.array([1, -1], np.float32), (n, int(12 * np.log2(n))))
        code = code[:, np.abs(code.sum(axis=0)) < n]
        apart = (code.shape[1] - code @ code.T)[~np.eye(n, dtype=bool)].min()
        if apart > most:
            best, most = code, apart
    return best


@dataclass(frozen=True)
class LanguageModel:
    """Languages with their codewords, one linear classifier for each bit, and the bits' weights."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """For each row of features, a score for each language; a row's scores add up to 1."""
        margins = x @ self.weights + self.bias
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.trust
        # Codewords differ in several bits, which are not independent evidence.
        apart = ((1 - self.code @ self.code.T / self.code.shape[1]) / 2)[~np.eye(len(self.code), dtype=bool)]
        if len(apart):
            loss /= apart.min() * self.trust.sum()
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return odds / odds.sum(axis=1, keepdims=True)


def _descend(x: np.ndarray, y: np.ndarray, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression for all columns of ``y`` at once, by gradient steps with momentum."""
    w, b = np.zeros((x.shape[1], y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32)
    vw, vb = np.zeros_like(w), np.zeros_like(b)
    for _ in range(steps):
        pull = y / (1 + np.exp(np.clip(y * (x @ w + b), -30, 30))) / len(x)
        vw = 0.9 * vw + x.T @ pull - 1e-6 * w
        vb = 0.9 * vb + pull.sum(axis=0)
        w, b = w + 20 * vw, b + vb
    return w, b


def fit_languages(x: np.ndarray, labels: list[str]) -> LanguageModel | None:
    """Fit the classifiers on rows of features; None if there are none."""
    languages = sorted(set(labels))
    if not languages:
        return None
    code = codewords(len(languages))
    y = code[np.array([languages.index(l) for l in labels])]
    aside = np.arange(len(x)) % 5 == 4
    trust = np.ones(code.shape[1], np.float32)
    if aside.sum() >= 20:
        w, b = _descend(x[~aside], y[~aside])
        wrong = ((x[aside] @ w + b) * y[aside] <= 0).mean(axis=0)
        trust = np.log((1 - np.clip(wrong, 0.01, 0.4)) / np.clip(wrong, 0.01, 0.4)).astype(np.float32)
    return LanguageModel(languages, code, *_descend(x, y), trust)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit on about ``rows`` of the different texts that have a label and letters, drawn by a hash of the text."""
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    known = known.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Copies are one text in the sample, so they are one here.
    counts = dict(known.groupBy("lang").agg(F.countDistinct(F.xxhash64("text"))).collect())
    if not counts:
        return None
    share = rows / len(counts)
    keep = F.lit(False)
    for name, n in counts.items():
        keep = keep | ((F.col("lang") == name) & (F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < 1_000_003 * share / n))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()).astype(np.float16).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.binary())], ["lang", "x"])

    sample = sorted(known.filter(keep).dropDuplicates().mapInArrow(run, "lang string, x binary").collect())
    order = np.random.default_rng(11).permutation(len(sample))
    x = np.array([np.frombuffer(sample[i].x, np.float16) for i in order], np.float32).reshape(-1, FEATURES)
    return fit_languages(x, [sample[i].lang for i in order])


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``row`` (the document's own columns as a struct), ``lang_pred``, ``score`` from 0 to 1, and ``ambiguous``."""

    def predict(texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        at = [i for i, t in enumerate(texts) if t is not None] if model else []
        if at:
            found = model.scores(np.array([features(texts[i]) for i in at]))
            scores[at] = found.max(axis=1)
            for i, best in zip(at, found.argmax(axis=1)):
                names[i] = model.languages[best]
        return names, scores

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                # The text travels once, within its row.
                bodies, lettered = part.column(0).field(place).to_pylist(), part.column(1).to_pylist()
                names, scores = predict([body if has else None for body, has in zip(bodies, lettered)])
                columns = [part.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(scores < CLEAR)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "lang_pred", "score", "ambiguous"])

    place = docs.columns.index(text)
    rows = packed(docs, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    kind = rows.select("row").schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return rows.mapInArrow(run, kind)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, base_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = learn_languages(docs.filter(~held_out))
    found = identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score", "ambiguous")
