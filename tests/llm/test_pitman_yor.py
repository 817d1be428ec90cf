"""The language model: exact counts, probabilities that add up, and gain over the baseline."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from basketlens.llm import pitman_yor as P


def test_counts_and_gain(spark):
    draw = random.Random(6)
    phrases = [" ".join(f"w{draw.randrange(400)}" for _ in range(4)) for _ in range(60)]
    rows = [(i, " ".join(draw.choices(phrases, k=20)).title(), i % 5 == 0) for i in range(300)]
    rows += [(300, None, False), (301, "never seen before", True), (301, "never seen before", True), (None, "W1", None)]
    found = P.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    tokens = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for _, t, h in rows if not h for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    text = {r[0]: tokens(r[1]) for r in rows}
    assert len(found) == len(rows)
    for r in found:
        own = text[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
    held = [r for r in found if r.held_out and r.doc_id < 300]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_shards_get_every_pair_with_its_count():
    """What a shard merges from two blocks equals a plain count of the pairs in both."""
    draw = np.random.default_rng(2)
    texts = [np.append(draw.integers(1, 1 << 48, 60)[draw.integers(0, 60, 200)], 0) for _ in range(6)]
    blocks = [P.Block([(i, i == 1) for i in part], [texts[i] for i in part]) for part in ((0, 1, 2), (3, 4, 5))]
    plain = Counter()
    for i, text in enumerate(texts):
        for pair in zip(text.tolist(), [0, *text.tolist()]):
            plain[pair] += i != 1
    found = {}
    for shard in range(3):
        ids, word, context, count, _ = P._merged([r for b in blocks for r in b.pair_requests(3) if r["shard"] == shard])
        found |= dict(zip(zip(ids[word].tolist(), ids[context].tolist()), count.tolist()))
    assert found == plain


def test_tables_stay_within_customers():
    draw = np.random.default_rng(1)
    count = draw.integers(0, 50, 500) * (draw.random(500) < 0.7) + 0
    count[3] = 100_000
    pairs = draw.choice(80 * 80, 500, replace=False)
    word, context = pairs // 80, pairs % 80
    before, after = (np.bincount(x, count > 0, 80).astype(np.int64) for x in (word, context))
    tables = P.seat_pairs(word, context, count, before, after, np.count_nonzero(before), before.sum(), 1) / P.SAMPLES
    assert (tables >= np.minimum(count, 1)).all() and (tables <= count).all()


def test_each_word_is_its_own_context(spark):
    rows = [(i, "sing alpha" if i % 2 else "ring beta", False) for i in range(200)]
    rows += [(1000, "sing alpha", True), (1001, "sing beta", True), (1002, "ring beta", True), (1003, "ring alpha", True)]
    found = P.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"))
    score = {r.doc_id: r.score for r in found.collect()}
    assert score[1000] > score[1001] + 1 and score[1002] > score[1003] + 1


def test_empty_table(spark):
    assert P.score_documents(spark.createDataFrame([], "doc_id long, text string, held_out boolean")).count() == 0
