"""Stages that drop documents decide by row, whatever the ids are.  All texts are made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline as C

SCHEMA = "doc_id long, text string"


def _prose(seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(10_000)}" for _ in range(80))


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    a, b, c, d = map(_prose, range(4))
    docs = spark.createDataFrame([(1, a), (1, b), (None, c), (None, c), (None, a), (7, d), (5, d)], SCHEMA)
    kept = [tuple(r) for r in C.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (1, b), (None, c), (5, d)], key=str)


def test_a_leak_takes_no_other_row_along(spark, scratch_dir):
    item, clean, other = map(_prose, range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"so {item}"), (None, clean), (2, item), (2, other)], SCHEMA)
    kept = [tuple(r) for r in C.remove_benchmark_leaks(spark, docs, scratch_dir).collect()]
    assert sorted(kept, key=str) == sorted([(None, clean), (2, other)], key=str)


def test_a_common_word_is_no_leak(spark, scratch_dir):
    """Of two short benchmark items one is a word that many texts use, and the other occurs once."""
    items = [(1, "Paris"), (2, "boiling point of osmium")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(i, f"{_prose(i)} Paris") for i in range(4)] + [(9, "the boiling point of osmium is high"), (10, None)], SCHEMA)
    assert sorted(r.doc_id for r in C.remove_benchmark_leaks(spark, docs, scratch_dir).collect()) == [0, 1, 2, 3, 10]


def test_texts_without_blanks_stay(spark):
    """Chinese, Japanese and Thai prose has few blanks; a short text and a menu are still dropped."""
    kept = [
        "今天早上，我们去了城外的老市场。那里的人卖水果、蔬菜和鲜花，也卖旧书。下午下起了雨，大家都躲进茶馆里聊天，一直到天黑才慢慢走回家去。" * 2,
        "昨日は友だちと海へ行きました。風が強くて、波も高かったので、泳がずに砂浜を歩きました。帰りに小さな店で魚を食べて、とてもおいしかったです。",
        "เมื่อวานนี้เราไปเดินเล่นที่ตลาดริมแม่น้ำกับเพื่อนเก่าสองคน แล้วนั่งดื่มชาคุยกันจนถึงเย็นก่อนจะกลับบ้านพร้อมกัน.",
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*kept, "很短。", "首页 | 新闻 | 体育 | 财经 | 科技 | 娱乐", "too short", None])], SCHEMA)
    assert sorted(tuple(r) for r in C.clean_lines(spark, docs, "").collect()) == list(enumerate(kept))


def test_tables_without_labels_pass_the_language_stage(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], SCHEMA)
    assert C.identify_language(spark, docs, "").count() == 2


def test_all_stages_on_raw_documents(spark, data_root):
    """Every text that comes out was decoded again without loss, and belongs to one document of the input."""
    folder = os.path.join(data_root, "odd")
    shared = spark.sparkContext.getCheckpointDir()
    tokens = C.run(spark, folder).collect()
    left = [name for name in os.listdir(shared.removeprefix("file:")) if name.startswith("corpus-")]
    assert len(left) == 1 and left[0].startswith("corpus-tokens")
    known = {r.doc_id for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id").collect()}
    assert 0 < len(tokens) < len(known) and len({r.doc_id for r in tokens}) == len(tokens)
    assert all(r.round_trip and r.n_tokens > 0 and r.doc_id in known for r in tokens)
