"""Line rules against a plain count, and cases that a table can hold.  All texts are made up for the test."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter

from basketlens.llm.line_rules import judge_lines

WORDS = "the boat left our harbour and came back before storm".split()


def _plain(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [l for l in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", l)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_count(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choices("ab é #\n \t\x0b|", k=draw.randrange(300))) for _ in range(200)]
    texts += ["", " \n ", "one two", "a a a", "a a a a", "x y z x y z", "long " * 20_000]
    rows = judge_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _plain(texts[r.row.doc_id])


def test_failed_lines_go_and_gutted_documents_are_rejected(spark):
    good = "\n".join(" ".join(f"{w}{i}" for w in WORDS) + "." for i in range(8))
    menu = "\n".join(f"Home{i} | News{i} | Shop{i} | Help{i}" for i in range(60))
    docs = spark.createDataFrame(
        [(1, good, "x"), (2, f"{good}\nHome | News | Shop | Help\nAll rights reserved.", "x"), (3, f"{good}\n{menu}", "x"), (4, None, "x"), (5, "Too short.", "x")],
        "doc_id long, text string, words string",
    )
    found = {r.row.doc_id: r for r in judge_lines(docs).collect()}
    assert [found[i].kept for i in range(1, 6)] == [True, True, False, False, False]
    assert found[2].clean_text == good and [l.rule for l in found[2].removed_lines] == ["navigation", "boilerplate"]
    assert judge_lines(docs).filter("kept").select("row.*").columns == docs.columns
    assert judge_lines(docs.limit(0)).count() == 0


def test_text_with_hard_line_breaks_stays_whole(spark):
    draw = random.Random(5)
    prose = " ".join(" ".join(draw.choices([*WORDS, "Anna", "Bergen"], k=30)).capitalize() + "." for _ in range(8))
    texts = [textwrap.fill(prose, width) for width in (40, 55, 75)]
    headed = [f"Home\nLatest News\n{t}\n\nAbout Us\n\n{t}" for t in texts]
    rows = judge_lines(spark.createDataFrame(list(enumerate(texts + headed)), "doc_id long, text string")).collect()
    found = {r.row.doc_id: r for r in rows}
    for i, text in enumerate(texts):
        assert found[i].clean_text == text and not found[i].removed_lines
        assert [l.line for l in found[i + 3].removed_lines] == ["Home", "Latest News", "About Us"]


def test_prose_about_notices_stays(spark):
    prose = "The court ruled on Monday that the company's privacy policy broke the law."
    notices = ["Read our privacy policy.", "By staying on this site you accept that it uses cookies and stores them for a year.", "Terms of use."]
    docs = spark.createDataFrame([(1, "\n".join([prose, *notices]))], "doc_id long, text string")
    found = judge_lines(docs).first()
    assert found.clean_text == prose and [l.line for l in found.removed_lines] == notices
