"""Line-first cleaning: judge every line, remove those that fail, then reject gutted documents.

A line fails by one of three rules:

- navigation: menus and link bars, told by their separators;
- boilerplate: short notices that sites repeat (cookies, rights, log-in prompts).  A sentence about such a matter,
  as in a news report, is longer than a label and does not speak to its reader, and stays;
- punctuation: headings and fragments without any sentence punctuation.  Lines that one sentence runs through
  are judged together, so text with hard line breaks stays whole.

A document is rejected when the removed lines held more than a given share of its text, or when the
basic measures fail: fewer than 50 words, or over half of the words inside repeated 3-word windows.
Everything is built from SQL functions on one row at a time: no shuffle and no Python in tasks.

Null or blank text counts as no words and is rejected.  Repeated rows get equal verdicts each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import WHITE, bind, packed, read, split_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_REMOVED_SHARE = 0.5
#: A notice or a heading is at most this long, in characters.
NOTICE_CHARS = 200
HEADING_CHARS = 60
#: A notice without a word to its reader has at most this many words.
LABEL_WORDS = 10

#: Phrases of notices that sites repeat on their pages.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "uses cookies", "enable javascript",
    "javascript is disabled", "privacy policy", "terms of use", "terms of service", "sign up for our",
    "subscribe to our", "log in to", "click here to", "share on facebook", "share on twitter", "lorem ipsum",
)
#: Words by which a notice speaks to its reader or of its own site.
ADDRESS = r"\b(we|us|our|you|your|click|this (site|website|page))\b"


def _ends(line: Column) -> Column:
    return line.rlike(r"[.!?…:;。！？][\"'”’»)\]]*\s*$")


def failed_rule(line: Column, passage: Column) -> Column:
    """The rule that ``line`` fails, or null; ``passage`` is the line with those that it continues.  A blank line fails none."""
    bare = F.btrim(line, F.lit(WHITE))
    separators = F.length(line) - F.length(F.translate(line, "|»›•", ""))
    navigation = (separators >= 3) & (F.length(line) < separators * 25)
    notice = (F.length(line) <= NOTICE_CHARS) & F.lower(line).rlike("|".join(BOILERPLATE))
    notice = notice & (F.lower(line).rlike(ADDRESS) | (F.size(F.split(bare, r"\s+")) <= LABEL_WORDS))
    short = F.length(F.btrim(passage, F.lit(WHITE))) < HEADING_CHARS
    heading = ~_ends(passage) & (short | ~passage.rlike(r"[.!?…,;:。！？，]"))
    return (
        F.when(bare == "", None)
        .when(navigation, "navigation")
        .when(notice, "boilerplate")
        .when(heading, "punctuation")
    )


def _runs_on(line: Column, after: Column) -> Column:
    """Whether a sentence runs from ``line`` into the line ``after`` it.

    It does if that one starts in lower case, or if its first word had no room: a break that wraps text comes only
    where the next word would make the line longer than its neighbours.  A heading leaves room.
    """
    word = F.regexp_extract(after, r"^\s*([\p{IsHan}\p{IsHiragana}\p{IsKatakana}]|\S+)", 1)
    full = F.length(line) + 1 + F.length(word) > F.greatest(F.length(line), F.length(after))
    filled = (F.btrim(line, F.lit(WHITE)) != "") & (F.btrim(after, F.lit(WHITE)) != "")
    return F.coalesce(filled & ~_ends(line) & (after.rlike(r"^\s*\p{Ll}") | full), F.lit(False))


def _judged(lines: Column) -> Column:
    """Array of (line, rule) for the array ``lines``."""
    # One line feed inside a passage and two between passages; only a passage of its own can be empty.
    feed = lambda a, l, i: F.when(i == F.size(a) - 1, "").when(_runs_on(l, F.get(a, i + 1)), "\n").otherwise("\n\n")
    joined = bind(lines, lambda a: F.array_join(F.transform(a, lambda l, i: F.concat(l, feed(a, l, i))), ""))
    judge = lambda p: F.transform(F.split(p, "\n"), lambda l: F.struct(l.alias("line"), failed_rule(l, p).alias("rule")))
    return F.flatten(F.transform(F.split(joined, "\n\n"), judge))


def _repeat_words(words: Column) -> Column:
    """How many of ``words`` lie in 3-word windows that occur twice or more."""

    def windows(h: Column) -> Column:
        at = F.when(F.size(h) >= 3, F.sequence(F.lit(0), F.size(h) - 3)).otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2)))

    def covered(w: Column) -> Column:
        by_hash = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        twins = lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]))
        # A window adds the words that the repeated window before it has not covered yet.
        return F.aggregate(
            F.sort_array(F.transform(bind(by_hash, twins), lambda x: x["at"])),
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda acc, at: F.struct((acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"), at.alias("last")),
            lambda acc: acc["n"],
        )

    # Only a text that repeats a window pays for the sort.
    count = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)
    return bind(bind(F.transform(words, lambda w: F.xxhash64(w)), windows), count).cast("long")


def judge_lines(docs: DataFrame, text: str = "text", max_removed: float = MAX_REMOVED_SHARE) -> DataFrame:
    """Judge each document by its lines.

    Returns ``row`` (the document's own columns as a struct), the measures ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, the verdicts ``base_failed`` and ``kept``, the
    text without its failed lines, ``clean_text``, and ``removed_lines``: an array of (line, rule).
    """
    frame = packed(docs, F.coalesce(F.col(text), F.lit("")).alias("body"))
    frame = frame.withColumn("words", split_words(F.col("body")))
    frame = frame.withColumn("lines", F.split("body", "\n"))
    frame = frame.withColumn("judged", _judged(F.col("lines")))
    frame = frame.withColumn("full_lines", F.filter("lines", lambda l: F.btrim(l, F.lit(WHITE)) != ""))
    frame = frame.withColumn("removed_lines", F.filter("judged", lambda j: j["rule"].isNotNull()))
    frame = frame.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).alias("n_repeat_words"),
        "removed_lines",
        F.when(F.size("removed_lines") == 0, F.col("body"))
        .otherwise(F.array_join(F.transform(F.filter("judged", lambda j: j["rule"].isNull()), lambda j: j["line"]), "\n"))
        .alias("clean_text"),
        F.length("body").alias("chars"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    lost = F.aggregate("removed_lines", F.lit(0), lambda n, j: n + F.length(j["line"]))
    return (
        frame.withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (lost <= max_removed * F.col("chars")))
        .drop("chars")
    )


def line_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The measures and the verdict of every document."""
    return judge_lines(read(spark, base_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
    )
