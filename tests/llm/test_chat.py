"""Chat formatting reads back exactly.  All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random

from basketlens.llm import chat as C


def test_hostile_texts_read_back(spark):
    draw, pieces = random.Random(4), [*C.INSTRUCTIONS.marks(), "\\", "<", "[", "/", "s>", "\n", "é", " ok "]
    rows = []
    for conv in range(60):
        for turn in range(draw.randrange(1, 9)):
            role = draw.choice(["system", "user", "assistant", "tool", "[/ROLE]", ""])
            rows.append((conv, turn, role, "".join(draw.choices(pieces, k=draw.randrange(12)))))
    draw.shuffle(rows)
    found = C.conversation_digests(C.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    seen = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found.collect()}
    for conv in range(60):
        own = sorted(r for r in rows if r[0] == conv)
        learned = "".join(r[3] for r in own if r[2] == "assistant")
        assert seen[conv] == (len(own), digest("".join(f"{r[2]}\n{r[3]}\n" for r in own)), len(learned), digest(learned))


def test_order_is_checked_and_odd_rows_are_formatted(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", None), (2, 0, "assistant", "a"), (3, 0, None, None), (None, 0, "user", "x"), (None, None, "system", "y"), (4, 0, "user", "a"), (4, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: (r.n_turns, r.in_order) for r in C.conversation_digests(C.format_conversations(turns)).collect()}
    assert found == {1: (2, True), 2: (1, False), 3: (1, False), None: (2, True), 4: (2, False)}
    assert C.conversation_digests(C.format_conversations(turns.limit(0))).count() == 0
