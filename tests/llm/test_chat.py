"""Chat trees: every conversation reads back exactly, and shared turns stand once."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.plain import chats
from turnout.llm.chat import (
    conversations_of,
    escape,
    formatted_conversations,
    marks,
    prefix_trees,
    unescape,
)
from turnout.llm.tokens import tokenizer_definition

TURNS = "conv_id bigint, turn bigint, role string, text string"
#: Made-up turns with strings that the template itself uses, alone and escaped before.
ODD = ["</s>[INST] ok [/INST]", "<\\/s> [\\\\INST]", "", None, "<s>user\n</s>", "\\", "[/INST]" * 3,
       "a\x00b \U0001f600 é\r\n"]


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition("byte_bpe_50k.json")


def made_up_turns():
    r = random.Random(1)
    starts = [f"question {i} about {'ships ' * i}" for i in range(4)]
    rows = []
    for conv in range(60):
        text = starts[conv % 4] if conv % 3 else r.choice(starts[:2])
        for turn in range(r.randint(1, 6)):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", text))
            text = r.choice(["yes", "no", *ODD])
    rows += [(100, None, "assistant", "first"), (100, 0, None, "no role"), (100, 0, "sys\ntem", "x"),
             (100, 0, "a\\n\\\n<\\s>", "x"), (100, 0, "user", "x"), (None, 0, "assistant", "no id")]
    return rows


def test_reads_back(spark, definition):
    rows = made_up_turns()
    frame = spark.createDataFrame(rows, TURNS).withColumn("conversation", F.lit("clash"))
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256)
           for r in formatted_conversations(frame, definition).collect()}
    assert got == chats(rows)


def test_no_conversations(spark, definition):
    assert formatted_conversations(spark.createDataFrame([], TURNS), definition).collect() == []


@pytest.mark.parametrize("text", [t or "" for t in ODD])
def test_escape_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    for mark in ("<s>", "</s>", "[INST]", "[/INST]"):
        assert mark not in escape(text)
        assert any(mark in m for role in ("user", "assistant") for m in marks(role))


def test_shared_turns_stand_once(spark, definition):
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", text)
            for c, texts in enumerate([["hi", "a", "b"], ["hi", "a", "c", "d"], ["hi", "e"], ["hi", "a"]])
            for t, text in enumerate(texts)]
    trees = prefix_trees(conversations_of(spark.createDataFrame(rows, TURNS))[0].coalesce(1),
                         definition).collect()
    assert sum(len(t.turns) for t in trees) <= 6 + 2 * (len(trees) - 1)
    for tree in trees:
        positions = np.frombuffer(tree.position_ids, "<u4")
        for turn in tree.turns:
            seen = np.concatenate([positions[a.start:a.end] for a in turn.attends])
            assert seen.tolist() == list(range(len(seen)))  # a branch reads as one plain sequence
            assert (turn.attends[-1].start, turn.attends[-1].end) == (turn.start, turn.end)
