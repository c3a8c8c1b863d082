"""Chat formatting as prefix trees: turns that conversations share are written once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.rows import stored

_CONTROL = re.compile(r"(<|\[)(\\*)(/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"(<|\[)\\(\\*)(/?(?:s>|INST\]))")
_TURN = re.compile(r"(?:<s>|\[INST\])(.*?)\n(.*?)(?:</s>|\[/INST\])", re.DOTALL)


def escape(text: str) -> str:
    """The text with a backslash inside each control string, one more if it has some already."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Reverses :func:`escape`."""
    return _ESCAPED.sub(r"\1\2\3", text)


def marks(role: str) -> tuple[str, str]:
    """What stands before and after a turn's text.  A line break in a role is written ``\\n``."""
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return (f"[INST]{name}\n", "[/INST]") if role == "user" else (f"<s>{name}\n", "</s>")


def role_of(name: str) -> str:
    """The role that :func:`marks` wrote as ``name``."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))


TREE = """sequence_id bigint, ids binary, position_ids binary,
    turns array<struct<start: int, end: int, loss_start: int, loss_end: int,
                       attends: array<struct<start: int, end: int>>>>,
    leaves array<struct<conversation: binary, turn: int>>"""


class _Encoder:
    """Ids of texts from a tokenizer that loses nothing."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def conversations_of(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct conversations (``conversation``, a digest, and ``turns``), and the ids of each.

    Turns go by ``turn``, nulls first, then by role and text.  A null role or text counts as empty.
    """
    own = F.transform(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))),
        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    whole = stored(turns.groupBy("conv_id").agg(own.alias("turns")).withColumn(
        "conversation", F.unhex(F.sha2(F.to_json("turns"), 256))), "conversations")
    distinct = whole.groupBy("conversation").agg(F.first("turns").alias("turns"))
    return distinct, whole.select("conv_id", "conversation")


def prefix_trees(conversations: DataFrame, definition: str, most_tokens: int = 32_768) -> DataFrame:
    """Distinct conversations merged to sequences in which each shared turn stands once.

    Conversations are sorted by their turns, which puts each tree depth-first, and spread over all
    tasks by the same order, so one first turn of very many is a tree in each of several tasks.  A
    sequence ends before a conversation that would take it over ``most_tokens``; what that one
    shares with earlier ones is then written again.  A longer conversation is a sequence of its own.

    A row is a sequence: token ``ids`` and ``position_ids`` (little-endian, 32 bits), its ``turns``
    with their place, the place of text that is learned from, and the intervals that their tokens
    attend to (all earlier turns of the branch and itself), and per conversation its last turn.
    """
    shipped = conversations.sparkSession.sparkContext.broadcast(definition)
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(shipped.value)
        number = TaskContext.get().partitionId() << 40
        ids: list[int] = []
        positions: list[int] = []
        turns: list[dict] = []
        leaves: list[dict] = []
        branch: list[tuple[tuple[str, str], int]] = []  # turns from the root, and their numbers

        def sequence() -> pa.RecordBatch:
            return pa.record_batch(
                [pa.array([number]), pa.array([np.array(ids, "<u4").tobytes()]),
                 pa.array([np.array(positions, "<u4").tobytes()]),
                 pa.array([turns], _arrow("turns")), pa.array([leaves], _arrow("leaves"))],
                ["sequence_id", "ids", "position_ids", "turns", "leaves"])

        for batch in batches:
            for row in batch.to_pylist():
                own = [(t["role"], t["text"]) for t in row["turns"]]
                encoded: dict[int, list[list[int]]] = {}
                shared = 0
                while shared < min(len(own), len(branch)) and own[shared] == branch[shared][0]:
                    shared += 1
                for i in range(shared, len(own)):
                    before, after = marks(own[i][0])
                    encoded[i] = [encoder.encode(x) for x in (before, escape(own[i][1]), after)]
                if ids and len(ids) + sum(len(p) for e in encoded.values() for p in e) > most_tokens:
                    yield sequence()
                    number, shared = number + 1, 0
                    ids, positions, turns, leaves, branch = [], [], [], [], []
                branch = branch[:shared]
                for i in range(shared, len(own)):
                    before, after = marks(own[i][0])
                    head, body, tail = encoded.get(i) or [
                        encoder.encode(x) for x in (before, escape(own[i][1]), after)]
                    above = turns[branch[-1][1]]["attends"] if branch else []
                    depth = sum(a["end"] - a["start"] for a in above)
                    start, size = len(ids), len(head) + len(body) + len(tail)
                    ids += head + body + tail
                    positions += range(depth, depth + size)
                    learned = own[i][0] == "assistant"
                    turns.append({
                        "start": start, "end": start + size, "loss_start": start + len(head),
                        "loss_end": start + len(head) + (len(body) if learned else 0),
                        "attends": [*above, {"start": start, "end": start + size}]})
                    branch.append((own[i], len(turns) - 1))
                leaves.append({"conversation": row["conversation"], "turn": branch[-1][1]})
        if ids:
            yield sequence()

    return conversations.repartitionByRange(path, "conversation").sortWithinPartitions(
        path, "conversation").mapInArrow(run, TREE)


def _arrow(name: str) -> pa.DataType:
    """Arrow type of a column of the trees."""
    span = [("start", pa.int32()), ("end", pa.int32())]
    return pa.list_(pa.struct({
        "turns": [*span, ("loss_start", pa.int32()), ("loss_end", pa.int32()),
                  ("attends", pa.list_(pa.struct(span)))],
        "leaves": [("conversation", pa.binary()), ("turn", pa.int32())]}[name]))


def read_back(trees: DataFrame, definition: str) -> DataFrame:
    """Per distinct conversation: its ``formatted`` text, ``turns`` and ``learned`` texts.

    A conversation is what the last of its turns attends to.
    """
    shipped = trees.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(shipped.value)
        for batch in batches:
            for row in batch.to_pylist():
                ids, out = np.frombuffer(row["ids"], "<u4"), []
                by_start = {t["start"]: t for t in row["turns"]}
                for leaf in row["leaves"]:
                    spans = row["turns"][leaf["turn"]]["attends"]
                    text = "".join(encoder.decode(ids[s["start"]:s["end"]]) for s in spans)
                    masks = [by_start[s["start"]] for s in spans]
                    out.append({
                        "conversation": leaf["conversation"], "formatted": text,
                        "turns": [{"role": role_of(r), "text": unescape(t)}
                                  for r, t in _TURN.findall(text)],
                        "learned": [unescape(encoder.decode(ids[m["loss_start"]:m["loss_end"]]))
                                    for m in masks if m["loss_end"] > m["loss_start"]]})
                yield pa.RecordBatch.from_pylist(out, pa.schema([
                    ("conversation", pa.binary()), ("formatted", pa.string()),
                    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                    ("learned", pa.list_(pa.string()))]))

    return trees.mapInArrow(run, "conversation binary, formatted string, "
                                 "turns array<struct<role: string, text: string>>, "
                                 "learned array<string>")


def formatted_conversations(turns: DataFrame, definition: str) -> DataFrame:
    """Per conversation, read back from its prefix tree: turns, learned text and length.

    ``turns`` has conv_id, turn, role and text, a row per turn; other columns are left out.  A null
    conv_id is a conversation like any other.  An empty table gives no rows.
    """
    distinct, members = conversations_of(turns.select("conv_id", "turn", "role", "text"))
    trees = stored(prefix_trees(distinct, definition), "prefix_trees")
    learned = F.array_join("learned", "")
    back = stored(read_back(trees, definition).select(
        "conversation", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars")), "formatted")
    return members.join(back, "conversation").drop("conversation")
