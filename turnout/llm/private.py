"""Personal data: exact patterns, and a semi-Markov conditional random field for what they miss."""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.spans import SPANS, count_kind, span_list
from turnout.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_NUMBERS = re.compile(r"[+0-9][+0-9 ().-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = str.maketrans("", "", " ().+-")


def luhn(digits: str) -> bool:
    """Whether the check digit fits."""
    twice = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(t - 9 * (t > 9) for t in twice)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free = 0  # where the next match may begin
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = len(before.rstrip(_LOCAL)) + free
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield "email", start, free
        at = text.find("@", free)


def exact_spans(text: str) -> list[Span]:
    """Well-formed personal data, by kind in the order of KINDS, then by start."""
    found: dict[str, list[Span]] = {"email": list(_emails(text)), "ip": [], "card": [], "phone": []}
    for zone in _NUMBERS.finditer(text):
        own, at = zone[0].rstrip(" ().+-"), zone.start()
        if own.count(".") > 2:
            found["ip"] += (("ip", at + m.start(), at + m.end()) for m in _IP.finditer(own)
                            if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256
                                   for p in m[0].split(".")))
        if len(own) < 9:
            continue
        for m in _CARD.finditer(own):
            digits = m[0].translate(_DIGITS)
            if 13 <= len(digits) <= 19 and luhn(digits):
                found["card"].append(("card", at + m.start(), at + m.end()))
        if "+" in own:
            found["phone"] += (("phone", at + m.start(), at + m.end()) for m in _PHONE.finditer(own)
                               if 9 <= len(m[0].translate(_DIGITS)) <= 15)
    return [span for kind in KINDS for span in found[kind]]


# Stretches of words that hold a digit or an at sign; possessive, so long words take linear time.
_REGION = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+")
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
_LONGEST = 14  # tokens of one entity
_FEATURES = 24
_LABELS = (None, *KINDS)


def _features(text: str, tokens: list[tuple[int, int]], first: int = 0,
              size: int | None = None) -> np.ndarray:
    """Features of the candidate segments that begin at ``size`` tokens from ``first`` on (all if
    not given): (token, length - 1, feature)."""
    some = tokens[first:None if size is None else first + size]
    out = np.zeros((len(some), _LONGEST, _FEATURES))
    for row, (start, _) in enumerate(some):
        i = first + row
        for k in range(min(_LONGEST, len(tokens) - i)):
            span = text[start:tokens[i + k][1]]
            digits = sum(c in string.digits for c in span)
            letters = sum(c.isalpha() for c in span)
            groups = re.findall("[0-9]+", span)
            edge = span[0].isalnum() and span[-1].isalnum()
            inside = start == 0 or not text[start - 1].isalnum()
            out[row, k] = (
                1, k == 0, k / _LONGEST, edge, inside, span[0] == "+" and span[-1].isdigit(),
                "@" in span, span.count("@") == 1 and "." in span.partition("@")[2] and edge,
                letters > 0, digits > 0, not letters and 9 <= digits <= 15,
                not letters and 13 <= digits <= 19, not letters and digits >= 13 and luhn(
                    "".join(groups)), not letters and len(groups) == 4 and span.count(".") == 3
                and edge and all(len(g) < 4 and int(g) < 256 for g in groups),
                "." in span, "-" in span, " " in span, "(" in span and ")" in span,
                any(c in "=:\"'" for c in span), len(groups) == 1, len(groups) > 2,
                span.count("(") != span.count(")"), span[-1] in ".,", digits > 19)
    return out


@dataclass(frozen=True)
class EntityModel:
    """Weights of whole-span features per label, and of one label after another."""

    weights: np.ndarray  # (features, labels)
    follows: np.ndarray  # (labels, labels)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Score of each segment and label; a segment without a label is one token."""
        scores = features @ self.weights
        scores[:, 1:, 0] = -np.inf
        return scores

    def best(self, blocks: Iterable[np.ndarray], n: int) -> list[tuple[int, int, int]]:
        """The jointly best segments of ``n`` tokens: first token, token after the last, label.

        Features come in blocks of any size, so only one block is in memory at a time.
        """
        value = np.full((n + _LONGEST, len(_LABELS)), -np.inf)
        value[0, 0] = 0.0
        length = np.zeros(value.shape, np.int8)
        before = np.zeros(value.shape, np.int8)
        start = 0
        for block in blocks:
            for scores in self.scores(block):
                reach = value[start][:, None] + self.follows
                total = reach.max(axis=0) + scores
                ends = slice(start + 1, start + 1 + _LONGEST)
                better = total[:len(value[ends])] > value[ends]
                value[ends][better] = total[:len(better)][better]
                size, label = np.nonzero(better)
                length[ends][better] = size + 1
                before[ends][better] = reach.argmax(axis=0)[label]
                start += 1
        out, end, label = [], n, int(value[n].argmax())
        while end:
            start = end - int(length[end, label])
            out.append((start, end, label))
            end, label = start, int(before[end, label])
        return out[::-1]

    def gradient(self, features: np.ndarray, gold: list[tuple[int, int, int]],
                 ) -> tuple[np.ndarray, np.ndarray]:
        """Of the log-likelihood of one segmentation, from the forward-backward sums."""
        scores, n = self.scores(features), len(features)
        scores[np.arange(n)[:, None] + np.arange(_LONGEST) >= n] = -np.inf
        forward = np.full((n + 1, len(_LABELS)), -np.inf)
        forward[0, 0] = 0.0
        backward = np.full((n + 1, len(_LABELS)), -np.inf)
        backward[n] = 0.0
        for end in range(1, n + 1):
            first = np.arange(max(0, end - _LONGEST), end)
            before = np.logaddexp.reduce(forward[first][:, :, None] + self.follows[None], axis=1)
            forward[end] = np.logaddexp.reduce(before + scores[first, end - 1 - first], axis=0)
        for start in range(n - 1, -1, -1):
            size = np.arange(min(_LONGEST, n - start))
            after = np.logaddexp.reduce(scores[start, size] + backward[start + size + 1], axis=0)
            backward[start] = np.logaddexp.reduce(self.follows + after[None], axis=1)
        whole = np.logaddexp.reduce(forward[n])
        by_weight, by_order = np.zeros_like(self.weights), np.zeros_like(self.follows)
        for start in range(n):
            size = np.arange(min(_LONGEST, n - start))
            rest = scores[start, size] + backward[start + size + 1]
            chance = np.exp(forward[start][None, :, None] + self.follows[None]
                            + rest[:, None, :] - whole)
            by_order -= chance.sum(axis=0)
            by_weight -= features[start, size].T @ chance.sum(axis=1)
        before = 0
        for start, end, label in gold:
            by_weight[:, label] += features[start, end - 1 - start]
            by_order[before, label] += 1
            before = label
        return by_weight, by_order


def _segments(tokens: list[tuple[int, int]], spans: list[Span]) -> list[tuple[int, int, int]] | None:
    """The spans as segments of tokens; None if one doesn't meet token bounds or is too long."""
    starts = {s: i for i, (s, _) in enumerate(tokens)}
    ends = {e: i + 1 for i, (_, e) in enumerate(tokens)}
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        i, j = starts.get(start, -1), ends.get(end, -1)
        if i < at or not i < j <= i + _LONGEST:
            return None
        out += [(k, k + 1, 0) for k in range(at, i)] + [(i, j, _LABELS.index(kind))]
        at = j
    return out + [(k, k + 1, 0) for k in range(at, len(tokens))]


def fit_entities(docs: DataFrame, text: str = "text", sample_rows: int = 400,
                 rounds: int = 15) -> EntityModel:
    """Learn from well-formed data in at most ``sample_rows`` stretches, the first by a hash.

    Each is the first stretch of number-like words in a text, six words and 400 characters at most.
    The features describe a span as a whole, so the model also knows spans that fail a pattern by
    a detail.
    """
    own = F.col(text).cast("string")
    rows = docs.select(own.alias("text")).where(own.rlike("[0-9@]")).select(F.substring_index(
        F.regexp_extract("text", r"(?s)(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+){0,5}",
                         0), "\n", 1).alias("region")).distinct()
    model = EntityModel(np.zeros((_FEATURES, len(_LABELS))), np.zeros((len(_LABELS),) * 2))
    lessons = []
    for row in rows.orderBy(F.xxhash64("region"), "region").limit(sample_rows).collect():
        region = row["region"][:400]
        tokens = [m.span() for m in _TOKEN.finditer(region)]
        gold = _segments(tokens, exact_spans(region))
        if tokens and gold:
            lessons.append((_features(region, tokens), gold))
    squares = [np.full_like(model.weights, 1e-6), np.full_like(model.follows, 1e-6)]
    for _ in range(rounds):
        for features, gold in lessons:
            steps = model.gradient(features, gold)
            for values, step, square in zip((model.weights, model.follows), steps, squares,
                                            strict=True):
                square += step ** 2
                values += 0.3 * step / np.sqrt(square) - 1e-4 * values
    return model


def _merged(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover, in order and apart."""
    starts, ends = [], []
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _further(text: str, exact: list[Span], model: EntityModel, block: int = 2000) -> list[Span]:
    """Spans that the model finds and no exact span touches.

    Exact spans are settled, so the model labels the words between them; each such gap is decoded
    as a whole, with features of ``block`` tokens in memory.
    """
    out = []
    starts, ends = _merged(exact)
    for region in _REGION.finditer(text):
        base, own = region.start(), region[0]
        gaps: dict[int, list[tuple[int, int]]] = {}
        for a, b in (m.span() for m in _TOKEN.finditer(own)):
            known = bisect_left(starts, base + b)  # exact stretches that begin before the token ends
            if not known or ends[known - 1] <= base + a:
                gaps.setdefault(known, []).append((a, b))
        for tokens in gaps.values():
            if not any(own[a:b].isdigit() or own[a:b] == "@" for a, b in tokens):
                continue
            blocks = (_features(own, tokens, i, block) for i in range(0, len(tokens), block))
            out += [(_LABELS[label], base + tokens[first][0], base + tokens[after - 1][1])
                    for first, after, label in model.best(blocks, len(tokens)) if label]
    return out


def find_private(model: EntityModel, text: Column, spark: SparkSession) -> Column:
    """Struct of ``exact`` and ``further`` spans (kind, start, end in code points) of a text."""
    shipped = spark.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf(f"struct<exact: {SPANS}, further: {SPANS}>")
    def find(column: pa.Array) -> pa.Array:
        exact: list[list[dict]] = [[] for _ in column]
        further: list[list[dict]] = [[] for _ in column]
        likely = pc.fill_null(pc.match_substring_regex(column, "[0-9@]"), False)
        for i in pc.indices_nonzero(likely).to_pylist():
            own = column[i].as_py()
            spans = exact_spans(own)
            for out, some in ((exact, spans), (further, _further(own, spans, shipped.value))):
                out[i] = [{"kind": k, "start": s, "end": e} for k, s, e in some]
        return pa.StructArray.from_arrays([pa.array(exact, kind), pa.array(further, kind)],
                                          ["exact", "further"])

    return find(text.cast("string"))


def scan_private(docs: DataFrame, text: str = "text", sample_rows: int = 400) -> DataFrame:
    """Each row as ``doc`` with the personal data in its whole text, as ``exact`` and ``further``.

    Well-formed data always counts; the model adds spans that touch none of it.  A null or empty
    text has none.  Rows that repeat are searched alike; an empty table gives no rows.
    """
    model = fit_entities(docs, text, sample_rows)
    return docs.select(F.struct("*").alias("doc")).select(
        "doc", find_private(model, F.col("doc")[text], docs.sparkSession).alias("found")).select(
        "doc", "found.exact", "found.further")


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: personal data by kind, a digest of the well-formed spans, and all spans."""
    found = scan_private(read_table(spark, data_dir, "documents"))
    order = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)))
    both = F.transform(F.array_sort(F.transform(F.concat("exact", "further"), lambda s: F.struct(
        order[s["kind"]].alias("order"), s["start"].alias("start"), s["end"].alias("end"),
        s["kind"].alias("kind")))), lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc.doc_id", *(count_kind(F.col("exact"), k).alias(f"n_{k}")
                                        for k in KINDS),
                        F.sha2(span_list(F.col("exact")), 256).alias("base_sha256"),
                        span_list(both).alias("spans"))
