"""Text quality: weak heuristic labellers, weighed by agreement, teach a hashed linear scorer."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.grams import bucket_counts, mean_weights
from turnout.sources.tables import read_table

GOOD, ABSTAINS, POOR = 1, 0, -1
LABELLERS = 6
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MARKS = b"!#$%&*+=<>@^_|~{}[]\\/"
_PRIOR_LENGTH = 64
_LONG_RUN = 48  # bytes without a blank that no usual word has
_PIECE = 12
_ONE_DIGIT = bytes.maketrans(b"123456789", b"000000000")
_REPEATED = b"\x01\x02\x03"  # stands for a word equal to the one before it


def _vote(value: float, good: float, poor: float) -> int:
    return GOOD if value <= good else POOR if value >= poor else ABSTAINS


def _units(text: bytes) -> list[bytes]:
    """The words of a text.  Scripts without blanks have none, so long runs count in pieces of them."""
    return [w[i:i + _PIECE] for w in text.split() for i in range(0, len(w), _PIECE if len(w) > _LONG_RUN else len(w))]


def votes(text: bytes) -> tuple[int, ...]:
    """What each of the LABELLERS says; all abstain on fewer than three words."""
    words = _units(text)
    n = len(words)
    if n < 3:
        return (ABSTAINS,) * LABELLERS
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    marks = len(text) - len(text.translate(None, _MARKS))
    again = sum(map(eq, words, words[1:]))
    distinct = sum(len(set(words[i:i + 50])) for i in range(0, n, 50))
    bare = sum(words.count(m) for m in (b"|", b"-", b"*", b"#", b"/", b"=", b"~"))
    loud = sum(text.count(m) for m in (b"!!", b"**", b"##", b"%%", b"$$", b"&&"))
    return (_vote(capitals / len(text), 0.1, 0.3),
            _vote(marks / len(text), 0.01, 0.05),  # signs that prose rarely has
            _vote(again / n, 0.02, 0.2),  # the same word again and again
            _vote(1 - distinct / n, 0.5, 0.7),  # few different words
            _vote(bare / n, 0.02, 0.15),  # signs in place of words
            _vote(loud / n, 0.0, 0.1))  # runs of one sign


def labeller_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100,
                        ) -> tuple[np.ndarray, np.ndarray, float]:
    """Posterior of good quality per pattern of votes, by expectation-maximisation.

    ``patterns`` (patterns, labellers) holds the distinct votes and ``counts`` how many texts have
    each.  Also returns how often each labeller gives each vote on poor and on good texts (2,
    labellers, 3), and the share of good texts.  At the start a labeller notices a third of all
    poor texts and is rarely wrong about good ones, as each looks for one fault among several.
    """
    said = np.stack([patterns == v for v in (POOR, ABSTAINS, GOOD)], axis=2).astype(float)
    rates = np.repeat([[[0.34, 0.16, 0.5]], [[0.01, 0.09, 0.9]]], patterns.shape[1], axis=1)
    share = 0.8
    heard = np.array([1.0, 0.0, 1.0])  # who abstains says nothing about the text
    for _ in range(rounds):
        log = np.einsum("clv,plv->cp", np.log(rates) * heard, said) + np.log([[1 - share], [share]])
        posterior = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
        weight = np.stack([1 - posterior, posterior]) * counts
        rates = np.einsum("cp,plv->clv", weight, said) + 0.5
        rates /= rates.sum(axis=2, keepdims=True)
        share = (weight[1].sum() + 1) / (counts.sum() + 2)
    return posterior, rates, share


def _marked(text: bytes) -> bytes:
    """The text as trigrams should see it: repeated words marked, all digits alike."""
    words = text.split()
    return b" ".join([b"", *(_REPEATED if a == b else b for a, b in zip([b"", *words], words))]
                     ).translate(_ONE_DIGIT)


@dataclass(frozen=True)
class QualityModel:
    """A weight per trigram bucket; a text's score is logistic in their mean.

    The share of good texts counts as much as _PRIOR_LENGTH bytes of text, so a few odd letters don't
    condemn a short one.
    """

    weights: np.ndarray  # (buckets, 1)
    slope: float
    cut: float
    share: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        marked = [_marked(t) for t in texts]
        own = self.slope * (mean_weights(marked, self.weights)[:, 0] - self.cut)
        length = np.array([len(t) for t in marked])
        prior = np.log(self.share / (1 - self.share))
        margin = (length * own + _PRIOR_LENGTH * prior) / (length + _PRIOR_LENGTH)
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def fit_quality(docs: DataFrame, text: str = "text", sample_rows: int = 40_000,
                buckets: int = 1 << 15) -> QualityModel:
    """Learn a scorer from unlabelled texts.

    All texts are put to the labellers, whose patterns of votes are counted and weighed.  The
    scorer learns from about ``sample_rows`` texts, chosen by a hash of the text, each counting as
    good and as poor by its posterior.
    """
    @F.arrow_udf("array<tinyint>")
    def vote(column: pa.Array) -> pa.Array:
        return pa.array([votes(t) for t in column.cast(pa.binary()).to_pylist()],
                        pa.list_(pa.int8()))

    rows = docs.select(F.col(text).cast("string").alias("text")).where("text IS NOT NULL")
    table = rows.groupBy(vote("text").alias("votes")).count().collect()  # at most 3 ** 6 rows
    patterns = np.array([r["votes"] for r in table], int).reshape(len(table), LABELLERS)
    counts = np.array([r["count"] for r in table], float)
    found, _, good_share = labeller_accuracies(patterns, counts)
    posterior = dict(zip(map(tuple, patterns.tolist()), found.tolist(), strict=True))
    share = sample_rows / max(counts.sum(), 1)
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, buckets))
        for batch in batches:
            for t in batch.column("text").cast(pa.binary()).to_pylist():
                good = posterior[votes(t)]
                grams = bucket_counts(_marked(t), buckets)
                sums += np.array([[1 - good], [good]]) * (grams / grams.sum())
        yield pa.record_batch({"bucket": pa.array(np.arange(buckets)), "poor": pa.array(sums[0]),
                               "good": pa.array(sums[1])})

    sums = np.zeros((2, buckets))
    for r in drawn.mapInArrow(count_grams, "bucket bigint, poor double, good double").groupBy(
            "bucket").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good")
                          ).toLocalIterator():
        sums[:, r["bucket"]] = r["poor"], r["good"]
    shares = (sums + 1e-3) / (sums + 1e-3).sum(axis=1, keepdims=True)
    weights = np.clip(np.log(shares[1] / shares[0]), -4, 4)[:, None]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield pa.record_batch({
                "score": pa.array(mean_weights([_marked(t) for t in texts], weights)[:, 0]),
                "good": pa.array([posterior[votes(t)] for t in texts], pa.float64())})

    # The cut errs least on the sample, by a histogram of its scores; a good text that is lost
    # counts as ten poor ones that stay.
    place = F.round(F.col("score") * 100).cast("int")
    seen = drawn.mapInArrow(summed, "score double, good double").groupBy(
        place.alias("place")).agg(F.sum("good").alias("good"),
                                  F.sum(1 - F.col("good")).alias("poor")).orderBy("place").collect()
    if not seen:
        return QualityModel(weights, 1.0, -1.0, good_share)
    good, poor = (np.array([r[c] for r in seen]) for c in ("good", "poor"))
    wrong = 10 * np.r_[0, np.cumsum(good)] + np.r_[np.cumsum(poor[::-1])[::-1], 0]
    places = np.array([r["place"] for r in seen]) / 100
    edges = np.r_[places[0] - 1, (places[1:] + places[:-1]) / 2, places[-1] + 1]
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    return QualityModel(weights, 8.0, float(edges[best[len(best) // 2]]), good_share)


def quality_score(model: QualityModel, text: Column, spark: SparkSession) -> Column:
    """Probability-like score of good quality, 0 to 1; null for a null text."""
    shipped = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
        return pa.array(shipped.value.scores(texts), mask=column.is_null().to_numpy(False))

    return score(text.cast("string"))


def rate_documents(docs: DataFrame, text: str = "text", sample_rows: int = 40_000) -> DataFrame:
    """Each row as ``doc``, its ``score`` and whether it is ``kept``: scored 0.5 or more.

    A null, empty or blank text has score 0 and isn't kept.  Rows that repeat are rated alike.  An
    empty table gives no rows.
    """
    model = fit_quality(docs, text, sample_rows)
    blank = F.coalesce(F.col("doc")[text].cast("string"), F.lit("")).rlike(r"\A\s*\z")
    score = F.when(blank, 0.0).otherwise(
        quality_score(model, F.col("doc")[text], docs.sparkSession))
    return docs.select(F.struct("*").alias("doc")).select("doc", score.alias("score")).select(
        "doc", "score", (F.col("score") >= 0.5).alias("kept"))


def drop_poor(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with texts of good quality; see :func:`rate_documents`."""
    return rate_documents(docs).where("kept").select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its quality score and whether the filter keeps it."""
    return rate_documents(read_table(spark, data_dir, "documents")).select(
        "doc.doc_id", "score", "kept")
