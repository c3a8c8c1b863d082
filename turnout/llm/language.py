"""Language identification with error-correcting output codes over hashed trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.grams import bucket_counts, mean_weights
from turnout.sources.tables import read_table

UNDETERMINED = "und"


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of +1 and -1, one row each, far apart from each other.

    Up to seven languages get the exhaustive code: every way to part them in two, once.  More get
    as many random bits as keep any two codewords apart in about half of them.
    """
    if n < 2:
        return np.ones((n, 1))
    if n <= 7:
        parts = np.arange(1, 2 ** (n - 1))
        return np.where(parts >> np.arange(n)[:, None] & 1, 1.0, -1.0)
    bits = np.random.default_rng(n).integers(0, 2, (n, 16 * int(np.ceil(np.log2(n)))))
    bits[0], bits[1] = 0, 1  # no column puts all languages on one side
    return 2.0 * bits - 1


@dataclass(frozen=True)
class LanguageModel:
    """One linear trigram classifier per bit, and how far each bit is trusted per language."""

    languages: tuple[str, ...]
    code: np.ndarray  # (languages, bits)
    weights: np.ndarray  # (buckets, bits)
    trust: np.ndarray  # (languages, bits), each row adds up to 1
    spread: float  # typical size of a bit's score

    def losses(self, texts: list[bytes]) -> np.ndarray:
        """Distance of each text to each codeword: trusted bits count by their exponential loss."""
        scores = mean_weights(texts, self.weights) / self.spread
        margins = np.clip(scores[:, None, :] * self.code[None], -8, 8)
        return (self.trust[None] * np.exp(-margins)).sum(axis=2)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  sample_rows: int = 20_000, buckets: int = 1 << 15) -> LanguageModel:
    """Learn a model from the rows with a language.

    ``sample_rows`` bounds the rows whose trigrams are counted, about as many for each language,
    chosen by a hash of the text.  Only the sums per language leave the executors.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), codewords(0), np.zeros((buckets, 1)), np.zeros((0, 1)), 1.0)
    share = sample_rows / len(languages)
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    limit = F.create_map(*(F.lit(x) for k in languages for x in (k, share / sizes[k])))

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for t, k in zip(texts, batch.column("lang").to_pylist(), strict=True):
                counts = bucket_counts(t.lower(), buckets)
                sums[k] = sums.get(k, 0) + counts / counts.sum()
        for k, v in sums.items():
            used = np.flatnonzero(v)
            yield pa.record_batch({"lang": pa.array([k] * len(used), pa.string()),
                                   "bucket": pa.array(used, pa.int64()), "n": pa.array(v[used])})

    table = np.zeros((len(languages), buckets))
    place = {k: i for i, k in enumerate(languages)}
    for r in (rows.where(drawn < limit[F.col("lang")])
              .mapInArrow(count_grams, "lang string, bucket bigint, n double")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toLocalIterator()):
        table[place[r["lang"]], r["bucket"]] = r["n"]

    shares = (table + 1e-3) / (table + 1e-3).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    for_one, for_other = ((side.T @ shares) / np.maximum(side.sum(axis=0), 1)[:, None]
                          for side in ((code > 0) * 1.0, (code < 0) * 1.0))
    weights = (np.log(for_one + 1e-9) - np.log(for_other + 1e-9)).T
    expected = shares @ weights * code  # mean score of each bit within each language
    trust = np.maximum(expected, 1e-6)
    return LanguageModel(languages, code, weights, trust / trust.sum(axis=1, keepdims=True),
                         float(np.abs(expected).mean()) or 1.0)


def predict_language(model: LanguageModel, text: Column, spark: SparkSession,
                     close: float = 0.2) -> Column:
    """Struct ``lang``, ``score`` (0 to 1) and ``ambiguous`` for a text column.

    The nearest codeword wins; a tie goes to the first language by name.  ``ambiguous`` says that
    the runner-up has a probability within ``close`` of the winner's.  A null text, or one without
    a letter, is ``und`` with score 0, as is every text if the model knows no language.
    """
    shipped = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, ambiguous: boolean>")
    def predict(column: pa.Array) -> pa.Array:
        known = shipped.value
        langs, scores = [UNDETERMINED] * len(column), np.zeros(len(column))
        unsure = np.ones(len(column), bool)
        has = [i for i, t in enumerate(column.to_pylist()) if t and any(map(str.isalpha, t))]
        if has and known.languages:
            raw = column.take(pa.array(has)).cast(pa.binary()).to_pylist()
            losses = known.losses([t.lower() for t in raw])
            odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
            odds /= odds.sum(axis=1, keepdims=True)
            for i, k in zip(has, losses.argmin(axis=1), strict=True):
                langs[i] = known.languages[k]
            scores[has] = odds.max(axis=1)
            ranked = np.sort(np.c_[odds, np.zeros(len(odds))], axis=1)
            unsure[has] = ranked[:, -1] - ranked[:, -2] < close
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores), pa.array(unsure)],
            ["lang", "score", "ambiguous"])

    return predict(text.cast("string"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       predict_language(model, F.col("text"), spark).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
        "found.ambiguous")
