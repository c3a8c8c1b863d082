"""Rows without id or text, rows that repeat, further columns of any name, and empty tables."""

import pytest
from pyspark.sql import functions as F

from turnout.llm import (
    decontaminate,
    exact_dedup,
    language,
    lines,
    near_dedup,
    packing,
    private,
    quality,
    secrets,
)
from turnout.llm.rows import from_files
from turnout.sources.tables import run_folder


def operators(spark, tokenizer):
    items = spark.createDataFrame([("b", "alpha beta gamma")], "item_id string, text string")
    return {
        "packing": lambda d: packing.pack(d, tokenizer),
        "copies": exact_dedup.find_copies,
        "secrets": lambda d: secrets.scan_versions(d, run_folder(spark, "ledger")),
        "language": lambda d: d.select(language.predict_language(
            language.fit_languages(d), F.col("text"), spark)),
        "lines": lines.drop_common_lines,
        "near copies": near_dedup.find_near_copies,
        "quality": quality.rate_documents,
        "overlaps": lambda d: decontaminate.find_overlaps(d, items),
        "private": private.scan_private,
    }


NAMES = ("packing", "copies", "secrets", "language", "lines", "near copies", "quality", "overlaps",
         "private")


@pytest.mark.parametrize("name", NAMES)
def test_every_row_has_a_result(spark, tokenizer, odd_rows, name):
    assert operators(spark, tokenizer)[name](odd_rows).count() == 7


@pytest.mark.parametrize("name", NAMES)
def test_empty_table(spark, tokenizer, odd_rows, name):
    assert operators(spark, tokenizer)[name](odd_rows.limit(0)).collect() == []


def test_one_of_repeated_rows_stays(odd_rows):
    kept = exact_dedup.drop_copies(odd_rows)
    assert kept.columns == odd_rows.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(5, "Alpha beta gamma"), (7, "")]


def test_smallest_id_stays_on_request(odd_rows):
    kept = exact_dedup.find_copies(odd_rows, keep="smallest").where("kept").collect()
    assert sorted(r.id for r in kept) == [5, 6]


def test_one_of_near_copies_stays(odd_rows):
    kept = near_dedup.drop_near_copies(odd_rows)
    assert kept.columns == odd_rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [5, 6]


def test_filters_keep_columns(spark, odd_rows):
    items = spark.createDataFrame([("b", "alpha beta gamma")], "item_id string, text string")
    clean = decontaminate.drop_contaminated(odd_rows, items)
    assert clean.columns == odd_rows.columns
    assert [r.doc_id for r in clean.collect() if r.text] == [] and clean.count() == 3
    assert quality.drop_poor(odd_rows).columns == odd_rows.columns


@pytest.fixture()
def paragraphs(spark, scratch):
    """Texts read from files and split, so that several rows come from the same place in a file."""
    # Made-up texts and credentials.
    rows = [(1, "shared words of both texts\nnothing to hide here but a few plain remarks"),
            (2, "shared words of both texts\ntoken=abcdef stands only in the second one")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/texts")
    return spark.read.parquet(f"{scratch}/texts").select(
        "doc_id", F.explode(F.split("text", "\n")).alias("text"))


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, near_dedup.drop_near_copies])
def test_only_copies_go_from_split_texts(paragraphs, drop):
    kept = [r.text for r in drop(paragraphs).collect()]
    assert sorted(kept) == sorted({r.text for r in paragraphs.collect()}) and len(kept) == 3


def test_secrets_of_split_texts(spark, paragraphs):
    ledger = run_folder(spark, "ledger")
    found = secrets.scan_versions(paragraphs, ledger).collect()
    assert sorted((r.path, len(r.spans)) for r in found) == [(1, 0), (1, 0), (2, 0), (2, 1)]
    assert spark.read.parquet(ledger).where(F.size("spans") > 0).count() == 1


def test_files_read_twice(spark, scratch):
    spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string").write.parquet(f"{scratch}/texts")
    once, twice = spark.read.parquet(f"{scratch}/texts"), spark.read.parquet(*[f"{scratch}/texts"] * 2)
    assert from_files(once) is once
    assert twice.count() == 2 and exact_dedup.drop_copies(twice).count() == 1
