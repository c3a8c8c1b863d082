"""Loading typed tables from staged CSV files, each file once."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnout.schemas import ColumnRule
from turnout.sources.storage import read_csv


def _store_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("source_file", T.StringType()),
                         T.StructField("reasons", T.ArrayType(T.StringType()))])


def _read_store(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(_store_schema(schema)).option(
            "recursiveFileLookup", True).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _store_schema(schema))


def load_staged(spark: SparkSession, staged: str, root: str, schema: T.StructType,
                contract: Iterable[ColumnRule]) -> None:
    """Add the rows of CSV files under ``staged`` that ``root`` doesn't hold yet.

    The files of one load share a header, whose names bind the fields to ``schema``.  A row that
    breaks a rule of ``contract``, or has a field that doesn't fit its type, is kept apart with the
    reasons.  Every row is stored with its file, in one write, so a file is loaded whole or not at
    all, and a load that failed can simply be repeated.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(staged).select(
        F.col("path").alias("source_file"))
    done = _read_store(spark, root, schema).select("source_file").distinct()
    new = [r[0] for r in files.join(done, "source_file", "left_anti").collect()]  # names alone
    if not new:
        return
    text = read_csv(spark, new)
    typed = [text[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields]
    reasons = [F.when(text[f.name].isNotNull() & text[f.name].try_cast(f.dataType).isNull(),
                      F.lit(f"{f.name}: not a {f.dataType.simpleString()}")) for f in schema.fields]
    for rule in contract:
        if rule.not_null:
            reasons.append(F.when(text[rule.column].isNull(), F.lit(f"{rule.column}: missing")))
        if rule.max_length is not None:
            reasons.append(F.when(F.char_length(text[rule.column]) > rule.max_length,
                                  F.lit(f"{rule.column}: over {rule.max_length} characters")))
    text.select(*typed, F.col("_metadata.file_path").alias("source_file"),
                F.array_compact(F.array(*reasons)).alias("reasons")).write.parquet(
        f"{root}/{uuid.uuid4().hex}")


def loaded_rows(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows that were loaded, repeats included."""
    return _read_store(spark, root, schema).where(F.size("reasons") == 0).select(*schema.names)


def rejected_rows(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows that were set aside, with their file and the ``reasons``."""
    return _read_store(spark, root, schema).where(F.size("reasons") > 0)
