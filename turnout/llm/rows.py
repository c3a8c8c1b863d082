"""Helpers shared by the corpus operators: carrying input rows, identifying them, storing results.

The operators return each input row whole, in a struct column ``doc``, beside their own columns.
An input may therefore have any further columns, of any name.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.sources.tables import run_folder


def beside(docs: DataFrame) -> DataFrame:
    """One struct column ``doc`` that holds the whole row."""
    return docs.select(F.struct("*").alias("doc"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the session's shared work folder and read back.

    Later steps start from the files, also after executors are lost, and never repeat the work.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _one_row_each(docs: DataFrame) -> bool:
    """Whether ``docs`` is a table as read from one path, so that file and position are a key.

    After a step such as ``explode`` or a join, several rows can come from the same place in a file,
    and a file that is read by two paths gives its rows twice.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return False
    plan = docs._jdf.queryExecution().analyzed()
    return (plan.getClass().getSimpleName() == "LogicalRelation"
            and plan.relation().location().rootPaths().size() == 1)


def from_files(docs: DataFrame) -> DataFrame:
    """``docs`` if it is a table as read from files, else stored and read back."""
    return docs if _one_row_each(docs) else stored(docs, "rows")


def with_row_id(docs: DataFrame) -> DataFrame:
    """``doc`` and ``row``, a key of the row that is the same each time the plan runs.

    Rows are known by file and position (see :func:`from_files`), so those that repeat, or have no
    id, are told apart.
    """
    return from_files(docs).select(F.struct("*").alias("doc"), F.struct(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("line")).alias("row"))


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` (as :func:`with_row_id` gives them) whose ``row`` isn't in ``dropped``.

    Keys meet by hash, so the long texts that travel with them are never sorted.
    """
    return docs.join(dropped.select("row").hint("shuffle_hash"), "row", "left_anti").select("doc.*")
