"""Readers for the stored input tables and the shared work folder of a session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from turnout.schemas import ARENAS_SCHEMA, MATCH_RESULTS_SCHEMA, RAW_FIXTURES_SCHEMA

_DECLARED = {
    "arenas": ARENAS_SCHEMA,
    "match_results": MATCH_RESULTS_SCHEMA,
    "raw_fixtures": RAW_FIXTURES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table, with its declared schema where the star defines one.

    A declared schema binds columns by name, so a file whose columns come in another
    order still reads correctly, and no schema inference pass is needed.
    """
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over all cores when its scan yields fewer partitions than cores.

    A small input stored as one file with one row group is read by a single
    task, which leaves the rest of the cluster idle during per-row text work.
    Large inputs already split into many partitions and pass through unchanged,
    so this costs a shuffle only where the input is small.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stored tables and extracts.

    It is the cluster's ``spark.checkpoint.dir``.  Only when that is unset and the
    session runs in local mode is a fresh local folder created and registered, so
    that a laptop run works without setup; a cluster run without the setting fails
    rather than writing to one machine's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="turnout-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under :func:`work_dir` for one run of a writing job."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"
