"""CSV extracts and catalog tables.

CSV is used only at the edges (raw exports in, dashboard extracts out); inside
the job, tables are Parquet registered in Spark's catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# What the reader puts in place of an empty field; no text has it, so quoted empty text stays apart.
_NO_VALUE = "\x00"


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """Read a headered CSV.  Without a schema every column is text, bound by header name.

    Columns are bound by name, not position, and ``NA`` stays text: cast
    afterwards with ``select(col(name).cast(...))`` rather than passing a
    positional schema.  An empty field reads as null, a quoted empty one as empty text.
    Quotes inside a quoted field are doubled, and it may hold line breaks.
    """
    df = spark.read.option("header", True).option("inferSchema", False) \
        .option("enforceSchema", False).option("mode", "FAILFAST") \
        .option("escape", '"').option("multiLine", True).option("nullValue", _NO_VALUE) \
        .option("emptyValue", "").csv(path)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_csv(df: DataFrame, path: str, upper_header: bool = False) -> None:
    """Overwrite a CSV folder with a header row, keeping text whitespace as it is.

    Nulls are written as empty fields, empty text as a quoted one, and quotes inside text
    are doubled; ``upper_header`` upper-cases the header.
    """
    out = df.toDF(*[c.upper() for c in df.columns]) if upper_header else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if absent (optionally at a shared location) and select it."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`{loc}")
    spark.catalog.setCurrentDatabase(namespace)


def replace_table(df: DataFrame, namespace: str, table: str, path: str) -> None:
    """Write ``df`` as Parquet at a fresh ``path`` and point ``namespace.table`` at it.

    An existing table only changes its location, so there is a table at any time, readers holding
    the old files are not disturbed, and a failed write leaves it unchanged.  It must be external
    and have the same columns: a managed table's files belong to the catalog.
    """
    spark = df.sparkSession
    name = f"`{namespace}`.`{table}`"
    exists = spark.catalog.tableExists(f"{namespace}.{table}")
    if exists:
        kind = spark.catalog.getTable(f"{namespace}.{table}").tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{namespace}.{table} is a {kind.lower()} table; not replacing it")
        if spark.table(name).dtypes != df.dtypes:
            raise ValueError(f"{namespace}.{table} has other columns")
    df.write.mode("errorifexists").parquet(path)
    if exists:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
