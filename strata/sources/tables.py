"""Reading and writing warehouse tables.

A warehouse is a folder of Parquet tables, one sub-folder (or ``.parquet``
file) per table. Tables are always read with their explicit schema, so a
missing column reads as null. A missing table is an error unless it is one that
only this library writes, which starts out empty. Layer tables
only ever grow by appends; queue and repaired tables are written as a new
version folder per run, because a Parquet table cannot be overwritten while it
is being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _fs_path(spark: SparkSession, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system Hadoop can reach."""
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist), on any Hadoop file system."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def touch(spark: SparkSession, path: str) -> None:
    """Make an empty file, with its folders, unless it is there."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        fs.create(hpath, False).close()


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, casting and adding missing ones as null."""
    have = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


#: Tables that jobs make themselves, so that a source folder need not have them.
MADE_BY_JOBS = ("bronze_weapons", "retry_weapons", "run_log", "cache_log")


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table of a folder with its explicit schema."""
    schema = schema or schemas.STORED[name]
    path = table_path(folder, name)
    if name in MADE_BY_JOBS and not _exists(spark, path):
        return empty(spark, schema)
    file_schema = spark.read.parquet(path).schema
    names = {f.name for f in file_schema.fields}
    present = T.StructType([f for f in schema.fields if f.name in names])
    df = spark.read.schema(present).parquet(path)
    return conform(df, schema)


def write_table(df: DataFrame, folder: str, name: str, mode: str = "errorifexists") -> str:
    """Write a table into a folder; ``append`` adds files beside existing ones."""
    path = table_path(folder, name)
    df.write.mode(mode).parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` once and read it back, cutting its lineage.

    Used before a result feeds several branches or is appended to a table it
    was computed from (a lazy anti-join would otherwise see its own output).
    """
    path = write_table(df, folder, name, mode="overwrite")
    return spark.read.schema(df.schema).parquet(path)
