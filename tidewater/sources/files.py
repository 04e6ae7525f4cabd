"""Plain text and delimited files, as tables and as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def text_scan(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One string per line (column ``value``); a folder is read file by file when streaming."""
    return spark.readStream.text(path) if stream else spark.read.text(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
             stream: bool = False) -> DataFrame:
    """Headerless delimited files with a declared schema; a malformed line fails the job."""
    reader = spark.readStream if stream else spark.read
    return reader.schema(schema).options(sep=sep, header=False, mode="FAILFAST").csv(path)


def csv_sink(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Write rows as headerless delimited lines with no quoting (``a,b,c``)."""
    (df.write.mode(mode)
     .options(sep=sep, header=False, quote="", escape="", nullValue="", emptyValue="")
     .csv(path))


def write_with_side_output(df: DataFrame, flag: str, main_path: str, side_path: str,
                           fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write every row to ``main_path`` and the rows whose ``flag`` is true to ``side_path`` too.

    The input is persisted for the two writes, so it is computed once; on a stream
    call this from ``foreachBatch``.
    """
    cached = df.persist()
    try:
        cached.write.mode(mode).format(fmt).save(main_path)
        cached.where(cached[flag]).write.mode(mode).format(fmt).save(side_path)
    finally:
        cached.unpersist()


def write_split(df: DataFrame, flag: str, true_path: str, false_path: str,
                fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write rows with ``flag`` true to one output and the others to a second output
    (the flag column itself is not written)."""
    cached = df.persist()
    try:
        cached.where(cached[flag]).drop(flag).write.mode(mode).format(fmt).save(true_path)
        cached.where(~cached[flag]).drop(flag).write.mode(mode).format(fmt).save(false_path)
    finally:
        cached.unpersist()
