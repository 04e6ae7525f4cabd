"""Tables registered in the session's catalog (a Hive metastore on a cluster)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_partitioned(spark: SparkSession, df: DataFrame, database: str, table: str, partition_col: str,
                     location: str | None = None) -> DataFrame:
    """Create ``database`` if needed, replace ``table`` with ``df`` partitioned by
    ``partition_col``, list the database's tables and read this one back by name.

    Loading the same input again replaces the table, so rows are never duplicated.
    """
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")
    (df.write.mode("overwrite").format("parquet").partitionBy(partition_col)
     .saveAsTable(f"{database}.{table}"))
    names = [r["tableName"] for r in spark.sql(f"SHOW TABLES IN {database}").collect()]
    if table not in names:
        raise RuntimeError(f"{database}.{table} is not listed in the catalog")
    return spark.table(f"{database}.{table}")


def with_utc_day(df: DataFrame, ts_ms: str, name: str = "day") -> DataFrame:
    """Add the UTC calendar date of an epoch-millisecond column."""
    return df.withColumn(name, F.to_date(F.timestamp_millis(F.col(ts_ms))))
