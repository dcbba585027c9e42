"""Reading the Parquet tables the jobs run on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{tables_dir}/{name}.parquet``.

    Only the columns a job later selects are read and its filters reach the scan:
    Catalyst prunes the schema and pushes predicates into the Parquet reader.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
