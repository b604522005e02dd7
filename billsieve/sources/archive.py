"""Yearly archives of bills: one gzip-compressed JSON bundle per docket year.

A bundle is the folder ``docket_year=<yyyy>`` of a partitioned JSON dataset.
Writing replaces only the bundles of the years present in the input (dynamic
partition overwrite) and leaves other years untouched; reading one year
prunes every other folder.

Before the write, rows are rebalanced by year: adaptive execution keeps each
year's rows together (one file for a small year) and splits an oversized
year into several files of the advisory size instead of one huge task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billsieve.sources.store import RECORD_SCHEMA

ARCHIVE_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("docket_year", T.IntegerType())])


def write_archive(bills: DataFrame, path: str) -> None:
    """Write ``bills`` (with ``docket_year``) as yearly gzip JSON bundles under ``path``."""
    cols = [f.name for f in RECORD_SCHEMA.fields]
    (
        bills.select(*cols, "docket_year")
        .hint("rebalance", "docket_year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .option("ignoreNullFields", "false")
        .partitionBy("docket_year")
        .json(path)
    )


def read_archive(spark: SparkSession, path: str, years: list[int] | None = None) -> DataFrame:
    """Read archived bills; with ``years``, only those bundles are read."""
    df = spark.read.schema(ARCHIVE_SCHEMA).json(path)
    if years is not None:
        df = df.filter(F.col("docket_year").isin(years))
    return df


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Write the archive manifest (one row per year) as a small JSON table."""
    manifest.write.mode("overwrite").json(path)
