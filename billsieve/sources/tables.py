"""Schemas and readers of the input tables.

Every table is read with an explicit schema, so a scan never infers types and
Parquet column pruning and filter pushdown apply from the start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billsieve.session import sync_checkpoint_dir

RESULT_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("search_id", T.LongType()),
        T.StructField("kw_pos", T.IntegerType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

SEARCH_PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

CRAWLS_SCHEMA = T.StructType(
    [
        T.StructField("crawl_id", T.LongType()),
        T.StructField("search_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

STORE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

SCHEMAS = {
    "result_pages": RESULT_PAGES_SCHEMA,
    "search_params": SEARCH_PARAMS_SCHEMA,
    "crawls": CRAWLS_SCHEMA,
    "store_files": STORE_FILES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the input tables with its explicit schema."""
    sync_checkpoint_dir(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def with_page_no(pages: DataFrame) -> DataFrame:
    """Add ``page_no``: the URL's ``pagina`` query parameter, or 1 without one."""
    param = F.try_parse_url(F.col("url"), F.lit("QUERY"), F.lit("pagina"))
    return pages.withColumn("page_no", F.when(param.isNull(), F.lit(1)).otherwise(param.try_cast("int")))


def read_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured result pages with ``page_no``; repeated deliveries are kept.

    Exact repeats of a capture are left in place on purpose: every job that
    needs one row per capture or card removes them after parsing, on small
    rows, instead of shuffling whole pages.
    """
    return with_page_no(read_table(spark, tables_dir, "result_pages"))


def scan_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per capture: exact repeated deliveries collapse to one."""
    pages = read_result_pages(spark, tables_dir)
    return pages.dropDuplicates(["capture_id"]).select(
        "capture_id", "crawl_id", "search_id", "kw_pos", "keyword", "page_no", "url", "fetched_at", "html"
    )


# DuckDB SQL over ``result_pages`` stating what ``scan_result_pages`` returns.
DISTINCT_CAPTURES_SQL = r"""
SELECT DISTINCT capture_id, crawl_id, search_id, kw_pos, keyword,
       CASE WHEN regexp_matches(url, '[?&]pagina=')
            THEN TRY_CAST(regexp_extract(url, '[?&]pagina=([^&#]*)', 1) AS INTEGER)
            ELSE 1 END AS page_no,
       url, fetched_at, html
FROM result_pages
"""
