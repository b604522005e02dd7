"""The bill store: one JSON document per docket id.

A store is a table ``(file_name, written_at, content)`` where ``content`` is
one bill as a JSON object and ``file_name`` is ``<exp>.json`` with ``/``
written as ``_``.  Stores are written as Parquet tables of that shape, so a
store written here reads back exactly like a store captured elsewhere.

Reading validates every document: empty, truncated or garbage content, JSON
that is not an object, and objects without a non-empty string ``exp`` are
unreadable and count as absent.  Fields are read with an explicit schema.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billsieve.operators.extract import split_docket
from billsieve.session import path_exists
from billsieve.sources.tables import STORE_FILES_SCHEMA

ROW_MAPS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))

# Fields of a stored bill and their types.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("exp", T.StringType()),
        T.StructField("bill_type", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("signers", ROW_MAPS),
        T.StructField("referrals", ROW_MAPS),
        T.StructField("proceedings", ROW_MAPS),
    ]
)

STORE_COLUMNS = [
    "file_name",
    "exp",
    "written_at",
    "bill_type",
    "title",
    "link",
    "summary",
    "metadata",
    "keywords",
    "signers",
    "referrals",
    "proceedings",
]


INDEXED_STORE_SCHEMA = T.StructType(STORE_FILES_SCHEMA.fields + [T.StructField("exp", T.StringType())])
DATED_STORE_SCHEMA = T.StructType(INDEXED_STORE_SCHEMA.fields + [T.StructField("docket_year", T.IntegerType())])
REVISION_SCHEMA = T.StructType(INDEXED_STORE_SCHEMA.fields + [T.StructField("revision", T.LongType())])
#: Folder inside a store that holds newer documents of its files; Spark's readers of the store's own rows skip it.
REVISIONS = "_revisions"


def store_file_name(exp: Column) -> Column:
    """``<exp>.json`` with each ``/`` of the docket id written as ``_``."""
    return F.concat(F.translate(exp, "/", "_"), F.lit(".json"))


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def validate_documents(store_files: DataFrame) -> DataFrame:
    """Add ``_doc`` (the parsed variant), ``readable``, ``reason`` and ``exp`` to store rows.

    ``reason``: ``empty`` for empty or white-space content, ``not_json`` for
    content that is not one JSON object, ``no_exp`` for an object without a
    non-empty string ``exp``; ``NULL`` when readable.
    """
    # A repeated key is odd but readable; without this setting it would make the document unreadable.
    store_files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Only one whole value stands both in brackets and behind a key: text after it would break one of them.
    wrapped = lambda before, after: F.try_parse_json(F.concat(F.lit(before), F.col("content"), F.lit(after)))
    whole = F.try_variant_get(F.col("_listed"), "$[1]", "variant").isNull() & wrapped('{"d":', "}").isNotNull()
    doc = F.when(whole, F.try_variant_get(F.col("_listed"), "$[0]", "variant"))
    is_object = F.coalesce(_json_type(F.col("_doc")).startswith("OBJECT"), F.lit(False))
    exp_value = F.try_variant_get(F.col("_doc"), "$.exp", "string")
    exp_is_string = F.coalesce(
        _json_type(F.variant_get(F.col("_doc"), "$.exp", "variant")) == "STRING", F.lit(False)
    )
    good_exp = is_object & exp_is_string & (F.coalesce(exp_value, F.lit("")) != "")
    reason = (
        F.when(F.trim(F.regexp_replace(F.col("content"), r"\s+", "")) == "", F.lit("empty"))
        .when(~is_object, F.lit("not_json"))
        .when(~good_exp, F.lit("no_exp"))
    )
    return (
        store_files.withColumn("_listed", wrapped("[", "]"))
        .withColumn("_doc", doc)
        .drop("_listed")
        .withColumn("reason", reason)
        .withColumn("readable", F.col("reason").isNull())
        .withColumn("exp", F.when(F.col("readable"), exp_value))
    )


def validate_store(store_files: DataFrame) -> DataFrame:
    """``(file_name, readable, reason, exp, name_matches)`` for every store file."""
    checked = validate_documents(store_files)
    matches = F.when(F.col("readable"), F.col("file_name") == store_file_name(F.col("exp")))
    return checked.select("file_name", "readable", "reason", "exp", matches.alias("name_matches"))


def _field(doc: Column, name: str, dtype: T.DataType) -> Column:
    return F.try_variant_get(doc, f"$.{name}", dtype.simpleString())


def read_records(store_files: DataFrame, with_content: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split store rows into ``(records, unreadable)``.

    ``records`` has one row per readable file with ``STORE_COLUMNS``; a missing
    key or JSON null gives a ``NULL`` scalar, an empty map or an empty array.
    ``with_content`` adds the document itself, which a rewrite needs to keep
    fields that are not read here.  ``unreadable`` keeps the raw rows with their ``reason``, for quarantine.
    """
    doc = F.col("_doc")
    fields = []
    checked = validate_documents(store_files)
    for f in RECORD_SCHEMA.fields:
        if f.name == "exp":
            continue
        value = _field(doc, f.name, f.dataType)
        if isinstance(f.dataType, T.MapType):
            value = F.coalesce(value, F.create_map().cast(f.dataType))
        elif isinstance(f.dataType, T.ArrayType):
            value = F.coalesce(value, F.array().cast(f.dataType))
        fields.append(value.alias(f.name))
    content = [F.col("content")] * with_content
    records = checked.filter("readable").select("file_name", "exp", "written_at", *fields, *content)
    unreadable = checked.filter(~F.col("readable")).select("file_name", "written_at", "content", "reason")
    return records.select(*STORE_COLUMNS, *content), unreadable


def current_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``(file_name, written_at, content, exp)`` of the store at ``path``, each file in its latest revision.

    ``exp`` is null in stores captured elsewhere.  A store without revisions is
    a plain scan; with them, only revised files take part in a shuffle with content.
    """
    files = spark.read.schema(INDEXED_STORE_SCHEMA).parquet(path)
    if not path_exists(spark, os.path.join(path, REVISIONS)):
        return files
    row = F.struct(*INDEXED_STORE_SCHEMA.names)
    latest = _revisions(spark, path).groupBy("file_name").agg(F.max_by(row, "revision").alias("row")).select("row.*")
    return files.join(latest.select("file_name"), "file_name", "left_anti").unionByName(latest)


def _revisions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REVISION_SCHEMA).parquet(os.path.join(path, REVISIONS))


def revise(documents: DataFrame, path: str) -> None:
    """Replace files of the store at ``path`` by newer documents, as every later scan shows.

    ``documents`` is ``(file_name, written_at, content, exp)``, one row per file.
    They are appended, so files that stay as they are aren't rewritten.  One job
    at a time may revise a store.
    """
    spark = documents.sparkSession
    last = 0
    if path_exists(spark, os.path.join(path, REVISIONS)):
        last = _revisions(spark, path).agg(F.max("revision")).first()[0] or 0
    documents.withColumn("revision", F.lit(last + 1).cast("long")).write.mode("append").parquet(os.path.join(path, REVISIONS))


def scan_bill_store(spark: SparkSession, path: str) -> DataFrame:
    """Readable records of the store table at ``path`` (unreadable files count as absent), revisions included."""
    records, _ = read_records(current_files(spark, path))
    return records


def bill_documents(bills: DataFrame, written_at: Column | None = None) -> DataFrame:
    """Store rows ``(file_name, written_at, content, exp)`` for a bills table, one per ``exp``.

    Null fields are written as JSON ``null`` and empty arrays as ``[]``, so a
    round trip keeps them apart.  ``first_seen`` records the bill's first card
    when the bills carry it.  ``exp`` repeats the docket id of a document
    known to be readable, so lookups by docket id read one small column.
    """
    names = [f.name for f in RECORD_SCHEMA.fields]
    parts = [F.col(n) for n in names]
    if "first_capture_id" in bills.columns:
        parts.append(
            F.struct(F.col("first_capture_id").alias("capture_id"), F.col("first_card_pos").alias("card_pos")).alias(
                "first_seen"
            )
        )
    content = F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
    stamp = written_at if written_at is not None else F.current_timestamp()
    return bills.select(
        store_file_name(F.col("exp")).alias("file_name"), stamp.alias("written_at"), content.alias("content"), F.col("exp")
    )


def retagged_documents(updated: DataFrame) -> DataFrame:
    """Store rows of stored records whose ``keywords`` may have grown; nothing else changes.

    ``updated`` has ``file_name``, ``written_at``, ``exp``, ``content``,
    ``keywords`` and ``n_added``.  A record without new keywords keeps its
    document byte for byte; in the others every key but ``keywords`` keeps its value.
    """
    others = F.map_filter(F.from_json("content", "map<string,variant>"), lambda k, v: k != "keywords")
    rest = F.to_json(others, {"ignoreNullFields": "false"})
    retagged = F.concat(
        F.lit('{"keywords":'), F.to_json("keywords"), F.when(rest == "{}", "}").otherwise(F.concat(F.lit(","), F.substring(rest, 2, 1 << 30)))
    )
    content = F.when(F.col("n_added") > 0, retagged).otherwise(F.col("content"))
    return updated.select("file_name", "written_at", content.alias("content"), "exp")


def _dated(documents: DataFrame) -> DataFrame:
    """Store rows with their ``docket_year``, sorted by it in each file, so that lookups skip the pages of other years."""
    return documents.withColumn("docket_year", split_docket(F.col("exp"))["docket_year"]).sortWithinPartitions("docket_year")


def write_bill_store(bills: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``bills`` as a store table at ``path``, one document per docket id.

    The default mode refuses to write over an existing store; pass
    ``mode="append"`` to add new bills to a store.  Failures raise.
    """
    _dated(bill_documents(bills)).write.mode(mode).parquet(path)


def stored_exps(spark: SparkSession, path: str, years: list[int | None] | None = None) -> DataFrame:
    """Docket ids of the readable records of the store at ``path``, one column.

    With ``years``, only ids of these docket years are sure to be among them:
    the scan skips the others where the store says which year a row is of.

    Rows written here carry ``exp`` and are read from that column alone; rows
    without it (a store captured elsewhere) are validated by parsing their
    JSON.  Parquet statistics skip the second read when every row has ``exp``.
    """
    rows = spark.read.schema(DATED_STORE_SCHEMA).parquet(path)
    if years is not None:
        rows = rows.where(F.col("docket_year").isNull() | F.col("docket_year").isin([y for y in years if y is not None]))
    rows = rows.drop("docket_year")
    indexed = rows.filter(F.col("exp").isNotNull()).select("exp")
    records, _ = read_records(rows.filter(F.col("exp").isNull()).drop("exp"))
    return indexed.unionByName(records.select("exp"))


def import_store(store_files: DataFrame, path: str, quarantine_path: str) -> None:
    """Copy a store into ``path`` with each readable document's ``exp``; unreadable ones to quarantine."""
    checked = validate_documents(store_files)
    _dated(checked.filter("readable").select("file_name", "written_at", "content", "exp")).write.mode("errorifexists").parquet(path)
    quarantine(checked.filter(~F.col("readable")).select("file_name", "written_at", "content", "reason"), quarantine_path)


def quarantine(unreadable: DataFrame, path: str) -> None:
    """Keep unreadable store files, with the reason, in a table of their own."""
    unreadable.write.mode("errorifexists").parquet(path)


# DuckDB SQL over the ``store_files`` table stating what ``validate_store`` returns.
STORE_VALIDATION_SQL = r"""
WITH checked AS (
  SELECT file_name, content,
    CASE
      WHEN regexp_replace(content, '\s+', '', 'g') = '' THEN 'empty'
      WHEN NOT json_valid(content) OR json_type(content) <> 'OBJECT' THEN 'not_json'
      WHEN coalesce(json_type(content, '$.exp'), '') <> 'VARCHAR' OR content->>'$.exp' = '' THEN 'no_exp'
    END AS reason
  FROM store_files
)
SELECT file_name,
       reason IS NULL AS readable,
       reason,
       CASE WHEN reason IS NULL THEN content->>'$.exp' END AS exp,
       CASE WHEN reason IS NULL THEN file_name = replace(content->>'$.exp', '/', '_') || '.json' END AS name_matches
FROM checked
"""
