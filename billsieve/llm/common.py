"""Shared helpers of the training-data operators: tables, stored intermediates, text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from billsieve.session import fresh_dir

#: Characters of text that one task splits into words at a time.
GROUP_CHARS = 2_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a tables folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back: lost executors then cost no rerun of its steps."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_groups(batches: Iterator[pa.RecordBatch], chars: int = GROUP_CHARS) -> Iterator[pa.RecordBatch]:
    """Slices of Arrow batches (text in the column ``text``) that hold about ``chars`` bytes of text each.

    A task's memory then follows this number, or its longest single text, not the number of rows in a batch.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        first = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > chars:
                yield batch.slice(first, i - first)
                first, total = i, 0
            total += int(size)
        if first < batch.num_rows:
            yield batch.slice(first)


def kept(docs: DataFrame, judge: Callable[[], Callable[[list[str | None]], Iterable[bool]]]) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes, with all their columns, whatever these are named.

    ``judge`` makes a task's judge of many texts.  The decision is made where
    the row is, so rows need no id and no text is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = judge()
        for part in text_groups(batches):
            yield part.filter(pa.array(list(passes(part.column("text").to_pylist())), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
