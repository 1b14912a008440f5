"""Feed sinks: delimited text and XML documents.

Writers are plain Spark writers, so every executor writes its own part file.
``single_file=True`` sends the rows to one writer task to produce exactly one
file, which downstream file transfers often need; use it only for feeds whose
size is bounded by the workforce, never for fact-scale output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payweave.session import fresh_output_dir


def _flat_text(df: DataFrame) -> DataFrame:
    """Cast every column to text so the file shows decimals and dates as Spark prints them."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True,
                    single_file: bool = False, sort_by: Sequence[Column] = (), mode: str = "overwrite",
                    compression: str | None = None, split_by: str | None = None) -> None:
    """Write rows as delimited text with a header row.

    Leading and trailing spaces are kept (the journal uses ``' '`` for blank
    fields), quotes are doubled, and an empty string stays distinguishable from
    null. ``sort_by`` orders the rows over the part files, or within the one file
    of ``single_file``. The shuffle before that file's writer leaves the work
    that computes the rows spread over the cluster. ``split_by`` gives each value
    of that column its own folder and file.
    """
    if single_file:
        df = df.repartition(1)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by) if single_file else df.orderBy(*sort_by)
    if split_by:
        df = df.repartition(split_by)
    out = _flat_text(df)
    writer = (out.write.mode(mode)
              .option("header", str(header).lower())
              .option("sep", sep)
              .option("quote", '"')
              .option("escape", '"')
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .option("emptyValue", '""')
              .option("nullValue", ""))
    if compression:
        writer = writer.option("compression", compression)
    if split_by:
        writer = writer.partitionBy(split_by)
    writer.csv(path)


def deliver_feed(feed: DataFrame, path: str, single_file: bool = False, sort_by: Sequence[Column] = ()) -> DataFrame:
    """Compute a feed once, store it, write its file from the stored rows and return them."""
    store = fresh_output_dir(feed.sparkSession, "feed")
    feed.write.parquet(store)
    rows = feed.sparkSession.read.schema(feed.schema).parquet(store)
    write_delimited(rows, path, single_file=single_file, sort_by=sort_by)
    return rows.orderBy(*sort_by) if sort_by else rows


def read_delimited(spark, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read a feed written by :func:`write_delimited` back with its schema."""
    return (spark.read.schema(schema).option("header", "true").option("sep", sep)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("emptyValue", "").option("nullValue", "")
            .csv(path))


def write_xml(docs: DataFrame, path: str, root_tag: str, row_tag: str, mode: str = "overwrite") -> None:
    """Write one XML element ``row_tag`` per row under ``root_tag`` (Spark's built-in XML source)."""
    (docs.write.mode(mode).format("xml")
     .option("rootTag", root_tag).option("rowTag", row_tag)
     .option("nullValue", "").save(path))


def read_xml(spark, path: str, row_tag: str, schema: T.StructType) -> DataFrame:
    """Read documents written by :func:`write_xml` back with their schema, spaces at the ends of values kept."""
    return (spark.read.format("xml").option("rowTag", row_tag).option("nullValue", "")
            .option("ignoreSurroundingSpaces", "false").schema(schema).load(path))
