"""Shared helpers for text operators: reading tables, building row keys and materialising intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from coverloom.operators.joins import is_small, unique_column_name
from coverloom.runtime import new_scratch_dir
from coverloom.sources.tables import table_path

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materialiser = Callable[[DataFrame], DataFrame]


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table. Small tables have too few input splits, so they are repartitioned across all cores."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.repartition(spark.sparkContext.defaultParallelism) if is_small(df) else df


def row_key() -> Column:
    """Build a composite key of id and text hash that identifies a document even if ``doc_id`` is null or duplicated."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key().alias("key"), "text")


def join_by_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to operator results, using the ``key`` column of ``results`` as the join key.

    Results scale with the corpus, so they are never broadcast, regardless of their size on disk.
    """
    join_key = unique_column_name("key", docs)
    results = results.withColumnRenamed("key", join_key).hint("merge")
    return (
        docs.withColumn(join_key, row_key()).join(results, join_key, how).drop(join_key)
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and expand its fields into columns, replacing existing columns with the same names."""
    temp_col = unique_column_name("fields", df)
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: body(x))[0]


def merge_spans(spans: Column) -> Column:
    """Merge spans into sorted, disjoint intervals. A gap occurs where the n-th end precedes the next start."""

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (end < get(starts, i + 1))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        sort_array(spans["start"]),
        lambda starts: let(sort_array(spans["end"]), partial(merge, starts)),
    )


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Spark cleans up the shuffle files as soon as the write completes."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``df`` in the shared scratch directory so that it survives executor loss and has a known size."""
    return write_and_read(df, new_scratch_dir(df.sparkSession, purpose))


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Materialiser]:
    """Yield a function like ``stored`` for temporary tables, which are deleted when the block completes."""
    scratch_dir = new_scratch_dir(spark, purpose)
    counter = count()
    yield lambda df: write_and_read(df, f"{scratch_dir}/{next(counter)}")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )
