"""Job runtime helpers: the shared working directory, checkpointing, caching and parallelism."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverloom.errors import CoverloomError

T = TypeVar("T")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise CoverloomError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coverloom-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    A checkpoint inherits its plan's size estimate, which compounds across iterative self-joins until planning stalls.
    Reading from Parquet resets the estimate to the size of the files.
    """
    path = new_scratch_dir(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def num_partitions_for_rows(rows: DataFrame, rows_per_task: int) -> int:
    """Return a partition count sized for ``rows_per_task``, at least the session's shuffle partitions. Triggers a count."""
    return max(
        get_shuffle_partitions(rows.sparkSession),
        math.ceil(rows.count() / rows_per_task),
    )


def repartition_fixed(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys`` before a stage that is expensive relative to its input size.

    The explicit partition count prevents AQE from coalescing partitions that are small but costly to process.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def repartition_adaptive(rows: DataFrame, n_partitions: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``n_partitions`` partitions, allowing AQE to coalesce the small ones.

    The rebalance hint enables coalescing and supersedes the repartition, except in sessions that ignore the hint.
    """
    return rows.repartition(n_partitions, *keys).hint("rebalance", n_partitions, *keys)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan that has fewer partitions than the default parallelism. Larger scans are not shuffled."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing_columns), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of parameter or summary rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
