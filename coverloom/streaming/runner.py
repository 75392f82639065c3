"""Exactly-once stream writes, and backfills from stored tables.

Imagery can be published years late, and its duplicates later still, so no watermark could safely evict state.
The streams therefore keep no state in Spark. State is stored in their output tables, from which each
micro-batch reads only the scenes, tiles or files that it affects; see ``coverloom.sources.state``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coverloom.errors import ResumeConflictError
from coverloom.sources.outputs import Output, Release
from coverloom.sources.state import StateTable, compact_releases
from coverloom.sources.tables import (
    FILES_PER_BATCH,
    Inputs,
    locate_table,
    read_deliveries,
    read_table,
)

# Split a backfill into roughly this many batches or more, so an interruption loses only part of the work.
BACKFILL_BATCHES = 3
MAX_ROWS_PER_COPIED_FILE = 100_000

# Loads a stream's lookup table. Called for each batch, since an existing DataFrame does not pick up new files.
TableLoader = Callable[[], DataFrame]


def publish_batches(
    stream: DataFrame,
    output: Output,
    write_batch: Callable[[DataFrame, Release], None],
    tables: Sequence[StateTable],
    interval: str | None = None,
) -> StreamingQuery:
    """Publish each micro-batch as one release of ``tables`` using ``write_batch``, and compact small releases.

    The stream resumes from its checkpoint and skips a replayed batch. It triggers every ``interval`` if one is
    given; otherwise it processes all available data and stops.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if output.notes().get("last_batch") != [query_id, batch_id]:
            with output.append(last_batch=[query_id, batch_id]) as release:
                write_batch(batch_df, release)
        compact_releases(output, tables)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(publish_batch).option(
        "checkpointLocation", f"{output.path}/_progress"
    )
    return writer.trigger(**trigger).start()


def _get_or_create_split_copy(
    df: DataFrame, name: str, staging_output: Output
) -> Release:
    """Return a release with an exact copy of the table split across several files, reusing it on restart."""
    n_rows = df.count()
    if not staging_output.has(name):
        rows_per_file = min(
            math.ceil(n_rows / BACKFILL_BATCHES), MAX_ROWS_PER_COPIED_FILE
        )
        with staging_output.replace(n_rows=n_rows) as release:
            release.write(name, df, rows_per_file=rows_per_file)
    if staging_output.notes()["n_rows"] != n_rows:
        raise ResumeConflictError(
            f"The table {name} has changed since it was copied to {staging_output.path}"
        )
    return staging_output.releases()[-1]


def read_backfill(output: Output, data_dir: Inputs, name: str) -> DataFrame:
    """Read a stored table as a stream of several micro-batches for the job that writes ``output``.

    Batches consist of whole files, which are read in place. The table is copied first only if it has too few files
    or is the output of another job.
    """
    df = read_table(output.spark, data_dir, name)
    path = locate_table(output.spark, data_dir, name)
    staging_output = Output(output.spark, f"{output.path}/_backfill/{name}")
    n_files = len(df.inputFiles())
    if (
        n_files < BACKFILL_BATCHES
        or isinstance(path, Output)
        or staging_output.has(name)
    ):
        split_copy = _get_or_create_split_copy(df, name, staging_output)
        path = split_copy.path(name)
        n_files = len(split_copy.read(name).inputFiles())
    files_per_batch = min(math.ceil(n_files / BACKFILL_BATCHES), FILES_PER_BATCH)
    return read_deliveries(output.spark, path, name, files_per_batch)
