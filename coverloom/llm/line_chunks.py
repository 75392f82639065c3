"""Deduplicate multi-line chunks across the corpus using only built-in DataFrame functions.

Texts are split by content-defined chunking, with a boundary at each local minimum of a rolling hash of the line hashes.
A boundary depends only on nearby lines, so a repeated passage yields the same interior chunks wherever it appears.
Local minima are never adjacent, so chunks have at least two lines, and three on average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from coverloom.llm.corpus import (
    join_by_key,
    let,
    row_key,
    scratch,
    stored,
    with_struct_fields,
)
from coverloom.operators.joins import salted_join, unique_column_name

_TWO_LINES_WITH_WORDS = r"\S[^\S\n]*+\n\s*+\S"


def _rolling_hashes(line_hashes: Column) -> Column:
    """Compute a cyclic polynomial hash (buzhash) over each line and the previous one."""

    def hash_window(current: Column, i: Column) -> Column:
        previous = coalesce(get(line_hashes, i - 1), lit(0))
        return (
            shiftleft(previous, 1)
            .bitwiseOR(shiftrightunsigned(previous, 63))
            .bitwiseXOR(current)
        )

    return transform(line_hashes, hash_window)


def _chunk_starts(lines: Column) -> Column:
    """Return the zero-based start line of each chunk. No boundary isolates the first or last line of the text."""

    def find_starts(hashes: Column) -> Column:
        def is_chunk_start(i: Column) -> Column:
            is_minimum = get(hashes, i - 1) < least(get(hashes, i - 2), get(hashes, i))
            return (i == 0) | (i.between(2, size(hashes) - 2) & is_minimum)

        return F.filter(sequence(lit(0), size(hashes) - 1), is_chunk_start)

    return let(
        let(transform(lines, lambda line: xxhash64(line)), _rolling_hashes), find_starts
    )


def line_chunks(text: Column) -> Column:
    """Split a text into an array of chunks, each a struct of ``first_line``, ``n_lines`` and ``content``."""

    def to_chunks(lines: Column, starts: Column) -> Column:
        def build_chunk(start: Column, i: Column) -> Column:
            n_lines = coalesce(get(starts, i + 1), size(lines)) - start
            content = array_join(F.slice(lines, start + 1, n_lines), "\n")
            return struct(
                start.alias("first_line"),
                n_lines.alias("n_lines"),
                content.alias("content"),
            )

        return transform(starts, build_chunk)

    return let(
        split(text, "\n"),
        lambda lines: let(
            _chunk_starts(lines), lambda starts: to_chunks(lines, starts)
        ),
    )


def _digest(content: str) -> Column:
    return xxhash64(content)


def find_repeated_chunks(docs: DataFrame, min_copies: int = 2) -> DataFrame:
    """Return the ``key`` and duplicate ``chunks`` of each document that contains any.

    If a chunk occurs at least ``min_copies`` times, every occurrence after the first is a duplicate. Hashes only select
    candidates; each one is verified byte for byte against the first occurrence.
    """
    chunks = docs.select(row_key().alias("key"), inline(line_chunks(col("text"))))
    chunks = chunks.filter(col("content").rlike(_TWO_LINES_WITH_WORDS)).withColumn(
        "digest", _digest("content")
    )
    pos = struct("key", "first_line")
    n_rows = count("*").alias("n_rows")
    is_frequent = col("n_rows") >= min_copies

    with scratch(docs.sparkSession, "line-chunks") as store:
        frequent_digests = store(
            chunks.groupBy("digest").agg(n_rows).filter(is_frequent)
        )
        candidates = store(
            salted_join(chunks, frequent_digests, "digest", [pos], "semi")
        )
        firsts = candidates.groupBy("digest", col("content").alias("original")).agg(
            n_rows, F.min(pos).alias("first")
        )
        joined = salted_join(
            candidates, store(firsts.filter(is_frequent)), "digest", [pos]
        )
        duplicates = joined.filter(
            (col("content") == col("original")) & (pos != col("first"))
        )
        by_document = duplicates.groupBy("key").agg(
            collect_set(struct("first_line", "n_lines")).alias("chunks")
        )
        return stored(by_document, "repeated-chunks")


def remove_repeated_chunks(docs: DataFrame, min_copies: int = 2) -> DataFrame:
    """Remove duplicate chunks from ``text`` and add ``n_removed_chunks`` and ``n_removed_lines``.

    If a chunk with two or more non-blank lines occurs at least ``min_copies`` times in the corpus, only its first
    occurrence is kept, ordered by ``doc_id`` (nulls first, ties broken by text hash) and line number. A text with all
    lines removed becomes empty, and a null text stays null. Rows with the same id and text are all returned, with the
    same result. Other columns pass through unless an output column overwrites them. Empty input returns no rows.
    """
    chunks_col = unique_column_name("chunks", docs)
    joined = join_by_key(
        docs,
        find_repeated_chunks(docs, min_copies).withColumnRenamed("chunks", chunks_col),
        "left",
    )
    chunks = coalesce(chunks_col, array())
    removed = flatten(
        transform(
            chunks,
            lambda c: sequence(c["first_line"], c["first_line"] + c["n_lines"] - 1),
        )
    )

    def rebuild_text(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    result = struct(
        when(size(chunks) == 0, col("text"))
        .otherwise(let(split("text", "\n"), rebuild_text))
        .alias("text"),
        size(chunks).cast("bigint").alias("n_removed_chunks"),
        size(removed).cast("bigint").alias("n_removed_lines"),
    )
    return with_struct_fields(joined, result).drop(chunks_col)
