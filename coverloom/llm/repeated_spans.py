"""Remove long duplicate substrings from a corpus using run-length Burrows-Wheeler indexes.

A corpus-wide index would not fit in one task, and arbitrary sharding would miss cross-shard matches, so the corpus is
sharded by content. The anchor (minimiser) of a ``min_length``-byte window is its smallest n-gram hash, and consecutive
windows with the same anchor form a segment. Identical windows share an anchor, so an index over all segments for a set
of anchors contains every occurrence of their windows. Segments with a unique anchor cannot match and are never
fetched. Identical segments are deduplicated and shuffled once, with a copy count.

Skewed anchors with too many distinct segments, such as those at the edge of boilerplate, are split recursively: their
segments are treated as a separate corpus with longer n-grams. At the last level an n-gram covers the whole window, so
no window is skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    inline,
    isnotnull,
    length,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)
from xxhash import xxh3_128_digest

from coverloom.llm.arrays import (
    chain,
    concatenated,
    to_binary_array,
    uint64_windows,
    mix64,
    lengths_to_offsets,
    split_batches,
    concat_ranges,
    run_starts,
    reduce_sliding_windows,
)
from coverloom.llm.corpus import Materialiser, merge_spans, scratch, stored
from coverloom.llm.run_index import RunIndex
from coverloom.operators.joins import salted_join, unique_column_name
from coverloom.runtime import repartition_fixed

MIN_LENGTH = 400
# Target shard size. Whole anchor groups are added until a shard reaches it, and larger groups are split.
SHARD_BYTES = 2**19
_HASHED_AT_ONCE = 2**15

_PLACES = "id binary, start bigint, length bigint, anchor bigint, segment binary, copies bigint, recurs boolean"


def _gram_lengths(min_length: int) -> list[int]:
    """Return the n-gram length for each recursion level.

    The first is about a sixth of a window. Each later level leaves about an eighth as many n-grams per window.
    """
    lengths = [max(8, min_length // 6)]
    while lengths[-1] < min_length:
        lengths.append(min_length - (min_length - lengths[-1]) // 8)
    return lengths


def _locate_segments(
    batches: Iterable[pa.RecordBatch], min_length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield the location, anchor and digest of every segment in each text.

    Segments are capped at the number of windows that can contain a single n-gram. Periodic text keeps the same anchor
    for longer, and without the cap would produce a distinct segment for every length at which it occurs.
    """
    n_windows = min_length - gram + 1
    for texts in split_batches(batches, "content", _HASHED_AT_ONCE):
        data, offsets = concatenated(texts["content"])
        gram_hashes = reduce_sliding_windows(
            mix64(uint64_windows(data)[:-8].copy()), gram, chain, covered=8
        )
        anchors = reduce_sliding_windows(gram_hashes, n_windows, np.minimum)

        starts = np.union1d(run_starts(anchors), offsets[:-1])
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(anchors)), offsets[text_idx + 1] - min_length + 1
        )
        n_parts = np.maximum(-((starts - ends) // n_windows), 0)
        starts, text_idx = np.repeat(starts, n_parts) + concat_ranges(
            0, n_parts
        ) * n_windows, np.repeat(text_idx, n_parts)
        ends = np.minimum(np.repeat(ends, n_parts), starts + n_windows)

        # Two windows in a segment can only be identical if the anchor is unchanged after its n-gram leaves the window.
        recurrences = np.flatnonzero(gram_hashes[: len(anchors) - 1] == anchors[1:])
        view, lengths = memoryview(data), ends - starts + min_length - 1
        digests = [
            xxh3_128_digest(view[start : start + n])
            for start, n in zip(starts.tolist(), lengths.tolist())
        ]
        columns = {
            "id": texts["id"].take(text_idx),
            "start": starts - offsets[text_idx],
            "length": lengths,
            "anchor": anchors[starts].view(np.int64),
            "segment": pa.array(digests, pa.binary()),
            "copies": texts["copies"].take(text_idx),
            "recurs": np.searchsorted(recurrences, starts)
            < np.searchsorted(recurrences, ends - 1),
        }
        yield pa.record_batch(columns)


def _extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of the segments listed in each text's ``wanted`` column."""
    for texts in split_batches(batches, "content"):
        contents, requests = texts[
            "content"
        ].to_pylist(), pa.RecordBatch.from_struct_array(texts["wanted"].flatten())
        text_idx = np.repeat(np.arange(len(texts)), texts["wanted"].value_lengths())
        spans = zip(
            text_idx.tolist(),
            requests["start"].to_numpy().tolist(),
            requests["length"].to_numpy().tolist(),
        )
        content = pa.array(
            [contents[i][start : start + n] for i, start, n in spans], pa.binary()
        )
        yield requests.select(["anchor", "segment", "copies", "crowded"]).append_column(
            "content", content
        )


def _shard_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments into shards without splitting an anchor group. The input must be sorted by anchor."""
    pending = []
    for batch in split_batches(batches, "content", SHARD_BYTES // 4):
        shard = pa.concat_batches([*pending, batch])
        pending = [shard]
        if shard.nbytes >= SHARD_BYTES and (
            last_anchor_start := run_starts(shard["anchor"].to_numpy())[-1]
        ):
            yield shard.slice(0, last_anchor_start)
            pending = [shard.slice(last_anchor_start)]
    yield from pending


def _find_shard_matches(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Index each shard and yield the ranges of its segments covered by matches of at least ``min_length`` bytes."""
    for shard in _shard_by_anchor(batches):
        data, offsets = concatenated(shard["content"])
        index = RunIndex.build(data, offsets, shard["copies"].to_numpy())
        edges = np.flatnonzero(
            np.diff(index.matching_statistics() >= min_length, prepend=False)
        )
        starts = edges[0::2]
        ends = edges[1::2] + min_length - 1
        segment_idx = np.searchsorted(index.ends, starts)
        base = offsets[segment_idx] + segment_idx
        yield pa.record_batch(
            {
                "id": shard["segment"].take(segment_idx),
                "first": starts - base,
                "end": ends - base,
            }
        )


def _find_candidate_segments(
    texts: DataFrame, min_length: int, gram: int, materialise: Materialiser
) -> DataFrame:
    """Return the locations of segments whose anchor occurs more than once."""
    with scratch(texts.sparkSession, "anchors") as materialise_temp:
        locations = materialise_temp(
            texts.mapInArrow(
                partial(_locate_segments, min_length=min_length, gram=gram), _PLACES
            )
        )
        n_occurrences = expr("sum(copies + int(recurs)) AS seen")
        anchors = locations.groupBy("anchor").agg(
            count("*").alias("n_rows"), n_occurrences
        )
        return materialise(
            salted_join(
                locations,
                materialise_temp(anchors.filter("seen > 1")),
                "anchor",
                ["id", "start"],
                "semi",
            )
        )


def _find_repeated_ranges(
    texts: DataFrame,
    min_length: int,
    gram_lengths: Sequence[int],
    materialise: Materialiser,
) -> DataFrame:
    """Return byte ranges (``id``, ``first``, ``end``) that together cover the repeated windows in ``texts``.

    Each input row is a distinct text with an ``id``, ``content`` of at least ``min_length`` bytes, and a ``copies``
    count.
    """
    locations = _find_candidate_segments(
        texts, min_length, gram_lengths[0], materialise
    )
    source = F.min(struct("id", "start")).alias("source")
    totals = count("*").alias("n_rows"), F.sum("copies").alias("copies")
    segments = materialise(
        locations.groupBy("anchor", "segment", "length").agg(source, *totals)
    )
    anchors = segments.groupBy("anchor").agg(
        count("*").alias("n_rows"), F.sum("length").alias("n_bytes")
    )
    skewed_anchors = materialise(
        anchors.filter((col("n_bytes") > SHARD_BYTES) & lit(len(gram_lengths) > 1))
    )

    flagged = salted_join(
        segments.drop("n_rows"), skewed_anchors, "anchor", ["segment"], "left"
    )
    request = struct(
        "anchor",
        "segment",
        "copies",
        isnotnull("n_bytes").alias("crowded"),
        "source.start",
        "length",
    )
    requests = flagged.groupBy("source.id").agg(collect_list(request).alias("wanted"))
    schema = (
        "anchor bigint, segment binary, copies bigint, crowded boolean, content binary"
    )
    sources = texts.join(requests.hint("merge"), "id").select("content", "wanted")
    extracted = materialise(sources.mapInArrow(_extract_segments, schema))

    by_anchor = repartition_fixed(
        extracted.filter("NOT crowded"), "anchor"
    ).sortWithinPartitions("anchor")
    matches = by_anchor.mapInArrow(
        partial(_find_shard_matches, min_length=min_length),
        "id binary, first bigint, end bigint",
    )
    if not skewed_anchors.isEmpty():
        skewed_segments = extracted.filter("crowded").selectExpr(
            "segment AS id", "content", "copies"
        )
        matches = matches.unionByName(
            _find_repeated_ranges(
                skewed_segments, min_length, gram_lengths[1:], materialise
            )
        )

    ranges = collect_list(struct("first", "end")).alias("marks")
    by_segment = matches.groupBy(col("id").alias("segment")).agg(ranges)
    by_segment = materialise(
        by_segment.join(segments.select("segment", "n_rows"), "segment")
    )
    located = salted_join(locations, by_segment, "segment", ["id", "start"]).select(
        "id", "start", inline("marks")
    )
    return located.selectExpr("id", "start + first AS first", "start + end AS end")


def _strip_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = concatenated(contents)
    n_spans = spans.value_lengths().to_numpy()
    flat_spans = spans.flatten()
    base_offsets = np.repeat(offsets[:-1], n_spans)
    starts, ends = (
        base_offsets + flat_spans.field(name).to_numpy() for name in ("start", "end")
    )
    kept_bytes = b"".join(
        data[start:end]
        for start, end in zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
    )
    return to_binary_array(
        np.frombuffer(kept_bytes, np.uint8),
        offsets - lengths_to_offsets(ends - starts)[lengths_to_offsets(n_spans)],
    )


def _content_id(content: Column) -> Column:
    return unhex(substring(sha2(content, 256), 1, 32))


def remove_repeated_spans(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``docs`` with the maximal repeated UTF-8 byte ranges in ``spans`` and the remainder in ``kept_bytes``.

    A byte is repeated if it is part of a ``min_length``-byte window that also occurs at another position, in any row.
    All occurrences are removed, including overlapping ones and those in duplicate rows. The remainder may not be
    valid UTF-8. Null texts are treated as empty, and ``doc_id`` may be null or duplicated. Other columns pass through
    unless they share a name with an output column. Empty input returns no rows. Texts and segments are deduplicated
    by 128-bit hash.
    """
    if not 8 <= min_length <= SHARD_BYTES // 2:
        raise ValueError(f"min_length must be between 8 and {SHARD_BYTES // 2}")
    content = coalesce("text", lit("")).cast("binary")
    with scratch(docs.sparkSession, "run-index") as materialise:
        texts = docs.select(_content_id(content).alias("id"), content.alias("content"))
        texts = texts.filter(length("content") >= min_length).groupBy("id")
        texts = materialise(
            texts.agg(first("content").alias("content"), count("*").alias("copies"))
        )
        matches = _find_repeated_ranges(
            texts, min_length, _gram_lengths(min_length), materialise
        )
        text_spans = matches.groupBy("id").agg(
            collect_list(struct(col("first").alias("start"), "end")).alias("spans")
        )
        text_spans = text_spans.join(texts.selectExpr("id", "copies AS n_rows"), "id")
        text_spans = stored(
            text_spans.withColumn("spans", merge_spans(col("spans"))), "repeated-spans"
        )

    keyed_docs = docs.select(_content_id(content).alias("id"), struct("*").alias("row"))
    spans_col = unique_column_name("found", docs)
    with_spans = salted_join(keyed_docs, text_spans, "id", ["row.doc_id"], "left")
    with_spans = with_spans.select("row.*", coalesce("spans", array()).alias(spans_col))
    kept_bytes = arrow_udf(_strip_spans, "binary")(content, spans_col)
    return with_spans.withColumns(
        {"spans": col(spans_col), "kept_bytes": kept_bytes}
    ).drop(spans_col)
