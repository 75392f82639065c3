"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken 2003).

Each sliding window is fingerprinted by the minimum hash of its word k-grams. Texts that share a full window also share
its fingerprint, so there are no false negatives for spans of that length. Documents are fingerprinted map-side.
A fixed-size bitmap filters out fingerprints that cannot occur in the benchmark. The remaining fingerprints are
expanded to their source windows and joined to the benchmark windows on fingerprint and words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from coverloom.llm.arrays import (
    TokenizedTexts,
    chain,
    build_normalisation_table,
    lengths_to_offsets,
    split_batches,
    concat_ranges,
    run_starts,
    reduce_sliding_windows,
)
from coverloom.llm.corpus import (
    KEY_TYPE,
    join_by_key,
    keyed_texts,
    merge_spans,
    scratch,
    stored,
)
from coverloom.operators.joins import LookupTable, is_small

WINDOW_WORDS = 13
GRAM_WORDS = 8
CONTAMINATED_PERCENT = 5
# Number of 64-bit cells in the benchmark fingerprint bitmap. False positives affect runtime but not results.
BITMAP_CELLS = 2**21

# Word characters are digits, ASCII letters and all non-ASCII characters.
_FOLDING = build_normalisation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
_WINDOWS = (
    "array<struct<fingerprint: bigint, words: binary, start: bigint, end: bigint>>"
)


def _extract_windows(
    words: TokenizedTexts, lengths: Sequence[int], bitmap: np.ndarray | None
) -> pa.ListArray:
    """Return each text's windows of the given lengths, filtered by the fingerprint bitmap if one is provided."""
    hashes, results = words.hashes(), []
    for length in lengths:
        ngram_size = min(length, GRAM_WORDS)
        min_hashes = reduce_sliding_windows(
            reduce_sliding_windows(hashes, ngram_size, chain),
            length - ngram_size + 1,
            np.minimum,
        ).view(np.int64)
        run_offsets = run_starts(min_hashes)
        fingerprints = min_hashes[run_offsets]
        n_windows = np.diff(run_offsets, append=len(min_hashes))
        if bitmap is not None:
            is_hit = (
                bitmap[(fingerprints >> 6) % len(bitmap)] >> (fingerprints & 63)
            ) & 1 == 1
            run_offsets = run_offsets[is_hit]
            n_windows = n_windows[is_hit]
        positions = concat_ranges(run_offsets, n_windows)
        text_idx = np.searchsorted(words.first, positions, "right") - 1
        in_bounds = positions + length <= words.first[text_idx + 1]
        positions = positions[in_bounds]
        text_idx = text_idx[in_bounds]
        start = positions - words.first[text_idx]
        fields = [
            min_hashes[positions],
            pa.array(words.phrases(positions, length), pa.binary()),
            start,
            start + length,
        ]
        results.append(
            (
                text_idx,
                pa.StructArray.from_arrays(
                    fields, ["fingerprint", "words", "start", "end"]
                ),
            )
        )
    text_indices, windows = zip(*results)
    text_idx = np.concatenate(text_indices)
    offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(words.counts)))
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(windows).take(np.argsort(text_idx, kind="stable"))
    )


def _prefilter_windows(
    batches: Iterable[pa.RecordBatch], lengths: Sequence[int], cells: pa.Table | None
) -> Iterator[pa.RecordBatch]:
    bitmap = None
    if cells is not None:
        bitmap = np.zeros(BITMAP_CELLS, np.int64)
        bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"], _FOLDING)
        windows = _extract_windows(words, lengths, bitmap)
        yield pa.record_batch(
            {"key": batch["key"], "n_words": words.counts, "windows": windows}
        )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct benchmark windows with columns ``item``, ``fingerprint``, ``words`` and ``length``."""
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("key"), "text"
    )
    winnow = partial(_prefilter_windows, lengths=range(1, window_words + 1), cells=None)
    fingerprinted = items.mapInArrow(
        winnow, f"key string, n_words bigint, windows {_WINDOWS}"
    )
    windows = fingerprinted.selectExpr(
        "key AS item", f"least(n_words, {window_words}) AS length", "inline(windows)"
    )
    return (
        windows.filter("end - start = length")
        .select("item", "fingerprint", "words", "length")
        .distinct()
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Return one row per document with its ``key``, ``n_words``, matched word ``spans``, matched word count
    ``n_hit``, matched benchmark ``items`` (ids as sorted strings) and a ``contaminated`` flag.

    A word matches if it is part of ``window_words`` consecutive words shared with an item, or of a full match of a
    shorter item. ASCII case and punctuation are ignored. A document is contaminated if at least one word and at least
    ``min_percent`` percent of its words match. Null texts have no words. Items with the same ``item_id`` count once,
    and a null id becomes the empty string. Duplicate documents and those with a null ``doc_id`` each produce a row.
    Other columns are ignored. An empty benchmark matches nothing, and empty ``docs`` produce an empty result.
    """
    with scratch(docs.sparkSession, "winnowing") as materialise:
        benchmark_windows = materialise(_benchmark_windows(benchmark, window_words))
        lengths = sorted(
            row.length
            for row in benchmark_windows.select("length").distinct().collect()
        ) or [window_words]
        by_cell = benchmark_windows.groupBy(
            expr(f"pmod(shiftright(fingerprint, 6), {BITMAP_CELLS})").alias("cell")
        )
        cells = by_cell.agg(
            expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits")
        ).toArrow()

        winnow = partial(_prefilter_windows, lengths=lengths, cells=cells)
        fingerprinted = materialise(
            keyed_texts(docs).mapInArrow(
                winnow, f"key {KEY_TYPE}, n_words bigint, windows {_WINDOWS}"
            )
        )
        candidates = fingerprinted.select("key", inline("windows"))
        matches = LookupTable(benchmark_windows, is_small(benchmark_windows)).join(
            candidates, ["fingerprint", "words"], spread_by=["key"]
        )
        doc_matches = matches.groupBy("key").agg(
            collect_set(struct("start", "end")).alias("spans"),
            sort_array(collect_set("item")).alias("items"),
        )
        report = fingerprinted.drop("windows").join(
            doc_matches.withColumn("spans", merge_spans(col("spans"))), "key", "left"
        )
        report = stored(
            report.withColumns(
                {name: coalesce(name, array()) for name in ("spans", "items")}
            ),
            "hits",
        )

    with_counts = report.withColumn(
        "n_hit",
        expr("aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"),
    )
    return with_counts.withColumn(
        "contaminated", expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the remaining rows unchanged."""
    report = find_contamination(docs, benchmark, window_words, min_percent)
    return join_by_key(docs, report.filter("contaminated").select("key"), "anti")
