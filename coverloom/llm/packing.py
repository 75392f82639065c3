"""Pack documents into fixed-length training sequences with few splits and little padding.

Documents longer than a sequence are split. Further splits are made only for lengths that do not pack efficiently.
Only a histogram of piece lengths is collected to the driver. ``cutting_stock`` turns it into packing patterns, and the
n-th piece of each length is assigned to the n-th slot of that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from coverloom.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from coverloom.llm.corpus import scratch
from coverloom.llm.cutting_stock import CuttingPlan, Pattern, plan_with_splits
from coverloom.llm.tokens import encode_batches, read_vocabulary
from coverloom.operators.ranking import with_running_totals
from coverloom.runtime import create_local_df

SEQUENCE_LENGTH = 1024
# Above this padding ratio, documents that would fit in a single sequence are split too.
MAX_PADDING = 0.01
ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOTS_SCHEMA = "slot_length bigint, first_rank bigint, end_rank bigint, per_sequence int, first_sequence bigint, first_offset int"


def _split_documents(
    batches: Iterable[pa.RecordBatch],
    vocabulary: str,
    end_id: int,
    capacity: int,
    splits: Mapping[int, Pattern],
) -> Iterator[pa.RecordBatch]:
    """Tokenise and split each document into full sequences and a remainder, which is subdivided per ``splits``."""
    parts_by_length = pa.array(
        [splits.get(length, (length,)) for length in range(capacity + 1)],
        pa.list_(pa.int64()),
    )
    for docs, ids, offsets in encode_batches(batches, vocabulary, end_id):
        doc_tokens = np.diff(offsets)
        n_pieces = -(-doc_tokens // capacity)
        doc_idx = np.repeat(np.arange(len(docs)), n_pieces)
        parts = parts_by_length.take(
            np.minimum(
                doc_tokens[doc_idx] - concat_ranges(0, n_pieces) * capacity, capacity
            )
        )
        doc_idx, length = (
            np.repeat(doc_idx, parts.value_lengths()),
            parts.flatten().to_numpy(),
        )
        piece_offsets = lengths_to_offsets(length)
        columns = {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": piece_offsets[:-1] - offsets[doc_idx],
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": to_binary_array(
                ids.astype(ID_TYPE), piece_offsets * ID_TYPE.itemsize
            ),
        }
        yield pa.record_batch(columns)


def _generate_slots(plan: CuttingPlan) -> Iterator[tuple]:
    """Yield one row per pattern and piece length, with the rank range of its pieces and the first one's position."""
    assigned, first_sequence = Counter(), 0
    for pattern, n_sequences in plan.uses:
        offset = 0
        for length, count in sorted(Counter(pattern).items(), reverse=True):
            yield length, assigned[length], assigned[
                length
            ] + n_sequences * count, count, first_sequence, offset
            assigned[length] += n_sequences * count
            offset += length * count
        first_sequence += n_sequences


def place_pieces(
    docs: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    tokenizer_file: str | None = None,
    max_padding: float = MAX_PADDING,
    condense: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, split the ids into pieces, and assign each piece to a sequence.

    Each row has a ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    ``ids`` as little-endian 32-bit integers, a zero-based ``sequence_id``, and an ``offset`` in that sequence. Pieces
    are placed without gaps. Callers that only need a digest of the ids can pass ``condense``, which replaces them
    before materialisation. Texts are tokenised a second time if further splits are needed to meet ``max_padding``.

    A null or empty text yields one piece containing the end id. All rows are packed, including duplicates and rows
    with a null ``doc_id``. Pieces of equal length are ranked by ``doc_id``, ``start`` and then content, so the result
    is independent of partitioning. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    split = partial(
        _split_documents,
        vocabulary=read_vocabulary(tokenizer_file),
        end_id=end_id,
        capacity=sequence_length,
    )

    def split_into_pieces(splits: Mapping[int, Pattern]) -> DataFrame:
        return texts.mapInArrow(
            partial(split, splits=splits), _PIECES_SCHEMA
        ).withColumn("ids", condense(col("ids")))

    with scratch(spark, "pieces") as materialise:
        pieces = materialise(split_into_pieces({}))
        plan, splits = plan_with_splits(
            dict(pieces.groupBy("length").count().collect()),
            sequence_length,
            max_padding,
        )
        if splits:
            pieces = materialise(split_into_pieces(splits))
        hashed = pieces.withColumn("content", xxhash64("doc_tokens", "ids"))
        ranked = with_running_totals(
            hashed, ["length"], ["doc_id", "start", "content"], place=lit(1)
        )

    # Safe to broadcast: the number of patterns, and therefore slots, is bounded by the sequence length.
    slots = broadcast(create_local_df(spark, _generate_slots(plan), _SLOTS_SCHEMA))
    return ranked.join(
        slots, expr("length = slot_length AND place > first_rank AND place <= end_rank")
    ).selectExpr(
        *pieces.columns,
        "first_sequence + (place - 1 - first_rank) div per_sequence AS sequence_id",
        "first_offset + (place - 1 - first_rank) % per_sequence * length AS offset",
    )


def pack_sequences(
    docs: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    tokenizer_file: str | None = None,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` padded with ``end_id``, and ``pieces``.

    The pieces come from ``place_pieces``. Their offsets mark document boundaries, so a trainer can mask
    cross-document attention.
    """
    pieces = place_pieces(docs, sequence_length, end_id, tokenizer_file, max_padding)
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        ids,
        sequence_length * ID_TYPE.itemsize,
        lit(np.array(end_id, ID_TYPE).tobytes()),
    )
    piece_metadata = transform("parts", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded_ids.alias("ids"),
        piece_metadata.alias("pieces"),
    )
