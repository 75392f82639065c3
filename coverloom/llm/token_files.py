"""Store a tokenised corpus as ORC files that support stripe-level reads and lookups by document id.

``<folder>/tokens`` holds one row per document, in shards range-partitioned by ``doc_id``. ORC stores the token ids and
counts with integer run-length encoding. A row index and a Bloom filter on ``doc_id`` let readers skip files, stripes
and row groups that cannot contain the requested document. ``<folder>/shards`` holds each shard's global token offset.
It is written last, so a corpus without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from coverloom.llm.tokens import encode_batches, read_vocabulary
from coverloom.runtime import create_local_df, get_shuffle_partitions

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start bigint"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. Stripes are the unit of read parallelism, and row groups the unit of data skipping."""

    stripe_bytes: int = 32 * 2**20
    rows_per_group: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_group,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_group,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def _encode_shard(
    batches: Iterable[pa.RecordBatch], vocabulary: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId()
    token_offset = 0
    for docs, ids, offsets in encode_batches(batches, vocabulary, end_id):
        columns = {
            "doc_id": docs["doc_id"],
            "shard": np.full(len(docs), shard_id, np.int32),
            "start_in_shard": token_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pa.ListArray.from_arrays(offsets, ids),
        }
        yield pa.record_batch(columns)
        token_offset += len(ids)


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int = 2,
    tokenizer_file: str | None = None,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenise each ``text``, append ``end_id``, and write the ids in ``doc_id`` order. ``folder`` must be new.

    A null or empty text yields only the end id. Rows with a null ``doc_id`` sort first, ties are broken by a hash of
    the text, and duplicate rows are preserved. Other columns are ignored. Empty input produces an empty corpus.
    The shuffle happens before tokenisation because the texts are smaller than their token ids.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("tie"), "text"
    )
    ordered = texts.repartitionByRange(
        get_shuffle_partitions(spark), "doc_id", "tie"
    ).sortWithinPartitions("doc_id", "tie")
    encode = partial(
        _encode_shard, vocabulary=read_vocabulary(tokenizer_file), end_id=end_id
    )
    ordered.mapInArrow(encode, _TOKENS_SCHEMA).write.options(**layout.options()).orc(
        f"{folder}/tokens"
    )

    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{folder}/tokens")
    shard_sizes = dict(sorted(tokens.groupBy("shard").sum("n_tokens").collect()))
    shard_starts = zip(shard_sizes, accumulate(shard_sizes.values(), initial=0))
    create_local_df(spark, shard_starts, _SHARDS_SCHEMA).coalesce(1).write.orc(
        f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Reading does not require a shuffle, and filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    # Safe to broadcast: the writer produces at most one shard per shuffle partition.
    shards = broadcast(spark.read.schema(_SHARDS_SCHEMA).orc(f"{folder}/shards"))
    tokens = (
        spark.read.schema(_TOKENS_SCHEMA).orc(f"{folder}/tokens").join(shards, "shard")
    )
    return tokens.selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
    )
