"""Group near-duplicate documents using an inverted-index join on MinHash signature coordinates.

1. Identical shingle sets are deduplicated, and each set is indexed under every coordinate-value pair (term) of its
   signature. A set with fewer than ``min_collisions`` terms that also occur in other sets cannot match and is pruned.
2. Prefix filtering: terms are ordered by posting list length. Two sets that reach the threshold must share a term in
   their prefixes (the first few terms of each), so the long posting lists caused by boilerplate are rarely merged.
3. Sets are partitioned into blocks of bounded size, co-locating those that share posting lists. Each task joins probe
   sets against one block (the build side) and verifies candidate pairs on their full shingle sets.
4. Two passes avoid an all-pairs comparison within large groups of duplicates. First, each block is joined with itself
   and with one partition of each group it overlaps, which connects most of every group. Then only the sets outside a
   posting list's largest group probe that list's other blocks. Every pair on a posting list is therefore either
   compared or already connected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    first,
    flatten,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from coverloom.llm.arrays import split_batches
from coverloom.llm.corpus import (
    KEY_TYPE,
    Materialiser,
    keyed_texts,
    row_key,
    scratch,
    stored,
)
from coverloom.llm.minhash import (
    BlockJoin,
    MinHashSets,
    SimilaritySettings,
    compute_signatures,
)
from coverloom.operators.components import connected_components
from coverloom.operators.joins import salted_join, unique_column_name
from coverloom.runtime import repartition_fixed

# Target block size in shingles. Each set adds a fixed overhead of SET_WEIGHT to its shingle count.
BLOCK_WEIGHT = 2**19
SET_WEIGHT = 2**9

_N_ROWS = "count(*) AS n_rows"


def _compute_batch_signatures(
    batches: Iterable[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield pa.record_batch(
            {"key": batch["key"], **compute_signatures(batch["text"], similarity)}
        )


def _build_candidate_sets(
    docs: DataFrame,
    sets: DataFrame,
    similarity: SimilaritySettings,
    store: Materialiser,
) -> DataFrame:
    """Return the sets that could reach ``min_collisions``, each with its ``text``, ``prefix`` and ``weight``.

    The blocking key ``head`` is the lowest ``set_id`` on a set's prefix posting lists, and spans ``n_parts`` blocks.
    """
    postings = sets.select("set_id", explode("signature").alias("term"))
    term_stats = store(
        postings.groupBy("term")
        .agg(expr(_N_ROWS), F.min("set_id").alias("head"))
        .filter("n_rows > 1")
    )
    rarest_first = sort_array(collect_list(struct("n_rows", "term", "head")))
    set_terms = (
        salted_join(postings, term_stats, "term", ["set_id"])
        .groupBy("set_id")
        .agg(rarest_first.alias("lists"))
    )
    prefix_len = size("lists") - similarity.min_collisions + 1
    prefixes = (
        set_terms.filter(prefix_len > 0)
        .withColumn("lists", F.slice("lists", 1, prefix_len))
        .join(sets, "set_id")
    )
    candidates = prefixes.selectExpr(
        "key",
        "set_id",
        "signature",
        "lists.term AS prefix",
        f"n_shingles + {SET_WEIGHT} AS weight",
        "array_min(lists.head) AS head",
        f"ceil(array_max(lists.n_rows) * least(weight / {BLOCK_WEIGHT}, 1)) AS n_parts",
    )
    # Materialise the candidates first to free the postings' shuffle data before the texts are shuffled.
    texts = keyed_texts(docs).dropDuplicates(["key"])
    return store(store(candidates).join(texts.hint("merge"), "key").drop("key"))


def _link_block_pair(table: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    build = table.filter(table["is_host"])
    probe = table.filter(table["is_visitor"])
    edges = []
    if len(build):
        join = BlockJoin(
            MinHashSets(build, similarity), MinHashSets(probe, similarity), similarity
        )
        edges = list(join.links(build["group"].to_numpy(), probe["group"].to_numpy()))
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"node": src, "other": dst})


def _find_links(assignments: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Find new edges between the build-side and probe-side ``group``s of each block pair (``meeting``)."""
    projected = assignments.select(
        "meeting", "is_host", "is_visitor", "group", "text", "signature", "prefix"
    )
    block_pairs = repartition_fixed(projected, "meeting").groupBy("meeting")
    return block_pairs.applyInArrow(
        lambda table: _link_block_pair(table, similarity), "node bigint, other bigint"
    )


def _block_id(part: Column, n_blocks: int) -> Column:
    return pmod(xxhash64("head", part), lit(n_blocks))


def _initial_block_pairs(candidates: DataFrame, n_blocks: int) -> DataFrame:
    """Pair each block with itself, and each blocking key's first partition with the blocks of its other partitions."""
    all_blocks = transform(
        sequence(lit(0), col("n_parts") - 1), lambda part: _block_id(part, n_blocks)
    )
    target_blocks = when(col("part") == 0, array_distinct(all_blocks)).otherwise(
        array("block")
    )
    assignments = candidates.withColumn("meeting", explode(target_blocks))
    return assignments.selectExpr(
        "*", "meeting = block AS is_host", "true AS is_visitor", "set_id AS group"
    )


def _remaining_block_pairs(
    candidates: DataFrame, n_blocks: int, store: Materialiser
) -> DataFrame:
    """Pair the sets outside a posting list's largest ``group`` with that list's sets in every other block."""
    postings = candidates.select(
        "set_id", "group", "block", explode("prefix").alias("term")
    )
    block_bounds = F.min("block").alias("low"), F.max("block").alias("high")
    term_stats = (
        postings.groupBy("term", "group")
        .agg(expr(_N_ROWS), *block_bounds)
        .groupBy("term")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max(struct("n_rows", "group"))["group"].alias("largest"),
            expr("count(*) > 1 AND min(low) < max(high) AS is_open"),
        )
    )
    unresolved = salted_join(
        postings, store(term_stats.filter("is_open")), "term", ["set_id"]
    )
    member = struct("set_id", "group")
    probe_sets = collect_list(when(col("group") != col("largest"), member)).alias(
        "visitors"
    )
    block_postings = store(
        unresolved.groupBy("term", "block").agg(
            probe_sets, collect_list(member).alias("hosts")
        )
    )

    probes = block_postings.filter("size(visitors) > 0").selectExpr(
        "term", "block AS origin", "visitors"
    )
    cross_block = probes.join(block_postings.drop("visitors"), "term").filter(
        "origin != block"
    )
    sides = [
        array_distinct(flatten(collect_set(side))) for side in ("hosts", "visitors")
    ]
    pairs = cross_block.groupBy(expr(f"origin * {n_blocks} + block AS meeting")).agg(
        array(*sides).alias("parties")
    )
    by_side = pairs.select("meeting", posexplode("parties").alias("role", "party"))
    return by_side.selectExpr(
        "meeting", "role = 0 AS is_host", "role = 1 AS is_visitor", "inline(party)"
    )


def _with_groups(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each set's connected component as ``group``, identified by the ``set_id`` of one of its members."""
    grouped = sets.join(
        connected_components(edges, []).withColumnRenamed("node", "set_id"),
        "set_id",
        "left",
    )
    return grouped.withColumn("group", coalesce("component", "set_id")).drop(
        "component"
    )


def _link_sets(
    docs: DataFrame,
    sets: DataFrame,
    similarity: SimilaritySettings,
    store: Materialiser,
) -> DataFrame:
    """Return enough edges between ``set_id``s to connect each near-duplicate group."""
    candidates = _build_candidate_sets(docs, sets, similarity, store)
    n_blocks = (candidates.agg(F.sum("weight")).first()[0] or 0) // BLOCK_WEIGHT + 1
    part = pmod("set_id", "n_parts")
    candidates = candidates.withColumns(
        {"part": part, "block": _block_id(part, n_blocks)}
    )
    initial_edges = store(
        _find_links(_initial_block_pairs(candidates, n_blocks), similarity)
    )

    grouped = store(
        _with_groups(candidates.select("set_id", "block", "prefix"), initial_edges)
    )
    assignments = _remaining_block_pairs(grouped, n_blocks, store).join(
        candidates, "set_id"
    )
    return initial_edges.union(store(_find_links(assignments, similarity)))


def group_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``first``, the lowest key in its near-duplicate group.

    Texts are tokenized on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle size yields one
    shingle. Null or blank texts match nothing. Keys are ordered by ``doc_id`` (nulls last), then by text hash.
    Duplicate rows are preserved. Other columns are ignored, and empty input returns no rows. Shingles and shingle sets
    are compared by their 64-bit hashes.
    """
    schema = (
        f"key {KEY_TYPE}, n_shingles bigint, set_id bigint, signature array<bigint>"
    )
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    with scratch(docs.sparkSession, "minhash") as store:
        signatures = store(
            keyed_texts(docs).mapInArrow(
                partial(_compute_batch_signatures, similarity=similarity), schema
            )
        )
        non_empty = signatures.filter("n_shingles > 0")
        set_aggs = [first(name).alias(name) for name in ("n_shingles", "signature")]
        sets = store(
            non_empty.groupBy("set_id").agg(
                expr(_N_ROWS), min_key.alias("key"), *set_aggs
            )
        )

        grouped = store(
            _with_groups(
                sets.select("set_id", "key", "n_rows"),
                _link_sets(docs, sets, similarity, store),
            )
        )
        groups = store(
            grouped.groupBy("group").agg(
                F.sum("n_rows").alias("n_rows"), min_key.alias("first")
            )
        )
        doc_groups = salted_join(
            non_empty.drop("signature"), grouped.drop("key"), "set_id", ["key"]
        ).drop("n_rows")
        doc_groups = salted_join(doc_groups, groups, "group", ["key"]).select(
            "key", "n_shingles", "first"
        )
        empty_docs = signatures.filter("n_shingles = 0").selectExpr(
            "key", "n_shingles", "key AS first"
        )
        return stored(doc_groups.unionByName(empty_docs), "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one unchanged row per group from ``group_near_duplicates``, even if that row has exact duplicates."""
    key_col = unique_column_name("key", docs)
    duplicate_keys = (
        group_near_duplicates(docs, similarity)
        .filter("key != first")
        .select(col("key").alias(key_col))
    )
    distinct_docs = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return distinct_docs.join(
        duplicate_keys.distinct().hint("merge"), key_col, "anti"
    ).drop(key_col)
