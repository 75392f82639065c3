"""MinHash signatures of word shingles, and a per-task inverted index over a block of signatures."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from coverloom.llm.arrays import (
    TokenizedTexts,
    chain,
    build_normalisation_table,
    mix64,
    lengths_to_offsets,
    split_batches,
    concat_ranges,
    reduce_sliding_windows,
)

_NORMALISATION_TABLE = build_normalisation_table(b" \t\n\v\f\r")
_COORDINATE_BITS = 8


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate settings. Texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    The false negative rate is below ``miss_rate`` for pairs at the threshold, and much lower for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    n_coordinates: int = 64
    miss_rate: float = 1e-7

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and self.n_coordinates <= 2**_COORDINATE_BITS
            and self.min_collisions > 0
        ):
            raise ValueError(
                f"{self} cannot be met; take a higher percent, or up to {2**_COORDINATE_BITS} coordinates"
            )

    @property
    def min_collisions(self) -> int:
        """The minimum number of matching signature coordinates for a candidate pair.

        Each coordinate matches with probability equal to the pair's Jaccard similarity.
        """
        n, p = self.n_coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes, concatenated into one array, and the count per text."""
    words = TokenizedTexts(texts, _NORMALISATION_TABLE)
    # Padding a short text gives it exactly one shingle, which no text of another length can have.
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    windows = reduce_sliding_windows(
        np.insert(words.hashes(), np.repeat(words.first[1:], padding), 0),
        shingle_words,
        chain,
    )
    n_windows = np.maximum(words.counts + padding - shingle_words + 1, 0)
    shingles = mix64(
        windows[
            concat_ranges(lengths_to_offsets(words.counts + padding)[:-1], n_windows)
        ]
    )

    offsets = lengths_to_offsets(n_windows)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return shingles[distinct_indices], np.diff(
        np.searchsorted(distinct_indices, offsets)
    )


def compute_signatures(
    texts: pa.Array, similarity: SimilaritySettings
) -> dict[str, pa.Array | np.ndarray]:
    """Compute each text's ``n_shingles``, ``set_id`` (a hash of its shingle set) and MinHash ``signature``.

    Each signature element is an index term, with the minimum hash in the high bits and the coordinate in the low bits.
    """
    shingles, sizes = shingle_sets(texts, similarity.shingle_words)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    coordinates = np.arange(similarity.n_coordinates, dtype=np.uint64)
    minima = np.stack(
        [
            np.minimum.reduceat(shingles * factor, starts)
            for factor in mix64(coordinates + 1) | 1
        ],
        axis=1,
    )
    terms = (minima << _COORDINATE_BITS | coordinates).view(np.int64)
    set_id = np.zeros(len(sizes), np.uint64)
    set_id[sizes > 0] = np.add.reduceat(shingles, starts)
    return {
        "n_shingles": sizes,
        "set_id": pa.array(set_id.view(np.int64), mask=sizes == 0),
        "signature": pa.ListArray.from_arrays(
            lengths_to_offsets((sizes > 0) * len(coordinates)), terms.ravel()
        ),
    }


class MinHashSets:
    """The shingle sets, signatures and prefixes of an Arrow table, stored as NumPy arrays."""

    def __init__(self, table: pa.Table, similarity: SimilaritySettings):
        parts = [
            shingle_sets(batch["text"], similarity.shingle_words)
            for batch in split_batches(table.to_batches())
        ]
        self.shingles, self.sizes = map(np.concatenate, zip(*parts))
        self.offsets = lengths_to_offsets(self.sizes)
        self.signatures = (
            table["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        prefixes = table["prefix"].combine_chunks()
        self.prefix_terms = prefixes.flatten().to_numpy()
        self.prefix_sizes = prefixes.value_lengths().to_numpy()


class BlockJoin:
    """A similarity join between probe sets and the sets of one block (the build side).

    Build sets are indexed by their prefix terms. For each probe set, only the posting lists of its prefix, which are
    its shortest, are merged. Longer lists are skipped, and membership in them is checked against the candidate's
    signature instead (Li, Lu and Lu 2008, "Efficient merging and filtering algorithms for approximate string
    searches").
    """

    _CONFIRMED_AT_ONCE = 64

    def __init__(
        self, build: MinHashSets, probe: MinHashSets, similarity: SimilaritySettings
    ):
        self._home, self._visitors = build, probe
        self._percent = similarity.percent
        self._min_collisions = similarity.min_collisions

        order = np.argsort(build.prefix_terms)
        self._postings = np.repeat(np.arange(len(build.sizes)), build.prefix_sizes)[
            order
        ]
        terms = build.prefix_terms[order]
        starts, ends = (
            np.searchsorted(terms, probe.prefix_terms, side)
            for side in ("left", "right")
        )
        split_points = np.cumsum(probe.prefix_sizes)[:-1]
        self._lists = list(
            zip(np.split(starts, split_points), np.split(ends - starts, split_points))
        )

        vocabulary, shingle_ids = np.unique(
            np.concatenate([build.shingles, probe.shingles]), return_inverse=True
        )
        self._home_shingles, self._visitor_shingles = np.split(
            shingle_ids, [len(build.shingles)]
        )
        self._in_visitor = np.zeros(len(vocabulary), bool)

    def _candidates(self, probe_idx: int, is_eligible: np.ndarray) -> np.ndarray:
        """Return the eligible build sets that reach ``min_collisions``, in descending order of collision count."""
        shares_prefix = np.zeros(len(is_eligible), bool)
        shares_prefix[self._postings[concat_ranges(*self._lists[probe_idx])]] = True
        hits = np.flatnonzero(shares_prefix & is_eligible)
        collisions = np.count_nonzero(
            self._home.signatures[hits] == self._visitors.signatures[probe_idx], axis=1
        )
        return hits[np.argsort(-collisions, kind="stable")][
            : np.count_nonzero(collisions >= self._min_collisions)
        ]

    def _confirmed(self, probe_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to the probe set meets the threshold."""
        probe_set = self._visitor_shingles[
            self._visitors.offsets[probe_idx] : self._visitors.offsets[probe_idx + 1]
        ]
        sizes = self._home.sizes[candidates]
        self._in_visitor[probe_set] = True
        is_shared = self._in_visitor[
            self._home_shingles[concat_ranges(self._home.offsets[candidates], sizes)]
        ]
        self._in_visitor[probe_set] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            100 * overlap >= self._percent * (sizes + len(probe_set) - overlap)
        ]

    def links(
        self, build_groups: np.ndarray, probe_groups: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield edges between the current groups of matching sets, skipping groups that are already connected."""
        groups = np.concatenate([build_groups, probe_groups])
        build_groups, probe_groups = np.split(groups, [len(build_groups)])
        for probe_idx in range(len(probe_groups)):
            group = int(probe_groups[probe_idx])
            batch_size = 1
            candidates = self._candidates(probe_idx, build_groups != group)
            while len(candidates):
                for matched_group in set(
                    build_groups[
                        self._confirmed(probe_idx, candidates[:batch_size])
                    ].tolist()
                ):
                    groups[groups == matched_group] = group
                    yield group, matched_group
                candidates = candidates[batch_size:][
                    build_groups[candidates[batch_size:]] != group
                ]
                batch_size = self._CONFIRMED_AT_ONCE
