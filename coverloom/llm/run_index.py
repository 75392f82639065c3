"""A run-length Burrows-Wheeler transform (BWT) index over a shard of byte strings (Gagie, Navarro and Prezza 2020).

The BWT rows are the sorted suffixes of all strings, and a run is a range of consecutive rows preceded by the same
byte. Only the runs are stored, each with suffix array samples for its first and last row. Duplicates lengthen existing
runs without adding new ones, so a million copies of a string take no more space than one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from coverloom.llm.arrays import uint64_windows, lengths_to_offsets, run_starts

# This byte never occurs in valid UTF-8.
SEPARATOR = 0xFF
# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
_POSITION_BITS = 21
MAX_BYTES = 2**_POSITION_BITS - 1
_INITIAL_SORT_DEPTH = 5


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of separator-terminated bytes by prefix doubling, re-sorting only tied suffixes."""
    if len(text) > MAX_BYTES:
        raise ValueError(f"A shard of {len(text)} bytes exceeds {MAX_BYTES}")
    rows = suffixes = np.arange(len(text))
    order = np.empty(len(text), np.int32)
    rank = np.zeros(len(text) + 1, np.int32)
    keys = (
        uint64_windows(text)[:-1].byteswap() >> (64 - 8 * _INITIAL_SORT_DEPTH)
    ).view(np.int64)
    depth = _INITIAL_SORT_DEPTH
    while len(rows):
        keys = np.sort(keys << _POSITION_BITS | suffixes)
        order[rows] = suffixes = keys & MAX_BYTES
        starts = run_starts(keys >> _POSITION_BITS)
        sizes = np.diff(starts, append=len(rows))
        rank[suffixes] = ranks = np.repeat(rows[starts] + 1, sizes)
        tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[tied] << _POSITION_BITS | rank.take(suffixes + depth, mode="clip")
        depth = 2 * depth
    return order


@dataclass(frozen=True)
class RunIndex:
    """A run-length encoded BWT with suffix array samples at the run boundaries.

    ``text`` holds the concatenated strings, each terminated by a separator. ``ends`` holds the separators' positions
    and ``end_rows`` their BWT rows.

    Run ``i`` has byte ``heads[i]`` and covers rows ``run_rows[i]`` to ``run_rows[i + 1]`` (exclusive). Its first and
    last rows are the suffixes at ``first_samples[i]`` and ``last_samples[i]``.
    """

    text: np.ndarray
    ends: np.ndarray
    end_rows: np.ndarray
    heads: np.ndarray
    run_rows: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(
        cls, data: np.ndarray, offsets: np.ndarray, copies: np.ndarray
    ) -> RunIndex:
        """Index the strings in ``data`` delimited by ``offsets``, with multiplicities given by ``copies``."""
        text = np.insert(data, offsets[1:], SEPARATOR)
        ends = offsets[1:] + np.arange(len(copies))
        order = suffix_array(text)
        rows = lengths_to_offsets(np.repeat(copies, np.diff(offsets) + 1)[order])
        bwt = text[order - 1]
        starts = run_starts(bwt)
        bounds = np.append(starts, len(text))
        # The suffixes that start with the separator sort last.
        end_rows = rows[-len(ends) - 1 : -1][np.argsort(order[-len(ends) :])]
        return cls(
            text,
            ends,
            end_rows,
            bwt[starts],
            rows[bounds],
            order[starts],
            order[bounds[1:] - 1],
        )

    def _common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of suffixes, stopping at string boundaries."""
        words = uint64_windows(self.text)
        lengths = np.zeros(len(left), np.int32)
        max_lengths = np.repeat(self.ends, np.diff(self.ends, prepend=-1))[left] - left
        pairs, depth = np.arange(len(left)), 0
        while len(pairs):
            difference = words[left[pairs] + depth] ^ words[right[pairs] + depth]
            lengths[pairs] += np.bitwise_count(~difference & (difference - 1)) >> 3
            pairs, depth = pairs[difference == 0], depth + 8
            pairs = pairs[max_lengths[pairs] > depth]
        return np.minimum(lengths, max_lengths)

    def _steps(self) -> np.ndarray:
        """Build the LF-mapping table for stepping backwards through the text.

        Each entry holds a run's first and last row, the row shift for one step, and two LCP lengths after that step:
        the first row's with the row above, and the last row's with the row below.
        """
        by_head = np.argsort(self.heads, kind="stable")
        firsts, lasts = (
            (samples[by_head] - 1) % len(self.text)
            for samples in (self.first_samples, self.last_samples)
        )
        boundary_lcps = self._common_prefixes(lasts[:-1], firsts[1:])
        shift, lcp_above, lcp_below = np.zeros((3, len(by_head)), np.int64)
        shift[by_head] = (
            lengths_to_offsets(np.diff(self.run_rows)[by_head])[:-1]
            - self.run_rows[by_head]
        )
        lcp_above[by_head[1:]] = lcp_below[by_head[:-1]] = boundary_lcps
        return np.stack(
            [self.run_rows[:-1], self.run_rows[1:] - 1, shift, lcp_above, lcp_below],
            axis=1,
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position of ``text``.

        All strings are traversed together, from last byte to first. A suffix's longest match is in the row above or
        below it. Within a run, that neighbour shifts by the same amount and the match grows by one byte. At a run
        boundary, the new neighbour is a sampled boundary row of another run.
        """
        steps = self._steps()
        lengths = np.diff(self.ends, prepend=-1) - 1
        longest_first = np.argsort(-lengths)
        row = self.end_rows[longest_first]
        end = self.ends[longest_first]
        lcp_above = lcp_below = np.zeros(len(row), np.int64)
        match_lengths = np.zeros(len(self.text), np.int32)
        for depth, n_active in enumerate(
            (len(lengths) - np.cumsum(np.bincount(lengths))[:-1]).tolist(), start=1
        ):
            row = row[:n_active]
            first, last, shift, first_lcp, last_lcp = steps.take(
                self.run_rows.searchsorted(row, "right") - 1, 0
            ).T
            lcp_above = np.where(row == first, first_lcp, lcp_above[:n_active] + 1)
            lcp_below = np.where(row == last, last_lcp, lcp_below[:n_active] + 1)
            match_lengths[end[:n_active] - depth] = np.maximum(lcp_above, lcp_below)
            row = row + shift
        return match_lengths
