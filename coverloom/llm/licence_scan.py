"""Detect licences in text using the Dice coefficient over word bigrams, with built-in DataFrame functions only.

A licence is usually a small part of a document, so templates are compared with passages: all runs of consecutive
sentences. Line breaks also end sentences, so this covers runs of lines, runs of paragraphs and the full text.
Two filters prune most comparisons without false negatives. Length filter: a passage with ``a`` bigrams can reach
coefficient ``t`` against a template with ``b`` bigrams only if ``a / b`` lies between ``t / (2 - t)`` and its
reciprocal. Overlap filter: a matching passage, and any text containing it, shares at least that fraction of the
template's bigrams, so it must contain a word from any keyword set that leaves less than that fraction uncovered.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    array_union,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    from_json,
    greatest,
    least,
    lit,
    lower,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from coverloom.llm.corpus import let
from coverloom.llm.licence_templates import TEMPLATES

MIN_DICE = 0.8

_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"
_SENTENCE_BREAK = r"(?<=[.!?|])\s+|\n"
_TEMPLATES_TYPE = "array<struct<licence: string, bigrams: array<string>>>"
_RUNS_TYPE = "struct<last_word: string, bigrams: array<string>, sizes: array<int>>"
_SCAN_TYPE = (
    f"struct<runs: {_RUNS_TYPE}, found: array<struct<dice: double, licence: string>>>"
)
# These words appear in nearly all English text, so they make poor prefilter keywords.
_STOP_WORDS = frozenset(
    "a all an and any are as at be but by can do for from if in is it no not of on or so that the this to under was "
    "with you".split()
)
_EPSILON = 1e-9


def _template_bigrams(text: str) -> list[tuple[str, str]]:
    return sorted(
        set(pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))))
    )


def _normalise_text(text: Column) -> Column:
    return replace(lower(text), lit("licenc"), lit("licens"))


def _split_words(text: Column) -> Column:
    return array_remove(split(text, _WORD_SEPARATOR), "")


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return array_distinct(
        transform(next_words, lambda word, i: concat_ws(" ", words[i], word))
    )


def _select_prefilter_words(
    templates: Sequence[list[tuple[str, str]]], min_ratio: float
) -> list[str]:
    """Select a small set of keywords such that every passage matching a template contains at least one."""
    keywords: set[str] = set()
    for bigrams in sorted(templates, key=len):
        min_overlap = math.ceil(min_ratio * len(bigrams) - _EPSILON)
        while (
            len(uncovered := [pair for pair in bigrams if keywords.isdisjoint(pair)])
            >= min_overlap
        ):
            word_counts = Counter(word for pair in uncovered for word in pair)
            keywords.add(
                max(
                    word_counts,
                    key=lambda word: (
                        word not in _STOP_WORDS,
                        word_counts[word] * len(word),
                    ),
                )
            )
    return sorted(keywords)


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal that the optimiser evaluates once through constant folding."""
    return from_json(lit(json.dumps(value)), data_type)


def _split_sentences(text: Column) -> Column:
    """Split text into one word array per sentence, dropping empty sentences."""
    return F.filter(
        transform(split(text, _SENTENCE_BREAK), _split_words),
        lambda words: size(words) > 0,
    )


def _filter_candidate_templates(
    bigrams: Column, templates: Column, min_ratio: float
) -> Column:
    """Return the templates that overlap ``bigrams`` enough for a subset of those bigrams to match."""

    def has_min_overlap(template: Column) -> Column:
        min_overlap = size(template["bigrams"]) * (min_ratio - _EPSILON)
        return (size(bigrams) >= min_overlap) & (
            size(array_intersect(bigrams, template["bigrams"])) >= min_overlap
        )

    return F.filter(templates, has_min_overlap)


def _extend_runs(runs: Column, words: Column, max_size: Column) -> Column:
    """Return the runs ending at the sentence ``words``, given the ``runs`` ending at the previous sentence.

    Runs with the same end are nested, so they share one array of distinct ``bigrams``, latest sentence first. Each run
    is a prefix of that array, with its length in ``sizes``. Runs larger than ``max_size`` are dropped. Runs of equal
    size are identical and are deduplicated, which bounds the work per sentence even for highly repetitive text.
    """

    def extend(sentence_bigrams: Column, added: Column) -> Column:
        def update_sizes(positions: Column) -> Column:
            return transform(
                runs["sizes"],
                lambda n: n + size(added) - size(F.filter(positions, lambda i: i <= n)),
            )

        def build_runs(sizes: Column) -> Column:
            bigrams = F.slice(
                array_union(added, runs["bigrams"]),
                1,
                coalesce(array_max(sizes), lit(0)),
            )
            return struct(
                element_at(words, -1).alias("last_word"),
                bigrams.alias("bigrams"),
                sizes.alias("sizes"),
            )

        duplicates = array_intersect(runs["bigrams"], added)
        positions = transform(
            duplicates, lambda bigram: array_position(runs["bigrams"], bigram)
        )
        sizes = array_union(array(size(sentence_bigrams)), let(positions, update_sizes))
        return let(F.filter(sizes, lambda n: n <= max_size), build_runs)

    boundary_bigram = array(concat_ws(" ", runs["last_word"], words[0]))
    return let(
        _bigrams(words),
        lambda bigrams: let(
            array_union(bigrams, boundary_bigram), lambda added: extend(bigrams, added)
        ),
    )


def _best_match(bigrams: Column, templates: Column, min_ratio: float) -> Column:
    """Return the highest-scoring match among templates that pass the length filter, or null if none pass."""

    def passes_length_filter(template: Column) -> Column:
        sizes = size(bigrams), size(template["bigrams"])
        return least(*sizes) >= greatest(*sizes) * (min_ratio - _EPSILON)

    def score_template(template: Column) -> Column:
        overlap = size(array_intersect(bigrams, template["bigrams"]))
        dice = 2 * overlap / (size(bigrams) + size(template["bigrams"]))
        return struct(dice.alias("dice"), template["licence"].alias("licence"))

    return array_max(
        transform(F.filter(templates, passes_length_filter), score_template)
    )


def _best_per_licence(matches: Column) -> Column:
    def deduplicate(ranked: Column, names: Column) -> Column:
        return transform(
            array_distinct(names), lambda name: ranked[array_position(names, name) - 1]
        )

    return let(
        sort_array(matches, asc=False),
        lambda ranked: deduplicate(ranked, ranked["licence"]),
    )


def _match_sentence_runs(
    sentences: Column, templates: Column, min_dice: float, min_ratio: float
) -> Column:
    """Find the best match per licence across all sentence runs in a single pass."""

    def score_runs(runs: Column, best_matches: Column) -> Column:
        def merge_matches(candidates: Column) -> Column:
            passages = transform(
                runs["sizes"], lambda n: F.slice(runs["bigrams"], 1, n)
            )
            passage_matches = transform(
                passages, lambda passage: _best_match(passage, candidates, min_ratio)
            )
            matches = F.filter(passage_matches, lambda match: match["dice"] >= min_dice)
            return when(
                size(candidates) > 0, _best_per_licence(concat(best_matches, matches))
            ).otherwise(best_matches)

        updated_matches = let(
            _filter_candidate_templates(runs["bigrams"], templates, min_ratio),
            merge_matches,
        )
        return struct(runs.alias("runs"), updated_matches.alias("found"))

    def scan_sentences(max_size: Column) -> Column:
        def update_state(state: Column, words: Column) -> Column:
            return let(
                _extend_runs(state["runs"], words, max_size),
                lambda runs: score_runs(runs, state["found"]),
            )

        initial_state = _nested_literal(
            {"runs": {"bigrams": [], "sizes": []}, "found": []}, _SCAN_TYPE
        )
        return aggregate(sentences, initial_state, update_state)["found"]

    max_template_size = array_max(
        transform(templates, lambda template: size(template["bigrams"]))
    )
    return let(ceil(max_template_size / min_ratio), scan_sentences)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add a ``licences`` column listing each matched ``licence`` with its highest ``dice`` score, best match first.

    ``templates`` contains (identifier, text) pairs with at least two words per text. Matching ignores case,
    punctuation, layout and the licence/license spelling difference. Each passage matches only its closest template,
    with ties going to the identifier that sorts last. Null or empty text has no matches. Duplicate rows and other
    columns are preserved, but an existing ``licences`` column is overwritten. Empty input produces an empty result.
    No shuffle is required.
    """
    template_bigrams = [_template_bigrams(text) for _, text in templates]
    if not (0 < min_dice <= 1 and all(template_bigrams)):
        raise ValueError(
            "min_dice must be above 0 and at most 1, and every template needs two words"
        )
    min_ratio = min_dice / (2 - min_dice)
    keywords = _nested_literal(
        _select_prefilter_words(template_bigrams, min_ratio), "array<string>"
    )
    template_records = [
        {"licence": name, "bigrams": list(map(" ".join, bigrams))}
        for (name, _), bigrams in zip(templates, template_bigrams)
    ]
    templates_col = _nested_literal(template_records, _TEMPLATES_TYPE)
    vocabulary = _nested_literal(
        sorted(
            {bigram for template in template_records for bigram in template["bigrams"]}
        ),
        "array<string>",
    )

    def detect_licences(text: Column, words: Column) -> Column:
        def match_candidates(candidates: Column) -> Column:
            return when(
                size(candidates) > 0,
                _match_sentence_runs(
                    _split_sentences(text), candidates, min_dice, min_ratio
                ),
            )

        candidates = let(
            array_intersect(_bigrams(words), vocabulary),
            lambda bigrams: _filter_candidate_templates(
                bigrams, templates_col, min_ratio
            ),
        )
        return coalesce(
            when(arrays_overlap(words, keywords), let(candidates, match_candidates)),
            array(),
        )

    matches = let(
        _normalise_text(col("text")),
        lambda text: let(
            _split_words(text), lambda words: detect_licences(text, words)
        ),
    )
    return docs.withColumn("licences", matches)
