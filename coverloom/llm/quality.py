"""Quality filtering with weak supervision, using only built-in DataFrame functions.

Each labelling rule votes good or bad on a text, or abstains. No labelled data is needed: expectation-maximisation (EM)
estimates each rule's accuracy from the agreement between rules (Dawid and Skene 1979), and texts are scored by their
posterior probability of being good. Unlike requiring all rules to pass, this keeps a single unreliable rule from
rejecting a text.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    exp,
    expr,
    get,
    least,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from coverloom.llm.corpus import join_by_key, let, row_key, stored

GOOD, ABSTAIN, BAD = 1, 0, -1
Votes = tuple[int, ...]

# Hard limits: texts with too few words or too high a percentage of repeated words fail regardless of the votes.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

# Estimates are initialised to these priors and smoothed towards them with PRIOR_VOTES pseudo-counts.
PRIOR_VOTES = 10
PRIOR_ACCURACY = {GOOD: 0.98, BAD: 0.4}
PRIOR_GOOD_SHARE = 0.8
_MAX_ITERATIONS = 2000
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabellingRule:
    """A rule that votes good if the SQL expression ``measure`` is at most ``good``, and bad if it is at least ``bad``.

    It abstains if the value is null or between the two thresholds.
    """

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        value = expr(self.measure)
        return (
            when(value <= self.good, GOOD)
            .when(value >= self.bad, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabellingRule("symbols", "try_divide(n_symbols, n_words)", good=0.03, bad=0.2),
    LabellingRule(
        "not_letters", "1 - try_divide(n_letters, word_chars)", good=0.08, bad=0.25
    ),
    LabellingRule(
        "words_without_letters",
        "try_divide(n_letterless_words, n_words)",
        good=0.05,
        bad=0.3,
    ),
    LabellingRule(
        "unusual_words", "1 - try_divide(n_plain_words, n_words)", good=0.15, bad=0.35
    ),
    LabellingRule("capitals", "try_divide(n_capitals, n_letters)", good=0.15, bad=0.5),
    LabellingRule(
        "exclamations", "try_divide(n_exclamations, n_words)", good=0.03, bad=0.3
    ),
    LabellingRule(
        "word_length", "abs(try_divide(word_chars, n_words) - 6.5)", good=3, bad=4
    ),
    LabellingRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", good=0.1, bad=0.5
    ),
    LabellingRule(
        "repeated_passages", "try_divide(n_repeat_words, n_words)", good=0.05, bad=0.3
    ),
    LabellingRule(
        "small_vocabulary",
        "try_divide(sqrt(n_words), n_distinct_words)",
        good=0.3,
        bad=0.6,
    ),
)


def _logistic(log_odds: float) -> float:
    return 0.5 * (1 + math.tanh(log_odds / 2))


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: the fraction of good texts and per-rule accuracy on each class, excluding abstentions."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    @classmethod
    def fit(cls, counts: Mapping[Votes, int], n_rules: int) -> LabelModel:
        """Fit the model with EM, given the number of texts for each combination of votes."""
        model = cls(
            PRIOR_GOOD_SHARE,
            (PRIOR_ACCURACY[GOOD],) * n_rules,
            (PRIOR_ACCURACY[BAD],) * n_rules,
        )
        for _ in range(_MAX_ITERATIONS):
            model, previous = model._improved(counts), model
            if (
                math.dist(model._parameters(), previous._parameters())
                < _CONVERGENCE_TOLERANCE
            ):
                return model
        warnings.warn(
            f"The rule accuracies had not settled after {_MAX_ITERATIONS} iterations",
            stacklevel=2,
        )
        return model

    def _parameters(self) -> tuple[float, ...]:
        return self.good_share, *self.on_good, *self.on_bad

    def _improved(self, counts: Mapping[Votes, int]) -> LabelModel:
        """Run one EM iteration: compute the expected good and bad counts, then re-estimate the parameters."""
        prior, weights = self._log_odds()
        good_counts = {
            votes: n
            * _logistic(
                prior + sum(weight[vote] for weight, vote in zip(weights, votes))
            )
            for votes, n in counts.items()
        }
        expected_counts = {
            GOOD: good_counts,
            BAD: {votes: counts[votes] - n for votes, n in good_counts.items()},
        }

        def accuracy(rule: int, label: int) -> float:
            n_correct = sum(
                n for votes, n in expected_counts[label].items() if votes[rule] == label
            )
            n_votes = sum(
                n
                for votes, n in expected_counts[label].items()
                if votes[rule] != ABSTAIN
            )
            return (n_correct + PRIOR_VOTES * PRIOR_ACCURACY[label]) / (
                n_votes + PRIOR_VOTES
            )

        good_share = (sum(good_counts.values()) + PRIOR_VOTES * PRIOR_GOOD_SHARE) / (
            sum(counts.values()) + PRIOR_VOTES
        )
        on_good, on_bad = (
            tuple(accuracy(rule, label) for rule in range(len(weights)))
            for label in (GOOD, BAD)
        )
        return LabelModel(good_share, on_good, on_bad)

    def _log_odds(self) -> tuple[float, list[dict[int, float]]]:
        """Return the prior log odds of being good and each rule's vote weights.

        Weights are clamped at zero so that a good vote never lowers the odds and a bad vote never raises them.
        """
        weights = [
            {
                GOOD: max(0.0, math.log(good / (1 - bad))),
                ABSTAIN: 0.0,
                BAD: min(0.0, math.log((1 - good) / bad)),
            }
            for good, bad in zip(self.on_good, self.on_bad)
        ]
        return math.log(self.good_share / (1 - self.good_share)), weights

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        prior, weights = self._log_odds()
        evidence = (
            when(votes[rule] == GOOD, weight[GOOD])
            .when(votes[rule] == BAD, weight[BAD])
            .otherwise(0.0)
            for rule, weight in enumerate(weights)
        )
        return 1 / (1 + exp(-sum(evidence, lit(prior))))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once. Skip the sort if all window hashes are unique."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    window_hashes = let(
        transform(words, lambda word: xxhash64(word)),
        lambda hashes: transform(
            starts, lambda i: xxhash64(F.slice(hashes, i, REPEAT_WINDOW))
        ),
    )
    windows = transform(
        starts,
        lambda i: struct(
            array_join(F.slice(words, i, REPEAT_WINDOW), " ").alias("words"),
            i.alias("at"),
        ),
    )

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                get(sorted_windows, i - 1)["words"], get(sorted_windows, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["at"])

    def count_covered_words(repeats: Column) -> Column:
        lengths = transform(
            repeats,
            lambda start, i: least(get(repeats, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda total, length: total + length)

    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(window_hashes)) == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            let(let(sort_array(windows), find_repeat_starts), count_covered_words)
        )
    )


def _count_characters(text: Column | str, characters: str) -> Column:
    return F.length(regexp_replace(text, f"[^{characters}]+", ""))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Compute text metrics for each row of ``docs``, identified by ``key``. Words are split on ASCII whitespace.

    A plain word consists of letters, only the first of which may be uppercase, and at most one trailing punctuation
    mark.
    """
    text = coalesce("text", lit(""))
    plain_word_pattern = (
        r"(?<!\S)(?:\p{Lu}\p{Ll}*+|[\p{Ll}\p{Lo}\p{M}]++)[.,;:?]?(?:\s++|\z)"
    )
    split_texts = docs.select(
        row_key().alias("key"),
        text.alias("text"),
        array_remove(split(text, r"\s"), "").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        array_remove(
            split(regexp_replace(text, plain_word_pattern, ""), r"\s"), ""
        ).alias("unusual_words"),
    )
    word_chars = F.length(array_join("words", ""))
    unusual_text = array_join("unusual_words", "")
    counts = {
        "n_words": size("words"),
        "word_chars": word_chars,
        "n_symbols": _count_characters(unusual_text, "#*$%&|<>"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_distinct_words": size(array_distinct("words")),
        "n_plain_words": size("words") - size("unusual_words"),
        "n_letterless_words": size(
            F.filter("unusual_words", lambda word: ~word.rlike(r"\p{L}"))
        ),
        "n_letters": word_chars - regexp_count("text", lit(r"[^\p{L}\s\p{M}]")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_exclamations": _count_characters(unusual_text, "!"),
    }
    return split_texts.select(
        "key", *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def fit_label_model(
    metrics: DataFrame, rules: Sequence[LabellingRule] = RULES
) -> LabelModel:
    """Fit the model on texts with at least ``MIN_WORDS`` words. At most 3 ** len(rules) counts are collected."""
    eligible = metrics.filter(col("n_words") >= MIN_WORDS)
    counts = (
        eligible.groupBy(*(rule.vote().alias(rule.name) for rule in rules))
        .count()
        .collect()
    )
    return LabelModel.fit({tuple(votes): n for *votes, n in sorted(counts)}, len(rules))


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabellingRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the ``measure_texts`` metrics plus ``votes``, the posterior ``quality``, ``base_failed`` and ``kept``.

    A text is kept if it has at least ``MIN_WORDS`` words, at most ``MAX_REPEATED_PERCENT`` percent of them are
    repeated, and its quality is at least ``min_probability``. Null texts are treated as empty and fail. Every input
    row yields one output row and is eligible for the fit, including duplicates and rows with a null ``doc_id``.
    Other columns are ignored. Empty input returns no rows.
    """
    metrics = stored(measure_texts(docs), "quality")
    model = fit_label_model(metrics, rules)
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    with_votes = metrics.withColumns(
        {"votes": array(*(rule.vote() for rule in rules)), "base_failed": base_failed}
    )
    scored = with_votes.withColumn("quality", model.probability(col("votes")))
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_probability)
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[LabellingRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` marks as ``kept``, unchanged."""
    return join_by_key(
        docs,
        score_quality(docs, rules, min_probability).filter("NOT kept").select("key"),
        "anti",
    )
