import random
import re
import textwrap
from itertools import combinations, pairwise

import pytest

from coverloom.llm.licence_scan import scan_licences
from coverloom.llm.licence_templates import APACHE_HEADER, MIT, TEMPLATES
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    generate_text,
    make_text_table,
)


def scan_licence_scores(spark, texts):
    rows = (
        scan_licences(spark.createDataFrame(make_text_table(list(enumerate(texts)))))
        .orderBy("doc_id")
        .collect()
    )
    return [{match.licence: match.dice for match in row.licences} for row in rows]


def bigrams(text):
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def test_detects_every_template_standalone_and_embedded(spark):
    texts = [
        text
        for _, template in TEMPLATES
        for text in (
            template,
            f"{generate_text(1, 40)}\n\n{template}\n\n{generate_text(2, 40)}",
        )
    ]
    assert scan_licence_scores(spark, texts) == [
        {licence: 1.0} for licence, _ in TEMPLATES for _ in range(2)
    ]


def test_matching_ignores_layout_case_and_spelling(spark):
    commented_header = textwrap.indent(APACHE_HEADER, "# ", lambda line: True)
    texts = [
        f"{commented_header}\n\nimport os\n{generate_text(1, 300)}",
        f"Copyright 2031 Nobody. ALL RIGHTS RESERVED.\n\n{MIT.replace('Software', 'Work', 2)}",
        f"{generate_text(2, 50)}. Released under the *MIT* licence! {generate_text(3, 50)}",
        "The driving license of the author was not released under any circumstances.",
    ]
    assert list(map(set, scan_licence_scores(spark, texts))) == [
        {"Apache-2.0"},
        {"MIT", "All-Rights-Reserved"},
        {"MIT"},
        set(),
    ]


def test_pruning_preserves_all_brute_force_matches(spark):
    rng, texts = random.Random(1), []
    for _, template in TEMPLATES * 4:
        words = re.findall(r"[^\W_]+", template)
        n_trimmed = rng.randint(0, len(words) * 2 // 5)
        start = rng.randint(0, n_trimmed)
        texts.append(
            " ".join(
                words[start : len(words) - n_trimmed + start]
                + generate_text(template, rng.randint(0, 3)).split()
            )
        )

    def find_best_match(text_bigrams):
        return max(
            (
                2
                * len(text_bigrams & ref_bigrams)
                / (len(text_bigrams) + len(ref_bigrams)),
                licence,
            )
            for licence, ref_bigrams in references
        )

    references = [(licence, bigrams(template)) for licence, template in TEMPLATES]
    expected = [
        {licence: dice} if dice >= 0.8 else {}
        for dice, licence in map(find_best_match, map(bigrams, texts))
    ]
    assert 50 < sum(map(bool, expected)) < len(texts) - 50
    assert scan_licence_scores(spark, texts) == expected


def test_detects_licences_spanning_lines_sentences_or_paragraphs(spark):
    prefix, suffix = (
        ". ".join(generate_text((side, i), 15) for i in range(30)) + "."
        for side in range(2)
    )
    layouts = [(80, "\n"), (72, "\n"), (30, "\n"), (60, "\n\n"), (80, " ")]

    def format_document(template, width, separator):
        lines = (
            line
            for part in (prefix, template, suffix)
            for line in textwrap.wrap(part, width)
        )
        return separator.join(lines)

    texts = [
        format_document(template, *layout)
        for _, template in TEMPLATES[:4]
        for layout in layouts
    ]
    assert scan_licence_scores(spark, texts) == [
        {licence: 1.0} for licence, _ in TEMPLATES[:4] for _ in layouts
    ]


def test_multi_segment_scores_match_brute_force(spark):
    rng = random.Random(2)
    references = [(licence, bigrams(template)) for licence, template in TEMPLATES]

    # Synthetic test data: licence text interleaved with duplicate lines and random words.
    def generate_noisy_segments(template):
        for line in textwrap.wrap(
            " ".join(re.findall(r"[^\W_]+", template)), rng.randint(20, 90)
        ):
            yield from [line] * rng.choice([1, 1, 1, 2])
            if rng.random() < 0.2:
                yield generate_text(rng.random(), rng.choice([1, 1, 4, 25]))

    def brute_force(segments):
        best_scores = {}
        for start, end in combinations(range(len(segments) + 1), 2):
            text_bigrams = bigrams(" ".join(segments[start:end]))
            dice, licence = max(
                (
                    2
                    * len(text_bigrams & ref_bigrams)
                    / (len(text_bigrams) + len(ref_bigrams)),
                    name,
                )
                for name, ref_bigrams in references
            )
            if dice >= best_scores.get(licence, 0.8):
                best_scores[licence] = dice
        return best_scores

    docs = [
        [
            *generate_noisy_segments(template),
            *generate_noisy_segments(rng.choice(TEMPLATES)[1]),
        ]
        for _, template in TEMPLATES[:6] * 3 + TEMPLATES
    ]
    texts = [
        "".join(segment + rng.choice(["\n", ". ", "\n\n"]) for segment in segments)
        for segments in docs
    ]
    expected = list(map(brute_force, docs))
    assert sum(map(bool, expected)) > 50
    assert scan_licence_scores(spark, texts) == expected


def test_repeated_lines_do_not_interrupt_match(spark):
    lines = textwrap.wrap(MIT, 80)
    padded_text = "\n".join([*lines[:7], *["and so on"] * 10_000, *lines[7:]])
    text_bigrams = bigrams(padded_text)
    ref_bigrams = bigrams(MIT)
    dice = 2 * len(text_bigrams & ref_bigrams) / (len(text_bigrams) + len(ref_bigrams))
    assert scan_licence_scores(
        spark, [f"{generate_text(1, 300)}\n{padded_text}\n{generate_text(2, 300)}"]
    ) == [{"MIT": dice}]


def test_edge_case_rows_have_no_licence(spark):
    rows = scan_licences(
        spark.createDataFrame(make_text_table(make_edge_case_rows()))
    ).collect()
    assert [row.licences for row in rows] == [[]] * len(make_edge_case_rows())
    assert_extra_columns_preserved(rows)
    with pytest.raises(ValueError):
        scan_licences(spark.createDataFrame(make_text_table([])), [("short", "word")])
