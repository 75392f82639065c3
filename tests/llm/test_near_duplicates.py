import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from coverloom.llm import near_duplicates
from coverloom.llm.jobs import near_duplicate_groups
from coverloom.llm.minhash import SimilaritySettings, compute_signatures
from coverloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    read_sample_rows,
    make_text_table,
    write_corpus,
)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force(rows, threshold_percent):
    """Yield each row's ID, its distinct shingle count and the minimum ID in its connected component."""
    shingle_sets, labels = [shingles(text) for _, text in rows], list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(left) + len(right) - n_shared
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), doc_shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(rows, labels)
            if other_label == label and other_id is not None
        ]
        yield doc_id, len(doc_shingles), min(member_ids, default=None)


def generate_near_duplicates(n_texts, n_words, seed):
    """Generate texts by mutating one or two words of an earlier text, so many pairs are near the threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed, n_words).split()]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 2)):
            words[rng.randrange(n_words)] = f"w{rng.randrange(1000)}"
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, n_texts)]


def test_signature_agreement_approximates_jaccard_similarity():
    texts = [
        text for seed in range(60) for text in generate_near_duplicates(2, 60, seed)
    ]
    signatures = [
        set(terms)
        for terms in compute_signatures(pa.array(texts), SimilaritySettings())[
            "signature"
        ].to_pylist()
    ]
    shingle_sets = list(map(shingles, texts))
    agreement = sum(len(a & b) / 64 for a, b in zip(signatures[::2], signatures[1::2]))
    assert agreement == pytest.approx(
        sum(
            len(a & b) / len(a | b)
            for a, b in zip(shingle_sets[::2], shingle_sets[1::2])
        ),
        rel=0.03,
    )


def test_min_collisions_is_derived_from_false_negative_rate():
    assert SimilaritySettings(percent=100).min_collisions == 64
    assert (
        SimilaritySettings(percent=80).min_collisions
        < SimilaritySettings(percent=85).min_collisions
        < 0.85 * 64
    )
    with pytest.raises(ValueError):
        SimilaritySettings(percent=5)


def test_groups_match_brute_force(spark, tmp_path, small_data_dir):
    tokens = [f"n{i}" for i in range(104)]
    rows = [
        *read_sample_rows(small_data_dir),
        *make_edge_case_rows(),
        (1001, " ".join(tokens)),
        (1002, "\n".join(tokens[:89]).upper()),
        (1003, " ".join(tokens[16:])),
        (1004, "Two words"),
        (1005, " two\tWORDS "),
        (1006, "two words more"),
        (1007, "É"),
        (1008, "é"),
        (None, " ".join(tokens)),
    ]
    result = near_duplicate_groups(spark, write_corpus(tmp_path, rows)).collect()
    assert sort_rows(row[:3] for row in result) == sort_rows(brute_force(rows, 85))
    assert all(row.kept == (row.doc_id == row.component_id) for row in result)
    component_ids = {row.doc_id: row.component_id for row in result}
    assert [component_ids[doc_id] for doc_id in range(1001, 1009)] == [
        1001,
        1001,
        1003,
        1004,
        1004,
        1006,
        1007,
        1008,
    ]


def test_large_groups_stay_connected_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "BLOCK_WEIGHT", 12 * near_duplicates.SET_WEIGHT
    )
    rows = list(
        enumerate(
            [
                *generate_near_duplicates(260, 70, "a"),
                *generate_near_duplicates(40, 50, "b"),
                *[generate_text("copy", 40)] * 150,
            ]
        )
    )
    groups_df = group_near_duplicates(spark.createDataFrame(make_text_table(rows)))
    expected = list(brute_force(rows, 80))
    assert 20 < len({row[2] for row in expected}) < 200
    assert sort_rows(
        groups_df.select("key.doc_id", "n_shingles", "first.doc_id").collect()
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 60)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (2, text),
        (4, generate_text(2, 60)),
        (5, None),
        (6, None),
    ]
    result = drop_near_duplicates(
        spark.createDataFrame(make_text_table(rows))
    ).collect()
    assert sorted(row.doc_id for row in result) == [2, 4, 5, 6]
    assert_extra_columns_preserved(result)
