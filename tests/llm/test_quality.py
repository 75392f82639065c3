import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from coverloom.llm.jobs import quality_report
from coverloom.llm.quality import ABSTAIN, BAD, GOOD, LabelModel, drop_low_quality
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    read_sample_rows,
    make_text_table,
    write_corpus,
)

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def brute_force(doc_id, text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    n_repeated = len(
        {
            start + i
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for i in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return doc_id, *counts, len(words) < 20 or 100 * n_repeated > 30 * len(words)


def test_counts_match_brute_force(spark, tmp_path, small_data_dir):
    rows = [
        *read_sample_rows(small_data_dir),
        *make_edge_case_rows(),
        (1001, "a " * 8),
        (1002, "a " * 9),
        (
            1003,
            f"{generate_text(1, 15)} x {generate_text(2, 69)} {generate_text(1, 15)}",
        ),
        (
            1004,
            f"{generate_text(1, 15)} x {generate_text(2, 68)} {generate_text(1, 15)}",
        ),
        (1005, "a<b>\n\n \n \na<b>\na<b>\r\na<b>\n \n "),
    ]
    report = quality_report(spark, write_corpus(tmp_path, rows)).collect()
    assert sort_rows(row[:7] for row in report) == sort_rows(
        brute_force(*row) for row in rows
    )
    assert not any(row.kept for row in report if row.base_failed)


def test_label_model_recovers_simulated_rule_accuracies():
    rng, vote_counts = random.Random(1), Counter()
    accuracies = {GOOD: (0.95, 0.9, 0.7, 0.99, 0.6), BAD: (0.9, 0.6, 0.8, 0.5, 0.55)}
    for true_label in rng.choices((GOOD, BAD), (0.7, 0.3), k=40_000):
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies[true_label]
        ]
        vote_counts[
            tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)
        ] += 1
    model = LabelModel.fit(vote_counts, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good == pytest.approx(accuracies[GOOD], abs=0.02)
    assert model.on_bad == pytest.approx(accuracies[BAD], abs=0.02)


def test_predictions_agree_with_held_out_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    predictions = [
        row
        for row in quality_report(spark, data_dir).collect()
        if row.doc_id in labels and not row.base_failed
    ]
    confusion_matrix = Counter((labels[row.doc_id], row.kept) for row in predictions)
    assert confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= 20 * confusion_matrix[0, True]


def test_drops_low_quality_rows_and_preserves_others(spark):
    clean_rows = [(i, generate_text(i, 60)) for i in range(40)]
    # Deliberately corrupted synthetic text.
    low_quality_rows = [
        (100, generate_text(1, 60).replace(" ", "$$$ ")),
        (101, generate_text(2, 60).upper().replace(" ", "!! ")),
        (102, None),
    ]
    result = drop_low_quality(
        spark.createDataFrame(
            make_text_table([*clean_rows, clean_rows[0], *low_quality_rows])
        )
    ).collect()
    assert sort_rows(row[:2] for row in result) == sort_rows(
        [*clean_rows, clean_rows[0]]
    )
    assert_extra_columns_preserved(result)
