import hashlib
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from coverloom.llm import contamination
from coverloom.llm.arrays import TokenizedTexts
from coverloom.llm.contamination import drop_contaminated
from coverloom.llm.jobs import contamination_report
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    read_sample_rows,
    make_text_table,
    write_corpus,
)


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_window[words[start : start + 13]].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, item_ids_by_window))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        yield doc_id, len(words), len(hit_positions), len(matched_ids), digest, len(
            hit_positions
        ) > 0 and 20 * len(hit_positions) >= len(words)


def test_winnowing_has_expected_fingerprint_density():
    words = TokenizedTexts(pa.array([generate_text(1, 5000)]), contamination._FOLDING)
    windows = contamination._extract_windows(words, [13], None).flatten()
    assert len(windows) == 5000 - 12
    assert len(windows.field("fingerprint").unique()) / len(windows) == pytest.approx(
        2 / 7, rel=0.1
    )


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_report_matches_brute_force(
    spark, tmp_path, small_data_dir, large_benchmark, request, monkeypatch
):
    if large_benchmark:
        request.getfixturevalue("nothing_is_small")
        monkeypatch.setattr(contamination, "BITMAP_CELLS", 64)
    item_words = generate_text("item", 30).split()
    items = [
        *read_sample_rows(small_data_dir, "benchmark"),
        (100, " ".join(item_words)),
        (100, " ".join(item_words)),
        (99, " ".join(item_words[:13])),
        (101, "Who wrote 1984?"),
        (None, "xylophone"),
        (102, None),
        (103, "?!"),
    ]
    rows = [
        *read_sample_rows(small_data_dir),
        *make_edge_case_rows(),
        (1001, f"{generate_text(1, 247)} {'_'.join(item_words[:13])}"),
        (1002, f"{generate_text(2, 248)} {', '.join(item_words[5:18])}"),
        (1003, " ".join(item_words[:12])),
        (1004, " ".join(item_words[12:24])),
        (1005, "WHO-wrote\n1984 who wrote 1985 XYLOPHONE xylophones"),
    ]
    report = contamination_report(spark, write_corpus(tmp_path, rows, items)).collect()
    assert sort_rows(report) == sort_rows(brute_force(rows, items))
    results_by_id = {
        row.doc_id: (row.n_hit, row.n_items, row.contaminated) for row in report
    }
    expected = [
        (13, 2, True),
        (13, 1, False),
        (0, 0, False),
        (0, 0, False),
        (4, 2, True),
    ]
    assert [results_by_id[doc_id] for doc_id in range(1001, 1006)] == expected


@pytest.mark.parametrize(
    "items, kept_ids", [([(1, generate_text(1, 20))], [2, 3]), ([], [1, 2, 3])]
)
def test_drops_only_contaminated_documents(spark, items, kept_ids):
    docs_df = spark.createDataFrame(
        make_text_table(
            [(1, generate_text(1, 40)), (2, generate_text(2, 40)), (3, None)]
        )
    )
    result = drop_contaminated(
        docs_df, spark.createDataFrame(make_text_table(items, "item_id"))
    ).collect()
    assert sorted(row.doc_id for row in result) == kept_ids
    assert_extra_columns_preserved(result)
