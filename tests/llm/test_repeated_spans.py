from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coverloom.llm import repeated_spans
from coverloom.llm.arrays import concatenated
from coverloom.llm.jobs import repeated_span_report
from coverloom.llm.repeated_spans import remove_repeated_spans
from coverloom.llm.run_index import RunIndex
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    read_sample_rows,
    make_text_table,
    write_corpus,
)


def brute_force(rows, window_size):
    """Yield each row's ID, its UTF-8 bytes and a mask of the bytes covered by a repeated window."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if window_counts[text[start : start + window_size]] > 1:
                repeat_mask[start : start + window_size] = True
        yield doc_id, np.frombuffer(text, np.uint8), repeat_mask


def build_run_index(strings, copy_counts):
    return RunIndex.build(*concatenated(pa.array(strings)), np.array(copy_counts))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab\0", min_size=1, max_size=30), st.integers(1, 3)),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_match_brute_force(entries):
    strings, copy_counts = zip(*entries)
    substring_counts = Counter()
    for string, n in entries:
        substring_counts.update(
            [
                string[start:end]
                for start in range(len(string))
                for end in range(start + 1, len(string) + 1)
            ]
            * n
        )
    expected = [
        sum(
            substring_counts[string[start:end]] > 1
            for end in range(start + 1, len(string) + 1)
        )
        for string in strings
        for start in range(len(string) + 1)
    ]
    assert (
        build_run_index(strings, copy_counts).matching_statistics().tolist() == expected
    )


def test_duplicates_increase_row_count_but_not_run_count():
    single_index = build_run_index([generate_text(1, 50)], [1])
    duplicated_index = build_run_index([generate_text(1, 50)], [10**9])
    assert len(duplicated_index.heads) == len(single_index.heads)
    assert duplicated_index.run_rows[-1] == 10**9 * single_index.run_rows[-1]


def test_segment_count_is_bounded_for_periodic_text():
    contents = [generate_text(1, 3000).encode(), b"la " * 6000]
    batch = pa.record_batch({"id": [b"a", b"b"], "content": contents, "copies": [1, 1]})
    n_segments = sum(map(len, repeated_spans._locate_segments([batch], 400, 66)))
    assert n_segments < sum(map(len, contents)) / 120


def test_report_matches_brute_force(spark, tmp_path, small_data_dir):
    passage = generate_text("passage", 200).encode("ascii", "ignore").decode()
    rows = [
        *read_sample_rows(small_data_dir),
        *make_edge_case_rows(),
        (1001, f"A{passage[:400]}B"),
        (1002, f"C{passage[:400]}D"),
        (1003, f"E{passage[500:899]}F"),
        (1004, f"G{passage[500:899]}H"),
        (1005, "x" * 401),
        (1006, "y" * 400),
        (1007, generate_text(7, 20) + " la" * 900 + generate_text(8, 20)),
        (1008, f"é{generate_text(9, 90)}é | ©{generate_text(9, 90)}è"),
    ]
    expected = [
        (
            doc_id,
            len(text),
            int(repeat_mask.sum()),
            int((np.diff(repeat_mask, prepend=0) == 1).sum()),
            sha256(text[~repeat_mask]).hexdigest(),
        )
        for doc_id, text, repeat_mask in brute_force(rows, 400)
    ]
    report = repeated_span_report(spark, write_corpus(tmp_path, rows)).collect()
    assert sort_rows(report) == sort_rows(expected)
    removed_counts = {row.doc_id: row.n_removed for row in report}
    assert [removed_counts[doc_id] for doc_id in range(1001, 1007)] == [
        400,
        400,
        0,
        0,
        401,
        0,
    ]


def test_splits_skewed_anchors_without_losing_matches(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "SHARD_BYTES", 600)
    rows = [
        (
            i,
            f"{generate_text(i, 4)} {generate_text('shared', 4)} {generate_text(i % 70, 3)} {generate_text(-i, 3)}",
        )
        for i in range(200)
    ]
    result = remove_repeated_spans(
        spark.createDataFrame(make_text_table(rows)), 40
    ).collect()
    expected = [
        (doc_id, text[~repeat_mask].tobytes())
        for doc_id, text, repeat_mask in brute_force(rows, 40)
    ]
    assert sort_rows(
        (row.doc_id, bytes(row.kept_bytes)) for row in result
    ) == sort_rows(expected)
    assert_extra_columns_preserved(result)
