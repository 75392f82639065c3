from collections import defaultdict

import pytest
from pyspark.sql.functions import col, xxhash64

from coverloom.llm import line_chunks as module
from coverloom.llm.line_chunks import line_chunks, remove_repeated_chunks
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    read_sample_rows,
    make_text_table,
)


def lines(seed, n):
    return [generate_text((seed, i), 6) for i in range(n)]


def test_chunks_cover_text_and_are_shift_resistant(spark):
    passage = lines("passage", 60)
    rows = [(shift, "\n".join(lines(shift, shift) + passage)) for shift in range(5)]
    chunked_rows = (
        spark.createDataFrame(make_text_table(rows))
        .select("text", line_chunks(col("text")).alias("parts"))
        .collect()
    )
    expected_tail = [chunk.content for chunk in chunked_rows[0].parts[2:]]
    assert len(expected_tail) > 10
    for text, chunks in chunked_rows:
        assert "\n".join(chunk.content for chunk in chunks) == text
        assert min(chunk.n_lines for chunk in chunks) >= 2
        assert [
            chunk.content for chunk in chunks[-len(expected_tail) :]
        ] == expected_tail


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_chunk_deduplication_matches_brute_force(
    spark, small_data_dir, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(module, "_digest", lambda content: xxhash64(content) % 50)
    rows = [
        *read_sample_rows(small_data_dir),
        *make_edge_case_rows(),
        *(
            (1000 + i, "\n".join(lines(i, 1 + i % 3) + lines("boilerplate", 15)))
            for i in range(150)
        ),
        (2000, "\n".join(lines("twice", 15) * 2)),
        (2001, "one line\n\n"),
        (2002, "one line\n\n"),
    ]
    docs_df = spark.createDataFrame(make_text_table(rows))
    chunked_rows = docs_df.select("doc_id", line_chunks(col("text"))).collect()
    locations_by_content = defaultdict(list)
    for doc_id, chunks in chunked_rows:
        for chunk in chunks or ():
            if (
                sum(bool(line.strip(" \t\v\f\r")) for line in chunk.content.split("\n"))
                >= 2
            ):
                locations_by_content[chunk.content].append((doc_id, chunk.first_line))
    duplicates = {
        location
        for locations in locations_by_content.values()
        for location in sorted(locations)[1:]
    }
    expected = [
        (
            doc_id,
            chunks
            and "\n".join(
                chunk.content
                for chunk in chunks
                if (doc_id, chunk.first_line) not in duplicates
            ),
        )
        for doc_id, chunks in chunked_rows
    ]

    result = remove_repeated_chunks(docs_df).collect()
    assert sort_rows(row[:2] for row in result) == sort_rows(expected)
    removed_counts = {row.doc_id: row.n_removed_lines for row in result}
    assert removed_counts[1000] == removed_counts[2002] == removed_counts[900] == 0
    assert all(
        8 <= removed_counts[doc_id] <= 15 for doc_id in (*range(1001, 1150), 2000)
    )
    assert_extra_columns_preserved(result)


def test_preserves_short_shared_passage_unless_it_contains_duplicate_chunk(spark):
    lengths = [2, 3, 4, 5, 6, 20] * 40
    rows = [
        (
            2 * i + copy,
            "\n".join(
                lines(("before", i, copy), 4)
                + lines(i, n)
                + lines(("after", i, copy), 4)
            ),
        )
        for i, n in enumerate(lengths)
        for copy in range(2)
    ]
    docs_df = spark.createDataFrame(make_text_table(rows)).withColumn(
        "contents", line_chunks(col("text"))["content"]
    )
    result = remove_repeated_chunks(docs_df).orderBy("doc_id").collect()
    preserved_lengths = set()
    for n, first, second in zip(lengths, result[::2], result[1::2], strict=True):
        is_unchanged = (second.doc_id, second.text) in rows
        assert is_unchanged == set(first.contents).isdisjoint(second.contents)
        if is_unchanged:
            preserved_lengths.add(n)
    assert preserved_lengths == {2, 3, 4, 5, 6}
