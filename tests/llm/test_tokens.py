import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from coverloom.errors import MissingInputError
from coverloom.llm import tokens
from coverloom.llm.cutting_stock import solve_cutting_stock, plan_with_splits
from coverloom.llm.jobs import sequence_packing, token_file_export
from coverloom.llm.packing import pack_sequences
from coverloom.llm.token_files import OrcLayout, read_token_files, write_token_files
from tests.llm.support import (
    make_edge_case_rows,
    sort_rows,
    generate_text,
    read_sample_rows,
    make_text_table,
    write_corpus,
)

FRAGMENTS = [
    *" \n\t\r.,'aZ7é×中 \u0085 　́\0\x1c\U0001f600",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(tokens.read_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return tokens._Encoder(tokens.read_vocabulary())


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, encode, texts):
    ((ids, offsets),) = encoder.encode([pa.array(texts, pa.string())])
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ((_, ids, _),) = tokens.encode_batches(
        [pa.record_batch({"text": ["A  b, C."]})], tokens.read_vocabulary(path), 7
    )
    assert ids.tolist() == [
        *Tokenizer.from_file(path).encode("A  b, C.", add_special_tokens=False).ids,
        7,
    ]
    with pytest.raises(MissingInputError):
        tokens.read_vocabulary(f"{path}.missing")


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 10**4) | st.integers(1, 10**12), max_size=20
    )
)
def test_plan_covers_histogram_exactly(histogram):
    plan = solve_cutting_stock(histogram, 40)
    planned_counts = Counter()
    for pattern, n_uses in plan.uses:
        assert sum(pattern) <= 40 and n_uses > 0
        planned_counts.update(
            {length: n * n_uses for length, n in Counter(pattern).items()}
        )
    assert planned_counts == histogram
    assert (
        plan.lower_bound * (1 - 1e-4)
        <= plan.n_sequences
        <= plan.lower_bound * 1.001 + len(histogram)
    )


def test_generated_patterns_outperform_first_fit():
    # First fit needs 11,000 sequences for these lengths; patterns 51 + 26 + 23 and 27 + 27 + 23 + 23 need no padding.
    plan = solve_cutting_stock({51: 6000, 27: 6000, 26: 6000, 23: 12000}, 100)
    assert plan.lower_bound == pytest.approx(9000)
    assert plan.n_sequences <= 9001


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 64), st.integers(1, 50) | st.integers(1, 10**9), max_size=12
    )
)
def test_splitting_bounds_padding_for_any_lengths(histogram):
    plan, splits = plan_with_splits(histogram, 64, 0.01)
    required_counts = Counter()
    planned_counts = Counter()
    for length, n in histogram.items():
        for part in splits.get(length, [length]):
            required_counts[part] += n
    for pattern, n_uses in plan.uses:
        for part in pattern:
            planned_counts[part] += n_uses
    assert planned_counts == required_counts
    assert all(
        sum(parts) == length and min(parts) > 0 for length, parts in splits.items()
    )
    assert (
        plan.n_sequences
        <= math.ceil(sum(length * n for length, n in histogram.items()) / (0.99 * 64))
        + 1
    )


def test_splits_only_lengths_that_pack_inefficiently():
    assert plan_with_splits({600: 1000, 424: 1000}, 1024, 0.01)[1] == {}
    assert plan_with_splits({600: 1}, 1024, 0.01)[1] == {}
    assert plan_with_splits({600: 1000}, 1024, 0.5)[1] == {}
    assert plan_with_splits({600: 1000, 1020: 1000}, 1024, 0.01)[1] == {600: (512, 88)}


def test_duplicate_texts_over_half_sequence_length_pack_efficiently(spark, encode):
    texts = {doc_id: " one two three" * 180 for doc_id in range(60)} | {
        60: generate_text(60, 900),
        61: None,
    }
    sequences = pack_sequences(
        spark.createDataFrame(make_text_table(list(texts.items())))
    ).collect()
    pieces = sorted(
        (
            piece.doc_id,
            piece.start,
            np.frombuffer(sequence.ids, "<u4")[piece.offset :][: piece.length].tolist(),
        )
        for sequence in sequences
        for piece in sequence.pieces
    )
    ids_by_doc = defaultdict(list)
    for doc_id, start, ids in pieces:
        assert start == len(ids_by_doc[doc_id])
        ids_by_doc[doc_id] += ids
    assert ids_by_doc == {doc_id: [*encode(text), 0] for doc_id, text in texts.items()}
    assert len(sequences) <= math.ceil(
        sum(map(len, ids_by_doc.values())) / (0.99 * 1024)
    )


def test_packs_every_token_exactly_once_without_gaps(
    spark, tmp_path, small_data_dir, encode
):
    rows = [
        *read_sample_rows(small_data_dir),
        *make_edge_case_rows(),
        (1001, " a" * 1023),
        (1002, " a" * 1024),
    ]
    pieces = sequence_packing(spark, write_corpus(tmp_path, rows)).collect()
    encoded = [(doc_id, [*encode(text), 0]) for doc_id, text in rows]
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(
        (
            doc_id,
            start,
            len(ids[start : start + 1024]),
            crc32(ids[start : start + 1024]),
            len(ids),
        )
        for doc_id, ids in encoded
        for start in range(0, len(ids), 1024)
    )
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 1024
    )
    assert sum(sequence_lengths.values()) > 0.99 * 1024 * len(sequence_lengths)


def test_sequences_contain_pieces_followed_by_padding(spark, encode):
    texts = {doc_id: generate_text(doc_id, doc_id) for doc_id in range(25)}
    for sequence in pack_sequences(
        spark.createDataFrame(make_text_table(list(texts.items()))), 32, end_id=300
    ).collect():
        ids = [
            i
            for p in sequence.pieces
            for i in [*encode(texts[p.doc_id]), 300][p.start : p.start + p.length]
        ]
        assert np.frombuffer(sequence.ids, "<u4").tolist() == ids + [300] * (
            32 - sequence.n_tokens
        )


def test_token_files_round_trip_in_doc_id_order(
    spark, tmp_path, small_data_dir, output_dir, encode
):
    rows = [*make_edge_case_rows(), *read_sample_rows(small_data_dir)]
    actual = (
        token_file_export(spark, write_corpus(tmp_path, rows), output_dir)
        .orderBy("start")
        .collect()
    )
    encoded = [(doc_id, [*encode(text), 2]) for doc_id, text in rows]
    expected = [(doc_id, len(ids), crc32(ids)) for doc_id, ids in encoded]
    assert sort_rows(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in actual
    ) == sort_rows(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    files = sorted(Path(output_dir, "tokens").glob("*.orc"))
    assert [
        i for file in files for i in orc.read_table(file)["doc_id"].to_pylist()
    ] == [row.doc_id for row in actual]


def rows_scanned(df) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_indexes_and_bloom_filters_skip_row_groups(spark, output_dir, encode):
    docs_df = spark.createDataFrame(
        make_text_table([(2 * i, generate_text(i, 5)) for i in range(12_000)])
    )
    write_token_files(
        docs_df,
        output_dir,
        layout=OrcLayout(stripe_bytes=2**14, bloom_false_positives=1e-4),
    )
    for file in map(orc.ORCFile, Path(output_dir, "tokens").glob("*.orc")):
        assert file.nstripes > 1 and file.row_index_stride == 1000

    tokens_df = spark.read.orc(f"{output_dir}/tokens")
    assert 0 < rows_scanned(tokens_df.filter("doc_id = 5000")) <= 1000
    assert rows_scanned(tokens_df.filter("doc_id = 5001")) == 0
    assert read_token_files(spark, output_dir).filter("doc_id = 5000").first().ids == [
        *encode(generate_text(2500, 5)),
        2,
    ]
