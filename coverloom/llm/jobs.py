"""Jobs that each apply one text operator to a table in the input directory and return row-level results."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat_ws,
    crc32,
    get,
    length,
    sha2,
    size,
    transform,
)

from coverloom.llm.arrays import lengths_to_offsets
from coverloom.llm.contamination import (
    CONTAMINATED_PERCENT,
    WINDOW_WORDS,
    find_contamination,
)
from coverloom.llm.corpus import read_corpus
from coverloom.llm.licence_scan import MIN_DICE, scan_licences
from coverloom.llm.line_chunks import remove_repeated_chunks
from coverloom.llm.main_text import extract_main_text
from coverloom.llm.minhash import SimilaritySettings
from coverloom.llm.near_duplicates import group_near_duplicates
from coverloom.llm.packing import ID_TYPE, MAX_PADDING, SEQUENCE_LENGTH, place_pieces
from coverloom.llm.quality import score_quality
from coverloom.llm.repeated_spans import MIN_LENGTH, remove_repeated_spans
from coverloom.llm.secret_scan import BASE_KINDS, scan_secrets
from coverloom.llm.token_files import OrcLayout, read_token_files, write_token_files
from coverloom.runtime import new_scratch_dir

__all__ = [
    "page_main_text",
    "secret_report",
    "licence_report",
    "quality_report",
    "line_chunk_dedup",
    "repeated_span_report",
    "near_duplicate_groups",
    "contamination_report",
    "sequence_packing",
    "token_file_export",
]


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing navigation, ads, comments and markup."""
    pages = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def _format_spans(spans: Column | str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(*kinds))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate passwords, access keys, private keys and signed tokens in each document without exposing their values."""
    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(_filter_secrets_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(_format_spans(_filter_secrets_by_kind(*BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans("secrets").alias("spans"),
        (size("secrets") - size(_filter_secrets_by_kind(*BASE_KINDS)))
        .cast("bigint")
        .alias("n_confirmed"),
    )


def licence_report(
    spark: SparkSession, data_dir: str, *, min_dice: float = MIN_DICE
) -> DataFrame:
    """Report each document's best-matching licence (null if none) and the full list of matches."""
    scanned = scan_licences(read_corpus(spark, data_dir), min_dice=min_dice)
    best_match = get("licences", 0)
    return scanned.select(
        "doc_id",
        best_match["licence"].alias("licence"),
        best_match["dice"].alias("dice"),
        "licences",
    )


def quality_report(
    spark: SparkSession, data_dir: str, *, min_probability: float = 0.5
) -> DataFrame:
    """Score each document using quality rule votes, weighted by each rule's estimated accuracy."""
    scored = score_quality(
        read_corpus(spark, data_dir), min_probability=min_probability
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select(
        "key.doc_id", *count_cols, "base_failed", "kept", "quality", "votes"
    )


def line_chunk_dedup(
    spark: SparkSession, data_dir: str, *, min_copies: int = 2
) -> DataFrame:
    """Deduplicate chunks of consecutive lines across the corpus, keeping the first occurrence."""
    deduplicated = remove_repeated_chunks(read_corpus(spark, data_dir), min_copies)
    return deduplicated.select("doc_id", "text", "n_removed_chunks", "n_removed_lines")


def repeated_span_report(
    spark: SparkSession, data_dir: str, *, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove all long byte spans that occur more than once and report the amount removed per document."""
    return remove_repeated_spans(
        read_corpus(spark, data_dir).select("doc_id", "text"), min_length
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    similarity: SimilaritySettings = SimilaritySettings(percent=85),
) -> DataFrame:
    """Group near-duplicate documents into connected components and mark the lowest id in each as kept."""
    return group_near_duplicates(read_corpus(spark, data_dir), similarity).selectExpr(
        "key.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "coalesce(key.doc_id = first.doc_id, key = first) AS kept",
    )


def contamination_report(
    spark: SparkSession,
    data_dir: str,
    *,
    window_words: int = WINDOW_WORDS,
    min_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Count the words in each document that overlap with benchmark items and flag contaminated documents."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, window_words, min_percent).selectExpr(
        "key.doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def packing_manifest(
    docs: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Return the sequence and offset assigned to each piece of ``docs``, with a checksum instead of its token ids."""
    return place_pieces(
        docs,
        sequence_length,
        tokenizer_file=tokenizer_file,
        max_padding=max_padding,
        condense=crc32,
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "ids AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def sequence_packing(
    spark: SparkSession,
    data_dir: str,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Pack document tokens into training sequences with low padding and return the packing manifest."""
    return packing_manifest(
        read_corpus(spark, data_dir), sequence_length, tokenizer_file, max_padding
    )


def _checksums(documents: pa.Array) -> pa.Array:
    ids = documents.flatten().to_numpy().astype(ID_TYPE)
    offsets = lengths_to_offsets(documents.value_lengths().to_numpy())
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.int64(),
    )


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    end_id: int = 2,
    tokenizer_file: str | None = None,
    layout: OrcLayout = OrcLayout(),
) -> DataFrame:
    """Write all token ids to indexed ORC files, then read them back and return a per-document summary."""
    export_dir = output_dir or new_scratch_dir(spark, "token-files")
    write_token_files(
        read_corpus(spark, data_dir), export_dir, end_id, tokenizer_file, layout
    )
    checksum = arrow_udf(_checksums, "bigint")("ids")
    return read_token_files(spark, export_dir).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )
