"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Every stage takes the Spark session, the output of the previous stage, and the input directory. All stages except
the last preserve their input columns, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from coverloom.llm.contamination import drop_contaminated
from coverloom.llm.corpus import read_corpus, stored
from coverloom.llm.jobs import packing_manifest
from coverloom.llm.line_chunks import remove_repeated_chunks
from coverloom.llm.near_duplicates import drop_near_duplicates
from coverloom.llm.quality import drop_low_quality


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and update ``n_chars``. Drop documents that become blank as a result."""
    deduped_df = remove_repeated_chunks(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    )
    filtered_df = deduped_df.filter(
        (col("n_removed_lines") == 0) | col("text").rlike(r"\S")
    )
    metadata = col("rest")
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        metadata = metadata.withField(
            "n_chars",
            when(col("n_removed_lines") > 0, n_chars).otherwise(metadata["n_chars"]),
        )
    return filtered_df.select(
        *(
            "text" if name == "text" else metadata[name].alias(name)
            for name in docs.columns
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with items in the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 1,024 and return one row per segment. Null text yields only an EOS token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result and reading it back."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
