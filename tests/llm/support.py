"""Test helpers for building small tables of synthetic text."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "key",
    "KEY_",
    "salt",
    "id",
    "n_rows",
    "chunks",
    "fields",
    "found",
    "row",
    "rest",
    "group",
    "words",
    "a.b",
)


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    syllables = "ka lo mi ne su ta ré vo zu bi an er ön da fe gi".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null and empty texts, null and duplicate IDs, a duplicate row and a very long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (None, generate_text("no id", 90)),
        (None, None),
        (903, generate_text("same id", 80)),
        (903, generate_text("other text", 85)),
        (904, generate_text("twice", 95)),
        (904, generate_text("twice", 95)),
        (
            -905,
            "\U0001f600 中文 \x00 ÉCOLE École x y\r\n\x0b" + generate_text("signs", 30),
        ),
        (906, "\n".join(generate_text(line, 30) for line in range(2000))),
    ]


def make_text_table(
    rows, id_column: str = "doc_id", text_column: str = "text"
) -> pa.Table:
    """Build an Arrow table from (id, text) rows, adding ``COLLIDING_COLUMNS`` as extra columns."""
    columns = {
        id_column: pa.array([row[0] for row in rows], pa.int64()),
        text_column: pa.array([row[1] for row in rows], pa.string()),
    }
    return pa.table(
        columns
        | {
            name: pa.array([name] * len(rows), pa.string())
            for name in COLLIDING_COLUMNS
        }
    )


def write_corpus(corpus_dir: Path, documents, benchmark=()) -> str:
    pq.write_table(make_text_table(documents), corpus_dir / "documents.parquet")
    pq.write_table(
        make_text_table(benchmark, "item_id"), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())[:2]
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def assert_extra_columns_preserved(rows) -> None:
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
