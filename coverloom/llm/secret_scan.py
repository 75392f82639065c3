"""Detect credentials in text.

Three base patterns flag likely secrets without validating them. In addition, base64 and hexadecimal spans are decoded
and reported only if they parse as a private key or a signed token, or decode to text that contains one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from coverloom.llm.key_formats import decode_base64, is_signed_token, detect_private_key

BASE_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED_LENGTH = 12

Span = tuple[str, int, int]

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

# A DER sequence starts with M in base64 and 30 in hexadecimal. An OpenSSH key starts with b3Bl in base64.
_BASE64_KEY_START = re.compile(
    r"(?:(?<![\w+/])|(?<=\\n))(?:M[A-I]|b3Bl)[\w+/-]{22}", re.ASCII
)
_BASE64_LINES = re.compile(r"(?:[\w+/-]{24,}(?:\s|\\[nr])+){0,512}[\w+/-]*", re.ASCII)
_BASE64_LETTER = re.compile(r"(?<!\\)[\w+/-]=*", re.ASCII)
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30|6[fF]70)(?:[0-9A-Fa-f]{2}){31,}")
_TOKEN = re.compile(r"(?<![\w-])e[wy][\w-]{10,}\.[\w-]{2,}\.[\w-]{24,}", re.ASCII)
_BASE64_WRAPPER = re.compile(r"[\w+/-]{64,}={0,2}", re.ASCII)
# Prefilter: every finding contains a match, and Arrow checks a whole batch much faster than the patterns above.
_ANY_CANDIDATE = "|".join(
    [_ASSIGN.pattern, _ACCESS.pattern, _HEX.pattern, r"[\w+/-]{24}"]
)

_FINDINGS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def _find_base_spans(text: str) -> Iterator[Span]:
    yield from (
        ("assign", *match.span())
        for match in _ASSIGN.finditer(text)
        if len(match[1]) >= MIN_ASSIGNED_LENGTH
    )
    yield from (("access", *match.span()) for match in _ACCESS.finditer(text))
    yield from (("hex", *match.span()) for match in _HEX.finditer(text))


def _find_validated_spans(text: str) -> Iterator[Span]:
    position = 0
    while match := _BASE64_KEY_START.search(text, position):
        position = match.end()
        if key := detect_private_key(
            decode_base64(_BASE64_LINES.match(text, match.start())[0])
        ):
            kind, n_bytes = key
            last_char_idx = (4 * n_bytes - 1) // 3
            position = next(
                islice(
                    _BASE64_LETTER.finditer(text, match.start()), last_char_idx, None
                )
            ).end()
            yield kind, match.start(), position
    for match in _HEX_KEY.finditer(text):
        if key := detect_private_key(bytes.fromhex(match[0])):
            kind, n_bytes = key
            yield kind, match.start(), match.start() + 2 * n_bytes
    yield from (
        ("signed_token", *match.span())
        for match in _TOKEN.finditer(text)
        if is_signed_token(match[0])
    )
    for match in _BASE64_WRAPPER.finditer(text):
        if (payload := decode_base64(match[0])).isascii() and any(
            _find_validated_spans(payload.decode())
        ):
            yield "wrapped_secret", *match.span()


def find_secrets(text: str) -> list[Span]:
    """Return all findings as (kind, start, end), sorted by start. On ties, ``BASE_KINDS`` come first, in order."""
    return sorted(
        [*_find_base_spans(text), *_find_validated_spans(text)],
        key=lambda span: span[1],
    )


def _scan_texts(texts: pa.Array) -> pa.Array:
    mask = pc.match_substring_regex(texts, _ANY_CANDIDATE).to_pylist()
    return pa.array(
        [
            find_secrets(text.as_py()) if matched else []
            for text, matched in zip(texts, mask)
        ],
        _FINDINGS,
    )


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` column listing each finding's ``kind``, ``start`` and exclusive ``end`` (in code points).

    Findings of the same kind never overlap, but those of different kinds may. Null or empty texts have no findings.
    Duplicate rows and other columns are preserved, except that an existing ``secrets`` column is replaced. Empty
    input returns no rows. The scan does not require a shuffle.
    """
    return_type = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.withColumn("secrets", arrow_udf(_scan_texts, return_type)("text"))
