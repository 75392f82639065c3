"""All keys, tokens and passwords in this module are synthetic test data, not real credentials."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverloom.llm.jobs import secret_report
from coverloom.llm.key_formats import detect_private_key
from coverloom.llm.secret_scan import BASE_KINDS, find_secrets, scan_secrets
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    sort_rows,
    read_sample_rows,
    make_text_table,
    write_corpus,
)


def random_bytes(n):
    return random.Random(n).randbytes(n)


def encode_der(tag, *parts):
    content = b"".join(parts)
    length_bytes = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2, "big")
    )
    return bytes([tag]) + length_bytes + content


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4, "big") + string for string in strings)


def make_jwt(header, signature_size):
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        random_bytes(signature_size),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_confirmed_secrets(text):
    return [
        (kind, text[start:end])
        for kind, start, end in find_secrets(text)
        if kind not in BASE_KINDS
    ]


ALGORITHM = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
KEYS = {
    "rsa_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(60 + i)) for i in range(8)),
    ),
    "dsa_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(41 + i)) for i in range(5)),
    ),
    "ec_key": encode_der(0x30, encode_der(2, b"\1"), encode_der(4, random_bytes(32))),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ALGORITHM,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, random_bytes(96)),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(
        encode_ssh_strings(b"ssh-ed25519", random_bytes(32)),
        b"samesame" + random_bytes(128),
    ),
}


@pytest.mark.parametrize("kind", KEYS)
def test_detects_private_keys_in_every_encoding(kind):
    encoded_key = base64.b64encode(KEYS[kind]).decode()
    for line_break in ("\n", "\r\n  ", "\\n", ""):
        body = line_break.join(textwrap.wrap(encoded_key, 64))
        assert find_confirmed_secrets(
            f"é -----BEGIN KEY-----{line_break}{body}{line_break}-----END KEY-----"
        ) == [(kind, body)]
    assert (
        find_confirmed_secrets(f"{encoded_key} {encoded_key} and more words")
        == [(kind, encoded_key)] * 2
    )
    assert find_confirmed_secrets(f"key {KEYS[kind].hex().upper()}.") == [
        (kind, KEYS[kind].hex().upper())
    ]
    encoded_pem = base64.b64encode(
        f"-----BEGIN KEY-----\n{encoded_key}\n".encode()
    ).decode()
    assert find_confirmed_secrets(f"data: {encoded_pem}") == [
        ("wrapped_secret", encoded_pem)
    ]


@pytest.mark.parametrize(
    "data",
    [
        *(key[:-3] for key in KEYS.values()),
        KEYS["rsa_key"].replace(b"\x02\x3c", b"\x02\x3d", 1),
        KEYS["openssh_key"].replace(b"samesame", b"samediff"),
        encode_der(0x30, ALGORITHM, encode_der(3, random_bytes(33))),
        encode_der(0x30, encode_der(2, random_bytes(128)), encode_der(2, b"\1\0\1")),
        b"\x30\x40" + random_bytes(64),
    ],
    ids=len,
)
def test_ignores_truncated_corrupted_and_public_keys(data):
    assert (
        find_confirmed_secrets(base64.b64encode(data).decode())
        == find_confirmed_secrets(data.hex())
        == []
    )


def test_jwt_algorithm_must_match_signature_size():
    token = make_jwt({"alg": "HS256"}, 32)
    assert find_confirmed_secrets(f"Bearer {token}.") == [("signed_token", token)]
    for header, size in (
        ({"alg": "HS256"}, 31),
        ({"alg": "none"}, 32),
        ({"typ": "JWT"}, 32),
        ({"alg": ["HS256"]}, 32),
    ):
        assert find_confirmed_secrets(make_jwt(header, size)) == []


@settings(deadline=None)
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=4))
def test_parser_handles_corrupted_keys(key, offset, replacement):
    data = key[:offset] + replacement + key[offset + len(replacement) :]
    assert bool(find_confirmed_secrets(base64.b64encode(data).decode())) <= bool(
        detect_private_key(data)
    )


def brute_force(doc_id, text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = [
        [
            m
            for m in re.finditer(
                assignment_pattern, text or "", re.IGNORECASE | re.ASCII
            )
            if len(m[2]) >= 12
        ],
        [m for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18],
        [m for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16],
    ]
    spans = sorted(
        (m.start(), kind, m.end())
        for kind, matches in enumerate(matches_by_kind)
        for m in matches
    )
    serialized_spans = ",".join(
        f"{BASE_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
    )
    return (
        doc_id,
        *map(len, matches_by_kind),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_secret_report_matches_brute_force(spark, tmp_path, small_data_dir):
    token = make_jwt({"alg": "ES256"}, 64)
    rows = [
        *read_sample_rows(small_data_dir),
        *make_edge_case_rows(),
        (
            1001,
            f"\U0001f600 API_KEY' : '{'ab' * 8}' passwd={'x' * 11} ſecret={'x' * 12} token=token: {'y' * 12}",
        ),
        (1002, f"AKIA{'X' * 13} AKIA{'1' * 16} {'f' * 15}"),
        (1003, f"token={token}"),
    ]
    report = secret_report(spark, write_corpus(tmp_path, rows)).collect()
    assert sort_rows(row[:5] for row in report) == sort_rows(
        brute_force(*row) for row in rows
    )
    end = 6 + len(token)
    assert [row.spans for row in report if row.n_confirmed] == [
        f"assign:0:{end},signed_token:6:{end}"
    ]
    assert_extra_columns_preserved(
        scan_secrets(spark.createDataFrame(make_text_table(rows[-3:]))).collect()
    )
