"""Detect key material by validating its structure. Public keys and certificates are not treated as secrets."""

from __future__ import annotations

import base64
import json
import re

_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
# OID prefixes for password-based encryption schemes: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.1.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid signature sizes in bytes for each JWT algorithm (RFC 7518 and RFC 8037).
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 1025)
    ),
}
_WHITESPACE_AND_PADDING = re.compile(r"\\[nr]|[\s=]")


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, ignoring padding and line breaks, including escaped ones such as ``\\n``."""
    encoded = _WHITESPACE_AND_PADDING.sub("", text)
    return base64.urlsafe_b64decode(
        (encoded[:-1] if len(encoded) % 4 == 1 else encoded) + "=="
    )


class _Reader:
    """Reader for length-prefixed fields. Raises ``ValueError`` if a length exceeds the remaining bytes."""

    def __init__(self, data: bytes):
        self._data, self.position = data, 0

    def take(self, size: int) -> bytes:
        start, self.position = self.position, self.position + size
        if self.position > len(self._data):
            raise ValueError("field runs past the end")
        return self._data[start : self.position]

    def number(self, size: int) -> int:
        return int.from_bytes(self.take(size), "big")

    def ssh_string(self) -> bytes:
        return self.take(self.number(4))

    def der_value(self) -> tuple[int, bytes]:
        tag, size = self.take(2)
        return tag, self.take(size if size < 0x80 else self.number(size - 0x80))

    def der_values(self) -> tuple[tuple[int, ...], tuple[bytes, ...]]:
        """Parse all remaining bytes as one or more DER values and return their tags and contents."""
        values = [self.der_value()]
        while self.position < len(self._data):
            values.append(self.der_value())
        return tuple(zip(*values))


def _parse_der_key(reader: _Reader) -> str | None:
    """Return the key type of a PKCS #1, PKCS #8, SEC 1 or OpenSSL DSA private key, or ``None`` if unrecognised."""
    tag, content = reader.der_value()
    if tag != _SEQUENCE:
        return None
    tags, values = _Reader(content).der_values()
    if values[0] == b"\0" and set(tags) == {_INTEGER}:
        return {9: "rsa_key", 6: "dsa_key"}.get(len(tags))
    if values[0] == b"\1" and tags[:2] == (_INTEGER, _OCTETS) and len(values[1]) >= 20:
        return "ec_key"
    if values[0] in (b"\0", b"\1") and tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS):
        algorithm_tags, key_tags = (
            _Reader(value).der_values()[0] for value in values[1:3]
        )
        return "pkcs8_key" if algorithm_tags[0] == _OID and len(key_tags) == 1 else None
    if tags == (_SEQUENCE, _OCTETS):
        tag, cipher = _Reader(values[0]).der_value()
        return (
            "encrypted_key"
            if tag == _OID and cipher.startswith(_PBE_OID_PREFIXES)
            else None
        )
    return None


def _parse_openssh_key(reader: _Reader) -> str | None:
    """Parse an OpenSSH key file. If unencrypted, its private section must start with two matching check integers."""
    reader.take(len(_OPENSSH_MAGIC))
    cipher, _kdf_name, _kdf_options = (reader.ssh_string() for _ in range(3))
    key_types = [
        _Reader(reader.ssh_string()).ssh_string() for _ in range(reader.number(4))
    ]
    private = reader.ssh_string()
    is_valid = (
        len(private) >= 8
        and len(private) % 8 == 0
        and (cipher != b"none" or private[:4] == private[4:8])
    )
    return "openssh_key" if key_types and is_valid else None


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and size of the private key at the start of ``data``, if all nested lengths are consistent."""
    reader = _Reader(data)
    try:
        key_type = (
            _parse_openssh_key(reader)
            if data.startswith(_OPENSSH_MAGIC)
            else _parse_der_key(reader)
        )
    except ValueError:
        return None
    return key_type and (key_type, reader.position)


def is_signed_token(token: str) -> bool:
    """Check that a JWT's header and claims are JSON objects and its signature size matches the declared algorithm."""
    header, claims, signature = map(decode_base64, token.split("."))
    try:
        header, claims = json.loads(header), json.loads(claims)
    except (ValueError, RecursionError):
        return False
    are_objects = isinstance(header, dict) and isinstance(claims, dict)
    return are_objects and len(signature) in _SIGNATURE_SIZES.get(
        str(header.get("alg")), ()
    )
