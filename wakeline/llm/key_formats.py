"""Validate that decoded bytes are a private key or a signed token. Public keys and certificates are rejected."""

import base64
import json

# ASN.1 tags (ITU-T X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_NESTING = 16

# OIDs 1.2.840.113549.1.5 and 1.2.840.113549.1.12: the password-based ciphers of PKCS #5 and PKCS #12.
_PASSWORD_CIPHERS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Signature sizes in bytes by JSON Web Signature algorithm (RFC 7518, 8037 and 8812).
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 2049)
    ),
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def private_key_kind(data: bytes) -> str | None:
    """Return the key format if `data` is exactly one private key with no extra bytes, otherwise None."""
    if data.startswith(_OPENSSH_MAGIC):
        return "openssh_key" if _is_openssh_key(data[len(_OPENSSH_MAGIC) :]) else None
    outer = _parse_der_fields(data) if data[:1] == bytes([_SEQUENCE]) else None
    if not outer or len(outer) != 1:
        return None
    fields = _parse_der_fields(outer[0][1])
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if tags == [_SEQUENCE, _OCTETS]:
        return (
            "encrypted_key"
            if _parse_algorithm_oid(values[0]).startswith(_PASSWORD_CIPHERS)
            else None
        )
    if tags[:1] != [_INTEGER] or values[0] not in (b"\0", b"\1"):
        return None
    if tags[:9] == [_INTEGER] * 9:
        return "rsa_key"
    if tags == [_INTEGER] * 6:
        return "dsa_key"
    if tags[1:2] == [_OCTETS] and values[0] == b"\1" and 20 <= len(values[1]) <= 66:
        return "ec_key"
    if (
        tags[1:3] == [_SEQUENCE, _OCTETS]
        and _parse_algorithm_oid(values[1])
        and _parse_der_fields(values[2])
    ):
        return "wrapped_key"
    return None


def is_signed_token(token: str) -> bool:
    """Return whether `header.payload.signature` has a JSON header whose algorithm matches the signature size."""
    header, payload, signature = map(from_base64, token.split("."))
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    valid_sizes = (
        _SIGNATURE_BYTES.get(str(fields.get("alg")), ())
        if isinstance(fields, dict)
        else ()
    )
    return bool(payload) and len(signature) in valid_sizes


def _parse_der_fields(data: bytes, depth: int = 0) -> list[tuple[int, bytes]] | None:
    """Parse `data` into (tag, value) pairs. Return None if the lengths are inconsistent at any nesting level."""
    fields, offset = [], 0
    while offset + 2 <= len(data):
        tag, length = data[offset], data[offset + 1]
        offset += 2
        if length & 0x80:
            n_length_bytes = length & 0x7F
            if not 1 <= n_length_bytes <= 4:
                return None
            length = int.from_bytes(data[offset : offset + n_length_bytes], "big")
            offset = offset + n_length_bytes
        value = data[offset : offset + length]
        offset = offset + length
        if tag & _CONSTRUCTED and (
            depth == _MAX_NESTING or _parse_der_fields(value, depth + 1) is None
        ):
            return None
        fields.append((tag, value))
    return fields if offset == len(data) else None


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    fields = _parse_der_fields(identifier)
    return fields[0][1] if fields and fields[0][0] == _OBJECT_ID else b""


def _is_openssh_key(body: bytes) -> bool:
    """Check the OpenSSH layout: cipher, KDF, KDF options, key count (must be 1), public key, private section."""
    offset = length = 0
    for is_key_count in (False, False, False, True, False, False):
        length = int.from_bytes(body[offset : offset + 4], "big")
        offset = offset + 4
        if not is_key_count:
            offset += length
        elif length != 1:
            return False
    # Authenticated ciphers append a 16-byte tag.
    return length > 0 and length % 8 == 0 and len(body) - offset in (0, 16)
