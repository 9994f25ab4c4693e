"""Patient ID expressions: random version-4 UUIDs, keyed HMAC IDs and shape checks."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.dates import iso_date_text

# A UUID in the dashed 8-4-4-4-12 layout of hexadecimal digits, any letter case.
UUID_SHAPE = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"

_SHA256_BLOCK = 64


def _hmac_pads(key: str) -> tuple[bytes, bytes]:
    """Inner and outer HMAC-SHA256 pads for ``key`` (RFC 2104)."""
    raw = key.encode("utf-8")
    if len(raw) > _SHA256_BLOCK:
        raw = hashlib.sha256(raw).digest()
    raw = raw.ljust(_SHA256_BLOCK, b"\0")
    inner = bytes(b ^ 0x36 for b in raw)
    outer = bytes(b ^ 0x5C for b in raw)
    return inner, outer


def hmac_sha256_hex(message: Column, key: str) -> Column:
    """HMAC-SHA256 of the UTF-8 bytes of ``message``, as lower-case hex.

    Built from two ``sha2`` calls over pre-padded keys, so it stays in the JVM
    and in whole-stage codegen.
    """
    inner_pad, outer_pad = _hmac_pads(key)
    inner = F.sha2(F.concat(F.lit(inner_pad), F.encode(message, "UTF-8")), 256)
    return F.sha2(F.concat(F.lit(outer_pad), F.unhex(inner)), 256)


def as_uuid_text(hex_digits: Column) -> Column:
    """The first 32 hex digits laid out 8-4-4-4-12 with dashes."""
    return F.concat_ws(
        "-",
        F.substring(hex_digits, 1, 8),
        F.substring(hex_digits, 9, 4),
        F.substring(hex_digits, 13, 4),
        F.substring(hex_digits, 17, 4),
        F.substring(hex_digits, 21, 12),
    )


def keyed_patient_id(name: Column, dob: Column, key: str) -> Column:
    """Repeatable ID: HMAC-SHA256 of ``yyyy-MM-dd|name`` under ``key``, as UUID text."""
    message = F.concat(iso_date_text(dob), F.lit("|"), name)
    return as_uuid_text(hmac_sha256_hex(message, key))


def random_patient_id() -> Column:
    """A random version-4 UUID in lower-case text."""
    return F.lower(F.expr("uuid()"))


def is_uuid_text(value: Column) -> Column:
    """True when ``value`` is 32 hex digits in the dashed 8-4-4-4-12 layout."""
    return F.coalesce(value.rlike(UUID_SHAPE), F.lit(False))
