"""Keyed digests of column values, built from Spark's own hash functions.

A replacement value must be a pure function of (secret key, identity): equal
identities then get equal fakes in every run and on every partition, without a
lookup table and without shuffling.  The digest is HMAC-SHA-256 (RFC 2104)
assembled from ``sha2``: the two 64-byte key pads are derived on the driver and
enter the plan as binary literals, so the work stays inside whole-stage codegen.

Messages encode each field as ``<character count>:<value>`` and NULL as ``N``,
joined by ``|``.  The length prefix keeps field boundaries unambiguous, so
(``ab``, ``c``) and (``a``, ``bc``) never share a message.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def new_key() -> bytes:
    """Draw a fresh random 32-byte key; runs with different keys are unrelated."""
    return secrets.token_bytes(32)


def as_key(key: bytes | str) -> bytes:
    """Accept a key as bytes or as text (UTF-8); reject an empty key."""
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if not raw:
        raise ValueError("the key must not be empty")
    return raw


def key_pads(key: bytes | str) -> tuple[bytes, bytes]:
    """Return the HMAC inner and outer pads for ``key``."""
    raw = as_key(key)
    if len(raw) > _BLOCK:
        raw = hashlib.sha256(raw).digest()
    raw = raw.ljust(_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in raw), bytes(b ^ 0x5C for b in raw)


def encode_fields(*cols: Column) -> Column:
    """Unambiguous text encoding of several nullable string columns."""
    parts = [
        F.when(c.isNull(), F.lit("N")).otherwise(
            F.concat(F.char_length(c).cast("string"), F.lit(":"), c)
        )
        for c in cols
    ]
    return F.concat_ws("|", *parts)


def row_digest(*cols: Column) -> Column:
    """16 bytes that stand for several string columns: enough to tell any number of rows apart."""
    return F.unhex(F.substring(F.sha2(encode_fields(*cols), 256), 1, 32))


def hmac_hex(key: bytes | str, message: Column) -> Column:
    """HMAC-SHA-256 of a string column under ``key``, as 64 lowercase hex digits."""
    ipad, opad = key_pads(key)
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(ipad)), F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(bytearray(opad)), inner), 256)


def draw(hex_digest: Column, i: int) -> Column:
    """The i-th (0..7) unsigned 32-bit number of a 64-digit hex digest, as BIGINT."""
    if not 0 <= i < 8:
        raise ValueError("a SHA-256 digest holds eight 32-bit draws")
    return F.conv(F.substring(hex_digest, 8 * i + 1, 8), 16, 10).cast("bigint")


def python_hmac_hex(key: bytes | str, message: str) -> str:
    """Driver-side HMAC of one message, for checks against the column version."""
    import hmac

    return hmac.new(as_key(key), message.encode("utf-8"), hashlib.sha256).hexdigest()


def python_encode_fields(*values: str | None) -> str:
    """Driver-side twin of :func:`encode_fields`."""
    return "|".join("N" if v is None else f"{len(v)}:{v}" for v in values)
