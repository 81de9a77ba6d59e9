"""HMAC-SHA256 (RFC 2104) written with native sha2/unhex/base64 expressions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64


def _padded_keys(secret: str) -> tuple[str, str]:
    key = secret.encode("utf-8")
    if len(key) > BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(BLOCK, b"\x00")
    inner = bytes(b ^ 0x36 for b in key)
    outer = bytes(b ^ 0x5C for b in key)
    return inner.hex(), outer.hex()


def hmac_sha256_base64(body: Column, secret: str) -> Column:
    """base64(HMAC-SHA256(secret, UTF-8 bytes of body)); null body gives null."""
    inner_pad, outer_pad = _padded_keys(secret)
    inner = F.unhex(F.sha2(F.concat(F.unhex(F.lit(inner_pad)), F.encode(body, "UTF-8")), 256))
    outer = F.sha2(F.concat(F.unhex(F.lit(outer_pad)), inner), 256)
    return F.base64(F.unhex(outer))


def signature_ok(signature: Column, body: Column, secret: str) -> Column:
    """True when the signature equals the expected HMAC exactly; empty secret passes all."""
    if secret == "":
        return F.lit(True)
    expected = hmac_sha256_base64(body, secret)
    return F.coalesce((signature != F.lit("")) & (signature == expected), F.lit(False))


def hmac_sha256_base64_sql(body_sql: str, secret: str) -> str:
    """The same HMAC as a DuckDB SQL expression over ``body_sql``, for reference SQL."""
    inner_pad, outer_pad = _padded_keys(secret)
    inner = f"unhex(sha256(unhex('{inner_pad}') || encode({body_sql})))"
    return f"to_base64(unhex(sha256(unhex('{outer_pad}') || {inner})))"
