"""Keyed pseudonyms for device addresses."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 64


def keyed_pseudonym(text: Column, key: bytes) -> Column:
    """HMAC-SHA256 of ``text`` under ``key``, in lower-case hex; null for null.

    Addresses are few enough to try them all, so a plain hash would not hide
    them; without the key nobody can repeat this one.  The key's two derived
    blocks stand in the query plan: keep plans and event logs as private as it.
    """
    if not key:
        raise ValueError("the key is empty")
    block = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    told = F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))
    return F.sha2(F.concat(outer, told), 256)
