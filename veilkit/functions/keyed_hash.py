"""HMAC-SHA-256 (RFC 2104) as a Spark Column expression.

A pseudonym is a pure function of (secret, kind, value): no shared state, no
mapping table, no shuffle, and the same answer on a retried task. The key pads
are computed once on the driver and enter the plan as binary literals.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


class Secret:
    """A pseudonymization secret with its precomputed HMAC pads."""

    def __init__(self, key: str | bytes):
        if key is None or len(key) == 0:
            raise ValueError("a non-empty secret is required")
        raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
        if len(raw) > _BLOCK:
            raw = hashlib.sha256(raw).digest()
        raw = raw.ljust(_BLOCK, b"\0")
        self.inner_pad = bytes(b ^ 0x36 for b in raw)
        self.outer_pad = bytes(b ^ 0x5C for b in raw)
        self._pads = None

    def _pad_literals(self):
        # built once: Column literals are reusable and each costs a gateway call
        if self._pads is None:
            self._pads = (F.lit(self.inner_pad), F.lit(self.outer_pad))
        return self._pads

    def hmac_hex(self, message: Column) -> Column:
        """Lower-case hex HMAC-SHA-256 of a string Column (UTF-8 encoded)."""
        inner_pad, outer_pad = self._pad_literals()
        inner = F.sha2(F.concat(inner_pad, F.encode(message, "UTF-8")), 256)
        return F.sha2(F.concat(outer_pad, F.unhex(inner)), 256)

    def digest(self, kind: str, value: Column, salt: Column | None = None) -> Column:
        """Keyed digest of a value, separated by kind so kinds never share fakes.

        A non-null ``salt`` (a re-draw counter) gives an independent digest.
        """
        if salt is None:
            return self.hmac_hex(F.concat(F.lit(kind + ":"), value))
        return self.hmac_hex(F.concat(F.lit(kind + "#"), salt.cast("string"), F.lit(":"), value))


def as_secret(secret) -> Secret:
    return secret if isinstance(secret, Secret) else Secret(secret)
