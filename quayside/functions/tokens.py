"""Tokens that replace a clear ZIP code.

Random mode gives every row a fresh UUID, so equal ZIPs get different tokens and a token
says nothing about its ZIP. Keyed mode hashes a secret with the batch, the row position
and the ZIP, so a retry or an independent check reproduces the same tokens; the secret is
passed as a column read from a one-row table, never as a literal, so it does not appear
in query plans or logs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_token() -> Column:
    """A random UUID string per row."""
    return F.expr("uuid()")


def keyed_token(secret: Column, batch: Column, position: Column, zip_code: Column) -> Column:
    """SHA-256 of secret, batch, row position and ZIP, as 64 hex characters.

    Fields are joined with a unit separator so that no two inputs give the same message;
    a null ZIP is hashed as an explicit marker.
    """
    sep = F.lit("\u001f")
    return F.sha2(F.concat(secret, sep, batch.cast("string"), sep, position.cast("string"), sep,
                           F.coalesce(zip_code, F.lit("\u0000null"))), 256)
