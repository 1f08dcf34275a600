"""Masking and tokenizing the ZIP code.

Tokenizing pads the ZIP, adds two masks and a token, and keeps the clear ZIP only in the
token map under the restricted root. Tokens are drawn once, when a batch's pairs are
written; every other output takes its tokens from the stored pairs, so every raw token
has its pair and a retried batch reuses the tokens it already stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.tokens import random_token
from quayside.functions.zip_codes import mask_suffix, pad_zip


def add_zip_columns(df: DataFrame, zip_col: str = "zip", token: Column | None = None) -> DataFrame:
    """Pad ``zip_col`` and add ``masked_zip_4_chars``, ``masked_zip_2_chars``, ``zip_token``.

    Masks are taken from the padded ZIP. The clear ZIP stays in the frame for the token root.
    """
    padded = pad_zip(F.col(zip_col))
    return (df.withColumn(zip_col, padded)
              .withColumn("masked_zip_4_chars", mask_suffix(F.col(zip_col), 4))
              .withColumn("masked_zip_2_chars", mask_suffix(F.col(zip_col), 2))
              .withColumn("zip_token", token if token is not None else random_token()))


def detokenize(safe: DataFrame, token_map: DataFrame) -> DataFrame:
    """Restore the ZIP of tokenized rows by joining the token map on ``zip_token``.

    Tokens are unique per row, so this is a one-to-one shuffle join on the token.
    """
    return safe.join(token_map.select("zip_token", "zip"), "zip_token", "left")
