"""Masking of personal data for sharing.

A mask is a salted SHA-256 digest written in a symbol alphabet that does not occur in names,
emails or phone numbers, so a mask can never contain the original value or any run of it.
Equal inputs give equal masks across a table (joins and grouping on masks still work), and
different inputs collide only with negligible probability. Emails keep their domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEX_DIGITS = "0123456789abcdef"
# Sixteen circled numbers that stand in for the hex digits of a digest.
MASK_SYMBOLS = "①②③④⑤⑥⑦⑧⑨⑩⑪⑫⑬⑭⑮⑯"
MASK_LENGTH = 24


def mask_value(value: Column, salt: str) -> Column:
    """Salted digest of a value in the mask alphabet; null stays null."""
    digest = F.substring(F.sha2(F.concat(F.lit(salt), value), 256), 1, MASK_LENGTH)
    return F.when(value.isNotNull(), F.translate(digest, HEX_DIGITS, MASK_SYMBOLS))


def mask_email(value: Column, salt: str) -> Column:
    """Mask the part before the last '@' and keep the domain; a value without '@' is masked whole."""
    domain = F.substring_index(value, "@", -1)
    local_part = F.substring(value, F.lit(1), F.char_length(value) - F.char_length(domain) - 1)
    has_at = F.locate("@", value) > 0
    return F.when(has_at, F.concat(mask_value(local_part, salt), F.lit("@"), domain)).otherwise(mask_value(value, salt))


def mask_columns(df: DataFrame, salt: str, plain: tuple[str, ...] = ("name", "phone"), emails: tuple[str, ...] = ("email",)) -> DataFrame:
    """Replace the named columns by masks; other columns are unchanged."""
    return df.withColumns(
        {**{c: mask_value(F.col(c), salt) for c in plain}, **{c: mask_email(F.col(c), salt) for c in emails}}
    )
