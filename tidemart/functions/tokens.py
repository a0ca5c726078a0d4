"""The keyword token rule for search phrases and product names.

A phrase is lower-cased; tokens are maximal runs of Han characters and
maximal runs of other Unicode letters or decimal digits.  Everything else
(spaces, full-width spaces, punctuation, '-') separates tokens.  No other
normalisation: full-width Latin letters stay full-width.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HAN_RUN = r"\p{IsHan}+"
TOKEN_PATTERN = r"\p{IsHan}+|[\p{L}\p{Nd}&&[^\p{IsHan}]]+"


def tokens(text: Column) -> Column:
    """Array of the tokens of ``text`` in order (repeats kept)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def is_han(token: Column) -> Column:
    """The token is a run of Han characters."""
    return token.rlike(r"^\p{IsHan}+$")
