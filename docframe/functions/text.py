"""Tokenization shared by the text index and every text search.

Text is lower-cased by Unicode rules and split into maximal runs of letters,
combining marks and decimal digits; there is no stemming and no stop-word
list. Both the stored text and the query go through the same JVM expression,
so a query term and an indexed term are always produced the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A token: a maximal run of Unicode letters, combining marks and decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order, repeats kept; null stays null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0)


def query_terms(query: str | None) -> Column:
    """Distinct tokens of a literal query, as a constant array expression."""
    if query is None:
        return F.array().cast("array<string>")
    return F.array_distinct(tokens(F.lit(query)))


def within_edits(a: Column, b: Column, max_edits: int) -> Column:
    """True when the Levenshtein distance of ``a`` and ``b`` (in code points;
    a transposition is two edits) is at most ``max_edits``. The bounded form
    stops early and returns -1 beyond the bound."""
    return F.levenshtein(a, b, max_edits) >= 0
