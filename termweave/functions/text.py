"""Tokenization and term normalization. A token is a maximal run of non-whitespace characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
)

# Unicode's White_Space characters and the four ASCII separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The JVM matches the Unicode property several times faster than an explicit character class.
TOKEN_PATTERN = r"[^\p{IsWhite_Space}\x1C-\x1F]+"


def tokens(text: Column | str) -> Column:
    """Tokenize text, preserving order, case and punctuation. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(TOKEN_PATTERN), 0)


def terms(text: Column | str) -> Column:
    """Return lowercase tokens, without stemming or stop word removal."""
    return tokens(lower(text))


def has_token(text: Column | str) -> Column:
    """Check whether the text is neither null nor blank."""
    return coalesce(regexp_like(text, lit(TOKEN_PATTERN)), lit(False))


def trim_white_space(text: Column | str) -> Column:
    """Strip leading and trailing whitespace; Spark's ``trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_term(word: Column | str) -> Column:
    """Trim and lowercase an input word to match its indexed form."""
    return lower(trim_white_space(word))


def sql_string_literal(value: str) -> str:
    """Return a SQL string literal, hex-encoded so that no value needs escaping."""
    return f"string(X'{value.encode().hex()}')"
