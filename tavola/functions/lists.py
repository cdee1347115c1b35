"""Comma-separated id lists held in text (exclusions, extras, recipe toppings).

A list is *empty* when it is NULL or, trimmed of spaces and lower-cased, ``''``
or ``'null'``.  Otherwise it is split on commas, each token trimmed of spaces;
a token is an id when it consists only of ASCII digits and fits in INT, and is
junk (NULL id) otherwise.  A non-empty list therefore has one token more than
it has commas.  The lists are parsed to arrays once and handled with Spark's
array functions, never with Python code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "nothing", compared after trimming and lower-casing.
EMPTY_SPELLINGS = ("", "null")

_DIGITS_ONLY = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank_text(c: Column | str) -> Column:
    """True when the text, trimmed and lower-cased, is '' or 'null'; NULL stays NULL."""
    return F.lower(F.trim(_col(c))).isin(*EMPTY_SPELLINGS)


def is_empty_list(c: Column | str) -> Column:
    """True when the list text is NULL, '' or 'null' (trimmed, any case); never NULL."""
    c = _col(c)
    return c.isNull() | is_blank_text(c)


# Splitting the trimmed text on commas with their surrounding spaces yields the
# tokens already trimmed of spaces, with no per-token function call.
_SEPARATOR = " *, *"


def split_tokens(c: Column | str) -> Column:
    """array<string> of the trimmed tokens of a list text (not checked for emptiness)."""
    return F.split(F.trim(_col(c)), _SEPARATOR, -1)


def list_tokens(c: Column | str) -> Column:
    """array<string> of the trimmed tokens; an empty list gives an empty array."""
    c = _col(c)
    return F.when(is_empty_list(c), F.array().cast("array<string>")).otherwise(split_tokens(c))


def token_id(token: Column) -> Column:
    """The token as INT when it is only ASCII digits and fits, else NULL."""
    return F.when(token.rlike(_DIGITS_ONLY), token.try_cast("int"))


def list_ids(c: Column | str) -> Column:
    """array<int> with one element per token; junk tokens are NULL elements."""
    return F.transform(list_tokens(c), token_id)


def valid_ids(c: Column | str) -> Column:
    """array<int> of the list's ids with junk tokens dropped, repeats kept."""
    return F.array_compact(list_ids(c))


def token_count(c: Column | str) -> Column:
    """Number of tokens: 0 for an empty list, else one more than the commas."""
    c = _col(c)
    return F.when(is_empty_list(c), F.lit(0)).otherwise(F.size(F.split(c, ",", -1)))
