"""Typed readings of the courier orders' text columns.

* pickup time: the trimmed text read as ``YYYY-MM-DD HH:MM:SS``, else NULL;
* distance: every lower-case ``km`` and every space removed, then read as a
  decimal rounded half away from zero to 2 places, else NULL (``3.4KM`` is NULL);
* duration: the first run of ASCII digits as an integer, else NULL;
* cancellation: empty when NULL or, trimmed and lower-cased, ``''`` or ``'null'``.

A value is *unreadable* when its text is not empty yet parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tavola.functions.lists import is_empty_list

DISTANCE_TYPE = "decimal(9,2)"
_DATETIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_pickup(c: Column | str) -> Column:
    text = F.trim(_col(c))
    return F.when(text.rlike(_DATETIME), text.try_cast("timestamp_ntz"))


def parse_distance_km(c: Column | str) -> Column:
    text = F.replace(F.replace(_col(c), F.lit("km"), F.lit("")), F.lit(" "), F.lit(""))
    return text.try_cast(DISTANCE_TYPE)


def parse_duration_min(c: Column | str) -> Column:
    return F.regexp_substr(_col(c), F.lit("[0-9]+")).try_cast("int")


def is_cancellation_empty(c: Column | str) -> Column:
    return is_empty_list(c)


def is_unreadable(text: Column | str, parsed: Column) -> Column:
    """True when the text holds a value (not NULL, '' or 'null') that parsed to NULL."""
    return ~is_empty_list(text) & parsed.isNull()
