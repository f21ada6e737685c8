"""Text expressions: summary normalization, word tokens, URL form encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squash_space(c: Column) -> Column:
    """Lower-case, trim and turn every run of white space into one space."""
    return F.trim(F.regexp_replace(F.lower(c), r"(?U)\s+", " "))


def word_tokens(c: Column) -> Column:
    """Distinct lower-cased maximal runs of Unicode letters and digits."""
    # Lower-casing first could split a word: some capitals become a letter and a mark.
    parts = F.filter(F.split(c, r"[^\p{L}\p{Nd}]+"), lambda t: t != F.lit(""))
    return F.array_distinct(F.transform(parts, lambda t: F.lower(t)))


def strip_controls(c: Column) -> Column:
    """Delete newlines, tabs and carriage returns, leaving nothing in their place."""
    return F.translate(c, "\n\t\r", "")


def form_encode(c: Column) -> Column:
    """``application/x-www-form-urlencoded`` UTF-8 encoding.

    Letters, digits and ``_.-`` stay, a space becomes ``+`` and every other
    byte is percent-encoded. Java's encoder also keeps ``*``, so that is fixed.
    """
    return F.replace(F.url_encode(c), F.lit("*"), F.lit("%2A"))


def reminder_text(base: str, lead: Column) -> Column:
    """``<base> [~<lead>]``, or ``<base>`` alone when there is no lead."""
    return F.when(lead.isNull(), F.lit(base)).otherwise(F.concat(F.lit(base + " [~"), lead, F.lit("]")))


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
