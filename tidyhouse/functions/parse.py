"""Parsing expressions for flags, login attributes, service responses and durations.

Every parser yields NULL for a value it cannot read, so a malformed row never
aborts a job and never triggers an action.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyhouse.vocabulary import LOGIN_ATTRIBUTE

_INTEGER = r"^-?[0-9]+\z"
# Timestamps count microseconds in 64 bits, so milliseconds beyond this have no timestamp.
_MOST_MILLIS = (2**63 - 1) // 1000


def flag(c: Column) -> Column:
    """``'T'`` is true, ``'F'`` is false, anything else (``t``, ``Y``, NULL) is NULL."""
    return F.when(c == "T", F.lit(True)).when(c == "F", F.lit(False))


def is_login_attr(a: Column) -> Column:
    return a["name"] == F.lit(LOGIN_ATTRIBUTE)


def valid_login_values(attributes: Column) -> Column:
    """Distinct epoch milliseconds of the readable login attributes, as BIGINT."""
    ok = F.filter(attributes, lambda a: is_login_attr(a) & a["value"].rlike(_INTEGER))
    values = F.transform(ok, lambda a: a["value"].try_cast("bigint"))
    return F.array_distinct(F.filter(values, lambda v: v.between(-_MOST_MILLIS, _MOST_MILLIS)))


def last_login(attributes: Column) -> Column:
    """Latest readable ``lastAuthenticationTimestamp`` as a timestamp, NULL if none."""
    return F.timestamp_millis(F.array_max(valid_login_values(attributes)))


def json_body(body: Column, kind: str) -> Column:
    """``body`` read as the array or struct type ``kind``; NULL unless all of it is one JSON text of that form.

    Values of another JSON type than the declared one become NULL, so a quoted number is no number.
    """
    opening = "[" if kind.startswith("array") else "{"
    # Text after the value breaks the list, and a second value becomes its second element.
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    whole = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(F.ltrim(F.translate(body, "\t\r\n", "   ")).startswith(opening) & whole, F.from_json(body, kind))


def first_tag(body: Column, tag: str) -> Column:
    """The first ``<tag ...>`` opening tag of an HTML text, NULL if there is none."""
    # A quoted value may hold ">".
    pattern = rf"""(?i)<{tag}(?:\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+)?/?>"""
    return F.when(body.rlike(pattern), F.regexp_extract(body, pattern, 0))


def attribute(tag: Column, name: str) -> Column:
    """Value of attribute ``name`` of an HTML tag, NULL if absent."""
    pattern = rf"""(?i)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
    return F.when(
        tag.rlike(pattern),
        F.concat(
            F.regexp_extract(tag, pattern, 1), F.regexp_extract(tag, pattern, 2), F.regexp_extract(tag, pattern, 3)
        ),
    )


def whole_number(text: Column) -> Column:
    """A text of decimal digits as BIGINT, else NULL; so is a number too large for it."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def day_month_year(text: Column) -> Column:
    """Date from the first three space-separated words ``<day> <Month> <yyyy>``."""
    words = F.split(text, " ")
    head = F.concat_ws(" ", F.slice(words, 1, 3))
    ok = (F.size(words) >= 3) & head.rlike(r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$")
    return F.when(ok, F.try_to_date(head, "d MMMM yyyy"))


def month_day_short_year(text: Column) -> Column:
    """Date from ``M/D/YY``; years 69-99 are 19yy and 00-68 are 20yy."""
    pattern = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
    yy = F.regexp_extract(text, pattern, 3).try_cast("int")
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    iso = F.format_string(
        "%04d-%s-%s", year, F.regexp_extract(text, pattern, 1), F.regexp_extract(text, pattern, 2)
    )
    return F.when(text.rlike(pattern), F.try_to_date(iso, "yyyy-M-d"))


def duration_seconds(text: Column, hours_per_day: int, days_per_week: int) -> Column:
    """Seconds of a ``1w 2d 3h 4m`` duration, NULL unless every part reads."""
    units = {"w": days_per_week * hours_per_day * 3600, "d": hours_per_day * 3600, "h": 3600, "m": 60}

    def seconds_of(p: Column) -> Column:
        value = F.regexp_extract(p, r"^([0-9]{1,12})[wdhm]$", 1).try_cast("bigint")
        unit = F.substring(p, -1, 1)
        factor = F.when(unit == "w", units["w"]).when(unit == "d", units["d"]).when(unit == "h", units["h"])
        return value * factor.otherwise(units["m"])

    total = F.aggregate(F.transform(F.split(text, " "), seconds_of), F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return F.when(text.rlike(r"^[0-9]{1,12}[wdhm]( [0-9]{1,12}[wdhm])*$"), total)
