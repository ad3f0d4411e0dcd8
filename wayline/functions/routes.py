"""Expressions over the encoded route text of a leg.

A route is a list of segments joined by ``->``; a segment is a list of
fields joined by ``/``: direction, link, enter time, exit time, distance and
a flag.  Only positions are relied on, never a field count: the leg start is
token 2 and the leg end token ``size - 3`` of the whole route split on
``/``, which fits both six-field and five-field segments.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayline.functions.numbers import parse_decimal

SEGMENT_SEPARATOR = "->"
FIELD_SEPARATOR = "/"

# Date-time text accepted by the lenient parser: date, space or T, time,
# optional fraction of a second.
LENIENT_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
# The only form accepted by the strict parser used for durations.
STRICT_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def route_tokens(route: Column) -> Column:
    return F.split(route, FIELD_SEPARATOR)


def leg_start_text(route: Column) -> Column:
    """Token 2 of the whole route split on ``/``; NULL when missing."""
    return F.get(route_tokens(route), 2)


def leg_end_text(route: Column) -> Column:
    """Token ``size - 3`` of the whole route split on ``/``; NULL when missing."""
    tokens = route_tokens(route)
    return F.get(tokens, F.size(tokens) - 3)


def lenient_datetime(text: Column) -> Column:
    """Date-time text with space or T and optional fraction to timestamp_ntz, else NULL."""
    return F.when(text.rlike(LENIENT_DATETIME),
                  F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))


def strict_datetime(text: Column) -> Column:
    """The first 19 characters read as ``yyyy-MM-dd HH:mm:ss``, else NULL."""
    head = F.substring(text, 1, 19)
    return F.when(head.rlike(STRICT_DATETIME), head.try_cast("timestamp_ntz"))


def duration_seconds(start_text: Column, end_text: Column) -> Column:
    """Whole seconds from start to end by the strict parser; may be 0 or negative.

    Counted from days and times of day, so that the session's time zone and
    its clock changes have no part in it.
    """
    start, end = strict_datetime(start_text), strict_datetime(end_text)

    def second_of_day(t: Column) -> Column:
        return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)

    days = F.date_diff(end.cast("date"), start.cast("date")).cast("long")
    return days * 86400 + second_of_day(end) - second_of_day(start)


def segment_fields(route: Column) -> Column:
    """array<array<string>>: the route's segments, each split into fields."""
    return F.transform(F.split(route, SEGMENT_SEPARATOR), lambda s: F.split(s, FIELD_SEPARATOR))


def segment_links(route: Column) -> Column:
    """Links of the segments in route order, missing links skipped."""
    return F.filter(F.transform(segment_fields(route), lambda f: F.get(f, 1)),
                    lambda x: x.isNotNull())


def segment_distances(route: Column) -> Column:
    """Field 4 of each segment as a double (NULL if missing or not a number; NaN kept)."""
    return F.transform(segment_fields(route), lambda f: parse_decimal(F.get(f, 4)))


def sum_present(values: Column) -> Column:
    """Sum of the non-NULL doubles of an array; NULL when there are none."""
    present = F.filter(values, lambda x: x.isNotNull())
    return F.when(F.size(present) > 0,
                  F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x))
