"""Parsing of raw behaviour lines and access-log lines into typed columns.

Both parsers are single ``select`` expressions: every line yields its typed fields plus a
``reason`` that is null for an accepted line and names the first failing check otherwise, so
one pass over the input feeds both the typed table and the quarantine table.

A line is split, and each of its fields matched, once per row (:func:`bound`), however many of the
typed columns and checks use the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An integer field: optional surrounding white space (space, tab, CR, LF), an optional sign, digits.
INTEGER_FIELD = r"^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*\z"

# Accepted event times of behaviour lines, epoch seconds: [2000-01-01, 2100-01-01) UTC.
MIN_EVENT_SECONDS = 946_684_800
MAX_EVENT_SECONDS = 4_102_444_800

# Lines that are accepted for sure, and far cheaper to match than to parse. Others may be accepted too.
PLAIN_BEHAVIOR_LINE = r"^[0-9]{1,18},[0-9]{1,18},[0-9]{1,9},[^,]*,[1-3][0-9]{9}(,|\z)"

# Access-log time: day/month/year:hour:minute:second, 1-2 digit parts, 2 or 4 digit year.
LOG_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

# Quarantine reasons, in the order the checks are applied.
BEHAVIOR_REASONS = ("null_value", "too_few_fields", "bad_user_id", "bad_item_id", "bad_category_id", "bad_ts")
ACCESS_REASONS = ("too_few_fields", "bad_time")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """What ``body`` makes of ``value``. Spark would work out a plain column again for each of its uses."""
    return F.get(F.transform(F.array(value), body), 0)


def with_fields(lines: DataFrame, fields: Column) -> DataFrame:
    """``lines`` with the members of the struct ``fields`` as columns.

    ``inline`` keeps later filters on them behind the parser, which would otherwise run once more for each filter.
    """
    return lines.select("*", F.inline(F.array(fields)))


def parse_integer(field: Column, to_type: str) -> Column:
    """The field as ``to_type``, or null when it is malformed or out of the type's range."""
    return F.regexp_extract(field, INTEGER_FIELD, 1).try_cast(to_type)


def behavior_fields(value: str | Column = "value") -> Column:
    """Struct of the typed fields of a comma-separated behaviour line and its reject reason.

    Fields: 0 user_id (bigint), 1 item_id (bigint), 2 category_id (int), 3 behavior (text kept
    as is), 4 event time in epoch seconds; later fields are ignored.
    """
    v = F.col(value) if isinstance(value, str) else value

    def typed(parts: Column) -> Column:
        return F.struct(
            F.size(parts).alias("n"),
            parse_integer(F.get(parts, 0), "bigint").alias("user_id"),
            parse_integer(F.get(parts, 1), "bigint").alias("item_id"),
            parse_integer(F.get(parts, 2), "int").alias("category_id"),
            F.get(parts, 3).alias("behavior"),
            parse_integer(F.get(parts, 4), "bigint").alias("secs"),
        )

    def checked(f: Column) -> Column:
        secs_ok = f["secs"].between(MIN_EVENT_SECONDS, MAX_EVENT_SECONDS - 1)
        reason = (
            F.when(v.isNull(), F.lit("null_value"))
            .when(f["n"] < 5, F.lit("too_few_fields"))
            .when(f["user_id"].isNull(), F.lit("bad_user_id"))
            .when(f["item_id"].isNull(), F.lit("bad_item_id"))
            .when(f["category_id"].isNull(), F.lit("bad_category_id"))
            .when(~F.coalesce(secs_ok, F.lit(False)), F.lit("bad_ts"))
        )
        return F.struct(
            *[f[c].alias(c) for c in ("user_id", "item_id", "category_id", "behavior")],
            F.when(secs_ok, F.timestamp_seconds(f["secs"])).alias("ts"),
            reason.alias("reason"),
        )

    return bound(bound(F.split(v, ","), typed), checked)


def log_time(text: Column) -> Column:
    """UTC timestamp of a ``d/M/yyyy:H:m:s`` or ``d/M/yy:H:m:s`` (20yy) time, null if invalid."""

    def time_of(parts: Column) -> Column:
        day, month, year, hour, minute, second = (F.get(parts, i).try_cast("int") for i in range(6))
        year = F.when(F.length(F.get(parts, 2)) == 2, F.lit(2000) + year).otherwise(year)
        # make_timestamp would roll second 60 into the next minute; reject it like hour 24.
        valid = (hour <= 23) & (minute <= 59) & (second <= 59)
        return F.when(valid, F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC")))

    return F.when(text.rlike(LOG_TIME), bound(F.split(text, "[/:]"), time_of))


def access_fields(value: str | Column = "value") -> Column:
    """Struct of the fields of a single-space separated access-log line and its reject reason.

    Fields: 0 ip, 1 user_id, 3 time, 5 method, 6 url (text kept as is); 2 and 4 are ignored,
    as are fields after 6. Two spaces in a row make an empty field.
    """
    v = F.col(value) if isinstance(value, str) else value

    def typed(parts: Column) -> Column:
        return F.struct(
            F.size(parts).alias("n"),
            F.get(parts, 0).alias("ip"),
            F.get(parts, 1).alias("user_id"),
            log_time(F.get(parts, 3)).alias("ts"),
            F.get(parts, 5).alias("method"),
            F.get(parts, 6).alias("url"),
        )

    def checked(f: Column) -> Column:
        reason = F.when(v.isNull() | (f["n"] < 7), F.lit("too_few_fields")).when(f["ts"].isNull(), F.lit("bad_time"))
        return F.struct(*[f[c].alias(c) for c in ("ip", "user_id", "ts", "method", "url")], reason.alias("reason"))

    return bound(bound(F.split(v, " "), typed), checked)
