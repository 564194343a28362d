"""Parsing and formatting for the service's two text formats: submission id lists and watch log CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WATCH_HEADER = "user_id,item_id,last_watch_dt,total_dur,watched_pct"

# Up to 18 digits always fit in a bigint.
_NUMBER = "[0-9]{1,18}"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PERCENT = r"(?:100|0?[0-9]{1,2})(?:\.0)?"
_WATCH_LINE = rf"\A{_NUMBER},{_NUMBER},{_DATE},(?:{_NUMBER})?,(?:{_PERCENT})?\z"
# The possessive quantifier stops the regex engine from recursing once per element of a long list.
_ID_LIST = rf"\A\[(?: *{_NUMBER} *(?:, *{_NUMBER} *)*+)?\]\z"


def format_id_list(ids: Column) -> Column:
    """Format an array of ids as a string like ``[1, 2, 3]``."""
    return F.concat(
        F.lit("["), F.array_join(ids.cast("array<string>"), ", "), F.lit("]")
    )


def parse_id_list(text: Column) -> Column:
    """Parse a string like ``[1, 2, 3]`` into an array of ids. Returns null unless the entire string matches."""
    id_strings = F.regexp_extract_all(text, F.lit("[0-9]+"), 0)
    return F.when(text.rlike(_ID_LIST), id_strings.try_cast("array<bigint>"))


def split_watch_line(line: Column) -> Column:
    """Split a watch log CSV line into its five fields. Returns null if any raw field is malformed."""
    return F.when(line.rlike(_WATCH_LINE), F.split(line, ","))


def parse_watch_fields(fields: Column) -> Column:
    """Parse the output of ``split_watch_line`` into a typed struct. Returns null for null input or an invalid date.

    An empty duration becomes null and an empty percentage becomes 0.
    """
    user_id, item_id, watch_date, duration, percent = (
        fields[index] for index in range(5)
    )
    record = F.struct(
        user_id.cast("bigint").alias("user_id"),
        item_id.cast("bigint").alias("item_id"),
        watch_date.try_cast("date").alias("last_watch_dt"),
        F.nullif(duration, F.lit("")).cast("bigint").alias("total_dur"),
        F.concat(F.lit("0"), F.substring_index(percent, ".", 1))
        .cast("int")
        .alias("watched_pct"),
    )
    return F.when(watch_date.try_cast("date").isNotNull(), record)
