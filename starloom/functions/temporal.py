"""Strict parsers for time and date strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    octet_length,
    substring,
    substring_index,
    unix_date,
    weekday,
    when,
)

# H:MM or HH:MM with optional :SS, and YYYY-MM-DD from year 1. Unlike $, \z rejects a trailing newline.
TIME_PATTERN = r"^(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z"
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_time_seconds(text: Column) -> Column:
    """Parse a time string into seconds since midnight, or null if it is invalid."""
    hours = substring_index(text, ":", 1).cast("int")
    last_field = substring(text, -2, 2).cast("int")
    seconds_past_hour = when(
        octet_length(text) <= len("HH:MM"), last_field * 60
    ).otherwise(substring(text, -5, 2).cast("int") * 60 + last_field)
    return when(text.rlike(TIME_PATTERN), hours * 3600 + seconds_past_hour)


def is_malformed_time(text: Column) -> Column:
    """Return true if ``text`` is non-null and not a valid time. Never returns null."""
    return text.isNotNull() & ~text.rlike(TIME_PATTERN)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string into a date, or null if the format or calendar date is invalid."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def epoch_week(date_col: Column | str) -> Column:
    """Return a sequential Monday-to-Sunday week index that does not reset at year boundaries."""
    return floor((unix_date(date_col) - weekday(date_col)) / 7)
