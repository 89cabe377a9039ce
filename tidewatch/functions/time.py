"""Parsing of the two stored ingestion-time forms.

Ingesters wrote either ``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-dd HH:mm:ss[.ffffff]``; both
mean UTC. The offset is appended before parsing so the result does not depend on the
session time zone, and ``try_to_timestamp`` turns a bad value into NULL instead of an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_FORM = "yyyy-MM-dd'T'HH:mm:ssXXX"
SPACED_FORM = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"


def parse_utc_timestamp(ts: Column) -> Column:
    with_offset = F.concat(ts, F.lit("+00:00"))
    return F.coalesce(
        F.try_to_timestamp(with_offset, F.lit(ISO_FORM)),
        F.try_to_timestamp(with_offset, F.lit(SPACED_FORM)),
    )


def utc_date(ts: Column) -> Column:
    """Calendar date (UTC) of a stored time string; NULL when the string does not parse."""
    return F.when(parse_utc_timestamp(ts).isNotNull(),
                  F.try_to_date(F.substring(ts, 1, 10), "yyyy-MM-dd"))


def date_of_instant(ts: Column) -> Column:
    """UTC calendar date of a timestamp column, independent of the session time zone."""
    wall_clock_utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.to_date(wall_clock_utc)


def start_of_date(date: Column) -> Column:
    """The instant at which a UTC calendar date begins, whatever the session time zone."""
    return F.timestamp_micros(F.unix_date(date).cast("bigint") * 86_400_000_000)
