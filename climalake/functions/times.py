"""Hour arithmetic on the lake's text times.

Times are local wall-clock text (``YYYY-MM-DDTHH:MM`` raw, ``YYYY-MM-DD
HH:MM:SS`` processed).  They are never converted through the session time
zone: hour numbers are computed from the date and hour digits, so results do
not depend on where the session runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01"
RAW_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"


def day_number(date_text: Column) -> Column:
    """Days since 1970-01-01 of a ``YYYY-MM-DD`` prefix."""
    return F.datediff(F.to_date(F.substring(date_text, 1, 10)), F.lit(EPOCH).cast("date"))


def hour_number(time_text: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 of a local time text, as long."""
    return (day_number(time_text).cast("long") * 24 + F.substring(time_text, 12, 2).cast("long"))


def hour_text(hour_no: Column) -> Column:
    """Inverse of :func:`hour_number`, in the raw ``YYYY-MM-DDTHH:00`` form."""
    day = F.date_add(F.lit(EPOCH).cast("date"), F.floor(hour_no / 24).cast("int"))
    return F.concat(day.cast("string"), F.lit("T"), F.lpad(F.pmod(hour_no, F.lit(24)).cast("string"), 2, "0"), F.lit(":00"))


def parse_local_time(time_text: Column) -> Column:
    """Strict parse of a raw ``YYYY-MM-DDTHH:MM`` text to a zone-less timestamp.

    Malformed text fails the query, with or without ANSI mode; null stays null.
    """
    parsed = F.to_timestamp_ntz(time_text, F.lit("yyyy-MM-dd'T'HH:mm"))
    wrong = time_text.isNotNull() & ~valid_raw_time(time_text)
    return F.when(wrong, F.raise_error(F.concat(F.lit("malformed time: "), time_text))).otherwise(parsed)


def valid_raw_time(time_text: Column) -> Column:
    """True when the text is ``YYYY-MM-DDTHH:MM`` of a real date and hour."""
    shape = time_text.rlike(RAW_TIME_PATTERN)
    parsed = F.try_to_timestamp(time_text, F.lit("yyyy-MM-dd'T'HH:mm"))
    return F.coalesce(shape & parsed.isNotNull(), F.lit(False))
