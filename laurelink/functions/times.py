"""Time expressions that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# An ISO 8601 timestamp with second precision, from year 1 onwards, with 'Z' or an offset of at most 18 hours.
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))\z"
)


def parse_iso_timestamp(text: Column) -> Column:
    """The instant in a text like 2024-05-19T05:10:28-07:00; null for any other text or an impossible date."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def to_utc_date(timestamp: Column) -> Column:
    micros = F.unix_micros(timestamp)
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int")
    )
