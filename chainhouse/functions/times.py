"""Convert epoch seconds to local time, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "CET"

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Epoch seconds for the years 1 to 9999. Timestamps outside this range are corrupt and convert to null.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def local_epoch_seconds(epoch: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the seconds since 1970-01-01 00:00 in local wall-clock time."""
    shifted = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch), zone))
    return F.when(epoch.between(*_EPOCH_SECONDS_RANGE), shifted)


def local_date(epoch: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the local calendar date. A day can be 23 to 25 hours long because of daylight saving time."""
    return F.date_from_unix_date(
        F.floor(local_epoch_seconds(epoch, zone) / DAY).cast("int")
    )


def local_hour(epoch: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the local hour of the day, from 0 to 23."""
    return F.floor(F.pmod(local_epoch_seconds(epoch, zone), F.lit(DAY)) / HOUR).cast(
        "int"
    )


def local_datetime(epoch: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the local wall-clock time as a timestamp without time zone."""
    return F.timestamp_add(
        "SECOND", local_epoch_seconds(epoch, zone), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def format_local_time(epoch: Column, zone: str = LOCAL_ZONE) -> Column:
    """Format as local time, e.g. `2023-10-29 02:30:00 CEST`. Zones other than CET use an offset like `-04:00`."""
    offset = local_epoch_seconds(epoch, zone) - epoch
    if zone == LOCAL_ZONE:
        label = F.when(offset == 2 * HOUR, "CEST").otherwise("CET")
    else:
        sign = F.when(offset < 0, "-").otherwise("+")
        minutes = F.floor(F.abs(offset) / MINUTE)
        label = F.format_string(
            "%s%02d:%02d", sign, F.floor(minutes / 60), minutes % 60
        )
    return F.concat(local_datetime(epoch, zone).cast("string"), F.lit(" "), label)
