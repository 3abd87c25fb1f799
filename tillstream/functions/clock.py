"""Instants, local days and hours. Instants and durations are epoch milliseconds unless named otherwise."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Asia/Shanghai"

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_MILLI = 1000

# Instants that have a four-digit year in every zone.
_FIRST_INSTANT = -62_135_510_400_000
_LAST_INSTANT = 253_402_214_400_000
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def floor_div(value: Column | str, width: int) -> Column:
    """Exact integer division toward minus infinity: the number of the `width`-wide slot holding `value`."""
    divisor = F.lit(width)
    return F.call_function("div", value, divisor) - (
        F.try_mod(value, divisor) < 0
    ).cast("bigint")


def batch_start(arrived_at: Column | str, interval: int) -> Column:
    """The start of the fixed-length batch that a timestamp falls in."""
    return floor_div(F.unix_millis(arrived_at), interval) * interval


def hour_bucket(ts: Column | str) -> Column:
    """The number of an instant's hour. All instants before the calendar share one, as do all after it."""
    return floor_div(
        F.least(
            F.greatest(ts, F.lit(_FIRST_INSTANT - DAY)), F.lit(_LAST_INSTANT + DAY)
        ),
        HOUR,
    )


def _to_local_millis(ts: Column | str, zone: str) -> Column:
    """An instant moved by the zone's offset, so that whole days begin at local midnight."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    in_calendar = F.when(ts.between(_FIRST_INSTANT, _LAST_INSTANT), ts)
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(in_calendar), zone))


def _pad_two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")


def local_day(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """An instant's local day, as yyyy-MM-dd; null for instants outside the calendar."""
    return F.date_from_unix_date(
        floor_div(_to_local_millis(ts, zone), DAY).cast("int")
    ).cast("string")


def hour_of_day(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """An instant's local hour, from 0 to 23."""
    return F.pmod(floor_div(_to_local_millis(ts, zone), HOUR), F.lit(24))


def local_hour(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """An instant's local hour, as two digits."""
    return _pad_two_digits(hour_of_day(ts, zone))


def local_minute(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """An instant's local minute, as yyyy-MM-dd HH:mm."""
    minute = _pad_two_digits(
        F.pmod(floor_div(_to_local_millis(ts, zone), MINUTE), F.lit(60))
    )
    return F.concat(
        local_day(ts, zone), F.lit(" "), local_hour(ts, zone), F.lit(":"), minute
    )


def local_day_hour(ts: Column | str, zone: str = LOCAL_ZONE) -> dict[str, Column]:
    """The `log_date` and `log_hour` columns of a log."""
    return {"log_date": local_day(ts, zone), "log_hour": local_hour(ts, zone)}


def order_day_hour(create_time: Column | str) -> dict[str, Column]:
    """The `create_date` and `create_hour` columns of an order. Its hour has no leading zero."""
    return {
        "create_date": F.substring(create_time, 1, 10),
        "create_hour": F.substring(create_time, 12, 2).try_cast("int").cast("string"),
    }


def parse_date(day: Column | str) -> Column:
    """The date written exactly as yyyy-MM-dd; null for anything else and for days that do not exist."""
    return F.regexp_extract(day, rf"\A{_DATE}\z", 0).try_cast("date")


def is_valid_time(time: Column | str) -> Column:
    """Whether a text is exactly yyyy-MM-dd HH:mm:ss and exists in the calendar. Never null."""
    return (
        F.regexp_extract(time, rf"\A({_DATE}) {_TIME}\z", 1)
        .try_cast("date")
        .isNotNull()
    )


def local_time_to_millis(time: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """The instant at which local clocks showed a yyyy-MM-dd HH:mm:ss time."""
    return F.unix_millis(F.concat(time, F.lit(f" {zone}")).try_cast("timestamp"))


def shift_day(day: Column | str, days: Column | int) -> Column:
    """A yyyy-MM-dd day moved by a number of calendar days."""
    return F.date_add(F.to_date(day), days).cast("string")


def local_days(start: int, end: int, zone: str = LOCAL_ZONE) -> list[str | None]:
    """The values that `local_day` takes from one instant to another, both included."""
    outside = [None] if start < _FIRST_INSTANT or end > _LAST_INSTANT else []
    if end < _FIRST_INSTANT or start > _LAST_INSTANT:
        return outside
    first, last = (
        (datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=ts))
        .astimezone(ZoneInfo(zone))
        .date()
        for ts in (max(start, _FIRST_INSTANT), min(end, _LAST_INSTANT))
    )
    return [
        (first + timedelta(days)).isoformat() for days in range((last - first).days + 1)
    ] + outside
