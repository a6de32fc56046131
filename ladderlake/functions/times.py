"""Time expressions: epoch conversion, zone wall clocks, receive-stamp parsing.

All instants are UTC ``TimestampType`` values; wall-clock text is a derived,
display-only column and is never used for ordering (New York repeats an hour
every autumn).  The functions assume a UTC session (see ``settings.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"
BERLIN = "Europe/Berlin"
WALL_CLOCK_MICROS = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(ms: Column | str) -> Column:
    """Epoch milliseconds as a UTC instant."""
    return F.timestamp_millis(_col(ms))


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Floor an instant to a multiple of ``seconds`` counted from 1970-01-01 UTC."""
    micros = F.unix_micros(_col(ts))
    step = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def hour_start(ts: Column | str) -> Column:
    """The UTC hour an instant falls in."""
    return floor_time(ts, 3600)


def wall_clock_to_instant(text: Column, fmt: str, zone: str = NEW_YORK) -> Column:
    """Parse zone-less wall-clock ``text`` in ``fmt`` as local time of ``zone``."""
    local = F.try_to_timestamp(text, F.lit(fmt))
    return F.to_utc_timestamp(local, zone)


def wall_clock_text(ts: Column | str, zone: str, fmt: str = WALL_CLOCK_MICROS) -> Column:
    """Render an instant as wall-clock text of ``zone`` (display only)."""
    return F.date_format(F.from_utc_timestamp(_col(ts), zone), fmt)


def zone_offset_minutes(ts: Column | str, zone: str = NEW_YORK) -> Column:
    """Offset of ``zone`` from UTC at the instant, in minutes (for example -300 or -240)."""
    local = F.from_utc_timestamp(_col(ts), zone)
    return ((F.unix_micros(local) - F.unix_micros(_col(ts))) / F.lit(60_000_000)).cast("int")


def round_to_second(ts: Column | str) -> Column:
    """Round an instant to the nearest whole second, ties to even."""
    seconds = F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(20,0)")
    return F.timestamp_seconds(F.bround(seconds, 0).cast("bigint"))


def receive_stamp_exact(stamp: Column | str) -> Column:
    """Parse a receive stamp of an update file into an exact UTC instant.

    Accepted layouts, all New York wall clock: ``yyyy-MM-dd HH:mm:ss.ffffff``,
    ``yyyy-MM-dd HH:mm:ss,fff`` and the first followed by ``|`` and a zone label
    such as ``EDT-0400``.  Anything else gives null.
    """
    s = _col(stamp)
    body = F.substring_index(s, "|", 1)
    micros = body.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}$")
    millis = body.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}$")
    return (
        F.when(micros, wall_clock_to_instant(body, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        .when(millis, wall_clock_to_instant(body, "yyyy-MM-dd HH:mm:ss,SSS"))
    )


def receive_stamp(stamp: Column | str) -> Column:
    """Receive stamp as an instant rounded to the second (ties to even)."""
    return round_to_second(receive_stamp_exact(stamp))


def fetched_at_instant(text: Column | str) -> Column:
    """Snapshot fetch time, New York wall clock ``yyyy-MM-dd HH:mm:ss,SSS``, as an instant."""
    return wall_clock_to_instant(_col(text), "yyyy-MM-dd HH:mm:ss,SSS")


def zone_labelled_stamp(ts: Column | str, zone: str = NEW_YORK) -> Column:
    """New York wall clock with a zone label, e.g. ``2026-03-05 09:15:50.905000|EST-0500``."""
    local = F.from_utc_timestamp(_col(ts), zone)
    offset = zone_offset_minutes(ts, zone)
    sign = F.when(offset < 0, F.lit("-")).otherwise(F.lit("+"))
    hhmm = F.format_string("%s%02d%02d", sign, (F.abs(offset) / 60).cast("int"), F.abs(offset) % 60)
    return F.concat(F.date_format(local, WALL_CLOCK_MICROS), F.lit("|"), _new_york_abbreviation(offset), hhmm)


def _new_york_abbreviation(offset_minutes: Column) -> Column:
    # New York zone abbreviations by UTC offset in minutes: standard and daylight time.
    return F.when(offset_minutes == -300, F.lit("EST")).when(offset_minutes == -240, F.lit("EDT"))
