"""Timestamp and date parsing and calendar arithmetic, time-zone free.

Feeds carry wall-clock text with no zone. Values are assembled with
``try_make_timestamp_ntz`` from the matched fields, so no session time zone or
daylight-saving rule can move them, and impossible dates such as 02/30 give
null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display dialect event time, e.g. 05/31/2020 11:00:00 PM.
US_DATETIME = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) ([AP]M)$"
# ISO event time, e.g. 2020-05-31T23:00:00 or 2020-05-31T23:00:00.000.
ISO_DATETIME = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?$"
# Display dialect date, e.g. 06/01/2009.
US_DATE = r"^(\d{2})/(\d{2})/(\d{4})$"
# ISO date, optionally followed by a clock time whose value is ignored.
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _num(c: Column, pos: int, length: int) -> Column:
    # The layouts are fixed-width once the pattern matched, so fields are cut by
    # position (much cheaper than one regex extraction per field). try_cast:
    # common subexpressions may be evaluated before the guarding condition.
    return F.substring(c, pos, length).try_cast("int")


def _us_timestamp(c: Column) -> Column:
    h12 = _num(c, 12, 2)
    sec = _num(c, 18, 2)
    h24 = F.pmod(h12, F.lit(12)) + F.when(F.substring(c, 21, 2) == F.lit("PM"), 12).otherwise(0)
    ok = c.rlike(US_DATETIME) & h12.between(1, 12) & (sec < 60)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(_num(c, 7, 4), _num(c, 1, 2), _num(c, 4, 2), h24, _num(c, 15, 2), sec),
    )


def _iso_timestamp(c: Column) -> Column:
    secs = F.substring(c, 18, 9).try_cast("decimal(16,6)")
    ok = c.rlike(ISO_DATETIME) & (_num(c, 18, 2) < 60)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            _num(c, 1, 4), _num(c, 6, 2), _num(c, 9, 2), _num(c, 12, 2), _num(c, 15, 2), secs
        ),
    )


def parse_timestamp(c: Column | str) -> Column:
    """Event-time text -> timestamp_ntz.

    Accepts ``MM/dd/yyyy hh:mm:ss AM|PM`` and ``yyyy-MM-ddTHH:mm:ss[.ffffff]``;
    anything else, including impossible dates, gives null.
    """
    c = _col(c)
    return F.coalesce(_us_timestamp(c), _iso_timestamp(c))


def parse_date(c: Column | str) -> Column:
    """Date text -> date. Accepts ``MM/dd/yyyy`` and ISO ``yyyy-MM-dd[THH:mm:ss[.f]]``."""
    c = _col(c)
    zero = F.lit(0)
    us = F.when(
        c.rlike(US_DATE),
        F.try_make_timestamp_ntz(_num(c, 7, 4), _num(c, 1, 2), _num(c, 4, 2), zero, zero, zero),
    )
    iso = F.when(
        c.rlike(ISO_DATE),
        F.try_make_timestamp_ntz(_num(c, 1, 4), _num(c, 6, 2), _num(c, 9, 2), zero, zero, zero),
    )
    return F.to_date(F.coalesce(us, iso))


def date_key(ts: Column | str) -> Column:
    """Day key ``yyyyMMdd`` of a timestamp; null with the timestamp."""
    ts = _col(ts)
    # format_string prints null arguments as text, so guard the null case.
    return F.when(
        ts.isNotNull(), F.format_string("%04d%02d%02d", F.year(ts), F.month(ts), F.dayofmonth(ts))
    )


def time_of_day(ts: Column | str) -> Column:
    """Clock time ``HH:mm:ss`` (24-hour) of a timestamp; null with the timestamp."""
    ts = _col(ts)
    return F.when(
        ts.isNotNull(), F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts))
    )


def date_parts(ts: Column | str) -> dict[str, Column]:
    """Date, year, month and day of a timestamp, as the date dimension stores them."""
    ts = _col(ts)
    return {
        "date": F.to_date(ts),
        "year": F.year(ts).cast("smallint"),
        "month": F.month(ts).cast("smallint"),
        "day": F.dayofmonth(ts).cast("smallint"),
    }


def age_in_years(dob: Column | str, ts: Column | str) -> Column:
    """Completed calendar years from a birth date to an event time.

    A birthday reached on the event day counts, and a 29 February birthday
    completes on 1 March in common years (month/day comparison does both).
    When the birth date lies after the event, the result is minus the completed
    years from the event to the birth date, so under a year gives 0.
    Null when either side is null.
    """
    dob, ts = _col(dob), _col(ts)
    md_ts = F.month(ts) * 100 + F.dayofmonth(ts)
    md_dob = F.month(dob) * 100 + F.dayofmonth(dob)
    clock = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    forward = F.year(ts) - F.year(dob) - F.when(md_ts < md_dob, 1).otherwise(0)
    backward_short = (md_dob < md_ts) | ((md_dob == md_ts) & (clock > 0))
    backward = F.year(dob) - F.year(ts) - F.when(backward_short, 1).otherwise(0)
    born_by_event = dob.cast("timestamp_ntz") <= ts
    return F.when(born_by_event, forward).otherwise(-backward).cast("int")
