"""Reporting parameters and the programme's fixed settings.

The reports are defined by a reporting period (an exclusive end date at midnight and a length
in days) and a handful of programme settings: which sign-up channels are reported and under
what prefixes, which shop ids are service points rather than shops, how lease types are
labelled, and which frozen members' sales are added back to shop history.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Reported sign-up channels, in report column order: (column prefix, member_source code).
REPORT_CHANNELS: tuple[tuple[str, str], ...] = (
    ("hq", "08"),
    ("rh", "03"),
    ("itiandi", "09"),
    ("tpq", "02"),
    ("fstd", "07"),
    ("cqtd", "05"),
)

# Shop ids that are service points (member desk, car park, points and gift counters), not shops.
NON_SHOP_IDS: tuple[int, ...] = (161, 160, 49, 58)

# Lease type code -> label: points, coupon, discount, gift, non-partner.
CONTRACT_TYPE_LABELS: dict[int, str] = {
    0: "积分",
    1: "优惠券",
    2: "折扣",
    3: "礼品",
    4: "非合作",
}

# Days subtracted from the month boundary when the previous month's label is derived.
LABEL_MONTH_STEP_DAYS = 7


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO text such as '2015-12-14' (unpadded '2016-2-13' too)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    parts = str(value).strip().replace("/", "-").split("-")
    if len(parts) != 3:
        raise ValueError(f"not a year-month-day date: {value!r}")
    return dt.date(int(parts[0]), int(parts[1]), int(parts[2]))


def period_end(value: dt.date | str | None) -> dt.date:
    """The exclusive end of a reporting period: the day given, else the day of the run."""
    return dt.date.today() if value is None else as_date(value)


def as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    if " " in text or "T" in text:
        return dt.datetime.fromisoformat(text)
    return as_datetime(as_date(text))


def floor_month(day: dt.date) -> dt.date:
    return day.replace(day=1)


@dataclass(frozen=True)
class Period:
    """A reporting window ``[start, end)`` with ``start = end - days``.

    ``end`` is exclusive, so the end day itself is never reported.
    """

    end: dt.date
    days: int = 7

    def __post_init__(self):
        object.__setattr__(self, "end", as_date(self.end))
        if not isinstance(self.days, int) or isinstance(self.days, bool) or self.days <= 0:
            raise ValueError(f"days must be a positive whole number, got {self.days!r}")

    @property
    def start(self) -> dt.date:
        return self.end - dt.timedelta(days=self.days)

    def labels(self) -> dict[str, dt.date]:
        """Week and month labels printed on the tenant report.

        When the window crosses a month number boundary, the previous month is the part of
        the start month before the window; otherwise it is the month before the start month.
        Month numbers are compared without the year.
        """
        start = self.start
        if self.end.month != start.month:
            last_month_end = start
            last_month_start = floor_month(last_month_end)
        else:
            last_month_end = floor_month(start)
            last_month_start = floor_month(last_month_end - dt.timedelta(days=LABEL_MONTH_STEP_DAYS))
        return {
            "current_month_start": last_month_end,
            "current_month_end": self.end,
            "current_week_start": start,
            "current_week_end": self.end,
            "last_month_start": last_month_start,
            "last_month_end": last_month_end,
        }


@dataclass(frozen=True)
class CorrectionRule:
    """Frozen members' positive sales at one shop in ``[start, end)`` are added back to history."""

    shop_id: int = 144
    start: dt.datetime = dt.datetime(2015, 12, 7)
    end: dt.datetime = dt.datetime(2015, 12, 12)

    def __post_init__(self):
        object.__setattr__(self, "start", as_datetime(self.start))
        object.__setattr__(self, "end", as_datetime(self.end))


@dataclass(frozen=True)
class ReportSettings:
    """Programme settings shared by every report; the defaults are the programme's own."""

    channels: tuple[tuple[str, str], ...] = REPORT_CHANNELS
    non_shop_ids: tuple[int, ...] = NON_SHOP_IDS
    contract_labels: dict[int, str] = field(default_factory=lambda: dict(CONTRACT_TYPE_LABELS))
    corrections: tuple[CorrectionRule, ...] = (CorrectionRule(),)

    @property
    def channel_codes(self) -> tuple[str, ...]:
        return tuple(code for _, code in self.channels)

    def with_(self, **changes) -> "ReportSettings":
        return replace(self, **changes)


DEFAULT_SETTINGS = ReportSettings()

DEFAULT_DAYS = 7

# Weeks of the whole history are counted so that one of them ends on this Monday.
WEEK_ANCHOR = dt.date(2015, 12, 14)

# Default history range for backfills: every Monday-ending week of 2015 and 2016.
DEFAULT_FIRST_END = dt.date(2015, 1, 5)
DEFAULT_LAST_END = dt.date(2017, 1, 2)


def report_ends(first_end: dt.date | str, last_end: dt.date | str, days: int) -> list[dt.date]:
    """Ends ``first_end, first_end + days, ...`` up to ``last_end`` included."""
    first, last = as_date(first_end), as_date(last_end)
    if last < first:
        raise ValueError("last_end is before first_end")
    n = (last - first).days // days
    return [first + dt.timedelta(days=days * k) for k in range(n + 1)]
