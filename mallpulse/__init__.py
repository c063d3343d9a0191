"""mallpulse: weekly loyalty-programme reports for a group of shopping malls, on Spark.

From the programme's members, sites, shops, leases, sales, points and coupons it computes
daily sign-ups and running totals per channel, spending and points per mall, and shop
performance before, during and up to the end of a reporting period, plus the data checks,
backfills and streaming views around them.
"""

from .config import DEFAULT_SETTINGS, CorrectionRule, Period, ReportSettings
from .sources import LoyaltyTables

__all__ = ["DEFAULT_SETTINGS", "CorrectionRule", "LoyaltyTables", "Period", "ReportSettings"]
