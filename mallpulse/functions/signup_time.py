"""Reading member sign-up times from text.

Sign-up times arrive as text. A readable time is ``year-month-day hour:minute:second`` with
the date parts separated by ``-`` or ``/`` and an optional fraction of a second, such as
``2015-12-07 10:00:00``, ``2015/12/07 10:00:00`` or ``2015-12-07 10:00:00.250``. Anything
else -- empty text, NULL, ``0000-00-00 00:00:00``, impossible dates such as February 30th or
month 13, words -- gives no time. The result is a zone-free wall-clock timestamp; fractions
are kept to the microsecond.

The conversion is a column expression evaluated in the JVM: one regular expression checks the
form, and Spark's own cast, which yields NULL for impossible calendar values, reads the time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, time and an optional fraction; the calendar starts with year 1.
SIGNUP_TIME_PATTERN = (
    r"^(?!0000)\d{4}[-/]\d{1,2}[-/]\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}(?:\.\d{1,9})?$"
)


def parse_signup_time(text: Column | str) -> Column:
    """Zone-free timestamp read from sign-up text, NULL when the text is not a valid time."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(SIGNUP_TIME_PATTERN), F.translate(col, "/", "-").try_cast("timestamp_ntz"))
