import datetime as dt

import pytest
from pyspark.sql import functions as F

from mallpulse.functions import parse_signup_time

# Sign-up texts made up for the test, including deliberately malformed ones.
CASES = [
    ("2015-12-07 10:00:00", dt.datetime(2015, 12, 7, 10, 0, 0)),
    ("2015/12/07 10:00:00", dt.datetime(2015, 12, 7, 10, 0, 0)),
    ("2015-12-07 10:00:00.250", dt.datetime(2015, 12, 7, 10, 0, 0, 250000)),
    ("2015-12-07 23:59:59.1234567", dt.datetime(2015, 12, 7, 23, 59, 59, 123456)),
    ("2016-2-3 1:02:03", dt.datetime(2016, 2, 3, 1, 2, 3)),
    ("2016-02-29 00:00:00", dt.datetime(2016, 2, 29)),
    ("", None),
    (None, None),
    ("0000-00-00 00:00:00", None),
    ("0000-01-01 00:00:00", None),
    ("2016-02-30 10:00:00", None),
    ("2015-02-29 10:00:00", None),
    ("2015-13-01 10:00:00", None),
    ("2015-12-07 24:00:00", None),
    ("2015-12-07 10:60:00", None),
    ("2015-12-07", None),
    ("unknown", None),
    ("N/A", None),
    (" 2015-12-07 10:00:00", None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_parse(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_signup_time("t").alias("x")).first().x == expected


def test_parse_is_zone_free(spark):
    df = spark.createDataFrame([("2015-03-08 02:30:00",)], "t string")
    assert df.select(parse_signup_time(F.col("t")).alias("x")).schema["x"].dataType.simpleString() == "timestamp_ntz"
