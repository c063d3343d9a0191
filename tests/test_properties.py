"""Generated sales tables: the single-pass shop measures against a brute-force computation,
and the laws that tie the three periods together. The tables are made up for the test."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mallpulse.config import CorrectionRule
from mallpulse.operators.sales import shop_period_measures
from mallpulse.sources import SCHEMAS

START = dt.datetime(2015, 12, 7)
END_DAY = dt.date(2015, 12, 14)
END = dt.datetime(2015, 12, 14)
RULE = CorrectionRule(144, dt.datetime(2015, 12, 7), dt.datetime(2015, 12, 12))
STATUS = {1: 0, 2: 1, 3: None, 4: 0, 5: 2}

sale = st.tuples(
    st.integers(1, 6),                                        # sales id
    st.sampled_from([10, 144, 20]),                           # shop
    st.sampled_from([1, 2, 3, 4, 5, None, 77]),               # member; 77 is unknown
    st.integers(-20, 12),                                     # day offset from the window start
    st.sampled_from([Decimal("-5.00"), Decimal("0.00"), Decimal("10.00"), Decimal("25.50"), None]),
    st.sampled_from([Decimal("9.00"), Decimal("20.00"), None]),
)


def brute(rows):
    """The shop measures straight from their definition."""
    frozen = {m for m, s in STATUS.items() if s is not None and s != 0}
    positive = [r for r in rows if r[4] is not None and r[4] > 0 and r[3] is not None]
    fixes = {r for r in positive if r[2] in frozen and r[1] == RULE.shop_id and RULE.start <= r[3] < RULE.end}
    counted = [r for r in positive if r[2] not in frozen]
    sets = {
        "current": [r for r in counted if START <= r[3] < END],
        "last": list({r for r in counted if r[3] < START} | fixes),
        "cum": list({r for r in counted if r[3] < END} | fixes),
    }
    out = {}
    for name, rs in sets.items():
        for shop in {r[1] for r in rs}:
            mine = [r for r in rs if r[1] == shop]
            amounts = [r[5] for r in mine if r[5] is not None]
            out.setdefault(shop, {})[name] = (
                len({r[2] for r in mine if r[2] is not None}),
                sum(amounts) if amounts else None,
                len(mine))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(sale, min_size=0, max_size=25), st.integers(0, 3))
def test_shop_measures_match_brute_force(spark, raw, repeats):
    rows = [(sid, shop, member, START + dt.timedelta(days=off, hours=sid), inv, amt, None,
             dt.datetime(2016, 1, 1)) for sid, shop, member, off, inv, amt in raw]
    rows = rows + rows[:repeats]                              # exact re-deliveries
    purchase = spark.createDataFrame(rows, SCHEMAS["purchase"])
    member = spark.createDataFrame([(m, "08", "2015-01-01 00:00:00", s) for m, s in STATUS.items()],
                                   SCHEMAS["loyalty_member"])
    got = {r.shop_id: r for r in shop_period_measures(purchase, member, END_DAY, 7, [RULE]).collect()}
    want = brute(rows)
    assert set(got) == set(want)
    for shop, sets in want.items():
        r = got[shop]
        for name, prefix in (("current", "current"), ("last", "last"), ("cum", "cum")):
            exp = sets.get(name)
            vals = (getattr(r, f"{prefix}_unique_purchaser"), getattr(r, f"{prefix}_amount"),
                    getattr(r, f"{prefix}_transactions"))
            assert vals == (exp if exp is not None else (None, None, None)), (shop, name, vals, exp)
        if len(set(rows)) == len(rows):
            last_n, cur_n, cum_n = (r.last_transactions or 0), (r.current_transactions or 0), (r.cum_transactions or 0)
            assert last_n + cur_n == cum_n
            lb, cb, mb = (r.last_unique_purchaser or 0), (r.current_unique_purchaser or 0), (r.cum_unique_purchaser or 0)
            assert max(lb, cb) <= mb <= lb + cb


signup = st.tuples(
    st.sampled_from(["08", "03", "09", "02", "07", "05", "01", " 03", None]),
    st.integers(-40, 10),                                     # day offset from the window start
    st.sampled_from(["-", "/", "bad"]),                       # separator, or an unreadable text
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(signup, min_size=0, max_size=30), st.integers(1, 9))
def test_growth_laws_and_brute_force(spark, raw, days):
    from mallpulse.config import REPORT_CHANNELS
    from mallpulse.operators.growth import daily_growth
    from mallpulse.operators.members import with_signup_time

    end = END_DAY
    lo = end - dt.timedelta(days=days)
    rows, times = [], []
    for i, (code, off, sep) in enumerate(raw):
        t = dt.datetime.combine(lo, dt.time(12)) + dt.timedelta(days=off)
        text = "junk" if sep == "bad" else t.strftime(f"%Y{sep}%m{sep}%d %H:%M:%S")
        rows.append((i, code, text, 0))
        times.append(None if sep == "bad" else t)
    members = spark.createDataFrame(rows, SCHEMAS["loyalty_member"])
    codes = [c for _, c in REPORT_CHANNELS]
    got = {(r.member_source, r.mydate): (r.member_count, r.cum_sum)
           for r in daily_growth(with_signup_time(members), end, days, codes).collect()}
    assert len(got) == days * len(codes)
    for code in codes:
        for i in range(days):
            day = lo + dt.timedelta(days=i)
            new = sum(1 for (c, _, _), t in zip(raw, times) if c == code and t and t.date() == day)
            cum = sum(1 for (c, _, _), t in zip(raw, times) if c == code and t and t.date() <= day)
            assert got[(code, day)] == (new, cum)
            if i:
                assert cum - got[(code, day - dt.timedelta(days=1))][1] == new
