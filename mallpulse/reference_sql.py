"""Reference SQL for the reports, used to test the Spark plans against an independent engine.

Each ``<name>.sql`` file next to the code it describes states, in plain SQL over the source
tables, what one query returns for the default reporting run. The statements are written in
the most literal form -- one aggregate per measure, ``UNION`` for de-duplication, ``NOT
EXISTS`` for the freeze -- so they check the single-pass Spark plans independently.

A file may include another with ``@name@``, and mark a parameter with ``@param@``; the
parameter values are given to :func:`reference_sql`.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_MARK = re.compile(r"@([a-z_]+)@")


@lru_cache(maxsize=None)
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def reference_sql(name: str, **params: str) -> str:
    """The SQL text of ``name`` with includes expanded and ``params`` substituted."""
    files = _files()
    if name not in files:
        raise KeyError(f"no reference SQL named {name}")

    def expand(text: str, depth: int = 0) -> str:
        def sub(m: re.Match) -> str:
            key = m.group(1)
            if key in params:
                return str(params[key])
            if key in files and depth < 5:
                return expand(files[key].read_text(encoding="utf-8"), depth + 1)
            raise KeyError(f"reference SQL {name}: no value for @{key}@")
        return _MARK.sub(sub, text)

    return expand(files[name].read_text(encoding="utf-8")).strip().rstrip(";")


def available() -> list[str]:
    return sorted(_files())


def _ts(day: str) -> str:
    return f"TIMESTAMP '{day}'"


# Parameters of the default reporting run: the week [2015-12-07, 2015-12-14).
WEEK = {
    "start": "2015-12-07",
    "end": "2015-12-14",
    "start_date": "2015-12-07",
    "end_date": "2015-12-14",
    "current_month_start": "2015-12-01",
    "last_month_start": "2015-11-01",
    "mall_filter": "",
    "known": "TRUE",
    "kpi_join": "LEFT",
    "last_filter": f"p.transaction_datetime < {_ts('2015-12-07')}",
    "last_fix_filter": "TRUE",
    "cum_filter": f"p.transaction_datetime < {_ts('2015-12-14')}",
    "cum_fix_filter": "TRUE",
}

# The same week with history bounded by the printed month labels.
WEEK_MONTHLY = {
    **WEEK,
    "last_filter": (f"p.transaction_datetime >= {_ts('2015-11-01')} "
                    f"AND p.transaction_datetime < {_ts('2015-12-01')}"),
    "last_fix_filter": (f"transaction_datetime >= {_ts('2015-11-01')} "
                        f"AND transaction_datetime < {_ts('2015-12-01')}"),
    "cum_filter": (f"p.transaction_datetime >= {_ts('2015-12-01')} "
                   f"AND p.transaction_datetime < {_ts('2015-12-14')}"),
    "cum_fix_filter": (f"transaction_datetime >= {_ts('2015-12-01')} "
                       f"AND transaction_datetime < {_ts('2015-12-14')}"),
}

# The mall report over real malls only, and over the 30 days before 2015-12-14.
WEEK_REAL_MALLS = {**WEEK, "mall_filter": "AND m.is_mall = 1"}
MONTH_TO_END = {**WEEK, "start": "2015-11-14"}
WEEK_WITH_SALES = {**WEEK, "kpi_join": "INNER"}

# Reports as they were a day after their end, next to the same reports with all that is known now.
CORRECTIONS = {"published": reference_sql("mall_sales_backfill", **{**WEEK, "known": "c.created_datetime < e.end_date + INTERVAL 1 DAY"}),
               "revised": reference_sql("mall_sales_backfill", **WEEK)}
