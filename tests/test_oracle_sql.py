"""Each job with a SQL statement beside it gives the same rows as DuckDB running it.

Jobs are found by convention: a plan function ``name`` and a constant ``NAME_SQL``
in the same module. They run on the sf0.01 tables with the default bucket widths,
and on the small tables with nulls, repeated rows and keys with tiny bucket
widths, which puts every key over many buckets.
"""

from __future__ import annotations

import pytest

from compare import diff, duck
from testdata import data_root
from tidewater.plans import connectors, feed, live, orders, patterns, sensors, shop, text

MODULES = [sensors, patterns, shop, orders, text, feed, connectors, live]
SKIP_ON_SMALL = {"readings_catalog_load", "resumable_sensor_count"}
#: Its SQL reads a view of parsed messages; see test_live.py.
ELSEWHERE = {"feed_window_totals"}


def jobs_with_sql():
    out = []
    for m in MODULES:
        for attr in dir(m):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                fn = getattr(m, name, None)
                if callable(fn) and name not in ELSEWHERE:
                    out.append(pytest.param(fn, getattr(m, attr), id=name))
    return out


JOBS = jobs_with_sql()


def test_registry_is_large():
    assert len(JOBS) >= 70


@pytest.mark.parametrize("fn,sql", JOBS)
def test_matches_sql_sf001(spark, fn, sql):
    root = data_root("sf0.01")
    result = fn(spark, root)
    assert result.limit(1).count() == 1, "empty result"
    d = diff(result, duck(root), sql)
    assert d is None, d


@pytest.mark.parametrize("fn,sql", JOBS)
def test_matches_sql_odd_rows_small_buckets(spark, small_buckets, fn, sql):
    if fn.__name__ in SKIP_ON_SMALL:
        pytest.skip("writes files; covered at sf0.01")
    root = data_root("odd")
    d = diff(fn(spark, root), duck(root), sql)
    assert d is None, d
