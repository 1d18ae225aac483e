"""Every job that has reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from carebook.plans import billing, changes, claims, feeds, pay, remits, timecards, workforce
from tests.compare import assert_same, duck

MODULES = (workforce, timecards, claims, changes, remits, pay, billing, feeds)
CASES = [(m, name) for m in MODULES for name in sorted(getattr(m, "ORACLE_SQL", {}))]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, sf001, module, name):
    assert_same(getattr(module, name)(spark, sf001), duck(sf001), module.ORACLE_SQL[name])


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, module, name):
    assert_same(getattr(module, name)(spark, odd_dir), duck(odd_dir), module.ORACLE_SQL[name])
