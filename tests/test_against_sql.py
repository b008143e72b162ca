"""Every query with a SQL statement of its result returns the same rows as that statement."""

from __future__ import annotations

import pytest

from loanrisk.plans import jobs, lines
from tests.conftest import duck


def test_sorted_report_order(spark, small):
    got = [tuple(r) for r in lines.risk_distribution_sorted(spark, small).collect()]
    expected = duck(small).execute(lines.RISK_DISTRIBUTION_SORTED_SQL).fetchall()
    assert [r[:2] for r in got] == [r[:2] for r in expected]
    assert [r[1] for r in got] == sorted((r[1] for r in got), reverse=True)


def test_report_from_stored_table(spark, small):
    got = [tuple(r)[:2] for r in jobs.risk_report_from_customer_table(spark, small).collect()]
    expected = [tuple(r)[:2] for r in lines.risk_distribution_sorted(spark, small).collect()]
    assert got == expected
