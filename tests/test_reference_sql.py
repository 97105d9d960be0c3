"""Every analysis with reference SQL returns exactly what that SQL returns."""

from __future__ import annotations

import pytest

from starledger import jobs
from starledger.plans.reference import names, reference_sql
from tests.compare import assert_same, duck

ANALYSES = [n for n in names() if hasattr(jobs, n)]


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ANALYSES)
def test_matches_reference_sql(spark, cons, name, data):
    source, con = cons[data]
    assert_same(getattr(jobs, name)(spark, source), con, reference_sql(name), f"{name}@{data}")
