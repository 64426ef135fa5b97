"""Every job that has an answer stated in SQL returns the same rows as that SQL."""

import pytest

from starhouse.plans import reports, warehouse
from starhouse.plans.sql import answer_sql
from tests.conftest import assert_same_rows, tables

SQL = answer_sql()


def job(name):
    return getattr(reports, name, None) or getattr(warehouse, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_answer_sql(spark, name, scale):
    d = tables(scale)
    assert_same_rows(job(name)(spark, d), SQL[name], d)
