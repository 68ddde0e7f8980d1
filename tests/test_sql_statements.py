"""Every job with a DuckDB statement of its result returns exactly those rows.

Runs on the smallest tables and on the odd copy, which holds nulls, repeated rows and
repeated keys.
"""

import pytest

from sql_check import compare, duck_connection
from surplus_analytics.plans import loading, maintenance, quality, reporting, workflows
from surplus_analytics.plans.statements import available, expected_sql
from surplus_analytics.streaming import jobs as streaming_jobs

MODULES = (reporting, quality, maintenance, loading, workflows, streaming_jobs)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


NAMES = available()


def test_every_statement_has_a_job():
    for name in NAMES:
        assert callable(job(name))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_statement(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck_connection(data_dir)
    assert compare(job(name)(spark, data_dir), con, expected_sql(name)) is None
