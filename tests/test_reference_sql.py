"""Every job with a reference statement returns the rows that DuckDB computes for it.

The default parameters name a country that the sample tables lack, so the
jobs also run with a country, year and flow that the tables do hold, and on
the small tables with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import inspect
import os

import pytest

from tradewind import jobs
from tests.conftest import assert_same_rows, data_root, duck_rows

PARAMS = {"country": "Veltoria", "year": "2016", "flow": "Export"}


def _run(spark, data_dir, name, params):
    job = getattr(jobs, name)
    accepted = inspect.signature(job).parameters
    kwargs = {k: v for k, v in params.items() if k in accepted}
    if name == "filter_trade_equals":
        kwargs = {k: v for k, v in kwargs.items() if k == "country"}
    if "echo" in accepted:
        kwargs["echo"] = None
    return job(spark, data_dir, **kwargs).collect()


def _sql(name, params):
    sql = jobs.REFERENCE_SQL[name]
    if params:
        sql = sql.replace("'Brazil'", f"'{params['country']}'")
    return sql


@pytest.mark.parametrize("name", sorted(jobs.REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same_rows(_run(spark, sf001, name, {}), duck_rows(sf001, _sql(name, {})))


PARAMETERISED = sorted(
    n for n in jobs.REFERENCE_SQL if set(inspect.signature(getattr(jobs, n)).parameters) & set(PARAMS)
)


@pytest.mark.parametrize("name", PARAMETERISED)
def test_job_with_present_country_matches_reference_sql(spark, sf001, name):
    expected = duck_rows(sf001, _sql(name, PARAMS))
    assert expected, "the parameters should select rows"
    assert_same_rows(_run(spark, sf001, name, PARAMS), expected)


@pytest.mark.parametrize("name", sorted(jobs.REFERENCE_SQL))
def test_job_on_odd_tables_matches_reference_sql(spark, name):
    odd = os.path.join(data_root(), "odd")
    assert_same_rows(_run(spark, odd, name, PARAMS), duck_rows(odd, _sql(name, PARAMS)))
