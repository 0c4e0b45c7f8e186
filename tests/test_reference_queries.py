"""Each bundled job against its DuckDB reference query, on the sample tables.

The reference SQL lives beside each job as a ``*_REFERENCE_SQL`` constant;
results are compared as bags of rows, column names included.
"""

import collections
import decimal
import os

import duckdb
import pytest

from factloom.plans import contact_courses, contact_fact, contact_marts, contact_months, customer_master, dimensions, order_fact, step_fact, survey_fact
from factloom.streaming import contact_stream, survey_stream

TABLES = ("service_contacts", "service_queues", "contact_steps", "contact_step_updates", "survey_answers", "service_customers", "agents", "orders", "customer", "lineitem")
MODULES = (contact_courses, contact_fact, contact_marts, contact_months, customer_master, dimensions, order_fact, step_fact, survey_fact, contact_stream, survey_stream)
CASES = sorted(
    (
        (m, name[: -len("_REFERENCE_SQL")].lower())
        for m in MODULES
        for name in dir(m)
        if name.endswith("_REFERENCE_SQL") and callable(getattr(m, name[: -len("_REFERENCE_SQL")].lower(), None))
    ),
    key=lambda case: case[1],
)
# Jobs whose result may pick any one of tied copies; the sample at this scale has no such ties.


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if hasattr(value, "asDict"):
        return tuple(sorted((k, normalise(v)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def bag(rows):
    return collections.Counter(tuple(normalise(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def sample(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return request.param, folder, con


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_reference(spark, sample, module, name):
    label, folder, con = sample
    df = getattr(module, name)(spark, folder)
    sql = getattr(module, f"{name.upper()}_REFERENCE_SQL")
    result = con.execute(sql)
    assert df.columns == [d[0] for d in result.description]
    assert bag(df.collect()) == bag(result.fetchall())
