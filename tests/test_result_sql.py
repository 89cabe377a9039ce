"""Every job that has a DuckDB statement of its result must return exactly that result,
on the small scale and on the copy of the tables with odd rows (NULLs, repeats, bad values)."""

import os

import pytest

from tests import support
from tidewatch import plans
from tidewatch.plans import classifier, corpus, feeds, scores, streams, topics

MODULES = (corpus, topics, scores, classifier, feeds, streams)


def job(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", plans.result_sql_names())
def test_job_matches_statement(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = support.duckdb_over(folder).execute(plans.result_sql(name)).fetchdf()
    actual = job(name)(spark, folder).toPandas()
    support.assert_same_rows(actual, expected)
