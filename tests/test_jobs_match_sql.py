"""Test that each job with an equivalent SQL query returns exactly the same result as that query."""

from pathlib import Path

import pytest

from tests.support import assert_matches_sql
from topictables.jobs import sql
from topictables.jobs.catalog import discover_jobs

JOBS_WITH_SQL = sorted(path.stem for path in Path(sql.__file__).parent.glob("*.sql"))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, data_dir, name):
    assert_matches_sql(
        discover_jobs()[name](spark, data_dir), data_dir, sql.load_equivalent_sql(name)
    )
