"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from leadlake import jobs
from leadlake.plans.reference_sql import all_reference_sql
from tests.conftest import data_dir, duck, duck_rows, spark_rows

JOB_OF = {"topic_messages": jobs.topic_messages_job}

CASES = sorted(all_reference_sql())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, name, folder):
    d = data_dir(folder)
    job = JOB_OF.get(name) or getattr(jobs, name)
    df = job(spark, d)
    sql = all_reference_sql()[name]
    con = duck(d)
    expected = duck_rows(con, sql)
    got = spark_rows(df)
    cols = [c[0] for c in con.execute(sql).description]
    assert df.columns == cols
    assert len(got) == len(expected)
    assert got == expected
