"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables.

Run on the smallest scale and on the copy of the tables holding NULLs,
repeated rows and repeated keys.
"""

import pytest

from cohortlake.plans import jobs
from cohortlake.plans.reference_sql import REFERENCE_SQL
from tests.compare import compare, duck

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_sql(spark, data_root, folder, name):
    tables = data_root / folder
    if not tables.exists():
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, str(tables))
    drop = tuple(c for c in ("ingested_at",) if c in df.columns)
    diff = compare(df, duck(str(tables)), REFERENCE_SQL[name], drop)
    assert diff is None, diff
