"""Jobs against the reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from martlake.plans import batch, reference_sql

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_job_equals_reference_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    df = getattr(batch, name)(spark, base)
    cols, got = rows_of_spark(df, drop=("ts",) if name.endswith("stats_job") else ())
    want = rows_of_duck(duck(base), reference_sql.BY_QUERY[name], cols)
    extra, missing = diff(got, want)
    assert not extra and not missing, f"extra {extra} missing {missing}"
