"""Jobs against their reference SQL, run by DuckDB over the same sample feeds."""

import math
import os

import duckdb
import pytest

from ludica import runs
from ludica.sql import REFERENCE_SQL, reference_sql

TABLES = ["library_export", "library_updates", "play_sessions", "catalog_feed", "embeddings"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} sample here")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(value)
    return value


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_equals_reference_sql(spark, duck, folder, name):
    expected = sorted((tuple(normalise(v) for v in row) for row in duck.execute(reference_sql(name)).fetchall()),
                      key=repr)
    got = sorted((tuple(normalise(v) for v in row) for row in getattr(runs, name)(spark, folder).collect()), key=repr)
    assert got == expected
