import math
import os
import tempfile

import duckdb
import pytest

from souk.session import build_session
from souk.sources.raw import DATASETS


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="souk-tests-")
    session = build_session(
        app_name="souk-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="souk-test-run-")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, skip=("_silver_timestamp", "_gold_timestamp")):
    cols = [c for c in df.columns if c not in skip]
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr), cols


def duck_rows(folder, sql, cols):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for d in DATASETS:
        con.execute(f"CREATE VIEW raw_{d} AS SELECT * FROM read_parquet('{folder}/raw_{d}.parquet')")
    res = con.execute(sql)
    names = [x[0] for x in res.description]
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=repr)


def assert_same_as_sql(df, folder, sql, skip=("_silver_timestamp", "_gold_timestamp")):
    got, cols = rows_of(df, skip)
    want = duck_rows(folder, sql, cols)
    assert len(got) == len(want)
    assert got == want
