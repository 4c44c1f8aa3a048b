import os
import tempfile

import duckdb
import pytest

from climalake.session import local_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = local_session(app_name="tests", cores="4", shuffle_partitions=4, checkpoint_dir=scratch)
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck(sf_dir: str, *tables: str):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


def frames_equal(left, right, keys, float_tol=None):
    """Compare two pandas frames as multisets of rows after sorting on keys."""
    cols = list(left.columns)
    assert cols == list(right.columns), (cols, list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    a = left.sort_values(keys + [c for c in cols if c not in keys]).reset_index(drop=True)
    b = right[cols].sort_values(keys + [c for c in cols if c not in keys]).reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if float_tol is not None and x.dtype.kind == "f":
            diff = (x - y).abs()
            ok = (diff <= float_tol) | (x.isna() & y.isna())
        else:
            ok = (x == y) | (x.isna() & y.isna())
        assert ok.all(), (c, a[~ok].head(3).to_dict("records"), b[~ok].head(3).to_dict("records"))
