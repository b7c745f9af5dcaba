"""Shared fixtures: one local Spark session, table folders and DuckDB views.

``TEST_DATA_DIR`` names the folder that holds the scale folders (sf0.001,
sf0.01, sf0.1) and the ``odd`` folder with nulls, repeated rows and repeated
keys.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from scorewright.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SMALL_DIR = os.path.join(DATA_ROOT, "sf0.001")
ODD_DIR = os.path.join(DATA_ROOT, "odd")

INPUT_TABLES = ["loan_applications", "application_corrections", "outcome_updates", "csv_drops",
                "scorecards", "default_targets", "applicant_links", "loan_accounts", "loan_payments"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="scorewright-test-")
    session = build_session(master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="scorewright-case-")


def duck_views(folder: str):
    """A DuckDB connection with one view per input table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), 0 if x is None else x) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: list[str]):
    """Equal as multisets of rows; doubles equal up to a relative 1e-9."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        for c, p, q in zip(columns, x, y):
            assert _close(p, q), f"row {i}, column {c}: {p!r} != {q!r}"
