"""CSV intake against an independent parse with Python's csv module, on the
CSV lines of the smallest scale folder and of the odd folder, plus built
lines for each rejection rule."""

from __future__ import annotations

import csv
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from scorewright.functions.columns import whole_years_from_days, years_from_days
from scorewright.plans.intake_jobs import csv_drop_ingest, csv_drop_quarantine
from scorewright.schemas import APPLICATION_FIELDS
from scorewright.sources import csv_drops
from tests.conftest import ODD_DIR, SMALL_DIR

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DOUBLE_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _fields(text: str) -> list[str]:
    return next(csv.reader([text]))


def _int_ok(v: str, bits: int) -> bool:
    return bool(INT_RE.match(v)) and -(2 ** (bits - 1)) <= int(v) <= 2 ** (bits - 1) - 1


def _double_ok(v: str) -> bool:
    return bool(DOUBLE_RE.match(v)) and math.isfinite(float(v))


def expected_parse(rows: list[tuple[str, int, str]]):
    """(valid rows, quarantined rows) by the intake rules, line by line."""
    files: dict[str, list] = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line))
    valid, bad = [], []
    for f, lines in files.items():
        lines.sort()
        clean = [(n, l.removeprefix("﻿").removesuffix("\r")) for n, l in lines]
        names = [h.strip().upper() for h in _fields(clean[0][1])]
        for (n, text), (_, raw) in zip(clean[1:], lines[1:]):
            if text.strip() == "":
                continue
            vals = _fields(text)
            got = {}
            for name, dtype in APPLICATION_FIELDS:
                up = name.upper()
                v = vals[names.index(up)] if up in names and names.index(up) < len(vals) else ""
                got[name] = v if v != "" else None
            kinds = {name: dtype.typeName() for name, dtype in APPLICATION_FIELDS}
            if len(vals) != len(names):
                reason = "field_count"
            elif got["sk_id_curr"] is None or not _int_ok(got["sk_id_curr"], 64):
                reason = "missing_id"
            elif any(v is not None and ((kinds[k] == "integer" and not _int_ok(v, 32))
                                        or (kinds[k] == "double" and not _double_ok(v)))
                     for k, v in got.items()):
                reason = "bad_number"
            else:
                reason = None
            if reason:
                bad.append((f, n, reason, raw.removesuffix("\r")))
                continue
            typed = []
            for name, dtype in APPLICATION_FIELDS:
                v = got[name]
                if v is not None and dtype.typeName() in ("integer", "long"):
                    v = int(v)
                elif v is not None and dtype.typeName() == "double":
                    v = float(v)
                typed.append(v)
            valid.append((f, n, *typed))
    return valid, bad


@pytest.mark.parametrize("folder", [SMALL_DIR, ODD_DIR], ids=["sf0.001", "odd"])
def test_intake_matches_independent_parse(spark, folder):
    table = pq.read_table(os.path.join(folder, "csv_drops.parquet")).to_pylist()
    rows = [(r["file_name"], r["line_no"], r["line"]) for r in table]
    want_valid, want_bad = expected_parse(rows)
    got_valid = [tuple(r) for r in csv_drop_ingest(spark, folder).collect()]
    got_bad = [tuple(r) for r in csv_drop_quarantine(spark, folder).collect()]
    assert sorted(got_bad) == sorted(want_bad)
    assert sorted(got_valid, key=lambda r: (r[0], r[1])) == sorted(want_valid, key=lambda r: (r[0], r[1]))


def test_each_rule_on_built_lines(spark):
    header = "﻿Target,SK_ID_CURR , name_contract_type,EXTRA,CNT_CHILDREN\r"
    lines = [
        ("a.csv", 1, header),
        ("a.csv", 2, '1,100,"Cash, loans",x,2\r'),
        ("a.csv", 3, "1,101,Cash loans,x"),                # one field short
        ("a.csv", 4, "1,,Cash loans,x,2"),                 # empty id
        ("a.csv", 5, "1,102,Cash loans,x,99999999999"),    # int overflow
        ("a.csv", 6, "   "),                               # blank
        ("a.csv", 7, '0,103,"say ""hi""",x,'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = {r.line_no: (r.reason, r.sk_id_curr, r.name_contract_type, r.cnt_children, r.target)
           for r in csv_drops.classify(df).collect()}
    assert got == {
        2: (None, 100, "Cash, loans", 2, 1),
        3: ("field_count", 101, "Cash loans", None, 1),
        4: ("missing_id", None, "Cash loans", 2, 1),
        5: ("bad_number", 102, "Cash loans", None, 1),
        7: (None, 103, 'say "hi"', None, 0),
    }


def test_long_fields_and_extreme_numbers(spark):
    """A quoted field of 100,000 characters, and the smallest int as a day count."""
    long = 'a,""b"",' * 12_500
    lines = [("f.csv", 1, "SK_ID_CURR,OCCUPATION_TYPE,DAYS_BIRTH,DAYS_EMPLOYED"), ("f.csv", 2, f'7,"{long}",-2147483648,-2147483648')]
    rows = csv_drops.valid_rows(csv_drops.classify(spark.createDataFrame(lines, "file_name string, line_no int, line string")))
    row = rows.withColumns({"years": years_from_days("days_employed"), "age": whole_years_from_days("days_birth")}).first()
    assert row.occupation_type == long.replace('""', '"')
    assert row.years == 2147483648 / 365 and row.age == 2147483648 // 365
