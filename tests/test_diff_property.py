"""Cell diffs against a plain-Python statement of the comparison rules."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from curata.operators import diff as D

KEYS = ["id", "redcap_event_name"]
VALUES = st.sampled_from([None, "", " ", "1", "1.0", " 1 ", "1.96", "2.0", "1.94", "2", "abc", "ABC", "abc\r\n",
                          "a b", "NaN", "\t7"])


def _clean(v):
    if v is None:
        return None
    return v.replace("\r", "").replace("\n", "").strip()


def _num(v):
    try:
        x = float(v)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(x) else x


def _differs(o, n, floored):
    co, cn = _clean(o), _clean(n)
    mo, mn = co in (None, ""), cn in (None, "")
    if mo and mn:
        return False
    if mo or mn:
        return True
    xo, xn = _num(co), _num(cn)
    if xo is not None and xn is not None:
        if floored:
            return math.floor(round(xo, 1)) != math.floor(round(xn, 1))
        return xo != xn
    return co != cn


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(VALUES, VALUES, VALUES, VALUES), min_size=1, max_size=6))
def test_diff_cells_matches_rules(spark, pairs):
    schema = "id string, redcap_event_name string, age string, site string"
    old = spark.createDataFrame([(str(i), "v1", a, b) for i, (a, b, _, _) in enumerate(pairs)], schema)
    new = spark.createDataFrame([(str(i), "v1", c, d) for i, (_, _, c, d) in enumerate(pairs)], schema)
    got = sorted((r["id"], r["field"]) for r in D.diff_cells(old, new, KEYS, floor_cols=["age"]).collect())
    expected = []
    for i, (a, b, c, d) in enumerate(pairs):
        if _differs(a, c, floored=True):
            expected.append((str(i), "age"))
        if _differs(b, d, floored=False):
            expected.append((str(i), "site"))
    assert got == sorted(expected)
