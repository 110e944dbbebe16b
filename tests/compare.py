"""Order-insensitive comparison of a Spark result with a DuckDB result.

Decimals compare exactly; doubles compare within a relative tolerance (two
engines sum floating values in different orders). Rows are sorted on values
rounded coarsely, so nearly equal floats still line up.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, float):
        return ("flt", 0.0 if v == 0 else v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _num(v):
    if isinstance(v, tuple) and len(v) == 2 and v[0] in ("dec", "flt"):
        return float(v[1])
    return None


def _sort_key(row, places):
    out = []
    for v in row:
        n = _num(v)
        if n is not None:
            out.append((1, "", round(n, places)))
        elif v is None:
            out.append((2, "", 0))
        else:
            out.append((0, str(v), 0))
    return tuple(out)


def _same(x, y, rel):
    nx, ny = _num(x), _num(y)
    if nx is not None and ny is not None:
        if x[0] == "dec" and y[0] == "dec":
            return x[1] == y[1]
        return math.isclose(nx, ny, rel_tol=rel, abs_tol=rel)
    return x == y


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, duck_rows, places=6, columns=None):
    """Same multiset of rows; ``places`` sets the float tolerance (10**-places)."""
    got = spark_rows(spark_df)
    if columns is not None:
        assert spark_df.columns == columns
    rel = 10.0 ** -places
    key_places = max(0, places - 3)
    a = sorted(([_norm(v) for v in r] for r in got), key=lambda r: _sort_key(r, key_places))
    b = sorted(([_norm(v) for v in r] for r in duck_rows), key=lambda r: _sort_key(r, key_places))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), f"column counts differ: {x} vs {y}"
        assert all(_same(p, q, rel) for p, q in zip(x, y)), f"first difference: spark {x} vs sql {y}"
