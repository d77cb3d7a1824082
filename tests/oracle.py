"""Compare a Spark result with a DuckDB statement over the same stored tables."""

import math
import os

import duckdb
import pandas as pd


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW \"{view}\" AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if not isinstance(v, (str, bytes, list, tuple, dict)):
        try:
            if pd.isna(v) is True:
                return None
        except (TypeError, ValueError):
            pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as _dt

        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(frame: pd.DataFrame, columns):
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            v = _norm(v)
            if hasattr(v, "date") and type(v).__name__ == "Timestamp":
                v = v.to_pydatetime()
            row.append(v)
        out.append(tuple(row))
    return out


def _key(row):
    import datetime as _dt

    def text(v):
        if isinstance(v, _dt.datetime) and v.time() == _dt.time(0):
            return v.date().isoformat()
        if isinstance(v, float):
            return f"{v:.6e}"
        return str(v)

    return tuple((v is None, "" if v is None else text(v)) for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        import datetime as _dt

        def plain(x):
            if isinstance(x, _dt.datetime):
                return x.replace(tzinfo=None)
            return x

        a, b = plain(a), plain(b)
        if isinstance(a, _dt.datetime) != isinstance(b, _dt.datetime):
            a = a.date() if isinstance(a, _dt.datetime) else a
            b = b.date() if isinstance(b, _dt.datetime) else b
        return a == b
    return a == b


def assert_same_rows(spark_df, duck: pd.DataFrame, keys, rel=1e-9, abs_=1e-9):
    """Same columns, same rows by key, floats within tolerance."""
    columns = list(spark_df.columns)
    assert [c.lower() for c in columns] == [c.lower() for c in duck.columns], (columns, list(duck.columns))
    duck = duck.copy()
    duck.columns = columns
    got = spark_df.toPandas()
    key_idx = [columns.index(k) for k in keys]
    g = sorted(_rows(got, columns), key=lambda r: _key([r[i] for i in key_idx] + list(r)))
    d = sorted(_rows(duck, columns), key=lambda r: _key([r[i] for i in key_idx] + list(r)))
    assert len(g) == len(d), f"row counts differ: spark {len(g)} duckdb {len(d)}"
    for a, b in zip(g, d):
        for c, x, y in zip(columns, a, b):
            assert _close(x, y, rel, abs_), f"column {c}: spark {a} vs duckdb {b}"
