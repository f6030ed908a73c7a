"""Comparison of Spark results with DuckDB results as order-free multisets."""

import decimal
import math

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_multiset(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    got, want = as_multiset(df.collect()), as_multiset(res.fetchall())
    assert len(got) == len(want)
    assert got == want


def duck_over(data_dir: str):
    """A DuckDB connection with the feed tables of ``data_dir`` as views under their names."""
    con = duckdb.connect()
    for t in ["feed_lines", "feed_files", "txn_types", "agent_transfers"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con
