"""Row-set comparison of a Spark frame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np

TABLES = ["article_files", "corpus_lines", "wiki_dump", "word_vectors", "analogy_questions",
          "predictions", "lookups"]


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def rows_of(records) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def same_rows(df, con, sql: str) -> tuple[bool, str]:
    got = rows_of(tuple(r) for r in df.collect())
    want = rows_of(con.sql(sql).fetchall())
    if got == want:
        return True, ""
    gs, ws = set(got), set(want)
    return False, (f"spark {len(got)} rows, duckdb {len(want)}; only spark: "
                   f"{[r for r in got if r not in ws][:3]}; only duckdb: {[r for r in want if r not in gs][:3]}")
