"""Approximate search over cells: recall and exact scores against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from kelime.operators.cell_search import QUERIES_AT_ONCE, _visits, approx_top_k
from kelime.plans import vectors

from .rowsets import connect


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_nine_of_ten_nearest_words_are_found(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = {}
    for request_id, _, word_id, _, score in connect(tables).sql(vectors.EXACT_NEAREST_WORDS_SQL).fetchall():
        want.setdefault(request_id, {})[word_id] = score
    got = {}
    for r in vectors.approx_nearest_words(spark, tables).collect():
        got.setdefault(r["request_id"], []).append(r)
    assert got.keys() == want.keys()
    found = []
    for request_id, rows in got.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(want[request_id]) + 1))
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
        shared = [r for r in rows if r["word_id"] in want[request_id]]
        assert all(r["score"] == pytest.approx(want[request_id][r["word_id"]], abs=1e-9) for r in shared)
        found.append(len(shared) / len(want[request_id]))
    assert np.mean(found) >= 0.9


def test_small_tables_are_searched_whole(spark):
    v = np.random.default_rng(1).normal(size=(30, 4))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    rows = [(i, f"w{i}", x.tolist()) for i, x in enumerate(v)] + [(50, "short", [1.0, 0.0]), (51, "none", None)]
    cands = spark.createDataFrame(rows, "cid long, cword string, cvec array<double>")
    queries = spark.createDataFrame([(0, v[0].tolist(), [0]), (1, [0.6, 0.8], []), (2, [1.0], []), (3, None, [])],
                                    "qid long, qvec array<double>, excl array<long>")
    got = {}
    for r in sorted(approx_top_k(queries, cands, 40).collect(), key=lambda r: r["rank"]):
        got.setdefault(r["qid"], []).append(r["cid"])
    assert got == {0: [int(i) for i in np.argsort(-(v @ v[0])) if i != 0], 1: [50]}
    assert approx_top_k(queries, cands.filter("false"), 3).count() == 0


def test_few_queries_are_unfolded_into_their_cells_at_once():
    units = np.eye(16)
    batch = pd.DataFrame({"qid": range(1000), "qvec": [units[i % 16] for i in range(1000)], "excl": [[]] * 1000})
    parts = list(_visits([units], dict.fromkeys(range(16), 5), 3)([batch]))
    assert max(len(p) for p in parts) <= QUERIES_AT_ONCE * 8
    assert sorted(pd.concat(parts)["qid"]) == sorted(list(range(1000)) * 8)
