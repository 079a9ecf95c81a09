"""Nearest neighbours against all distances."""

from __future__ import annotations

import numpy as np

from riverbed.llm.neighbours import distances, nearest


def test_search_is_exact_without_relaxation_and_near_with_it(spark):
    pick = np.random.default_rng(3)
    vectors = pick.normal(size=(1500, 12)).round(1)
    vectors[::3] = vectors[0]  # a third of all rows are copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 12), (5200, [None] * 12), (5300, [float("nan")] * 12), (None, [1.0] * 12), (5400, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    queries = table.where("vec_id % 100 = 0")
    away = distances(vectors[::100], vectors)
    want = {}
    for k, row in enumerate(away):
        row[k * 100] = np.inf
        want[k * 100] = [(int(i), row[i]) for i in np.lexsort((np.arange(1500), row))[:10]]

    def found(relax):
        out = {}
        for r in nearest(table, queries, relax=relax, shard_rows=400).orderBy("query_id", "rank").collect():
            out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        return out

    assert found(1.0) == want
    near = found(1.5)
    assert np.mean([len({i for i, _ in near[q]} & {i for i, _ in want[q]}) / 10 for q in want]) >= 0.9
    assert nearest(table.where("false"), queries.where("false")).count() == 0


def test_repeated_queries_are_answered_once(spark):
    vectors = np.random.default_rng(4).normal(size=(100, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    one, other = (table.where(f"vec_id = {i}") for i in (7, 8))
    want = sorted(nearest(table, one, relax=1).collect())
    assert len({r.vec_id for r in want}) == 10
    assert sorted(nearest(table, one.unionAll(one), relax=1).collect()) == want
    renamed = other.selectExpr("7L AS vec_id", "embedding")
    assert sorted(nearest(table, one.unionAll(renamed), relax=1).collect()) == sorted(want + nearest(table, renamed, relax=1).collect())


def test_queries_repeated_for_every_shard_are_not_broadcast(spark):
    vectors = np.random.default_rng(5).normal(size=(400, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    near = nearest(table, table.where("vec_id % 100 = 0"), shard_rows=50)
    assert len(near.collect()) == 40
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
