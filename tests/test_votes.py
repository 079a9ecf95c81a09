"""Election queries against their DuckDB statements, plus literal cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riverbed.plans import votes
from riverbed.operators.reshape import route_partition
from tests.conftest import assert_same_rows, scale_dir

CASES = [
    ("vote_tally_live", votes.VOTE_TALLY_SQL),
    ("vote_recount_without_province", votes.VOTE_RECOUNT_WITHOUT_PROVINCE_SQL),
    ("vote_tally_region_rule", votes.VOTE_TALLY_REGION_RULE_SQL),
    ("vote_summary_by_region", votes.VOTE_SUMMARY_BY_REGION_SQL),
    ("vote_top_totals", votes.VOTE_TOP_TOTALS_SQL),
    ("vote_enrich_stream", votes.VOTE_ENRICH_STREAM_SQL),
    ("ballot_dedup", votes.BALLOT_DEDUP_SQL),
    ("vote_partition_route", votes.VOTE_PARTITION_ROUTE_SQL),
    ("results_unpivot", votes.RESULTS_UNPIVOT_SQL),
    ("municipality_incremental_sync", votes.MUNICIPALITY_INCREMENTAL_SYNC_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, duck, name, sql):
    assert_same_rows(getattr(votes, name)(spark, scale_dir()), duck.sql(sql))


def test_route_partition_literals(spark):
    # Keys a1, f0, z, empty and null with three partitions.
    df = spark.createDataFrame([("a1",), ("f0",), ("z",), ("",), (None,)], "k string")
    got = [r.r for r in df.select(route_partition(F.col("k"), 3).alias("r")).collect()]
    assert got == [1, 0, 0, 0, 0]


def test_recount_never_has_rejected_province(spark):
    out = votes.vote_recount_without_province(spark, scale_dir())
    munis = votes.municipalities_from(spark.read.parquet(scale_dir() + "/municipalities.parquet"))
    p = munis.where("codigo = 17350").first()
    if p is not None and p.provincia is not None:
        assert out.where(F.col("provincia") == p.provincia).count() == 0


def test_expand_counts_law(spark):
    rows = spark.createDataFrame([(1, "a", 3), (2, "b", 0), (3, "c", 250_001)],
                                 "codigo int, partido string, votos bigint")
    from riverbed.operators.reshape import expand_counts
    out = expand_counts(rows, "votos", "seq", chunk=100_000)
    agg = {r.codigo: (r.n, r.lo, r.hi, r.d) for r in out.groupBy("codigo").agg(
        F.count("*").alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"),
        F.countDistinct("seq").alias("d")).collect()}
    assert agg == {1: (3, 1, 3, 3), 3: (250_001, 1, 250_001, 250_001)}


def test_top_totals_rank_is_dense_sequence(spark):
    out = votes.vote_top_totals(spark, scale_dir()).orderBy("rank").collect()
    assert [r["rank"] for r in out] == list(range(1, len(out) + 1))
    assert all(a.votos >= b.votos for a, b in zip(out, out[1:]))
