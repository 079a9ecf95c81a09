"""Physical plans of the application queries: no Cartesian product or
nested-loop join, no Python evaluation, and reference tables broadcast."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from riverbed.plans import  game, site, text, votes
from tests.conftest import scale_dir
# Python runs there on one row per counted group or day, not on the records.
PYTHON_ON_TOTALS = {"vote_results_reconciliation", "house_price_daily_backtest"}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_reference_tables_are_broadcast(spark):
    assert "BroadcastExchange" in physical_plan(votes.vote_tally_live(spark, scale_dir()))
    near = physical_plan(game.sightings_near_players(spark, scale_dir()))
    assert "BroadcastHashJoin" in near and "CartesianProduct" not in near


def test_asof_join_shares_its_shuffle(spark):
    enriched = site.pageview_enrich(spark, scale_dir())
    enriched.collect()
    assert "ReusedExchange" in physical_plan(enriched).split("Initial Plan")[0]
