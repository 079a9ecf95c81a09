"""Sensor, walkthrough and account queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from riverbed.plans import site
from tests.conftest import scale_dir


def test_first_n_is_bounded(spark):
    assert site.pageview_first_n(spark, scale_dir()).count() == 3
