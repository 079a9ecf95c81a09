"""Session helpers: the shared checkpoint folder and fresh work paths."""

from __future__ import annotations

from riverbed.session import checkpoint_root, work_path


def test_work_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = work_path(spark, "models"), work_path(spark, "models")
    assert a.startswith(root + "/models-") and b.startswith(root + "/models-") and a != b
    assert work_path(spark, "fixed", fresh=False) == root + "/fixed"


def test_checkpoint_root_is_stable(spark):
    assert checkpoint_root(spark) == checkpoint_root(spark)
