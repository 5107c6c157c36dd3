"""Where jobs write: the session settings decide, in order."""

from __future__ import annotations

import os

from clickweave.workspace import WORKSPACE_CONF, dataset_tag, job_dir, workspace_root


def test_explicit_workspace_wins(spark, scratch_dir):
    before = spark.conf.get(WORKSPACE_CONF, None)
    try:
        spark.conf.set(WORKSPACE_CONF, scratch_dir + "/")
        assert workspace_root(spark) == scratch_dir
        assert job_dir(spark, "/data/sf1", "funnel").startswith(f"{scratch_dir}/sf1-")
    finally:
        if before is None:
            spark.conf.unset(WORKSPACE_CONF)
        else:
            spark.conf.set(WORKSPACE_CONF, before)


def test_checkpoint_folder_is_used_without_explicit_workspace(spark):
    before = spark.conf.get(WORKSPACE_CONF, None)
    try:
        spark.conf.unset(WORKSPACE_CONF)
        root = workspace_root(spark)
        checkpoint = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
        assert root == checkpoint.rstrip("/") + "/clickweave"
    finally:
        if before is not None:
            spark.conf.set(WORKSPACE_CONF, before)


def test_dataset_tags_are_stable_and_distinct():
    assert dataset_tag("/a/sf0.1") == dataset_tag("/a/sf0.1/")
    assert dataset_tag("/a/sf0.1") != dataset_tag("/b/sf0.1")
    assert os.path.basename(dataset_tag("/a/sf0.1")).startswith("sf0.1-")
