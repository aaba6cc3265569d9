"""Session helpers: the shared checkpoint folder and per-run work folders."""

from __future__ import annotations

import os

from dwcforge.session import checkpoint_root, work_folder


def test_work_folders_are_unique_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = work_folder(spark, "job"), work_folder(spark, "job")
    assert a != b and os.path.isdir(a) and os.path.isdir(b)
    plain_root = root[len("file:"):] if root.startswith("file:") else root
    assert a.startswith(plain_root) and os.path.basename(a).startswith("job-")
