"""The command line lists every job and runs one."""

from __future__ import annotations

import os
import tempfile

from tripflow.cli import main


def test_runs_a_job_to_a_folder(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="tripflow-cli-"), "summary")
    main(["geo_density", "--tables", small_dir, "--out", out])
    assert spark.read.parquet(out).count() > 0
