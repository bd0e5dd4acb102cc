"""Sessions of command-line jobs and the shared work folder."""

from __future__ import annotations

import os
import subprocess
import sys
from types import SimpleNamespace

import pytest

from cinemill.session import SavedTables, work_dir


def _python(*args):
    submitted = "--master local[2] --conf spark.sql.shuffle.partitions=300 --conf spark.ui.enabled=false pyspark-shell"
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": submitted}
    return subprocess.run([sys.executable, *args], env=env, capture_output=True, text=True, timeout=300)


def test_jobs_keep_the_master_and_settings_they_were_submitted_with():
    code = "from cinemill.session import job_session as j; s = j('x'); print(s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'))"
    assert _python("-c", code).stdout.split()[-2:] == ["local[2]", "300"]


def test_missing_input_ends_with_an_error_status(tmp_path):
    assert _python("-m", "cinemill.plans.catalog_cleaning", f"{tmp_path}/none", f"{tmp_path}/out").returncode != 0


def test_a_cluster_without_a_shared_folder_is_an_error():
    cluster = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master="spark://host:7077"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_dir(cluster)


def test_saved_steps_go_and_the_result_stays(spark):
    tables = SavedTables(spark)
    step = tables.save(spark.range(10))
    folder = step.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]
    result = tables.finish(step.where("id > 6"))
    assert result.count() == 3 and not os.path.exists(folder)
