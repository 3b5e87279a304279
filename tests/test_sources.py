"""Storage helpers: completion markers, write-once, stores and the command line."""

import os
import tempfile
from cartwheel.sources.layers import is_complete, write_once


def test_write_once_skips_complete_folders(spark):
    root = tempfile.mkdtemp(prefix="cartwheel-src-")
    path = f"{root}/snapshot"
    calls = []

    def build(p):
        calls.append(p)
        spark.range(3).write.mode("overwrite").parquet(p)

    assert write_once(spark, path, build) is True
    assert is_complete(spark, path)
    assert write_once(spark, path, build) is False
    assert write_once(spark, path, build, force=True) is True
    assert len(calls) == 2


def test_command_line_lists_every_job_and_report():
    from cartwheel.__main__ import _catalog
    names = set(_catalog())
    assert {"revenue_by_category", "run_daily_chain", "stream_funnel_counts", "build_bronze_day"} <= names
    assert "Workspace" not in names and "scheduled_run" not in names


def test_command_line_runs_a_report(spark, data_dir, capsys):
    from cartwheel.__main__ import main
    out = tempfile.mkdtemp(prefix="cartwheel-cli-")
    assert main(["hourly_activity", os.path.join(data_dir, "sf0.001"), "--out", f"{out}/h", "--master", "local[2]"]) == 0


def test_scale_settings_size_partitions_to_the_shuffle():
    from cartwheel.session import scale_settings
    big = scale_settings(100 * 1024 ** 4, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 524288
    small = scale_settings(10 * 1024 ** 2, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "8"


class _Conf(dict):
    def get(self, key, default=None):
        return dict.get(self, key, default)


class _Context:
    def __init__(self, master, conf):
        self.master, self._conf, self.dir = master, _Conf(conf), None

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, d):
        self.dir = d + "/cp"


class _Session:
    def __init__(self, master, conf):
        self.sparkContext = _Context(master, conf)
        self.conf = _Conf()


def test_shared_folder_comes_from_the_session():
    import pytest

    from cartwheel.session import shared_dir
    assert shared_dir(_Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/"})) == "hdfs://nn/shared"
    with pytest.raises(RuntimeError):
        shared_dir(_Session("yarn", {}))
    local = shared_dir(_Session("local[2]", {}))
    assert local.startswith(tempfile.gettempdir())


def test_command_line_passes_the_processing_day(spark, data_dir):
    import pytest

    from cartwheel.__main__ import main
    out = tempfile.mkdtemp(prefix="cartwheel-cli-")
    root = os.path.join(data_dir, "sf0.001")
    assert main(["build_bronze_day", root, "--day", "2026-03-12", "--out", f"{out}/b", "--master", "local[2]"]) == 0
    days = {r.batch_date.isoformat() for r in spark.read.parquet(f"{out}/b").select("batch_date").collect()}
    assert days == {"2026-03-12"}
    with pytest.raises(SystemExit):
        main(["revenue_by_category", root, "--day", "2026-03-12"])
