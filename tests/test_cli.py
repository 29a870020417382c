"""The command line lists jobs and runs one to parquet."""

from __future__ import annotations

from bedside.__main__ import jobs, main
from tests.conftest import data_dir


def test_replay_hands_prepared_readings_to_the_monitor(spark, tmp_path, capsys):
    from bedside.operators.windows import window_stats
    from bedside.plans import replay_jobs

    prepared = replay_jobs.write_preparation(replay_jobs.intake_prepared(spark, data_dir("sf0.001")), str(tmp_path / "prepared"))
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    assert main(["replay", "--readings", prepared, "--out", inbox, "--all"]) == 0
    assert main(["monitor", "--source", inbox, "--out", out]) == 0
    assert f"report={out}/report" in capsys.readouterr().out
    ticks = replay_jobs.files.read_tick_files(spark, inbox)
    real = ticks.where(ticks["tick"] < ticks.agg({"tick": "max"}).first()[0])
    assert spark.read.parquet(f"{out}/report").count() == window_stats(real).count() > 0
