"""The monitor's commit log: merged, replayed and interrupted batches, on made-up windows."""

from __future__ import annotations

import pytest

from bedside.streaming import monitor
from bedside.streaming.batch_log import BatchLog
from bedside.streaming.monitor import MonitorRun, MonitorSettings, batch_writer, read_alerts, read_report, run_monitor
from tests import monitor_fixtures as fx


def windows(spark, *rows):
    """Finalised windows from (key, start in seconds, mean, is_alert)."""
    found = [(key, fx.at(start), fx.at(start + 120), mean, 4, mean > 100, alert) for key, start, mean, alert in rows]
    schema = "patient_id int, window_start timestamp, window_end timestamp, avg_hr double, n long, is_breach boolean, is_alert boolean"
    return spark.createDataFrame(found, schema)


def stored(spark, run):
    report = {(r["patient_id"], r["avg_hr"], r["batch_id"]) for r in read_report(spark, run).collect()}
    return report, {(r["patient_id"], r["avg_hr"]) for r in read_alerts(spark, run).collect()}


def test_merging_changes_no_row(spark, tmp_path):
    fx.write_files(str(tmp_path / "in"), fx.alert_rule_files())
    found = []
    for merge_every in (1000, 1):
        cfg = MonitorSettings(max_files_per_trigger=1, merge_every=merge_every, state_partitions=2)
        run = run_monitor(spark, str(tmp_path / "in"), str(tmp_path / f"out-{merge_every}"), cfg)
        found.append([sorted(map(str, read(spark, run, cfg).collect())) for read in (read_report, read_alerts)])
    assert found[0] == found[1] and len(found[0][0]) == 27 and len(found[0][1]) == len(fx.ALERT_RULE_ALERTS)


def test_a_replayed_batch_replaces_its_own(spark, tmp_path):
    run, cfg = MonitorRun.under(str(tmp_path)), MonitorSettings(merge_every=2)
    write = batch_writer(run, cfg)
    for batch in range(5):
        write(windows(spark, (1, 120 * batch, 110.0 + batch, batch % 2 == 1)), batch)
    log = BatchLog(spark, run.commits_dir)
    assert [(e.first_batch, e.last_batch) for e in log.merged] == [(0, 1), (2, 3)] and list(log.recent) == [4]
    before = {(1, 110.0 + b, b) for b in range(4)}
    assert stored(spark, run) == (before | {(1, 114.0, 4)}, {(1, 111.0), (1, 113.0)})
    # A restarted monitor has a new writer and repeats the last batch.
    again = batch_writer(run, cfg)
    again(windows(spark, (2, 480, 130.0, True), (3, 480, 90.0, False)), 4)
    assert stored(spark, run) == (before | {(2, 130.0, 4), (3, 90.0, 4)}, {(1, 111.0), (1, 113.0), (2, 130.0)})
    again(windows(spark), 4)
    assert stored(spark, run) == (before, {(1, 111.0), (1, 113.0)})
    with pytest.raises(ValueError, match="new output folder"):
        again(windows(spark, (1, 0, 1.0, False)), 0)


def test_an_interrupted_batch_is_not_seen(spark, tmp_path, monkeypatch):
    run = MonitorRun.under(str(tmp_path))
    assert stored(spark, run) == (set(), set())
    batch_writer(run, MonitorSettings())(windows(spark, (1, 0, 120.0, True)), 0)
    before = stored(spark, run)

    def fail(*args, **kwargs):
        raise OSError("made-up failure between the two tables")

    with monkeypatch.context() as broken:
        broken.setattr(monitor, "write_alerts_csv", fail)
        for batch in (0, 1):
            with pytest.raises(OSError):
                batch_writer(run, MonitorSettings())(windows(spark, (7, 0, 150.0, True)), batch)
            assert stored(spark, run) == before == ({(1, 120.0, 0)}, {(1, 120.0)})
