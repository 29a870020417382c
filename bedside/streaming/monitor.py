"""The live monitor: Structured Streaming from a watched folder to reports and alerts.

Plan of the streaming query:

1. ``readStream`` of newly landed NDJSON files with the declared reading
   schema (files whose names start with '.' or '_' are never read);
2. one event-time watermark shared by all keys;
3. the first aggregation: mean and count per key and tumbling window, with
   append output, so each window is emitted once, when the watermark passes
   its end, and rows for a window already emitted are dropped as late;
4. the second aggregation, over a sliding window of ``consecutive`` windows
   of the first one's ``window_time``: it keeps each key's recent breaches in
   checkpointed state and emits, for every finalised window, how many of the
   last ``consecutive`` windows breached.  This is the breach memory; it is
   evicted by the same watermark and survives restarts with the checkpoint
   (``bedside.streaming.saved_state`` reads it);
5. ``foreachBatch`` writes the batch's finalised windows under ``report`` and its
   alerts under ``alerts`` as headed CSV, and then commits both in one log
   entry (``bedside.streaming.batch_log``), so every window and alert counts exactly
   once and no reader sees half a batch.  Many small batches are merged in time.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bedside import settings
from bedside.functions.numeric import is_breach, round_half_even
from bedside.functions.timecols import duration_micros, micros_interval, shift, spark_interval
from bedside.operators.windows import window_stats
from bedside.session import listing_settings, session_settings, work_dir
from bedside.sources.files import alert_csv_schema, land_delivery, read_alerts_csv, write_alerts_csv
from bedside.sources.lines import READING_SCHEMA, decode_lines
from bedside.streaming.batch_log import BatchLog, new_folder


@dataclasses.dataclass(frozen=True)
class MonitorSettings:
    """How the monitor reads and judges a keyed series."""

    schema: StructType | str = READING_SCHEMA
    key: str = settings.KEY
    value: str = settings.VALUE
    time: str = settings.TIME
    avg_col: str = settings.AVG
    window: str = settings.WINDOW
    delay: str = settings.WATERMARK_DELAY
    threshold: float = settings.THRESHOLD
    consecutive: int = settings.CONSECUTIVE
    max_files_per_trigger: int | None = None
    # "json": the JSON reader with the declared schema.  "lines": each line
    # decoded as raw reading text (bedside.sources.lines), the same decoding
    # the batch jobs over landed lines use; for the reading schema only.
    source_format: str = "json"
    # Partitions of the checkpointed state, fixed when a checkpoint is first
    # created; None keeps the session's spark.sql.shuffle.partitions.
    state_partitions: int | None = None
    # Time at which a row arrived, as an SQL expression; a live folder has it in
    # "_metadata.file_modification_time".  A reading dated after its arrival comes
    # from a clock that runs ahead.  It is set aside, as it would move the
    # watermark, and with it every other key's readings would be late.
    arrival: str | None = None
    # Boolean column by which a landing log marks the rows that came too late.
    late: str | None = None
    # Reported batches after which their small files are merged.
    merge_every: int = 1000

    @property
    def key_type(self) -> str:
        """SQL type of the key."""
        schema = self.schema if isinstance(self.schema, StructType) else StructType.fromDDL(self.schema)
        return schema[self.key].dataType.simpleString()


@dataclasses.dataclass
class MonitorRun:
    """Where a run wrote, and how many micro-batches it had.

    ``read`` counts the readings with a usable time in each micro-batch, and
    ``late_rows``, once the run is drained, those that came too late.
    """

    report_dir: str
    alerts_dir: str
    commits_dir: str
    checkpoint_dir: str
    batches: int = 0
    read: dict[int, int] = dataclasses.field(default_factory=dict)
    late_rows: int | None = None

    @classmethod
    def under(cls, out_dir: str, checkpoint_dir: str | None = None) -> MonitorRun:
        """A run with its folders in ``out_dir``."""
        return cls(f"{out_dir}/report", f"{out_dir}/alerts", f"{out_dir}/commits", checkpoint_dir or f"{out_dir}/checkpoint")


def read_landed(spark: SparkSession, source_dir: str, cfg: MonitorSettings) -> DataFrame:
    """The watched folder as a stream of readings, schema declared, never inferred."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if cfg.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(cfg.max_files_per_trigger))
    if cfg.source_format == "lines":
        return decode_lines(reader.text(source_dir), line="value")
    return reader.schema(cfg.schema).json(source_dir)


def runs_ahead(cfg: MonitorSettings) -> Column:
    """Whether a reading is dated after its arrival."""
    return F.coalesce(F.col(cfg.time) > F.expr(cfg.arrival), F.lit(False)) if cfg.arrival else F.lit(False)


def usable_readings(readings: DataFrame, cfg: MonitorSettings) -> DataFrame:
    """Readings without those set aside; a stream counts what it reads while it runs."""
    dated = F.col(cfg.time).isNotNull() & ~runs_ahead(cfg)
    if readings.isStreaming:
        readings = readings.observe("readings", F.count_if(dated).alias("dated"))
    if cfg.arrival:
        readings = readings.where(~runs_ahead(cfg))
    return readings.where(~F.col(cfg.late)) if cfg.late else readings


def finalised_windows(readings: DataFrame, cfg: MonitorSettings) -> DataFrame:
    """Every finalised window with its breach flag and the alert decision.

    Works on streams (with the watermark) and on tables alike.
    """
    wm = duration_micros(cfg.window)
    readings = usable_readings(readings, cfg)
    stamped = readings.withWatermark(cfg.time, spark_interval(cfg.delay)) if readings.isStreaming else readings
    windows = window_stats(
        stamped,
        key=cfg.key,
        value=cfg.value,
        time=cfg.time,
        window=cfg.window,
        avg_col=cfg.avg_col,
        keep_window_time=True,
    ).withColumn("is_breach", is_breach(cfg.avg_col, cfg.threshold))
    recent = F.window("window_time", micros_interval(cfg.consecutive * wm), micros_interval(wm))
    memory = windows.groupBy(F.col(cfg.key), recent.alias("recent")).agg(
        F.count_if("is_breach").alias("_breaches"),
        F.max("window_start").alias("window_start"),
        F.max_by(cfg.avg_col, "window_start").alias(cfg.avg_col),
        F.max_by("n", "window_start").alias("n"),
        F.max_by("is_breach", "window_start").alias("is_breach"),
    )
    # Each finalised window is the last one of exactly one recent span.
    latest = memory.where(F.col("window_start") == shift("recent.end", -wm))
    return latest.select(
        cfg.key,
        "window_start",
        shift("window_start", wm).alias("window_end"),
        cfg.avg_col,
        "n",
        "is_breach",
        (F.col("_breaches") == F.lit(cfg.consecutive)).alias("is_alert"),
    )


def batch_writer(run: MonitorRun, cfg: MonitorSettings, also: Callable[[DataFrame, int], None] | None = None):
    """``foreachBatch`` callback: report windows and alerts, committed together.

    ``also`` is called with every non-empty batch and its id, to keep further
    tables from the same run.
    """
    wm = duration_micros(cfg.window)
    log: BatchLog | None = None

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal log
        spark = batch.sparkSession
        log = log or BatchLog(spark, run.commits_dir)
        run.batches += 1
        # The micro-batch is computed once and reused by both writes.
        batch.persist()
        try:
            n_windows, n_alerts = batch.agg(F.count(F.lit(1)), F.count_if("is_alert")).first()
            if not n_windows and batch_id not in log.recent:
                return
            if len(log.recent) >= cfg.merge_every and batch_id > max(log.recent):
                log.merge(_mergers(spark, run, cfg))
            written = {}
            if n_windows:
                written["report"] = new_folder(str(batch_id))
                report = batch.select(cfg.key, "window_start", "window_end", cfg.avg_col, "n", "is_alert", F.lit(batch_id).cast("int").alias("batch_id"))
                report.write.parquet(f"{run.report_dir}/{written['report']}")
            if n_alerts:
                written["alerts"] = new_folder(str(batch_id))
                alerts = batch.where("is_alert").select(
                    cfg.key,
                    shift("window_start", -wm).alias("prev_window_start"),
                    F.col("window_start").alias("curr_window_start"),
                    round_half_even(cfg.avg_col, 2).alias(cfg.avg_col),
                )
                write_alerts_csv(alerts, f"{run.alerts_dir}/{written['alerts']}", key=cfg.key, avg_col=cfg.avg_col)
            if also is not None and n_windows:
                also(batch, batch_id)
            log.commit(batch_id, written)
        finally:
            batch.unpersist()

    return write


def _mergers(spark: SparkSession, run: MonitorRun, cfg: MonitorSettings) -> dict[str, Callable[[list[str], str], None]]:
    """How to copy several folders of the report, or of the alerts, into one."""

    def report(folders: list[str], into: str) -> None:
        spark.read.parquet(*(f"{run.report_dir}/{f}" for f in folders)).write.parquet(f"{run.report_dir}/{into}")

    def alerts(folders: list[str], into: str) -> None:
        write_alerts_csv(_alerts_in(spark, run, cfg, folders), f"{run.alerts_dir}/{into}", key=cfg.key, avg_col=cfg.avg_col)

    return {"report": report, "alerts": alerts}


def start_with_partitions(spark: SparkSession, writer, partitions: int | None):
    """Start a streaming query whose new state uses ``partitions`` partitions.

    The settings a query reads when it starts are applied for the start only
    and the session's own values are put back afterwards.
    """
    wanted = {"spark.sql.streaming.numRecentProgressUpdates": "100000"}
    if partitions:
        wanted["spark.sql.shuffle.partitions"] = str(int(partitions))
    with session_settings(spark, wanted):
        return writer.start()


def readings_by_batch(query) -> dict[int, int]:
    """Readings with a usable time that each micro-batch of ``query`` read."""
    observed = {p["batchId"]: p["observedMetrics"].get("readings") for p in query.recentProgress}
    return {batch: row["dated"] for batch, row in observed.items() if row is not None}


def run_monitor(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    cfg: MonitorSettings = MonitorSettings(),
    *,
    checkpoint_dir: str | None = None,
    trigger: dict | None = None,
    also: Callable[[DataFrame, int], None] | None = None,
) -> MonitorRun:
    """Process what has landed in ``source_dir`` and stop (``availableNow``).

    Running again with the same ``checkpoint_dir`` resumes: files already
    read are skipped, open windows and breach memory are restored.
    """
    run = MonitorRun.under(out_dir, checkpoint_dir)
    # Files are listed by the session's settings, when the stream is made and while it runs.
    with session_settings(spark, listing_settings(spark)):
        stream = finalised_windows(read_landed(spark, source_dir, cfg), cfg)
        writer = (
            stream.writeStream.outputMode("append")
            .foreachBatch(batch_writer(run, cfg, also))
            .option("checkpointLocation", run.checkpoint_dir)
            .trigger(**(trigger or {"availableNow": True}))
        )
        query = start_with_partitions(spark, writer, cfg.state_partitions)
        query.awaitTermination()
    run.read = readings_by_batch(query)
    if cfg.arrival:
        start_set_aside(spark, source_dir, out_dir, cfg).awaitTermination()
    return run


def count_late_rows(spark: SparkSession, run: MonitorRun, cfg: MonitorSettings = MonitorSettings(), *, markers: int = 0) -> int:
    """Readings that came too late for their window, once the stream is drained.

    Every reading with a usable time is then in a reported window or was dropped,
    but for the last ``markers``, whose windows stay open.
    """
    in_time = read_report(spark, run, cfg).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return sum(run.read.values()) - markers - in_time


def start_set_aside(spark: SparkSession, source_dir: str, out_dir: str, cfg: MonitorSettings, *, trigger: dict | None = None):
    """Store the readings whose clock runs ahead, with their arrival, under ``out_dir/set_aside``.

    A stream of its own reads the watched folder and remembers in its
    checkpoint what it has stored, so each reading is stored once.
    """
    rows = read_landed(spark, source_dir, cfg).where(runs_ahead(cfg))
    rows = rows.select(cfg.key, cfg.value, cfg.time, F.expr(cfg.arrival).alias("arrived_at"))
    writer = rows.writeStream.format("parquet").option("path", f"{out_dir}/set_aside")
    return writer.option("checkpointLocation", f"{out_dir}/set_aside_checkpoint").trigger(**(trigger or {"availableNow": True})).start()


def monitor_deliveries(
    spark: SparkSession,
    deliveries: list[DataFrame | list[DataFrame]],
    markers: DataFrame | None,
    cfg: MonitorSettings = MonitorSettings(),
    *,
    also: Callable[[DataFrame, int], None] | None = None,
) -> MonitorRun:
    """Run the monitor over each delivery in turn, then over the end markers.

    Every delivery is landed in a new watched folder and read by its own run;
    all runs share one checkpoint, as when a monitor is stopped and started
    again.  A delivery may be a list of parts in the order of their arrival, which its
    run reads one after another, so that the windows of one part at a time are
    open.  Each of several parts must have ``defaultParallelism`` partitions, none of them
    empty, as the run goes by the number of files.  After the markers every real window is reported.  The number of
    late rows is kept in the returned run and stored beside the report.  Without
    markers the monitor stops with its last windows open, and late rows aren't counted.
    """
    root = work_dir(spark, "monitor")
    inbox = f"{root}/inbox"
    columns = [f.name for f in spark.createDataFrame([], cfg.schema).schema]
    files = spark.sparkContext.defaultParallelism
    batches, read = 0, {}
    for number, delivery in enumerate(deliveries):
        parts = delivery if isinstance(delivery, list) else [delivery]
        for part, rows in enumerate(parts):
            land_delivery(rows.select(*columns), inbox, f"delivery-{number:03d}-{part:05d}")
        own = dataclasses.replace(cfg, max_files_per_trigger=files) if len(parts) > 1 else cfg
        run = run_monitor(spark, inbox, f"{root}/out", own, also=also)
        batches, read = batches + run.batches, read | run.read
    if markers is not None:
        land_delivery(markers.select(cfg.key, cfg.value, cfg.time, *[F.lit(False).alias(c) for c in [cfg.late] if c]), inbox, "end-markers")
        run = run_monitor(spark, inbox, f"{root}/out", cfg, also=also)
        batches += run.batches
    run.batches, run.read = batches, read
    if markers is not None:
        run.late_rows = count_late_rows(spark, run, cfg)
        spark.range(1).select(F.lit(run.late_rows).cast("bigint").alias("late_rows")).write.parquet(f"{root}/out/late_rows")
    return run


def start_monitor(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    cfg: MonitorSettings = MonitorSettings(),
    *,
    checkpoint_dir: str | None = None,
    trigger: str = settings.TRIGGER,
):
    """Start the monitor on a processing-time trigger and return ``(query, run)``.

    The query runs until stopped; reports and alerts appear under the run's
    folders batch by batch.
    """
    run = MonitorRun.under(out_dir, checkpoint_dir)
    writer = (
        finalised_windows(read_landed(spark, source_dir, cfg), cfg)
        .writeStream.outputMode("append")
        .foreachBatch(batch_writer(run, cfg))
        .option("checkpointLocation", run.checkpoint_dir)
        .trigger(processingTime=trigger)
    )
    return start_with_partitions(spark, writer, cfg.state_partitions), run


def wait_for_watermark(query, watermark_us: int) -> None:
    """Block until ``query`` has run a batch whose watermark is at least ``watermark_us``.

    Windows ending at or before a batch's watermark are emitted by that
    batch, so once it has run every such window has been reported.
    """
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    wanted = (epoch + _dt.timedelta(microseconds=watermark_us)).strftime("%Y-%m-%dT%H:%M:%S")
    while True:
        active = query.isActive
        if query.exception() is not None:
            raise query.exception()
        seen = ((query.lastProgress or {}).get("eventTime") or {}).get("watermark")
        if seen and seen[:19] >= wanted:
            return
        if not active:
            raise RuntimeError(f"the query stopped before watermark {wanted}")
        time.sleep(0.5)


def drain(query, source_dir: str, markers: DataFrame, cfg: MonitorSettings = MonitorSettings()) -> None:
    """End a finite stream: land the end markers and wait until every real window is out.

    ``markers`` holds one benign reading per key after the last real one
    (``bedside.operators.series.end_markers``); the monitor's watermark then
    passes every real window, and the markers' own windows stay open.
    """
    marker_us = markers.agg(F.unix_micros(F.max(cfg.time))).first()[0]
    query.processAllAvailable()
    land_delivery(markers, source_dir, f"end-markers-{marker_us}")
    query.processAllAvailable()
    if marker_us is not None:
        wait_for_watermark(query, marker_us - duration_micros(cfg.delay))


def read_report(spark: SparkSession, run: MonitorRun, cfg: MonitorSettings = MonitorSettings(), *, alerts: bool = False) -> DataFrame:
    """All windows the run reported, with their ``batch_id``; ``alerts`` adds whether each raised one."""
    schema = f"{cfg.key} {cfg.key_type}, window_start TIMESTAMP, window_end TIMESTAMP, {cfg.avg_col} DOUBLE, n BIGINT"
    schema += ", is_alert BOOLEAN" * alerts + ", batch_id INT"
    folders = BatchLog(spark, run.commits_dir).folders("report")
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{run.report_dir}/{f}" for f in folders))


def _alerts_in(spark: SparkSession, run: MonitorRun, cfg: MonitorSettings, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], alert_csv_schema(cfg.key, cfg.key_type, cfg.avg_col))
    paths = [f"{run.alerts_dir}/{f}" for f in folders]
    return read_alerts_csv(spark, paths, key=cfg.key, key_type=cfg.key_type, avg_col=cfg.avg_col)


def read_alerts(spark: SparkSession, run: MonitorRun, cfg: MonitorSettings = MonitorSettings()) -> DataFrame:
    """All alerts the run logged, read back from the headed CSV with its schema."""
    return _alerts_in(spark, run, cfg, BatchLog(spark, run.commits_dir).folders("alerts"))
