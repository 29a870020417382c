"""Jobs over the raw reading lines of the watched folder (``reading_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.session import materialize
from bedside.sources import lines as ln
from bedside.sources.tables import read_table


def _readable(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return ln.readable(read_table(spark, data_dir, "reading_lines", columns))


def decoded_lines(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readable lines decoded, each ``(source_file, line_no)`` once, with ``keep`` columns."""
    lines = _readable(spark, data_dir, ["source_file", "line_no", "line", *keep])
    decoded = lines.select("source_file", "line_no", *keep, *ln.decode_columns("line"))
    return ln.once_per_line(decoded)


def reading_lines_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank readable line decoded with the declared reading schema."""
    lines = _readable(spark, data_dir, ["source_file", "line_no", "line"]).where(~F.col("line").rlike(ln.BLANK))
    decoded = lines.select("source_file", "line_no", *ln.decode_columns("line"))
    return ln.once_per_line(decoded)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable lines that can never reach a window, with the reason, written to a quarantine table.

    Lines are judged before copies are removed, so only rejected lines
    (with their text) are shuffled.
    """
    lines = _readable(spark, data_dir, ["source_file", "line_no", "line"])
    decoded = lines.select("source_file", "line_no", "line", *ln.decode_columns("line"))
    reason = ln.rejection_reason("line", "event_time")
    rejected = decoded.select("source_file", "line_no", "line", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return materialize(ln.once_per_line(rejected), "rejected-lines")
