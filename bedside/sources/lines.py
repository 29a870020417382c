"""Raw NDJSON reading lines: readable files, decoding and rejection reasons.

The declared reading schema is applied with ``from_json`` (never inferred).
Field names are matched case-sensitively, in any order, with unknown fields
ignored.  ``patient_id`` must be a JSON integer, ``heart_rate`` a JSON number
(the literal NaN included; a quoted number is not a number), and
``event_time`` ISO-8601 text with a ``Z`` or ``±hh:mm`` offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegerType, MapType, StringType, StructField, StructType, TimestampType

# The reading schema of the monitor's input files.
READING_SCHEMA = StructType(
    [
        StructField("patient_id", IntegerType()),
        StructField("heart_rate", DoubleType()),
        StructField("event_time", TimestampType()),
    ]
)

# As parsed from text: event_time stays text until its format is checked.
_PARSE_SCHEMA = StructType(
    [
        StructField("patient_id", IntegerType()),
        StructField("heart_rate", DoubleType()),
        StructField("event_time", StringType()),
    ]
)

# ISO-8601 date-time with seconds, an optional fraction and a required offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
# The heart_rate field given as a JSON string.
QUOTED_RATE = r'"heart_rate"\s*:\s*"'
BLANK = r"(?U)^\s*$"


def base_name(path: str | Column) -> Column:
    """The file name after the last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def is_readable_file(path: str | Column) -> Column:
    """False for files whose base name starts with '.' or '_' (temporary or marker files)."""
    name = base_name(path)
    return ~(name.startswith(".") | name.startswith("_"))


def parse_instant(text: str | Column) -> Column:
    """ISO-8601 text with offset as a UTC instant; anything else is null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(ISO_INSTANT), t.try_cast("timestamp"))


def parse_object(raw: Column, schema: DataType) -> Column:
    """A line that is exactly one JSON object, parsed by ``schema``; else null.

    The line is read as the first element of an array, once with one element after
    it and once with two.  Text around the object or a second object break the
    array or add to it, and a line that closes it itself can't have both lengths.
    """
    strict = {"allowSingleQuotes": "false"}
    parsed = F.from_json(F.concat(F.lit("["), raw, F.lit(",{}]")), ArrayType(schema), strict)
    longer = F.from_json(F.concat(F.lit("["), raw, F.lit(",{},{}]")), ArrayType(StringType()), strict)
    return F.when((F.size(parsed) == 2) & (F.size(longer) == 3), F.element_at(parsed, 1))


def decode_columns(line: str | Column) -> list[Column]:
    """``patient_id``, ``heart_rate`` and ``event_time`` decoded from one line."""
    raw = F.col(line) if isinstance(line, str) else line
    parsed = parse_object(raw, _PARSE_SCHEMA)
    rate = parsed["heart_rate"]
    # Spark reads the strings "NaN" and "Infinity" as numbers; a quoted
    # value is not a JSON number, so it is null.
    special = F.isnan(rate) | (F.abs(rate) == F.lit(float("inf")))
    rate = F.when(special & raw.rlike(QUOTED_RATE), F.lit(None).cast("double")).otherwise(rate)
    return [
        parsed["patient_id"].alias("patient_id"),
        rate.alias("heart_rate"),
        parse_instant(parsed["event_time"]).alias("event_time"),
    ]


def decode_lines(lines: DataFrame, *, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every line into the reading schema, keeping the ``keep`` columns."""
    return lines.select(*keep, *decode_columns(line))


def is_json_object(line: str | Column) -> Column:
    """True when the line is one JSON object (the literal NaN allowed as a value)."""
    raw = F.col(line) if isinstance(line, str) else line
    return parse_object(raw, MapType(StringType(), StringType())).isNotNull()


def rejection_reason(line: str | Column, event_time: str | Column) -> Column:
    """Why a line can never reach a window: 'blank', 'not_json' or 'bad_time'; null if it can."""
    raw = F.col(line) if isinstance(line, str) else line
    t = F.col(event_time) if isinstance(event_time, str) else event_time
    return (
        F.when(t.isNotNull(), F.lit(None).cast("string"))
        .when(raw.rlike(BLANK), F.lit("blank"))
        .when(~is_json_object(raw), F.lit("not_json"))
        .otherwise(F.lit("bad_time"))
    )


def readable(lines: DataFrame) -> DataFrame:
    """Lines of readable files (copies of a line not yet removed)."""
    return lines.where(is_readable_file("source_file"))


def once_per_line(df: DataFrame) -> DataFrame:
    """Each ``(source_file, line_no)`` once.

    Rows sharing ``(source_file, line_no)`` are copies of one line, so any
    copy will do; callers decode first and drop the raw text where they can,
    so the shuffle carries a few fields rather than whole lines.
    """
    return df.dropDuplicates(["source_file", "line_no"])


def readable_lines(lines: DataFrame) -> DataFrame:
    """Lines of readable files, each ``(source_file, line_no)`` once."""
    return once_per_line(readable(lines))
