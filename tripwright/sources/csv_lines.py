"""Ingesting raw monthly CSV lines into typed trips, with quarantine.

The input is one row per physical line: ``source_file``, ``line_number``
(1 is the file's header) and ``line``. Every line is split once on commas
and its fields are bound to columns by the *name* in its own file's header,
so files with reordered or extra columns are read correctly. A data line is
valid when it has as many fields as its header and every non-empty field
parses as its column's type; otherwise it is quarantined with a reason and
the first failing column. Header and blank lines give neither.

All parsing is built-in column expressions (regular expressions and
``try_cast``), so it runs inside whole-stage code generation with no Python
on the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.dates import MONTH_FILE_GLOB, file_month
from tripwright.operators.joins import join_lookup
from tripwright.schemas import TRIP_COLUMN_NAMES, TRIP_COLUMNS

# Accepted spellings of each field type.
INTEGER_TEXT = r"^-?[0-9]+(\.0+)?$"  # whole numbers; a zero fraction as in 1.0
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"  # plain decimals such as .00
MONEY_TEXT = r"^-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"  # at most two decimals
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

BLANK_TEXT = r"^\s*$"
_EDGE_SPACE = r"^\s+|\s+$"

HEADER_LINE = 1


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def split_fields(line: Column) -> Column:
    """Fields of a line: split on every comma, white space trimmed."""
    return F.transform(F.split(line, ",", -1), _strip)


def is_blank(line: Column) -> Column:
    return F.regexp_like(line, F.lit(BLANK_TEXT))


def parse_value(raw: Column, dtype) -> Column:
    """The typed value of a trimmed, non-empty field; null if it does not convert."""
    name = dtype.simpleString()
    if name == "int":
        return F.regexp_extract(raw, r"^(-?[0-9]+)", 1).try_cast("int")
    if name == "double":
        return raw.try_cast("double")
    if name.startswith("decimal"):
        return raw.try_cast(name)
    if name == "timestamp_ntz":
        return F.try_to_timestamp(raw, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    return raw


def spelling_ok(raw: Column, dtype) -> Column:
    """Whether a non-empty field is written as its type allows."""
    name = dtype.simpleString()
    pattern = {
        "int": INTEGER_TEXT,
        "double": DECIMAL_TEXT,
        "timestamp_ntz": TIMESTAMP_TEXT,
    }.get(name, MONEY_TEXT if name.startswith("decimal") else None)
    return F.regexp_like(raw, F.lit(pattern)) if pattern else F.lit(True)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header's trimmed column names."""
    return lines.where(F.col("line_number") == HEADER_LINE).select(
        "source_file", split_fields(F.col("line")).alias("_header")
    )


def bind_lines(
    lines: DataFrame, columns: list[str] | None = None, headers: DataFrame | None = None
) -> DataFrame:
    """Data lines bound to their header, with typed values and check results.

    Adds, for each wanted column ``c``: ``c`` (typed, null when empty or
    unparsable), plus ``_fields`` (field count), ``_header_size``,
    ``_reach`` (the highest header position among the wanted columns),
    ``_failed`` (the first wanted column, in header order, whose field does
    not parse) and ``_missing`` (wanted columns absent from the header).
    ``headers`` (see ``file_headers``) defaults to the header lines among
    ``lines`` themselves; when it is given, ``lines`` holds data lines only.

    The work is laid out in named steps (split, positions, fields, values,
    checks) so that each is computed once per line: a step used by several
    later expressions is kept as its own column rather than repeated.
    """
    wanted = columns or TRIP_COLUMN_NAMES
    types = dict(TRIP_COLUMNS)
    idx = range(len(wanted))
    if headers is None:
        headers = file_headers(lines)
        lines = lines.where(F.col("line_number") != HEADER_LINE)
    bound = join_lookup(lines.where(~is_blank(F.col("line"))), headers, "source_file", "left")
    base = ["source_file", "line_number", "line"]
    step = bound.select(*base, "_header", split_fields(F.col("line")).alias("_split"))
    step = step.select(
        "*",
        *[
            F.coalesce(F.array_position("_header", F.lit(n)).cast("int"), F.lit(0)).alias(f"_pos{i}")
            for i, n in zip(idx, wanted)
        ],
    )
    step = step.select(
        "*",
        *[
            F.when(F.col(f"_pos{i}") > 0, F.try_element_at("_split", F.col(f"_pos{i}"))).alias(f"_cell{i}")
            for i in idx
        ],
    )
    step = step.select(
        *base,
        "_header",
        "_split",
        *[f"_pos{i}" for i in idx],
        *[F.when(F.col(f"_cell{i}") != "", F.col(f"_cell{i}")).alias(f"_raw{i}") for i in idx],
    )
    step = step.select(
        "*",
        *[parse_value(F.col(f"_raw{i}"), types[n]).alias(f"_val{i}") for i, n in zip(idx, wanted)],
        *[spelling_ok(F.col(f"_raw{i}"), types[n]).alias(f"_spelt{i}") for i, n in zip(idx, wanted)],
    )
    step = step.select(
        "*",
        *[
            (F.col(f"_raw{i}").isNull() | (F.col(f"_spelt{i}") & F.col(f"_val{i}").isNotNull())).alias(f"_ok{i}")
            for i in idx
        ],
    )
    fails = [
        F.struct(F.col(f"_pos{i}").alias("pos"), F.lit(n).alias("name"), (~F.col(f"_ok{i}")).alias("bad"))
        for i, n in zip(idx, wanted)
    ]
    missing = [F.when(F.col(f"_pos{i}") == 0, F.lit(n)) for i, n in zip(idx, wanted)]
    return step.select(
        *base,
        *[F.when(F.col(f"_ok{i}") & F.col(f"_raw{i}").isNotNull(), F.col(f"_val{i}")).alias(n) for i, n in zip(idx, wanted)],
        F.size("_split").alias("_fields"),
        F.size("_header").alias("_header_size"),
        F.greatest(*[F.col(f"_pos{i}") for i in idx]).alias("_reach"),
        F.array_min(F.filter(F.array(*fails), lambda x: x["bad"]))["name"].alias("_failed"),
        F.filter(F.array(*missing), lambda x: x.isNotNull()).alias("_missing"),
    )


def _status(bound: DataFrame) -> Column:
    """Why a bound line is rejected, or null when it is valid.

    Without a header no number of fields is right. A trip column that the header
    lacks has no value in any line.
    """
    miscounted = F.col("_header_size").isNull() | (F.col("_fields") != F.col("_header_size"))
    bad = (F.size("_missing") > 0) | F.col("_failed").isNotNull()
    return F.when(miscounted, F.lit("field_count")).when(bad, F.lit("bad_value"))


def keep_where(df: DataFrame, condition: Column, columns: list) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``.

    The rows are emitted by ``inline`` of a one-element array instead of a
    filter. A filter on the verdict would be pushed below the per-field
    check projections with every check copied into its condition, running
    each one many times per line; a generator has no predicate to push.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))


def classify_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every non-blank data line, typed, with ``reason`` null when valid."""
    bound = bind_lines(lines, headers=headers)
    return bound.withColumn("reason", _status(bound)).withColumn(
        "column", F.when(F.col("reason") == "bad_value", F.coalesce(F.get("_missing", F.lit(0)), F.col("_failed")))
    )


INGESTED_COLUMNS = ["source_file", "line_number", "source_month", *TRIP_COLUMN_NAMES]
QUARANTINE_COLUMNS = ["source_file", "line_number", "reason", "column", "line"]


def valid_rows(classified: DataFrame) -> DataFrame:
    """Typed trips of the valid lines among classified lines."""
    return keep_where(
        classified,
        F.col("reason").isNull(),
        [
            "source_file",
            "line_number",
            file_month(F.col("source_file")).alias("source_month"),
            *TRIP_COLUMN_NAMES,
        ],
    )


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Rejected lines among classified lines, with reason and column."""
    return keep_where(classified, F.col("reason").isNotNull(), QUARANTINE_COLUMNS)


# Tables that classified lines are dealt to, by month.
DEALT_TO = ["table", "source_month"]
TRIPS, QUARANTINE = "trips", "quarantine"


def dealt_lines(classified: DataFrame) -> DataFrame:
    """Classified lines with the name of their ``table``, so that one write fills both.

    Trips have no ``reason``, ``column`` and ``line``, and rejected lines no values.
    """
    valid = F.col("reason").isNull()
    return classified.select(
        F.when(valid, TRIPS).otherwise(QUARANTINE).alias("table"),
        file_month(F.col("source_file")).alias("source_month"),
        "source_file",
        "line_number",
        *[F.when(valid, F.col(c)).alias(c) for c in TRIP_COLUMN_NAMES],
        "reason",
        "column",
        F.when(~valid, F.col("line")).alias("line"),
    )


def read_month_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Data lines and headers of the monthly CSV files in ``folder``.

    A file's first line is its header; a later line that repeats it is data like
    any other. Large files are read by several tasks, so lines carry no number.
    """
    # Read as CSV with a separator that no text holds, because only then does Spark leave out each file's first line.
    lines = spark.read.schema("line string").options(
        header=True, sep="\uffff", quote="", escape="", lineSep="\n", maxCharsPerColumn=-1, pathGlobFilter=MONTH_FILE_GLOB
    )
    data = lines.csv(folder).select(
        F.col("_metadata.file_name").alias("source_file"), F.lit(None).cast("long").alias("line_number"), "line"
    )
    reader = spark.read.option("lineSep", "\n").option("pathGlobFilter", MONTH_FILE_GLOB)
    # One line per monthly file is read here.
    first = [(path.rsplit("/", 1)[1], reader.text(path).first()) for path in reader.text(folder).inputFiles()]
    headers = spark.createDataFrame([(name, row and row[0]) for name, row in first], "source_file string, header string")
    return data.where(F.col("line").isNotNull()), headers.select("source_file", split_fields(F.col("header")).alias("_header"))


def missing_columns(headers: DataFrame) -> DataFrame:
    """Files whose header lacks trip columns, with the names of those columns."""
    lacking = F.array_except(F.array(*[F.lit(c) for c in TRIP_COLUMN_NAMES]), "_header")
    return headers.select("source_file", lacking.alias("missing_columns")).where(F.size("missing_columns") > 0)


def ingest(lines: DataFrame) -> DataFrame:
    """Typed trips of all valid data lines, with ``source_month``."""
    return valid_rows(classify_lines(lines))


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected data lines with the reason and first failing column."""
    return rejected_rows(classify_lines(lines))


def scan_columns(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Only ``columns`` of every data line that reaches them and parses there.

    Other fields are not checked, so a line with a bad fare still gives a
    row when only vendor, pickup and total are read.
    """
    bound = bind_lines(lines, columns)
    usable = (
        F.col("_header_size").isNotNull()
        & (F.size("_missing") == 0)
        & (F.col("_fields") >= F.col("_reach"))
        & F.col("_failed").isNull()
    )
    return keep_where(bound, usable, ["source_file", "line_number", *columns])


def ingest_report(lines: DataFrame) -> DataFrame:
    """Per file: lines, headers, blanks, valid and rejected lines, extra columns.

    Lines are counted by kind and by verdict, each with one row per file.
    """
    known = F.array(*[F.lit(c) for c in TRIP_COLUMN_NAMES])
    extras = file_headers(lines).select(
        "source_file",
        F.array_sort(F.array_distinct(F.array_except("_header", known))).alias("extra_columns"),
    )
    header = F.col("line_number") == HEADER_LINE
    blank = ~header & is_blank(F.col("line"))
    kinds = lines.select(
        "source_file",
        F.when(header, "header").when(blank, "blank").otherwise("data").alias("_kind"),
    ).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_kind") == "header").alias("header_lines"),
        F.count_if(F.col("_kind") == "blank").alias("blank_lines"),
    )
    verdicts = classify_lines(lines).groupBy("source_file").agg(
        F.count_if(F.col("reason").isNull()).alias("valid_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"),
    )
    return (
        kinds.join(verdicts, "source_file", "left")
        .join(extras, "source_file", "left")
        .select(
            "source_file",
            "lines",
            "header_lines",
            "blank_lines",
            F.coalesce("valid_lines", F.lit(0)).alias("valid_lines"),
            F.coalesce("rejected_lines", F.lit(0)).alias("rejected_lines"),
            F.coalesce("extra_columns", F.array().cast("array<string>")).alias("extra_columns"),
        )
    )
