"""Parse landed JSON-lines logs with declared types, never inferring them.

Each line is parsed once into a VARIANT, so a JSON string can be told apart
from a JSON number (``"007"`` must stay text, ``7`` written for an id rejects
the line).  Every check and conversion is a built-in expression and runs in
the executors' generated code; nothing leaves the JVM.

A parsed line carries ``reason``: NULL when accepted, else the first fault of
``'malformed'`` (not one JSON object), ``'type'`` (a field fails conversion)
or ``'width'`` (a text value longer than its declared width).  Blank lines are
flagged by ``blank`` and carry no reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gameledger.operators.joins import stored_lookup
from gameledger.schemas import (
    PURCHASE_FIELDS,
    PURCHASE_LOG,
    REGISTRATION_FIELDS,
    REGISTRATION_LOG,
    WIDTHS,
)

# Accepted text forms of a wall-clock time: date, space or 'T', time, an
# optional fraction of up to six digits and an optional trailing 'Z'.
DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?\z"
INTEGER_TEXT = r"^[+-]?\d+\z"
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _is_number_type(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def _absent(t: Column) -> Column:
    return t.isNull() | (t == "VOID")


# Each converter takes the field as a VARIANT column and the name of its JSON
# type, and returns (typed value, conversion ok).


def _text(fv: Column, t: Column) -> tuple[Column, Column]:
    ok = _absent(t) | (t == "STRING")
    return F.when(t == "STRING", F.variant_get(fv, "$", "string")), ok


def _datetime(fv: Column, t: Column) -> tuple[Column, Column]:
    text = F.variant_get(fv, "$", "string")
    wall_clock = F.regexp_replace(F.regexp_replace(text, "Z$", ""), "T", " ")
    from_text = F.when(text.rlike(DATETIME_TEXT), wall_clock.try_cast("timestamp_ntz"))
    from_epoch = F.timestamp_add("MILLISECOND", F.variant_get(fv, "$", "bigint"), _epoch())
    value = F.when(t == "STRING", from_text).when(t.isin(*_INTEGER_TYPES), from_epoch)
    return value, _absent(t) | value.isNotNull()


def _smallint(fv: Column, t: Column) -> tuple[Column, Column]:
    text = F.variant_get(fv, "$", "string")
    as_long = F.when(t.isin(*_INTEGER_TYPES), F.variant_get(fv, "$", "bigint")).when(
        (t == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("bigint")
    )
    value = F.when(as_long.between(-32768, 32767), as_long.cast("smallint"))
    return value, _absent(t) | value.isNotNull()


def _double(fv: Column, t: Column) -> tuple[Column, Column]:
    text = F.variant_get(fv, "$", "string")
    value = F.when(_is_number_type(t), F.variant_get(fv, "$", "double")).when(
        (t == "STRING") & text.rlike(DECIMAL_TEXT), text.try_cast("double")
    )
    return value, _absent(t) | value.isNotNull()


_CONVERTERS = {
    "datetime": _datetime,
    "game_basic_level": _smallint,
    "order_amount_gross": _double,
}

LOG_FIELDS = {REGISTRATION_LOG: REGISTRATION_FIELDS, PURCHASE_LOG: PURCHASE_FIELDS}


def one_json_value(text: Column) -> Column:
    """The text as a VARIANT if it is exactly one JSON value, else NULL.

    The parser stops after the first value, so text behind it shows only where it
    breaks an array and an object around it.  The value is then taken out of the array.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.variant_get(F.when(named.isNotNull(), listed), "$[0]", "variant")


def log_name(file_name: Column) -> Column:
    """The log a landed file belongs to: its name up to the first '/'."""
    return F.substring_index(file_name, "/", 1)


def parse_lines(lines: DataFrame, log: str) -> DataFrame:
    """Parse the non-blank lines of one log.

    Returns ``line_id, file_name, line_no, line, blank, reason`` and the log's
    typed fields.  Typed fields of a line rejected as malformed or mistyped
    are NULL; a line rejected only for width keeps them.

    The work is staged (parse, pick fields, name their JSON types, convert)
    so every VARIANT extraction is computed once per line and each stage's
    generated code stays small.
    """
    fields = LOG_FIELDS[log]
    base = ["line_id", "file_name", "line_no", "line", "blank"]
    # A prefix test on the file name reaches the Parquet scan as a pushed filter.
    own = F.col("file_name").startswith(f"{log}/") | (F.col("file_name") == log)
    parsed = lines.where(own).select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        F.col("line").rlike(r"^\s*$").alias("blank"),
        one_json_value(F.col("line")).alias("_v"),
    )
    picked = parsed.select(
        *base,
        F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False)).alias("_object"),
        *[F.variant_get("_v", f"$.{n}", "variant").alias(f"_v_{n}") for n in fields],
    )
    typed_names = picked.select(
        *base,
        "_object",
        *[F.col(f"_v_{n}") for n in fields],
        *[F.schema_of_variant(f"_v_{n}").alias(f"_t_{n}") for n in fields],
    )
    converted = []
    oks = []
    for n in fields:
        value, ok = _CONVERTERS.get(n, _text)(F.col(f"_v_{n}"), F.col(f"_t_{n}"))
        converted.append(value.alias(f"_f_{n}"))
        oks.append(ok)
    values = typed_names.select(
        *base,
        "_object",
        reduce(lambda a, b: a & b, oks).alias("_types_ok"),
        *converted,
    )
    too_wide = [
        F.coalesce(F.length(_width_value(n, F.col(f"_f_{n}"))) > WIDTHS[n], F.lit(False))
        for n in fields
        if n in WIDTHS
    ]
    reason = (
        F.when(F.col("blank"), F.lit(None))
        .when(~F.col("_object"), F.lit("malformed"))
        .when(~F.col("_types_ok"), F.lit("type"))
        .when(reduce(lambda a, b: a | b, too_wide), F.lit("width"))
    )
    well_typed_line = ~F.col("blank") & F.col("_object") & F.col("_types_ok")
    # Taking the result out of an array of one row keeps a caller's filter on it behind
    # the parsing.  Spark would otherwise copy the parsing into the filter for each use.
    result = F.struct(
        reason.cast("string").alias("reason"),
        *[F.when(well_typed_line, F.col(f"_f_{n}")).alias(n) for n in fields],
    )
    return values.select(*base, F.inline(F.array(result)))


def _width_value(name: str, value: Column) -> Column:
    # A country is a fixed-width code; trailing blanks are padding.
    return F.rtrim(value) if name == "ip_country" else value


def well_typed(parsed: DataFrame) -> DataFrame:
    """Non-blank lines that parse and convert; over-wide values are kept."""
    return parsed.where(
        ~F.col("blank") & (F.col("reason").isNull() | (F.col("reason") == "width"))
    )


def parse_register_lines(lines: DataFrame) -> DataFrame:
    """Accepted registration lines as typed rows with their source ``line_id``."""
    parsed = parse_lines(lines, REGISTRATION_LOG)
    return _typed_rows(parsed, REGISTRATION_FIELDS)


def parse_purchase_lines(lines: DataFrame) -> DataFrame:
    """Accepted purchase lines as typed rows with their source ``line_id``."""
    parsed = parse_lines(lines, PURCHASE_LOG)
    return _typed_rows(parsed, PURCHASE_FIELDS)


def _typed_rows(parsed: DataFrame, fields: list[str]) -> DataFrame:
    return well_typed(parsed).select("line_id", *fields)


def read_landed_logs(spark, folder: str) -> DataFrame:
    """Read landed log files under ``folder`` as ``line_id, file_name, line_no, line``.

    ``file_name`` is the path relative to ``folder`` (``<log>/<day>/<file>``).
    Line numbers are exact per file: lines are counted per split of a file, and a
    line's number is its place in its split after the lines of the splits before
    it, so a large file is never sorted in one task.  ``line_id`` packs a dense file number (from the sorted distinct
    paths, a table as small as the file count) with the line number, so it is
    unique and stable for the same files.
    """
    root = folder.rstrip("/")
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_order"),
        )
    )
    relative = F.regexp_replace(F.col("_path"), r"^.*?" + _escape_regex(root.split("://")[-1]) + "/", "")
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        raw.groupBy("_path", "_block")
        .agg(F.min("_order").alias("_first"), F.count(F.lit(1)).alias("_lines"))
        .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    )
    files = (
        splits.select("_path")
        .distinct()
        .withColumn("_file_no", F.row_number().over(Window.orderBy("_path")).cast("bigint"))
    )
    line_no = F.col("_before") + F.col("_order") - F.col("_first") + 1
    return raw.join(stored_lookup(splits.join(files, "_path")), ["_path", "_block"]).select(
        (F.col("_file_no") * F.lit(1 << 32) + line_no).alias("line_id"),
        relative.alias("file_name"),
        line_no.alias("line_no"),
        "line",
    )


def _escape_regex(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)
