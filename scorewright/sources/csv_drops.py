"""Raw CSV intake: parse landed CSV lines by their file's header.

Intake files arrive as lines (file_name, line_no, line). Every file has its
own header, its own column order and possibly extra or missing columns, so a
fixed-schema CSV reader cannot bind them. Instead every line is split into an
array of fields with one regular expression, the header array of its file is
joined on, and each known column is picked by its position in that header.
All of it is built-in column expressions: no Python runs per row.

Rules:

* a leading U+FEFF and a trailing carriage return are stripped from a line;
* the line with the lowest line_no of a file is its header; header names
  bind case-insensitively after trimming blanks; unknown names are ignored,
  a missing known column yields NULL;
* fields split at commas; a field enclosed in double quotes may hold commas,
  and its enclosing quotes are removed (a doubled quote inside stands for
  one quote);
* blank lines are skipped;
* a data line is valid when its field count equals the header's, SK_ID_CURR
  is a non-empty integer and every numeric field is empty or a finite number
  of its type (int columns: optional sign and digits in 32-bit range).
  Otherwise it is quarantined with the first failed rule:
  ``field_count``, ``missing_id`` or ``bad_number``.

Scale: the header table has one row per file and is built with a partial
aggregation (min_by on line_no), so even one huge file costs one small row
per task. The lines join it on file_name; adaptive execution broadcasts the
header side when it is small at run time and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.schemas import APPLICATION_FIELDS

# One field after its separating comma: a quoted field (quotes doubled
# inside) that ends at a comma or at the end of the line, else everything up
# to the next comma. The line is matched with a comma put in front, so every
# match consumes its own comma and no match is empty; empty fields are kept,
# a leading one included. Possessive groups keep long quoted fields off the
# matcher's stack.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*)'
INT_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

ID_COLUMN = "sk_id_curr"
REASONS = ("field_count", "missing_id", "bad_number")

CSV_COLUMNS = ["file_name", "line_no"] + [n for n, _ in APPLICATION_FIELDS]


def clean_line(line: str | Column) -> Column:
    """The line without a leading byte-order mark and a trailing CR."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^\ufeff", ""), "\r$", "")


def split_fields(line: Column) -> Column:
    """The line as an array of fields, enclosing quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f))


def _int_ok(text: Column, bits: int) -> Column:
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    as_long = text.try_cast("decimal(38,0)")
    return text.rlike(INT_PATTERN) & as_long.isNotNull() & as_long.between(lo, hi)


def _double_ok(text: Column) -> Column:
    d = text.try_cast("double")
    return text.rlike(DOUBLE_PATTERN) & d.isNotNull() & ~F.isnan(d) & (F.abs(d) != float("inf"))


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header's line number and upper-cased, trimmed
    field names."""
    first = lines.groupBy("file_name").agg(F.min("line_no").alias("_header_no"),
                                           F.min_by("line", "line_no").alias("_header"))
    names = split_fields(clean_line(F.col("_header")))
    return first.select("file_name", "_header_no",
                        F.transform(names, lambda n: F.upper(F.trim(n))).alias("_names"))


def classify(lines: DataFrame) -> DataFrame:
    """Every non-blank data line with its typed source columns and
    ``reason`` (NULL when the line is valid) and ``line`` (raw text without
    the trailing carriage return)."""
    data = (lines.join(headers(lines), "file_name")
            .where(F.col("line_no") != F.col("_header_no"))
            .withColumn("_text", clean_line(F.col("line")))
            .where(F.trim(F.col("_text")) != "")
            .withColumn("_fields", split_fields(F.col("_text"))))
    fields, names = F.col("_fields"), F.col("_names")

    def raw(name: str) -> Column:
        pos = F.array_position(names, name.upper())
        value = F.try_element_at(fields, F.greatest(pos, F.lit(1)).cast("int"))
        return F.when((pos > 0) & (value != ""), value)

    typed, bad_number = [], F.lit(False)
    for name, dtype in APPLICATION_FIELDS:
        v = raw(name)
        if isinstance(dtype, T.IntegerType):
            bad_number = bad_number | (v.isNotNull() & ~_int_ok(v, 32))
        elif isinstance(dtype, T.DoubleType):
            bad_number = bad_number | (v.isNotNull() & ~_double_ok(v))
        typed.append(_typed(v, dtype).alias(name))
    id_text = raw(ID_COLUMN)
    reason = (F.when(F.size(fields) != F.size(names), F.lit("field_count"))
              .when(id_text.isNull() | ~_int_ok(id_text, 64), F.lit("missing_id"))
              .when(bad_number, F.lit("bad_number")))
    return data.select("file_name", F.col("line_no").cast("int").alias("line_no"), *typed,
                       reason.alias("reason"),
                       F.regexp_replace(F.col("line"), "\r$", "").alias("line"))


def valid_rows(classified: DataFrame) -> DataFrame:
    """Typed Bronze rows of the valid lines."""
    return classified.where(F.col("reason").isNull()).select(*CSV_COLUMNS)


def quarantined_rows(classified: DataFrame) -> DataFrame:
    """The rejected lines with the first failed rule."""
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
