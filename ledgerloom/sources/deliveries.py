"""Parsing of raw sales delivery files, given as one row per text line.

Input columns: ``file_name``, ``line_no`` (1-based) and ``line``. Line 1 of
every file is its header and is skipped whatever it holds. One trailing
carriage return is removed, and lines then empty are skipped. A line is valid
when splitting at every comma gives exactly nine fields (quotes are ordinary
characters) and fields 3 to 9 are each empty or a plain integer (optional
``-`` and ASCII digits) in range: 64-bit for the customer id, 32-bit for the
rest. Every remaining line is either parsed or rejected with a reason; all
checks are column expressions, so parsing is one narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.plans.schemas import BRONZE_SCHEMAS

SALES_SCHEMA = BRONZE_SCHEMAS["crm_sales_details"]
FIELD_COUNT = len(SALES_SCHEMA.fields)
# Two free text fields, then seven fields that are empty or a plain integer.
# \A and \z anchor the whole value (``$`` would also match before a final
# line break).
LINE_SHAPE = r"\A[^,]*,[^,]*(?:,(?:-?[0-9]+)?){7}\z"


def _content(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Body lines with their typed fields and a reject reason (NULL when valid).

    Output: ``file_name``, ``line_no``, ``line``, the nine sales columns
    (typed; meaningful for valid lines) and ``reason``.

    The line's shape (field count, integer syntax) is checked with one regular
    expression. The seven integer fields are converted by one CSV-parsing
    expression over the text after the second comma; a non-empty field that
    does not convert is out of range. Keeping the per-field work in one
    expression keeps the generated code small enough to be JIT-compiled.
    """
    content = _content(F.col("line"))
    text = F.col("_content")
    numbers_text = F.substring_index(text, ",", -(FIELD_COUNT - 2))
    body = (
        lines.where((F.col("line_no") != 1) & (content != ""))
        .select("file_name", "line_no", "line", content.alias("_content"))
        .withColumn("_n", F.from_csv(numbers_text, _NUMBERS_DDL, _CSV_FIELD_OPTIONS))
    )
    commas = F.length(text) - F.length(F.replace(text, F.lit(","), F.lit("")))
    converted = None
    for name in _NUMBER_FIELDS:
        one = F.when(F.col(f"_n.{name}").isNotNull(), 1).otherwise(0)
        converted = one if converted is None else converted + one
    present = F.regexp_count(numbers_text, F.lit("[0-9]+"))
    reason = (
        F.when(commas != FIELD_COUNT - 1, F.lit("field_count"))
        .when(~text.rlike(LINE_SHAPE), F.lit("bad_integer"))
        .when(converted != present, F.lit("bad_integer"))
    )
    first = F.nullif(F.substring_index(text, ",", 1), F.lit(""))
    second = F.nullif(F.substring_index(F.substring_index(text, ",", 2), ",", -1), F.lit(""))
    return body.select(
        "file_name",
        "line_no",
        "line",
        first.alias(SALES_SCHEMA.fields[0].name),
        second.alias(SALES_SCHEMA.fields[1].name),
        *[F.col(f"_n.{n}").alias(n) for n in _NUMBER_FIELDS],
        reason.alias("reason"),
    )


_NUMBER_FIELDS = SALES_SCHEMA.fieldNames()[2:]
_NUMBERS_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALES_SCHEMA.fields[2:])
# Plain comma-separated integers: no quoting, no trimming, empty is NULL.
_CSV_FIELD_OPTIONS = {
    "sep": ",",
    "quote": "\u0000",
    "escape": "\u0000",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def parse_delivery_lines(lines: DataFrame) -> DataFrame:
    """Valid delivery lines as typed sales rows plus ``file_name`` and ``line_no``."""
    valid = classify_lines(lines).where(F.col("reason").isNull())
    return valid.select(*SALES_SCHEMA.fieldNames(), "file_name", "line_no")


def quarantine_delivery_lines(lines: DataFrame) -> DataFrame:
    """Rejected delivery lines with ``reason`` ('field_count' or 'bad_integer')."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def rejects_over_limit(rejects: DataFrame, max_errors: int) -> DataFrame:
    """Files with more than ``max_errors`` rejected lines, with their counts."""
    return (
        rejects.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("rejected_lines"))
        .where(F.col("rejected_lines") > max_errors)
    )


def latest_per_key(rows: DataFrame, keys=("sls_ord_num", "sls_prd_key")) -> DataFrame:
    """One row per key (NULL as a value): the row of the greatest
    ``(file_name, line_no)``, i.e. the last file holding the key and its last line.

    A top-1 window: Spark keeps only the best row per key in each task before
    the shuffle (partial window group limit), so a key repeated on many lines
    costs little, and the result does not depend on the order in which files
    are applied.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("file_name").desc(), F.col("line_no").desc())
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
