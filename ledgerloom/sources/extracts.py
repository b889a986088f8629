"""Typed reads of delivered extracts.

CSV extracts are read positionally with a declared schema: the header line is
skipped (not matched), empty fields become NULL, padding is kept and double
quotes are ordinary characters. ``split_rejects`` keeps rows that do not fit
the schema apart instead of silently dropping them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"


def csv_options() -> dict[str, str]:
    return {
        "header": "true",
        "sep": ",",
        "quote": "\u0000",
        "escape": "\u0000",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "",
        "emptyValue": "",
        "enforceSchema": "true",
        "dateFormat": "yyyy-MM-dd",
        "timestampNTZFormat": "yyyy-MM-dd[ HH:mm:ss[.SSS]]",
    }


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV extract with ``schema``; malformed rows raise (FAILFAST)."""
    return spark.read.schema(schema).options(**csv_options(), mode="FAILFAST").csv(path)


def read_flagged_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV extract with ``schema``; a malformed line is also given whole as ``_corrupt_record``.

    Every field is parsed whichever columns are used later, so the flag does not depend on them.
    """
    flagged = StructType([*schema.fields, StructField(CORRUPT, StringType(), True)])
    options = {**csv_options(), "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "columnPruning": "false"}
    return spark.read.schema(flagged).options(**options).csv(path)


def split_rejects(
    spark: SparkSession, path: str, schema: StructType, max_errors: int | None = 10
) -> tuple[DataFrame, DataFrame]:
    """Return ``(rows, rejects)`` of a CSV extract; raise when rejects exceed ``max_errors``.

    The full parse is persisted first: Spark only flags a malformed row when
    all its columns are parsed, so the split must not depend on column pruning.
    """
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT, StringType(), True)])
    parsed = (
        spark.read.schema(with_corrupt)
        .options(**csv_options(), mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT)
        .csv(path)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    good = parsed.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = parsed.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line"))
    if max_errors is not None:
        n_bad = bad.count()
        if n_bad > max_errors:
            raise ValueError(f"{path}: {n_bad} malformed rows, more than the limit of {max_errors}")
    return good, bad
