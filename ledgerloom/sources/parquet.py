"""Reading the raw extracts delivered as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def conform_to_schema(
    df: DataFrame, schema: StructType, by_position: bool = True, max_string_width: int | None = None
) -> DataFrame:
    """Fit rows to a declared table: names, order and types.

    With ``by_position`` the i-th input column becomes the i-th declared
    column whatever it is called, as a bulk load binds fields. A column count
    that differs from the declaration is an error. With ``max_string_width``
    a string longer than that many characters fails the job, as a declared
    ``VARCHAR(n)`` column would (``string_width_violations`` lists them).
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"expected {len(schema.fields)} columns ({', '.join(schema.fieldNames())}), "
            f"got {len(df.columns)} ({', '.join(df.columns)})"
        )
    sources = df.columns if by_position else schema.fieldNames()
    out = []
    for src, f in zip(sources, schema.fields):
        c = df[src].cast(f.dataType)
        if max_string_width is not None and isinstance(f.dataType, StringType):
            c = F.when(
                F.length(c) > max_string_width,
                F.raise_error(F.lit(f"{f.name} longer than {max_string_width} characters")).cast("string"),
            ).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(*out)
