"""Skew handling for joins of keyed tables.

One key may hold a large share of a table (a best-selling product, a wholesale
customer, a customer number that a source system repeats). A hash-partitioned join
sends all its rows to one task. ``hot_keys`` finds such keys with a frequency sketch of
the key columns. ``salted_left_join`` spreads the left rows of those keys over several
salts and replicates the matching right rows; ``spread_left_join`` does the reverse
where the right side repeats them. Keys that are not hot join as usual.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key with at least one row in so many is hot, so there are no more hot keys than this.
HOT_KEYS = 1000
# Keys that a task's sketch keeps apart; it finds every key with one row in about 7,500.
_TRACKED = 10_000
# A key is only worth spreading when its rows would make one task long.
MIN_HOT_ROWS = 1_000_000


def hot_keys(df: DataFrame, keys: Mapping[str, Column], min_rows: int = MIN_HOT_ROWS) -> dict[str, list]:
    """Values with at least one in ``HOT_KEYS`` rows and about ``min_rows`` rows, per named key expression.

    One pass over the key columns. Each task sends one sketch of fixed size, and at
    most ``HOT_KEYS`` values of each key reach the driver.
    """
    sketches = [F.expr(f"approx_top_k({name}, {HOT_KEYS}, {_TRACKED})").alias(name) for name in keys]
    found = df.select(*(key.alias(name) for name, key in keys.items())).agg(F.count("*").alias("_rows"), *sketches).first()
    least = max(found["_rows"] / HOT_KEYS, min_rows)
    return {name: [key.item for key in found[name] if key.item is not None and key["count"] >= least] for name in keys}


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    hot: Sequence[str],
    salts: int,
    condition: Column | None = None,
) -> DataFrame:
    """``left`` left-joined to ``right`` on ``left_key == right_key`` (and
    ``condition``, if given), with the rows of ``hot`` keys and those without a
    key spread over ``salts`` partitions.

    The salt of a left row is a hash of the whole row, so it is repeatable.
    Join keys are compared as given; hot keys may be given as strings.
    """
    if salts <= 1:
        cond = left_key == right_key
        return left.join(right, cond if condition is None else cond & condition, "left")
    # Compare in the keys' own types, so no row is converted to text.
    left_type = left.select(left_key).schema.fields[0].dataType
    right_type = right.select(right_key).schema.fields[0].dataType
    left_hot = [F.lit(v).cast(left_type) for v in hot]
    right_hot = [F.lit(v).cast(right_type) for v in hot]
    left_salted = left.withColumn(
        "_salt",
        F.when(left_key.isNull() | left_key.isin(*left_hot), F.pmod(F.xxhash64(*left.columns), F.lit(salts))).otherwise(
            F.lit(0).cast("long")
        ),
    )
    right_salted = right.withColumn(
        "_rsalt",
        F.explode(
            F.when(
                right_key.isin(*right_hot),
                F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")),
            ).otherwise(F.array(F.lit(0).cast("long")))
        ),
    )
    cond = (left_key == right_key) & (left_salted["_salt"] == right_salted["_rsalt"])
    joined = left_salted.join(right_salted, cond if condition is None else cond & condition, "left")
    return joined.drop("_salt", "_rsalt")


def spread_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, hot: Sequence, salts: int) -> DataFrame:
    """``left`` left-joined to ``right``, whose rows of ``hot`` keys are spread over ``salts`` partitions.

    Every hot key has to occur in ``right``: its left rows are replicated and joined
    inner, since a copy may meet no row. All other rows are joined as usual. ``right``
    has to return its rows in the same order when it is computed again, as a scan does.
    """
    plain = lambda rows, others: rows.join(others, F.col(left_key) == F.col(right_key), "left")
    if not hot:
        return plain(left, right)
    is_hot = lambda key: F.coalesce(F.col(key).isin(*hot), F.lit(False))
    copies = left.where(is_hot(left_key)).withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    dealt = right.where(is_hot(right_key)).withColumn("_salt", F.monotonically_increasing_id() % salts)
    spread = copies.join(dealt, (F.col(left_key) == F.col(right_key)) & (F.col("_copy") == F.col("_salt"))).drop("_copy", "_salt")
    return plain(left.where(~is_hot(left_key)), right.where(~is_hot(right_key))).unionByName(spread)
