"""Join operators.

All joins here are equi-joins; the physical strategy is left to Spark. Small
sides are broadcast only behind a row-count check (``bounded_broadcast``);
otherwise adaptive execution picks broadcast or sort-merge from runtime sizes
and splits skewed partitions of the large side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import match_key
from ledgerloom.operators.skew import salted_left_join

# Largest row count broadcast without asking the optimizer.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Above the bound the frame is
    returned unmarked and the optimizer chooses the join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def find_orphans(df: DataFrame, key: Column, other: DataFrame, other_key: Column) -> DataFrame:
    """Rows of ``df`` whose ``key`` no row of ``other`` has, or that have none.

    An anti join: it runs before anything is looked up, and no row is multiplied.
    """
    known = other.select(other_key.alias("_known"))
    return df.join(known, key == F.col("_known"), "left_anti")


def resolve_keys(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    surrogate: str,
    normalize: bool = True,
    hot: Sequence[str] = (),
    salts: int = 1,
) -> DataFrame:
    """Add ``surrogate`` from ``dim`` by natural key, keeping every fact row.

    Only the natural and surrogate key of the dimension take part. A fact
    without a match keeps a NULL key; several matching dimension rows multiply
    the fact row. Fact rows of ``hot`` keys (compared in their normalized,
    string form) are spread over ``salts`` join partitions.
    """
    d = dim.select((match_key(dim_key) if normalize else F.col(dim_key)).alias("_natural"), surrogate)
    key = match_key(fact[fact_key]) if normalize else fact[fact_key]
    return salted_left_join(fact, d, key, d["_natural"], hot, salts).drop("_natural")


def matching_keys(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Distinct non-NULL ``key`` values of ``df`` that some ``other`` row refers to
    (semi join on the normalized key)."""
    used = other.select(match_key(F.col(other_key)).alias("_k")).where(F.col("_k").isNotNull())
    return (
        df.select(key)
        .where(F.col(key).isNotNull())
        .join(used, match_key(F.col(key)) == F.col("_k"), "left_semi")
        .distinct()
    )
