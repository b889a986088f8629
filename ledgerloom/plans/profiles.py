"""Column profiles of stored tables that cost what new loads cost.

Each load of a table is read once, for its sketches. Those are stored, and a profile
merges the sketches of the loads that the table holds now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.profile import merge_sketches, sketch_columns
from ledgerloom.sources.tables import TableStore, new_run_id

LAYER = "profiles"


def profile_table(store: TableStore, layer: str, table: str) -> DataFrame:
    """Rows, NULLs, blank strings and about how many distinct values each column of a stored table has.

    Only loads without stored sketches are read. Loads that a later one has replaced no
    longer count. A table without rows gives none.
    """
    name = f"{layer}_{table}"
    released = store.snapshot()
    held = released.runs(layer, table)
    if not held:
        raise FileNotFoundError(f"{layer}.{table} has not been released under {store.root}")
    known = set()
    if released.exists(LAYER, name):
        known = {row.load for row in released.read(LAYER, name).select("load").distinct().collect()}  # one name per load
    new = [run for run in held if run not in known]
    if new:
        store.write(sketch_columns(store.read_runs(layer, table, new), "run"), LAYER, name, new_run_id(), replaces=False)
    sketches = store.read(LAYER, name).where(F.col("load").isin(held))
    # Two profiles made at the same time may both have sketched a load.
    return merge_sketches(sketches.dropDuplicates(["load", "column_name"]))
