"""Ingestion of sales delivery files into one sales table keyed by order and product.

For each (order number, product key) pair the line from the last file holding it, in
the order of file names, and within that file the highest line number, wins. The winner
is a maximum, so files may be applied one at a time, all at once, or again after a stop.

Applying files appends their lines, so it costs what the new files cost, however long
the history is. Readers pick each pair's winner. After some loads the winners are
written in place of all lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources import deliveries as D
from ledgerloom.sources.intermediate import stored
from ledgerloom.sources.tables import TableStore, new_run_id

LAYER = "deliveries"
#: Loads after which replaced lines are dropped from the stored ones.
COMPACT_AFTER = 20
_REJECT = ("file_name", "line_no", "line", "reason")


class TooManyRejects(RuntimeError):
    pass


def ingest_sales_deliveries(lines: DataFrame) -> DataFrame:
    """The delivery sales table from all delivery lines at once."""
    return D.latest_per_key(D.parse_delivery_lines(lines))


def delivered_sales(store: TableStore, layer: str = LAYER) -> DataFrame:
    """The delivery sales table from all lines applied so far."""
    return D.latest_per_key(store.read(layer, "lines"))


def quarantine_lines(rejects: DataFrame, store: TableStore, run_id: str, max_errors: int | None = None, layer: str = LAYER) -> None:
    """Add rejected lines to the quarantine table, each once, however often its file is tried.

    Raises afterwards if a file has more than ``max_errors`` of them.
    """
    released = store.snapshot()
    new = rejects
    if released.exists(layer, "quarantine"):
        new = rejects.join(released.read(layer, "quarantine"), ["file_name", "line_no", "line"], "left_anti")
    store.write(new.select(*_REJECT), layer, "quarantine", run_id, replaces=False)
    if max_errors is not None:
        worst = D.rejects_over_limit(rejects, max_errors).orderBy(F.desc("rejected_lines")).limit(20).collect()
        if worst:
            detail = ", ".join(f"{row.file_name}: {row.rejected_lines}" for row in worst)
            raise TooManyRejects(f"files over the reject limit of {max_errors}: {detail}")


def append_lines(classified: DataFrame, store: TableStore, layer: str, run_id: str, files: DataFrame | None = None) -> None:
    """Add the valid ones of new lines, and the ``files`` they come from, in one release."""
    valid = classified.where("reason is null").select(*D.SALES_SCHEMA.fieldNames(), "file_name", "line_no")
    store.stage(valid, layer, "lines", run_id)
    if files is not None:
        store.stage(files, layer, "files", run_id)
    store.release(run_id, [f"{layer}.lines"] + [f"{layer}.files"] * (files is not None), replaces=False)
    if len(store.snapshot().runs(layer, "lines")) > COMPACT_AFTER:
        store.write(delivered_sales(store, layer), layer, "lines", new_run_id())


def apply_deliveries(
    lines: DataFrame,
    store: TableStore,
    max_errors: int | None = None,
    also_reject: Callable[[DataFrame], Column] | None = None,
) -> str:
    """Apply the delivery files among ``lines`` that have not been applied yet, and return the run's id.

    Rejected lines go to the quarantine table. ``also_reject`` gives well-formed lines
    a reason to be rejected, or NULL. If a file has more than ``max_errors`` rejects,
    the load fails and applies no file.
    """
    run_id = new_run_id()
    released = store.snapshot()
    if released.exists(LAYER, "files"):
        lines = lines.join(F.broadcast(released.read(LAYER, "files")), "file_name", "left_anti")  # one row per file
    # Filters on the reason would parse a line again for each field that they look at.
    classified = stored(D.classify_lines(lines), "classified-lines")
    if also_reject is not None:
        classified = classified.withColumn("reason", F.coalesce("reason", also_reject(classified)))
    quarantine_lines(classified.where("reason is not null"), store, run_id, max_errors)
    append_lines(classified, store, LAYER, run_id, lines.select("file_name").distinct())
    return run_id


def with_deliveries(sales: DataFrame, delivered: DataFrame) -> DataFrame:
    """Raw sales lines, those of a delivered order and product replaced by the delivered one.

    Keys compare in binary; a delivered line with a missing key replaces nothing.
    """
    columns = D.SALES_SCHEMA.fieldNames()
    kept = sales.join(delivered.select("sls_ord_num", "sls_prd_key"), ["sls_ord_num", "sls_prd_key"], "left_anti")
    return kept.select(*columns).unionByName(delivered.select(*columns))


def delivery_impact(lines: DataFrame) -> DataFrame:
    """What each delivery file changed: new, corrected, resent and rejected order lines, and total sales.

    A file's last valid line for an order and product is compared with that of the last
    earlier file that has one. Files without valid lines have zeros.
    """
    keys, values = ["sls_ord_num", "sls_prd_key"], F.struct(*D.SALES_SCHEMA.fieldNames())
    classified = D.classify_lines(lines)
    versions = D.latest_per_key(classified.where("reason is null"), keys=("file_name", *keys))
    earlier = F.lag(values).over(Window.partitionBy(*keys).orderBy("file_name"))
    versions = versions.select("file_name", values.alias("now"), earlier.alias("before"))
    sales = lambda row: F.coalesce(F.col(f"{row}.sls_sales").cast("long"), F.lit(0))
    kind = F.when(F.col("before").isNull(), "new").when(F.col("now").eqNullSafe(F.col("before")), "resent").otherwise("corrected")
    changes = versions.select("file_name", kind.alias("kind"), (sales("now") - sales("before")).alias("change"))
    no_change = F.lit(0).cast("long").alias("change")
    rejected = classified.where("reason is not null").select("file_name", F.lit("rejected").alias("kind"), no_change)
    files = lines.select("file_name").distinct().select("file_name", F.lit("file").alias("kind"), no_change)
    counts = [F.count_if(F.col("kind") == kind).alias(f"{kind}_lines") for kind in ("new", "corrected", "resent", "rejected")]
    return changes.union(rejected).union(files).groupBy("file_name").agg(*counts, F.sum("change").alias("sales_change"))
