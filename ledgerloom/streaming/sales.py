"""Streaming sales jobs: continuous silver cleaning, incremental monthly
totals and the delivery upsert.

Each micro-batch is a run of its own in the ``TableStore``, named after the stream and
the batch. Spark replays an unfinished batch with the same number and the same rows
after a restart, so a batch that is already released is skipped: each is applied
exactly once.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom.functions import first_of_month
from ledgerloom.plans.deliveries import COMPACT_AFTER, append_lines, quarantine_lines
from ledgerloom.plans.params import DEFAULT_LOADED_AT
from ledgerloom.plans.schemas import BRONZE_SCHEMAS
from ledgerloom.plans.silver import silver_sales
from ledgerloom.sources import deliveries as D
from ledgerloom.sources.intermediate import stored
from ledgerloom.sources.tables import Snapshot, TableStore, new_run_id

LINES_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "file_name", "type": "string", "nullable": True, "metadata": {}},
            {"name": "line_no", "type": "long", "nullable": True, "metadata": {}},
            {"name": "line", "type": "string", "nullable": True, "metadata": {}},
        ],
    }
)


def batch_run(batch_id: int, checkpoint: str = "") -> str:
    """The run of one micro-batch; a stream keeps its checkpoint folder when it starts again."""
    return f"b{hashlib.sha1(checkpoint.encode()).hexdigest()[:12]}-{batch_id:015d}"


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Parquet table: the files of folder ``path`` as they arrive, or one file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not set(path) & set("*?[{"):  # a stream takes a plain path for a folder, and a pattern for files too
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


# silver sales ---------------------------------------------------------------

def start_silver_sales_stream(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    loaded_at: dt.datetime = DEFAULT_LOADED_AT,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Clean arriving sales lines and add them to the silver sales table.

    An impossible eight-digit date fails the query, as in the batch load. A full
    refresh of the table replaces what was added before it.
    """
    raw = read_stream(spark, source, BRONZE_SCHEMAS["crm_sales_details"], max_files_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, "silver", "crm_sales_details", batch_run(batch_id, checkpoint), replaces=False)

    writer = silver_sales(raw, loaded_at).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


# monthly totals ---------------------------------------------------------------

MONTHLY_SUMS = "monthly_sums"
MONTHLY_DISTINCT = "monthly_distinct"
MONTHLY_PAIRS = "monthly_pairs"
LAYER = "monthly_sales"


def _add_sums(store: TableStore):
    def apply(batch: DataFrame, batch_id: int) -> None:
        run = batch_run(batch_id)
        if store.is_released(run, LAYER, MONTHLY_SUMS):
            return
        part = batch.groupBy("order_month").agg(
            F.sum(F.col("sls_sales").cast("long")).alias("sum_sales"),
            F.count("sls_sales").alias("n_sales"),
            F.sum(F.col("sls_quantity").cast("long")).alias("sum_quantity"),
            F.count("sls_quantity").alias("n_quantity"),
        )
        released = store.snapshot()
        if released.exists(LAYER, MONTHLY_SUMS):
            part = part.unionByName(released.read(LAYER, MONTHLY_SUMS))
        merged = part.groupBy("order_month").agg(
            F.sum("sum_sales").alias("sum_sales"), F.sum("n_sales").alias("n_sales"),
            F.sum("sum_quantity").alias("sum_quantity"), F.sum("n_quantity").alias("n_quantity"),
        )
        store.write(merged.coalesce(1), LAYER, MONTHLY_SUMS, run)

    return apply


def _add_distinct(store: TableStore):
    def apply(batch: DataFrame, batch_id: int) -> None:
        run = batch_run(batch_id)
        if store.is_released(run, LAYER, MONTHLY_DISTINCT):
            return
        released = store.snapshot()
        if not store.is_released(run, LAYER, MONTHLY_PAIRS):
            store.write(_new_pairs(batch, released), LAYER, MONTHLY_PAIRS, run, replaces=False)
        part = store.read_run(LAYER, MONTHLY_PAIRS, run).groupBy("order_month").agg(
            F.count_if(F.col("kind") == "order").alias("order_count"),
            F.count_if(F.col("kind") == "customer").alias("customer_count"),
        )
        if released.exists(LAYER, MONTHLY_DISTINCT):
            part = part.unionByName(released.read(LAYER, MONTHLY_DISTINCT))
        merged = part.groupBy("order_month").agg(
            F.sum("order_count").alias("order_count"), F.sum("customer_count").alias("customer_count")
        )
        store.write(merged.coalesce(1), LAYER, MONTHLY_DISTINCT, run)
        if len(store.snapshot().runs(LAYER, MONTHLY_PAIRS)) > COMPACT_AFTER:
            store.write(store.read(LAYER, MONTHLY_PAIRS), LAYER, MONTHLY_PAIRS, new_run_id())

    return apply


def _new_pairs(batch: DataFrame, released: Snapshot) -> DataFrame:
    """The batch's pairs of month and order or customer that no earlier batch had, each once."""
    pairs = batch.select("order_month", "kind", "key")
    if released.exists(LAYER, MONTHLY_PAIRS):
        months = [row.order_month for row in pairs.select("order_month").distinct().collect()]  # one row per month
        seen = released.read(LAYER, MONTHLY_PAIRS).where(F.col("order_month").isin(months))
        pairs = pairs.distinct().join(seen, ["order_month", "kind", "key"], "left_anti")
    return pairs.distinct()


def start_monthly_sales_streams(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    loaded_at: dt.datetime = DEFAULT_LOADED_AT,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Two queries keep the monthly trend current without recomputing history.

    * Sums: each micro-batch's per-month sums are added to a one-row-per-month
      table.
    * Distinct orders and customers: a table holds every (month, kind, key) pair
      already counted. Each batch adds those it is the first to have, and their
      number per month, which keeps the distinct counts exact across batches.
      No pair stays in memory between batches.

    Late lines of earlier months simply update those months.
    """
    raw = read_stream(spark, source, BRONZE_SCHEMAS["crm_sales_details"], max_files_per_trigger)
    lines = silver_sales(raw, loaded_at).where(F.col("sls_order_dt").isNotNull()).withColumn(
        "order_month", first_of_month("sls_order_dt")
    )
    sums = (
        lines.select("order_month", "sls_sales", "sls_quantity")
        .writeStream.foreachBatch(_add_sums(store))
        .option("checkpointLocation", f"{checkpoint}/sums")
    )
    keys = F.explode(
        F.array(
            F.struct(F.lit("order").alias("kind"), F.col("sls_ord_num").alias("key")),
            F.struct(F.lit("customer").alias("kind"), F.col("sls_cust_id").cast("string").alias("key")),
        )
    )
    pairs = (
        lines.select("order_month", keys.alias("_p"))
        .select("order_month", "_p.kind", "_p.key")
        .where(F.col("key").isNotNull())
    )
    distinct = pairs.writeStream.foreachBatch(_add_distinct(store)).option(
        "checkpointLocation", f"{checkpoint}/distinct"
    )
    return [_trigger(sums, available_now).start(), _trigger(distinct, available_now).start()]


def monthly_sales_table(store: TableStore) -> DataFrame:
    """The monthly trend assembled from the two incremental tables."""
    sums = store.read(LAYER, MONTHLY_SUMS)
    if store.exists(LAYER, MONTHLY_DISTINCT):
        distinct = store.read(LAYER, MONTHLY_DISTINCT).withColumnRenamed("order_month", "_m")
        joined = sums.join(distinct, sums["order_month"] == distinct["_m"], "left")
    else:
        joined = sums.withColumn("order_count", F.lit(0)).withColumn("customer_count", F.lit(0))
    return joined.select(
        "order_month",
        F.when(F.col("n_sales") > 0, F.col("sum_sales")).cast("long").alias("total_sales"),
        F.when(F.col("n_quantity") > 0, F.col("sum_quantity")).cast("long").alias("total_quantity"),
        F.coalesce(F.col("order_count"), F.lit(0)).cast("long").alias("order_count"),
        F.coalesce(F.col("customer_count"), F.lit(0)).cast("long").alias("customer_count"),
    )


# delivery upsert --------------------------------------------------------------

DELIVERY_LAYER = "delivery_stream"


def _merge_deliveries(store: TableStore):
    def apply(batch: DataFrame, batch_id: int) -> None:
        run = batch_run(batch_id)
        if store.is_released(run, DELIVERY_LAYER, "lines"):
            return
        classified = stored(D.classify_lines(batch), "classified-lines")
        quarantine_lines(classified.where("reason is not null"), store, run, layer=DELIVERY_LAYER)
        append_lines(classified, store, DELIVERY_LAYER, run)

    return apply


def start_delivery_stream(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Add arriving delivery lines to the delivery sales table, and rejected ones to its quarantine.

    The line of the greatest (file name, line number) counts for each key, so batches
    that split a file, or arrive out of order, still give the batch result. Read the
    table with ``deliveries.delivered_sales(store, DELIVERY_LAYER)``.
    """
    lines = read_stream(spark, source, LINES_SCHEMA, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(_merge_deliveries(store)).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, available_now).start()


def run_to_end(queries: list[StreamingQuery] | StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for available-now queries to finish, re-raising a query's failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination(timeout_seconds)
        if q.exception() is not None:
            raise q.exception()
