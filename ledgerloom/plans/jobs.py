"""Layer jobs: full refreshes of bronze, silver and gold, and the whole warehouse.

A job writes its tables one after another, times each and counts its rows with a
metric observed during the write. Readers get them when they are complete: a layer's
dimensions and fact together, or all layers at once (``release_warehouse``). A job
stops at the first failure. Its report is stored before the failure is raised, and is
returned as rows ``(layer, table_name, rows, status, error, seconds)``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerloom.operators.cleanse import timestamp_ntz_literal
from ledgerloom.plans import checks, deliveries, gold, reports, silver
from ledgerloom.plans.model import SalesModel
from ledgerloom.plans.params import RunParams
from ledgerloom.plans.schemas import BRONZE_SCHEMAS, GOLD_TABLES, REPORT_SCHEMA, SILVER_TABLES, STRING_WIDTH
from ledgerloom.session import checkpoint_dir
from ledgerloom.sources.extracts import CORRUPT, read_extract, read_flagged_extract
from ledgerloom.sources.intermediate import stored
from ledgerloom.sources.parquet import conform_to_schema, read_table
from ledgerloom.sources.tables import Snapshot, TableStore, new_run_id

ReportRow = tuple  # (layer, table_name, rows, status, error, seconds)
#: Checks that new tables have to pass before readers get them.
REQUIRED_CHECKS = ("dim_customer_key_unique", "dim_product_key_unique")


class LoadFailed(RuntimeError):
    """A job stopped at a failed table; ``report`` holds the rows attempted."""

    def __init__(self, message: str, report: Sequence[tuple]) -> None:
        super().__init__(message)
        self.report = list(report)


class Load:
    """One run of a job: the tables it writes, and its report."""

    def __init__(self, store: TableStore, run_id: str | None = None) -> None:
        self.store = store
        self.run_id = run_id or new_run_id()
        self.report: list[ReportRow] = []

    def write(self, layer: str, table: str, build: Callable[[], DataFrame], then: Callable[[], None] | None = None) -> None:
        """Write a table, without releasing it. It also fails if ``then``, which follows, does."""
        start = time.perf_counter()
        try:
            seen = Observation(f"rows_{uuid.uuid4().hex}")
            self.store.stage(build().observe(seen, F.count("*").alias("rows")), layer, table, self.run_id)
            if then:
                then()
            self.report.append((layer, table, int(seen.get["rows"]), "ok", None, time.perf_counter() - start))
        except Exception as exc:  # recorded in the report, then raised
            self.report.append((layer, table, None, "failed", f"{type(exc).__name__}: {exc}", time.perf_counter() - start))
            self.record()
            raise LoadFailed(f"{layer}.{table} failed: {exc}", self.report) from exc

    def read(self, layer: str, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Tables that this run has written."""
        return {table: self.store.read_run(layer, table, self.run_id) for table in tables}

    def release(self, tables: Mapping[str, Iterable[str]]) -> None:
        """Give readers the tables of each layer, all at once."""
        names = [(layer, table) for layer, each in tables.items() for table in each]
        for name in names:
            self.store.publish(*name)
        if names:
            self.store.release(self.run_id, [f"{layer}.{table}" for layer, table in names])

    def record(self) -> None:
        self.store.write(report_frame(self.store.spark, self.report).coalesce(1), "reports", "run_report", self.run_id)

    def replace(self, layer: str, steps: Mapping[str, Callable[[], DataFrame]], together: bool = False) -> None:
        """Write tables in order and release them.

        After a failure those before it are released, or none if they belong ``together``.
        """
        written: list[str] = []
        try:
            for table, build in steps.items():
                self.write(layer, table, build)
                written.append(table)
        finally:
            if written and (len(written) == len(steps) or not together):
                self.release({layer: written})


def report_frame(spark: SparkSession, rows: Sequence[ReportRow]) -> DataFrame:
    return spark.createDataFrame(list(rows), REPORT_SCHEMA)


def spread(df: DataFrame) -> DataFrame:
    """Spread an extract delivered as fewer splits than the cluster has cores.

    A large extract arrives as many files and is left alone. One or two big
    files would otherwise be read, and written to bronze, by one or two tasks,
    and every later layer would inherit that parallelism.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def bronze_extract(
    spark: SparkSession, source_dir: str, name: str, source_format: str = "parquet"
) -> DataFrame:
    """Raw extract ``name`` with its declared bronze schema, fields bound by position.

    ``parquet`` reads ``<source_dir>/<name>.parquet``; ``csv`` reads
    ``<source_dir>/<name>.csv`` (header skipped, padding kept, empty is NULL,
    a malformed row fails the load).
    """
    schema = BRONZE_SCHEMAS[name]
    if source_format == "csv":
        df = read_extract(spark, f"{source_dir.rstrip('/')}/{name}.csv", schema)
    elif source_format == "parquet":
        df = conform_to_schema(read_table(spark, source_dir, name), schema)
    else:
        raise ValueError(f"unknown extract format {source_format!r}")
    return spread(df)


def silver_steps(bronze: dict[str, DataFrame], params: RunParams) -> dict[str, Callable[[], DataFrame]]:
    """How each silver table is made from the bronze tables, in load order."""
    m = SalesModel(next(iter(bronze.values())).sparkSession, bronze=bronze, params=params)
    return {
        "crm_cust_info": lambda: m.silver_customers,
        "crm_prd_info": lambda: m.silver_products,
        "crm_sales_details": lambda: m.silver_sales,
        "erp_cust_az12": lambda: m.silver_demographics,
        "erp_loc_a101": lambda: m.silver_locations,
        "erp_px_cat_g1v2": lambda: m.silver_categories,
    }


def gold_steps(load: Load, clean: Mapping[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """The dimensions from silver tables, and then the fact with the keys that they were written with."""

    def fact() -> DataFrame:
        written = load.read("gold", ("dim_products", "dim_customers"))
        return gold.fact_sales(clean["crm_sales_details"], written["dim_products"], written["dim_customers"])

    return {
        "dim_customers": lambda: gold.dim_customers(clean["crm_cust_info"], clean["erp_cust_az12"], clean["erp_loc_a101"]),
        "dim_products": lambda: gold.dim_products(clean["crm_prd_info"], clean["erp_px_cat_g1v2"]),
        "fact_sales": fact,
    }


def _current(released: Snapshot, layer: str, tables: Iterable[str]) -> dict[str, DataFrame]:
    return {table: released.read(layer, table) for table in tables}


def _run(store: TableStore, load: Load | None, steps: Callable[[Load], None]) -> list[ReportRow]:
    """Run the steps as a job of their own, or as a part of ``load``."""
    own = load or Load(store)
    before = len(own.report)
    steps(own)
    if load is None:
        own.record()
    return own.report[before:]


def load_bronze(
    spark: SparkSession, source_dir: str, store: TableStore, source_format: str = "parquet", load: Load | None = None
) -> list[ReportRow]:
    """Refresh the six bronze tables from the extracts in ``source_dir``."""
    steps = {name: lambda name=name: bronze_extract(spark, source_dir, name, source_format) for name in BRONZE_SCHEMAS}
    return _run(store, load, lambda run: run.replace("bronze", steps))


def load_silver(
    spark: SparkSession, store: TableStore, params: RunParams | None = None, load: Load | None = None
) -> list[ReportRow]:
    """Refresh the six silver tables from the current bronze tables."""
    steps = silver_steps(_current(store.snapshot(), "bronze", BRONZE_SCHEMAS), params or RunParams.now())
    return _run(store, load, lambda run: run.replace("silver", steps))


def load_gold(spark: SparkSession, store: TableStore, load: Load | None = None) -> list[ReportRow]:
    """Build the dimensions, then the fact keyed by them, and replace all three together."""
    clean = _current(store.snapshot(), "silver", SILVER_TABLES)
    return _run(store, load, lambda run: run.replace("gold", gold_steps(run, clean), together=True))


def refresh_warehouse(
    spark: SparkSession, source_dir: str, store: TableStore, params: RunParams | None = None,
    source_format: str = "parquet",
) -> list[ReportRow]:
    """Bronze, silver, then gold with one run id and one set of run parameters.

    The clock is read once, at the start, unless ``params`` says otherwise. Both
    quality reports are stored at the end with the same time.

    Stops at the first failure, runs no later layer, stores the combined report and
    raises ``LoadFailed``. A rerun after any stop gives the same tables.
    """
    params = params or RunParams.now()
    load = Load(store)
    load_bronze(spark, source_dir, store, source_format, load)
    load_silver(spark, store, params, load)
    load_gold(spark, store, load)
    load.record()
    store_quality_reports(spark, store, params, load.run_id)
    return load.report


def store_quality_reports(
    spark: SparkSession, store: TableStore, params: RunParams | None = None, run_id: str | None = None
) -> None:
    """Compute the silver and gold quality reports over the current tables and
    store them with the run's load timestamp."""
    run_id = run_id or new_run_id()
    params = params or RunParams.now()
    released = store.snapshot()
    m = SalesModel.from_tables(
        spark,
        bronze=_current(released, "bronze", BRONZE_SCHEMAS),
        silver=_current(released, "silver", SILVER_TABLES),
        gold=_current(released, "gold", GOLD_TABLES),
        params=params,
    )
    found = {"silver_quality_report": checks.silver_quality_report(m), "gold_quality_report": checks.gold_quality_report(m)}
    for name, report in found.items():
        stamped = report.withColumn("dwh_create_date", timestamp_ntz_literal(params.loaded_at))
        store.stage(stamped.coalesce(1), "reports", name, run_id)
    store.release(run_id, [f"reports.{name}" for name in found])


def load_reports(
    spark: SparkSession, sales: DataFrame, customers: DataFrame, store: TableStore, as_of: dt.date
) -> list[ReportRow]:
    """Build the customer, product and monthly reports as of one day and replace all three together.

    ``sales`` and ``customers`` are silver tables of one load.
    """
    steps = {
        "report_customers": lambda: reports.customer_report(sales, customers, as_of),
        "report_products": lambda: reports.product_report(sales, as_of),
        "report_sales_monthly": lambda: reports.sales_by_month(sales),
    }
    return _run(store, None, lambda run: run.replace("gold", steps, together=True))


def _accept(load: Load, source_dir: str, name: str, source_format: str, max_errors: int | None, report: list[tuple]) -> None:
    """Write the bronze table ``name`` without the rows it can't hold, and quarantine those.

    The extract is read once, and once more only if it has such rows.
    """
    store, counts = load.store, {"source": 0, "rejected": 0}
    seen = Observation(f"seen_{uuid.uuid4().hex}")
    extract = lambda: _with_reject_reason(store.spark, source_dir, name, source_format)

    def loadable() -> DataFrame:
        observed = spread(extract()).observe(seen, F.count("*").alias("source"), F.count("_reason").alias("rejected"))
        return observed.where("_reason is null").select(*BRONZE_SCHEMAS[name].fieldNames())

    def quarantine() -> None:
        rows, found = extract(), seen.get
        rejects = rows.where("_reason is not null" if found["rejected"] else "false").select(
            F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
            F.to_json(F.struct(*[c for c in rows.columns if c != "_reason"]), {"ignoreNullFields": "false"}).alias("row"),
        )
        store.stage(rejects, "quarantine", name, load.run_id)
        counts.update(found)
        if max_errors is not None and counts["rejected"] > max_errors:
            raise ValueError(f"{counts['rejected']} rejected rows, more than the limit of {max_errors}")

    try:
        load.write("bronze", name, loadable, then=quarantine)
    except LoadFailed:
        report.append((name, counts["source"], 0, counts["rejected"], "failed"))
        raise
    report.append((name, counts["source"], load.report[-1][2], counts["rejected"], "ok"))


def load_bronze_with_rejects(
    spark: SparkSession, source_dir: str, store: TableStore, max_errors: int | None = None,
    source_format: str = "parquet",
) -> list[tuple]:
    """Refresh bronze with the rows its tables can hold; the others go to ``quarantine.<table>``.

    A row is rejected for a string longer than 50 characters or, in CSV, a line
    that does not parse. The quarantine holds the table, the reason and the row as
    JSON. A table with more than ``max_errors`` rejects fails, keeps its content
    and stops the job. Returns ``(table_name, source_rows, loaded_rows,
    rejected_rows, status)`` for each table; a failure's ``report`` has the same.
    """
    load, report = Load(store), []
    try:
        for name in BRONZE_SCHEMAS:
            _accept(load, source_dir, name, source_format, max_errors, report)
    except LoadFailed as failure:
        raise LoadFailed(str(failure), report) from failure
    finally:
        loaded = [row[0] for row in report if row[-1] == "ok"]
        load.release({"quarantine": [row[0] for row in report if row[-1] == "ok" or row[1]], "bronze": loaded})
    load.record()
    return report


def _with_reject_reason(spark: SparkSession, source_dir: str, name: str, source_format: str) -> DataFrame:
    """An extract's rows with ``_reason``, NULL for those that the declared table can hold."""
    schema: StructType = BRONZE_SCHEMAS[name]
    if source_format == "csv":
        rows = read_flagged_extract(spark, f"{source_dir.rstrip('/')}/{name}.csv", schema)
        malformed = F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed line"))
    else:
        rows = conform_to_schema(read_table(spark, source_dir, name), schema)
        malformed = F.lit(None).cast("string")
    strings = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    long_columns = F.concat_ws(", ", *[F.when(F.length(c) > STRING_WIDTH, F.lit(c)) for c in strings])
    too_long = F.when(long_columns != "", F.concat(F.lit(f"over {STRING_WIDTH} characters: "), long_columns))
    return rows.withColumn("_reason", F.coalesce(malformed, too_long))


def release_warehouse(
    spark: SparkSession, source_dir: str, store: TableStore, params: RunParams | None = None,
    required_checks: Sequence[str] = REQUIRED_CHECKS, source_format: str = "parquet",
) -> list[tuple]:
    """Build all layers from the rows the tables can hold, and release them only if they pass their checks.

    Readers change from all tables of the earlier release to all new ones at once. They
    keep the earlier release if a check in ``required_checks`` finds a row, if a table
    can't be built (then ``LoadFailed`` is raised), or if the job is stopped. Rejected
    rows go to ``quarantine.<table>``, and ``reports.release_checks`` has what every check
    of every run found. Returns ``(layer, table_name, rows, released)`` for each table.
    """
    unknown = set(required_checks) - {*checks.SILVER_CHECKS, *checks.GOLD_CHECKS}
    if unknown:
        raise ValueError(f"unknown checks: {', '.join(sorted(unknown))}")
    params = params or RunParams.now()
    load = Load(store)
    for name in BRONZE_SCHEMAS:
        _accept(load, source_dir, name, source_format, None, [])
    bronze = load.read("bronze", BRONZE_SCHEMAS)
    for table, build in silver_steps(bronze, params).items():
        load.write("silver", table, build)
    clean = load.read("silver", SILVER_TABLES)
    for table, build in gold_steps(load, clean).items():
        load.write("gold", table, build)

    m = SalesModel.from_tables(spark, bronze, clean, load.read("gold", GOLD_TABLES), params)
    found = checks.silver_quality_report(m).union(checks.gold_quality_report(m))
    stamped = found.select(F.lit(load.run_id).alias("run"), "*", F.col("check_name").isin(*required_checks).alias("required"))
    store.write(stamped.coalesce(1), "reports", "release_checks", load.run_id, replaces=False)
    passed = store.read_run("reports", "release_checks", load.run_id).where("required and not passed").isEmpty()

    tables = {"quarantine": BRONZE_SCHEMAS}
    load.release(tables | {"bronze": BRONZE_SCHEMAS, "silver": SILVER_TABLES, "gold": GOLD_TABLES} if passed else tables)
    load.record()
    return [(layer, table, rows, passed) for layer, table, rows, *_ in load.report]


def refresh_fact_from_deliveries(
    spark: SparkSession, source_dir: str, store: TableStore, params: RunParams | None = None
) -> list[ReportRow]:
    """Apply new delivery files, then publish the dimensions and a fact that includes all delivered lines.

    Malformed lines and those that cannot be cleaned are quarantined with a reason.
    Each file is applied once; a rerun after a stop gives the same fact.
    """
    lines = read_table(spark, source_dir, "sales_extract_lines")
    deliveries.apply_deliveries(lines, store, also_reject=silver.uncleanable_sales)
    m = SalesModel(spark, source_dir, params=params or RunParams.now())
    sales = deliveries.with_deliveries(m.raw("crm_sales_details"), deliveries.delivered_sales(store))
    clean = {
        "crm_cust_info": m.silver_customers,
        "crm_prd_info": m.silver_products,
        "crm_sales_details": stored(silver.silver_sales(sales, m.params.loaded_at), "delivered-silver-sales"),
        "erp_cust_az12": m.silver_demographics,
        "erp_loc_a101": m.silver_locations,
        "erp_px_cat_g1v2": m.silver_categories,
    }
    return _run(store, None, lambda run: run.replace("gold", gold_steps(run, clean), together=True))


# Registered forms over a folder of extracts -------------------------------

def warehouse_store(spark: SparkSession, data_dir: str) -> TableStore:
    """The store for extracts in ``data_dir``, under the session's shared checkpoint folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{checkpoint_dir(spark)}/ledgerloom-warehouse/{tag}")


def _ensure(spark: SparkSession, data_dir: str, store: TableStore, layers: Sequence[str]) -> None:
    released = store.snapshot()
    if "bronze" in layers and not all(released.exists("bronze", t) for t in BRONZE_SCHEMAS):
        load_bronze(spark, data_dir, store)
    if "silver" in layers and not all(released.exists("silver", t) for t in SILVER_TABLES):
        load_silver(spark, store)


def load_bronze_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh bronze from ``data_dir`` and return the run report."""
    store = warehouse_store(spark, data_dir)
    return report_frame(spark, load_bronze(spark, data_dir, store))


def load_silver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh silver (loading bronze first if absent) and return the run report."""
    store = warehouse_store(spark, data_dir)
    _ensure(spark, data_dir, store, ["bronze"])
    return report_frame(spark, load_silver(spark, store))


def load_gold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh gold (loading bronze and silver first if absent) and return the run report."""
    store = warehouse_store(spark, data_dir)
    _ensure(spark, data_dir, store, ["bronze", "silver"])
    return report_frame(spark, load_gold(spark, store))


def refresh_warehouse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all three layers from ``data_dir`` and return the combined report."""
    store = warehouse_store(spark, data_dir)
    return report_frame(spark, refresh_warehouse(spark, data_dir, store))


def release_warehouse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and release all layers, in a warehouse of their own, and list the new tables."""
    store = warehouse_store(spark, f"{data_dir}#released")
    rows = release_warehouse(spark, data_dir, store, RunParams())
    return spark.createDataFrame(rows, "layer string, table_name string, rows long, released boolean")


def load_reports_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the three report tables and return the run report."""
    m = SalesModel(spark, data_dir)
    store = warehouse_store(spark, data_dir)
    return report_frame(spark, load_reports(spark, m.silver_sales, m.silver_customers, store, m.params.as_of))


def load_bronze_with_rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh bronze without the rows it cannot hold and return their counts.

    The tables go to a warehouse of their own, so that other jobs still find every row.
    """
    store = warehouse_store(spark, f"{data_dir}#accepted")
    rows = load_bronze_with_rejects(spark, data_dir, store)
    return spark.createDataFrame(rows, "table_name string, source_rows long, loaded_rows long, rejected_rows long, status string")


def refreshed_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact with all delivery files applied."""
    store = warehouse_store(spark, f"{data_dir}#delivered")
    refresh_fact_from_deliveries(spark, data_dir, store, RunParams())
    return store.read("gold", "fact_sales")
