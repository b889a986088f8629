"""Tables that are replaced together, as plain Parquet under one root folder.

Layout::

    <root>/<layer>/<table>/run=<run>/    what one run wrote
    <root>/releases/at=<time>/           one row: a release's run and its tables

A run writes where nobody reads, and then appends one row that names all tables it
releases. That row is one file, so it is there or not: readers get every table of a
release or none, whenever a job stops. What a stopped run wrote is never read, and
the run can be repeated. Earlier runs stay until the folder's owner removes them.

SQL readers use the views ``<layer>.<table>``, which look up that row in each query.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A release adds to its tables, or replaces what they held. ``at`` orders the releases.
_RELEASES = "run string, tables array<string>, replaces boolean, at string"


def new_run_id() -> str:
    """A time-ordered, unique run id."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"r{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Snapshot:
    """All tables as one moment's releases left them. Later releases don't change it."""

    def __init__(self, store: TableStore, runs: dict[str, list[str]]) -> None:
        self._store, self._runs = store, runs

    def runs(self, layer: str, table: str) -> list[str]:
        """The runs whose rows the table holds, oldest first."""
        return self._runs.get(f"{layer}.{table}", [])

    def exists(self, layer: str, table: str) -> bool:
        return bool(self.runs(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        runs = self.runs(layer, table)
        if not runs:
            raise FileNotFoundError(f"{layer}.{table} has not been released under {self._store.root}")
        return self._store.spark.read.parquet(*(self._store.run_dir(layer, table, run) for run in runs))


class TableStore:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = f"{self.root}/releases"
        self._row("", [], False).where("false").write.mode("ignore").parquet(f"{self._log}/at=0")  # does nothing once it exists

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def run_dir(self, layer: str, table: str, run: str) -> str:
        return f"{self.table_dir(layer, table)}/run={run}"

    def _row(self, run: str, tables: Iterable[str], replaces: bool) -> DataFrame:
        names = F.array(*map(F.lit, tables)).cast("array<string>")
        return self.spark.range(0, 1, 1, 1).select(F.lit(run).alias("run"), names.alias("tables"), F.lit(replaces).alias("replaces"))

    # reading
    def snapshot(self) -> Snapshot:
        """What is released now. One row per table reaches the driver."""
        released = self.spark.read.schema(_RELEASES).parquet(self._log).coalesce(1)
        each = released.select("at", "run", "replaces", F.explode("tables").alias("table"))
        since = F.max(F.when(F.col("replaces"), F.col("at"))).alias("since")
        tables = each.groupBy("table").agg(since, F.sort_array(F.collect_list(F.struct("at", "run"))).alias("all"))
        held = tables.select("table", F.expr("filter(all, r -> r.at >= coalesce(since, '')).run").alias("runs"))
        return Snapshot(self, {row.table: row.runs for row in held.collect()})

    def exists(self, layer: str, table: str) -> bool:
        return self.snapshot().exists(layer, table)

    def read(self, layer: str, table: str) -> DataFrame:
        return self.snapshot().read(layer, table)

    def is_released(self, run: str, layer: str, table: str) -> bool:
        """Whether readers have ever got what ``run`` wrote for this table."""
        released = self.spark.read.schema(_RELEASES).parquet(self._log)
        return not released.where(F.array_contains("tables", f"{layer}.{table}") & (F.col("run") == run)).isEmpty()

    def read_run(self, layer: str, table: str, run: str) -> DataFrame:
        """What one run wrote, released or not."""
        return self.spark.read.parquet(self.run_dir(layer, table, run))

    def read_runs(self, layer: str, table: str, runs: Iterable[str]) -> DataFrame:
        """What some runs wrote, with the column ``run``."""
        folders = (self.run_dir(layer, table, run) for run in runs)
        return self.spark.read.option("basePath", self.table_dir(layer, table)).parquet(*folders)

    # writing
    def stage(self, df: DataFrame, layer: str, table: str, run: str) -> None:
        """Write ``df`` where nobody reads it yet, in place of what a stopped attempt at the same run left."""
        df.write.mode("overwrite").parquet(self.run_dir(layer, table, run))

    def release(self, run: str, tables: Iterable[str], replaces: bool = True) -> None:
        """Give readers what ``run`` wrote for ``tables`` (``<layer>.<table>``), all at once."""
        self._row(run, tables, replaces).write.parquet(f"{self._log}/at={new_run_id()}")

    def write(self, df: DataFrame, layer: str, table: str, run: str, replaces: bool = True) -> None:
        """Write and release one table. A run that is already released is left as it is."""
        if not self.is_released(run, layer, table):
            self.stage(df, layer, table, run)
            self.release(run, [f"{layer}.{table}"], replaces)

    def publish(self, layer: str, table: str) -> None:
        """Make the table readable as ``<layer>.<table>``, unless it is. The view follows all later releases."""
        name = f"{layer}.{table}"
        if self.spark.catalog.tableExists(name):
            if self.table_dir(layer, table) in self.spark.sql(f"SHOW CREATE TABLE `{layer}`.`{table}`").first()[0]:
                return
        log = f"SELECT * FROM parquet.`{self._log}` WHERE array_contains(tables, '{name}')"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{self.root}/_catalog/{layer}.db'")
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW `{layer}`.`{table}` AS
            SELECT * EXCEPT (run) FROM parquet.`{self.table_dir(layer, table)}`
            WHERE array_contains((
                SELECT collect_list(run) FROM ({log}) WHERE at >= (SELECT coalesce(max(at), '') FROM ({log}) WHERE replaces)
            ), run)
        """)
