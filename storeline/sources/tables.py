"""Table storage: append-only tables written per update, and whole-table
snapshots published atomically.

Layout under a storage root (any Hadoop-compatible path):

* ``<layer>/<name>/batch=<n>/``  - rows appended by streaming update ``n``.
  A replayed update overwrites its own folder, so appends are idempotent.
* ``gold/<name>/snapshot=<id>/`` - one complete snapshot per refresh. A table that
  only gains rows is kept in parts, ``batch=<n>/`` within its snapshot, and a
  refresh adds one.
* ``gold/_published/``          - the publication log: one row per successful
  refresh. Readers take the latest snapshot in the log, so they see either
  the old or the new table, never a partial one, and a failed refresh
  (which writes no log row) leaves the previous snapshot current.
* ``rewrites/``                  - appended tables that were rewritten whole, with
  their new folder. All tables of one rewrite change over at once, with one
  entry in this log; the old folders stay and are listed for the owner
  of the storage to delete.
* ``generations/``               - full refreshes start a new generation folder
  instead of deleting anything; the latest generation is current.
* ``erased_customers/``          - ids whose personal data was erased, kept for
  all generations.

Tables are also registered in the session catalog, one database per layer,
with their comment and properties, so they can be queried by name.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

PUBLISH_LOG_SCHEMA = ("table_name string, snapshot string, published_at timestamp, "
                      "rows bigint, properties map<string,string>, comment string")
# Batches written outside a table's stream are numbered from here on, apart from the stream's own.
OUTSIDE_STREAM = 1_000_000_000


def time_stamp() -> str:
    """The time now, as text that sorts by time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


class Storage:
    """Paths of one generation of the warehouse under a storage root."""

    def __init__(self, spark: SparkSession, root: str, generation: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.generation = generation
        self.base = f"{self.root}/{generation}"
        self.folders = self._rewritten_folders()

    # generations --------------------------------------------------------------
    @classmethod
    def current(cls, spark: SparkSession, root: str, new: bool = False) -> "Storage":
        """The current generation, or a new one (a full refresh) when asked or when none exists."""
        log = f"{root.rstrip('/')}/generations"
        latest = None
        if not new:
            generations = read_if_written(spark, log)
            latest = generations.agg(F.max("generation")).first()[0] if generations else None
        if latest is None:
            latest = f"gen-{time_stamp()}-{uuid.uuid4().hex[:6]}"
            spark.createDataFrame([(latest,)], "generation string").write.mode("append").parquet(log)
        return cls(spark, root, latest)

    # paths ----------------------------------------------------------------------
    def table(self, layer: str, name: str) -> str:
        return self.folders.get((layer, name), f"{self.base}/{layer}/{name}")

    def checkpoint(self, name: str) -> str:
        return f"{self.base}/checkpoints/{name}"

    # appended tables -------------------------------------------------------------
    def write_batch(self, df: DataFrame, layer: str, name: str, batch_id: int) -> None:
        """Write one update's rows; a replay of the same update overwrites them."""
        df.write.mode("overwrite").parquet(f"{self.table(layer, name)}/batch={batch_id:010d}")

    def read_appended(self, layer: str, name: str,
                      before_batch: int | None = None) -> DataFrame | None:
        """All rows appended so far (optionally only by updates before ``before_batch``)."""
        path = self.table(layer, name)
        df = read_if_written(self.spark, f"{path}/batch=*", path)
        if df is None:
            return None
        if before_batch is not None:
            df = df.where(F.col("batch") < before_batch)
        return df.drop("batch")

    def next_batch(self, layer: str, name: str, first: int) -> int:
        """The number after the last one written, or ``first``."""
        last = max(self.position(layer, name))
        return first if last < 0 else last + 1

    def position(self, layer: str, name: str) -> tuple[int, int]:
        """The last batches that brought rows: of the table's stream, and from outside it. -1: none."""
        path = self.table(layer, name)
        written = read_if_written(self.spark, f"{path}/batch=*", path)
        if written is None:
            return -1, -1
        streamed = F.col("batch") < OUTSIDE_STREAM
        last = written.agg(F.max(F.when(streamed, F.col("batch"))), F.max(F.when(~streamed, F.col("batch")))).first()
        return tuple(-1 if value is None else value for value in last)

    def read_since(self, layer: str, name: str, position: tuple[int, int]) -> DataFrame | None:
        """Rows of the batches after a ``position``."""
        df = self.read_marked(layer, name, position)
        return None if df is None else df.where("is_new").drop("is_new")

    def read_marked(self, layer: str, name: str, position: tuple[int, int]) -> DataFrame | None:
        """All rows; ``is_new`` marks those of the batches after a ``position``."""
        path = self.table(layer, name)
        df = read_if_written(self.spark, f"{path}/batch=*", path)
        if df is None:
            return None
        streamed, outside = position
        is_new = ((F.col("batch") > streamed) & (F.col("batch") < OUTSIDE_STREAM)) | \
            (F.col("batch") >= max(outside + 1, OUTSIDE_STREAM))
        return df.withColumn("is_new", is_new).drop("batch")

    # appended tables rewritten whole ---------------------------------------------
    def _rewritten_folders(self) -> dict[tuple[str, str], str]:
        log = read_if_written(self.spark, f"{self.base}/rewrites")
        if log is None:
            return {}
        latest = log.groupBy("layer", "name").agg(F.max_by("folder", "stamp").alias("folder"))
        return {(row.layer, row.name): row.folder for row in latest.collect()}  # one row per table

    def rewrite(self, changes: dict[tuple[str, str], Callable[[DataFrame], DataFrame]]) -> list[str]:
        """Change rows of appended tables, all at once; returns the folders left behind.

        Each function takes a table's rows, ``batch`` included, and must keep
        that column. Readers and streams see the old tables until every new
        one is complete. A run that is cut short changes nothing.
        """
        stamp, written = time_stamp(), []
        for (layer, name), change in changes.items():
            path = self.table(layer, name)
            rows = read_if_written(self.spark, f"{path}/batch=*", path)
            if rows is None:
                continue
            folder = f"{self.base}/{layer}/{name}-{stamp}"
            # Folders are named as write_batch names them, so that a replayed batch replaces its own.
            change(rows).withColumn("batch", F.lpad(F.col("batch").cast("string"), 10, "0")) \
                .write.partitionBy("batch").parquet(folder)
            written.append((layer, name, folder, path, stamp))
        if written:
            self.spark.createDataFrame(written, "layer string, name string, folder string, replaced string, stamp string") \
                .coalesce(1).write.mode("append").parquet(f"{self.base}/rewrites")
        self.folders |= {(layer, name): folder for layer, name, folder, _, _ in written}
        return [path for _, _, _, path, _ in written]

    def last_rewrite(self) -> str:
        """Time stamp of the last rewrite, or of the generation's start."""
        log = read_if_written(self.spark, f"{self.base}/rewrites")
        return log.agg(F.max("stamp")).first()[0] if log is not None else self.generation.split("-")[1]

    # erased customers --------------------------------------------------------------
    def erased_customers(self) -> DataFrame | None:
        """``customer_id, erased_at`` of every customer whose personal data was erased."""
        return read_if_written(self.spark, f"{self.root}/erased_customers")

    def add_erased_customers(self, ids: DataFrame) -> None:
        ids.select("customer_id", F.lit(time_stamp()).alias("erased_at")) \
            .write.mode("append").parquet(f"{self.root}/erased_customers")

    def last_erasure(self) -> str:
        """Time stamp of the last erasure, '' if there was none."""
        erased = self.erased_customers()
        return (erased.agg(F.max("erased_at")).first()[0] or "") if erased is not None else ""

    # tables kept per refresh -----------------------------------------------------
    def write_refresh(self, df: DataFrame, layer: str, name: str, started: dt.datetime) -> None:
        """Add one refresh's rows beside those of earlier refreshes."""
        df.write.parquet(f"{self.table(layer, name)}/refresh={started:%Y%m%dT%H%M%S%f}")

    def write_refresh_part(self, df: DataFrame, layer: str, name: str, snapshot: str, part: int) -> None:
        """Write what belongs to one part of a snapshot; all its parts count as one refresh."""
        stamp = snapshot.rsplit("snapshot=", 1)[1]
        df.write.mode("overwrite").parquet(f"{self.table(layer, name)}/refresh={stamp}/part={part}")

    def read_latest_refresh(self, layer: str, name: str) -> DataFrame | None:
        """The rows of the latest refresh, or None before the first."""
        path = self.table(layer, name)
        df = read_if_written(self.spark, f"{path}/refresh=*", path)
        if df is None:
            return None
        latest = df.agg(F.max("refresh")).first()[0]
        return df.where(F.col("refresh") == latest).drop("refresh", "part")

    # snapshots ---------------------------------------------------------------------
    def publish(self, df: DataFrame, name: str, properties: dict[str, str], comment: str,
                database: str | None = None, built_from: str = "") -> str:
        """Write a full snapshot and, only if the write succeeds, publish it.

        ``built_from`` names the state of the inputs; see ``published_from``.

        If computing ``df`` raises (for example a fail rule), nothing is
        published and the previous snapshot stays current.
        """
        path = self._new_snapshot(name)
        df.write.mode("errorifexists").parquet(path)
        self._log_publication(name, path, self.spark.read.parquet(path).count(), {**properties, "built_from": built_from}, comment)
        if database:
            register_table(self.spark, database, name, path, properties, comment)
        return path

    def publish_part(self, df: DataFrame, name: str, properties: dict[str, str], comment: str,
                     beside: Callable[[str, int], dict[str, str]], database: str | None = None, anew: bool = False) -> None:
        """Add rows to the published snapshot, or start one ``anew``; readers see all of them or none.

        ``beside(snapshot, part)`` runs once the rows are written and before they
        are published. It may write what belongs to them, and returns notes for
        ``publication_notes``. A run that is cut short is replaced by the next.
        """
        last = None if anew else self._last_publication(name)
        path, part, rows = (last["snapshot"], int(last["properties"]["parts"]), last["rows"]) if last else (self._new_snapshot(name), 0, 0)
        folder = f"{path}/batch={part:010d}"
        df.write.mode("overwrite").parquet(folder)
        rows += self.spark.read.parquet(folder).count()
        notes = beside(path, part)
        self._log_publication(name, path, rows, {**properties, **notes, "parts": str(part + 1)}, comment)
        if database:
            register_table(self.spark, database, name, path, properties, comment, part)

    def _new_snapshot(self, name: str) -> str:
        return f"{self.table('gold', name)}/snapshot={time_stamp()}"

    def _log_publication(self, name: str, path: str, rows: int, properties: dict[str, str], comment: str) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(name, path, now, rows, properties, comment)], PUBLISH_LOG_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(f"{self.base}/gold/_published")

    def _last_publication(self, name: str) -> Row | None:
        log = read_if_written(self.spark, f"{self.base}/gold/_published")
        if log is None:
            return None
        return log.where(F.col("table_name") == name).orderBy(F.col("published_at").desc(),
                                                            F.col("snapshot").desc()).first()

    def published_path(self, name: str) -> str | None:
        row = self._last_publication(name)
        return row["snapshot"] if row else None

    def published_from(self, name: str) -> str | None:
        """The state of the inputs that the current snapshot was built from."""
        return self.publication_notes(name).get("built_from")

    def publication_notes(self, name: str) -> dict[str, str]:
        """Properties and notes of the current snapshot; none before the first."""
        row = self._last_publication(name)
        return row["properties"] if row else {}

    def read_published(self, name: str) -> DataFrame:
        row = self._last_publication(name)
        if row is None:
            raise LookupError(f"table {name} has not been published")
        path, parts = row["snapshot"], row["properties"].get("parts")
        return self.spark.read.parquet(*([path] if parts is None else [f"{path}/batch={n:010d}" for n in range(int(parts))]))


def read_if_written(spark: SparkSession, path: str, base_path: str | None = None) -> DataFrame | None:
    """A Parquet table, or None if its path doesn't exist. Any other error is raised."""
    reader = spark.read.option("basePath", base_path) if base_path else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def register_table(spark: SparkSession, database: str, name: str, location: str,
                   properties: dict[str, str], comment: str, batch_id: int | None = None) -> None:
    """Create or repoint an external Parquet table in the session catalog.

    For an appended table (``batch_id`` given) the table is partitioned by
    the update's ``batch`` and the update's partition is added.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    qualified = f"`{database}`.`{name}`"
    if batch_id is not None:
        if spark.catalog.tableExists(f"{database}.{name}"):
            described = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'").first()
            if described and described["data_type"].removeprefix("file:").rstrip("/") != location.removeprefix("file:").rstrip("/"):
                # A full refresh starts a new folder; the old one's partitions must not be read any more.
                spark.sql(f"DROP TABLE {qualified}")
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}' "
                      f"COMMENT '{comment}' TBLPROPERTIES ({props})")
        spark.sql(f"ALTER TABLE {qualified} ADD IF NOT EXISTS PARTITION (batch = {batch_id}) "
                  f"LOCATION '{location}/batch={batch_id:010d}'")
        return
    if spark.catalog.tableExists(f"{database}.{name}"):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {qualified}")
    else:
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}' "
                  f"COMMENT '{comment}' TBLPROPERTIES ({props})")


def described_tables(spark: SparkSession, names: list[tuple[str, str]]) -> DataFrame:
    """What a reader finds under each ``(database, table)``: comment, properties and number of rows."""
    found = []
    for database, name in names:
        properties = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{name}`").collect()}
        comment = spark.catalog.getTable(f"`{database}`.`{name}`").description
        found.append((database, name, comment, *(properties.get(p) for p in ("quality", "source_format", "model_role", "grain")),
                      spark.table(f"`{database}`.`{name}`").count()))
    return spark.createDataFrame(found, "schema_name string, table_name string, comment string, quality string, "
                                        "source_format string, model_role string, grain string, row_count bigint")
