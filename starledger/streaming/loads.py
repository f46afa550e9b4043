"""Continuous loads: manifest entries and sheet rows arrive as files, in any
order, and end in the same warehouse as the batch load.

Two Structured Streaming queries (one for manifest entries, one for sheet
rows) write every micro-batch to a staging table in the warehouse. A replayed
micro-batch rewrites its own folder, and the streams' checkpoints record
progress, so a stop and restart neither loses nor repeats an arrival. Entries
are staged first, so that rows can be laid out by their run; only rows that
arrive before their entry lie apart. A commit reads the rows of its own runs and
those few.

Runs are committed from the staged data by ``StarLoader`` under one load id, and
may be committed while their rows still arrive: when entries or rows of a run
arrive after it was committed, the next commit loads the run again and replaces
its facts. What each run's last commit had seen is recorded, so a commit does
only what is new, and repeating one is a no-op.

Members that the stream adds are numbered as they arrive. ``commit_all``, once
everything is in, numbers them in order of first appearance, which makes the
final IDs independent of the order of arrival; facts always name a stored member.
``commit_closed`` and ``commit_ready`` commit only runs whose fetches have ended:
by a per-run ``session_window`` over fetch times under a watermark, or by their
distance from the newest fetch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from starledger.session import ensure_checkpoint_dir
from starledger.sinks.tables import ParquetTable
from starledger.sinks.warehouse import SUBJECTS, StarLoader, Warehouse

MANIFEST_SCHEMA = StructType([
    StructField("src_id", LongType()), StructField("run_id", LongType()), StructField("uri", StringType()),
    StructField("Branch_ID", IntegerType()), StructField("kind", StringType()),
    StructField("fetched_at", TimestampNTZType()), StructField("http_status", IntegerType()),
    StructField("content_type", StringType()), StructField("n_bytes", LongType()),
    StructField("sheets", ArrayType(StringType())),
])
ROWS_SCHEMA = StructType([
    StructField("src_id", LongType()), StructField("sheet_no", IntegerType()), StructField("row_no", LongType()),
    StructField("cells", ArrayType(StringType())),
])

# What a run's commit had seen: its latest micro-batches of entries and rows.
COMMITS_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("entries_epoch", LongType()), StructField("rows_epoch", LongType()),
    StructField("final", BooleanType()),
])


# Runs that a commit picks by name; one with more reads from its first to its last.
NAMED_RUNS = 100


class StreamLoad:
    """A continuous load of one kind into ``warehouse``.

    ``manifest_dir`` and ``rows_dir`` are folders where Parquet files of
    manifest entries and sheet rows arrive; ``progress_dir`` holds the
    streams' checkpoints and must survive restarts.
    """

    def __init__(self, spark: SparkSession, warehouse: Warehouse, kind: str, manifest_dir: str, rows_dir: str,
                 progress_dir: str, name: str | None = None, files_per_trigger: int | None = None):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.wh = warehouse
        self.kind = kind
        self.manifest_dir = manifest_dir
        self.rows_dir = rows_dir
        self.progress_dir = progress_dir.rstrip("/")
        self.name = name or f"stream-{kind}"
        self.files_per_trigger = files_per_trigger
        root = warehouse.root
        self.staged_manifest = ParquetTable(
            spark, f"{root}/staging_{self.name}_manifest", _with_epoch(MANIFEST_SCHEMA), ["epoch"]
        )
        laid_out = StructType([*_with_epoch(ROWS_SCHEMA).fields, StructField("run_id", LongType())])
        self.staged_rows = ParquetTable(spark, f"{root}/staging_{self.name}_rows", laid_out, ["epoch"])
        # Which files had rows in which micro-batch: all that is needed to see news.
        arrived = StructType([StructField("src_id", LongType()), StructField("epoch", LongType())])
        self.arrivals = ParquetTable(spark, f"{root}/arrivals_{self.name}", arrived, ["epoch"])
        self.commits = ParquetTable(spark, f"{root}/commits_{self.name}", COMMITS_SCHEMA)
        self._last: tuple[DataFrame, StarLoader] | None = None

    def _stream(self, source_dir: str, schema: StructType, stage: Callable[[DataFrame, int], None], tag: str) -> None:
        reader = self.spark.readStream.schema(schema)
        if self.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        query = (
            reader.parquet(source_dir).writeStream.foreachBatch(stage)
            .option("checkpointLocation", f"{self.progress_dir}/{tag}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _stage_entries(self, batch: DataFrame, epoch_id: int) -> None:
        self.staged_manifest.replace_whole(batch, epoch_id)

    def _stage_rows(self, batch: DataFrame, epoch_id: int) -> None:
        runs = self.staged_manifest.read().groupBy("src_id").agg(F.min("run_id").alias("run_id"))
        # Sorted, so that a reader of some runs skips the pages of all others. A folder
        # for each run would mean as many files in every micro-batch as it has runs.
        self.staged_rows.replace_whole(batch.join(runs, "src_id", "left").sortWithinPartitions("run_id"), epoch_id)
        self.arrivals.replace_whole(self.staged_rows.read_whole(epoch_id).select("src_id").distinct(), epoch_id)

    def ingest(self) -> None:
        """Stage everything that has arrived since the last call (or since the
        saved progress after a restart), then return."""
        self._stream(self.manifest_dir, MANIFEST_SCHEMA, self._stage_entries, "manifest")
        self._stream(self.rows_dir, ROWS_SCHEMA, self._stage_rows, "rows")

    def rows_of(self, runs: DataFrame | None) -> DataFrame:
        """The staged rows of some runs (all by default), and of files whose
        entry came after them."""
        rows = self.staged_rows.read()
        named = [] if runs is None else [r.run_id for r in runs.select("run_id").limit(NAMED_RUNS + 1).collect()]
        if named:
            own = F.col("run_id").isin(*named)
            if len(named) > NAMED_RUNS:
                own = F.col("run_id").between(*runs.agg(F.min("run_id"), F.max("run_id")).first())
            rows = rows.filter(own | F.col("run_id").isNull())
        return rows.drop("epoch", "run_id")

    def _loader(self, runs: DataFrame) -> StarLoader:
        """A loader of ``runs`` as they have arrived (see ``_arrived``). A commit of
        the same arrivals as the last one gets the same loader, which has their rows
        parsed."""
        if self._last is not None:
            seen, loader = self._last
            if runs.exceptAll(seen).isEmpty() and seen.exceptAll(runs).isEmpty():
                return loader
            self._forget()
        manifest = self.staged_manifest.read().drop("epoch").dropDuplicates(["src_id"]).join(runs.select("run_id"), "run_id", "left_semi")
        self._last = runs, StarLoader(self.wh, SUBJECTS[self.kind], manifest, self.rows_of(runs), keep_parsed=True)
        return self._last[1]

    def _forget(self) -> None:
        self._last[1].drop_parsed()
        self._last = None

    def _arrived(self) -> DataFrame:
        """Each run's latest micro-batch of entries and of rows."""
        entries = self.staged_manifest.read().filter(F.col("kind") == self.kind)
        rows = self.arrivals.read().groupBy("src_id").agg(F.max("epoch").alias("rows_epoch"))
        per_file = entries.groupBy("src_id", "run_id").agg(F.max("epoch").alias("entries_epoch")).join(rows, "src_id", "left")
        return per_file.groupBy("run_id").agg(
            F.max("entries_epoch").alias("entries_epoch"), F.coalesce(F.max("rows_epoch"), F.lit(-1)).cast("long").alias("rows_epoch")
        )

    def commit_arrived(self, upto_run: int | None = None, stop_after_dimensions: bool = False) -> None:
        """Load every run (up to ``upto_run``) of which something has arrived
        since it was last committed."""
        seen = self.commits.read().groupBy("run_id").agg(
            F.max("entries_epoch").alias("_entries"), F.max("rows_epoch").alias("_rows")
        )
        news = F.col("_entries").isNull() | (F.col("entries_epoch") > F.col("_entries")) | (F.col("rows_epoch") > F.col("_rows"))
        runs = self._arrived().join(seen, "run_id", "left").filter(news).drop("_entries", "_rows")
        if upto_run is not None:
            runs = runs.filter(F.col("run_id") <= upto_run)
        runs = runs.checkpoint()
        if not runs.isEmpty():
            self._loader(runs).reload(self.name, runs, stop_after_dimensions)
            self.commits.append(runs.withColumn("final", F.lit(False)))

    def commit_all(self, stop_after_dimensions: bool = False) -> None:
        """Commit every staged run and give the stream's members their final
        IDs (all arrivals are in)."""
        runs = self._arrived().checkpoint()
        done = self.commits.read().filter("final").select("run_id", "entries_epoch", "rows_epoch")
        if runs.join(done, runs.columns, "left_anti").isEmpty():
            return
        self._loader(runs).reload(self.name, None, stop_after_dimensions)
        self.commits.append(runs.withColumn("final", F.lit(True)))
        self._forget()

    def commit_closed(self, gap: str = "1 hour", delay: str = "1 hour") -> None:
        """Commit, in run order, the runs whose fetch sessions have closed
        (see ``closed_runs``); the closed runs are recorded by their own
        stream, so a restart resumes from its saved progress."""
        closed_table = ParquetTable(
            self.spark, f"{self.wh.root}/closed_{self.name}",
            StructType([StructField("run_id", LongType()), StructField("entries", LongType()),
                        StructField("last_fetch", TimestampNTZType()), StructField("epoch", LongType())]),
            ["epoch"],
        )

        def record(batch: DataFrame, epoch_id: int) -> None:
            closed_table.replace_partitions(batch.withColumn("epoch", F.lit(epoch_id).cast("long")))

        query = (
            closed_runs(self.spark, self.manifest_dir, self.kind, gap, delay)
            .writeStream.outputMode("append").foreachBatch(record)
            .option("checkpointLocation", f"{self.progress_dir}/closed")
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()
        staged = self.staged_manifest.read().filter(F.col("kind") == self.kind).select("run_id").distinct()
        still_open = staged.join(closed_table.read().select("run_id"), "run_id", "left_anti")
        first_open = still_open.agg(F.min("run_id")).first()[0]
        self.commit_arrived(None if first_open is None else first_open - 1)

    def commit_ready(self, delay: dt.timedelta) -> None:
        """Commit, in run order, the runs whose last fetch is older than the
        newest fetch seen by more than ``delay``."""
        staged = self.staged_manifest.read().filter(F.col("kind") == self.kind)
        newest = staged.agg(F.max("fetched_at")).first()[0]
        if newest is None:
            return
        cutoff = newest - delay
        per_run = staged.groupBy("run_id").agg(F.max("fetched_at").alias("last"))
        open_runs = per_run.filter(F.col("last") >= F.lit(cutoff))
        first_open = open_runs.agg(F.min("run_id")).first()[0]
        self.commit_arrived(None if first_open is None else first_open - 1)


def closed_runs(spark: SparkSession, manifest_dir: str, kind: str, gap: str, delay: str) -> DataFrame:
    """A streaming DataFrame of runs whose manifest entries have stopped
    arriving: each run's fetch times form a session window that closes once
    no fetch follows within ``gap`` and the watermark (``delay`` behind the
    newest fetch seen) has passed it. In append mode a run is emitted once,
    when its session closes, with its entry count and last fetch."""
    entries = spark.readStream.schema(MANIFEST_SCHEMA).parquet(manifest_dir)
    fetched = entries.filter(F.col("kind") == kind).withColumn("_fetched", F.col("fetched_at").cast("timestamp"))
    return (
        fetched.withWatermark("_fetched", delay)
        .groupBy("run_id", F.session_window("_fetched", gap))
        .agg(F.count(F.lit(1)).alias("entries"), F.max("fetched_at").alias("last_fetch"))
        .select("run_id", "entries", "last_fetch")
    )


def _with_epoch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("epoch", LongType())])
