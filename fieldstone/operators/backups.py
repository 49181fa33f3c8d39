"""Backups of a growing table that store only what changed.

The table is divided into chunks by an expression of its rows, such as the month they were created in.
A backup compares each chunk's row count and checksum with the last backup and writes the chunks that
differ; its manifest says for every chunk which run wrote it. The manifest is written last, so a backup
that was interrupted does not exist. A restore reads one manifest and the chunks it names.

Deleting an expired backup hides its manifest, and removes the chunks that no other backup names if this
object wrote them. Chunks of earlier runs stay for whoever manages the storage. One writer at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstone.operators.dedup import row_text
from fieldstone.operators.snapshots import SnapshotError
from fieldstone.session import checkpoint_dir, store_path
from fieldstone.sources.store import replace_table, run_id

MANIFEST = "chunk string, row_count bigint, checksum decimal(38,0), run string"
NOTE = "at string, run string"
STAMP = "%Y%m%dT%H%M%SZ"
UTC = dt.timezone.utc


def _stamp(at: dt.datetime) -> str:
    return at.astimezone(UTC).strftime(STAMP)


class Backups:
    """The backups of one table under ``name``; ``chunk`` is a text column that says where a row belongs."""

    def __init__(self, spark: SparkSession, name: str, chunk: Column, keep: dt.timedelta = dt.timedelta(days=7)):
        checkpoint_dir(spark)
        self.spark, self.keep, self.root = spark, keep, store_path(spark, "backups", name)
        self.chunk = F.concat(F.lit("of-"), F.coalesce(chunk, F.lit("none")))
        self._written: set[str] = set()

    def _noted(self, folder: str) -> dict[str, str]:
        """The run of each backup that was made, or deleted, by its time."""
        try:
            return dict(self.spark.read.schema(NOTE).json(f"{self.root}/{folder}").collect())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}

    def _note(self, folder: str, at: dt.datetime, run: str) -> None:
        self.spark.createDataFrame([(_stamp(at), run)], NOTE).coalesce(1).write.mode("append").json(f"{self.root}/{folder}")

    def kept(self) -> dict[dt.datetime, str]:
        """The backups that can be restored, oldest first, and the run that made each."""
        deleted = self._noted("deleted")
        return {dt.datetime.strptime(at, STAMP).replace(tzinfo=UTC): run for at, run in sorted(self._noted("made").items()) if at not in deleted}

    def _manifests(self, *runs: str) -> DataFrame:
        return self.spark.read.schema(MANIFEST).json([f"{self.root}/manifests/{run}" for run in runs])

    def back_up(self, table: DataFrame, at: dt.datetime) -> int:
        """Back ``table`` up as it is at the time ``at``; returns how many chunks were written. Nothing happens if that backup exists."""
        earlier = self.kept()
        if at in earlier:
            return 0
        run, dealt = run_id(), table.withColumn("_chunk", self.chunk)
        hashed = F.xxhash64(row_text(*(F.col(f"`{c}`") for c in table.columns))).cast("decimal(38,0)")
        now = dealt.groupBy(F.col("_chunk").alias("chunk")).agg(F.count("*").alias("row_count"), F.sum(hashed).alias("checksum"))
        manifest = now.withColumn("run", F.lit(run))
        if earlier:
            same = ["chunk", "row_count", "checksum"]
            manifest = now.join(self._manifests(list(earlier.values())[-1]), same, "left").withColumn("run", F.coalesce("run", F.lit(run)))
        manifest = manifest.checkpoint(eager=True)
        changed = manifest.where(F.col("run") == run).select(F.col("chunk").alias("_chunk"))
        written = changed.count()
        if written:
            dealt.join(changed, "_chunk", "left_semi").hint("rebalance", "_chunk").write.partitionBy("_chunk").parquet(f"{self.root}/data/run={run}")
            self._written.add(run)
        manifest.coalesce(1).write.json(f"{self.root}/manifests/{run}")
        self._note("made", at, run)
        return written

    def delete_expired(self, now: dt.datetime) -> list[dt.datetime]:
        """Delete the backups that are as old as they may get; returns which."""
        every = self.kept()
        old = {at: run for at, run in every.items() if at + self.keep <= now}
        for at, run in old.items():
            self._note("deleted", at, run)
        left = [run for at, run in every.items() if at not in old]
        if old and self._written:
            unused = self._manifests(*old.values()).where(F.col("run").isin(list(self._written))).select("run", "chunk").distinct()
            for row in (unused.join(self._manifests(*left), ["run", "chunk"], "left_anti") if left else unused).collect():
                self._remove(f"{self.root}/data/run={row['run']}/_chunk={row['chunk']}")
        return list(old)

    def _remove(self, folder: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def restore(self, at: dt.datetime, destination: str, space: str = "default") -> DataFrame:
        """Restore the backup made at ``at`` as table ``destination``, if all its rows are there."""
        run = self.kept().get(at)
        if run is None:
            raise SnapshotError(f"there is no backup of {at}")
        manifest = self._manifests(run)
        runs = [f"{self.root}/data/run={row['run']}" for row in manifest.select("run").distinct().collect()]
        rows = manifest.agg(F.coalesce(F.sum("row_count"), F.lit(0))).first()[0]
        if not runs:
            raise SnapshotError(f"the backup of {at} is of an empty table")
        stored = self.spark.read.option("basePath", f"{self.root}/data").parquet(*runs)
        wanted = manifest.select("run", F.col("chunk").alias("_chunk"))
        copy = stored.join(wanted, ["run", "_chunk"], "left_semi").drop("run", "_chunk")
        found = copy.count()
        if found != rows:
            raise SnapshotError(f"the backup of {at} holds {found} rows instead of {rows}")
        return replace_table(self.spark, copy, destination, space)
