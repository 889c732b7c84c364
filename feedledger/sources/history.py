"""The append-only sample history and its load log, kept as Parquet under one folder.

Layout under ``root``::

    gen=00000/batch=<batch>/kind=rows/    samples stored by one load
    gen=00000/batch=<batch>/kind=counts/  that load's counts row
    gen=00001-<attempt>/_COMPLETE         a compacted generation, complete once the marker exists
    _staging/...                          work in progress, hidden from readers

A generation is one table partitioned by batch and kind, so Spark lists all batches at once,
with a job of its own if there are many, and reads only files of the kind asked for.

A load writes its rows and counts under ``_staging`` and publishes them with one directory
rename, so readers see the old history or the new one, never part of a batch. A batch name
can be published once: a rerun or retry of the same load finds it and stores nothing again.
Compaction writes a whole new generation and makes it current by creating its marker last.
One writer at a time is assumed.

A store can start from an existing history table (``base``); generation 0 reads it together
with the batches published on top of it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedledger import spec
from feedledger.sources.storage import FileSystem

_MARKER = "_COMPLETE"
_COMPACTED = "compacted"
QUARANTINE_SCHEMA = StructType().add("file_id", "long").add("record_no", "long").add("record", "string").add("reject_reason", "string")
_PARTITIONS = StructType().add("batch", "string").add("kind", "string")


def kind_dir(folder: str, kind: str) -> str:
    """Where the folder of a batch, staged or published, holds its rows, counts or rejects."""
    return f"{folder}/kind={kind}"


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], spec.HISTORY_SCHEMA)


def as_history(df: DataFrame) -> DataFrame:
    """The eight history columns, in order, with their stored types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.HISTORY_SCHEMA])


def scan_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain history table with the fixed schema; empty and typed when nothing is there."""
    fs = FileSystem(spark, path)
    if not fs.exists(path) or not [n for n in fs.list_names(path) if not n.startswith(("_", "."))]:
        return empty_history(spark)
    return spark.read.schema(spec.HISTORY_SCHEMA).parquet(path)


class HistoryStore:
    """An append-only history with atomic batch publishing and compaction."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.fs = FileSystem(spark, self.root)
        self._compacted_names: dict[str, set[str]] = {}

    # -- layout ---------------------------------------------------------------------------
    def _current(self) -> str:
        """The folder name of the newest complete generation."""
        names = [n for n in self.fs.list_names(self.root) if n.startswith("gen=")]
        complete = [n for n in names if self.fs.exists(f"{self.root}/{n}/{_MARKER}")]
        return max(complete, default="gen=00000")

    def _gen_dir(self) -> str:
        return f"{self.root}/{self._current()}"

    def current_generation(self) -> int:
        return int(self._current().removeprefix("gen=").split("-")[0])

    def _batch_dir(self, batch: str) -> str:
        return f"{self._gen_dir()}/batch={batch}"

    def _old_names(self) -> set[str]:
        """The batches that were compacted into the current generation, read once."""
        gen_dir = self._gen_dir()
        if gen_dir not in self._compacted_names:
            path = kind_dir(f"{gen_dir}/batch={_COMPACTED}", "names")
            names = self.spark.read.schema("name string").parquet(path).collect() if self.fs.exists(path) else []
            self._compacted_names = {gen_dir: {r["name"] for r in names}}
        return self._compacted_names[gen_dir]

    def batch_names(self) -> list[str]:
        """Every batch ever published, those that were compacted included."""
        folders = [n.removeprefix("batch=") for n in self.fs.list_names(self._gen_dir()) if n.startswith("batch=")]
        return sorted({n for n in folders if n != _COMPACTED} | self._old_names())

    def has_batch(self, batch: str) -> bool:
        return self.fs.exists(self._batch_dir(batch)) or batch in self._old_names()

    # -- reading --------------------------------------------------------------------------
    def read_parts(self, kind: str, schema: StructType) -> DataFrame | None:
        """What all batches hold of a kind; None if nothing was ever published."""
        gen_dir = self._gen_dir()
        if not self.fs.exists(gen_dir):
            return None
        parts = self.spark.read.schema(StructType([*schema.fields, *_PARTITIONS])).parquet(gen_dir)
        return parts.where(F.col("kind") == kind).select(*schema.names)

    def read_batch(self, batch: str) -> DataFrame:
        """The samples that one batch stored; none if it was compacted or stored nothing."""
        path = kind_dir(self._batch_dir(batch), "rows")
        return self.spark.read.schema(spec.HISTORY_SCHEMA).parquet(path) if self.fs.exists(path) else empty_history(self.spark)

    def read(self) -> DataFrame:
        """The stored samples: the base table (generation 0 only) plus every published batch."""
        parts = []
        if self.current_generation() == 0 and self.base is not None:
            parts.append(as_history(self.base))
        stored = self.read_parts("rows", spec.HISTORY_SCHEMA)
        if stored is not None:
            parts.append(stored)
        if not parts:
            return empty_history(self.spark)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def read_counts(self) -> DataFrame:
        counts = self.read_parts("counts", spec.COUNTS_SCHEMA)
        if counts is None:
            return self.spark.createDataFrame([], spec.COUNTS_SCHEMA)
        # A failed file that was loaded later has a row for each; only the load counts.
        loaded = counts.where(F.col("status") == spec.STATUS_LOADED).select("file_id")
        failed = F.col("status") == spec.STATUS_FAILED
        return counts.where(~failed).unionByName(counts.where(failed).join(loaded, "file_id", "left_anti").select(*counts.columns))

    def read_rejects(self) -> DataFrame:
        """Every record that published loads quarantined."""
        parts = self.read_parts("rejects", QUARANTINE_SCHEMA)
        return self.spark.createDataFrame([], QUARANTINE_SCHEMA) if parts is None else parts

    # -- writing --------------------------------------------------------------------------
    def staging_dir(self, batch: str) -> str:
        return f"{self.root}/_staging/{batch}-{uuid.uuid4().hex[:12]}"

    def stage(self, batch: str, rows: DataFrame | None) -> str:
        """A fresh staging folder for a batch, holding its rows if given (not yet visible).

        A batch without a folder for rows stores nothing; readers skip the missing folder.
        """
        staging = self.staging_dir(batch)
        if rows is None:
            self.fs.mkdirs(staging)
        else:
            as_history(rows).write.parquet(kind_dir(staging, "rows"))
        return staging

    def publish(self, staging: str, batch: str, counts: DataFrame | None = None) -> bool:
        """Make a staged batch visible with one rename; false if the batch was already published."""
        if counts is not None:
            counts.write.parquet(kind_dir(staging, "counts"))
        gen_dir = self._gen_dir()
        self.fs.mkdirs(gen_dir)
        target = self._batch_dir(batch)
        if self.has_batch(batch):
            self.fs.delete(staging)
            return False
        published = self.fs.rename(staging, target)
        if not published:
            self.fs.delete(staging)
        return published

    def discard(self, staging: str) -> None:
        """Drop a staged batch this run wrote and will not publish."""
        self.fs.delete(staging)

    def append(self, rows: DataFrame, batch: str, counts: DataFrame | None = None) -> bool:
        """Stage and publish ``rows`` as one batch; false if ``batch`` was already published."""
        if self.has_batch(batch):
            return False
        return self.publish(self.stage(batch, rows), batch, counts)

    def compact(self, rows_per_file: int = 4_000_000) -> int:
        """Rewrite the current history into a new generation of fewer, larger files.

        Rows are range-partitioned on poll time, county and the rest of the key, so the files'
        min/max statistics prune scans and a load or county with most rows is spread over files.
        Counts, rejects and batch names move along. Every attempt writes a folder of its own, which
        becomes current only when its marker is written; until then, and after a stop, readers keep
        reading the old generation. Returns the new generation.
        """
        return self.replace(self.read(), self.read_counts(), self.read_rejects(), self.batch_names(), rows_per_file)

    def replace(self, rows: DataFrame, counts: DataFrame, rejects: DataFrame, names: Iterable[str], rows_per_file: int = 4_000_000) -> int:
        """Write a new generation and make it current in one step. ``names`` are the batches it stands for."""
        n_rows = rows.count()
        n_files = max(1, -(-n_rows // rows_per_file))
        new_gen = self.current_generation() + 1
        staging = self.staging_dir("compacted")
        (
            rows.repartitionByRange(n_files, spec.POLL, spec.COUNTY, *[c for c in spec.KEY if c != spec.COUNTY])
            .sortWithinPartitions(spec.POLL, *spec.SERIES)
            .write.parquet(kind_dir(staging, "rows"))
        )
        counts.write.parquet(kind_dir(staging, "counts"))
        rejects.write.parquet(kind_dir(staging, "rejects"))
        self.spark.createDataFrame([(n,) for n in sorted(names)], "name string").coalesce(1).write.parquet(kind_dir(staging, "names"))
        gen_dir = f"{self.root}/gen={new_gen:05d}-{uuid.uuid4().hex[:12]}"
        self.fs.mkdirs(gen_dir)
        if not self.fs.rename(staging, f"{gen_dir}/batch={_COMPACTED}"):
            raise OSError(f"could not publish the compacted history in {gen_dir}")
        self.fs.create_marker(f"{gen_dir}/{_MARKER}")
        return new_gen
