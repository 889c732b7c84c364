"""Session-level helpers: where jobs keep their state, and joins with a checked small side."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows; otherwise the join shuffles.
BROADCAST_MAX_ROWS = 200_000


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state: the session's checkpoint directory.

    On a cluster this must be set (``spark.checkpoint.dir`` or ``setCheckpointDir``) to a
    folder every executor can reach. Only a local-mode session without one gets a fresh
    temporary folder, which then becomes its checkpoint directory.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            spark.sparkContext.setCheckpointDir(current)
            current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; feedledger keeps job state there"
        )
    local = tempfile.mkdtemp(prefix="feedledger-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    The small side is broadcast only after a row-count check proves it small; a larger one
    falls back to a shuffle join, which AQE may still turn into a broadcast at run time.
    """
    if is_small(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def materialize_small(df: DataFrame) -> DataFrame:
    """Compute a small derived frame once and cut its lineage (reliable checkpoint).

    Used for file-level frames (one row per landed file) that are derived from a pass over
    all records and then both size-checked and joined; without it each use re-runs that pass.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_landing_order(files: DataFrame) -> DataFrame:
    """Number landed files 1, 2, ... by ``landed_at``, then ``file_id``: column ``load_order``.

    The files are range-sorted across partitions and numbered with ``zipWithIndex``, so no
    single task sees the whole file list.
    """
    keyed = files.select("file_id", "landed_at").orderBy("landed_at", "file_id")
    spark = files.sparkSession
    numbered = keyed.rdd.zipWithIndex().map(lambda pair: (pair[0][0], pair[1] + 1))
    order = materialize_small(spark.createDataFrame(numbered, "file_id long, load_order long"))
    return join_small(files, order, "file_id")
