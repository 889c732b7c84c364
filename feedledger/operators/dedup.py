"""First write wins: choosing the first sample per key, and comparing batches with history.

"First" follows batch order: files in landing order (``load_order``), then ``record_no``
within a file. The choice is a grouped ``min_by`` on that order rather than a window, so no
task holds or sorts all rows of a key. Over many files, samples are dealt by key to tasks of
bounded size before they are grouped.

The order is packed into one ``long`` (``load_order * 2^32 + record_no``) so the aggregate
stays a ``HashAggregate``; when the data would not fit that packing, an exact struct order
is used instead (planned as a sort-based aggregate).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger import spec
from feedledger.session import BROADCAST_MAX_ROWS, join_small

# Samples that one task groups or joins at most, as far as their keys differ.
ROWS_PER_TASK = 500_000
_RECORD_BITS = 32
_MAX_RECORD_NO = (1 << _RECORD_BITS) - 1
_MAX_LOAD_ORDER = (1 << (63 - _RECORD_BITS)) - 1


def packed_order_fits(records: DataFrame, n_files: int) -> bool:
    """True when every ``record_no`` and the file count fit the packed batch order."""
    bounds = records.agg(F.min("record_no").alias("lo"), F.max("record_no").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return True
    return lo >= 0 and hi <= _MAX_RECORD_NO and n_files <= _MAX_LOAD_ORDER


def batch_order(packed: bool) -> Column:
    """The batch order of a sample row: landing order of its file, then its record number."""
    if packed:
        return F.col("load_order") * F.lit(1 << _RECORD_BITS) + F.col("record_no")
    return F.struct(F.col("load_order"), F.col("record_no"))


def first_per_key(samples: DataFrame, order: Column, keys: list[str] = spec.KEY) -> DataFrame:
    """One row per key: the earliest row in ``order``, all its other columns unchanged."""
    payload = [c for c in samples.columns if c not in keys and c != "_order"]
    ordered = samples.withColumn("_order", order)
    picked = ordered.groupBy(*keys).agg(*[F.min_by(c, "_order").alias(c) for c in payload])
    return picked.select(*samples.columns)


def first_of_files(samples: DataFrame, numbered: DataFrame, packed: bool, n_rows: int) -> DataFrame:
    """:func:`first_per_key` over landed files, ``numbered`` in landing order.

    A file rarely repeats a key, so a task that reads part of one finds next to nothing to combine,
    but would hold all its keys in memory. Samples, ``n_rows`` at most, are therefore dealt first.

    A packed order already tells a row's file and record number, and the file its poll time. Only
    the order, the value and the update time are aggregated and shuffled with the key then.
    """
    order = batch_order(packed)
    if not packed:
        return first_per_key(dealt(samples, spec.KEY, n_rows), order)
    values = [F.min_by(c, "_order").alias(c) for c in (spec.VALUE, spec.UPDATED)]
    picked = dealt(samples.select(*spec.KEY, spec.VALUE, spec.UPDATED, order.alias("_order")), spec.KEY, n_rows).groupBy(*spec.KEY)
    placed = picked.agg(F.min("_order").alias("_order"), *values).select(
        "*",
        F.shiftright("_order", _RECORD_BITS).alias("load_order"),
        F.col("_order").bitwiseAND(F.lit(_MAX_RECORD_NO)).alias("record_no"),
    )
    files = numbered.select("load_order", "file_id", F.col(spec.POLL).cast("long").alias(spec.POLL))
    return join_small(placed, files.dropDuplicates(["load_order"]), "load_order", "left").select(*samples.columns)


def dealt(samples: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """Shuffle ``samples`` by ``keys`` to so many tasks that each gets a bounded share of ``n_rows``.

    Grouping by these and further columns, and joins on ``keys``, then need no other shuffle. This
    suits rows that are nearly all different, which can't be combined before a shuffle.
    """
    tasks = -(-n_rows // ROWS_PER_TASK)
    if tasks > int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return samples.repartition(tasks, *keys)
    return samples.repartition(*keys)


def first_in_file(samples: DataFrame) -> DataFrame:
    """Per file, the first row of each key by ``record_no``, with ``n_copies`` rows seen."""
    payload = [c for c in samples.columns if c not in spec.KEY and c not in ("file_id",)]
    picked = samples.groupBy("file_id", *spec.KEY).agg(
        *[F.min_by(c, "record_no").alias(c) for c in payload if c != "record_no"],
        F.min("record_no").alias("record_no"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    return picked


def new_rows(batch: DataFrame, history: DataFrame, most_rows: int | None = None) -> DataFrame:
    """Batch rows whose five-column key is not stored; stored keys drop whatever their values.

    ``most_rows`` says how many rows the batch has at most. If they are few, their keys are sent to
    the history, which stays where it is: only stored keys that the batch also has come back. A
    larger batch, or one of unknown size, is shuffled together with the history's keys.
    """
    keys = history.select(*spec.KEY)
    if most_rows is not None and most_rows <= BROADCAST_MAX_ROWS:
        found = keys.join(F.broadcast(batch.select(*spec.KEY)), spec.KEY, "left_semi")
        # The history has each key once, so no more come back than were sent.
        return batch.join(F.broadcast(found), spec.KEY, "left_anti").select(*batch.columns)
    return batch.join(keys, spec.KEY, "left_anti").select(*batch.columns)


def first_unstored(samples: DataFrame, stored: DataFrame, *apart: str) -> DataFrame:
    """The first row by ``record_no`` of each key that isn't among the ``stored`` keys.

    Samples and stored keys are grouped together, which takes one shuffle and no sort. Rows without
    a key differ in the columns ``apart`` and are all kept.
    """
    payload = [c for c in samples.columns if c not in (*spec.KEY, *apart, "record_no")]
    both = samples.unionByName(stored.select(*spec.KEY), allowMissingColumns=True)
    picked = both.groupBy(*spec.KEY, *apart).agg(
        *[F.min_by(c, "record_no").alias(c) for c in payload], F.count_if(F.col("record_no").isNull()).alias("_stored")
    )
    return picked.where("_stored = 0").drop("_stored")


def already_stored(samples: DataFrame, history: DataFrame) -> DataFrame:
    """Incoming rows whose key is stored, beside the stored row; ``same_value`` compares them."""
    stored = history.select(
        *spec.KEY,
        F.col(spec.VALUE).alias("stored_concentration"),
        F.col(spec.UPDATED).alias("stored_date_updated"),
        F.col(spec.POLL).alias("stored_poll_timestamp"),
    )
    joined = samples.join(stored, spec.KEY, "inner")
    same = (
        ~F.isnan(F.col(spec.VALUE))
        & ~F.isnan(F.col("stored_concentration"))
        & (F.col(spec.VALUE) == F.col("stored_concentration"))
    )
    return joined.select(
        "file_id",
        "record_no",
        *spec.KEY,
        F.col(spec.VALUE).alias("incoming_concentration"),
        "stored_concentration",
        F.col(spec.UPDATED).alias("incoming_date_updated"),
        "stored_date_updated",
        "stored_poll_timestamp",
        same.alias("same_value"),
    )


def values_differ(a: Column, b: Column) -> Column:
    """True when two concentrations differ; a NaN differs from every value, itself included."""
    return F.isnan(a) | F.isnan(b) | (a != b)


def batch_duplicates(valid: DataFrame) -> DataFrame:
    """Keys found on two or more valid records of one file, and whether the copies agree."""
    grouped = valid.groupBy("file_id", *spec.KEY).agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min("record_no").alias("first_record_no"),
        F.count_if(F.isnan(spec.VALUE)).alias("_nan"),
        F.min(spec.VALUE).alias("_lo"),
        F.max(spec.VALUE).alias("_hi"),
    )
    return grouped.filter(F.col("n_copies") >= 2).select(
        "file_id",
        *spec.KEY,
        "n_copies",
        "first_record_no",
        ((F.col("_nan") == 0) & (F.col("_lo") == F.col("_hi"))).alias("values_agree"),
    )


def merge_histories(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row per key of either history: the row stored first, ``a``'s on equal poll times.

    Rows are never combined field by field. Poll times are epoch seconds, so the poll time and
    the side fit one packed ``long`` order and the choice is a hash aggregate.
    """
    tagged = a.select(*spec.HISTORY_COLUMNS, F.lit(0).alias("_side")).unionByName(
        b.select(*spec.HISTORY_COLUMNS, F.lit(1).alias("_side"))
    )
    order = F.col(spec.POLL) * F.lit(2) + F.col("_side")
    ordered = tagged.withColumn("_order", order)
    payload = [c for c in spec.HISTORY_COLUMNS if c not in spec.KEY]
    picked = ordered.groupBy(*spec.KEY).agg(*[F.min_by(c, "_order").alias(c) for c in payload])
    return picked.select(*spec.HISTORY_COLUMNS)
