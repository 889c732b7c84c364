"""Checks and summaries over the history and the landed files.

All of them are grouped aggregates or keyed joins; the ones over landed files compare files
of one feed in landing order with a window partitioned by feed, over file metadata only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedledger import spec
from feedledger.functions import csv_text
from feedledger.operators import dedup
from feedledger.session import join_small, materialize_small


def check_constraints(history: DataFrame) -> DataFrame:
    """Ten checks of the stored history: a null count per column, NaN values, repeated keys."""
    null_counts = [
        F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in spec.HISTORY_COLUMNS
    ]
    per_row = history.agg(*null_counts, F.count_if(F.isnan(spec.VALUE)).alias("nan_concentration"))
    repeated = (
        history.groupBy(*spec.KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .agg(F.count(F.lit(1)).alias("duplicate_key"))
    )
    names = [f"null_{c}" for c in spec.HISTORY_COLUMNS] + ["nan_concentration"]
    stacked = per_row.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("violations"))
                    for n in names
                ]
            )
        ).alias("c")
    ).select("c.check_name", "c.violations")
    keyed = repeated.select(
        F.lit("duplicate_key").alias("check_name"), F.col("duplicate_key").cast("long").alias("violations")
    )
    checks = stacked.unionByName(keyed)
    return checks.select("check_name", "violations", (F.col("violations") == 0).alias("passed"))


def failed_checks(rows: DataFrame, skip: tuple[str, ...] = ()) -> list[str]:
    """Names of the history checks that ``rows`` violate (ten rows are gathered, no more)."""
    checks = check_constraints(rows).filter(~F.col("passed"))
    return [r["check_name"] for r in checks.collect() if r["check_name"] not in skip]


def recent_rows(history: DataFrame, since_poll: int, since_updated_epoch_seconds: int) -> DataFrame:
    """Stored rows polled or published at or after the given instants (bounds inclusive)."""
    since_updated = F.timestamp_seconds(F.lit(since_updated_epoch_seconds))
    polled = F.col(spec.POLL) >= F.lit(since_poll)
    updated = F.col(spec.UPDATED) >= since_updated
    return history.filter(polled | updated).select(
        *spec.HISTORY_COLUMNS, polled.alias("polled_recently"), updated.alias("updated_recently")
    )


def inserts_per_poll(history: DataFrame) -> DataFrame:
    """What each past load stored: rows, series and date range per poll time."""
    return history.groupBy(spec.POLL).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(spec.COUNTY, spec.PATHOGEN).alias("n_series"),
        F.min(spec.DATE).alias("min_collection_date"),
        F.max(spec.DATE).alias("max_collection_date"),
        F.max(spec.UPDATED).alias("max_date_updated"),
    )


def series_catalog(history: DataFrame) -> DataFrame:
    """Every stored county and pathogen series with its size, sites, genes and date range."""
    return history.groupBy(*spec.SERIES).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_distinct(spec.SITE).alias("n_sites"),
        F.count_distinct(spec.GENE).alias("n_genes"),
        F.min(spec.DATE).alias("first_date"),
        F.max(spec.DATE).alias("last_date"),
    )


def normal_form(text) -> F.Column:
    """Text without surrounding Unicode white space, lower-cased."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def case_variant_series(history: DataFrame) -> DataFrame:
    """County or pathogen texts that differ only by case or surrounding white space."""
    series = history.groupBy(*spec.SERIES).agg(F.count(F.lit(1)).alias("n"))
    both = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_text")) for c in spec.SERIES))
    texts = series.select(F.explode(both).alias("text"), "n").groupBy("text.column_name", "text.stored_text").agg(F.sum("n").alias("n_rows"))
    named = texts.withColumn("normal_form", normal_form(F.col("stored_text")))
    alike = Window.partitionBy("column_name", "normal_form")
    counted = named.withColumn("n_variants", F.count(F.lit(1)).over(alike)).where("n_variants >= 2")
    return counted.select("column_name", "stored_text", "normal_form", "n_rows", "n_variants")


def reporting_delay(history: DataFrame) -> DataFrame:
    """Days from collection to the storing poll (its UTC date), per county, site and pathogen."""
    poll_day = F.floor(F.col(spec.POLL) / 86400).cast("int")
    delay = (poll_day - F.unix_date(F.col(spec.DATE))).cast("int")
    grouped = history.select(spec.COUNTY, spec.SITE, spec.PATHOGEN, delay.alias("delay")).groupBy(
        spec.COUNTY, spec.SITE, spec.PATHOGEN
    )
    return grouped.agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").cast("int").alias("median_delay"),
    )


def late_rows(new_samples: DataFrame, history: DataFrame) -> DataFrame:
    """New samples older than the newest stored date of their site and gene-target series."""
    newest = history.groupBy(*spec.SITE_SERIES).agg(F.max(spec.DATE).alias("max_stored_date"))
    joined = new_samples.join(newest, spec.SITE_SERIES)
    return joined.filter(F.col(spec.DATE) < F.col("max_stored_date")).select(
        *spec.KEY,
        "file_id",
        "max_stored_date",
        F.datediff("max_stored_date", spec.DATE).cast("int").alias("days_late"),
    )


def revised_values(firsts_per_file: DataFrame, history: DataFrame) -> DataFrame:
    """Republished samples whose value differs from the stored one (not applied)."""
    stored = history.select(*spec.KEY, F.col(spec.VALUE).alias("stored_value"))
    joined = firsts_per_file.join(stored, spec.KEY)
    published = F.col(spec.VALUE)
    differs = dedup.values_differ(published, F.col("stored_value"))
    relative = F.when(
        (F.col("stored_value") != 0) & ~F.isnan(published),
        (published - F.col("stored_value")) / F.col("stored_value"),
    )
    return joined.filter(differs).select(
        *spec.KEY,
        "file_id",
        "stored_value",
        published.alias("published_value"),
        relative.alias("relative_change"),
    )


def _feed_window() -> Window:
    return Window.partitionBy("feed_id").orderBy("landed_at", "file_id")


def snapshot_diff(files: DataFrame, firsts_per_file: DataFrame) -> DataFrame:
    """Samples added, removed, changed and unchanged between consecutive readable snapshots.

    Each file's sample set is relabelled with the id of the next compared file of its feed, and
    one full outer join on (file, key) compares every consecutive pair at once. ``firsts_per_file``
    is read three times, so it should come from a written table.
    """
    compared_ids = firsts_per_file.select("file_id").distinct()
    compared = files.select("file_id", "feed_id", "landed_at").join(compared_ids, "file_id", "left_semi")
    chained = compared.select(
        "file_id", "feed_id", F.lag("file_id").over(_feed_window()).alias("previous_file_id")
    )
    pairs = materialize_small(chained.filter(F.col("previous_file_id").isNotNull()))
    current = firsts_per_file.select("file_id", *spec.KEY, F.col(spec.VALUE).alias("v_now"))
    previous = join_small(
        firsts_per_file.select(F.col("file_id").alias("previous_file_id"), *spec.KEY, F.col(spec.VALUE).alias("v_before")),
        pairs.select("file_id", "previous_file_id"),
        "previous_file_id",
    ).drop("previous_file_id")
    current = join_small(current, pairs.select("file_id"), "file_id", "left_semi")
    current = dedup.dealt(current, ["file_id", *spec.KEY], firsts_per_file.count())
    both = current.join(previous, ["file_id", *spec.KEY], "full_outer")
    tallies = both.groupBy("file_id").agg(
        F.count_if(F.col("v_before").isNull()).alias("added"),
        F.count_if(F.col("v_now").isNull()).alias("removed"),
        F.count_if(
            F.col("v_now").isNotNull() & F.col("v_before").isNotNull()
            & dedup.values_differ(F.col("v_now"), F.col("v_before"))
        ).alias("changed"),
        F.count_if(
            F.col("v_now").isNotNull() & F.col("v_before").isNotNull()
            & ~dedup.values_differ(F.col("v_now"), F.col("v_before"))
        ).alias("unchanged"),
    )
    out = pairs.join(tallies, "file_id", "left")
    return out.select(
        "file_id",
        "feed_id",
        "previous_file_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("added", "removed", "changed", "unchanged")],
    )


def late_files(files: DataFrame) -> DataFrame:
    """Files that landed after a file of their feed that was polled later."""
    earlier = _feed_window().rowsBetween(Window.unboundedPreceding, -1)
    with_max = files.select(
        "file_id", "feed_id", "poll_timestamp", F.max("poll_timestamp").over(earlier).alias("max_earlier_poll")
    )
    return with_max.filter(F.col("poll_timestamp") < F.col("max_earlier_poll")).select(
        "file_id",
        "feed_id",
        "poll_timestamp",
        "max_earlier_poll",
        (F.col("max_earlier_poll") - F.col("poll_timestamp")).alias("lag_seconds"),
    )


def header_drift(files: DataFrame) -> DataFrame:
    """Whether each file's column layout differs from the previous file of its feed."""
    names = F.coalesce(csv_text.header_names(F.col("header")), F.array().cast("array<string>"))
    with_names = files.select("file_id", "feed_id", "landed_at", names.alias("names"))
    window = _feed_window()
    chained = with_names.select(
        "file_id",
        "feed_id",
        "names",
        F.lag("file_id").over(window).alias("previous_file_id"),
        F.lag("names").over(window).alias("previous_names"),
    )
    first = F.col("previous_file_id").isNull()
    empty = F.array().cast("array<string>")
    return chained.select(
        "file_id",
        "feed_id",
        "previous_file_id",
        F.when(first, F.lit(None).cast("boolean")).otherwise(F.col("names") != F.col("previous_names")).alias("changed"),
        F.when(first, empty)
        .otherwise(F.filter("names", lambda n: ~F.array_contains(F.col("previous_names"), n)))
        .alias("added"),
        F.when(first, empty)
        .otherwise(F.filter("previous_names", lambda n: ~F.array_contains(F.col("names"), n)))
        .alias("removed"),
    )


def duplicate_files(files: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Files whose header and records (in ``record_no`` order) equal an earlier-landed file.

    Files are grouped by header, record count and two independent order-sensitive content
    hashes; each file is then compared record by record with the earliest-landed file of its
    group, so only exact copies are reported.
    """
    h1 = F.xxhash64("record_no", "record").cast("decimal(38,0)")
    h2 = F.xxhash64("record", "record_no", F.lit("second")).cast("decimal(38,0)")
    content = feed_records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")
    )
    described = files.select("file_id", "header", "landed_at").join(content, "file_id", "left").select(
        "file_id", "header", "landed_at",
        F.coalesce("n_records", F.lit(0)).alias("n_records"),
        F.coalesce("h1", F.lit(0)).alias("h1"),
        F.coalesce("h2", F.lit(0)).alias("h2"),
    )
    group = Window.partitionBy("header", "n_records", "h1", "h2").orderBy("landed_at", "file_id")
    candidates = materialize_small(
        described.select(
            "file_id", "n_records", F.first("file_id").over(group).alias("original_file_id")
        ).filter(F.col("file_id") != F.col("original_file_id"))
    )
    copy_records = join_small(
        feed_records.select("file_id", "record_no", "record"), candidates.select("file_id", "original_file_id"), "file_id"
    )
    originals = candidates.select(F.col("original_file_id").alias("file_id")).distinct()
    original_records = join_small(
        feed_records.select("file_id", "record_no", "record"), originals, "file_id", "left_semi"
    ).select(F.col("file_id").alias("original_file_id"), "record_no", F.col("record").alias("original_record"))
    compared = copy_records.join(original_records, ["original_file_id", "record_no"], "left")
    mismatched = compared.filter(
        F.col("original_record").isNull() | (F.col("record") != F.col("original_record"))
    ).select("file_id").distinct()
    return candidates.join(mismatched, "file_id", "left_anti").select(
        "file_id", "original_file_id", F.col("n_records").cast("long")
    )
