"""From landed CSV records to typed samples, and the rejects on the way.

A landed snapshot is described by one ``feed_files`` row (its header text, poll time and
landing time) and its ``feed_records`` rows (raw record text and position). Every step here is
a narrow projection over the records, joined once to a per-file layout computed from the
headers, so the whole classification runs in one scan stage without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger import spec
from feedledger.functions import csv_text, parsing
from feedledger.session import join_small

_POS = {c: f"pos_{c}" for c in spec.BOUND_COLUMNS}
_TEXT = {c: f"{c}_text" for c in spec.BOUND_COLUMNS}


def _required_array() -> Column:
    return F.array(*[F.lit(h) for h in spec.REQUIRED_HEADERS])


def file_layouts(files: DataFrame) -> DataFrame:
    """Per landed file: its header names and checks, and where each feed column sits."""
    names = csv_text.header_names(F.col("header"))
    with_names = files.select(
        "file_id",
        "feed_id",
        "poll_timestamp",
        "landed_at",
        csv_text.has_bom(F.col("header")).alias("has_bom"),
        F.coalesce(names, F.array().cast("array<string>")).alias("names"),
        names.isNull().alias("unsplittable"),
    )
    required = _required_array()
    present_in_header_order = F.array_distinct(
        F.filter(F.col("names"), lambda n: F.array_contains(required, n))
    )
    present_in_usual_order = F.filter(required, lambda r: F.array_contains(F.col("names"), r))
    missing = F.filter(required, lambda r: ~F.array_contains(F.col("names"), r))
    extra = F.filter(F.col("names"), lambda n: ~F.array_contains(required, n))
    duplicated = F.size(F.array_distinct(F.col("names"))) < F.size(F.col("names"))
    layout = with_names.select(
        "*",
        F.when(F.col("unsplittable"), F.lit(None).cast("int"))
        .otherwise(F.size("names"))
        .alias("n_columns"),
        missing.alias("missing"),
        extra.alias("extra"),
        duplicated.alias("duplicated"),
        (present_in_header_order == present_in_usual_order).alias("usual_order"),
    )
    layout = layout.withColumn(
        "ok", (F.size("missing") == 0) & ~F.col("duplicated") & ~F.col("unsplittable")
    )
    positions = [
        F.array_position(F.col("names"), header).cast("int").alias(_POS[column])
        for header, column in spec.FEED_HEADERS
    ]
    return layout.select("*", *positions)


def validate_headers(files: DataFrame) -> DataFrame:
    """One row per landed file: BOM, names count, missing, extra, repeats, order, and ok."""
    return file_layouts(files).select(
        "file_id", "has_bom", "n_columns", "missing", "extra", "duplicated", "usual_order", "ok"
    )


def classify_records(
    files: DataFrame, records: DataFrame, mend: Mapping[str, Callable[[Column], Column]] | None = None
) -> DataFrame:
    """Every landed record with its fields bound, typed and checked.

    Columns: ``file_id``, ``record_no``, ``record``, ``header_ok``, ``n_header``,
    ``n_fields``, ``ragged``, the seven raw texts (``<column>_text``), the typed columns,
    ``local_time``, ``utc_offset_minutes``, ``reject_reason`` and the file's
    ``poll_timestamp``. The file layout is joined with a size-checked broadcast. ``mend`` can
    change the texts of some columns before they are typed.
    """
    mend = mend or {}
    layouts = file_layouts(files).select(
        "file_id",
        F.col("ok").alias("header_ok"),
        F.col("n_columns").alias("n_header"),
        "poll_timestamp",
        *_POS.values(),
    )
    # Split before the join: a filter on the outcome needs both sides, so it stays above the
    # join and the split runs once per record instead of being re-inlined into that filter.
    raw = csv_text.raw_fields(F.col("record"))
    split = records.select("file_id", "record_no", "record", raw.alias("_raw")).withColumn(
        "n_fields", F.when(F.col("_raw").isNull(), F.lit(None).cast("int")).otherwise(F.size("_raw"))
    )
    step1 = join_small(split, layouts, "file_id", "left")
    ragged = (
        F.col("n_fields").isNull()
        | F.col("n_header").isNull()
        | (F.col("n_fields") != F.col("n_header"))
    )
    # Records that can't be bound lose their fields here, once, so that each field needs no check
    # of its own: the generated method must stay small enough for the JVM to compile.
    bindable = F.coalesce(F.col("header_ok"), F.lit(False)) & ~ragged
    bound = step1.withColumn("_raw", F.when(bindable, F.col("_raw")))
    text = lambda c: csv_text.unquote_field(F.try_element_at(F.col("_raw"), F.col(_POS[c])))
    texts = [mend.get(c, lambda t: t)(text(c)).alias(_TEXT[c]) for c in spec.BOUND_COLUMNS]
    step2 = bound.select(
        "file_id",
        "record_no",
        "record",
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
        "n_header",
        "n_fields",
        ragged.alias("ragged"),
        "poll_timestamp",
        *texts,
    )
    step3 = step2.select(
        "*",
        parsing.parse_date(F.col(_TEXT[spec.DATE])).alias(spec.DATE),
        parsing.parse_double(F.col(_TEXT[spec.VALUE])).alias(spec.VALUE),
    )
    step4 = parsing.localize_pacific(
        step3, _TEXT[spec.UPDATED], "local_time", spec.UPDATED, "utc_offset_minutes"
    )
    reason = (
        F.when(~F.col("header_ok"), F.lit(spec.REJECT_HEADER))
        .when(F.col("ragged"), F.lit(spec.REJECT_RAGGED))
        .when(F.col(spec.DATE).isNull(), F.lit(spec.REJECT_DATE))
        .when(F.col(spec.VALUE).isNull(), F.lit(spec.REJECT_VALUE))
        .when(F.col(spec.UPDATED).isNull(), F.lit(spec.REJECT_UPDATE_TIME))
    )
    checked = step4.select("*", reason.alias("reject_reason"))
    # Emit each classified record through inline() of a one-element array. Catalyst does not
    # push filters on generator output beneath the generator, so filters on reject_reason stay
    # here and every parse above runs once per record; otherwise each filter would re-inline
    # the whole parse tree (dozens of copies) into its own condition.
    return checked.select(F.inline(F.array(F.struct(*checked.columns))))


def csv_scan(files: DataFrame, records: DataFrame) -> DataFrame:
    """Every record split into fields by CSV rules, flagged when its count differs from the header."""
    layouts = file_layouts(files).select("file_id", F.col("n_columns").alias("n_header"))
    joined = join_small(records, layouts, "file_id", "left")
    fields = csv_text.csv_fields(F.col("record"))
    n_fields = F.when(fields.isNull(), F.lit(None).cast("int")).otherwise(F.size(fields))
    out = joined.select("file_id", "record_no", "n_header", n_fields.alias("n_fields"), fields.alias("fields"))
    ragged = (
        F.col("n_fields").isNull()
        | F.col("n_header").isNull()
        | (F.col("n_fields") != F.col("n_header"))
    )
    return out.select(
        "file_id", "record_no", F.col("n_header").cast("int"), "n_fields", ragged.alias("ragged"), "fields"
    )


def bind_columns(classified: DataFrame) -> DataFrame:
    """Well-formed records of files with a good header, each feed column bound by header name."""
    return classified.filter(F.col("header_ok") & ~F.col("ragged")).select(
        "file_id", "record_no", *[F.col(_TEXT[c]).alias(c) for c in spec.BOUND_COLUMNS]
    )


def parse_dates(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("header_ok") & ~F.col("ragged")).select(
        "file_id",
        "record_no",
        F.col(_TEXT[spec.DATE]).alias("date_text"),
        spec.DATE,
        F.col(spec.DATE).isNotNull().alias("date_ok"),
    )


def parse_doubles(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("header_ok") & ~F.col("ragged")).select(
        "file_id",
        "record_no",
        F.col(_TEXT[spec.VALUE]).alias("value_text"),
        spec.VALUE,
        F.col(spec.VALUE).isNotNull().alias("value_ok"),
    )


def parse_local_times(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("header_ok") & ~F.col("ragged")).select(
        "file_id",
        "record_no",
        F.col(_TEXT[spec.UPDATED]).alias("update_text"),
        "local_time",
        F.col("local_time").isNotNull().alias("time_ok"),
    )


def localize_times(classified: DataFrame) -> DataFrame:
    """Each distinct parsable update text resolved as US/Pacific wall time to a UTC instant."""
    texts = (
        classified.filter(F.col("header_ok") & ~F.col("ragged") & F.col("local_time").isNotNull())
        .select(F.col(_TEXT[spec.UPDATED]).alias("update_text"), "local_time")
        .distinct()
    )
    resolved = parsing.localize_pacific(
        texts.drop("local_time"), "update_text", "local_time", spec.UPDATED, "utc_offset_minutes"
    )
    return resolved.select(
        "update_text",
        "local_time",
        spec.UPDATED,
        "utc_offset_minutes",
        F.col("utc_offset_minutes").isNotNull().alias("valid"),
    )


def drop_invalid(classified: DataFrame) -> DataFrame:
    """Records of files with a good header, typed and marked with their first failing check."""
    return classified.filter(F.col("header_ok")).select(
        "file_id",
        "record_no",
        spec.DATE,
        *[F.col(_TEXT[c]).alias(c) for c in spec.TEXT_KEY_PARTS],
        spec.VALUE,
        spec.UPDATED,
        "reject_reason",
    )


def key_expressions() -> list[Column]:
    """The five key columns of a classified record, unaliased, in key order."""
    return [F.col(spec.DATE), *[F.col(_TEXT[c]) for c in spec.TEXT_KEY_PARTS]]


def sample_columns() -> list[Column]:
    """The columns of a sample taken from a classified record, poll time included."""
    return [
        F.col("file_id"),
        F.col("record_no"),
        F.col(spec.DATE),
        *[F.col(_TEXT[c]).alias(c) for c in spec.TEXT_KEY_PARTS],
        F.col(spec.VALUE),
        F.col(spec.UPDATED),
        F.col(spec.POLL).cast("long").alias(spec.POLL),
    ]


def stamp_poll_time(classified: DataFrame) -> DataFrame:
    """Valid records as samples, each carrying the poll time of the file it came from."""
    return classified.filter(F.col("reject_reason").isNull()).select(*sample_columns())


def quarantine_rejects(classified: DataFrame) -> DataFrame:
    """Every rejected record with its file, position, raw text and reason."""
    return classified.filter(F.col("reject_reason").isNotNull()).select(
        "file_id", "record_no", "record", "reject_reason"
    )


def file_update_times(files: DataFrame, classified: DataFrame) -> DataFrame:
    """Per file with a good header: the update text most records carry and how many differ.

    A good file without well-formed records still gets a row, with no text and zero counts.
    """
    bound = classified.filter(F.col("header_ok") & ~F.col("ragged")).select(
        "file_id", F.col(_TEXT[spec.UPDATED]).alias("update_text")
    )
    per_text = bound.groupBy("file_id", "update_text").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_text.groupBy("file_id").agg(
        F.min_by(F.col("update_text"), F.struct(-F.col("n"), F.col("update_text"))).alias("main_text"),
        F.max("n").alias("n_main"),
        F.sum("n").alias("n_all"),
    )
    good_files = file_layouts(files).filter(F.col("ok")).select("file_id")
    every_good = good_files.join(per_file, "file_id", "left")
    resolved = parsing.localize_pacific(every_good, "main_text", "_local", spec.UPDATED, "utc_offset_minutes")
    return resolved.select(
        "file_id",
        "main_text",
        F.coalesce(F.col("n_main"), F.lit(0)).cast("long").alias("n_main"),
        F.coalesce(F.col("n_all") - F.col("n_main"), F.lit(0)).cast("long").alias("n_other"),
        spec.UPDATED,
        "utc_offset_minutes",
    )


def reject_summary(files: DataFrame, records: DataFrame, classified: DataFrame) -> DataFrame:
    """Rejected records per file and reason, with their share of the file's records."""
    rejected = quarantine_rejects(classified).groupBy("file_id", "reject_reason").agg(
        F.count(F.lit(1)).alias("n_rejected")
    )
    sizes = records.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_records"))
    joined = rejected.join(sizes, "file_id")
    return joined.select(
        "file_id",
        "reject_reason",
        "n_rejected",
        "n_records",
        (F.col("n_rejected") / F.col("n_records")).alias("share"),
    )
