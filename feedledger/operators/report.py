"""The latest-change report: for each watched series, the newest value, its change from the
second newest sample, and the digest lines built from it.

"Previous" is the second row of the series in ranking order, not the previous date: the two
may share a date and come from different sites. Ties on the date break by site name, then gene
target, ascending in binary order, so the report is repeatable.

Ranking keeps only the top rows of each series (``row_number() <= n``), which Spark plans as a
``WindowGroupLimit`` on both sides of the shuffle: a large or skewed series sends at most ``n``
rows per partition across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger import spec
from feedledger.functions.render import plain_number
from feedledger.session import is_small, join_small, materialize_small, work_root

# Watch lists up to this size are inlined as IN-lists, so the filter reaches the Parquet scan.
INLINE_WATCH_MAX = 10_000


def _rank_order() -> list[Column]:
    return [F.col(spec.DATE).desc(), F.col(spec.SITE).asc(), F.col(spec.GENE).asc()]


def watch_grid(counties: DataFrame, pathogens: DataFrame) -> DataFrame:
    """Every watched county with every watched pathogen, in report order, county first.

    The product is the report's row set by definition. Each list is numbered on its own, and a
    pair's position follows from the two numbers, so the product is never sorted.
    """
    numbered = Window.partitionBy(F.lit(0))
    c = counties.select(
        F.col("list_order").alias("county_position"), spec.COUNTY,
        F.row_number().over(numbered.orderBy("list_order", spec.COUNTY)).alias("county_rank"),
    )
    p = pathogens.select(
        F.col("list_order").alias("pathogen_position"), spec.PATHOGEN,
        F.row_number().over(numbered.orderBy("list_order", spec.PATHOGEN)).alias("pathogen_rank"),
        F.count(F.lit(1)).over(numbered).alias("pathogens"),
    )
    grid = c.crossJoin(p)
    position = (F.col("county_rank") - 1) * F.col("pathogens") + F.col("pathogen_rank")
    return grid.select(
        position.cast("int").alias("report_position"),
        spec.COUNTY,
        spec.PATHOGEN,
        F.col("county_position").cast("int"),
        F.col("pathogen_position").cast("int"),
    )


def watch_filter(history: DataFrame, counties: DataFrame, pathogens: DataFrame) -> DataFrame:
    """Stored samples whose county and pathogen are both watched, compared exactly."""
    if is_small(counties, INLINE_WATCH_MAX) and is_small(pathogens, INLINE_WATCH_MAX):
        county_values = [r[0] for r in counties.select(spec.COUNTY).distinct().collect()]
        pathogen_values = [r[0] for r in pathogens.select(spec.PATHOGEN).distinct().collect()]
        return history.filter(
            F.col(spec.COUNTY).isin(county_values) & F.col(spec.PATHOGEN).isin(pathogen_values)
        )
    kept = history.join(counties.select(spec.COUNTY).distinct(), spec.COUNTY, "left_semi")
    return kept.join(pathogens.select(spec.PATHOGEN).distinct(), spec.PATHOGEN, "left_semi")


def rank_recent(history: DataFrame, series: list[str] = spec.SERIES, partitions: int | None = None) -> DataFrame:
    """Every stored sample with ``row_num``, its 1-based rank in its series, newest first.

    A window over whole series would sort each series in one task, so one series holding a
    large share of the history would stall. Instead the history is range-partitioned on
    (series, rank order), which splits a large series over many partitions; each row's number
    is its position in its sorted partition, plus the rows of its series in earlier partitions
    (from a small per-partition count table).
    """
    spark = history.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) for c in series] + _rank_order()
    # Row ids depend on where each row was placed, so the placement is checkpointed once and
    # both the counts and the numbering read that same copy (a recomputation after a lost
    # executor could place rows differently).
    work_root(spark)
    placed = (
        history.select(*spec.KEY, spec.VALUE)
        .repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_id"), 33))
        .checkpoint(eager=True)
    )
    per_part = placed.groupBy("_part", *series).agg(
        F.min("_id").alias("_start"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*series).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize_small(
        per_part.select(
            "_part", *series, "_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
        )
    )
    numbered = join_small(placed, offsets, ["_part", *series])
    row_num = F.col("_before") + F.col("_id") - F.col("_start") + 1
    return numbered.select(*spec.KEY, spec.VALUE, row_num.cast("int").alias("row_num"))


def _top_ranked(history: DataFrame, n: int, series: list[str]) -> DataFrame:
    # row_number() <= n over a series window plans as WindowGroupLimit: at most n rows per
    # series and partition cross the shuffle, however large the series.
    window = Window.partitionBy(*series).orderBy(*_rank_order())
    ranked = history.select(*spec.KEY, spec.VALUE, F.row_number().over(window).cast("int").alias("row_num"))
    return ranked.filter(F.col("row_num") <= n)


def latest_n(history: DataFrame, n: int = 2, series: list[str] = spec.SERIES) -> DataFrame:
    """The newest ``n`` samples of every series (all of them when it has fewer)."""
    return _top_ranked(history, n, series)


def pair_previous(history: DataFrame, series: list[str] = spec.SERIES) -> DataFrame:
    """Each series' newest sample beside its second newest (nulls when there is only one)."""
    top = _top_ranked(history, 2, series)

    def pick(rank: int, column: str) -> Column:
        # Exactly one row of a series has each rank, so max() just picks that row's value.
        return F.max(F.when(F.col("row_num") == rank, F.col(column)))

    pairs = top.groupBy(*series).agg(
        pick(1, spec.VALUE).alias("latest_value"),
        pick(1, spec.DATE).alias("latest_date"),
        pick(1, spec.SITE).alias("latest_site"),
        pick(1, spec.GENE).alias("latest_gene"),
        pick(2, spec.VALUE).alias("previous_value"),
        pick(2, spec.DATE).alias("previous_date"),
        pick(2, spec.SITE).alias("previous_site"),
        pick(2, spec.GENE).alias("previous_gene"),
    )
    return pairs


def difference(latest: Column, previous: Column) -> Column:
    """Latest minus previous; null without a previous value or when undefined (inf - inf)."""
    return F.when(previous.isNotNull(), F.nanvl(latest - previous, F.lit(None).cast("double")))


def value_change(history: DataFrame) -> DataFrame:
    pairs = pair_previous(history)
    return pairs.select(
        *spec.SERIES,
        "latest_value",
        "previous_value",
        difference(F.col("latest_value"), F.col("previous_value")).alias("difference"),
    )


def fill_missing(grid: DataFrame, pairs: DataFrame) -> DataFrame:
    """One report row per watched pair; ``has_data`` is false and values null without samples."""
    changes = pairs.select(
        *spec.SERIES,
        F.lit(True).alias("has_data"),
        "latest_value",
        "latest_date",
        difference(F.col("latest_value"), F.col("previous_value")).alias("difference"),
        "previous_date",
    )
    joined = grid.join(changes, spec.SERIES, "left")
    return joined.select(
        F.col("report_position").cast("int"),
        spec.COUNTY,
        spec.PATHOGEN,
        "latest_value",
        "latest_date",
        "difference",
        "previous_date",
        F.coalesce(F.col("has_data"), F.lit(False)).alias("has_data"),
    ).orderBy("report_position")


def latest_change(history: DataFrame, counties: DataFrame, pathogens: DataFrame) -> DataFrame:
    """The watched-series report: one row per watched pair, in report order."""
    grid = watch_grid(counties, pathogens)
    watched = watch_filter(history, counties, pathogens)
    return fill_missing(grid, pair_previous(watched))


def latest_change_all_series(history: DataFrame) -> DataFrame:
    """Latest value, date, change and previous date for every stored series, with its size."""
    pairs = pair_previous(history)
    sizes = history.groupBy(*spec.SERIES).agg(F.count(F.lit(1)).alias("n_samples"))
    return pairs.join(sizes, spec.SERIES).select(
        *spec.SERIES,
        "latest_value",
        "latest_date",
        difference(F.col("latest_value"), F.col("previous_value")).alias("difference"),
        "previous_date",
        "n_samples",
    )


def latest_change_by_site(history: DataFrame) -> DataFrame:
    """Like-for-like change per site and gene-target series, whose values are comparable."""
    pairs = pair_previous(history, spec.SITE_SERIES)
    return pairs.select(
        *spec.SITE_SERIES,
        "latest_value",
        "latest_date",
        difference(F.col("latest_value"), F.col("previous_value")).alias("difference"),
        "previous_date",
        F.datediff("latest_date", "previous_date").cast("int").alias("days_between"),
    )


def format_lines(report: DataFrame) -> DataFrame:
    """One digest line per report row: bold label, value, change and date, or no data."""
    label = F.concat(F.lit("**"), F.col(spec.COUNTY), F.lit(" County - "), F.col(spec.PATHOGEN), F.lit("**"))
    change = F.coalesce(plain_number(F.col("difference")), F.lit("n/a"))
    with_data = F.concat(
        label,
        F.lit(": "),
        plain_number(F.col("latest_value")),
        F.lit(" ("),
        change,
        F.lit(") on "),
        F.date_format(F.col("latest_date"), "yyyy-MM-dd"),
    )
    line = F.when(F.col("has_data"), with_data).otherwise(F.concat(label, F.lit(": no data")))
    return report.select("report_position", line.alias("line"))


def digest(lines: DataFrame, heading: str = spec.DEFAULT_HEADING) -> DataFrame:
    """The heading and the lines in report order, joined by line feeds, as one row.

    The lines are one per watched pair, a bounded set, gathered in one group.
    """
    ordered = F.array_sort(F.collect_list(F.struct("report_position", "line")))
    body = F.array_join(F.transform(ordered, lambda x: x["line"]), "\n")
    gathered = lines.agg(body.alias("body"), F.count(F.lit(1)).alias("n"))
    text = F.when(F.col("n") == 0, F.lit(heading)).otherwise(F.concat(F.lit(heading + "\n"), F.col("body")))
    return gathered.select(text.alias("digest"))
