"""Following samples over time: silent sites, comparable trends, outliers, coverage and corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger import spec
from feedledger.operators.audit import normal_form
from feedledger.session import join_small, materialize_small

# A wave has so many weeks with samples above the usual level, with gaps of so many days at most.
WAVE_WEEKS, WAVE_GAP_DAYS = 3, 28
MOST_LAG_WEEKS = 4
# Forecasts reach so many weeks ahead, start after a year of levels, and draw nearer to the usual level each week.
FORECAST_WEEKS, YEAR_DAYS, DRAWN_A_WEEK = 4, 364, 0.03
OUTLIER_FACTOR = 10
RECENT_DAYS = 28


def _usable(value: Column) -> Column:
    return ~F.isnan(value) & (value >= 0)


def _week() -> Column:
    """The Monday of a sample's week."""
    return F.trunc(spec.DATE, "week").alias("week")


def history_gaps(history: DataFrame) -> DataFrame:
    """Runs of weeks without a sample of a site and gene-target series, up to the newest date of all."""
    newest = F.lit(history.agg(F.max(spec.DATE)).first()[0]).cast("date")
    end = F.date_add(F.trunc(newest, "week"), 7)
    weeks = history.groupBy(*spec.SITE_SERIES, _week()).agg(F.min(spec.DATE).alias("first"), F.max(spec.DATE).alias("last"))
    order = Window.partitionBy(*spec.SITE_SERIES).orderBy("week")
    chained = weeks.select("*", F.lead("week").over(order).alias("next_week"), F.lead("first").over(order).alias("next_sample_date"))
    n_weeks = (F.datediff(F.coalesce("next_week", end), "week") / 7 - 1).cast("int")
    return chained.withColumn("n_weeks", n_weeks).filter("n_weeks > 0").select(
        *spec.SITE_SERIES,
        F.date_add("week", 7).alias("first_missing_week"),
        F.date_add("week", F.col("n_weeks") * 7).alias("last_missing_week"),
        "n_weeks",
        F.col("last").alias("last_sample_date"),
        "next_sample_date",
    )


def county_weekly_trend(history: DataFrame) -> DataFrame:
    """Weekly medians per county and pathogen, with each site series measured against its own median."""
    usable = history.filter(_usable(F.col(spec.VALUE)))
    lower_median = lambda c: F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})")
    usual = usable.groupBy(*spec.SITE_SERIES).agg(lower_median(spec.VALUE).alias("usual"))
    usual = usual.filter((F.col("usual") > 0) & (F.col("usual") < float("inf")))
    levels = usable.join(usual, spec.SITE_SERIES).select(
        *spec.SERIES, spec.SITE, _week(), (F.col(spec.VALUE) / F.col("usual")).alias("level")
    )
    weekly = levels.groupBy(*spec.SERIES, "week").agg(
        F.count(F.lit(1)).alias("n_samples"), F.size(F.collect_set(spec.SITE)).cast("long").alias("n_sites"),
        lower_median("level").alias("median_level"),
    )
    order = Window.partitionBy(*spec.SERIES).orderBy("week")
    follows = F.lag("week").over(order) == F.date_sub("week", 7)
    change = F.when(follows, F.col("median_level") - F.lag("median_level").over(order))
    return weekly.withColumn("change", change).withColumn("change", F.when(~F.isnan("change"), F.col("change")))


def site_outliers(new_samples: DataFrame, history: DataFrame) -> DataFrame:
    """New samples over ten times, or under a tenth of, their site series' median of the last 28 days.

    The recent values come from a sliding range of days in each series, so no join pairs samples.
    """
    columns = [*spec.KEY, spec.VALUE, "file_id", "judged"]
    both = new_samples.withColumn("judged", F.lit(True)).select(*columns).unionByName(
        history.select(*spec.KEY, spec.VALUE, F.lit(None).cast("long").alias("file_id"), F.lit(False).alias("judged"))
    )
    before = Window.partitionBy(*spec.SITE_SERIES).orderBy(F.unix_date(spec.DATE)).rangeBetween(-RECENT_DAYS, -1)
    value = F.col(spec.VALUE)
    recent = both.withColumn("recent", F.collect_list(F.when(_usable(value), value)).over(before))
    recent = recent.filter(F.col("judged") & (F.size("recent") > 0) & ~F.isnan(value))
    middle = F.ceil(F.size("recent") / 2).cast("int")
    found = recent.withColumn("recent_median", F.get(F.array_sort("recent"), middle - 1))
    median = F.col("recent_median")
    direction = F.when(value > median * OUTLIER_FACTOR, "high").when(value * OUTLIER_FACTOR < median, "low")
    return found.select(
        *spec.KEY, "file_id", spec.VALUE, "recent_median", F.size("recent").cast("long").alias("n_recent"),
        F.when(median != 0, value / median).alias("ratio"), direction.alias("direction"),
    ).filter("direction is not null")


def corrected_history(history: DataFrame, landed: DataFrame) -> DataFrame:
    """Each sample as last published, from the history and all ``landed`` samples (with ``load_order``).

    Of equal update times the stored row wins, then the earlier file, then the earlier record.
    """
    stored = history.select(*spec.HISTORY_COLUMNS, F.lit(0).cast("long").alias("load_order"), F.lit(0).cast("long").alias("record_no"))
    rows = stored.unionByName(landed.select(*stored.columns)).filter(~F.isnan(spec.VALUE))
    order = F.struct(-F.unix_micros(spec.UPDATED), "load_order", "record_no")
    payload = [c for c in spec.HISTORY_COLUMNS if c not in spec.KEY]
    picked = rows.groupBy(*spec.KEY).agg(F.min_by(F.struct(*payload), order).alias("row"))
    return picked.select(*spec.KEY, "row.*")


def feed_coverage(files: DataFrame, valid: DataFrame) -> DataFrame:
    """What each file covers, and what it gained and lost against the feed's previous file with valid rows."""
    county, site, pathogen = (normal_form(F.col(c)) for c in (spec.COUNTY, spec.SITE, spec.PATHOGEN))
    item = lambda kind, first, second: F.struct(F.lit(kind).alias("kind"), first.alias("name"), second.alias("site"))
    texts = valid.select("file_id", spec.COUNTY, spec.SITE, spec.PATHOGEN).distinct()
    none = F.lit(None).cast("string")
    items = F.array(item("counties", county, none), item("sites", county, site), item("pathogens", pathogen, none))
    seen = materialize_small(texts.select("file_id", F.explode(items).alias("item")).distinct())
    order = Window.partitionBy("feed_id").orderBy("landed_at", "file_id")
    covering = files.join(seen.select("file_id").distinct().withColumn("covers", F.lit(True)), "file_id", "left")
    earlier = F.last(F.when(F.col("covers"), F.col("file_id")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    chained = materialize_small(covering.select("file_id", "feed_id", earlier.alias("previous_file_id")))
    before = join_small(
        seen.withColumnRenamed("file_id", "previous_file_id"), chained.select("file_id", "previous_file_id"), "previous_file_id"
    )
    both = seen.select("file_id", "item", F.lit(1).alias("now"), F.lit(0).alias("before")).unionByName(
        before.select("file_id", "item", F.lit(0).alias("now"), F.lit(1).alias("before"))
    )
    both = both.groupBy("file_id", "item").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    kinds = ("counties", "sites", "pathogens")
    is_kind = lambda k: F.col("item.kind") == k
    shown = {k: F.col("item.name") for k in kinds} | {
        "sites": F.struct(F.col("item.name").alias("county"), F.col("item.site").alias("site_name"))
    }
    changed = {"gained": "now > before", "lost": "before > now"}
    tallies = both.groupBy("file_id").agg(
        *[F.sum(F.when(is_kind(k), F.col("now")).otherwise(0)).alias(f"n_{k}") for k in kinds],
        *[F.array_sort(F.collect_list(F.when(is_kind(k) & F.expr(rule), shown[k]))).alias(f"{what}_{k}") for k in kinds for what, rule in changed.items()],
    )
    out = chained.join(tallies, "file_id", "left")
    compared = F.col("previous_file_id").isNotNull()
    lists = [f"{what}_{k}" for k in kinds for what in changed]
    return out.select(
        "file_id", "feed_id", "previous_file_id",
        *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in kinds],
        *[F.coalesce(F.when(compared, F.col(c)), F.array().cast(tallies.schema[c].dataType)).alias(c) for c in lists],
    )


def week_completeness(history: DataFrame) -> DataFrame:
    """How many samples of each week are stored, and how many are to be expected once all are reported.

    A sample's delay is the number of whole weeks from its week's Monday to the poll that stored it, and
    a week's age is that up to the newest poll. A series' growth from one delay to the next is taken
    from all its weeks that are old enough; a week is expected to grow by every step still ahead of it.
    """
    newest = F.lit(history.agg(F.max(spec.POLL)).first()[0]).cast("long")
    weeks_to = lambda poll: F.greatest(F.floor((F.floor(poll / 86400) - F.unix_date("week")) / 7), F.lit(0)).cast("int")
    dated = history.select(*spec.SERIES, _week(), spec.POLL)
    weeks = dated.groupBy(*spec.SERIES, "week", weeks_to(F.col(spec.POLL)).alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    weeks = weeks.withColumn("age", weeks_to(newest))
    # Of the weeks of age d or more, all samples but those with a delay of d or more were there before d.
    sums = weeks.select(*spec.SERIES, F.explode(F.array(
        F.struct(F.col("delay").alias("d"), F.col("n").alias("late"), F.lit(0).cast("long").alias("old")),
        F.struct(F.col("age").alias("d"), F.lit(0).cast("long").alias("late"), F.col("n").alias("old")),
    )).alias("x")).groupBy(*spec.SERIES, "x.d").agg(F.sum("x.late").alias("late"), F.sum("x.old").alias("old"))
    falling = Window.partitionBy(*spec.SERIES).orderBy(F.desc("d"))
    earlier = F.sum("old").over(falling) - F.sum("late").over(falling)
    growth = sums.select(*spec.SERIES, "d", F.when((F.col("d") > 0) & (earlier > 0), (earlier + F.col("late")) / earlier).otherwise(1.0).alias("growth"))
    ahead = F.coalesce(F.product("growth").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    still = growth.select(*spec.SERIES, F.col("d").alias("age"), ahead.alias("ahead"))
    stored = weeks.groupBy(*spec.SERIES, "week", "age").agg(F.sum("n").alias("n_samples"))
    expected = F.col("n_samples") * F.col("ahead")
    return stored.join(still, [*spec.SERIES, "age"]).select(
        *spec.SERIES, "week", "n_samples", F.col("age").alias("age_weeks"), expected.alias("expected_samples"),
        (F.col("n_samples") / expected).alias("completeness"),
    )


def pathogen_waves(trend: DataFrame) -> DataFrame:
    """Each county's waves of a pathogen: weeks on end above the usual level of 1, with their peak.

    ``trend`` is the result of :func:`county_weekly_trend`. A wave is ongoing if it reaches the series' newest week.
    """
    order = Window.partitionBy(*spec.SERIES).orderBy("week")
    goes_on = (F.lag("median_level").over(order) > 1) & (F.datediff("week", F.lag("week").over(order)) <= WAVE_GAP_DAYS)
    begun = trend.select(
        *spec.SERIES, "week", "median_level", F.when(goes_on, 0).otherwise(1).alias("begins"),
        F.max("week").over(Window.partitionBy(*spec.SERIES)).alias("newest"),
    )
    high = begun.withColumn("wave", F.sum("begins").over(order)).where("median_level > 1")
    waves = high.groupBy(*spec.SERIES, "wave").agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.count(F.lit(1)).alias("n_weeks"),
        F.max_by("week", F.struct("median_level", -F.unix_date("week"))).alias("peak_week"),
        F.max("median_level").alias("peak_level"),
        (F.max("week") == F.max("newest")).alias("ongoing"),
    )
    return waves.where(F.col("n_weeks") >= WAVE_WEEKS).drop("wave")


def county_lead_lag(trend: DataFrame) -> DataFrame:
    """Rank correlation of each county's weekly changes with those of every other up to four weeks later.

    ``trend`` is the result of :func:`county_weekly_trend`. The correlation is null where one side never varies.
    """
    changes = materialize_small(trend.where("change is not null").select(spec.PATHOGEN, spec.COUNTY, "week", "change"))
    leaders = changes.select(
        spec.PATHOGEN, F.col(spec.COUNTY).alias("leader"), F.col("change").alias("ahead"), "week",
        F.explode(F.sequence(F.lit(0), F.lit(MOST_LAG_WEEKS))).alias("lag_weeks"),
    ).withColumn("week", F.date_add("week", F.col("lag_weeks") * 7))
    followers = changes.select(spec.PATHOGEN, F.col(spec.COUNTY).alias("follower"), F.col("change").alias("behind"), "week")
    pairs = leaders.join(followers, [spec.PATHOGEN, "week"]).where("leader != follower")
    pair = [spec.PATHOGEN, "leader", "follower", "lag_weeks"]

    def mean_rank(column: str) -> Column:
        ties = F.count(F.lit(1)).over(Window.partitionBy(*pair, column))
        return F.rank().over(Window.partitionBy(*pair).orderBy(column)) + (ties - 1) / 2

    ranked = pairs.select(*pair, mean_rank("ahead").alias("ahead"), mean_rank("behind").alias("behind"))
    correlation = F.try_divide(F.covar_pop("ahead", "behind"), F.sqrt(F.var_pop("ahead") * F.var_pop("behind")))
    return ranked.groupBy(*pair).agg(F.count(F.lit(1)).alias("n_weeks"), F.round(correlation, 6).alias("correlation"))


def level_forecast(trend: DataFrame) -> DataFrame:
    """Levels to expect in each of the four weeks after every week that has a year of levels before it.

    ``trend`` is the result of :func:`county_weekly_trend`. A single county's level says less about its next weeks
    than the median of all counties does, because a wave of a pathogen moves them together. That median is
    drawn a little towards the usual level of 1, more so for later weeks. Only levels of the origin's
    own week count; infinite ones don't, and if all are infinite, the usual level is expected.
    """
    level = F.col("median_level")
    finite = F.when(~F.isnan(level) & (level < float("inf")), level)
    middle = trend.groupBy(spec.PATHOGEN, "week").agg(F.coalesce(F.median(finite), F.lit(1.0)).alias("middle"))
    first = F.lit(trend.agg(F.min("week")).first()[0]).cast("date")
    origins = trend.where(F.datediff("week", first) >= YEAR_DAYS).join(middle, [spec.PATHOGEN, "week"])
    ahead = origins.select(*spec.SERIES, F.col("week").alias("origin_week"), F.explode(F.sequence(F.lit(1), F.lit(FORECAST_WEEKS))).alias("horizon"), "middle")
    return ahead.select(
        *spec.SERIES, "origin_week", "horizon", F.date_add("origin_week", F.col("horizon") * 7).alias("target_week"),
        F.pow("middle", 1 - F.col("horizon") * DRAWN_A_WEEK).alias("forecast_level"),
    )


def forecast_errors(forecasts: DataFrame, trend: DataFrame) -> DataFrame:
    """How far past forecasts were off, per pathogen and horizon, beside expecting the last level to stay.

    The error of a forecast is its distance from the level that came, as a share of their sum; forecasts
    are compared where both the origin's level and the one that came are finite.
    """
    levels = trend.where(~F.isnan("median_level") & (F.col("median_level") < float("inf")))
    at = lambda week, name: levels.select(*spec.SERIES, F.col("week").alias(week), F.col("median_level").alias(name))
    both = forecasts.join(at("target_week", "came"), [*spec.SERIES, "target_week"]).join(at("origin_week", "last"), [*spec.SERIES, "origin_week"])
    error = lambda f: F.avg(F.when(F.col(f) == F.col("came"), 0.0).otherwise(F.abs(F.col(f) - F.col("came")) / (F.col(f) + F.col("came"))))
    return both.groupBy(spec.PATHOGEN, "horizon").agg(
        F.count(F.lit(1)).alias("n_forecasts"), error("forecast_level").alias("mean_error"), error("last").alias("mean_error_of_last_level")
    )
