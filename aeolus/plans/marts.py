"""Gold marts: daily regional tables, chart data, and analyses over them.

The marts read the daily gold tables (one row per region or area and day),
which are themselves aggregates of the silver rows; every heavy step is a
partial-then-final aggregation keyed on region or area and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeolus.functions.columns import GRAINS, is_number, monday_of, period_start
from aeolus.operators.breaks import series_breaks
from aeolus.operators.lookup import UNKNOWN_REGION
from aeolus.operators.series import consecutive_runs, period_means, trailing_window
from aeolus.operators.stats import correlation_by, least_squares_3
from aeolus.plans.workload import Workload
from aeolus.session import shared_root
from aeolus.schemas import MOBILITY_CATEGORIES, MOBILITY_PCT, SILVER_MEASURES, WORKPLACES


def _check_grain(grain: str) -> None:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def weather_gold_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per region and date: mean of each measure, distinct locations, rows."""
    return Workload(spark, tables).weather_daily


def mobility_gold_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per first-level area and date: mean of each of the six changes, rows."""
    return Workload(spark, tables).mobility_daily


def weather_mobility_combined(spark: SparkSession, tables: str) -> DataFrame:
    """Regional daily weather beside the same area's daily mobility."""
    return Workload(spark, tables).combined


def regional_weather_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per region: days, date span, mean and extreme temperatures, totals, peak wind."""
    return summarize_regions(Workload(spark, tables).weather_daily)


def summarize_regions(daily: DataFrame) -> DataFrame:
    """One row per region over its daily weather."""
    return daily.groupBy("region").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.avg("temperature_max").alias("mean_temperature_max"),
        F.avg("temperature_min").alias("mean_temperature_min"),
        F.max("temperature_max").alias("max_temperature"),
        F.min("temperature_min").alias("min_temperature"),
        F.sum("precipitation_sum").alias("total_precipitation"),
        F.sum("snowfall_sum").alias("total_snowfall"),
        F.max("wind_speed_max").alias("peak_wind"))


def weather_trend(spark: SparkSession, tables: str, grain: str = "week") -> DataFrame:
    """Per region and period: the mean of each daily measure, and daily rows."""
    _check_grain(grain)
    daily = Workload(spark, tables).weather_daily
    return (period_means(daily, ["region"], SILVER_MEASURES, grain)
            .select(F.lit(grain).alias("grain"), "region", "period_start",
                    *SILVER_MEASURES, "days"))


def _category_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per input row and mobility category: (category, value)."""
    pairs = F.array(*[F.struct(F.lit(cat).alias("category"), F.col(c).alias("value"))
                      for cat, c in zip(MOBILITY_CATEGORIES, MOBILITY_PCT)])
    return df.select(*keep, F.inline(pairs))


def temperature_mobility_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Per region and category: pairs and Pearson r of max temperature with the change."""
    combined = Workload(spark, tables).combined
    long = _category_rows(combined, ["region", "temperature_max"])
    return correlation_by(long, ["region", "category"], "value", "temperature_max")


def precipitation_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Total precipitation per region with its rank, largest first.

    Ties share a rank; a NaN total ranks above every number. The ranking
    window sees one row per region, so its single partition stays tiny.
    """
    daily = Workload(spark, tables).weather_daily
    totals = daily.groupBy("region").agg(F.sum("precipitation_sum").alias("total_precipitation"))
    order = Window.orderBy(F.col("total_precipitation").desc_nulls_last())
    return totals.select(
        "region", "total_precipitation",
        F.when(F.col("total_precipitation").isNotNull(), F.rank().over(order))
        .cast("int").alias("rank"))


def regional_heatmap(spark: SparkSession, tables: str,
                     measure: str = "temperature_max") -> DataFrame:
    """Per region: the mean of ``measure`` in each calendar month, m01 to m12."""
    if measure not in SILVER_MEASURES:
        raise ValueError(f"measure must be one of {SILVER_MEASURES}")
    daily = Workload(spark, tables).weather_daily
    months = list(range(1, 13))
    pivoted = (daily.withColumn("_month", F.month("date"))
               .groupBy("region").pivot("_month", months).agg(F.avg(measure)))
    return pivoted.select("region", *[F.col(str(m)).alias(f"m{m:02d}") for m in months])


def temperature_mobility_series(spark: SparkSession, tables: str,
                                grain: str = "week") -> DataFrame:
    """Per period, all regions together: mean max temperature and mean changes."""
    _check_grain(grain)
    combined = Workload(spark, tables).combined
    return (combined.withColumn("period_start", period_start("date", grain))
            .groupBy("period_start")
            .agg(F.avg("temperature_max").alias("temperature_max"),
                 *[F.avg(c).alias(c) for c in MOBILITY_PCT],
                 F.count(F.lit(1)).alias("area_days")))


def rolling_weather_7day(spark: SparkSession, tables: str) -> DataFrame:
    """Per region and day: trailing seven-calendar-day mean max temperature and rain."""
    daily = Workload(spark, tables).weather_daily
    week = trailing_window(daily, "region", 7)
    return daily.select(
        "region", "date",
        F.avg("temperature_max").over(week).alias("temperature_max_7d"),
        F.sum("precipitation_sum").over(week).alias("precipitation_7d"),
        F.count(F.lit(1)).over(week).cast("int").alias("days_in_window"))


def rolling_mobility_7day(spark: SparkSession, tables: str) -> DataFrame:
    """Per area and day: trailing seven-calendar-day mean of each change."""
    daily = Workload(spark, tables).mobility_daily
    week = trailing_window(daily, "sub_region_1", 7)
    return daily.select(
        "sub_region_1", "date",
        *[F.avg(c).over(week).alias(c) for c in MOBILITY_PCT],
        F.count(F.lit(1)).over(week).cast("int").alias("days_in_window"))


def temperature_anomaly_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Daily max temperature minus the region's mean for that calendar month."""
    daily = Workload(spark, tables).weather_daily
    month = Window.partitionBy("region", F.month("date"))
    return (daily.select("region", "date", "temperature_max",
                         F.avg("temperature_max").over(month).alias("month_mean"))
            .withColumn("anomaly", F.col("temperature_max") - F.col("month_mean")))


def heat_wave_runs(spark: SparkSession, tables: str, threshold: float = 35.0,
                   min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days at or above ``threshold``."""
    daily = Workload(spark, tables).weather_daily
    hot = is_number("temperature_max") & (F.col("temperature_max") >= F.lit(threshold))
    runs = consecutive_runs(daily, "region", hot,
                            extra={"peak": F.max("temperature_max")})
    return runs.filter(F.col("days") >= min_days).select(
        "region", "start_date", "end_date", "days", "peak")


def dry_spell_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Per region: its longest run of consecutive days with zero precipitation."""
    daily = Workload(spark, tables).weather_daily
    dry = F.coalesce(F.col("precipitation_sum") == F.lit(0.0), F.lit(False))
    runs = consecutive_runs(daily, "region", dry)
    best = Window.partitionBy("region").orderBy(F.col("days").desc(), F.col("start_date"))
    return (runs.withColumn("_rn", F.row_number().over(best)).filter(F.col("_rn") == 1)
            .select("region", "start_date", "end_date", "days"))


def top_rainiest_days(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Per region: the ``k`` wettest days, ranked 1 to ``k``."""
    daily = Workload(spark, tables).weather_daily
    wet = daily.filter(is_number("precipitation_sum"))
    order = Window.partitionBy("region").orderBy(F.col("precipitation_sum").desc(),
                                                 F.col("date"))
    return (wet.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("region", "rank", "date", "precipitation_sum"))


def rainy_day_mobility_effect(spark: SparkSession, tables: str,
                              wet_mm: float = 1.0) -> DataFrame:
    """Per region and wet/dry: days and the mean of each mobility change."""
    combined = Workload(spark, tables).combined
    return (combined.filter(is_number("precipitation_sum"))
            .withColumn("wet", F.col("precipitation_sum") >= F.lit(wet_mm))
            .groupBy("region", "wet")
            .agg(F.count(F.lit(1)).alias("days"), *[F.avg(c).alias(c) for c in MOBILITY_PCT]))


def mobility_weekday_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per area and weekday (1 = Monday): mean of each change, and rows."""
    silver = Workload(spark, tables).silver_mobility
    return (silver.withColumn("weekday", (F.weekday("date") + 1).cast("int"))
            .groupBy("sub_region_1", "weekday")
            .agg(*[F.avg(c).alias(c) for c in MOBILITY_PCT], F.count(F.lit(1)).alias("rows")))


def lagged_precipitation_mobility_correlation(spark: SparkSession, tables: str,
                                              max_lag: int = 7) -> DataFrame:
    """Per region and lag 0..``max_lag``: pairs and r of rain with later workplace mobility.

    Each weather day is fanned out to its eight target days, so the pairing
    is an equi-join on (area, target day) between two daily tables.
    """
    w = Workload(spark, tables)
    weather = (w.weather_daily.filter(F.col("sub_region").isNotNull())
               .select("region", "sub_region", "date", "precipitation_sum")
               .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
               .withColumn("_target", F.date_add("date", F.col("lag"))))
    mobility = w.mobility_daily.select(F.col("sub_region_1").alias("_area"),
                                       F.col("date").alias("_mdate"), WORKPLACES)
    pairs = weather.join(mobility, (weather["sub_region"] == mobility["_area"])
                         & (weather["_target"] == mobility["_mdate"]), "left")
    return (correlation_by(pairs, ["region", "lag"], WORKPLACES, "precipitation_sum")
            .select("region", F.col("lag").cast("int"), "pair_count", "r"))


def cross_region_temperature_spread(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: regions reporting, max-min spread, and the warmest region."""
    daily = Workload(spark, tables).weather_daily
    known = daily.filter((F.col("region") != UNKNOWN_REGION) & is_number("temperature_max"))
    return known.groupBy("date").agg(
        F.count(F.lit(1)).alias("regions"),
        (F.max("temperature_max") - F.min("temperature_max")).alias("spread"),
        F.min_by("region", F.struct(-F.col("temperature_max"), F.col("region")))
        .alias("warmest_region"))


def mobility_weekly_change(spark: SparkSession, tables: str) -> DataFrame:
    """Per area and Monday week: mean workplace change and its change on the week before."""
    daily = Workload(spark, tables).mobility_daily
    weeks = (daily.withColumn("week_start", monday_of("date"))
             .groupBy("sub_region_1", "week_start")
             .agg(F.avg(WORKPLACES).alias("week_mean")))
    order = Window.partitionBy("sub_region_1").orderBy("week_start")
    prev_start = F.lag("week_start").over(order)
    prev_mean = F.lag("week_mean").over(order)
    change = F.when(prev_start == F.date_sub("week_start", 7), F.col("week_mean") - prev_mean)
    return weeks.select("sub_region_1", "week_start", "week_mean", change.alias("change"))


def approx_temperature_quantiles(spark: SparkSession, tables: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Per region: exact count and approximate 10th, 50th and 90th percentiles.

    ``percentile_approx`` keeps a mergeable quantile sketch per task, so a
    hot region costs one sketch per task, not a sort of its rows. Rank error
    is at most ``n / accuracy``.
    """
    gold = Workload(spark, tables).gold_weather.filter(is_number("temperature_max"))
    q = F.percentile_approx("temperature_max", [0.1, 0.5, 0.9], accuracy)
    return (gold.groupBy("region")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("region", "n", *[F.col("_q")[i].alias(name)
                                     for i, name in enumerate(["p10", "p50", "p90"])]))


def approx_distinct_places_per_area(spark: SparkSession, tables: str,
                                    rsd: float = 0.01) -> DataFrame:
    """Per area: HyperLogLog++ estimate of distinct places, and exact rows."""
    silver = Workload(spark, tables).silver_mobility
    return silver.groupBy("sub_region_1").agg(
        F.approx_count_distinct("place_id", rsd).cast("double").alias("places"),
        F.count(F.lit(1)).alias("rows"))


def temperature_mobility_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Per region: least-squares fit of workplace change on temperature, rain and wind."""
    combined = Workload(spark, tables).combined
    xs = ["temperature_max", "precipitation_sum", "wind_speed_max"]
    usable = combined.filter(is_number(WORKPLACES) & is_number(xs[0])
                             & is_number(xs[1]) & is_number(xs[2]))
    fit = least_squares_3(usable, ["region"], WORKPLACES, xs)
    return fit.select("region", "n", "intercept", F.col("_b0").alias("b_temp"),
                      F.col("_b1").alias("b_precip"), F.col("_b2").alias("b_wind"), "r2")


def mobility_anomaly_days(spark: SparkSession, tables: str, z_limit: float = 3.0) -> DataFrame:
    """Area-days whose workplace change is more than ``z_limit`` deviations from the area mean."""
    daily = Workload(spark, tables).mobility_daily.filter(F.col(WORKPLACES).isNotNull())
    area = Window.partitionBy("sub_region_1")
    scored = daily.select(
        "sub_region_1", "date", F.col(WORKPLACES).alias("value"),
        F.avg(WORKPLACES).over(area).alias("_mean"),
        F.stddev_pop(WORKPLACES).over(area).alias("_sd"))
    z = (F.col("value") - F.col("_mean")) / F.col("_sd")
    return (scored.filter(F.col("_sd") > 0).withColumn("z", z)
            .filter(F.abs(F.col("z")) > z_limit)
            .select("sub_region_1", "date", "value", "z"))


def mobility_trend(spark: SparkSession, tables: str, grain: str = "month") -> DataFrame:
    """Per area and period: the mean of each daily mobility change, and days."""
    _check_grain(grain)
    daily = Workload(spark, tables).mobility_daily
    return (period_means(daily, ["sub_region_1"], MOBILITY_PCT, grain)
            .select(F.lit(grain).alias("grain"), "sub_region_1", "period_start",
                    *MOBILITY_PCT, "days"))


def mobility_category_long(spark: SparkSession, tables: str) -> DataFrame:
    """Silver mobility unpivoted: one row per non-null category value."""
    silver = Workload(spark, tables).silver_mobility
    return (_category_rows(silver, ["sub_region_1", "place_id", "date"])
            .filter(F.col("value").isNotNull()))


def combined_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per area and month: weather days, mobility days, and days on both sides.

    Both daily tables are tagged and unioned, then aggregated twice (by area
    and day, then by area and month), which replaces a full outer join.
    """
    w = Workload(spark, tables)
    weather = (w.weather_daily.filter(F.col("sub_region").isNotNull())
               .select(F.col("sub_region").alias("area"), "date",
                       F.lit(1).alias("_w"), F.lit(0).alias("_m")))
    mobility = w.mobility_daily.select(F.col("sub_region_1").alias("area"), "date",
                                       F.lit(0).alias("_w"), F.lit(1).alias("_m"))
    per_day = (weather.unionByName(mobility)
               .groupBy("area", "date").agg(F.sum("_w").alias("_w"), F.sum("_m").alias("_m")))
    return (per_day.withColumn("month", F.trunc("date", "month"))
            .groupBy("area", "month")
            .agg(F.sum("_w").cast("bigint").alias("weather_days"),
                 F.sum("_m").cast("bigint").alias("mobility_days"),
                 F.count_if((F.col("_w") > 0) & (F.col("_m") > 0)).alias("matched_days")))


def mobility_area_clusters(spark: SparkSession, tables: str, k: int = 4,
                           seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Cluster areas by their monthly mobility profile with k-means.

    Each area's profile is the monthly mean of its six daily changes; a
    month an area lacks takes that area's overall mean of the category (0
    when it has none). The raw rows are aggregated once, into monthly sums
    and counts per area (checkpointed, one row per area and month); the
    overall means, the month list and the profiles all come from that small
    table, and k-means then refines centroids over one row per area.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    shared_root(spark)
    daily = Workload(spark, tables).mobility_daily
    monthly = (daily.withColumn("_month", F.date_format("date", "yyyy-MM"))
               .groupBy("sub_region_1", "_month")
               .agg(*[F.sum(c).alias(f"_s_{c}") for c in MOBILITY_PCT],
                    *[F.count(c).alias(f"_n_{c}") for c in MOBILITY_PCT],
                    F.count(F.lit(1)).alias("_days"))
               .checkpoint())
    months = [r[0] for r in monthly.select("_month").distinct().orderBy("_month").collect()]
    overall = monthly.groupBy("sub_region_1").agg(
        *[F.try_divide(F.sum(f"_s_{c}"), F.sum(f"_n_{c}")).alias(f"_all_{c}")
          for c in MOBILITY_PCT],
        F.sum("_days").alias("days"))
    wide = monthly.groupBy("sub_region_1").pivot("_month", months).agg(
        *[F.first(F.try_divide(F.col(f"_s_{c}"), F.col(f"_n_{c}"))).alias(c)
          for c in MOBILITY_PCT])
    profile = wide.join(overall, "sub_region_1")
    features = [f"{m}_{c}" for m in months for c in MOBILITY_PCT]
    filled = [F.coalesce(F.col(f"`{m}_{c}`"), F.col(f"_all_{c}"), F.lit(0.0)).alias(f"{m}_{c}")
              for m in months for c in MOBILITY_PCT]
    assembled = (VectorAssembler(inputCols=features, outputCol="_features")
                 .transform(profile.select("sub_region_1", "days", *filled))
                 .select("sub_region_1", "days", "_features").checkpoint())
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features",
                   predictionCol="cluster").fit(assembled)
    return model.transform(assembled).select(
        "sub_region_1", F.col("cluster").cast("int"), F.col("days").cast("bigint"))


def region_month_weather_mobility(spark: SparkSession, tables: str) -> DataFrame:
    """Per region and month: mean daily weather beside mean mobility, over matched days.

    Built on the combined daily table, so only days with both weather and
    mobility count; ``days`` is how many there were.
    """
    combined = Workload(spark, tables).combined
    return (combined.withColumn("month", F.trunc("date", "month"))
            .groupBy("region", "month")
            .agg(*[F.avg(m).alias(m) for m in SILVER_MEASURES],
                 *[F.avg(c).alias(c) for c in MOBILITY_PCT],
                 F.count(F.lit(1)).alias("days")))


def workplace_mobility_forecast(spark: SparkSession, tables: str, horizon: int = 28) -> DataFrame:
    """Each area's daily workplace mobility over the last ``horizon`` days, forecast from before."""
    return forecast_workplaces(Workload(spark, tables).mobility_daily, horizon)


def forecast_workplaces(daily: DataFrame, horizon: int = 28, weeks: int = 8) -> DataFrame:
    """Forecast the days after a cutoff that lies ``horizon`` days before the latest one.

    A day is forecast as the mean of the same weekday over the area's last ``weeks``
    weeks before the cutoff, which smooths single odd days; without such days, as the
    area's mean over all its history. ``baseline`` is its last value on that weekday.
    """
    daily = daily.filter(is_number(WORKPLACES)).select(
        "sub_region_1", "date", F.col(WORKPLACES).alias("value"), F.dayofweek("date").alias("weekday"))
    cutoff = F.lit(daily.agg(F.date_sub(F.max("date"), horizon)).first()[0]).cast("date")
    past = daily.filter(F.col("date") <= cutoff)
    recent = F.col("date") > F.date_sub(cutoff, 7 * weeks)
    by_weekday = past.groupBy("sub_region_1", "weekday").agg(
        F.max_by("value", "date").alias("baseline"), F.avg(F.when(recent, F.col("value"))).alias("usual"))
    overall = past.groupBy("sub_region_1").agg(F.avg("value").alias("overall"))
    return (daily.filter(F.col("date") > cutoff).join(overall, "sub_region_1")
            .join(by_weekday, ["sub_region_1", "weekday"], "left")
            .select("sub_region_1", "date", F.col("value").alias("actual"), "baseline",
                    F.coalesce("usual", "overall").alias("predicted")))


def full_week_means(daily: DataFrame, column: str) -> DataFrame:
    """Mean of ``column`` for each area and week, from Monday, that has a number on all seven days."""
    return (daily.where(is_number(column)).groupBy("sub_region_1", monday_of("date").alias("break_week"))
            .agg(F.avg(column).alias("level"), F.count("*").alias("days")).where("days = 7").drop("days"))


def mobility_series_breaks(spark: SparkSession, tables: str, penalty: float = 500.0) -> DataFrame:
    """The weeks in which an area's workplace mobility moved to a new level."""
    weekly = full_week_means(Workload(spark, tables).mobility_daily, WORKPLACES)
    return series_breaks(weekly, "sub_region_1", "break_week", "level", penalty)
