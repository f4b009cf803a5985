"""Per-session reports on laps, weather and telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.functions.levels import settled
from cellcast.operators.joins import union_by_name
from cellcast.operators.kendall import kendall_tau
from cellcast.plans.racing.laps import (
    DRIVING_COLUMNS,
    SESSION_KEYS,
    WEATHER_COLUMNS,
    RaceTables,
    driving_summaries,
    build_lap_index,
    with_weather_and_telemetry,
    with_driving_summaries,
)


def audit_session_coverage(tables: RaceTables) -> DataFrame:
    """Report row counts and the number of unmatched laps and telemetry samples for each scheduled session."""
    lap_index = build_lap_index(tables.laps)
    laps = with_driving_summaries(
        tables.laps, driving_summaries(lap_index, tables.telemetry)
    )
    counts = union_by_name(
        [
            laps.groupBy(SESSION_KEYS).agg(
                F.count("*").alias("n_laps"),
                F.count("lap_start_us").alias("timed_laps"),
                F.count_if(F.col("n_samples") == 0).alias("laps_without_telemetry"),
            ),
            tables.weather.groupBy(SESSION_KEYS).agg(
                F.count("*").alias("n_readings"),
                F.count("time_us").alias("timed_readings"),
            ),
            tables.telemetry.groupBy(SESSION_KEYS).agg(F.count("*").alias("n_samples")),
            lap_index.strays(tables.telemetry, "time_us")
            .groupBy(SESSION_KEYS)
            .agg(F.count("*").alias("stray_samples")),
        ]
    )
    count_columns = counts.drop(*SESSION_KEYS).columns
    totals = counts.groupBy(SESSION_KEYS).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    # The nearest-reading join has no maximum gap, so one timestamped reading matches every lap with a start time.
    n_laps_with_weather = F.when(
        F.col("timed_readings") > 0, F.col("timed_laps")
    ).otherwise(0)
    return (
        tables.sessions()
        .join(totals, SESSION_KEYS, "left")
        .fillna(0, subset=count_columns)
        .select(
            *SESSION_KEYS,
            "season",
            "n_laps",
            "n_readings",
            "n_samples",
            (F.col("n_laps") - n_laps_with_weather).alias("laps_without_weather"),
            "laps_without_telemetry",
            "stray_samples",
            (F.col("n_laps") == 0).alias("skipped"),
        )
    )


def lap_time_correlations(tables: RaceTables) -> DataFrame:
    """Compute Kendall's tau between lap time and each weather and driving measure, per session."""
    keys = [*SESSION_KEYS, "measure"]
    measures = [*WEATHER_COLUMNS, *DRIVING_COLUMNS]
    observations = (
        with_weather_and_telemetry(tables)
        .unpivot([*SESSION_KEYS, "lap_time_us"], measures, "measure", "value")
        .dropna()
    )
    grouped = observations.groupBy(
        *keys, F.col("lap_time_us").alias("x"), settled(F.col("value")).alias("y")
    )
    correlations = kendall_tau(grouped.agg(F.count("*").alias("n")), keys)
    spine = (
        tables.laps.select(SESSION_KEYS)
        .distinct()
        .withColumn("measure", F.explode(F.lit(measures)))
    )
    return spine.join(correlations, keys, "left").select(
        *keys, F.coalesce("n", F.lit(0)).alias("n_laps"), "tau"
    )


def session_summaries(enriched_laps: DataFrame) -> DataFrame:
    """Aggregate enriched laps into one summary row per session."""
    return enriched_laps.groupBy(*SESSION_KEYS, "season").agg(
        F.count("*").alias("n_laps"),
        F.count_distinct("driver").alias("n_drivers"),
        F.min("lap_time_s").alias("best_lap_s"),
        F.avg("track_temp").alias("mean_track_temp"),
        F.avg("avg_speed").alias("mean_speed"),
    )
