"""Enrich laps with meeting details, the nearest weather reading and a telemetry summary.

All sessions are processed together by including the session in every join key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.columns import existing_columns
from cellcast.functions.dates import micros_to_seconds, to_seconds
from cellcast.functions.numbers import MICROS_PER_SECOND, finite_or_null
from cellcast.operators.asof import join_nearest
from cellcast.operators.cleaning import drop_where_equal, non_finite_to_null
from cellcast.operators.intervals import IntervalIndex
from cellcast.sources.tables import read_table
from cellcast.workspace import checkpoint, run_concurrently

SCHEDULE_TABLE = "race_schedule"
LAPS_TABLE = "race_laps"
WEATHER_TABLE = "race_weather"
TELEMETRY_TABLE = "race_telemetry"

# Sprint, qualifying and race.
SESSION_TYPES = ("S", "Q", "R")

SESSION_KEYS = ["meeting_id", "session_type"]
CAR_KEYS = [*SESSION_KEYS, "driver"]
LAP_SPAN_KEYS = [*CAR_KEYS, "lap_start_us", "lap_end_us"]
WEATHER_COLUMNS = ["air_temp", "track_temp", "humidity"]
DRIVING_COLUMNS = ["avg_speed", "max_throttle", "avg_brake"]
TIME_COLUMNS = [
    "lap_start_us",
    "lap_end_us",
    "lap_time_us",
    "sector1_us",
    "sector2_us",
    "sector3_us",
]

_TYPICAL_LAP_MICROS = 120 * MICROS_PER_SECOND


@dataclass(frozen=True)
class RaceTables:
    """The four source tables of a racing feed."""

    schedule: DataFrame
    laps: DataFrame
    weather: DataFrame
    telemetry: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RaceTables:
        """Read the racing tables from a data directory."""
        table_names = (SCHEDULE_TABLE, LAPS_TABLE, WEATHER_TABLE, TELEMETRY_TABLE)
        return cls(*(read_table(spark, data_dir, name) for name in table_names))

    def sessions(self, session_types: Sequence[str] = SESSION_TYPES) -> DataFrame:
        """Return one row per non-testing meeting and session type, whether or not the session took place."""
        meetings = drop_where_equal(self.schedule, "event_format", "testing")
        return meetings.withColumn(
            "session_type", F.explode(F.lit(list(session_types)))
        )

    def restricted_to(self, sessions: DataFrame) -> RaceTables:
        """Filter laps, weather and telemetry to the given sessions, and add meeting details to each lap."""
        return replace(
            self,
            laps=self.laps.join(sessions, SESSION_KEYS),
            weather=self.weather.join(sessions, SESSION_KEYS, "left_semi"),
            telemetry=self.telemetry.join(sessions, SESSION_KEYS, "left_semi"),
        )


def with_nearest_weather(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Add ``reading_id``, ``gap_s`` and weather columns from the session's reading nearest to each lap's start."""
    readings = non_finite_to_null(
        weather.select(*SESSION_KEYS, "reading_id", "time_us", *WEATHER_COLUMNS)
    )
    joined = join_nearest(
        laps,
        readings,
        SESSION_KEYS,
        "lap_start_us",
        "time_us",
        prefer_highest="reading_id",
    )
    gap_seconds = micros_to_seconds(
        F.col("time_us").cast("decimal(20,0)") - F.col("lap_start_us")
    )
    return joined.withColumn("time_us", gap_seconds).withColumnRenamed(
        "time_us", "gap_s"
    )


def build_lap_index(laps: DataFrame) -> IntervalIndex:
    """Build an interval index over each car's lap start and end times."""
    return IntervalIndex.build(
        laps, CAR_KEYS, "lap_start_us", "lap_end_us", _TYPICAL_LAP_MICROS
    )


def _driving_sums() -> dict[str, Column]:
    speed = finite_or_null(F.col("speed"))
    brake = F.col("brake").cast("int")
    return {
        "n_samples": F.lit(1),
        "speed": speed,
        "n_speeds": speed.isNotNull().cast("int"),
        "brake": brake,
        "n_brakes": brake.isNotNull().cast("int"),
    }


def driving_totals(lap_index: IntervalIndex, telemetry: DataFrame) -> DataFrame:
    """Compute sums, counts and maximum throttle for each lap interval with at least one sample."""
    return lap_index.summarize(
        telemetry,
        "time_us",
        _driving_sums(),
        {"max_throttle": finite_or_null(F.col("throttle"))},
    )


def driving_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial ``driving_totals`` results."""
    return [
        *(F.sum(name).alias(name) for name in _driving_sums()),
        F.max("max_throttle").alias("max_throttle"),
    ]


def driving_measures(totals: DataFrame) -> DataFrame:
    """Derive ``n_samples`` and the driving measures for each lap interval from its ``driving_totals``."""
    return totals.select(
        *LAP_SPAN_KEYS,
        "n_samples",
        F.try_divide("speed", "n_speeds").alias("avg_speed"),
        "max_throttle",
        F.try_divide("brake", "n_brakes").alias("avg_brake"),
    )


def driving_summaries(lap_index: IntervalIndex, telemetry: DataFrame) -> DataFrame:
    """Compute and checkpoint ``driving_measures`` over all telemetry."""
    # Spark can split a skewed join key when the input is materialized, but not when it comes directly from an aggregation.
    return checkpoint(driving_measures(driving_totals(lap_index, telemetry)))


def with_driving_summaries(laps: DataFrame, summaries: DataFrame) -> DataFrame:
    """Left join ``driving_summaries`` onto the laps, setting ``n_samples`` to 0 for laps without samples."""
    return laps.join(summaries, LAP_SPAN_KEYS, "left").fillna(0, subset=["n_samples"])


def with_telemetry(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Add ``n_samples``, mean speed, maximum throttle and braking fraction to each lap."""
    return with_driving_summaries(
        laps, driving_summaries(build_lap_index(laps), telemetry)
    )


def with_weather_and_telemetry(tables: RaceTables) -> DataFrame:
    """Add the nearest weather reading and a telemetry summary to each lap."""
    laps_with_weather, summaries = run_concurrently(
        tables.laps.sparkSession,
        lambda: with_nearest_weather(tables.laps, tables.weather),
        lambda: driving_summaries(build_lap_index(tables.laps), tables.telemetry),
    )
    return with_driving_summaries(laps_with_weather, summaries)


def times_in_seconds(laps: DataFrame) -> list[Column]:
    """Return expressions that convert each ``_us`` time column in ``laps`` to a ``_s`` column in seconds."""
    return [
        to_seconds(F.col(name), laps.schema[name].dataType).alias(
            name.removesuffix("_us") + "_s"
        )
        for name in existing_columns(laps, TIME_COLUMNS)
    ]


def enriched_laps(tables: RaceTables, sessions: DataFrame) -> DataFrame:
    """Return the laps of the given sessions with meeting details, weather, telemetry and times in seconds.

    ``sessions`` is a subset of ``tables.sessions()``. Extra columns in the lap feed are appended
    at the end, with a ``_lap`` suffix if their name collides with an output column.
    """
    metadata_columns = [
        "lap_id",
        *SESSION_KEYS,
        "season",
        "event_name",
        "event_date",
        "driver",
        "lap_number",
    ]
    extra_columns = tables.laps.drop(
        "lap_id", "lap_number", *CAR_KEYS, *TIME_COLUMNS
    ).columns
    temp_names = {name: f"_further{i}" for i, name in enumerate(extra_columns)}
    laps = with_weather_and_telemetry(
        replace(tables, laps=tables.laps.withColumnsRenamed(temp_names)).restricted_to(
            sessions
        )
    )
    base_columns = [
        *existing_columns(laps, metadata_columns),
        *times_in_seconds(laps),
        *WEATHER_COLUMNS,
        *DRIVING_COLUMNS,
    ]
    reserved_names = laps.select(base_columns).columns
    output_names = {
        temp_name: f"{name}_lap" if name.lower() in reserved_names else name
        for name, temp_name in temp_names.items()
    }
    return laps.select(
        *base_columns,
        *(F.col(temp_name).alias(name) for temp_name, name in output_names.items()),
    )
