"""Streaming jobs. Each takes a stream and an output directory and returns a writer and a reader for its results.

Reports can arrive years late and must not be dropped, so no watermarks are used. Aggregations keep state
per month and cell, and revisions per revised event. Deduplication stores a 16-byte key per distinct
event; at scale, use the RocksDB state store, as configured by ``build_session``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from cellcast.functions.columns import explode_range, named
from cellcast.functions.dates import month_end
from cellcast.functions.grid import WORLD, Grid
from cellcast.functions.numbers import clip_upper
from cellcast.plans.events.cleaning import (
    REQUIRED_COLUMNS,
    normalize_and_validate_columns,
    clean,
)
from cellcast.plans.events.files import EVENT_DELIVERY, ingest_deliveries
from cellcast.plans.events.store import REVISION_ORDER
from cellcast.plans.heatmap.severity import MAP_KEY, monthly_shares, severity_aggregates
from cellcast.plans.panel.features import PANEL_KEYS, ROLLING_MONTHS
from cellcast.plans.racing.laps import (
    DRIVING_COLUMNS,
    driving_measures,
    driving_totals,
    build_lap_index,
    driving_merge_aggregates,
)
from cellcast.sources.batch_log import BatchLog
from cellcast.sources.files import (
    MetadataFolder,
    child_path,
    read_empty_files,
    stream_text_files,
)
from cellcast.sources.tables import create_empty_df, write_parquet
from cellcast.streaming.runner import catch_up, checkpointed, build_file_stream_options


@dataclass(frozen=True)
class StreamingJob:
    """An unstarted streaming query and a callable that reads its current output."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all new data since the last run and return the stored result."""
        catch_up(self.writer)
        return self.result()


def _build_upsert_job(
    aggregated_df: DataFrame, output_dir: str, keys: Sequence[str]
) -> StreamingJob:
    """Build a job that upserts a streaming aggregation into a table, writing only the keys that changed."""
    spark = aggregated_df.sparkSession
    batch_log = BatchLog(spark, output_dir, keys)
    writer = (
        checkpointed(aggregated_df, output_dir)
        .outputMode("update")
        .foreachBatch(batch_log.add)
    )
    return StreamingJob(
        writer,
        lambda: (
            batch_log.read()
            if batch_log.table.exists()
            else create_empty_df(spark, aggregated_df.schema)
        ),
    )


def _read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not MetadataFolder(spark, path).names():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def ingest_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> StreamingJob:
    """Ingest each incoming event CSV file exactly once into ``<output_dir>/events`` or ``<output_dir>/quarantine``.

    The streaming source skips zero-byte files, so they are quarantined separately each time the job is built.
    """
    files = stream_text_files(
        spark, landing_dir, **build_file_stream_options(files_per_batch)
    )
    empty_files = EVENT_DELIVERY.parse(read_empty_files(spark, landing_dir))
    write_parquet(
        EVENT_DELIVERY.quarantined(empty_files), output_dir, "quarantine/batch=-1"
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each micro-batch overwrites its own partition directories, so retries are idempotent.
        ingest_deliveries(batch_df, output_dir, f"batch={batch_id}")

    schema = StructType([files.schema["file_name"], *EVENT_DELIVERY.schema])
    writer = checkpointed(files, output_dir).foreachBatch(ingest_batch)
    return StreamingJob(
        writer, lambda: _read_if_exists(spark, child_path(output_dir, "events"), schema)
    )


def clean_reports(reports: DataFrame, output_dir: str) -> StreamingJob:
    """Append cleaned events to ``<output_dir>/events``, dropping duplicates regardless of how late they arrive."""
    events = clean(
        reports,
        [named(name) for name in normalize_and_validate_columns(reports).columns],
    )
    path = child_path(output_dir, "events")
    writer = checkpointed(events, output_dir).format("parquet").option("path", path)
    return StreamingJob(
        writer, lambda: _read_if_exists(reports.sparkSession, path, events.schema)
    )


def _cell_id_column(grid: Grid) -> Column:
    return grid.cell_id(F.col("latitude"), F.col("longitude")).alias("cell_id")


def month_cell_totals(
    reports: DataFrame, output_dir: str, deaths_cap: float | None, grid: Grid = WORLD
) -> StreamingJob:
    """Maintain totals of cleaned events per month and cell, clipping each event's deaths to a pre-fitted cap."""
    totals = (
        clean(reports, [*REQUIRED_COLUMNS, "reported_at"])
        .groupBy(month_end(F.col("date_start")).alias("month"), _cell_id_column(grid))
        .agg(
            F.sum(clip_upper(F.col("best"), deaths_cap)).alias("deaths"),
            F.count("*").alias("events"),
            F.sum("deaths_civilians").alias("deaths_civilians"),
            F.max("reported_at").alias("last_reported"),
        )
    )
    return _build_upsert_job(totals, output_dir, PANEL_KEYS)


def rolling_totals(
    reports: DataFrame,
    output_dir: str,
    window_months: int = ROLLING_MONTHS,
    grid: Grid = WORLD,
) -> StreamingJob:
    """Aggregate deaths and events per cell over a sliding window of calendar months."""
    month_offset = F.col("age")
    totals = (
        clean(reports, ["date_start", "latitude", "longitude", "best"])
        .withColumn("age", explode_range(range(window_months)))
        .groupBy(
            month_end(F.add_months("date_start", month_offset)).alias("month"),
            _cell_id_column(grid),
        )
        .agg(
            F.sum(F.when(month_offset == 0, F.col("best")).otherwise(0)).alias(
                "deaths"
            ),
            F.sum("best").alias(f"deaths_roll{window_months}_sum"),
            F.count("*").alias(f"events_roll{window_months}_sum"),
        )
    )
    return _build_upsert_job(totals, output_dir, PANEL_KEYS)


def live_heatmap(
    reports: DataFrame, output_dir: str, grid: Grid = WORLD
) -> StreamingJob:
    """Maintain the severity heatmap, including the number of monthly shares aggregated into each cell."""
    cells = (
        monthly_shares(reports, grid)
        .groupBy(*MAP_KEY)
        .agg(*severity_aggregates(), F.count("*").alias("n_shares"))
    )
    return _build_upsert_job(cells, output_dir, MAP_KEY)


def current_revisions(revisions: DataFrame, output_dir: str) -> StreamingJob:
    """Maintain the latest revision and ``n_revisions`` for each revised event, regardless of arrival order."""
    revision_struct = F.struct(*revisions.drop("event_id").columns)
    latest_revisions = (
        revisions.dropDuplicates(["revision_id"])
        .groupBy("event_id")
        .agg(
            F.max_by(revision_struct, F.struct(*REVISION_ORDER)).alias("winner"),
            F.count("*").alias("n_revisions"),
        )
        .select("event_id", "winner.*", "n_revisions")
    )
    return _build_upsert_job(latest_revisions, output_dir, ["event_id"])


def lap_summaries(
    telemetry: DataFrame, laps: DataFrame, output_dir: str
) -> StreamingJob:
    """Aggregate speed, throttle and braking per lap, using a static table of laps.

    Each micro-batch appends partial aggregates, so completed laps need no streaming state and aren't rewritten.
    """
    spark = laps.sparkSession
    lap_index = build_lap_index(laps).stored()
    batch_log = BatchLog(
        spark, output_dir, lap_index.interval, driving_merge_aggregates()
    )

    def append_batch_totals(batch_df: DataFrame, batch_id: int) -> None:
        batch_log.add(driving_totals(lap_index, batch_df), batch_id)

    def read_lap_summaries() -> DataFrame:
        totals = (
            batch_log.read()
            if batch_log.table.exists()
            else driving_totals(lap_index, create_empty_df(spark, telemetry.schema))
        )
        return (
            driving_measures(totals)
            .join(laps, lap_index.interval)
            .select("lap_id", "n_samples", *DRIVING_COLUMNS)
        )

    return StreamingJob(
        checkpointed(telemetry, output_dir).foreachBatch(append_batch_totals),
        read_lap_summaries,
    )
