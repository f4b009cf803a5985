"""Event jobs that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcast.operators.cleaning import nans_to_null
from cellcast.plans.events import cleaning, files, reports
from cellcast.plans.events.cleaning import EVENTS_TABLE, read_raw_events
from cellcast.plans.events.store import REVISIONS_TABLE, EventStore
from cellcast.sources.csv import write_csv
from cellcast.sources.files import unpack_files
from cellcast.sources.schemas import EVENT_RECORD_SCHEMA
from cellcast.sources.tables import read_table, write_parquet
from cellcast.workspace import scratch_path


def event_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into one typed table, quarantining invalid input."""
    landing_dir = unpack_files(
        read_table(spark, data_dir, files.FILES_TABLE), scratch_path(spark, "landing")
    )
    return files.ingest(spark, landing_dir, scratch_path(spark, "ingested")).events


def event_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header and record lengths of every delivered file before loading it."""
    return files.EVENT_DELIVERY.validate(read_table(spark, data_dir, files.FILES_TABLE))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate and invalid rows, repair the rest and cap extreme death estimates."""
    return cleaning.clean_and_cap(read_raw_events(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning drops, repairs and caps."""
    return cleaning.audit_cleaning(read_raw_events(spark, data_dir))


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that cleaning drops, with reasons, so they can be corrected upstream."""
    rejected_df = cleaning.rejected(read_raw_events(spark, data_dir))
    stored_df = write_parquet(
        rejected_df, scratch_path(spark, "rejected"), "quarantine"
    )
    return nans_to_null(
        stored_df.select(
            "event_id", "reason", "date_start", "latitude", "longitude", "best"
        )
    )


def repeated_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the events that still have multiple rows after exact duplicates are removed."""
    return reports.find_duplicate_events(read_raw_events(spark, data_dir))


def winsorize_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly impact of an outlier cap fitted on the training period."""
    return reports.report_train_cap_impact(read_raw_events(spark, data_dir))


def deaths_by_region_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cleaned events by year, region and type of violence."""
    return reports.deaths_by_group(read_raw_events(spark, data_dir))


def event_cell_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every raw event to its calendar month and grid cell."""
    events = read_raw_events(spark, data_dir).select(
        "event_id", "date_start", "latitude", "longitude"
    )
    return reports.with_month_and_cell(events).drop(
        "date_start", "latitude", "longitude"
    )


def event_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw events as CSV and read the same values back."""
    return write_csv(
        read_raw_events(spark, data_dir),
        scratch_path(spark, "export"),
        f"{EVENTS_TABLE}.csv",
    )


def sorted_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events in chronological order with a sequential row number."""
    stored_df = files.export_sorted(
        read_raw_events(spark, data_dir), scratch_path(spark, "export")
    )
    return stored_df.select("position", *files.CHRONOLOGICAL_ORDER)


def event_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the events into a store, merge the revisions and return the current state."""
    store = EventStore(spark, scratch_path(spark, "event-store"))
    store.load(read_raw_events(spark, data_dir))
    store.merge(read_table(spark, data_dir, REVISIONS_TABLE))
    return nans_to_null(
        store.current().select("revision_id", *EVENT_RECORD_SCHEMA.names)
    )
