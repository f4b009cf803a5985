"""Tests for file I/O, table storage and recovery from interrupted jobs."""

from __future__ import annotations

import csv
import io
import json
import random
from collections import Counter
from datetime import date
from itertools import product

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellcast import workspace
from cellcast.plans.events.cleaning import read_raw_events, read_events
from cellcast.plans.events.files import EVENT_DELIVERY, export_sorted, ingest
from cellcast.plans.events.store import EventStore, apply_revisions
from cellcast.plans.heatmap.refresh import StoredHeatmap, may_overlap_months
from cellcast.plans.heatmap.severity import heatmap
from cellcast.plans.profiling.census import read_census
from cellcast.plans.racing.exports import LapArchive, export_season
from cellcast.plans.racing.laps import RaceTables
from cellcast.sources import batch_log
from cellcast.sources.csv import write_csv
from cellcast.sources.deliveries import DeliveryFormat
from cellcast.sources.files import child_path, read_all_files, unpack_files
from cellcast.sources.schemas import EVENT_REPORT_SCHEMA
from cellcast.sources.shapes import read_shapes
from cellcast.sources.snapshots import SnapshotTable
from cellcast.sources.tables import read_table
from tests import awkward_data
from tests.awkward_data import make_box, make_event
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    get_physical_plan,
    rows,
    run_named_statement,
    crash_before_commit,
    table,
)


def test_cluster_masters_require_checkpoint_dir():
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            workspace.create_local_temp_folder(master)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert workspace.scratch_path(spark, "x").startswith(
        spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("name", ["", ".", "..", "a/../..", "/"])
def test_child_path_rejects_base_dir_and_path_traversal(name):
    with pytest.raises(ValueError, match="inside the folder"):
        child_path("/data", name)


def test_write_csv_overwrites_only_its_own_output(spark, tmp_path):
    write_csv(spark.range(5), str(tmp_path), "ours")
    assert write_csv(spark.range(2), str(tmp_path), "ours").count() == 2

    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs/thesis.txt").write_text("irreplaceable")
    with pytest.raises(FileExistsError, match="theirs"):
        write_csv(spark.range(2), str(tmp_path), "theirs")
    assert (tmp_path / "theirs/thesis.txt").exists()


def test_unpack_files_preserves_content_and_writes_only_to_target_dir(spark, tmp_path):
    files = awkward_data.event_files()
    folder = unpack_files(
        table(spark, files, awkward_data.FILES_SCHEMA), str(tmp_path / "with space")
    )
    assert rows(read_all_files(spark, folder)) == sorted(files)
    assert (tmp_path / "with space/windows.csv").read_bytes() == dict(files)[
        "windows.csv"
    ].encode()
    assert [path.name for path in tmp_path.iterdir()] == ["with space"]


def test_read_all_files_includes_nested_empty_files(spark, tmp_path):
    (tmp_path / "a+b/100% c").mkdir(parents=True)
    for name, text in {
        "a+b/100% c/none.csv": "",
        "a+b/100% c/some+more.csv": "x",
        "_SUCCESS": "",
    }.items():
        (tmp_path / name).write_text(text)
    assert rows(read_all_files(spark, str(tmp_path))) == [
        ("none.csv", ""),
        ("some+more.csv", "x"),
    ]


def test_invalid_files_and_records_are_quarantined(spark, tmp_path):
    landing_dir = unpack_files(
        table(spark, awkward_data.event_files(), awkward_data.FILES_SCHEMA),
        str(tmp_path / "landing"),
    )
    quarantined_rows = rows(ingest(spark, landing_dir, str(tmp_path)).quarantine)
    assert [row[:2] for row in quarantined_rows] == [
        ("blank.csv", "empty"),
        ("empty.csv", "empty"),
        ("incomplete.csv", "missing_columns"),
        ("ragged.csv", "too_many_fields"),
        ("repeated.csv", "repeated_columns"),
    ]
    assert quarantined_rows[3][2] == "4,2021-10-01,1,2,3,4,five,six"


def test_delivery_parser_matches_csv_module_on_long_fields(spark):
    notes = [
        '"' * 50_000,
        "a,\n" * 50_000,
        *(row["source_note"] for row in awkward_data.events() if "source_note" in row),
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [
            [*EVENT_DELIVERY.required, "source_note"],
            *(["", 1, 2, 3, 4, note] for note in notes),
        ]
    )
    parsed_df = EVENT_DELIVERY.accepted(
        EVENT_DELIVERY.parse(
            table(spark, [("f", buffer.getvalue())], awkward_data.FILES_SCHEMA)
        )
    )
    assert [row.source_note for row in parsed_df.collect()] == notes


def test_delivery_parser_matches_csv_module_on_random_input(spark):
    rng, files, expected = random.Random(9), [], []
    for file_index in range(300):
        records = [
            ["".join(rng.choices('a ",\r\n\\', k=rng.randrange(5))) for _ in "ab"]
            for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerows(["ab", *records])
        files.append(
            (
                str(file_index),
                rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue(),
            )
        )
        expected += [(str(file_index), a or None, b or None) for a, b in records]
    delivery_format = DeliveryFormat(
        StructType.fromDDL("a string, b string"), required=["a"]
    )
    parsed_df = delivery_format.parse(table(spark, files, awkward_data.FILES_SCHEMA))
    assert [
        tuple(row) for row in delivery_format.accepted(parsed_df).collect()
    ] == expected


def test_csv_export_is_readable_by_csv_module(spark, awkward_dir, tmp_path):
    write_csv(read_raw_events(spark, awkward_dir), str(tmp_path), "events.csv")
    note_counts = Counter()
    for path in (tmp_path / "events.csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            note_counts.update(record["source_note"] for record in csv.DictReader(file))
    assert note_counts == Counter(
        row.get("source_note", "") for row in awkward_data.events()
    )


def test_special_characters_round_trip_through_csv(spark, tmp_path):
    special_chars = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "\0",
        "#",
        "a",
        "\x85",
        "\N{BYTE ORDER MARK}",
    ]
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in product(special_chars, repeat=length)
        ),
    ]
    df = table(
        spark,
        [(row_id, text, text) for row_id, text in enumerate(texts)],
        "id int, inner string, last string",
    )
    assert rows(write_csv(df, str(tmp_path), "texts", quote_empty=True)) == rows(df)


def test_events_are_read_from_csv_by_column_name(spark, tmp_path):
    (tmp_path / "events.csv").write_text(
        '\N{BYTE ORDER MARK} BEST ,Latitude,other\r\n3.0,-1.5,"a\nb"\r\nNA,,\r\n',
        encoding="utf-8",
    )
    events_df = read_events(spark, str(tmp_path / "events.csv"))
    assert events_df.dtypes == [
        ("best", "bigint"),
        ("latitude", "double"),
        ("other", "string"),
    ]
    assert rows(events_df) == [(3, -1.5, "a\nb"), (None, None, None)]


@pytest.mark.parametrize("one_line_records", [False, True])
def test_read_events_pads_missing_fields_and_rejects_extra_fields(
    spark, tmp_path, one_line_records
):
    (tmp_path / "short.csv").write_text('best,country,rank\n1,"a,b,c"\n2,x,7\n')
    events_df = read_events(
        spark,
        str(tmp_path / "short.csv"),
        infer_others=True,
        one_line_records=one_line_records,
    )
    assert events_df.dtypes[-1] == ("rank", "bigint") and rows(events_df) == [
        (1, "a,b,c", None),
        (2, "x", 7),
    ]
    (tmp_path / "long.csv").write_text("best,country,rank\n1,x,7\n2,x,1,,5\n")
    with pytest.raises(Exception, match="more fields than the header: 2,x,1,,5"):
        read_events(
            spark, str(tmp_path / "long.csv"), one_line_records=one_line_records
        ).select("best").collect()


def test_large_csv_is_split_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "events.csv").write_text("best\n" + "1\n" * 250_000)
    assert (
        read_events(spark, str(tmp_path / "events.csv"))
        .select(F.spark_partition_id())
        .distinct()
        .count()
        >= 3
    )


def test_read_census_infers_types_for_columns_not_in_schema(spark, tmp_path):
    (tmp_path / "census.csv").write_text(
        "Age,capital-gain,children,city,blank\n30,1.5,2,7,\n ?,3,NA, Lima,\n"
    )
    census_df = read_census(spark, str(tmp_path / "census.csv"))
    assert [data_type for _, data_type in census_df.dtypes] == [
        "int",
        "double",
        "bigint",
        "string",
        "string",
    ]
    assert rows(census_df) == [
        (30, 1.5, 2, "7", None),
        (None, 3.0, None, " Lima", None),
    ]


def test_geojson_shapes_are_split_into_polygons(spark, tmp_path):
    def make_feature(code, geom_type, coordinates):
        return {
            "properties": {"iso": code, "area": 1.5},
            "geometry": {"type": geom_type, "coordinates": coordinates},
        }

    polygons = [
        [make_box(0, 0, 4, 4), make_box(1, 1, 2.5, 2)],
        [make_box(5, 5, 6, 6)],
        [make_box(7, 7, 8, 8)],
    ]
    polygon, *multipolygon = [
        [[[point["x"], point["y"]] for point in ring] for ring in rings]
        for rings in polygons
    ]
    features = [
        make_feature("AAA", "Polygon", polygon),
        make_feature("BBB", "MultiPolygon", multipolygon),
        make_feature("C", "Point", [0, 0]),
    ]
    (tmp_path / "world.geojson").write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )

    shapes = (
        read_shapes(spark, str(tmp_path / "world.geojson"), code_property="iso")
        .toArrow()
        .to_pydict()
    )
    assert (shapes["country_code"], shapes["rings"]) == (
        ["AAA", "BBB", "BBB"],
        polygons,
    )
    assert len(set(shapes["shape_id"])) == 3


def test_export_sorted_file_name_order_matches_row_order(
    spark, awkward_dir, tmp_path, many_ranges
):
    raw_df = read_raw_events(spark, awkward_dir)
    export_sorted(raw_df, str(tmp_path))
    paths = sorted((tmp_path / "sorted_events").glob("*.parquet"))
    stored = pd.concat(map(pd.read_parquet, paths))
    assert len(paths) > 1 and set(raw_df.columns) < set(stored)
    assert list(stored["position"]) == list(range(1, raw_df.count() + 1))


def test_snapshot_table_unions_partitions_by_column_name(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path), F.col("part"))
    snapshot_table.replace(
        table(spark, [("a/b", 1), ("gone", 2)], "part string, x int")
    )
    previous_snapshot_df = snapshot_table.read()
    snapshot_table.replace(
        table(spark, [(3, "c")], "y int, part string"), emptied=["gone"]
    )
    assert rows(snapshot_table.read()) == [("a/b", 1, None), ("c", None, 3)]
    assert rows(previous_snapshot_df) == [("a/b", 1), ("gone", 2)]
    assert snapshot_table.unused_folders() == []

    snapshot_table.replace(table(spark, [("a/b",)], "part string"))
    assert snapshot_table.unused_folders() == [
        str(path) for path in tmp_path.glob("data/1-*")
    ]


def test_batch_log_writes_incrementally_and_compacts_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_log, "FAN_IN", 3)
    monkeypatch.setattr(batch_log, "_KEPT_VERSIONS", 2)
    batch_log.BatchLog(spark, str(tmp_path), ["id"]).add(
        spark.range(5000).withColumn("seen", F.lit(0)), 0
    )
    log = batch_log.BatchLog(spark, str(tmp_path), ["id"])
    for batch_id in [*range(1, 10), 9]:
        log.add(
            spark.range(batch_id, batch_id + 40, numPartitions=1).withColumn(
                "seen", F.lit(batch_id)
            ),
            batch_id,
        )
    assert (
        sorted(log.table.folders()) == ["8", "9"]
        and log.table.read(["9"]).count() == 40
    )
    assert rows(log.read()) == [
        (key, min(key, 9) if key < 49 else 0) for key in range(5000)
    ]
    # The first version was written by an earlier run, so it is listed for removal but not removed.
    assert [int(path.stem) for path in sorted(tmp_path.glob("manifests/*.json"))] == [
        1,
        9,
        10,
    ]
    assert (
        len(list(tmp_path.glob("data/*"))) == 3 and len(log.table.unused_folders()) == 1
    )


def test_event_store_upsert_is_idempotent_across_crashes_and_compaction(
    spark, awkward_dir, tmp_path
):
    raw_df = read_raw_events(spark, awkward_dir)
    revisions_df = read_table(spark, awkward_dir, "event_revisions")
    store = EventStore(spark, str(tmp_path))
    store.load(raw_df)
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        store.merge(revisions_df)
    assert store.current().where("revision_id is null").count() == raw_df.count()

    store.load(raw_df.limit(1))
    store.merge(revisions_df.where("revision_id % 2 = 0"))
    store.compact()
    store.merge(revisions_df.where("revision_id % 2 = 1"))
    expected = run_named_statement("event_store_upsert", awkward_dir).drop_columns(
        ["latitude", "longitude"]
    )
    assert_same_rows(store.current().select(expected.column_names).toArrow(), expected)
    store.compact()
    store.merge(revisions_df)
    assert_same_rows(store.current().select(expected.column_names).toArrow(), expected)


def test_refresh_overwrites_only_affected_month_partitions(spark, tmp_path):
    events_df = table(
        spark,
        [make_event(month, date_start=f"2021-0{month}-01") for month in (1, 2, 3)],
        EVENT_REPORT_SCHEMA,
    )
    updates = [
        make_event(1, date_start="2021-05-01"),
        make_event(2, date_start="2021-02-01", source_note="renamed"),
    ]
    revision_columns = {
        "withdrawn": F.lit(False),
        "revision_id": F.col("event_id"),
        "revised_at": F.col("reported_at"),
    }
    revisions_df = table(spark, updates, EVENT_REPORT_SCHEMA).withColumns(
        revision_columns
    )
    updated_df = apply_revisions(events_df, revisions_df)
    stored_heatmap = StoredHeatmap(spark, str(tmp_path))
    stored_heatmap.rebuild(events_df)
    folders = stored_heatmap.table.folders()

    with crash_before_commit(), pytest.raises(SimulatedCrash):
        stored_heatmap.refresh(events_df, revisions_df)
    assert stored_heatmap.table.folders() == folders

    assert [
        (row[0].month, *row[3:5])
        for row in rows(stored_heatmap.refresh(events_df, revisions_df))
    ] == [(1, 3, 0), (5, 0, 3)]
    assert {
        month for month, _ in stored_heatmap.table.folders().items() & folders.items()
    } == {"2021-02-01", "2021-03-01"}
    assert stored_heatmap.refresh(events_df, revisions_df).count() == 0
    assert rows(stored_heatmap.table.read()) == rows(heatmap(updated_df))


def test_refresh_filter_is_pushed_down_and_preserves_results(spark, awkward_dir):
    raw_df = read_raw_events(spark, awkward_dir)
    months = [date(2021, 8, 1), date(2021, 9, 1), date(2022, 1, 1)]
    filtered_df = heatmap(raw_df.where(may_overlap_months(months)))
    month_filter = F.col("month").isin(months)
    assert "LessThan(date_start,2021-09-02)" in get_physical_plan(filtered_df)
    assert (
        rows(filtered_df.where(month_filter))
        == rows(heatmap(raw_df).where(month_filter))
        != []
    )


def test_lap_archive_backfill_retries_only_uncommitted_partitions(
    spark, awkward_dir, tmp_path
):
    race_tables = RaceTables.read(spark, awkward_dir)
    archive = LapArchive(spark, str(tmp_path))
    steps = archive.backfill_steps(race_tables, parts_per_step=1)
    assert next(steps) == ["2023-R"]
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        next(steps)
    assert archive.backfill(race_tables) == ["2024-Q", "2024-R", "2024-S"]
    assert archive.backfill(race_tables) == []
    assert_same_rows(
        archive.table.read().toArrow(),
        run_named_statement("lap_enrichment", awkward_dir),
    )


@pytest.mark.parametrize("session_types", ["FP1", "r", ["R", "X"], []])
def test_invalid_session_types_are_rejected_before_reading(spark, session_types):
    with pytest.raises(ValueError, match="Session types"):
        export_season(spark, "/nowhere", 2024, session_types)
