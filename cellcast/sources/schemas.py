"""Explicit schemas for text and streaming inputs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()
_FLAG = BooleanType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_EVENT_DETAIL_FIELDS = {
    "date_start": _TEXT,
    "date_end": _TEXT,
    "latitude": _DOUBLE,
    "longitude": _DOUBLE,
    "country": _TEXT,
    "region": _TEXT,
    "adm_1": _TEXT,
    "type_of_violence": _INT,
    "side_a": _TEXT,
    "side_b": _TEXT,
    "best": _LONG,
    "deaths_civilians": _LONG,
    "source_note": _TEXT,
}

EVENT_RECORD_SCHEMA = _build_schema(event_id=_LONG, **_EVENT_DETAIL_FIELDS)
EVENT_REPORT_SCHEMA = _build_schema(
    event_id=_LONG, **_EVENT_DETAIL_FIELDS, reported_at=_TIME
)
EVENT_REVISION_SCHEMA = _build_schema(
    revision_id=_LONG,
    event_id=_LONG,
    revised_at=_TIME,
    withdrawn=_FLAG,
    **_EVENT_DETAIL_FIELDS,
)

TELEMETRY_SCHEMA = _build_schema(
    meeting_id=_LONG,
    session_type=_TEXT,
    driver=_TEXT,
    time_us=_LONG,
    speed=_DOUBLE,
    throttle=_DOUBLE,
    brake=_FLAG,
)

CENSUS_SCHEMA = _build_schema(
    record_id=_LONG,
    age=_INT,
    workclass=_TEXT,
    education_num=_INT,
    marital_status=_TEXT,
    occupation=_TEXT,
    sex=_TEXT,
    capital_gain=_DOUBLE,
    hours_per_week=_DOUBLE,
    income=_TEXT,
)


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])
