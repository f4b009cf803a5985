"""Persistent event table with revisions applied as upserts and deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.columns import existing_columns
from cellcast.operators.joins import latest_per_key, union_by_name
from cellcast.sources.snapshots import SnapshotTable
from cellcast.workspace import checkpoint

REVISIONS_TABLE = "event_revisions"
REVISION_ORDER = ("revised_at", "revision_id")

_SETTLED = "settled"
_PENDING = "pending"
_LEDGER = "ledger"


def get_latest_revisions(revisions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest revision per event, with the revision metadata and any of ``columns`` that are present."""
    projected_df = revisions.select(
        *dict.fromkeys(
            [*existing_columns(revisions, columns), "withdrawn", *REVISION_ORDER]
        )
    )
    return checkpoint(latest_per_key(projected_df, ["event_id"], REVISION_ORDER))


def merge_latest_revisions(events: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Upsert the output of ``get_latest_revisions`` into ``events`` and drop withdrawn events."""
    unchanged_df = events.join(latest_revisions, "event_id", "left_anti")
    return union_by_name(
        [unchanged_df, latest_revisions.filter(~F.col("withdrawn"))]
    ).select(events.columns)


def apply_revisions(events: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply each event's latest revision as an update, insert or delete."""
    return merge_latest_revisions(
        events, get_latest_revisions(revisions, events.columns)
    )


def _with_layer(df: DataFrame, layer: str) -> DataFrame:
    return df.withColumn("layer", F.lit(layer))


class EventStore:
    """Merge-on-read store for events and their revisions, with three atomically updated layers.

    A week's revisions affect events across the whole table, so rewriting it on each merge would cost
    as much as a full load. Instead, ``merge`` keeps each event's latest revision in a small pending
    layer that is applied to the settled (base) layer at read time. ``compact`` periodically merges
    the two and records the compacted revisions in a ledger, so that late-arriving older revisions
    are still ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, F.col("layer"))

    def load(self, events: DataFrame) -> None:
        """Load the initial events. Does nothing if the store already holds data."""
        if not self._table.exists():
            revision_column_types = {
                "revision_id": "long",
                "revised_at": "timestamp_ntz",
                "withdrawn": "boolean",
            }
            initial_df = events.withColumns(
                {
                    name: F.lit(None).cast(data_type)
                    for name, data_type in revision_column_types.items()
                }
            )
            self._table.replace(_with_layer(initial_df, _SETTLED))

    def merge(self, revisions: DataFrame) -> None:
        """Apply revisions idempotently. The result does not depend on arrival order or batching."""
        candidates = union_by_name(
            [self._table.read([_PENDING, _LEDGER]), _with_layer(revisions, _PENDING)]
        )
        flagged_df = candidates.withColumn("_is_folded", F.col("layer") == _LEDGER)
        latest_revisions = latest_per_key(
            flagged_df, ["event_id"], [*REVISION_ORDER, "_is_folded"]
        )
        self._table.replace(
            latest_revisions.filter(~F.col("_is_folded")).drop("_is_folded")
        )

    def current(self) -> DataFrame:
        """Return the current events; ``revision_id`` is null for those never revised."""
        events = merge_latest_revisions(
            self._table.read([_SETTLED]), self._table.read([_PENDING])
        )
        return events.drop("layer", "revised_at", "withdrawn")

    def compact(self) -> None:
        """Rewrite the settled layer with all revisions applied, so that reads need no join."""
        ledger = self._table.read([_PENDING, _LEDGER]).select(
            "event_id", *REVISION_ORDER
        )
        layers = [
            _with_layer(self.current(), _SETTLED),
            _with_layer(latest_per_key(ledger, ["event_id"], REVISION_ORDER), _LEDGER),
        ]
        self._table.replace(union_by_name(layers), emptied=[_SETTLED, _PENDING])
