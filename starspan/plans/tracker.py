"""Domain definitions for the work-item tracker's extracts: stays, items and status codes.

A *stay* is one period that an item spent in one status: a span of the timespan fact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspan.operators.screening import latest_snapshots
from starspan.operators.skew import HotKeys
from starspan.operators.timespan import (
    TimespanSpec,
    build_spans,
    deduplicate_spans,
    latest_spans,
)
from starspan.plans.extracts import Extracts
from starspan.sources.schemas import BATCH_COLUMN

# Tracker status codes that have a fixed meaning.
IN_PROGRESS = 2
RESOLVED = 3
WITHDRAWN = 5
FINISHED = (RESOLVED, WITHDRAWN)
PAUSED = (4, 6)

ITEM_KEY = ("work_item_id",)
ITEM_DATES = ("start_date", "target_date", "completed_date")

STAYS = TimespanSpec(
    entity=ITEM_KEY,
    state="status_id",
    start="start_date",
    end="end_date",
    tiebreak="history_id",
    batch=BATCH_COLUMN,
    attributes=("location_id",),
)


def find_hot_item_keys(raw: Extracts) -> HotKeys:
    """Return the skewed keys of items with very long histories, such as standing tickets."""
    return raw.hot_keys("raw_state_history", "work_item_id")


def stays(raw: Extracts, look_ahead: Sequence[str] = ()) -> DataFrame:
    """Build stays from the full history, each closed by the next. See `timespan.build_spans`."""
    return build_spans(
        raw["raw_state_history"], STAYS, find_hot_item_keys(raw), look_ahead
    )


def stay_starts(raw: Extracts) -> DataFrame:
    """Return deduplicated stays without end times, for callers that do not need them ordered."""
    return deduplicate_spans(raw["raw_state_history"], STAYS)


def latest_stays(raw: Extracts) -> DataFrame:
    """Return each item's ``last_status_id`` and ``last_start_ts``."""
    return latest_spans(raw["raw_state_history"], STAYS).withColumnsRenamed(
        {"status_id": "last_status_id", "start_ts": "last_start_ts"}
    )


def items(raw: Extracts) -> DataFrame:
    """Return the latest unambiguous snapshot of each item."""
    return latest_snapshots(raw["raw_work_item"], ITEM_KEY)


def dated_items(raw: Extracts) -> DataFrame:
    """Return `items` with the start, target and completion times cast to dates."""
    return items(raw).withColumns({name: F.to_date(name) for name in ITEM_DATES})
