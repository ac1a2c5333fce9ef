"""Tests that no retries are needed to isolate a failing batch identified by a BatchError."""

import pytest

from starspan.plans.consumption import BatchError, process_pending_batches
from starspan.plans.extracts import Extracts
from starspan.sources.store import TableStore
from starspan.sources.tables import create_literal_df
from tests.support import june

BATCHES = [june(day) for day in range(1, 7)]


@pytest.mark.parametrize("bad", [0, 2, 5])
def test_batches_before_batch_error_are_loaded_together(spark, tmp_path, bad):
    df = create_literal_df(
        spark, [(batch, 1) for batch in BATCHES], "loaded_at timestamp_ntz, n int"
    )
    raw, load_attempts = Extracts.of(rows=df), []

    def fail_on_bad_batch(_: TableStore, extracts: Extracts) -> None:
        load_attempts.append(extracts.batches)
        if BATCHES[bad] in extracts.batches:
            raise BatchError(BATCHES[bad])

    with pytest.raises(BatchError):
        process_pending_batches(
            TableStore(spark, tmp_path), raw, ["rows"], fail_on_bad_batch
        )
    assert load_attempts == [*filter(None, [BATCHES, BATCHES[:bad]])]
    assert TableStore(spark, tmp_path).batches == BATCHES[:bad]

    process_pending_batches(
        TableStore(spark, tmp_path),
        raw,
        ["rows"],
        lambda _, extracts: load_attempts.append(extracts.batches),
    )
    assert load_attempts[-1] == BATCHES[bad:]
