"""Test that models beat naive baselines on held-out items without label leakage."""

from datetime import datetime, timedelta
from random import Random

import pandas as pd
import pytest

from starspan.defaults import SCORED_FROM
from starspan.models.intake import forecast_intake
from starspan.models.outcomes import predict_completion_days, predict_sla_breach
from starspan.models.outliers import unusual_lifecycles
from starspan.plans.tracker import ITEM_DATES
from starspan.sql_text import load_sql
from tests.support import assert_rows, run_sql, write_extracts

ITEMS_SUBQUERY = f"({load_sql('items')})"


@pytest.fixture(scope="module")
def large_dir(sample_root) -> str:
    return str(sample_root / "sf0.1")


def test_breach_scores_meet_auc_threshold_on_held_out_items(spark, large_dir):
    scores_df = predict_sla_breach(spark, large_dir)
    outcomes_sql = f"""
        SELECT work_item_id, completed_day IS NULL OR completed_day > target_day AS breached
        FROM {ITEMS_SUBQUERY} WHERE start_date >= '2024-04-01' AND target_date < '2024-07-01'
    """
    assert_rows(scores_df.drop("breach_probability"), run_sql(outcomes_sql, large_dir))

    scores_pdf = scores_df.toPandas()
    ranks = scores_pdf.breach_probability.rank()
    num_breached = scores_pdf.breached.sum()
    roc_auc = (ranks[scores_pdf.breached].mean() - (num_breached + 1) / 2) / (
        len(scores_pdf) - num_breached
    )
    assert scores_pdf.breach_probability.between(0, 1).all()
    assert roc_auc >= 0.65


def test_predicted_days_beat_training_median_baseline(spark, large_dir):
    durations_sql = f"""
        SELECT work_item_id, start_date,
            if(completed_date >= start_date, epoch(completed_date - start_date) / 86400, NULL)
                AS actual_days
        FROM {ITEMS_SUBQUERY}
    """
    predictions_df = predict_completion_days(spark, large_dir)
    holdout_sql = f"SELECT * EXCLUDE (start_date) FROM ({durations_sql}) WHERE start_date >= '2024-04-01'"
    assert_rows(predictions_df.drop("predicted_days"), run_sql(holdout_sql, large_dir))

    durations_pdf = pd.DataFrame(run_sql(durations_sql, large_dir))
    predictions_pdf = predictions_df.toPandas()
    training_median = durations_pdf[
        durations_pdf.start_date < SCORED_FROM
    ].actual_days.median()
    assert (predictions_pdf.predicted_days >= 0).all()
    mae = (predictions_pdf.predicted_days - predictions_pdf.actual_days).abs().mean()
    assert mae < 0.9 * (training_median - predictions_pdf.actual_days).abs().mean()


def test_forecast_beats_per_priority_mean_baseline(spark, large_dir):
    baseline_sql = f"""
        SELECT priority_id, count(*) / (DATE '2024-06-01' - min(min(start_day)) OVER ()) AS mean
        FROM {ITEMS_SUBQUERY} WHERE start_day < '2024-06-01' GROUP BY priority_id
    """
    mean_by_priority = {
        row["priority_id"]: row["mean"] for row in run_sql(baseline_sql, large_dir)
    }
    forecast_df = forecast_intake(spark, large_dir)
    actuals_sql = f"""
        SELECT priority_id, start_day AS forecast_date, count(*) AS actual_items
        FROM {ITEMS_SUBQUERY} WHERE start_day BETWEEN '2024-06-01' AND '2024-06-28' GROUP BY ALL
    """
    nonzero_actuals_df = forecast_df.where("actual_items > 0").drop("forecast_items")
    assert_rows(nonzero_actuals_df, run_sql(actuals_sql, large_dir))

    forecast_pdf = forecast_df.toPandas()
    assert len(forecast_pdf) == 28 * len(mean_by_priority)
    total_abs_error = (
        (forecast_pdf.forecast_items - forecast_pdf.actual_items).abs().sum()
    )
    assert (
        total_abs_error
        <= 0.4
        * (forecast_pdf.priority_id.map(mean_by_priority) - forecast_pdf.actual_items)
        .abs()
        .sum()
    )


def test_forecast_uses_full_training_history(spark, tmp_path):
    days = [datetime(2024, 3, 1) - timedelta(days=offset) for offset in range(200)]
    rows = [
        {
            "work_item_id": item_id,
            "priority_id": 1,
            "start_date": day,
            "loaded_at": days[0],
        }
        for item_id, day in enumerate(days)
    ]
    landing_dir = write_extracts(tmp_path, {"raw_work_item": rows})
    # Intake is zero for the last three months; older data dominates only with a long half-life.
    for half_life_days, expected in ((42, 0.0), (3_650, 1.0)):
        forecast_df = forecast_intake(spark, landing_dir, half_life_days=half_life_days)
        assert_rows(forecast_df.select("forecast_items").distinct(), [(expected,)])


def test_predictions_are_independent_of_row_order_and_held_out_labels(
    spark, sample_dir, tmp_path, for_each
):
    def mask_label(row: dict) -> dict:
        is_held_out = row["start_date"] and row["start_date"] >= SCORED_FROM
        return row | {"completed_date": None} if is_held_out else row

    rows = run_sql(load_sql("item_snapshots"), sample_dir)
    masked_rows = [mask_label(row) for row in reversed(rows)]
    landing_dirs = (
        write_extracts(tmp_path / "full", {"raw_work_item": rows}),
        write_extracts(tmp_path / "blinded", {"raw_work_item": masked_rows}),
    )

    @for_each([predict_sla_breach, predict_completion_days])
    def check(job):
        assert_rows(
            *(
                job(spark, landing_dir).drop("breached", "actual_days")
                for landing_dir in landing_dirs
            )
        )


@pytest.mark.parametrize("training_items", [0, 1])
@pytest.mark.parametrize("job", [predict_sla_breach, predict_completion_days])
def test_models_predict_with_little_or_no_training_data(
    spark, tmp_path, job, training_items
):
    base_row = {
        "subject": ",",
        "sla": -5,
        "priority_id": 1,
        "loaded_at": datetime(2024, 7, 1),
    }
    rows = [
        base_row
        | {"work_item_id": month}
        | dict.fromkeys(ITEM_DATES, datetime(2024, month, 1))
        for month in (5, 1)[: training_items + 1]
    ]
    ((_, _, prediction),) = job(
        spark, write_extracts(tmp_path, {"raw_work_item": rows})
    ).collect()
    assert 0 <= prediction <= 1


def test_injected_anomalies_are_flagged_with_expected_reason(spark, tmp_path):
    rng, opened_at = Random(0), datetime(2024, 1, 1)
    normal_histories = {item_id: ((1, 2, 3), 1) for item_id in range(1_000)}
    anomalies = {
        2_000: ((1, 6, 3), 1, "rare_move"),
        2_001: ((1, 2, 3), 5_000, "odd_waiting_time"),
        2_002: ((1, 2, 3), 1, "disagrees_with_item"),
    }
    history_rows, item_rows = [], []
    for item_id, (statuses, duration_factor, *_) in (
        normal_histories | anomalies
    ).items():
        keys = {"work_item_id": item_id, "loaded_at": opened_at}
        start = opened_at
        for status in statuses:
            history_rows.append(
                keys | {"status_id": status, "location_id": 1, "start_date": start}
            )
            start += timedelta(hours=rng.uniform(1, 3) * duration_factor)
        item_rows.append(keys | {"completed_date": None if item_id == 2_002 else start})

    landing_dir = write_extracts(
        tmp_path, {"raw_state_history": history_rows, "raw_work_item": item_rows}
    )
    scores_df = unusual_lifecycles(spark, landing_dir)
    assert scores_df.count() == len(item_rows)
    assert_rows(
        scores_df.where("is_unusual").select("work_item_id", "reason"),
        [(item_id, reason) for item_id, (_, _, reason) in anomalies.items()],
    )
