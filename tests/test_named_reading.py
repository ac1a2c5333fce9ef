"""Test that published star schema queries don't shuffle facts for date, time or manager joins."""

from starspan.plans.named_tables import query_published_stays
from starspan.sources.catalog import create_namespace, publish_views
from tests.support import sum_shuffle_metric

NUM_SPANS = 1_000
COLUMNS = {
    "fact": """work_item_id start_ts status_id end_ts is_current work_item_sk staff_sk location_sk
        status_sk start_date_key start_time_key end_date_key end_time_key""",
    "dim_work_item": "work_item_sk priority valid_from",
    "dim_employee": "staff_sk staff_id staff_name valid_from manager_sk",
    "dim_manager": "staff_sk staff_name",
    "dim_location": "location_sk location_id office_name",
    "dim_status": "status_sk status_name",
    "dim_date": "date_key date",
    "dim_time": "time_key",
}


def test_facts_are_shuffled_only_for_four_surrogate_key_joins(spark, tmp_path):
    def build_view_sql(name: str) -> str:
        select_exprs = (
            f"(id + {index}) % 5 AS {column}"
            for index, column in enumerate(COLUMNS[name].split())
        )
        return f"SELECT {', '.join(select_exprs)} FROM range({NUM_SPANS if name == 'fact' else 5})"

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    create_namespace(session, "numbers_star", str(tmp_path))
    publish_views(
        session, "numbers_star", {name: build_view_sql(name) for name in COLUMNS}
    )
    stays_df = query_published_stays(session, "numbers_star")
    assert sum_shuffle_metric(stays_df, "shuffleRecordsWritten") < 4.1 * NUM_SPANS
    assert stays_df.count() == NUM_SPANS
