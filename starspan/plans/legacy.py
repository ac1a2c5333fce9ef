"""Migration from a warehouse loaded with the legacy rules.

First reproduce the legacy fact row for row to verify that the inputs match. Then report where the
legacy rules are wrong, which explains every difference from the timespan merge. Finally, pass the
star schema to `adoption.migrate_legacy_star`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.functions.calendar import UNKNOWN_KEY
from starspan.functions.rows import first_matching_label
from starspan.operators.sieve import Sieve
from starspan.operators.skew import HotKeys
from starspan.operators.star import (
    END_KEYS,
    START_KEYS,
    flag_current_as_text,
    with_date_time_keys,
)
from starspan.operators.three_step import ThreeStepSpec, three_step_changes
from starspan.operators.timespan import build_spans
from starspan.plans.dimensions import DIMENSIONS, read_dimension
from starspan.plans.extracts import Extracts, in_batches
from starspan.plans.fact_load import accepted_rows, resolve_dimension_keys
from starspan.plans.fact_staging import (
    HISTORY,
    STAGED_ENTITY,
    SURROGATE_KEYS,
    VERSION_COLUMNS,
    consume_history,
    ingest_and_load_dimensions,
    load_staged_fact,
)
from starspan.plans.tracker import ITEM_KEY, STAYS, find_hot_item_keys
from starspan.sources.layout import Table
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.scratch import cut_lineage, resolve_output_dir
from starspan.sources.store import TableStore
from starspan.sources.tables import COMPACT_PARQUET_OPTIONS, write_table

LEGACY_RULES = ThreeStepSpec(
    identity=("staff_sk", "work_item_sk", *START_KEYS, "status_sk"),
    entity=("staff_sk", "location_sk", "work_item_sk"),
    guard=("staff_sk", "work_item_sk"),
)

# No merge step updates the identity columns, but the rules may produce duplicate keys.
LEGACY_FACT = Table("legacy_fact", LEGACY_RULES.identity, bucketed=True)


def fact_merge_three_step(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reproduce a legacy warehouse's fact by applying the legacy rules one batch at a time."""
    raw = Extracts.in_folder(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    return _distinct_legacy_rows(*ingest_and_load_dimensions(raw, folder), folder)


def legacy_merge_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the stays that the legacy rules drop, duplicate, or give a wrong end or current flag.

    Each row shows the timespan merge result and its ``legacy_rows`` count. Stays that start outside
    the calendar range are all ``undated``, because the legacy keys cannot represent their date.
    """
    raw = Extracts.in_folder(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    raw, dimensions = ingest_and_load_dimensions(raw, folder)
    join_keys = [*ITEM_KEY, "status_id", *START_KEYS]
    end_keys = F.struct(*END_KEYS)
    legacy_df = (
        _distinct_legacy_rows(raw, dimensions, folder, *join_keys)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("legacy_rows"),
            F.max(end_keys).alias("legacy_end"),
            F.max("is_current").alias("legacy_current"),
        )
    )
    findings = {
        "undated": F.col("start_date_key") == UNKNOWN_KEY,
        "lost": F.col("legacy_rows") == 0,
        "doubled": F.col("legacy_rows") > 1,
        "end_differs": F.col("legacy_end") != end_keys,
        "flag_differs": F.col("legacy_current") != F.col("is_current"),
    }
    accepted_df = cut_lineage(
        accepted_rows(resolve_dimension_keys(HISTORY, raw, dimensions))
    )
    return (
        with_date_time_keys(build_spans(accepted_df, STAYS, find_hot_item_keys(raw)))
        .join(legacy_df, join_keys, "left")
        .fillna(0, "legacy_rows")
        .withColumn("finding", first_matching_label(findings))
        .dropna(subset="finding")
        .select(*STAYS.grain, "end_ts", "is_current", "legacy_rows", "finding")
    )


def fact_flag_current(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the staged rows for which legacy staging sets the wrong current flag.

    ``is_current`` is the correct flag; comparing the keys as strings gives the opposite. Rows
    rejected by staging are excluded from both calculations.
    """
    raw = Extracts.in_folder(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    raw, dimensions = ingest_and_load_dimensions(raw, folder)
    period_columns = [*STAGED_ENTITY, "status_id", *START_KEYS, *END_KEYS]
    return (
        load_staged_fact(raw, dimensions, f"{folder}/staged")
        .selectExpr(*period_columns, "is_current AS is_latest")
        .transform(flag_current_as_text, STAGED_ENTITY, find_hot_item_keys(raw))
        .where("is_current != is_latest")
        .selectExpr(*period_columns, "is_latest AS is_current")
    )


def write_legacy_star(
    raw: Extracts, folder: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the dimensions and the fact as the plain tables that a legacy warehouse exports."""
    raw, store = ingest_and_load_dimensions(raw, f"{folder}/merged")
    fact_df = legacy_fact(raw, store, f"{folder}/merged", labels=())
    fact_df = fact_df.select(
        *SURROGATE_KEYS, *START_KEYS, *END_KEYS, "is_current"
    ).distinct()
    dimensions = {
        load.spec.name: write_table(
            read_dimension(store, load),
            f"{folder}/{load.table.name}",
            **COMPACT_PARQUET_OPTIONS,
        )
        for load in DIMENSIONS
    }
    return dimensions, write_table(fact_df, f"{folder}/fact", **COMPACT_PARQUET_OPTIONS)


def legacy_fact(
    raw: Extracts,
    dimensions: TableStore,
    folder: str,
    labels: Sequence[str] = VERSION_COLUMNS,
) -> DataFrame:
    """Merge each new batch using the legacy rules and return the stored fact.

    All three steps match within one item version, so the scan is filtered to the batch's versions.

    Args:
        labels: Columns to keep alongside the keys. The rules need none. See `stage_fact_rows`.
    """
    staged_df = load_staged_fact(raw, dimensions, f"{folder}/staged", labels)
    version_key = ["work_item_sk"]
    hot_keys = HotKeys.of(staged_df, *version_key)

    def merge_batch(store: TableStore, batch: Extracts) -> None:
        source_df = staged_df.where(in_batches(batch.batches)).drop(BATCH_COLUMN)
        existing_df = None
        if LEGACY_FACT in store:
            if not batch.inventory([HISTORY.source]):
                return
            version_filter = partial(
                Sieve.of(source_df, version_key).keep, key=version_key
            )
            existing_df = cut_lineage(store.read(LEGACY_FACT, narrow=version_filter))
        store.upsert(
            LEGACY_FACT,
            three_step_changes(existing_df, source_df, LEGACY_RULES, hot_keys),
        )

    return consume_history(raw, f"{folder}/fact", merge_batch, batches_per_load=1).read(
        LEGACY_FACT
    )


def _distinct_legacy_rows(
    raw: Extracts, dimensions: TableStore, folder: str, *partition_keys: str
) -> DataFrame:
    """Deduplicate the legacy fact. Grouping or joining on ``partition_keys`` needs no reshuffle."""
    fact_df = legacy_fact(raw, dimensions, folder).drop(*SURROGATE_KEYS)
    return (
        fact_df.repartition(*partition_keys) if partition_keys else fact_df
    ).distinct()
