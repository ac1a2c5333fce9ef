"""Migration of a star schema built by the legacy merge, without its original extracts."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspan.concurrency import run_concurrently
from starspan.functions.calendar import UNKNOWN_KEY, keys_to_timestamp
from starspan.functions.clock import instant
from starspan.operators.star import END_KEYS, START_KEYS
from starspan.plans.dimension_merge import DimensionLoad
from starspan.plans.fact_load import FactLoad, apply_changes, fact_changes, fact_growth
from starspan.plans.star_load import (
    Star,
    adopted_at,
    check_keys,
    with_labels,
    write_calendars,
    write_load_log,
)
from starspan.sources.layout import Table
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.scratch import cut_lineage, staging_area
from starspan.sources.store import TableStore
from starspan.sources.tables import union_all

REJECTED_LEGACY_FACT = Table("rejected_legacy_fact")


def migrate_legacy_star(
    store: TableStore,
    star: Star,
    dimensions: Mapping[str, DataFrame],
    fact: DataFrame,
    as_of: datetime,
) -> TableStore:
    """Publish a legacy star schema to an empty store, so that `load_star` can continue from it.

    Surrogate keys are preserved, and new ones continue from each dimension's maximum. The fact's
    periods are repaired: rows with the same entity, start and state are merged into one span with
    their latest end and oldest dimension versions, and ends and current flags are recomputed from
    the span order. Rows without a known start date go to `REJECTED_LEGACY_FACT`. Migrating the same
    star again is a no-op.

    Args:
        dimensions: The dimensions by spec name, each with its keys, its attributes,
            ``valid_from``, ``valid_to`` and ``current_flag``.
        fact: The legacy fact, with each link's foreign key and the start and end date/time keys.
        as_of: The timestamp of the star's last extract. It becomes the load time of the migrated
            spans, and batches up to it are never loaded.

    Raises:
        IntegrityError: If a legacy key is duplicated or orphaned. Nothing is published.
        ValueError: If the store holds another star, or a version is newer than ``as_of``.
    """
    if adopted_at(store) == as_of:
        return store
    if store.version:
        raise ValueError(f"{store.folder} already holds a warehouse")
    version_starts = union_all(
        rows.select("valid_from") for rows in dimensions.values()
    )
    if not version_starts.where(F.col("valid_from") > instant(as_of)).isEmpty():
        raise ValueError(f"the legacy star has versions from after {as_of}")

    with store.all_or_nothing(), staging_area(store.spark) as stage:
        store.consumed[as_of], store.notes["adopted_at"] = {}, as_of.isoformat()
        loads = star.dimensions
        tasks = (
            partial(_migrate_dimension, store, load, dimensions[load.spec.name])
            for load in loads
        )
        *migrated, _ = run_concurrently(
            store.spark, *tasks, partial(write_calendars, store, star)
        )
        # Null foreign keys map to the unknown member, so they fail validation if there is none.
        fact = fact.fillna(UNKNOWN_KEY, [link.key for link in star.fact.links])
        check_keys(
            store, star, {load.table: rows for load, rows in zip(loads, migrated)}, fact
        )

        has_start = keys_to_timestamp(*map(F.col, START_KEYS)).isNotNull()
        store.replace(
            REJECTED_LEGACY_FACT,
            fact.where(~has_start).withColumn("reason", F.lit("no_start")),
        )
        source_rows = stage(
            _to_source_rows(store, star.fact, fact.where(has_start), as_of)
        )
        # A span keeps its minimum attributes, so prepend the version order to keep the oldest.
        spec = star.fact.spec
        ordered_attributes = tuple(
            dict.fromkeys((*_version_order_columns(star.fact), *spec.attributes))
        )
        spans = fact_changes(
            store, source_rows, replace(spec, attributes=ordered_attributes)
        )
        spans = spans if spec.row_id else cut_lineage(spans)
        apply_changes(store, spans, spec)
        write_load_log(store, {as_of: 1}, fact_growth(spans))
    store.publish()
    return store


def _migrate_dimension(
    store: TableStore, load: DimensionLoad, versions: DataFrame
) -> DataFrame:
    """Copy a legacy dimension into the store, deriving ``opened_current``.

    New fact rows never reference an expired version, so the flag's value there does not matter.
    """
    opened_current = F.col("current_flag") | F.isnotnull("valid_to")
    versions = versions.withColumn("opened_current", opened_current)
    return store.replace(load.table, versions.select(*load.spec.columns))


def _version_order_columns(load: FactLoad) -> list[str]:
    """Return the `_to_source_rows` columns that sort a span's rows, oldest versions first."""
    valid_from_cols = (f"from_{link.key}" for link in load.links)
    business_key_cols = (
        name for link in load.links for name in link.by if name not in load.spec.grain
    )
    return [*valid_from_cols, *business_key_cols]


def _to_source_rows(
    store: TableStore, load: FactLoad, fact: DataFrame, as_of: datetime
) -> DataFrame:
    """Convert legacy fact rows to source rows, including their `_version_order_columns`."""
    spec, links = load.spec, load.links
    labels = {
        link: [
            f"{link.dimension.surrogate_key} AS own_{link.key}",
            f"valid_from AS from_{link.key}",
            *(
                f"{key} AS {source_col}"
                for key, source_col in zip(link.dimension.business_key, link.by)
            ),
        ]
        for link in links
    }
    rows = with_labels(fact, store, labels)
    rows = rows.withColumnsRenamed({f"own_{link.key}": link.key for link in links})
    start, end = (
        keys_to_timestamp(*map(F.col, keys)) for keys in (START_KEYS, END_KEYS)
    )
    selected_cols = dict.fromkeys(
        (*spec.entity, spec.state, *_version_order_columns(load), *spec.attributes)
    )
    rows = rows.select(
        *selected_cols, start.alias(spec.start), end.alias(spec.end or "end")
    )
    null_tiebreak = {spec.tiebreak: F.lit(None).cast("bigint")} if spec.tiebreak else {}
    return rows.withColumns(null_tiebreak | {BATCH_COLUMN: instant(as_of)})
