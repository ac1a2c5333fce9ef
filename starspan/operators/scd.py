"""Slowly changing dimension (SCD) merges, driven by a spec of keys and tracked columns.

A source has at most one row per business key and batch (see `screening.deduplicate_snapshots`) and
may span any number of batches. A key's stored versions and source rows are unioned into one
timeline, so a backlog of batches costs one shuffle and produces the same versions and surrogate
keys as merging them one by one. A key's timeline has at most two rows per batch.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starspan.functions.clock import instant
from starspan.functions.rows import (
    any_of,
    comparison_struct,
    first_matching_label,
    quoted,
)
from starspan.functions.text import concat_matching_names
from starspan.operators.numbering import (
    KeysInUse,
    preserves_range_partitioning,
    assign_surrogate_keys,
    assign_surrogate_keys_in_ranges,
)
from starspan.operators.updates import (
    differences,
    filter_new_rows,
    update_where,
    upsert,
)
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.tables import union_all


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension's keys and the SCD type of each of its attributes.

    Attributes:
        name: The dimension's name.
        surrogate_key: The column that uniquely identifies a version.
        business_key: The source columns that identify a member.
        versioned: Type 2 columns. A change expires the open version and opens another.
        overwritten: Type 1 columns. A change is written to every version, including expired ones.
        untracked: Columns that are copied to a new version but never trigger a change.
        ignore_case: Whether change detection ignores case and trailing spaces in strings.
    """

    name: str
    surrogate_key: str
    business_key: tuple[str, ...]
    versioned: tuple[str, ...] = ()
    overwritten: tuple[str, ...] = ()
    untracked: tuple[str, ...] = ()
    ignore_case: bool = True

    def __post_init__(self):
        if not self.business_key:
            raise ValueError(f"dimension {self.name} needs a business key")
        if duplicates := sorted(
            {name for name in self.columns if self.columns.count(name) > 1}
        ):
            raise ValueError(
                f"dimension {self.name} gives several roles to {duplicates}"
            )

    @property
    def attributes(self) -> tuple[str, ...]:
        """The columns that describe a member."""
        return (*self.overwritten, *self.versioned, *self.untracked)

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns of the dimension table.

        A version is valid from ``valid_from`` until ``valid_to``, which is null while it is open.
        ``opened_current`` is the source's ``current_flag`` when the version was opened (true if the
        source has none), and ``current_flag`` keeps that value until the version expires.
        """
        audit_cols = ("valid_from", "valid_to", "current_flag", "opened_current")
        return (self.surrogate_key, *self.business_key, *self.attributes, *audit_cols)


def merge_dimension(
    target: DataFrame | None, source: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Merge the source into the target and return the full dimension. See `dimension_changes`."""
    return upsert(target, dimension_changes(target, source, spec), [spec.surrogate_key])


def dimension_changes(
    target: DataFrame | None,
    source: DataFrame,
    spec: DimensionSpec,
    used_keys: KeysInUse | None = None,
) -> DataFrame:
    """Return the versions inserted or updated by merging the source into the target.

    Each member's versions in the target must be contiguous and end in an open version, as they do
    after a merge. Members missing from the source are unchanged, and versions are never deleted. An
    attribute missing from the target is treated as null in all its versions.

    A late-arriving batch is inserted into the history, splitting and re-dating versions while
    preserving their keys, provided that the source also replays all later batches.

    Args:
        used_keys: The surrogate keys assigned so far. If omitted, the target is scanned for them.
    """
    key = spec.surrogate_key
    used_keys = used_keys or KeysInUse.of(target, spec.surrogate_key)
    range_partition = used_keys.former is None and preserves_range_partitioning(
        source, spec.business_key
    )
    timeline = _apply_latest_overwrite(
        _build_timeline(target, source, spec, range_partition), spec
    )
    if target is None:
        versions = _build_versions(timeline, spec)
    else:
        tracked_cols = (
            quoted(name) for name in spec.columns if name not in spec.untracked
        )
        has_changed = " OR ".join(
            f"NOT {name} <=> _stored.{name}" for name in tracked_cols
        )
        versions = _build_versions(_with_inherited_keys(timeline, spec), spec).where(
            has_changed
        )
    versions = versions.select(
        *(name for name in versions.columns if name in spec.columns)
    )
    if range_partition:
        batch = F.col("valid_from")
        keyed = assign_surrogate_keys_in_ranges(
            versions, key, batch, spec.business_key, used_keys.greatest
        )
    else:
        keyed = assign_surrogate_keys(
            versions, key, ["valid_from", *spec.business_key], used_keys
        )
    return keyed.select(*spec.columns)


def restate_dimension_members(
    stored: DataFrame,
    source: DataFrame,
    spec: DimensionSpec,
    since: datetime,
    used_keys: KeysInUse,
) -> DataFrame:
    """Rebuild some members' history, including late-arriving rows, and return the `differences`.

    Unlike a merge, this can delete versions, for example when a late row conflicts with the one
    that opened a version. Versions with the same member and ``valid_from`` keep their surrogate key.

    Args:
        stored: All versions of the members. Those from before ``since`` are assumed correct.
        source: All source rows of the members in the batches from ``since`` onward.
    """
    stored = add_missing_attributes(stored, source, spec).select(*spec.columns)
    prior_versions = stored.where(F.col("valid_from") < instant(since))
    timeline = _apply_latest_overwrite(
        _union_and_flag_changes(prior_versions, source, spec), spec
    )
    versions = (
        _build_versions(timeline, spec).select(*spec.columns).drop(spec.surrogate_key)
    )
    order = ["valid_from", *spec.business_key]
    changes = differences(stored, versions, order)
    changes = changes.withColumn(
        spec.surrogate_key, F.col("before")[spec.surrogate_key]
    )
    return assign_surrogate_keys(changes, spec.surrogate_key, order, used_keys)


def add_missing_attributes(
    target: DataFrame, source: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Add each attribute missing from the target as a null column of the source's data type."""
    missing = [name for name in spec.attributes if name not in target.columns]
    return target.withColumns(
        {c: F.lit(None).cast(source.schema[c].dataType) for c in missing}
    )


def classify_changes(
    target: DataFrame | None, source: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the ``change_kind`` and ``changed_columns`` of each source row.

    The kinds are ``new``, ``type1`` (overwritten), ``type2`` (versioned), ``both`` and
    ``unchanged``.
    """
    timeline = _build_timeline(target, source, spec)
    change_flags = {
        name: _differs_from_previous(timeline, (name,), spec)
        for name in (*spec.versioned, *spec.overwritten)
    }
    kinds = {
        "new": F.row_number().over(_timeline_window(spec)) == 1,
        "both": F.col("_opens") & F.col("_overwrites"),
        "type2": F.col("_opens"),
        "type1": F.col("_overwrites"),
        "unchanged": F.lit(True),
    }
    return (
        timeline.withColumns(
            {
                "change_kind": first_matching_label(kinds),
                "changed_columns": concat_matching_names(change_flags),
            }
        )
        .where("_arrived")
        .withColumnRenamed("valid_from", BATCH_COLUMN)
        .select(*spec.business_key, BATCH_COLUMN, "change_kind", "changed_columns")
    )


def dimension_change_feed(
    target: DataFrame | None, source: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return one row per batch and affected version, with the version's values after that batch.

    ``merge_action`` is ``INSERT`` or ``UPDATE``; ``was_expired`` and ``was_overwritten`` indicate
    the kind of update.
    """
    opens_version = F.col("_opens")
    overwrites = F.col("_overwrites")
    preceding = _timeline_window(spec).rowsBetween(Window.unboundedPreceding, -1)
    version = F.struct("valid_from", *spec.versioned, *spec.untracked)
    type1_values = F.struct(*spec.overwritten)
    timeline = _build_timeline(target, source, spec).withColumns(
        {
            "_earlier": F.collect_list(F.when(opens_version, version)).over(preceding),
            "_wording": F.last(
                F.when(opens_version | overwrites, type1_values), True
            ).over(preceding),
        }
    )
    # Age 0 is the row's candidate version, 1 is the previously open version, the rest are expired.
    newest_first = F.reverse(F.array_append("_earlier", version))
    candidates = timeline.where(
        F.col("_arrived") & (opens_version | overwrites)
    ).select("*", F.posexplode(newest_first).alias("_age", "_version"))
    inserted = opens_version & (F.col("_age") == 0)
    expired = opens_version & (F.col("_age") == 1)
    overwritten = overwrites & (F.col("_age") > 0)
    new_type1_values = F.when(inserted | overwritten, type1_values).otherwise(
        F.col("_wording")
    )
    return candidates.where(any_of([inserted, expired, overwritten])).select(
        F.col("valid_from").alias(BATCH_COLUMN),
        *spec.business_key,
        "_version.valid_from",
        F.when(inserted, "INSERT").otherwise("UPDATE").alias("merge_action"),
        expired.alias("was_expired"),
        overwritten.alias("was_overwritten"),
        *(
            F.col("_version")[name].alias(name)
            for name in (*spec.versioned, *spec.untracked)
        ),
        *(new_type1_values[name].alias(name) for name in spec.overwritten),
    )


def type1_changes(
    target: DataFrame | None, source: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the rows to upsert into a Type 1 table, which has one row per member and no history.

    The table holds the business key, the overwritten columns, ``inserted_at``, ``updated_at`` and
    ``update_count``. A source row that compares equal is not counted as an update, and the stored
    case and trailing spaces are preserved. Rows no newer than the stored row are ignored.
    """
    key = [*spec.business_key]
    timeline = source.select(
        *key, *spec.overwritten, F.col(BATCH_COLUMN).alias("valid_from")
    ).withColumns(
        {
            "_arrived": F.lit(True),
            "inserted_at": F.col("valid_from"),
            "update_count": F.lit(0),
        }
    )
    if target is not None:
        stored = target.join(timeline.select(*key), key, "semi").withColumns(
            {
                "_arrived": F.lit(False),
                "valid_from": F.coalesce("updated_at", "inserted_at"),
            }
        )
        stored_at = F.max(F.when(~F.col("_arrived"), F.col("valid_from"))).over(
            _full_timeline_window(spec)
        )
        timeline = (
            union_all([timeline, stored.drop("updated_at")])
            .withColumn(
                "_stale", F.col("_arrived") & (F.col("valid_from") <= stored_at)
            )
            .where("_stale IS NOT TRUE")
        )

    is_first = F.row_number().over(_timeline_window(spec)) == 1
    changes = timeline.withColumn(
        "_writes", is_first | _differs_from_previous(timeline, spec.overwritten, spec)
    ).where("_writes")
    update_count = (F.max("update_count") + F.count("*") - 1).cast("int")
    members = changes.groupBy(*key).agg(
        *(F.max_by(name, "valid_from").alias(name) for name in spec.overwritten),
        F.min("inserted_at").alias("inserted_at"),
        F.when(update_count > 0, F.max("valid_from")).alias("updated_at"),
        update_count.alias("update_count"),
        F.max("_arrived").alias("_changed"),
    )
    return members.where("_changed").drop("_changed")


def new_key_mappings(
    target: DataFrame | None,
    source: DataFrame,
    business_key: list[str],
    surrogate_key: str,
) -> DataFrame:
    """Return new key map entries, assigning the next surrogate key to each unmapped business key.

    Keys are assigned by ``first_loaded_at`` and then business key, so they do not depend on how
    many batches are mapped at once. The source may contain duplicate keys.
    """
    first_seen = source.groupBy(*business_key).agg(
        F.min(BATCH_COLUMN).alias("first_loaded_at")
    )
    unmapped = filter_new_rows(
        target, first_seen.dropna(subset=business_key), business_key
    )
    order = ["first_loaded_at", *business_key]
    return assign_surrogate_keys(
        unmapped, surrogate_key, order, KeysInUse.of(target, surrogate_key)
    )


def _timeline_window(spec: DimensionSpec) -> WindowSpec:
    """Return the per-member window. A stored version sorts before a replay of its source row."""
    return Window.partitionBy(*spec.business_key).orderBy("valid_from", "_arrived")


def _full_timeline_window(spec: DimensionSpec) -> WindowSpec:
    return _timeline_window(spec).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _differs_from_previous(
    timeline: DataFrame, columns: tuple[str, ...], spec: DimensionSpec
) -> Column:
    """Return whether the columns differ from the previous timeline row; false for the first row."""
    if not columns:
        return F.lit(False)
    values = comparison_struct(timeline, columns, spec.ignore_case)
    return F.coalesce(
        values != F.lag(values).over(_timeline_window(spec)), F.lit(False)
    )


def _build_timeline(
    target: DataFrame | None,
    source: DataFrame,
    spec: DimensionSpec,
    range_partition: bool = False,
) -> DataFrame:
    """Union source rows with their members' stored versions and flag Type 1 and Type 2 changes.

    Args:
        range_partition: Whether to range-partition by business key, so that surrogate keys can be
            assigned without another shuffle.
    """
    if target is not None:
        key = [*spec.business_key]
        target = add_missing_attributes(target, source, spec).join(
            source.select(*key), key, "semi"
        )
    return _union_and_flag_changes(target, source, spec, range_partition)


def _union_and_flag_changes(
    stored: DataFrame | None,
    source: DataFrame,
    spec: DimensionSpec,
    range_partition: bool = False,
) -> DataFrame:
    is_current = (
        F.col("current_flag") if "current_flag" in source.columns else F.lit(True)
    )
    timeline = source.dropna(subset=[*spec.business_key]).select(
        *spec.business_key,
        *spec.attributes,
        F.col(BATCH_COLUMN).alias("valid_from"),
        is_current.alias("opened_current"),
        F.lit(True).alias("_arrived"),
    )
    if stored is not None:
        stored = stored.select(
            *spec.columns,
            F.struct(*spec.columns).alias("_stored"),
            F.lit(False).alias("_arrived"),
        )
        timeline = union_all([timeline, stored])
    if range_partition:
        timeline = timeline.repartitionByRange(*spec.business_key)

    previous_is_source = F.lag("_arrived").over(_timeline_window(spec))
    both_stored = ~(previous_is_source | F.col("_arrived"))
    type2_changed = _differs_from_previous(timeline, spec.versioned, spec)
    return timeline.withColumns(
        {
            "_opens": previous_is_source.isNull() | both_stored | type2_changed,
            "_overwrites": _differs_from_previous(timeline, spec.overwritten, spec),
        }
    )


def _build_versions(timeline: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Keep the timeline rows that open a version, and end each version where the next starts."""
    valid_to = F.lead("valid_from").over(_timeline_window(spec))
    return timeline.where("_opens").withColumns(
        {
            "valid_to": valid_to,
            "current_flag": F.col("opened_current") & valid_to.isNull(),
        }
    )


def _apply_latest_overwrite(timeline: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Copy the values of a member's latest Type 1 change to all its earlier rows."""
    if not spec.overwritten:
        return timeline
    position = F.struct("valid_from", "_arrived")
    overwrite = F.when(
        F.col("_overwrites"), F.struct(position.alias("_at"), *spec.overwritten)
    )
    latest = F.col("_latest")
    return update_where(
        timeline.withColumn(
            "_latest", F.last(overwrite, True).over(_full_timeline_window(spec))
        ),
        position < latest["_at"],
        {name: latest[name] for name in spec.overwritten},
    )


def _with_inherited_keys(timeline: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Match each version to the first stored row in its interval, if any, and reuse that row's key.

    Source rows that open no version are filtered out first. The match is then either the opening
    row itself or the next row, so no extra sort is needed.
    """
    next_stored = F.lead(F.when(~F.col("_opens"), F.col("_stored"))).over(
        _timeline_window(spec)
    )
    candidates = timeline.where("_opens OR NOT _arrived")
    matched = candidates.withColumn("_stored", F.coalesce("_stored", next_stored))
    return matched.withColumn(spec.surrogate_key, F.col("_stored")[spec.surrogate_key])
