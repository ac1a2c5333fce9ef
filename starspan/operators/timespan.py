"""Timespan fact: one row (a span) for each period that an entity spent in a state.

A source may report a span many times, open or closed, in any order. Source rows are aggregated with
``min`` and ``max`` only, so the result does not depend on how they are batched or replayed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starspan.functions.clock import instant, round_to_second
from starspan.functions.rows import all_not_null
from starspan.operators.numbering import (
    KeysInUse,
    preserves_range_partitioning,
    assign_surrogate_keys,
    assign_surrogate_keys_in_ranges,
)
from starspan.operators.screening import top_row_per_key
from starspan.operators.sieve import Sieve
from starspan.operators.skew import HotKeys
from starspan.operators.updates import filter_new_rows, upsert
from starspan.operators.windows import SlicedWindow
from starspan.sources.scratch import cut_lineage
from starspan.sources.tables import union_all

# Flags a stored span that only supplies its previous values and does not count as a source row.
_PREVIOUS = "_former"


@dataclass(frozen=True)
class TimespanSpec:
    """Maps source columns to the entities, states and periods of a timespan fact.

    A span is identified by its entity, its state and its start, rounded to whole seconds.

    Attributes:
        entity: The durable key of the entity whose states are tracked.
        state: The entity's state during the span.
        start: When the state began. Rows with a null entity, state or start are dropped.
        end: When the state ended, if the source reports it.
        tiebreak: Orders an entity's spans that start in the same second; ascending, nulls last.
        batch: The row's batch timestamp. Spans keep the earliest as ``first_loaded_at``.
        attributes: Columns taken from a span's earliest batch; ties resolve to the minimum.
        row_id: Optional surrogate key column that a merge populates for new spans.
    """

    entity: tuple[str, ...]
    state: str
    start: str
    end: str | None = None
    tiebreak: str | None = None
    batch: str | None = None
    attributes: tuple[str, ...] = ()
    row_id: str | None = None

    @property
    def required(self) -> tuple[str, ...]:
        """The source columns that must be non-null for a row to be loaded."""
        return (*self.entity, self.state, self.start)

    @property
    def grain(self) -> tuple[str, ...]:
        """The columns that identify a span."""
        return (*self.entity, "start_ts", self.state)

    @property
    def first_delivery(self) -> tuple[str, ...]:
        """The columns that are taken together from a span's earliest source row."""
        return (*_optional_column(self.batch and "first_loaded_at"), *self.attributes)

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns of a merged fact.

        ``reported_end_ts`` is the latest end in the source, and ``next_start_ts`` the start of the
        entity's next span. ``end_ts`` is the earlier of the two but never before the start, and
        null while the span is open. An entity's last span ``is_current``, even if it is closed.
        """
        leading_cols = (
            *_optional_column(self.row_id),
            *self.grain,
            *_optional_column(self.tiebreak),
        )
        timing_cols = ("reported_end_ts", "next_start_ts", "end_ts", "is_current")
        return (*leading_cols, *self.first_delivery, *timing_cols)

    def source_grain(self) -> list[Column | str]:
        """Return the expressions that compute the `grain` from a source row."""
        return [*self.entity, round_to_second(F.col(self.start)), self.state]

    def order(self) -> list[Column | str]:
        """Return the ascending sort keys for the spans of one entity."""
        tiebreak_keys = (
            [F.isnull(self.tiebreak), self.tiebreak] if self.tiebreak else []
        )
        return ["start_ts", *tiebreak_keys, self.state]


def deliveries(source: DataFrame, spec: TimespanSpec) -> DataFrame:
    """Select the valid source rows and map them to the fact's column names."""
    reported_end = round_to_second(F.col(spec.end)) if spec.end else instant(None)
    return source.where(all_not_null(spec.required)).select(
        *spec.entity,
        round_to_second(F.col(spec.start)).alias("start_ts"),
        spec.state,
        *_optional_column(spec.tiebreak),
        *(
            F.col(batch).alias("first_loaded_at")
            for batch in _optional_column(spec.batch)
        ),
        *spec.attributes,
        reported_end.alias("reported_end_ts"),
    )


def deduplicate_spans(source: DataFrame, spec: TimespanSpec) -> DataFrame:
    """Return one row per span with its reported values, not yet chained to adjacent spans."""
    return _aggregate_span_rows(deliveries(source, spec), spec)


def latest_spans(source: DataFrame, spec: TimespanSpec) -> DataFrame:
    """Return each entity's latest span, using an aggregation instead of sorting all spans."""
    spans = deduplicate_spans(source, spec).select(
        *spec.grain, *_optional_column(spec.tiebreak)
    )
    return top_row_per_key(spans, spec.entity, spec.order()).select(*spec.grain)


def build_spans(
    source: DataFrame,
    spec: TimespanSpec,
    hot: HotKeys | None = None,
    lead_cols: Sequence[str] = (),
) -> DataFrame:
    """Build all spans of a source. Equivalent to merging it into an empty fact, without row ids.

    Args:
        hot: The source's hot entity keys, if already computed.
        lead_cols: Additional columns to take from the entity's next span, as ``next_<column>``.
    """
    window = _entity_window(
        spec, HotKeys.of(source, *spec.entity) if hot is None else hot
    )
    return _chain_spans(deduplicate_spans(source, spec), window, lead_cols)


def merge_adjacent_spans(
    source: DataFrame, spec: TimespanSpec, hot: HotKeys | None = None
) -> DataFrame:
    """Merge contiguous spans with the same state into runs (gaps and islands).

    Each run has its ``run_no`` within the entity, ``start_ts``, ``end_ts`` and ``span_count``.
    """
    window = _entity_window(
        spec, HotKeys.of(source, *spec.entity) if hot is None else hot
    )
    spans = _chain_spans(
        window.with_slices(deduplicate_spans(source, spec)), window, [spec.state]
    )
    same_state = F.col(f"next_{spec.state}") == F.col(spec.state)
    run_continues = same_state & (F.col("next_start_ts") == F.col("end_ts"))
    flagged = spans.withColumn("_ends_run", F.when(run_continues, 0).otherwise(1))
    return (
        window.with_running_sum(flagged, "_runs_ended", "_ends_run")
        .groupBy(
            *spec.entity, F.expr("_runs_ended - _ends_run + 1 AS run_no"), spec.state
        )
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max(F.when(F.col("_ends_run") == 1, F.col("end_ts"))).alias("end_ts"),
            F.count("*").alias("span_count"),
        )
    )


def merge_timespan(
    target: DataFrame | None,
    source: DataFrame,
    spec: TimespanSpec,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Merge the source into the target and return the full fact. See `timespan_changes`."""
    affected = None if target is None else affected_spans_filter(source, spec)(target)
    changes = timespan_changes(affected, source, spec, hot, _used_row_ids(target, spec))
    return upsert(target, changes.select(*spec.columns), spec.grain)


def affected_spans_filter(
    source: DataFrame, spec: TimespanSpec
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for the stored spans that a source can affect, without shuffling the fact.

    For each source entity, it keeps all spans from the one before its earliest incoming start. Any
    false positives also form a suffix of an entity's history, so rechaining leaves them unchanged.
    """
    key_filter = Sieve.of(deliveries(source, spec), spec.entity, least="start_ts")
    return lambda spans: key_filter.keep(
        spans, spec.entity, reaching=F.col("next_start_ts")
    )


def timespan_changes(
    target: DataFrame | None,
    source: DataFrame,
    spec: TimespanSpec,
    hot: HotKeys | None = None,
    used_ids: KeysInUse | None = None,
) -> DataFrame:
    """Return the spans that merging the source would insert or update in the target.

    New entities, state changes, closed spans and late-arriving rows are all handled the same way:
    the source is combined with the stored spans that it can affect, and the result is rechained.

    Besides the fact's columns, each row has its ``merge_action`` (``INSERT`` or ``UPDATE``) and
    the values before the merge: ``old_end_ts``, ``was_current`` and, if the spec has a batch
    column, ``old_loaded_at``.

    Args:
        target: The stored spans. Those selected by `affected_spans_filter` are sufficient.
        hot: The hot entity keys of source and target, if known.
        used_ids: The row ids already assigned, if known; otherwise the target is scanned for them.
    """
    incoming = deliveries(source, spec)
    values = _mutable_values(spec)

    if target is None:
        spans = _build_range_partitioned_spans(incoming, spec, hot)
        changes = spans.withColumn("_stored", F.when(F.lit(False), values))
    else:
        stored = target.select(*spec.columns)
        # The stored spans are read several times, and selecting them requires a scan of the fact.
        stored = cut_lineage(stored).withColumn("_stored", values)
        # One late row can pull in a long history, so hot key detection must include stored spans.
        rows = union_all([incoming, stored])
        passthrough_cols = ["_stored", *_optional_column(spec.row_id)]
        spans = _build_range_partitioned_spans(rows, spec, hot, passthrough_cols)
        changes = spans.where(~values.eqNullSafe(F.col("_stored")))

    used_ids = used_ids or _used_row_ids(target, spec)
    return _finalize_changes(
        _with_merge_action(changes),
        spec,
        used_ids,
        preserves_range_partitioning(incoming, spec.entity),
    )


def open_span_growth(
    target: DataFrame | None, source: DataFrame, spec: TimespanSpec
) -> DataFrame:
    """Return the net change in ``open_spans`` for each source ``batch``, if merged in order.

    Only an entity's last span can be open, so only its latest starts in each batch are shuffled.

    Args:
        target: The stored spans. Those selected by `affected_spans_filter` are sufficient.
    """
    stored = None if target is None else target.drop("first_loaded_at")
    rows = union_all([deliveries(source, spec), stored]).select(
        F.struct(*spec.entity).alias("entity"),
        F.col("first_loaded_at").alias("batch"),
        F.col("start_ts").alias("start"),
        F.col(spec.state).alias("state"),
        (F.col(spec.tiebreak) if spec.tiebreak else F.lit(0)).alias("tie"),
        F.isnull("reported_end_ts").alias("is_open"),
    )
    latest_first = Window.partitionBy("entity", "batch").orderBy(F.desc("start"))
    latest = (
        rows.withColumn("rank", F.rank().over(latest_first))
        .where("rank = 1")
        .groupBy("entity", "batch", "start", "state")
        .agg(F.min("tie").alias("tie"), F.min("is_open").alias("is_open"))
        .groupBy("entity", "batch", "start")
        .agg(F.collect_list(F.struct("state", "tie", "is_open")).alias("reports"))
    )

    def to_span(report: Column) -> Column:
        state_reports = F.filter(
            "reports", lambda other: other["state"] == report["state"]
        )
        tiebreak = F.array_min(state_reports["tie"])
        is_open = F.array_min(state_reports["is_open"])
        return F.struct(
            tiebreak.isNull(), tiebreak, report["state"], is_open.alias("is_open")
        )

    # Stored spans have a null batch here, so they sort first.
    entity_window = Window.partitionBy("entity").orderBy("batch")
    start_window = Window.partitionBy("entity", "start").orderBy("batch")
    return (
        latest.withColumn("reached", F.max("start").over(entity_window))
        .where("start = reached")
        .withColumn("reports", F.flatten(F.collect_set("reports").over(start_window)))
        .withColumn(
            "open", F.array_max(F.transform("reports", to_span))["is_open"].cast("int")
        )
        .withColumn(
            "step", F.col("open") - F.lag("open", default=0).over(entity_window)
        )
        .where(F.isnotnull("batch"))
        .groupBy("batch")
        .agg(F.sum("step").alias("open_spans"))
    )


def restate_spans(
    retained: DataFrame,
    to_rebuild: DataFrame,
    source: DataFrame,
    rejected: DataFrame,
    spec: TimespanSpec,
    used_ids: KeysInUse,
) -> DataFrame:
    """Like `timespan_changes`, but rebuild the given spans from all their source rows.

    Unlike a merge, this can retract previously loaded values. A span with no remaining source rows
    gets the action ``DELETE``, and its adjacent spans are rechained.

    Args:
        retained: The stored spans that the change can affect but that are not rebuilt.
        to_rebuild: The stored spans to rebuild.
        source: All accepted source rows for the rebuilt spans and for any new spans.
        rejected: All rejected source rows. Only their spans can be deleted.
    """
    incoming = deliveries(source, spec)
    values = _mutable_values(spec)
    passthrough_cols = ["_stored", *_optional_column(spec.row_id)]
    retained = retained.select(*spec.columns).withColumn("_stored", values)
    to_rebuild = to_rebuild.select(*spec.columns).withColumn("_stored", values)
    rejected_filter = Sieve.of(deliveries(rejected, spec), spec.grain)
    keys_to_compare = (
        rejected_filter.keep(df.select(*spec.grain), spec.grain)
        for df in (incoming, to_rebuild)
    )
    deleted_keys = cut_lineage(filter_new_rows(*keys_to_compare, spec.grain))
    deleted = None
    if not deleted_keys.isEmpty():
        deleted = to_rebuild.join(
            deleted_keys, [*spec.grain], "semi"
        ).withColumnRenamed("_stored", "before")
        deleted = deleted.withColumn("merge_action", F.lit("DELETE"))
        to_rebuild = cut_lineage(filter_new_rows(deleted_keys, to_rebuild, spec.grain))

    previous = to_rebuild.select(
        *spec.grain, *passthrough_cols, F.lit(True).alias(_PREVIOUS)
    )
    spans = _build_range_partitioned_spans(
        union_all([incoming, retained, previous]), spec, None, passthrough_cols
    )
    changes = _with_merge_action(spans.where(~values.eqNullSafe(F.col("_stored"))))
    # Deleted spans already have row ids, so they do not need to be range-partitioned.
    changes = union_all([changes, deleted])
    return _finalize_changes(
        changes, spec, used_ids, preserves_range_partitioning(incoming, spec.entity)
    )


def _mutable_values(spec: TimespanSpec) -> Column:
    """Return a struct of the span columns that a merge can update."""
    return F.struct(
        *(name for name in spec.columns if name not in (*spec.grain, spec.row_id))
    )


def _with_merge_action(changes: DataFrame) -> DataFrame:
    action = F.when(F.isnull("_stored"), "INSERT").otherwise("UPDATE")
    return changes.withColumn("merge_action", action).withColumnRenamed(
        "_stored", "before"
    )


def _finalize_changes(
    changes: DataFrame,
    spec: TimespanSpec,
    used_ids: KeysInUse,
    range_partitioned: bool = False,
) -> DataFrame:
    """Extract the old values from the ``before`` struct and assign row ids to new spans."""
    old_cols = {"old_end_ts": "end_ts", "was_current": "is_current"}
    old_cols |= {"old_loaded_at": "first_loaded_at"} if spec.batch else {}
    changes = changes.withColumns(
        {name: F.col("before")[old_cols[name]] for name in old_cols}
    ).drop("before")
    if spec.row_id is None:
        return changes
    if range_partitioned and used_ids.former is None:
        batch = F.col("first_loaded_at") if spec.batch else F.lit(0)
        return assign_surrogate_keys_in_ranges(
            changes, spec.row_id, batch, spec.grain, used_ids.greatest
        )
    order = [*_optional_column(spec.batch and "first_loaded_at"), *spec.grain]
    return assign_surrogate_keys(changes, spec.row_id, order, used_ids, spec.grain)


def _used_row_ids(target: DataFrame | None, spec: TimespanSpec) -> KeysInUse:
    return KeysInUse.of(target, spec.row_id) if spec.row_id else KeysInUse()


def _optional_column(name: str | None) -> tuple[str, ...]:
    return (name,) if name else ()


def _build_range_partitioned_spans(
    rows: DataFrame,
    spec: TimespanSpec,
    hot: HotKeys | None,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate and chain spans in one shuffle, leaving them range-partitioned by grain."""

    def deduplicate(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return _aggregate_span_rows(df, spec, passthrough_cols, group_cols)

    window = _entity_window(
        spec, HotKeys.of(rows, *spec.entity) if hot is None else hot
    )
    return _with_end_and_current_flag(
        window.reduced_with_next(rows, deduplicate, "next_start_ts")
    )


def _aggregate_span_rows(
    rows: DataFrame,
    spec: TimespanSpec,
    passthrough_cols: Sequence[str] = (),
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the rows of each span into one row.

    At most one row per span may populate ``passthrough_cols``; all must agree on ``group_cols``.
    """
    row_struct = F.struct(*spec.first_delivery)
    earliest = F.min(
        F.when(F.isnull(_PREVIOUS), row_struct)
        if _PREVIOUS in rows.columns
        else row_struct
    )
    # A plain min gives the same result for the struct's first field and avoids a sort.
    min_cols = (*_optional_column(spec.tiebreak), *spec.first_delivery[:1])
    return rows.groupBy(*dict.fromkeys((*spec.grain, *group_cols))).agg(
        *(F.min(name).alias(name) for name in min_cols),
        *(earliest[name].alias(name) for name in spec.first_delivery[1:]),
        F.max("reported_end_ts").alias("reported_end_ts"),
        *(F.first(name, True).alias(name) for name in passthrough_cols),
    )


def _entity_window(spec: TimespanSpec, hot: HotKeys) -> SlicedWindow:
    """Build a window that slices hot entities by day (at most 86,400 spans per state and day)."""
    return SlicedWindow.cutting(hot, spec.entity, spec.order(), F.to_date("start_ts"))


def _chain_spans(
    spans: DataFrame, window: SlicedWindow, lead_cols: Sequence[str] = ()
) -> DataFrame:
    """Cap each span's end at the start of the entity's next span."""
    next_cols = {f"next_{name}": name for name in ("start_ts", *lead_cols)}
    return _with_end_and_current_flag(window.with_next(spans, next_cols))


def _with_end_and_current_flag(spans: DataFrame) -> DataFrame:
    end = F.least("reported_end_ts", "next_start_ts")
    return spans.withColumns(
        {
            "end_ts": F.when(end.isNotNull(), F.greatest(end, "start_ts")),
            "is_current": F.isnull("next_start_ts"),
        }
    )
