"""Window functions over skewed groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starspan.operators.skew import HotKeys
from starspan.sources.scratch import cut_lineage

_SLICE = "_slice"
_MOST_SLICES_BROADCAST = 1_000_000


@dataclass(frozen=True, eq=False)
class SlicedWindow:
    """A window whose groups are split into consecutive slices that are processed in parallel.

    A regular window sends a whole group to one task. Here a task gets one slice, and values from
    other slices come from a summary with one row per slice. The results are the same as with a
    regular window.

    Attributes:
        keys: The non-null columns that identify a group.
        order: Ascending sort keys, unique within a group. The first is never null.
        slice_by: The expression that assigns a row to a slice. It must be either non-decreasing
            along ``order`` or null for a whole group, which is then not split. None disables
            slicing.
        cut_if: A simple predicate that selects the sliced groups and can be pushed down to a scan.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    slice_by: Column | None
    cut_if: Column | None = None

    @classmethod
    def cutting(
        cls,
        hot: HotKeys,
        keys: Sequence[str],
        order: Sequence[Column | str],
        slice_by: Column,
    ) -> "SlicedWindow":
        """Create a window that slices only the groups with hot keys."""
        if not hot:
            return cls(keys, order, None)
        return cls(keys, order, F.when(hot.hold_row(), slice_by), hot.hold_row())

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add the slice column up front, so that several window operations share one shuffle."""
        if self.slice_by is None or _SLICE in rows.columns:
            return rows
        return rows.withColumn(_SLICE, self.slice_by)

    def with_next(self, rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Add values of the group's next row, like ``lead``. ``columns`` maps new names to old."""
        sliced = self.with_slices(rows)
        window = self._within_slice()
        if self.slice_by is None:
            return rows.withColumns(
                {new: F.lead(old).over(window) for new, old in columns.items()}
            )

        first_rows = self._summary(
            sliced, F.struct(*map(self._first, columns.values()))
        )
        next_slices = first_rows.withColumn(
            "_summary", F.lead("_summary").over(self._across_slices())
        )
        # lead() is null for a slice's last row, so fall back to the first row of the next slice.
        next_row = F.coalesce("_next", "_summary")
        return (
            sliced.withColumn("_next", F.lead(F.struct(*columns.values())).over(window))
            .join(next_slices, [*self.keys, _SLICE], "left")
            .select(
                *rows.columns,
                *(next_row[old].alias(new) for new, old in columns.items()),
            )
        )

    def reduced_with_next(
        self,
        rows: DataFrame,
        deduplicate: Callable[[DataFrame, list[str]], DataFrame],
        name: str,
    ) -> DataFrame:
        """Deduplicate rows and add the first sort key of the group's next row as ``name``.

        Both steps share one shuffle, which leaves the rows range-partitioned by group and slice.
        Sliced groups are also deduplicated beforehand, so duplicates cannot skew a slice.

        Args:
            deduplicate: Aggregates rows by at least the given columns and the first sort key. It
                must accept its own output mixed with unaggregated rows.
        """
        sliced = self.with_slices(rows)
        first_sort_key = self.order[0]
        partition_cols = [*self.keys]
        shuffle_input = sliced
        if self.slice_by is not None:
            partition_cols.append(_SLICE)
            unsliced = sliced.where(F.isnull(_SLICE))
            shuffle_input = unsliced.unionByName(
                deduplicate(self._cut(sliced), partition_cols), allowMissingColumns=True
            )
        deduplicated = deduplicate(
            shuffle_input.repartitionByRange(*partition_cols), partition_cols
        )
        with_lead = deduplicated.withColumn(
            name, F.lead(first_sort_key).over(self._within_slice())
        )
        if self.slice_by is None:
            return with_lead

        first_rows = self._summary(sliced, F.min(first_sort_key))
        next_slices = first_rows.withColumn(
            "_summary", F.lead("_summary").over(self._across_slices())
        )
        next_slices = cut_lineage(next_slices)
        if next_slices.count() <= _MOST_SLICES_BROADCAST:
            joined = with_lead.join(F.broadcast(next_slices), partition_cols, "left")
        else:
            joined = with_lead.join(
                next_slices, partition_cols, "left"
            ).repartitionByRange(*partition_cols)
        joined = joined.withColumn(name, F.coalesce(name, "_summary"))
        return joined.select(*with_lead.drop(_SLICE).columns)

    def with_running_sum(self, rows: DataFrame, name: str, column: str) -> DataFrame:
        """Add the running sum of a non-null column within each group, including the current row."""
        sliced = self.with_slices(rows)
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        summed = sliced.withColumn(name, F.sum(column).over(running_window))
        if self.slice_by is None:
            return summed

        preceding_window = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        totals = self._summary(sliced, F.sum(column))
        offsets = totals.withColumn(
            "_summary", F.sum("_summary").over(preceding_window)
        )
        return summed.join(offsets, [*self.keys, _SLICE], "left").select(
            *rows.columns, (F.col(name) + F.coalesce("_summary", F.lit(0))).alias(name)
        )

    def _within_slice(self) -> WindowSpec:
        keys = self.keys if self.slice_by is None else [*self.keys, _SLICE]
        return Window.partitionBy(*keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    def _cut(self, rows: DataFrame) -> DataFrame:
        return rows.where(
            F.col(_SLICE).isNotNull() if self.cut_if is None else self.cut_if
        )

    def _summary(self, rows: DataFrame, aggregate: Column) -> DataFrame:
        return (
            self._cut(rows).groupBy(*self.keys, _SLICE).agg(aggregate.alias("_summary"))
        )

    def _first(self, column: str) -> Column:
        """Return a column's first value in a slice, avoiding a sort for the first sort key."""
        is_first_sort_key = isinstance(self.order[0], str) and self.order[0] == column
        return (
            F.min(column)
            if is_first_sort_key
            else F.min_by(column, F.struct(*self.order))
        ).alias(column)
