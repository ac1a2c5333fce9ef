"""Weighted source mixing with hierarchical token budgets.

Documents are grouped into the leaves of a hierarchy such as domain, language, source. The token
budget is allocated top-down by weight. Each node is capped at its capacity, and any shortfall is
redistributed to its siblings first, then to its parent's siblings. Each leaf then samples its
documents in a seeded random order, which differs per epoch, until its budget is exhausted.
"""

import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starspan.operators.skew import HotKeys, lookup
from starspan.operators.windows import SlicedWindow
from starspan.session import shuffle_partitions
from starspan.sources.scratch import resolve_output_dir, staging_area
from starspan.sources.tables import write_table

# Per-leaf running sums are sliced by the sampling hash's high bits; larger leaves get more slices.
_SLICES_PER_TASK = 2


@dataclass(frozen=True, eq=False)
class Level:
    """One level of the mixing hierarchy.

    Attributes:
        label: Column or expression that assigns a document to a node. Nulls form their own node.
        weights: Weight of each named node relative to its siblings. 0 excludes the node.
        default: Weight of nodes not listed in ``weights``.
    """

    label: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def weight_of(self, node_name: Column) -> Column:
        """Return the weight of the named node, falling back to the default."""
        cases = (
            F.when(node_name == name, float(weight))
            for name, weight in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(float(self.default)))


@dataclass(frozen=True, eq=False)
class Recipe:
    """Configuration for a mix weighted by domain, then by ``lang``, then uniformly by ``source``.

    Attributes:
        domain_sources: Sources in each domain. Unlisted sources map to ``other_domain``.
        other_language_weight: Weight of each language not listed in ``language_weights``.
    """

    domain_weights: Mapping[str, float]
    domain_sources: Mapping[str, Sequence[str]]
    other_domain: str
    language_weights: Mapping[str, float]
    other_language_weight: float

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> "Recipe":
        """Load a recipe from a JSON file whose keys match the attribute names."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))

    def domain(self) -> Column:
        """Return an expression that maps a document's ``source`` to its ``domain``."""
        source = F.col("source")
        cases = (
            F.when(source.isin([*sources]), name)
            for name, sources in self.domain_sources.items()
        )
        return F.coalesce(*cases, F.lit(self.other_domain)).alias("domain")

    def levels(self) -> list[Level]:
        """Return the hierarchy levels to pass to `mix_sources`."""
        language_level = Level(
            "lang", self.language_weights, self.other_language_weight
        )
        return [
            Level(self.domain(), self.domain_weights),
            language_level,
            Level("source"),
        ]


def count_words(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"\S+"))


def mix_sources(
    documents: DataFrame,
    levels: Sequence[Level],
    *,
    total_tokens: int | None = None,
    most_epochs: int = 2,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Sample a training mix with one row per selected document per epoch.

    Each leaf takes the prefix of its sampling order whose token count is closest to its budget, so
    the error is at most half a document. If the budget exceeds total capacity, every document is
    sampled ``most_epochs`` times. Documents with no tokens are never sampled. The sampling hash
    depends only on the seed, epoch, ``doc_id`` (nullable) and ``text``, so duplicate rows are
    included or excluded as a unit. Texts of any length are only counted and hashed.

    Args:
        total_tokens: Target size of the mix. Defaults to the input's total token count.
        most_epochs: Maximum number of times a document can be sampled.
        tokens: Token count per document. Defaults to `count_words`. Null is treated as 0.

    Returns:
        The input columns plus ``n_tokens``, ``epoch`` (zero-based) and ``draw``, the sort key
        within an epoch. Existing columns with those three names are overwritten.
    """
    if not levels or most_epochs < 1:
        raise ValueError("a mix needs at least one level and one epoch")
    spark = documents.sparkSession
    labels = (
        F.col(level.label) if isinstance(level.label, str) else level.label
        for level in levels
    )
    annotated_df = documents.select(
        F.array(*(label.cast("string") for label in labels)).alias("path"),
        (count_words() if tokens is None else tokens).cast("long").alias("n_tokens"),
        _document_hash(),
        F.struct("*").alias("row"),
    )
    with staging_area(spark) as stage:
        token_counts = stage(annotated_df.drop("row")).where("n_tokens > 0")
        leaves = stage(
            token_counts.groupBy("path").agg(F.sum("n_tokens").alias("available"))
        )
        available_tokens = leaves.agg(F.sum("available")).first()[0] or 0
        total_tokens = available_tokens if total_tokens is None else total_tokens
        budgets = stage(
            allocate_leaf_budgets(leaves, levels, total_tokens, most_epochs)
        )
        hot_keys = HotKeys.of(token_counts, "path")
        slice_tokens = (
            available_tokens // (_SLICES_PER_TASK * shuffle_partitions(spark)) + 1
        )
        sampling_plan = _build_sampling_plan(
            token_counts, budgets, seed, hot_keys, slice_tokens
        )
        sampling_plan = write_table(sampling_plan, resolve_output_dir(spark))

    in_partial_epoch = _sampling_hash(seed, F.col("whole_epochs")) <= F.col("last_draw")
    n_epochs = F.col("whole_epochs") + F.when(in_partial_epoch, 1).otherwise(0)
    copies = F.array_repeat(
        F.lit(0), F.when(F.col("n_tokens") > 0, n_epochs.cast("int"))
    )
    sampled_df = lookup(
        annotated_df, sampling_plan, ["path"], "inner", hot=hot_keys
    ).select("*", F.posexplode(copies).alias("epoch", "copy"))
    row = (
        F.col("row")
        .withField("n_tokens", F.col("n_tokens"))
        .withField("epoch", F.col("epoch"))
    )
    return sampled_df.select(
        row.withField("draw", _sampling_hash(seed, F.col("epoch"))).alias("row")
    ).select("row.*")


def restore_reading_order(mixed_df: DataFrame, *, seed: int = 0) -> DataFrame:
    """Return a stored mix's ``doc_id`` and ``text`` with ``epoch`` and ``draw`` recomputed.

    Rows with the same ID and text (null-safe) are treated as one document in consecutive epochs.
    """
    epochs = F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("epoch")
    exploded_df = (
        mixed_df.groupBy("doc_id", "text")
        .count()
        .select("doc_id", "text", _document_hash(), epochs)
    )
    return exploded_df.select(
        "doc_id", "text", "epoch", _sampling_hash(seed, F.col("epoch")).alias("draw")
    )


def allocate_leaf_budgets(
    leaves: DataFrame, levels: Sequence[Level], total_tokens: int, most_epochs: int
) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its label ``path`` and ``available`` tokens.

    Uses weighted max-min fairness: siblings get the same tokens per unit of weight, up to their
    capacity. With siblings sorted by capacity / weight, that rate is the maximum over all prefixes
    of saturating the prefix and dividing the remaining budget by the remaining weight.
    """
    has_positive_weight = F.lit(True)
    for depth, level in enumerate(levels):
        has_positive_weight &= level.weight_of(F.col("path")[depth]) > 0
    eligible_leaves = leaves.where(has_positive_weight)

    sibling_window = Window.partitionBy("parent").orderBy(
        F.col("capacity") / F.col("weight"), "path"
    )
    preceding_window = sibling_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = F.col("budget") - F.zeroifnull(
        F.sum("capacity").over(preceding_window)
    )
    remaining_weight = F.sum("weight").over(full_window) - F.zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    allocation = F.least("capacity", F.max("rate").over(full_window) * F.col("weight"))

    budgets = None
    for depth, level in enumerate(levels):
        nodes = (
            eligible_leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg((F.sum("available") * most_epochs).alias("capacity"))
            .withColumn("parent", F.slice("path", 1, depth))
            .withColumn("weight", level.weight_of(F.col("path")[depth]))
        )
        if budgets is None:
            nodes = nodes.withColumn("budget", F.lit(total_tokens))
        else:
            nodes = nodes.join(budgets.toDF("parent", "budget"), "parent")
        rate = remaining_budget / F.greatest(remaining_weight, "weight")
        budgets = nodes.withColumn("rate", rate).select(
            "path", allocation.alias("budget")
        )
    rounded_budget = F.zeroifnull(F.round("budget").cast("long"))
    return leaves.join(budgets, "path", "left").withColumn("budget", rounded_budget)


def _document_hash() -> Column:
    return F.xxhash64("doc_id", "text").alias("identity")


def _sampling_hash(seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch.cast("long"), "identity")


def _build_sampling_plan(
    token_counts: DataFrame,
    budgets: DataFrame,
    seed: int,
    hot: HotKeys,
    slice_tokens: int,
) -> DataFrame:
    """Compute each leaf's ``whole_epochs`` and ``last_draw``, its partial epoch's hash cutoff."""
    epoch_budgets = budgets.selectExpr(
        "path",
        "budget div available AS whole_epochs",
        "budget % available AS rest",
        f"int(log2(available / {slice_tokens} + 1)) + 1 AS slice_bits",
    )
    tokens_by_hash = (
        lookup(
            token_counts, epoch_budgets.where("rest > 0"), ["path"], "inner", hot=hot
        )
        .groupBy(
            "path",
            "rest",
            "slice_bits",
            _sampling_hash(seed, F.col("whole_epochs")).alias("draw"),
        )
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    sampling_window = SlicedWindow(
        ["path"], ["draw"], F.expr("shiftright(draw, 64 - slice_bits)")
    )
    cutoffs = (
        sampling_window.with_running_sum(tokens_by_hash, "reached", "n_tokens")
        .where("2 * reached - n_tokens <= 2 * rest")
        .groupBy("path")
        .agg(F.max("draw").alias("last_draw"))
    )
    return epoch_budgets.select("path", "whole_epochs").join(cutoffs, "path", "left")
