"""Reports on staff workload and organisational structure."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspan.defaults import REPORT_DATE, RUN_TIME
from starspan.functions.calendar import UNKNOWN_KEY
from starspan.functions.clock import round_to_second, seconds_between
from starspan.functions.text import normalize_text
from starspan.operators.graphs import find_ancestors, connected_components
from starspan.operators.numbering import with_rank
from starspan.operators.periods import clipped
from starspan.operators.screening import latest_snapshots, snapshot_periods
from starspan.operators.skew import HotKeys, lookup
from starspan.plans.extracts import Extracts
from starspan.plans.staging import staff_name
from starspan.plans.tracker import ITEM_KEY, dated_items, find_hot_item_keys, stays
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.scratch import cut_lineage
from starspan.sources.tables import union_with_label


def staff_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the latest employee and manager extracts, deduplicated by ID and normalised name."""
    raw = Extracts.in_folder(spark, data_dir)
    staff_by_role = {
        role: raw.latest(f"raw_{role}") for role in ("employee", "manager")
    }
    return (
        union_with_label("kind", staff_by_role)
        .dropna(subset="staff_id")
        .groupBy("staff_id", normalize_text(staff_name()).alias("folded"))
        .agg(
            F.min(staff_name()).alias("staff_name"),
            *(
                F.bool_or(F.col("kind") == role).alias(f"is_{role}")
                for role in staff_by_role
            ),
        )
        .drop("folded")
    )


def overloaded_staff(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find assignees with more open items than average, at least one of them overdue."""
    raw = Extracts.in_folder(spark, data_dir)
    workloads = cut_lineage(
        dated_items(raw)
        .where(F.isnull("completed_date"))
        .groupBy("assigned_to")
        .agg(
            F.count("*").alias("open_items"), F.min("target_date").alias("first_target")
        )
    )
    current_employees = raw.latest("raw_employee").select(
        F.col("staff_id").alias("assigned_to"), F.lit(True).alias("is_listed")
    )
    return (
        workloads.withColumn(
            "mean_open_items", workloads.agg(F.avg("open_items")).scalar()
        )
        .where(
            (F.col("open_items") > F.col("mean_open_items"))
            & (F.col("first_target") < as_of)
        )
        .join(current_employees.distinct(), "assigned_to", "left")
        .fillna(False, "is_listed")
        .drop("first_target")
    )


def manager_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Roll items up to their assignees' managers, and rank the teams by missed targets."""
    raw = Extracts.in_folder(spark, data_dir)
    missed_target = F.coalesce("completed_date", F.lit(as_of)) > F.col("target_date")
    assignee_totals = (
        dated_items(raw)
        .groupBy(F.col("assigned_to").alias("staff_id"))
        .agg(
            F.count("*").alias("item_count"),
            F.lit(1).alias("staff_count"),
            F.count_if(F.isnull("completed_date")).alias("open_items"),
            F.count_if(missed_target).alias("missed_items"),
        )
    )
    sums = [
        F.sum(name).alias(name)
        for name in assignee_totals.columns
        if name != "staff_id"
    ]
    reporting_lines = latest_snapshots(raw["raw_employee"], ["staff_id"]).select(
        "staff_id", "manager_id"
    )
    managers = latest_snapshots(raw["raw_manager"], ["staff_id"]).select(
        F.col("staff_id").alias("manager_id"), staff_name().alias("manager_name")
    )
    manager_key = F.when(F.isnull("manager_name"), UNKNOWN_KEY).otherwise(
        F.col("manager_id")
    )
    team_totals = (
        assignee_totals.join(reporting_lines, "staff_id", "left")
        .groupBy("manager_id")
        .agg(*sums)
        .join(managers.where(F.col("manager_id") != UNKNOWN_KEY), "manager_id", "left")
        .groupBy(manager_key.alias("manager_id"), "manager_name")
        .agg(*sums)
        .withColumn("missed_share", F.col("missed_items") / F.col("item_count"))
    )
    return with_rank(team_totals, "missed_rank", "missed_items")


def time_by_assignee(
    spark: SparkSession, data_dir: str, cutoff: datetime = RUN_TIME
) -> DataFrame:
    """Attribute time in each status to the staff assigned to the item during that time.

    An assignment is valid from its extract until the next one; the first also covers all earlier
    time. Items missing from every extract map to the unknown member.
    """
    raw = Extracts.in_folder(spark, data_dir)
    assigned_from = F.when(
        F.isnotnull("previous_loaded_at"), round_to_second(F.col(BATCH_COLUMN))
    )
    assignments = snapshot_periods(raw["raw_work_item"], ITEM_KEY).select(
        *ITEM_KEY,
        "assigned_to",
        assigned_from.alias("held_from"),
        round_to_second(F.col("next_loaded_at")).alias("held_until"),
    )
    overlap_start = F.greatest("start_ts", "held_from")
    overlap_end = F.least("end_ts", "held_until")
    periods = clipped(stays(raw), cutoff).select(
        *ITEM_KEY, "status_id", "start_ts", "end_ts"
    )
    return (
        lookup(
            periods,
            assignments,
            ITEM_KEY,
            where=overlap_start < overlap_end,
            hot=find_hot_item_keys(raw),
        )
        .fillna(UNKNOWN_KEY, "assigned_to")
        .groupBy("assigned_to", "status_id")
        .agg(
            F.sum(seconds_between(overlap_start, overlap_end)).alias("held_seconds"),
            F.count_distinct(*ITEM_KEY).alias("item_count"),
        )
    )


def manager_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hierarchy bridge table from each manager to all ancestors, allowing for cycles."""
    raw = Extracts.in_folder(spark, data_dir)
    managers = latest_snapshots(raw["raw_manager"], ["staff_id"]).select(
        "staff_id", "manager_id"
    )
    parent_ids = managers.select(
        F.col("staff_id").alias("manager_id"), F.col("staff_id").alias("parent")
    )
    edges = cut_lineage(
        lookup(managers, parent_ids, ["manager_id"]).select(
            F.col("staff_id").alias("node"), "parent"
        )
    )
    roots = edges.where(F.isnull("parent")).select(
        F.col("node").alias("ancestor"), F.lit(True).alias("ancestor_is_top")
    )
    paths = find_ancestors(edges)
    bridge = lookup(paths, roots, ["ancestor"], hot=HotKeys.of(paths, "ancestor"))
    bridge = bridge.fillna(False, "ancestor_is_top")
    reaches_root = F.bool_or("ancestor_is_top").over(Window.partitionBy("node"))
    return bridge.withColumn("reaches_top", reaches_root).withColumnsRenamed(
        {"node": "staff_id", "ancestor": "ancestor_id"}
    )


def handoff_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find informal teams: connected components of staff linked by item handoffs.

    Each of an item's assignees is linked only to the one with the lowest ID, so the edge count is
    linear rather than quadratic in assignments. The item is counted once, under that assignee.
    """
    assignments = (
        Extracts.in_folder(spark, data_dir)["raw_work_item"]
        .select(*ITEM_KEY, F.col("assigned_to").alias("node"))
        .distinct()
    )
    min_assignees = assignments.groupBy(*ITEM_KEY).agg(F.min("node").alias("least"))
    edges = cut_lineage(
        lookup(assignments, min_assignees, ITEM_KEY).groupBy("node", "least").count()
    )
    attributed_count = F.when(
        F.col("node") == F.col("least"), F.col("count")
    ).otherwise(0)
    members = cut_lineage(
        edges.groupBy("node")
        .agg(F.sum(attributed_count).alias("own_items"))
        .join(connected_components(edges.select("node", "least")), "node", "left")
        .withColumn("group_id", F.coalesce("root", "node"))
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("own_items").alias("group_items")
    )
    staff = members.select(F.col("node").alias("staff_id"), "group_id")
    return lookup(staff, groups, ["group_id"], hot=HotKeys.of(staff, "group_id"))
