"""Text search and tag extraction for work items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.functions.rows import any_of, first_matching_label
from starspan.functions.text import split_tags
from starspan.plans.extracts import Extracts
from starspan.plans.tracker import ITEM_KEY, items


def search_items(
    spark: SparkSession,
    data_dir: str,
    description_substrings: Sequence[str] = ("refund", "90%"),
    subject_prefixes: Sequence[str] = ("café",),
    excluded_description_prefixes: Sequence[str] = ("test entry",),
) -> DataFrame:
    """Find open or late items that match any pattern. Patterns are case-insensitive literals."""
    description = F.lower("description")
    subject = F.lower("subject")
    in_description = any_of(
        description.contains(text.lower()) for text in description_substrings
    )
    in_subject = any_of(subject.startswith(text.lower()) for text in subject_prefixes)
    is_excluded = any_of(
        description.startswith(text.lower()) for text in excluded_description_prefixes
    )
    match_conditions = {
        "both": in_description & in_subject,
        "description": in_description,
        "subject": in_subject,
    }
    return (
        items(Extracts.in_folder(spark, data_dir))
        .where("completed_date IS NULL OR completed_date > target_date")
        .where((in_description | in_subject) & ~is_excluded)
        .select(*ITEM_KEY, "subject", "description", "assigned_to")
        .withColumn("matched_in", first_matching_label(match_conditions))
    )


def subject_tag_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table from items to the tags in their subject.

    An item's weights sum to 1, so weighted totals by tag do not double-count it.
    """
    tagged = items(Extracts.in_folder(spark, data_dir)).withColumn(
        "tags", split_tags(F.col("subject"))
    )
    return tagged.select(
        *ITEM_KEY, "tags", F.posexplode("tags").alias("index", "tag")
    ).select(
        *ITEM_KEY,
        "tag",
        (F.col("index") + 1).alias("tag_position"),
        (1 / F.size("tags")).alias("weight"),
    )
