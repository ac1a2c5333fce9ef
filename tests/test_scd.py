"""Tests for slowly changing dimensions."""

from dataclasses import replace
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from starspan.operators import scd
from starspan.operators.scd import DimensionSpec, dimension_changes, merge_dimension
from starspan.operators.screening import deduplicate_snapshots
from starspan.operators.updates import upsert
from starspan.sources.tables import create_literal_df
from tests.support import assert_rows, june

STAFF = DimensionSpec(
    "staff",
    "sk",
    ("id",),
    versioned=("role",),
    overwritten=("image",),
    untracked=("desk",),
)
SOURCE_SCHEMA = """
    loaded_at timestamp_ntz, id int, image string, role string, desk int, current_flag boolean
"""
TARGET_SCHEMA = """
    sk bigint, id int, image string, role string, desk int, valid_from timestamp_ntz,
    valid_to timestamp_ntz, current_flag boolean, opened_current boolean
"""
NOW = june(9)


def clerk_version(image="a"):
    return (1, 7, image, "Clerk", 1, june(1), june(5), False, True)


def analyst_version(image="a", until=None):
    return (2, 7, image, "Analyst", 1, june(5), until, until is None, True)


def added(staff_id, image, role, is_current=True):
    return (3, staff_id, image, role, 2, NOW, None, is_current, is_current)


CASES = {
    "untracked change": (
        (7, "a", "Analyst", True),
        [clerk_version(), analyst_version()],
    ),
    "case and spaces": (
        (7, "A ", "ANALYST  ", True),
        [clerk_version(), analyst_version()],
    ),
    "null key": ((None, "b", "Clerk", True), [clerk_version(), analyst_version()]),
    "new member": (
        (8, "b", "Clerk", True),
        [clerk_version(), analyst_version(), added(8, "b", "Clerk")],
    ),
    "overwrite": (
        (7, "b", "Analyst", True),
        [clerk_version("b"), analyst_version("b")],
    ),
    "overwrite by null": (
        (7, None, "Analyst", True),
        [clerk_version(None), analyst_version(None)],
    ),
    "new version": (
        (7, "A", "Lead", True),
        [clerk_version(), analyst_version(until=NOW), added(7, "A", "Lead")],
    ),
    "change to null": (
        (7, "a", None, True),
        [clerk_version(), analyst_version(until=NOW), added(7, "a", None)],
    ),
    "both": (
        (7, "b", "Lead", True),
        [clerk_version("b"), analyst_version("b", NOW), added(7, "b", "Lead")],
    ),
    "leaver": (
        (7, "a", "Left", False),
        [clerk_version(), analyst_version(until=NOW), added(7, "a", "Left", False)],
    ),
}


def test_merges_single_source_row(spark, for_each):
    @for_each(CASES)
    def check(case):
        (staff_id, image, role, is_current), expected = CASES[case]
        source_df = create_literal_df(
            spark, [(NOW, staff_id, image, role, 2, is_current)], SOURCE_SCHEMA
        )
        target_df = create_literal_df(
            spark, [clerk_version(), analyst_version()], TARGET_SCHEMA
        )
        assert_rows(merge_dimension(target_df, source_df, STAFF), expected)


def test_supports_case_sensitive_comparison(spark):
    source_df = create_literal_df(
        spark, [(NOW, 7, "A", "Analyst", 2, True)], SOURCE_SCHEMA
    )
    target_df = create_literal_df(
        spark, [clerk_version(), analyst_version()], TARGET_SCHEMA
    )
    merged_df = merge_dimension(target_df, source_df, replace(STAFF, ignore_case=False))
    assert_rows(merged_df, [clerk_version("A"), analyst_version("A")])


def test_supports_composite_business_key(spark):
    spec = DimensionSpec("seat", "sk", ("id", "desk"), versioned=("role",))
    rows = [(june(1), 7, None, "a", 1, True), (june(2), 7, None, "b", 2, True)]
    merged_df = merge_dimension(
        None, create_literal_df(spark, rows, SOURCE_SCHEMA), spec
    )
    assert_rows(
        merged_df.select("sk", "desk", "valid_to"), [(1, 1, None), (2, 2, None)]
    )


def test_column_cannot_be_both_type1_and_type2():
    with pytest.raises(ValueError, match="role"):
        replace(STAFF, overwritten=("role",))


def generate_random_extracts() -> list[tuple]:
    rng, values = Random(0), ("a", "A ", "b", None)
    return [
        (
            june(day),
            staff_id,
            rng.choice(values),
            rng.choice(values),
            day,
            rng.random() < 0.8,
        )
        for day in range(1, 7)
        for staff_id in range(60)
        if rng.random() < 0.75
    ]


def reference_scd_merge(extracts: list[tuple]) -> tuple[list[dict], list[tuple]]:
    """Merge source rows one at a time and return the expected dimension and change feed."""

    def values_differ(left, right) -> bool:
        return (left and left.rstrip().lower()) != (right and right.rstrip().lower())

    versions, change_feed = [], []
    for batch, staff_id, image, role, desk, is_current in extracts:
        staff_versions = [version for version in versions if version["id"] == staff_id]
        needs_new_version = not staff_versions or values_differ(
            staff_versions[-1]["role"], role
        )
        for version in staff_versions:
            expired = needs_new_version and version is staff_versions[-1]
            overwritten = values_differ(version["image"], image)
            if overwritten:
                version["image"] = image
            if expired:
                version.update(valid_to=batch, current_flag=False)
            if expired or overwritten:
                values = (version["role"], version["desk"], version["image"])
                action = ("UPDATE", expired, overwritten)
                change_feed.append(
                    (batch, staff_id, version["valid_from"], *action, *values)
                )
        if needs_new_version:
            values = (
                len(versions) + 1,
                staff_id,
                image,
                role,
                desk,
                batch,
                None,
                is_current,
                is_current,
            )
            versions.append(dict(zip(STAFF.columns, values, strict=True)))
            change_feed.append(
                (batch, staff_id, batch, "INSERT", False, False, role, desk, image)
            )
    return versions, change_feed


def create_dimension_df(spark, versions: list[dict]):
    return create_literal_df(
        spark, [tuple(version.values()) for version in versions], TARGET_SCHEMA
    )


def test_merge_matches_reference_regardless_of_batch_grouping(spark, for_each):
    @for_each([1, 3, 6])
    def check(batches_per_merge):
        extracts = generate_random_extracts()
        dimension_df = None
        for _, rows in groupby(
            extracts, key=lambda row: (row[0].day - 1) // batches_per_merge
        ):
            merged_df = merge_dimension(
                dimension_df, create_literal_df(spark, rows, SOURCE_SCHEMA), STAFF
            )
            dimension_df = create_literal_df(spark, merged_df.collect(), TARGET_SCHEMA)
        assert_rows(dimension_df, reference_scd_merge(extracts)[0])


def test_replaying_latest_batch_is_idempotent(spark):
    extracts = generate_random_extracts()
    dimension_df = create_dimension_df(spark, reference_scd_merge(extracts)[0])
    replay_df = create_literal_df(
        spark, [row for row in extracts if row[0] == june(6)], SOURCE_SCHEMA
    )
    assert_rows(dimension_changes(dimension_df, replay_df, STAFF), [])


@pytest.mark.parametrize("missed", [1, 3])
def test_backfilling_missed_batch_preserves_surrogate_keys(spark, missed):
    extracts = generate_random_extracts()
    target_df = create_dimension_df(
        spark,
        reference_scd_merge([row for row in extracts if row[0] != june(missed)])[0],
    )
    source_df = create_literal_df(
        spark, [row for row in extracts if row[0] >= june(missed)], SOURCE_SCHEMA
    )
    merged_df = merge_dimension(target_df, source_df, STAFF)

    def normalize_text(df, *columns):
        return df.withColumns({name: F.lower(F.rtrim(name)) for name in columns})

    expected_df = create_dimension_df(spark, reference_scd_merge(extracts)[0])
    assert_rows(
        normalize_text(merged_df, "image").drop("sk"),
        normalize_text(expected_df, "image").drop("sk"),
    )
    existing_keys_df = merged_df.where(F.col("sk") <= target_df.count())
    assert_rows(
        *(
            normalize_text(df, "role").select("sk", "id", "role")
            for df in (existing_keys_df, target_df)
        )
    )


@pytest.mark.parametrize("first_new", [1, 4])
def test_change_feed_matches_reference(spark, first_new):
    extracts = generate_random_extracts()
    cutoff = june(first_new)
    target_df = create_dimension_df(
        spark, reference_scd_merge([row for row in extracts if row[0] < cutoff])[0]
    )
    source_df = create_literal_df(
        spark, [row for row in extracts if row[0] >= cutoff], SOURCE_SCHEMA
    )
    expected = [
        change for change in reference_scd_merge(extracts)[1] if change[0] >= cutoff
    ]
    assert_rows(scd.dimension_change_feed(target_df, source_df, STAFF), expected)


def test_changes_are_classified_against_open_version(spark):
    updates = [("a", "ANALYST"), ("b", "Analyst"), ("b", None), ("", "Lead")]
    rows = [
        (june(10 + offset), 7, image, role, 0, True)
        for offset, (image, role) in enumerate(updates)
    ]
    source_df = create_literal_df(
        spark, [*rows, (NOW, 8, None, None, 0, True)], SOURCE_SCHEMA
    )
    assert_rows(
        scd.classify_changes(
            create_literal_df(
                spark, [clerk_version(), analyst_version()], TARGET_SCHEMA
            ),
            source_df,
            STAFF,
        ),
        [
            (7, june(10), "unchanged", None),
            (7, june(11), "type1", "image"),
            (7, june(12), "type2", "role"),
            (7, june(13), "both", "role,image"),
            (8, NOW, "new", None),
        ],
    )


def test_type1_change_counts_are_independent_of_batch_grouping(spark):
    source_df = create_literal_df(spark, generate_random_extracts(), SOURCE_SCHEMA)
    initial_df = scd.type1_changes(None, source_df.where("day(loaded_at) <= 3"), STAFF)
    changes_df = scd.type1_changes(
        initial_df, source_df.where("day(loaded_at) >= 3"), STAFF
    )
    full_load_df = scd.type1_changes(None, source_df, STAFF)
    assert_rows(upsert(initial_df, changes_df, ["id"]), full_load_df)
    assert_rows(scd.type1_changes(full_load_df, source_df, STAFF), [])


def test_deduplication_and_merge_support_untracked_map_column(spark):
    spec = DimensionSpec(
        "staff", "sk", ("id",), versioned=("role",), untracked=("tags",)
    )
    schema = "loaded_at timestamp_ntz, id int, role string, tags map<string, int>"
    dimension_df = None
    for day, role in enumerate(["Clerk", "Clerk", "Analyst"], start=1):
        source_df = create_literal_df(
            spark, [(june(day), 7, role, {"day": day})] * 2, schema
        )
        dimension_df = merge_dimension(
            dimension_df, deduplicate_snapshots(source_df, ["id"]), spec
        )
    assert [row.tags for row in dimension_df.orderBy("sk").collect()] == [
        {"day": 1},
        {"day": 3},
    ]
