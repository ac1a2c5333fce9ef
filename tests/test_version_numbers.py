"""A dimension merge assigns ordered surrogate keys to new versions without another global sort."""

import pytest

from starspan.operators import numbering
from starspan.operators.scd import DimensionSpec, merge_dimension

SPEC = DimensionSpec("thing", "sk", ("key",), versioned=("colour",))


@pytest.mark.parametrize("kind", ["bigint", "string", "double"])
def test_new_versions_get_sequential_surrogate_keys(spark, monkeypatch, kind):
    session = spark.newSession()
    sort_calls = []
    original_fn = numbering.with_row_numbers
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(
        numbering,
        "with_row_numbers",
        lambda *args: sort_calls.append(args) or original_fn(*args),
    )
    source_df = session.range(400).selectExpr(
        f"{kind}(id % 100) AS key",
        "id AS colour",
        "TIMESTAMP_NTZ '2024-01-01' + id div 100 * INTERVAL 1 DAY AS loaded_at",
    )
    initial_df = merge_dimension(None, source_df.where("colour < 200"), SPEC)
    versions = merge_dimension(
        initial_df, source_df.where("colour >= 200"), SPEC
    ).collect()
    versions.sort(key=lambda row: (row.valid_from, row.key))
    assert [row.sk for row in versions] == list(range(1, 401))
    assert bool(sort_calls) == (kind == "double")
