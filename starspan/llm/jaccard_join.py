"""Exact Jaccard similarity self-join on word shingles, using set-relation skipping.

This is a distributed adaptation of Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in
Exact Set Similarity Join" (2017):

1. Documents with too many corpus-unique shingles cannot match anything and are pruned. Identical
   sets are deduplicated before the join.
2. Each remaining set is indexed by its rarest shingles (prefix filtering). Related sets are grouped
   into blocks of bounded size, and a posting list has one entry per block. Each entry stores bounds
   derived from set sizes and shingle positions, which allow whole blocks to be skipped.
3. Each block is delta-encoded as a base set plus each member's differences from it. For a candidate
   pair of blocks, only the bases are intersected. Member overlaps are derived from the base overlap
   by applying the deltas.
4. In a large family of related sets, those close to its consensus set form a *core*. Their
   distances from that set guarantee that they all match each other, so their links are counted
   without pairwise comparison.

Document pairs are never materialized: a pair of blocks yields one row per member, with its link
count and one id from its connected component. Shingles are compared as 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starspan.functions.numbers import int_div
from starspan.llm.arrays import (
    is_run_start,
    from_list_array,
    sizes_to_offsets,
    parent_indices,
    segment_sums,
    to_list_array,
)
from starspan.llm.words import (
    DOCUMENT_KEY,
    hash_shingles,
    hash_words,
    select_keyed_texts,
    slice_text_batches,
    variant,
)
from starspan.operators.graphs import connected_components
from starspan.operators.sieve import Sieve
from starspan.operators.skew import HotKeys, lookup
from starspan.sources.scratch import Stage, cut_lineage, staging_area

# The uniqueness sampling rate is this factor times the fraction of shingles a matching set may
# lack. That prunes every document in which at least about two thirds of the shingles are unique.
_PROBE_RATE_FACTOR = 1.6
_VOTE_SAMPLE_SIZE = 64
_BLOCK_SHINGLES = 1 << 18
_MATRIX_COLUMNS = 1 << 12


def jaccard_groups(
    documents: DataFrame, *, width: int = 5, percent: int = 80, block_size: int = 256
) -> DataFrame:
    """Link documents that meet the Jaccard threshold and group them into connected components.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width`` words
    has one shingle. Null or blank texts have no shingles and no links. Rows that share a ``doc_id``
    are linked like any others and always belong to the same component. Rows with a null id have no
    links. Other columns are ignored. Each text is processed by a single task, however long it is,
    using about 100 bytes per word.

    Args:
        percent: Minimum Jaccard similarity of two linked shingle sets, as a percentage.
        block_size: Approximate number of sets per block. Does not affect the result.

    Returns:
        One row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
        its connected component) and ``n_links`` (the number of other rows directly linked to it).
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    with staging_area(documents.sparkSession) as stage:
        profiles = stage(
            _build_set_profiles(select_keyed_texts(documents), width, percent, stage)
        )
        sets = stage(_deduplicate_sets(profiles))
        links = stage(_link_sets(sets, percent, block_size, stage))

        components = connected_components(links.select("doc_id", "root")).toDF(
            "doc_id", "root"
        )
        link_counts = links.groupBy(*DOCUMENT_KEY).agg(F.sum("links").alias("links"))
        results_by_digest = (
            sets.join(link_counts, DOCUMENT_KEY, "left")
            .join(components, "doc_id", "left")
            .select(
                "digest",
                F.coalesce("root", "doc_id").alias("root"),
                (F.col("copies") - 1 + F.zeroifnull("links")).alias("links"),
            )
        )
        hot = HotKeys.of(profiles, "digest")
        return cut_lineage(
            lookup(
                profiles.drop("shingles"), results_by_digest, ["digest"], hot=hot
            ).select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("root", "doc_id").alias("component_id"),
                F.zeroifnull("links").alias("n_links"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, *, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row with the minimum id per `jaccard_groups` component, preserving all columns.

    All rows with a null id are kept, as is one row for each id whose text is null or blank.
    """
    groups = jaccard_groups(documents, width=width, percent=percent)
    id_counts = groups.groupBy(
        "doc_id", F.expr("doc_id = component_id AS leads")
    ).count()
    duplicate_ids = cut_lineage(
        id_counts.where("doc_id IS NOT NULL AND (NOT leads OR count > 1)")
    )
    # Prefilter so that only texts of dropped or repeated ids, plus a few false positives, shuffle.
    id_filter = Sieve.of(duplicate_ids, ["doc_id"])
    keys = ["doc_id"]
    keyed_docs = documents.select(
        "doc_id", variant().alias("variant"), F.struct("*").alias("row")
    )
    deduplicated = (
        id_filter.keep(keyed_docs, keys)
        .withColumn(
            "repeat", F.row_number().over(Window.partitionBy(*keys).orderBy("variant"))
        )
        .where("repeat = 1 OR doc_id IS NULL")
        .join(duplicate_ids.where("NOT leads"), keys, "anti")
    )
    return (
        id_filter.drop(keyed_docs, keys)
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _build_set_profiles(
    texts: DataFrame, width: int, percent: int, stage: Stage
) -> DataFrame:
    """Compute each row's set size and digest, keeping shingles only for rows that could match.

    Sampling depends only on the shingle hash, so a shingle that occurs once in the sample is
    unique across the whole corpus.
    """
    sample_rate = min(1.0, _PROBE_RATE_FACTOR * (100 - percent) / 100)
    unique_counts = (
        texts.mapInArrow(
            partial(_sample_shingles, width, sample_rate),
            "shingle long, doc_id long, variant int",
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(name).alias(name) for name in DOCUMENT_KEY),
        )
        .where("holders = 1")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.count("*").alias("n_unique"))
    )
    return texts.join(stage(unique_counts), DOCUMENT_KEY, "left").mapInArrow(
        partial(_profile_sets, width, percent),
        "doc_id long, variant int, size long, digest binary, shingles array<long>",
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct candidate set, keyed by its minimum document key."""
    return (
        profiles.where(F.size("shingles") > 0)
        .groupBy("digest", "size")
        .agg(
            F.min(F.struct(*DOCUMENT_KEY)).alias("first"),
            F.count("*").alias("copies"),
            F.first("shingles").alias("shingles"),
        )
        .select("first.*", "digest", "size", "copies", "shingles")
    )


def _link_sets(
    sets: DataFrame, percent: int, block_size: int, stage: Stage
) -> DataFrame:
    """Return the linked row count and an id in the same component, per set and matching block."""
    prefixes = stage(_build_prefixes(sets, percent, stage))
    hot = HotKeys.of(prefixes, "family")
    cores = stage(
        _find_core_members(
            stage(_find_large_families(sets, prefixes, block_size, hot)), percent
        )
    )
    members = stage(_assign_blocks(prefixes, cores, block_size, hot))
    assigned_sets = sets.join(
        members.select(*DOCUMENT_KEY, "entry", "block"), DOCUMENT_KEY
    )
    blocks = stage(_pack_blocks(assigned_sets))
    pairs = _find_candidate_entry_pairs(stage(_build_block_index(members, percent)))
    for side in ("one", "other"):
        side_blocks = blocks.select(
            F.col("entry").alias(side), F.col("sets").alias(f"{side}_sets")
        )
        pairs = lookup(pairs, side_blocks, [side], "inner")
    verified_links = pairs.mapInArrow(
        partial(_link_blocks, percent),
        "doc_id long, variant int, links long, root long",
    )
    core_stats = cores.groupBy("family")
    core_stats = core_stats.agg(
        F.sum("copies").alias("rows"), F.min("doc_id").alias("root")
    )
    core_links = lookup(
        cores, core_stats, ["family"], "inner", hot=HotKeys.of(cores, "family")
    )
    return verified_links.union(
        core_links.select(*DOCUMENT_KEY, F.col("rows") - F.col("copies"), "root")
    )


def _build_prefixes(sets: DataFrame, percent: int, stage: Stage) -> DataFrame:
    """Build each set's prefix of rarest shingles, long enough to overlap any matching set's prefix.

    Shingles unique to one set sort first. They are omitted and only counted in ``skipped``.
    Sets share a ``family`` if their most frequent prefix shingles have the same minimum ``doc_id``.
    """
    postings = sets.select(
        *DOCUMENT_KEY, "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("first_holder"))
        .where("holders > 1")
    )
    size = F.col("size")
    prefix_length = size - int_div(size * percent + 99, 100) + 1 - F.col("skipped")
    return (
        postings.join(stage(shared_shingles), "shingle")
        .repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY, "size")
        .agg(
            F.collect_list(F.struct("holders", "shingle", "first_holder")).alias(
                "prefix"
            )
        )
        .withColumn("skipped", size - F.size("prefix"))
        .where(prefix_length > 0)
        .withColumn(
            "prefix", F.slice(F.sort_array("prefix"), 1, prefix_length.cast("int"))
        )
        .withColumn("family", F.element_at("prefix", -1)["first_holder"])
        .withColumn("prefix", F.col("prefix.shingle"))
    )


def _find_large_families(
    sets: DataFrame, prefixes: DataFrame, block_size: int, hot: HotKeys
) -> DataFrame:
    """Return the sets in families larger than ``block_size``, with the family size as ``members``."""
    family_sizes = prefixes.groupBy("family").agg(F.count("*").alias("members"))
    large_families = family_sizes.where(F.col("members") > block_size)
    family_members = lookup(
        prefixes.select(*DOCUMENT_KEY, "family"),
        large_families,
        ["family"],
        "inner",
        hot=hot,
    )
    return family_members.join(sets, DOCUMENT_KEY)


def _find_core_members(family_members: DataFrame, percent: int) -> DataFrame:
    """Return the members of each large family that are guaranteed to match each other.

    Two sets share at least the shingles of a reference set that both contain, so they match if
    each uses at most half of the reference's mismatch budget. Using a consensus set as the reference
    lets most members qualify. It is built by majority vote over a sample of members; the sample
    only affects how many comparisons remain.
    """
    consensus_sets = (
        family_members.where(
            F.pmod(F.xxhash64(*DOCUMENT_KEY), F.col("members")) < _VOTE_SAMPLE_SIZE
        )
        .select("family", "members", F.explode("shingles").alias("shingle"))
        .groupBy("family", "members", "shingle")
        .count()
        .where(2 * F.col("count") > F.least("members", F.lit(_VOTE_SAMPLE_SIZE)))
        .groupBy("family")
        .agg(
            F.collect_list("shingle").alias("typical"),
            F.count("*").alias("typical_size"),
        )
    )
    overlap = F.size(F.array_intersect("shingles", "typical"))
    mismatch_cost = 100 * (F.col("typical_size") - overlap) + percent * (
        F.col("size") - overlap
    )
    return (
        lookup(
            family_members,
            consensus_sets,
            ["family"],
            "inner",
            hot=HotKeys.of(family_members, "family"),
        )
        .where(2 * mismatch_cost <= (100 - percent) * F.col("typical_size"))
        .select(*DOCUMENT_KEY, "family", "copies")
    )


def _assign_blocks(
    prefixes: DataFrame, cores: DataFrame, block_size: int, hot: HotKeys
) -> DataFrame:
    """Hash-partition each family's core and non-core sets into blocks, each with an index ``entry``.

    All blocks of a core share one entry.
    """
    prefixes = prefixes.join(cores.drop("family"), DOCUMENT_KEY, "left")
    prefixes = prefixes.withColumn("in_core", F.isnotnull("copies"))
    group_keys = ["family", "in_core"]
    n_blocks = F.greatest(F.count("*") / block_size, F.sum("size") / _BLOCK_SHINGLES)
    block_counts = prefixes.groupBy(*group_keys).agg(F.ceil(n_blocks).alias("blocks"))
    block_id = F.xxhash64(
        *group_keys, F.pmod(F.xxhash64(*DOCUMENT_KEY), F.col("blocks"))
    )
    entry_id = F.when(F.col("in_core"), F.xxhash64(*group_keys)).otherwise(block_id)
    with_block_counts = lookup(prefixes, block_counts, group_keys, "inner", hot=hot)
    return with_block_counts.withColumns({"block": block_id, "entry": entry_id})


def _build_block_index(members: DataFrame, percent: int) -> DataFrame:
    """Build the inverted index, with one row per shingle and entry.

    Positional filtering: the overlap of two sets is bounded by the number of shingles from their
    first shared shingle onward. This gives the maximum size of a matching set, stored as ``reach``.
    """
    postings = members.select("*", F.posexplode("prefix").alias("place", "shingle"))
    remaining = F.col("size") - F.col("skipped") - F.col("place")
    max_match_size = int_div(remaining * (100 + percent), percent) - F.col("size")
    return postings.groupBy("shingle", "entry").agg(
        F.min("size").alias("smallest"),
        F.max(max_match_size).alias("reach"),
        F.count_if(~F.col("in_core")).alias("unsettled"),
    )


def _find_candidate_entry_pairs(index: DataFrame) -> DataFrame:
    """Return the entry pairs that share a posting list and satisfy each other's size bounds."""
    return (
        index.alias("a")
        .join(index.alias("b"), "shingle")
        .where("a.smallest <= b.reach AND b.smallest <= a.reach")
        .where("a.entry < b.entry OR a.entry = b.entry AND a.unsettled > 1")
        .selectExpr("a.entry AS one", "b.entry AS other")
        .distinct()
    )


def _pack_blocks(members: DataFrame) -> DataFrame:
    """Pack each block into one row, delta-encoding its members against the smallest set."""
    member = F.struct("size", *DOCUMENT_KEY, "copies", "shingles")
    grouped = members.groupBy("entry", "block")
    grouped = grouped.agg(F.sort_array(F.collect_list(member)).alias("members"))
    base = F.col("members")[0]["shingles"]
    deltas = F.transform(
        "members.shingles",
        lambda shingles: F.concat(
            F.array_except(shingles, base), F.array_except(base, shingles)
        ),
    )
    metadata_cols = (
        F.col(f"members.{name}").alias(name)
        for name in (*DOCUMENT_KEY, "size", "copies")
    )
    packed = F.struct(*metadata_cols, base.alias("base"), deltas.alias("differences"))
    return grouped.select("entry", packed.alias("sets"))


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in ascending order, and the count per text."""
    shingles, counts = hash_shingles(*hash_words(texts), width)
    shingles = shingles.view(np.int64)
    offsets = sizes_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_mask = is_run_start(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], segment_sums(distinct_mask, counts)


def _sample_shingles(
    width: int, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingles, sizes = _shingle_sets(batch["text"], width)
        is_sampled = (shingles & 0xFFFF) < share * 0x10000
        doc_keys = batch.select(DOCUMENT_KEY).take(parent_indices(sizes)[is_sampled])
        yield doc_keys.add_column(0, "shingle", pa.array(shingles[is_sampled]))


def _profile_sets(
    width: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingles, sizes = _shingle_sets(batch["text"], width)
        has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        max_overlap = sizes - batch["n_unique"].fill_null(0).to_numpy()
        is_candidate = has_id & (100 * max_overlap >= percent * sizes)
        digests = [
            blake2b(shingles[start:stop], digest_size=16).digest()
            for start, stop in pairwise(sizes_to_offsets(sizes).tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "variant": batch["variant"],
                "size": sizes,
                "digest": pa.array(digests, pa.binary(), mask=~has_id),
                "shingles": to_list_array(
                    shingles[np.repeat(is_candidate, sizes)], sizes * is_candidate
                ),
            }
        )


class _Block(NamedTuple):
    """Sets delta-encoded against a base: ``member`` adds (+1) or removes (-1) ``shingle``."""

    doc_ids: np.ndarray
    variants: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    base: np.ndarray
    member: np.ndarray
    shingle: np.ndarray
    sign: np.ndarray


def _unpack_block(packed: pa.StructScalar) -> _Block:
    *metadata, base = (
        packed[name].values.to_numpy()
        for name in (*DOCUMENT_KEY, "size", "copies", "base")
    )
    shingles, counts = from_list_array(packed["differences"].values)
    return _Block(
        *metadata,
        base,
        parent_indices(counts),
        shingles,
        np.where(_among(shingles, base), -1, 1),
    )


def _among(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _intersection_sizes(one: _Block, other: _Block) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the sets of two blocks."""

    def sum_overlap_deltas(block: _Block, base: np.ndarray) -> np.ndarray:
        return np.bincount(
            block.member, block.sign * _among(block.shingle, base), len(block.sizes)
        )

    def build_sign_matrix(block: _Block, shingles: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(block.sizes), len(shingles)), np.float32)
        in_chunk = _among(block.shingle, shingles)
        columns = np.searchsorted(shingles, block.shingle[in_chunk])
        matrix[block.member[in_chunk], columns] = block.sign[in_chunk]
        return matrix

    base_overlaps = _among(one.base, other.base).sum() + sum_overlap_deltas(
        other, one.base
    )
    overlaps = np.add.outer(
        sum_overlap_deltas(one, other.base), base_overlaps, dtype=np.float64
    )
    changed_in_both = np.intersect1d(one.shingle, other.shingle)
    for start in range(0, len(changed_in_both), _MATRIX_COLUMNS):
        shingles = changed_in_both[start : start + _MATRIX_COLUMNS]
        overlaps += (
            build_sign_matrix(one, shingles) @ build_sign_matrix(other, shingles).T
        )
    return overlaps


def _min_connected_ids(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the minimum connected id to each row and column of a bipartite adjacency matrix."""
    sentinel = np.iinfo(np.int64).max
    while True:
        rows = np.minimum(rows, np.where(adjacency, columns, sentinel).min(axis=1))
        updated_columns = np.minimum(
            columns, np.where(adjacency.T, rows, sentinel).min(axis=1)
        )
        if np.array_equal(updated_columns, columns):
            return rows, columns
        columns = updated_columns


def _link_pair(one: _Block, other: _Block, percent: int) -> Iterator[list[np.ndarray]]:
    """Yield the keys, link counts and roots of the linked sets on each side of a block pair."""
    size_sums = np.add.outer(one.sizes, other.sizes)
    adjacency = _intersection_sizes(one, other) * (100 + percent) >= size_sums * percent
    roots, other_roots = _min_connected_ids(adjacency, one.doc_ids, other.doc_ids)
    if one is other:
        sides = [(one, adjacency @ one.copies - one.copies, roots)]
    else:
        sides = [
            (one, adjacency @ other.copies, roots),
            (other, one.copies @ adjacency, other_roots),
        ]
    for block, link_counts, root_ids in sides:
        yield [
            column[link_counts > 0]
            for column in (block.doc_ids, block.variants, link_counts, root_ids)
        ]


def _link_blocks(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in batches:
        results = []
        self_pair_mask = pairs["one"].to_numpy() == pairs["other"].to_numpy()
        for packed, other_packed, is_self_pair in zip(
            pairs["one_sets"], pairs["other_sets"], self_pair_mask
        ):
            block = _unpack_block(packed)
            results += _link_pair(
                block, block if is_self_pair else _unpack_block(other_packed), percent
            )
        columns = [np.concatenate(column) for column in zip(*results)]
        yield pa.record_batch(columns, [*DOCUMENT_KEY, "links", "root"])
