"""Document fingerprinting with spot signatures, using only built-in Spark functions.

Based on Theobald, Siddharth and Paepcke, "SpotSigs: Robust and Efficient Near Duplicate Detection
in Large Web Collections" (2008). Stop words are frequent in prose and rare in menus and banners. A
signature is a stop word, the *anchor*, plus the chain of content words that follows it, and a
fingerprint is the set of a text's signatures. Sets of very different sizes cannot be similar, so
they are partitioned by size and compared only within the same or adjacent partitions.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starspan.functions.numbers import int_div
from starspan.operators.graphs import connected_components
from starspan.operators.skew import HotKeys, lookup
from starspan.sources.scratch import Stage, cut_lineage, staging_area

_SET_KEY = ["node", "digest"]
_POSTING_LIST_KEY = ["signature", "partition"]
# Stop words make up about a third of prose. A text lacks anchors if they are under 5% of its words.
_ANCHOR_SHARE, _SPARSE_SHARE = 1 / 3, 1 / 20


def learn_anchors(
    documents: DataFrame, *, per_pass: int = 100, passes: int = 4
) -> list[str]:
    """Return the most frequent words of a corpus, counted over the full ``text`` of all rows.

    Words from underrepresented languages never rank highest overall, so each later pass counts only
    the texts in which the anchors found so far are sparse. Ties are broken by word hash.

    Args:
        per_pass: Maximum number of words added per pass. A pass stops early once its anchors cover
            a third of the word occurrences it counted.
    """
    anchors, texts = [], documents.select("text")
    with staging_area(documents.sparkSession) as stage:
        for _ in range(passes):
            texts = stage(texts.where(_lacks_anchors(anchors))) if anchors else texts
            words = texts.select(F.explode(_extract_words("text")).alias("word"))
            counts = stage(words.groupBy("word").count()).where(
                ~F.col("word").isin(anchors)
            )
            if not (total := counts.agg(F.sum("count")).first()[0]):
                break
            top_words = counts.orderBy(F.desc("count"), F.xxhash64("word")).head(
                per_pass
            )
            cumulative_shares = accumulate(
                (count / total for _, count in top_words), initial=0
            )
            anchors += [
                row.word
                for row, share in zip(top_words, cumulative_shares)
                if share < _ANCHOR_SHARE
            ]
    return anchors


def spot_signatures(
    text: Column | str, anchors: Sequence[str], *, chain_length: int = 2
) -> Column:
    """Return the sorted, distinct 64-bit signatures of a text.

    Words are lowercased sequences of letters, marks and digits. A chain starts after each group of
    consecutive anchors, skips later anchors, and may be truncated at the end of the text. The start
    of a text counts as an anchor, so only texts that are null or have no words lack signatures.
    """

    def hash_chains(words: Column, content_positions: Column) -> Column:
        def hash_chain(position: Column, index: Column) -> Column:
            chain_words = (
                F.get(words, F.get(content_positions, index + step))
                for step in range(chain_length)
            )
            follows_anchor = (index == 0) | (
                position > F.get(content_positions, index - 1) + 1
            )
            return F.when(
                follows_anchor, F.xxhash64(F.get(words, position - 1), *chain_words)
            )

        return F.array_compact(F.transform(content_positions, hash_chain))

    def build_signatures(words: Column) -> Column:
        positions = F.transform(
            words, lambda word, position: F.when(~word.isin([*anchors]), position)
        )
        positions = F.array_append(positions, F.nullifzero(F.size(words)))
        return _let(
            F.array_compact(positions),
            lambda content_positions: hash_chains(words, content_positions),
        )

    return F.sort_array(F.array_distinct(_let(_extract_words(text), build_signatures)))


def length_partition(size: Column, percent: int) -> Column:
    """Map a set size to a partition. Sets at least ``percent`` similar are at most 1 apart."""
    # Widen the step slightly so that rounding cannot separate sets exactly at the threshold.
    return F.floor(F.log(F.greatest(size, F.lit(1))) / (math.log(100 / percent) + 1e-6))


def jaccard_similarity(left: Column, right: Column, min_percent: int = 10) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    If their length partitions show that the similarity is below ``min_percent``, return 0 without
    computing the intersection.
    """
    sizes = F.size(left), F.size(right)
    left_partition, right_partition = (
        length_partition(size, min_percent) for size in sizes
    )
    jaccard = _let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (sum(sizes) - overlap),
    )
    return (
        F.when(sum(sizes) == 0, 1.0)
        .when(F.abs(left_partition - right_partition) > 1, 0.0)
        .otherwise(jaccard)
    )


def signatures_to_hex(signatures: Column) -> Column:
    """Encode a signature set as a single string, with 16 hexadecimal digits per signature."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.lpad(F.hex(signature), 16, "0")), ""
    )


def compare_fingerprints(
    df: DataFrame,
    comparison_cols: Mapping[str, str],
    anchors: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the fingerprint similarity between ``text`` and other text columns of the same row.

    Args:
        comparison_cols: Mapping from output name to the text column to compare.
        anchors: Anchor words. Defaults to the result of `learn_anchors` on ``text``.

    Returns:
        The input rows with ``fingerprint`` and, for each name, ``<name>_fingerprint`` and
        ``near_<name>`` (the `jaccard_similarity`). Existing columns with those names are replaced.
        Null text is treated as empty, equal texts have equal fingerprints, and no text is shuffled.
        Each text, however long, is held in one task as a single array of words.
    """
    anchors = learn_anchors(df) if anchors is None else anchors
    columns = {"fingerprint": "text"} | {
        f"{name}_fingerprint": text_col for name, text_col in comparison_cols.items()
    }
    fingerprinted = df.withColumns(
        {
            output_col: spot_signatures(text_col, anchors)
            for output_col, text_col in columns.items()
        }
    )
    fingerprint = F.col("fingerprint")
    compared = fingerprinted.withColumns(
        {
            f"near_{name}": jaccard_similarity(
                fingerprint, F.col(f"{name}_fingerprint")
            )
            for name in comparison_cols
        }
    )
    return compared.withColumns(
        {name: signatures_to_hex(F.col(name)) for name in columns}
    )


def fingerprint_classes(
    documents: DataFrame, anchors: Sequence[str] | None = None, *, percent: int = 80
) -> DataFrame:
    """Transitively cluster documents whose fingerprints are at least ``percent`` similar.

    Each distinct set is indexed by its rarest signatures, in its length partition and the next. It
    is first compared with the head of each of its posting lists, which merges large groups of
    near-duplicates at linear cost. After that, only sets in different classes are compared, and
    only if they pass the size and positional filters. No matches are missed.

    Args:
        anchors: Anchor words. Defaults to the result of `learn_anchors` on the documents.

    Returns:
        One row per input row, with ``doc_id``, ``n_signatures`` and ``class_id`` (the minimum id in
        its class). Rows with a null id, null text or no words match nothing. Rows with the same id
        belong to the same class. Other columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    signatures = spot_signatures(
        "text", learn_anchors(documents) if anchors is None else anchors
    )
    with staging_area(documents.sparkSession) as stage:
        fingerprinted = stage(
            documents.select("doc_id", signatures.alias("signatures")).withColumns(
                {
                    "size": F.size("signatures").cast("long"),
                    "digest": F.xxhash64("signatures"),
                }
            )
        )
        signature_sets = stage(
            fingerprinted.where("size > 0 AND doc_id IS NOT NULL")
            .groupBy("digest", "size", "signatures")
            .agg(F.min("doc_id").alias("node"))
        )
        entries = stage(_build_index_entries(signature_sets, percent, stage))
        join_inputs = (df.drop("signatures") for df in (fingerprinted, signature_sets))
        exact_matches = lookup(
            *join_inputs, ["digest", "size"], hot=HotKeys.of(fingerprinted, "digest")
        )
        edges = exact_matches.select("doc_id", "node").union(
            _filter_similar_pairs(_pairs_with_heads(entries), signature_sets, percent)
        )
        classes = connected_components(edges)
        cross_class_edges = _filter_similar_pairs(
            _pairs_across_classes(entries, classes, stage), signature_sets, percent
        )
        classes = connected_components(classes.union(cross_class_edges)).toDF(
            "doc_id", "root"
        )
        return cut_lineage(
            lookup(
                fingerprinted.select("doc_id", "size"), classes, ["doc_id"]
            ).selectExpr(
                "doc_id", "size AS n_signatures", "coalesce(root, doc_id) AS class_id"
            )
        )


def _extract_words(text: Column | str) -> Column:
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _lacks_anchors(anchors: list[str]) -> Column:
    def is_sparse(words: Column) -> Column:
        anchor_words = F.filter(words, lambda word: word.isin(anchors))
        return F.size(anchor_words) < F.size(words) * _SPARSE_SHARE

    return _let(_extract_words("text"), is_sparse)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _build_index_entries(
    signature_sets: DataFrame, percent: int, stage: Stage
) -> DataFrame:
    """Build a prefix-filtered inverted index. ``reach`` is the maximum size of a matching set."""
    postings = signature_sets.select(
        *_SET_KEY, "size", F.explode("signatures").alias("signature")
    )
    shared_signatures = stage(postings.groupBy("signature").count().where("count > 1"))
    frequency_window = Window.partitionBy(*_SET_KEY).orderBy(
        F.desc("count"), "signature"
    )
    max_overlap = F.row_number().over(frequency_window).cast("long")
    partition = length_partition(F.col("size"), percent)
    return (
        postings.join(shared_signatures, "signature")
        .withColumn(
            "reach", int_div(max_overlap * (100 + percent), percent) - F.col("size")
        )
        .where(F.col("reach") * 100 >= F.col("size") * percent)
        .withColumn("partition", F.explode(F.array(partition, partition + 1)))
        .select(*_POSTING_LIST_KEY, F.struct(*_SET_KEY, "size", "reach").alias("one"))
    )


def _pairs_with_heads(entries: DataFrame) -> DataFrame:
    """Pair each entry with the head of its posting list.

    The head is the most representative set: the one with the smallest share of rarer signatures.
    """
    sort_key = F.struct(F.col("one.reach") / F.col("one.size"), "one")
    heads = entries.groupBy(*_POSTING_LIST_KEY).agg(
        F.max_by("one", sort_key).alias("other")
    )
    return lookup(
        entries, heads, _POSTING_LIST_KEY, "inner", hot=HotKeys.of(entries, "signature")
    )


def _pairs_across_classes(
    entries: DataFrame, classes: DataFrame, stage: Stage
) -> DataFrame:
    """Generate cross-class candidate pairs. Only sets outside a list's largest class probe it."""
    labelled = stage(
        lookup(entries.withColumn("node", F.col("one.node")), classes, ["node"]).select(
            *_POSTING_LIST_KEY, "one", F.coalesce("root", "node").alias("class")
        )
    )
    largest_classes = (
        labelled.groupBy(*_POSTING_LIST_KEY, "class")
        .count()
        .groupBy(*_POSTING_LIST_KEY)
        .agg(F.max_by("class", F.struct("count", "class")).alias("largest"))
    )
    hot_keys = HotKeys.of(labelled, "signature")
    probes = lookup(
        labelled, largest_classes, _POSTING_LIST_KEY, "inner", hot=hot_keys
    ).where("class != largest")
    probes = probes.withColumnsRenamed({"one": "other", "class": "other_class"})
    is_canonical_pair = F.expr("class = largest OR class < other_class")
    return lookup(
        labelled,
        stage(probes),
        _POSTING_LIST_KEY,
        "inner",
        where=is_canonical_pair,
        hot=hot_keys,
    )


def _filter_similar_pairs(
    pairs: DataFrame, signature_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the node ids of the candidate pairs that meet the similarity threshold."""
    pairs = (
        pairs.where("one.node != other.node")
        .where("one.size <= other.reach AND other.size <= one.reach")
        .select(
            *(
                F.struct(f"{side}.node", f"{side}.digest").alias(side)
                for side in ("one", "other")
            )
        )
        .distinct()
    )
    for side in ("one", "other"):
        side_sets = signature_sets.select(
            F.struct(*_SET_KEY).alias(side), F.col("signatures").alias(f"{side}_set")
        )
        pairs = lookup(pairs, side_sets, [side], "inner")
    overlap = F.size(F.array_intersect("one_set", "other_set")).cast("long")
    total_size = (F.size("one_set") + F.size("other_set")).cast("long")
    return pairs.where(overlap * (100 + percent) >= total_size * percent).selectExpr(
        "one.node AS one", "other.node AS other"
    )
