"""Small corpora, all made up for the tests, and plain Python to check results against."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.sources.tables import create_literal_df

_LOWER_ASCII = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "variant size digest root count block use rank runs start path identity budget row lines "
    "kept boilerplate shingles excerpt score lang_pred language rate part event log n_tokens epoch "
    "document chunk stop exact shard windows starts n_words"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34",
    "É É é",
    "a\x00b",
    "😀 " * 60,
    "é " * 70,
]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame of (doc_id, text) rows plus the conflicting columns."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random, mostly unique words."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of the words with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_random_words(
            rng, rng.randint(0, 1)
        )
    return words


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return split_exact_words((text or "").translate(_LOWER_ASCII))


def split_exact_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, preserving case."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_component_min_ids(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in the edge list to the minimum ID in its connected component."""
    neighbours, min_ids = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in min_ids:
                min_ids[node] = root
                stack += neighbours[node]
    return min_ids
