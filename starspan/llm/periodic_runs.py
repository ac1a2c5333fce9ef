"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

A *run* is a maximal word sequence in which the first ``period`` words occur at least twice in a
row, as in generated text that is stuck in a loop. Runs are found with a word-level suffix automaton
(Blumer et al., 1985). Its suffix links form a tree in which the path from a prefix to the root
visits all suffixes of that prefix. Each state is coloured with the last end position of its
strings, and each appended word recolours one such path. This is the ``access`` operation of a
link-cut tree (Sleator and Tarjan, 1983), which visits amortised O(log n) single-colour segments. If
the distance to the previous occurrence of a segment's longest string is at most that string's
length, the two occurrences form a square, and that distance is its smallest period.

A run of at least n words consists of n/2-grams that occur more than once in the text. Automata are
built only for passages made of such n-grams, which misses no runs. No shuffle is required.
"""

from collections.abc import Hashable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspan.llm.arrays import (
    combine_hashes,
    parent_indices,
    concat_ranges,
    segment_sums,
    to_list_array,
)
from starspan.llm.words import ExactWords, hash_shingles, text_bytes, slice_text_batches

# State 0 is the null sentinel; state 1 represents the empty string.
_ROOT = 1


def collapse_runs(documents: DataFrame, *, least_length: int = 12) -> DataFrame:
    """Collapse each run of at least ``least_length`` words in ``text`` to a single period.

    Words are split on ASCII whitespace and compared exactly. Runs may overlap and nest; a word is
    removed if it lies past the first period of any run containing it. Rows are processed
    independently, so null ids and duplicate rows are preserved. Null text is treated as empty, and
    other columns are ignored. Each text is processed by a single task, which needs about 100 bytes
    per word, plus 600 bytes per word of the longest repeated passage.

    Returns:
        One row per input row, with ``doc_id``, ``n_words``, ``n_removed``, ``runs`` (each run's
        zero-based word offset ``start``, ``length`` and ``period``, sorted by start and period) and
        the remaining ``text``. Words are removed along with their leading whitespace; all other
        formatting is preserved.
    """
    if least_length < 2:
        raise ValueError("a run has at least two words")
    texts = documents.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    collapsed = texts.mapInArrow(
        partial(_collapse_texts, least_length),
        "doc_id long, n_words long, n_removed long, "
        "runs array<struct<start: long, length: long, period: long>>, text binary",
    )
    return collapsed.withColumn("text", F.col("text").cast("string"))


def find_runs(words: Sequence[Hashable]) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of every run, sorted by start and period.

    Once its second period is complete, a run is detected at every word as a square extending back
    to the run's start. The last detection gives its end.
    """
    links, lengths, prefix_states = _build_suffix_automaton(words)
    tree, run_ends = _LinkCutTree(links), {}
    for end, prefix_state in enumerate(prefix_states, start=1):
        for state, previous_end in tree.recolour(prefix_state, end):
            if (period := end - previous_end) <= lengths[state]:
                run_ends[previous_end - lengths[state], period] = end
    return [
        (start, end - start, period)
        for (start, period), end in sorted(run_ends.items())
    ]


def _build_suffix_automaton(
    words: Sequence[Hashable],
) -> tuple[list[int], list[int], list[int]]:
    """Return each state's suffix link and maximum length, and the state of each prefix."""
    transitions: list[dict] = [{}, {}]
    links = [0, 0]
    lengths = [0, 0]
    prefix_states = [_ROOT]
    for word in words:
        state, new_state = prefix_states[-1], len(links)
        transitions.append({})
        links.append(_ROOT)
        lengths.append(lengths[state] + 1)
        prefix_states.append(new_state)
        while state and word not in transitions[state]:
            transitions[state][word] = new_state
            state = links[state]
        if not state:
            continue
        links[new_state] = target = transitions[state][word]
        if lengths[target] > lengths[state] + 1:
            clone = len(links)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            links[new_state] = links[target] = clone
            while state and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]
    return links, lengths, prefix_states[1:]


class _LinkCutTree:
    """A link-cut tree over the suffix links, whose preferred paths are single-colour segments.

    Each segment is a splay tree ordered by depth, with shallower states on the left. Its root
    stores the colour and the path-parent pointer.
    """

    def __init__(self, links: list[int]):
        self._up = links.copy()
        self._left, self._right, self._colour = ([0] * len(links) for _ in range(3))

    def recolour(self, state: int, end: int) -> list[tuple[int, int]]:
        """Set the colour of the path from ``state`` to the root to ``end``.

        Returns:
            The deepest state on the path and the previous colour of each coloured segment visited.
        """
        up = self._up
        right = self._right
        colour = self._colour
        segments, child = [], 0
        while state:
            if previous_end := colour[self._splay(state)]:
                segments.append((state, previous_end))
            colour[right[state]] = previous_end
            right[state] = child
            child, state = state, up[state]
        colour[child] = end
        return segments

    def _splay(self, state: int) -> int:
        """Splay ``state`` to the root of its segment and return the previous root."""
        up = self._up
        left = self._left
        right = self._right
        old_root = state
        while left[parent := up[state]] == state or right[parent] == state:
            old_root = parent
            if (
                left[grandparent := up[parent]] == parent
                or right[grandparent] == parent
            ):
                old_root = grandparent
                is_zig_zig = (left[grandparent] == parent) == (left[parent] == state)
                self._rotate(parent if is_zig_zig else state)
            self._rotate(state)
        return old_root

    def _rotate(self, state: int) -> None:
        up = self._up
        left = self._left
        right = self._right
        parent = up[state]
        grandparent = up[parent]
        if left[grandparent] == parent:
            left[grandparent] = state
        elif right[grandparent] == parent:
            right[grandparent] = state
        same_side, opposite_side = (
            (left, right) if left[parent] == state else (right, left)
        )
        same_side[parent] = inner_child = opposite_side[state]
        opposite_side[state] = up[inner_child] = parent
        up[parent], up[state] = state, grandparent


def _find_candidate_ranges(
    words: ExactWords, least_length: int
) -> Iterator[tuple[int, int]]:
    """Return the word ranges that may contain a run of at least ``least_length`` words."""
    ngram_size = -(-least_length // 2)
    ngrams, counts = hash_shingles(words.hashes(), words.counts, ngram_size)
    is_repeated = pd.Index(
        combine_hashes(ngrams, parent_indices(counts).view(np.uint64))
    ).duplicated(keep=False)
    positions = concat_ranges(words.firsts[:-1], counts)[is_repeated]
    starts, stops = words.united(positions, positions + ngram_size)
    is_long_enough = stops - starts >= least_length
    return zip(starts[is_long_enough].tolist(), stops[is_long_enough].tolist())


def _collapse_texts(
    least_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = ExactWords(batch["text"])
        runs = [
            (range_start + start, length, period)
            for range_start, range_stop in _find_candidate_ranges(words, least_length)
            for start, length, period in find_runs(
                words.spelled(range_start, range_stop)
            )
            if length >= least_length
        ]
        starts, lengths, periods = np.array(runs, np.int64).reshape(-1, 3).T.copy()
        text_indices = words.text_of(starts)
        run_records = {
            "start": starts - words.firsts[text_indices],
            "length": lengths,
            "period": periods,
        }
        run_records = pa.record_batch(run_records).to_struct_array()
        removal_starts, removal_ends = words.united(starts + periods, starts + lengths)
        removal_counts = np.bincount(
            words.text_of(removal_starts), minlength=len(batch)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": segment_sums(
                    removal_ends - removal_starts, removal_counts
                ),
                "runs": to_list_array(
                    run_records, np.bincount(text_indices, minlength=len(batch))
                ),
                "text": words.without(removal_starts, removal_ends),
            }
        )
