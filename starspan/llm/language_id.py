"""Language identification with a word-based backoff model.

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word
backs off to the longest character n-grams that have a match in the model, down to unigrams. This
is the method of Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). Words are lowercased sequences of letters and combining marks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from unicodedata import category

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspan.llm.arrays import (
    GOLDEN_RATIO_64,
    is_run_start,
    hash_spans,
    byte_windows,
    parent_indices,
    concat_ranges,
    runs,
    mix64,
    segment_sums,
)
from starspan.llm.words import SPACE, text_bytes, slice_text_batches, word_spans
from starspan.sources.tables import create_literal_df

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

# Level 0 holds whole words; level n holds character n-grams.
_WORD_LEVEL = 0
# Probability of a feature unseen in a language, capped at the equivalent of a 0.5 pseudocount.
_UNSEEN_PROBABILITY = 1e-7


@dataclass(frozen=True)
class LanguageProfiles:
    """The model produced by `train_language_profiles`.

    Attributes:
        languages: Language labels, most frequent first.
        levels: One tuple for words, then one per n-gram length. Each holds the feature index, each
            feature's entry offset and entry count, and each entry's language ID and gain (its
            log10 frequency relative to an unseen feature).
    """

    languages: list[str]
    levels: list[tuple[pd.Index, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def train_language_profiles(
    labelled_df: DataFrame, *, sample_size: int = 2_000, longest_gram: int = 4
) -> LanguageProfiles:
    """Train word and character n-gram frequency profiles from the ``text`` and ``lang`` columns.

    Rows with a null in either column are ignored, and texts are deduplicated per language. Empty
    input produces profiles with no languages.

    Args:
        sample_size: Approximate maximum number of distinct texts per language, sampled by hash.
            This also bounds the size of the profiles, which retain every sampled feature (about
            50 bytes each) and are broadcast to every executor.
        longest_gram: Maximum n-gram length, where backoff starts.
    """
    labelled_df = labelled_df.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", "text"
    )
    text_counts = labelled_df.groupBy("lang", F.xxhash64("text")).count()
    lang_counts = text_counts.groupBy("lang").agg(
        F.count("*").alias("texts"), F.sum("count").alias("rows")
    )
    lang_counts = lang_counts.orderBy(F.desc("rows"), "lang").select("lang", "texts")
    lang_counts = lang_counts.head(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    sampling_rates = create_literal_df(
        labelled_df.sparkSession,
        [
            (lang, language_id, sample_size / n_texts)
            for language_id, (lang, n_texts) in enumerate(lang_counts)
        ],
        "lang string, language int, rate double",
    )
    sample_df = (
        labelled_df.join(F.broadcast(sampling_rates), "lang")
        .where(F.shiftrightunsigned(F.xxhash64("text"), 11) < F.col("rate") * 2.0**53)
        .select("language", text_bytes().alias("text"))
        .distinct()
    )
    feature_counts = (
        sample_df.mapInArrow(
            partial(_count_features, longest_gram),
            "level long, language long, feature long, count long",
        )
        .groupBy("level", "language", "feature")
        .agg(F.sum("count").alias("count"))
    )
    entries = feature_counts.toArrow().to_pandas().sort_values(["feature", "language"])
    levels = [
        _build_level_index(entries[entries["level"] == level])
        for level in range(longest_gram + 1)
    ]
    return LanguageProfiles([lang for lang, _ in lang_counts], levels)


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each row's language from its full ``text``, adding ``lang_pred`` and ``score``.

    ``score`` ranges from 0 to 1: the predicted language's normalised likelihood times the fraction
    of words with a matching feature. Ties go to the language that was more frequent in training, so
    text in an unknown script gets the most frequent one with a score of 0. The result is ``und``
    and 0 if the text is null or has no letters, or if the profiles are empty. Existing columns with
    those two names are overwritten, all others are preserved, and no shuffle is needed. Long texts
    are not split, and a task needs about 100 bytes of memory per character.
    """
    broadcast_profiles = documents.sparkSession.sparkContext.broadcast(
        (profiles.languages, profiles.levels)
    )

    def predict(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_predict(batch["text"], *broadcast_profiles.value) for batch in batches]
        )

    # Marked nondeterministic only to stop a downstream filter from re-evaluating the UDF.
    predict_udf = F.arrow_udf(
        predict, "lang_pred string, score double"
    ).asNondeterministic()
    prediction = F.col("lang_pred")
    return documents.withColumn("lang_pred", predict_udf(text_bytes())).withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


class _PaddedWords:
    """A tokenised batch of texts, stored as code points with each word padded by spaces."""

    def __init__(self, texts: pa.Array):
        padded_texts = [
            f" {text.decode(errors='replace')} " for text in texts.to_pylist()
        ]
        text_lengths = np.array([len(text) for text in padded_texts])
        code_points = np.frombuffer(
            "".join(padded_texts).encode("utf-32-le"), "<u4"
        ).astype(np.intp)

        occurrences = np.bincount(code_points)
        translation_table = np.full(len(occurrences), SPACE, np.uint32)
        is_letter = np.zeros(len(occurrences), bool)
        for code_point in np.flatnonzero(occurrences):
            if category(character := chr(code_point))[0] in "LM":
                translation_table[code_point], is_letter[code_point] = (
                    ord(character.lower()[0]),
                    character.isalpha(),
                )

        self.points = translation_table[code_points]
        self.has_letter = segment_sums(is_letter[code_points], text_lengths) > 0
        self.starts, self.lengths, self.counts = word_spans(
            self.points != SPACE, text_lengths
        )

    def features(
        self, level: int, selection: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected words' feature hashes at ``level`` and the feature count per word."""
        starts = self.starts[selection]
        lengths = self.lengths[selection]
        if level == _WORD_LEVEL:
            hashes = hash_spans(
                byte_windows(self.points.view(np.uint8)), 4 * starts, 4 * lengths
            )
            return hashes.view(np.int64), np.ones(len(starts), np.int64)

        padding = int(level > 1)
        ngram_counts = np.maximum(lengths + 2 * padding - level + 1, 0)
        ngram_starts = concat_ranges(starts - padding, ngram_counts)
        hashes = np.zeros(len(ngram_starts), np.uint64)
        for offset in range(level):
            hashes = hashes * GOLDEN_RATIO_64 + self.points[offset:][ngram_starts]
        return mix64(hashes).view(np.int64), ngram_counts


def _count_features(
    longest_gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = _PaddedWords(batch["text"])
        language_ids = np.repeat(
            batch["language"].to_numpy().astype(np.int64), words.counts
        )
        for language_id in np.unique(language_ids):
            for level in range(longest_gram + 1):
                hashes, _ = words.features(level, language_ids == language_id)
                features, counts = np.unique(hashes, return_counts=True)
                key_columns = [
                    np.full(len(features), key) for key in (level, language_id)
                ]
                yield pa.record_batch(
                    [*key_columns, features, counts],
                    ["level", "language", "feature", "count"],
                )


def _build_level_index(entries: pd.DataFrame) -> tuple:
    """Build the index for one profile level from entries sorted by feature."""
    totals = entries.groupby("language")["count"].transform("sum").to_numpy()
    unseen_probability = min(_UNSEEN_PROBABILITY, 0.5 / totals.max(initial=1))
    gains = np.log10(
        entries["count"].to_numpy() / totals / unseen_probability, dtype=np.float32
    )
    features = entries["feature"].to_numpy()
    language_ids = entries["language"].to_numpy(np.int16)
    starts, sizes = runs(is_run_start(features))
    return pd.Index(features[starts]), starts, sizes, language_ids, gains


def _predict(texts: pa.Array, languages: list[str], levels: list[tuple]) -> pa.Array:
    words = _PaddedWords(texts)
    gains, unmatched_counts = _sum_gains(words, levels, max(len(languages), 1))
    word_counts = np.maximum(words.counts, 1)
    # Words in a text are strongly correlated, so use an effective sample size of sqrt(n).
    odds = 10 ** (
        (gains - gains.max(axis=1, keepdims=True)) / np.sqrt(word_counts)[:, None]
    )
    scores = (1 - unmatched_counts / word_counts) / odds.sum(axis=1)

    has_prediction = words.has_letter & bool(languages)
    predicted_ids = np.where(has_prediction, gains.argmax(axis=1), len(languages))
    labels = pa.array([*languages, UNDETERMINED]).take(predicted_ids)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores * has_prediction)], ["lang_pred", "score"]
    )


def _sum_gains(
    words: _PaddedWords, levels: list[tuple], n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total gain per language and its count of words unmatched at all levels."""
    n_texts = len(words.counts)
    text_indices = parent_indices(words.counts)
    totals = np.zeros(n_texts * n_languages)
    unmatched = np.arange(len(text_indices))
    for level in (_WORD_LEVEL, *range(len(levels) - 1, 0, -1)):
        index, starts, sizes, language_ids, gains = levels[level]
        hashes, feature_counts = words.features(level, unmatched)
        feature_ids = index.get_indexer(hashes)
        word_indices = parent_indices(feature_counts)[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        match_counts = np.bincount(word_indices, minlength=len(unmatched))

        entry_indices = concat_ranges(starts[feature_ids], sizes[feature_ids])
        word_indices = np.repeat(word_indices, sizes[feature_ids])
        flat_indices = (
            text_indices[unmatched][word_indices] * n_languages
            + language_ids[entry_indices]
        )
        totals += np.bincount(
            flat_indices, gains[entry_indices] / match_counts[word_indices], len(totals)
        )
        unmatched = unmatched[match_counts == 0]
    return totals.reshape(n_texts, n_languages), np.bincount(
        text_indices[unmatched], minlength=n_texts
    )
