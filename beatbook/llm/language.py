"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile ranks the most frequent character n-grams of length 1 to 3, including word boundaries. Each text is
assigned the language whose profile is closest to its own by out-of-place distance.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from beatbook.llm.expressions import with_struct_fields
from beatbook.llm.tasks import map_texts, slice_batches
from beatbook.operators.columns import filter_not_null

PROFILE_SIZE = 300
MAX_LANGUAGES = 1_000
UNDETERMINED = "und"

_CODE_POINT_BITS = 21
_CHARS_PER_BLOCK = 2**16
_TRAINING_SLICE_BYTES = 2**23


def _merge_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _count_block_ngrams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams in a block of code points. The first and last code points are only used as context."""
    is_letter = np.strings.isalpha(codes.view("<U1"))
    unigrams = np.where(is_letter, codes, ord(" ")).astype(np.int64)
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
    in_word = is_letter[1:-1]
    ngrams = (
        unigrams[1:-1][in_word],
        bigrams[1:][in_word | is_letter[2:]],
        trigrams[in_word],
    )
    return np.unique(np.concatenate(ngrams), return_counts=True)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct character n-grams of the lowercased text, packed as integers, and their counts."""
    codes = np.frombuffer(f"  {text.lower()} ".encode("utf-32-le"), "<u4")
    block_counts = [
        _count_block_ngrams(codes[i : i + _CHARS_PER_BLOCK + 2])
        for i in range(0, len(codes) - 2, _CHARS_PER_BLOCK)
    ]
    return block_counts[0] if len(block_counts) == 1 else _merge_counts(block_counts)


@dataclass(frozen=True)
class LanguageProfiles:
    """Profile entries for all languages, sorted by n-gram, with each entry's language index and rank."""

    languages: tuple[str, ...]
    ngrams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: str) -> tuple[str, float]:
        """Return the closest language and its score, ``1 - distance / max_distance``.

        An n-gram missing from a profile has a fixed penalty of ``size``, so only shared n-grams need to be compared.
        """
        ngrams, counts = count_ngrams(text)
        if not (len(ngrams) and self.languages):
            return UNDETERMINED, 0.0
        text_profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        start = np.searchsorted(self.ngrams, text_profile)
        end = np.searchsorted(self.ngrams, text_profile, "right")
        text_ranks = np.repeat(np.arange(len(text_profile)), end - start)
        matches = (
            np.arange(len(text_ranks)) + (end - np.cumsum(end - start))[text_ranks]
        )
        scores = np.bincount(
            self.owners[matches],
            self.size - abs(self.ranks[matches] - text_ranks),
            len(self.languages),
        )
        return self.languages[scores.argmax()], float(
            scores.max() / (self.size * len(text_profile))
        )


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _TRAINING_SLICE_BYTES):
        by_language = (
            pa.table(batch)
            .group_by("lang", use_threads=False)
            .aggregate([("text", "list")])
        )
        for language, texts in zip(
            by_language["lang"], by_language["text_list"], strict=True
        ):
            ngrams, counts = count_ngrams(" ".join(texts.as_py()))
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(ngrams)), "ngram": ngrams, "n": counts}
            )


def fit_language_profiles(
    documents: DataFrame, size: int = PROFILE_SIZE, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Build a profile of the top ``size`` n-grams for each ``lang``, counted over the full ``text`` of its rows.

    Tasks shuffle pre-aggregated counts instead of texts, so a dominant language doesn't create a hot key. Rows with
    a null in either column are skipped, and duplicate rows are counted. Ties go to the shorter n-gram, then the one
    that sorts first. Raises ``ValueError`` if the profiles exceed ``size * max_languages`` entries in total.
    """
    texts = filter_not_null(documents, "lang", "text").select("lang", "text")
    counts = texts.mapInArrow(
        _count_batch_ngrams, "lang string, ngram bigint, n bigint"
    )
    counts = counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "ngram"))
    entries = counts.withColumn("place", rank).filter(col("place") <= size)
    entries = entries.limit(size * max_languages + 1).toArrow().sort_by("ngram")
    if entries.num_rows > size * max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; raise max_languages if that is right."
        )
    languages, lang_idx = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    return LanguageProfiles(
        tuple(languages),
        entries["ngram"].to_numpy(),
        lang_idx,
        entries["place"].to_numpy() - 1,
        size,
    )


def with_language(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score`` (0 to 1), using each ``text`` without truncation.

    Returns ``und`` with a score of 0 if the text is null or has no letters, or if ``profiles`` is empty. Ties go to
    the language that sorts first. Duplicate rows are preserved, no other column is read, and empty input returns an
    empty DataFrame.
    """
    return with_struct_fields(
        documents,
        map_texts(profiles.identify, "struct<lang_pred: string, score: double>"),
    )
