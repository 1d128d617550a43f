"""Language identification for documents that may be multilingual (based on Lui, Lau and Baldwin, 2014).

Each language is a distribution over hashed byte n-grams, counted over all training texts. A document is
modelled as short segments, each in a single language drawn from the document's mixture proportions.
Expectation-maximisation (EM) estimates those proportions. Languages are then selected in descending order
of proportion, as long as each improves the log-likelihood by more than a penalty.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from platewatch.errors import DataError
from platewatch.llm.ragged import lengths_to_offsets, from_binary, segment_sum, to_lists
from platewatch.llm.texts import iter_text_slices, text_udf, to_struct

UNDETERMINED = "und"

NGRAM_BYTES = (2, 4)
FEATURE_BITS = 17
SEGMENT_BYTES = 32
EM_STEPS = 8

# Weight of the mean distribution interpolated into each language's distribution, to smooth unseen n-grams.
_SMOOTHING = 0.02
_SEPARATOR_BYTES = (string.whitespace + string.digits + string.punctuation).encode()
_NORMALIZATION_TABLE = bytes.maketrans(
    _SEPARATOR_BYTES, bytes(len(_SEPARATOR_BYTES))
).lower()
_RESULT_TYPE = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """The log-likelihood of each n-gram feature (rows) in each of the `languages` (columns)."""

    languages: list[str]
    log_likelihoods: np.ndarray

    def identify(self, texts: pa.BinaryArray, penalty: float) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts.view(pa.string()), r"\pL").to_numpy(
            zero_copy_only=False
        )
        can_score = has_letter & bool(self.languages)
        confidence, shares = np.zeros((2, len(texts), len(self.languages) + 1))
        if can_score.any():
            confidence[can_score, 1:], shares[can_score, 1:] = self._segments(
                texts.filter(can_score)
            ).select(penalty)
        labels = pa.array([UNDETERMINED, *self.languages])
        top_idx = shares.argmax(axis=1)
        text_idx, lang_idx = np.nonzero(shares)
        order = np.lexsort((-shares[text_idx, lang_idx], text_idx))
        components = to_struct(
            lang=labels.take(lang_idx[order]), share=shares[text_idx, lang_idx][order]
        )
        mixture = to_lists(components, np.count_nonzero(shares, axis=1))
        return to_struct(
            lang_pred=labels.take(top_idx),
            score=confidence[np.arange(len(texts)), top_idx],
            mixture=mixture,
        )

    def _segments(self, texts: pa.BinaryArray) -> "_Segments":
        data, segment_counts = _normalize_and_pad(texts)
        scores = np.zeros((segment_counts.sum(), len(self.languages)), np.float32)
        for features in _iter_ngram_features(data):
            for column in features.reshape(-1, SEGMENT_BYTES).T:
                scores += self.log_likelihoods.take(column, axis=0)
        scores = np.ascontiguousarray(scores.T, np.float64)
        # Overlapping n-grams count each byte several times, so divide the log-likelihoods by that factor.
        likelihoods = np.exp((scores - scores.max(axis=0)) / sum(NGRAM_BYTES))
        letter_counts = np.count_nonzero(
            np.frombuffer(data, np.uint8)[:-3].reshape(-1, SEGMENT_BYTES), axis=1
        )
        return _Segments(likelihoods, letter_counts / SEGMENT_BYTES, segment_counts)


@dataclass(frozen=True)
class _Segments:
    """Segments of a batch of texts: likelihoods per language (rows), weights, and the segment count per text."""

    likelihoods: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    def select(self, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's proportions over all languages and over the subset with the best penalised likelihood."""
        full_shares, upper_bound = self.fit(
            np.ones((len(self.likelihoods), len(self.counts))), EM_STEPS
        )
        ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
        language_penalty = penalty + np.log(self.counts) / 2
        best_shares, best_scores = self.fit(ranks == 0, 0)
        for n_extra in range(1, len(full_shares)):
            can_improve = upper_bound - n_extra * language_penalty > best_scores
            if not can_improve.any():
                break
            segment_mask = np.repeat(can_improve, self.counts)
            subset = _Segments(
                self.likelihoods[:, segment_mask],
                self.weights[segment_mask],
                self.counts[can_improve],
            )
            shares, scores = subset.fit(
                np.where(ranks <= n_extra, full_shares, 0)[:, can_improve], EM_STEPS
            )
            scores -= n_extra * language_penalty[can_improve]
            is_better = scores > best_scores[can_improve]
            improved_idx = np.flatnonzero(can_improve)[is_better]
            best_shares[:, improved_idx], best_scores[improved_idx] = (
                shares[:, is_better],
                scores[is_better],
            )
        return full_shares.T, best_shares.T

    def fit(self, shares: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Run EM and return the proportions and their log-likelihood. A proportion that starts at 0 remains 0."""
        shares = shares / shares.sum(axis=0)
        starts = lengths_to_offsets(self.counts)[:-1]
        joint = np.repeat(shares, self.counts, axis=1) * self.likelihoods
        for _ in range(steps):
            expected_counts = np.add.reduceat(
                joint * (self.weights / joint.sum(axis=0)), starts, axis=1
            )
            shares = expected_counts / expected_counts.sum(axis=0)
            joint = np.repeat(shares, self.counts, axis=1) * self.likelihoods
        return shares, segment_sum(
            self.weights * np.log(joint.sum(axis=0)), self.counts
        )


def fit_language_model(
    docs_df: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on n-gram counts from the full text of every labelled row. Rows are not deduplicated.

    The model uses 0.5 MB per language regardless of corpus size. Raises `DataError` if `max_languages` is exceeded.
    """
    labelled_df = docs_df.select(
        col(lang_col).cast("string").alias("lang"), col(text_col).alias("text")
    )
    languages_df = (
        labelled_df.select("lang").dropna().distinct().limit(max_languages + 1)
    )
    languages = sorted(row.lang for row in languages_df.collect())
    if len(languages) > max_languages:
        raise DataError(
            f"Column {lang_col} has more than max_languages={max_languages} values."
        )

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts_by_language: dict[str, np.ndarray] = {}
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                ngram_counts = counts_by_language.setdefault(
                    language, np.zeros(2**FEATURE_BITS, np.int64)
                )
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    for features in _iter_ngram_features(_normalize_and_pad(texts)[0]):
                        ngram_counts += np.bincount(
                            features, minlength=len(ngram_counts)
                        )
        for language, ngram_counts in counts_by_language.items():
            feature_ids = np.flatnonzero(ngram_counts)
            yield pa.record_batch(
                {
                    "cell": feature_ids * len(languages) + languages.index(language),
                    "count": ngram_counts[feature_ids],
                }
            )

    partial_counts_df = labelled_df.dropna().mapInArrow(
        count_partition_ngrams, "cell long, count long"
    )
    cell_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((2**FEATURE_BITS, len(languages)), np.float32)
    counts.put(cell_counts["cell"].to_numpy(), cell_counts["count"].to_numpy())
    counts[0] = 0

    trained_idx = np.flatnonzero(counts.any(axis=0))
    probabilities = counts[:, trained_idx] / counts[:, trained_idx].sum(
        axis=0, dtype=np.float64
    )
    background = (
        probabilities.sum(axis=1, keepdims=True) / max(1, len(trained_idx))
        + 2.0**-FEATURE_BITS
    )
    log_likelihoods = np.log(
        (1 - _SMOOTHING) * probabilities + _SMOOTHING * background / 2
    )
    return LanguageModel(
        [languages[index] for index in trained_idx],
        np.ascontiguousarray(log_likelihoods, np.float32),
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, penalty: float = 4, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` and `mixture` columns, using only each row's full text and without a shuffle.

    `mixture` lists the selected languages with their shares, largest first. `lang_pred` is the top language, with
    ties broken by name, and `score` is its proportion when fitting over all languages. Each additional language
    must improve the log-likelihood by `penalty` plus half the log of the segment count.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model has no languages.
    Duplicate rows are preserved, nulls in other columns have no effect, and empty input produces empty output.
    Existing columns with any of the three output names are overwritten.
    """
    prediction = text_udf(lambda texts: model.identify(texts, penalty), _RESULT_TYPE)(
        text_col
    )
    return docs_df.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "mixture")}
    )


def _normalize_and_pad(texts: pa.BinaryArray) -> tuple[bytes, np.ndarray]:
    """Return the texts padded to whole segments (ASCII lowercased, separators zeroed) and their segment counts.

    Each text gets three leading separators and at least one trailing separator, so no n-gram spans two texts.
    """
    sizes = from_binary(texts)[1] + 3
    segment_counts = sizes // SEGMENT_BYTES + 1
    padded = pc.binary_join_element_wise(
        b"   ",
        texts,
        pc.binary_repeat(b" ", segment_counts * SEGMENT_BYTES - sizes),
        b"",
    )
    return (
        from_binary(padded)[0].tobytes().translate(_NORMALIZATION_TABLE) + bytes(3),
        segment_counts,
    )


def _iter_ngram_features(data: bytes) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hashed feature at every byte offset. Separator-only n-grams hash to 0."""
    four_grams = np.ndarray(len(data) - 3, "<u4", data, strides=1).copy()
    for length in NGRAM_BYTES:
        features = four_grams & (2 ** (8 * length) - 1)
        features *= 0x9E3779B1 * (2 * length + 1) % 2**32
        features >>= 32 - FEATURE_BITS
        yield features
