"""A toxicity classifier: a factorization machine (Rendle, 2010) over hashed terms.

Each term has a weight and a latent vector, and each pair of terms in a text adds the dot product of their
vectors to its score. This captures interactions that a linear model cannot, such as an insult co-occurring
with the name of a group. The interaction sum is computed in one pass over the terms, without enumerating pairs.

A text's terms are its distinct words and word prefixes. To keep hundreds of neutral words from diluting a few
abusive ones, each term is scaled by a strength that measures how reliably it separates the two classes.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from platewatch.llm.ragged import (
    distinct,
    segment_ids,
    take_sequences,
    segment_sum,
    to_lists,
)
from platewatch.llm.texts import Words, text_udf
from platewatch.llm.training import (
    Adam,
    Parameters,
    iter_balanced_batches,
    sample_labelled_features,
    sigmoid,
)

TERM_BITS = 31
STEM_BYTES = (4, 6)

_SEPARATORS = string.whitespace + string.punctuation


@dataclass(frozen=True)
class ToxicitySettings:
    """Model and training hyperparameters. Training samples at most `examples_per_class` texts per label.

    A term's strength is its absolute log frequency ratio between classes, minus `caution` standard errors.
    Terms in at least `common_share` of the examples get a minimum strength, as they may matter only in
    interactions. `sparsity` is an L1 penalty that keeps irrelevant weights from accumulating in long texts.
    Each step masks a `dropout` fraction of the terms, so the model learns to detect a single abusive word.
    With `factors=0` the model is linear.
    """

    examples_per_class: int = 5000
    factors: int = 8
    caution: float = 2.5
    common_share: float = 0.1
    common_strength: float = 0.1
    steps: int = 400
    batch_size: int = 128
    rate: float = 0.1
    sparsity: float = 3e-4
    dropout: float = 0.15
    factor_decay: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the hashes of terms with positive strength, and one row of `parameters` per term."""

    terms: pd.Index
    strengths: np.ndarray
    parameters: Parameters

    def score(self, texts: pa.BinaryArray) -> pa.DoubleArray:
        terms, counts = _extract_term_hashes(texts)
        rows = self.terms.get_indexer(terms)
        return pa.array(
            ForwardPass(
                self, *distinct(rows[rows >= 0], segment_sum(rows >= 0, counts))
            ).scores
        )


class ForwardPass:
    """A forward pass over a batch of texts, given as model row indices (`rows`) and per-text lengths (`counts`).

    The pairwise interaction sum is normalized by the text's total term strength, so it grows no faster
    with text length than the linear term does.
    """

    def __init__(self, model: ToxicityModel, rows: np.ndarray, counts: np.ndarray):
        self.size = len(model.strengths)
        self.rows = rows
        self.counts = counts
        self.inputs = model.strengths[rows]
        self.vectors = (
            model.parameters["vectors"].take(rows, axis=0) * self.inputs[:, None]
        )
        self.totals = segment_sum(self.vectors, counts)
        self.scales = 1 / (1 + segment_sum(self.inputs, counts))
        sum_of_squares = segment_sum(
            np.einsum("ij,ij->i", self.vectors, self.vectors), counts
        )
        interactions = self.scales * ((self.totals**2).sum(axis=1) - sum_of_squares) / 2
        linear = segment_sum(model.parameters["weights"][rows] * self.inputs, counts)
        self.scores = sigmoid(model.parameters["bias"] + linear + interactions)

    def gradients(self, labels: np.ndarray) -> Parameters:
        """Return the gradients of the mean cross-entropy loss."""
        logit_grads = (self.scores - labels) / len(labels)
        text_ids = segment_ids(self.counts)
        weight_grads = logit_grads[text_ids] * self.inputs
        vector_grads = (weight_grads * self.scales[text_ids])[:, None] * (
            self.totals.take(text_ids, axis=0) - self.vectors
        )
        grads_by_factor = [
            np.bincount(self.rows, column, self.size) for column in vector_grads.T
        ]
        return {
            "bias": logit_grads.sum(keepdims=True),
            "weights": np.bincount(self.rows, weight_grads, self.size),
            "vectors": np.reshape(grads_by_factor, (len(grads_by_factor), self.size)).T,
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the classifier on a bounded sample of `labels`, an (id, label) table where 1 is toxic and 0 is not.

    Null or conflicting labels and texts without words are ignored. If only toxic examples remain, the model
    predicts toxic for every text. If no toxic examples remain, it always predicts non-toxic.
    """
    terms_udf = text_udf(
        lambda texts: to_lists(*distinct(*_extract_term_hashes(texts))), "array<int>"
    )
    return train_factorization_machine(
        *sample_labelled_features(
            docs, labels, terms_udf, settings.examples_per_class, id_col, text_col
        ),
        settings
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add `score` and `predicted` (1 if the score is at least `threshold`) to every row, without a shuffle.

    Scoring uses only the text, without truncation. Null texts and texts with no known terms are scored on the
    bias alone. Duplicates are preserved, nulls in other columns have no effect and empty input gives empty
    output. Existing columns with either name are overwritten.
    """
    scored_df = docs.withColumn("score", text_udf(model.score, "double")(text_col))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def train_factorization_machine(
    terms: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    settings: ToxicitySettings,
) -> ToxicityModel:
    if labels.all() or not labels.any():
        bias = np.array([np.inf if labels.any() else -np.inf])
        parameters = {"bias": bias, "weights": np.zeros(0), "vectors": np.zeros((0, 0))}
        return ToxicityModel(pd.Index(terms[:0]), np.zeros(0), parameters)

    vocab, strengths = _compute_term_strengths(terms, counts, labels, settings)
    rows = vocab.get_indexer(terms)
    rows, counts = rows[rows >= 0], segment_sum(rows >= 0, counts)
    rng = np.random.default_rng(settings.seed)
    vectors = rng.normal(0, 0.1, (len(vocab), settings.factors))
    model = ToxicityModel(
        vocab,
        strengths,
        {"bias": np.zeros(1), "weights": np.zeros(len(vocab)), "vectors": vectors},
    )

    parameters = model.parameters
    optimiser = Adam(model.parameters, settings.rate, settings.steps)
    for batch in iter_balanced_batches(
        labels, settings.steps, settings.batch_size, rng
    ):
        batch_rows, lengths = take_sequences(rows, counts, batch)
        keep_mask = rng.random(len(batch_rows)) >= settings.dropout
        gradients = ForwardPass(
            model, batch_rows[keep_mask], segment_sum(keep_mask, lengths)
        ).gradients(labels[batch])
        gradients["weights"] += settings.sparsity * np.sign(parameters["weights"])
        gradients["vectors"] += settings.factor_decay * parameters["vectors"]
        optimiser.step(gradients)
    return model


def _compute_term_strengths(
    terms: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    settings: ToxicitySettings,
) -> tuple[pd.Index, np.ndarray]:
    vocab, doc_freq = np.unique(terms, return_counts=True)
    toxic_freq = np.bincount(
        np.searchsorted(vocab, np.sort(terms[np.repeat(labels == 1, counts)])),
        minlength=len(vocab),
    )
    smoothed_toxic = toxic_freq + 1
    smoothed_nontoxic = doc_freq - toxic_freq + 1
    log_ratio = np.log(smoothed_toxic / labels.sum()) - np.log(
        smoothed_nontoxic / (1 - labels).sum()
    )
    lower_bound = np.abs(log_ratio) - settings.caution * np.sqrt(
        1 / smoothed_toxic + 1 / smoothed_nontoxic
    )
    strengths = np.maximum(
        lower_bound,
        np.where(
            doc_freq >= settings.common_share * len(labels), settings.common_strength, 0
        ),
    )
    return pd.Index(vocab[strengths > 0]), strengths[strengths > 0]


def _extract_term_hashes(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each word and its prefixes, and the number of hashes per text."""
    words = Words.of(texts, _SEPARATORS)
    hashes = np.column_stack(
        [words.hashes(length) for length in (None, *STEM_BYTES)]
    ) >> (64 - TERM_BITS)
    return hashes.astype(np.int32).ravel(), hashes.shape[1] * words.counts
