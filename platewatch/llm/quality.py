"""Quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Labels apply to whole documents, but quality problems may be confined to a few passages. Each passage is
therefore encoded independently. A gated attention network weights a document's passages, and their
weighted mean is scored. The encoder, attention and scorer are trained jointly on document labels alone.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from platewatch.llm.ragged import (
    lengths_to_offsets,
    from_binary,
    segment_ids,
    concat_ranges,
    segment_sum,
    to_lists,
)
from platewatch.llm.texts import Words, text_udf, to_struct
from platewatch.llm.training import (
    Adam,
    Parameters,
    iter_balanced_batches,
    sample_labelled_features,
    sigmoid,
)

PASSAGE_WORDS = 64

# Passage features include the proportions of these byte classes, of all other bytes, and of words per length bin.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".",
    ",",
    "!?",
    "'\"-:;()/@_",
)
_SYMBOLS = "".join(sorted(set(string.punctuation) - set("".join(_BYTE_CLASSES))))
_WORD_LENGTH_BIN_EDGES = (2, 3, 4, 6, 9, 13, 21)
N_FEATURES = len(_BYTE_CLASSES) + 2 + len(_WORD_LENGTH_BIN_EDGES) + 1 + 4


@dataclass(frozen=True)
class QualitySettings:
    """Network and training hyperparameters. Training samples at most `examples_per_class` texts per label."""

    examples_per_class: int = 5000
    encoding_size: int = 32
    attention_size: int = 16
    steps: int = 600
    batch_size: int = 64
    rate: float = 0.02
    weight_decay: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    parameters: Parameters

    def assess(self, texts: pa.BinaryArray) -> pa.StructArray:
        features, passage_counts = extract_passage_features(texts)
        scores = np.zeros(len(texts))
        forward = ForwardPass(
            self.parameters, features, passage_counts[passage_counts > 0]
        )
        scores[passage_counts > 0] = forward.scores
        return to_struct(
            score=scores,
            attention=to_lists(forward.attention.astype(np.float32), passage_counts),
        )


class ForwardPass:
    """Network activations for a batch of documents, where document i has `passage_counts[i]` consecutive passages."""

    def __init__(
        self, parameters: Parameters, features: np.ndarray, passage_counts: np.ndarray
    ):
        self.parameters = parameters
        self.features = features
        self.counts = passage_counts
        self.encoded = np.tanh(
            features @ parameters["encoder"] + parameters["encoder_bias"]
        )
        self.content = np.tanh(self.encoded @ parameters["content"])
        self.gate = sigmoid(self.encoded @ parameters["gate"])
        attn_logits = (self.content * self.gate) @ parameters["attention"]
        weights = np.exp(
            attn_logits
            - np.repeat(
                np.maximum.reduceat(
                    attn_logits, lengths_to_offsets(passage_counts)[:-1]
                ),
                passage_counts,
            )
        )
        self.attention = weights / np.repeat(
            segment_sum(weights, passage_counts), passage_counts
        )
        self.pooled = segment_sum(
            self.attention[:, None] * self.encoded, passage_counts
        )
        self.scores = sigmoid(
            self.pooled @ parameters["scorer"] + parameters["scorer_bias"]
        )

    def gradients(self, labels: np.ndarray) -> Parameters:
        """Compute gradients of the mean cross-entropy loss by backpropagation."""
        parameters = self.parameters
        doc_idx = segment_ids(self.counts)
        grad_logits = (self.scores - labels) / len(labels)
        weighted_grad = grad_logits[doc_idx] * self.attention
        grad_attn_logits = weighted_grad * (
            (self.encoded - self.pooled[doc_idx]) @ parameters["scorer"]
        )
        grad_product = np.outer(grad_attn_logits, parameters["attention"])
        grad_content = grad_product * self.gate * (1 - self.content**2)
        grad_gate = grad_product * self.content * self.gate * (1 - self.gate)
        grad_encoded = np.outer(weighted_grad, parameters["scorer"])
        grad_encoded += (
            grad_content @ parameters["content"].T + grad_gate @ parameters["gate"].T
        )
        grad_encoded *= 1 - self.encoded**2
        return {
            "encoder": self.features.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0),
            "content": self.encoded.T @ grad_content,
            "gate": self.encoded.T @ grad_gate,
            "attention": grad_attn_logits @ (self.content * self.gate),
            "scorer": grad_logits @ self.pooled,
            "scorer_bias": grad_logits.sum(keepdims=True),
        }


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train a quality model on a bounded sample of `labels`, a table of id and label (1 is good, 0 is bad).

    Null or conflicting labels and texts without words are ignored. Without examples of both classes, the
    model is constant: it predicts bad if there are only bad examples, and good otherwise.
    """

    def extract_flat_features(texts: pa.BinaryArray) -> pa.ListArray:
        features, passage_counts = extract_passage_features(texts)
        return to_lists(features.ravel(), passage_counts * N_FEATURES)

    feature_udf = text_udf(extract_flat_features, "array<float>")
    values, lengths, targets = sample_labelled_features(
        docs, labels, feature_udf, settings.examples_per_class, id_col, text_col
    )
    return train_network(
        values.reshape(-1, N_FEATURES), lengths // N_FEATURES, targets, settings
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7, text_col: str = "text"
) -> DataFrame:
    """Add `score`, `predicted` (1 if `score` >= `threshold`) and per-passage `attention`, without a shuffle.

    Only the text column is read, and it is never truncated. A text that is null or has no words scores 0.
    Duplicate rows are preserved, nulls in other columns have no effect, and empty input returns no rows.
    Existing columns with any of the three output names are overwritten.
    """
    assessment = _assess_quality(text_col, model)
    scored = docs.withColumns(
        {"score": assessment["score"], "attention": assessment["attention"]}
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7, text_col: str = "text"
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` classifies as good, unchanged."""
    return docs.filter(_assess_quality(text_col, model)["score"] >= threshold)


def extract_passage_features(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most `PASSAGE_WORDS` words.
    """
    words = Words.of(texts)
    passage_counts = -(-words.counts // PASSAGE_WORDS)
    text_idx = segment_ids(passage_counts)
    word_offsets = (
        lengths_to_offsets(words.counts)[text_idx]
        + concat_ranges(0, passage_counts)
        * words.counts[text_idx]
        // passage_counts[text_idx]
    )
    passage_sizes = np.diff(word_offsets, append=len(words.starts))
    passage_idx = segment_ids(passage_sizes)

    raw_bytes, text_sizes = from_binary(pc.binary_join_element_wise(texts, b"", b" "))
    byte_to_class = np.full(256, len(_BYTE_CLASSES) + 1, np.uint8)
    for class_id, characters in enumerate([*_BYTE_CLASSES, _SYMBOLS]):
        byte_to_class[list(characters.encode())] = class_id
    class_ids = np.frombuffer(
        raw_bytes.tobytes().translate(byte_to_class.tobytes()), np.uint8
    )
    starts = words.starts[word_offsets]
    ends = np.minimum(
        np.append(starts, len(raw_bytes))[1:],
        lengths_to_offsets(text_sizes)[text_idx + 1],
    )
    # Odd-indexed segments are passages; even-indexed segments are a text's leading whitespace.
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(raw_bytes)
    )
    byte_shares = _compute_category_shares(
        class_ids, segment_lengths, len(_BYTE_CLASSES) + 2
    )[1::2]
    length_shares = _compute_category_shares(
        np.digitize(words.lengths, _WORD_LENGTH_BIN_EDGES),
        passage_sizes,
        len(_WORD_LENGTH_BIN_EDGES) + 1,
    )

    word_keys = passage_idx.astype(np.uint64) << 32 | words.hashes() >> 32
    repeat_flags = [
        np.diff(values, prepend=~np.uint64(0)) == 0
        for values in (word_keys, np.sort(word_keys))
    ]
    ends_in_lowercase = class_ids[words.starts + words.lengths - 1] == 0
    word_shares = np.column_stack(
        [
            segment_sum(flags, passage_sizes) / passage_sizes
            for flags in (*repeat_flags, ends_in_lowercase)
        ]
    )
    shares = np.column_stack(
        [byte_shares, length_shares, word_shares, passage_sizes / PASSAGE_WORDS]
    )
    return (4 * np.sqrt(shares) - 1).astype(np.float32), passage_counts


def train_network(
    features: np.ndarray,
    passage_counts: np.ndarray,
    labels: np.ndarray,
    settings: QualitySettings,
) -> QualityModel:
    rng = np.random.default_rng(settings.seed)
    encoding_size = settings.encoding_size
    attention_size = settings.attention_size
    shapes = {
        "encoder": (features.shape[1], encoding_size),
        "content": (encoding_size, attention_size),
        "gate": (encoding_size, attention_size),
        "attention": (attention_size,),
    }
    parameters = {
        name: rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)
        for name, shape in shapes.items()
    }
    parameters |= {
        "encoder_bias": np.zeros(encoding_size),
        "scorer": np.zeros(encoding_size),
        "scorer_bias": np.zeros(1),
    }
    if labels.all() or not labels.any():
        return QualityModel(
            parameters
            | {"scorer_bias": np.array([np.inf if labels.all() else -np.inf])}
        )

    optimiser = Adam(parameters, settings.rate, settings.steps)
    offsets = lengths_to_offsets(passage_counts)
    for batch in iter_balanced_batches(
        labels, settings.steps, settings.batch_size, rng
    ):
        forward = ForwardPass(
            parameters,
            features[concat_ranges(offsets[batch], passage_counts[batch])],
            passage_counts[batch],
        )
        gradients = forward.gradients(labels[batch])
        optimiser.step(
            {
                name: gradients[name] + settings.weight_decay * parameters[name]
                for name in parameters
            }
        )
    return QualityModel(parameters)


def _assess_quality(text_col: str, model: QualityModel) -> Column:
    return text_udf(model.assess, "score double, attention array<float>")(text_col)


def _compute_category_shares(
    categories: np.ndarray, lengths: np.ndarray, n_categories: int
) -> np.ndarray:
    """Return the proportion of each category within consecutive segments of the given `lengths`."""
    flat_idx = np.repeat(np.arange(len(lengths)) * n_categories, lengths)
    flat_idx += categories
    return (
        np.bincount(flat_idx, minlength=len(lengths) * n_categories).reshape(
            -1, n_categories
        )
        / np.maximum(lengths, 1)[:, None]
    )
