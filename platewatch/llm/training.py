"""Shared classifier training utilities: holdout folds, bounded sampling of labelled texts, and the optimiser."""

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from platewatch.llm.ragged import from_lists

Parameters = dict[str, np.ndarray]


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo `folds` equals `fold`. Null ids are in no fold and yield null."""
    return crc32(col(id_col).cast("string")) % folds == fold


def sample_labelled_features(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Callable[[str], Column],
    per_class: int,
    id_col: str,
    text_col: str,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample at most `per_class` texts per label and return their ragged feature values, lengths and labels.

    `labels` has an id and a label of 0 or 1. Invalid labels, null ids, and ids with conflicting labels or no
    text are dropped. If an id has several texts, the minimum is used. Sampling is deterministic, by id hash.
    """
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    valid_labels = labels.toDF("id", "label").filter(
        col("label").cast("int").isin(0, 1)
    )
    mean_labels = valid_labels.groupBy("id").agg(
        avg(col("label").cast("int")).alias("label")
    )
    candidates = mean_labels.join(texts.select("id").distinct(), "id").withColumn(
        "draw", xxhash64("id")
    )
    negatives, positives = (
        candidates.filter(col("label") == label).orderBy("draw").limit(per_class)
        for label in (0, 1)
    )

    sampled_texts = texts.dropna().join(broadcast(negatives.union(positives)), "id")
    examples = sampled_texts.groupBy("id", "draw", "label").agg(
        F.min("text").alias("text")
    )
    sample = (
        examples.select("draw", "label", featurize("text").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    values, lengths = from_lists(sample["features"])
    return values, lengths[lengths > 0], sample["label"].to_numpy()[lengths > 0]


def iter_balanced_batches(
    labels: np.ndarray, steps: int, batch_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield row indices for each step, half from each class, so the minority class gets equal weight."""
    indices_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    for _ in range(steps):
        yield np.concatenate(
            [rng.choice(indices, batch_size // 2) for indices in indices_by_class]
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), with a learning rate that decays linearly to zero over `steps`."""

    def __init__(self, parameters: Parameters, learning_rate: float, steps: int):
        self.parameters = parameters
        self.rate = learning_rate
        self.steps = steps
        self.done = 0
        self.means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self.squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: Parameters) -> None:
        learning_rate = self.rate * (1 - self.done / self.steps)
        self.done += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.001 * (gradient**2 - self.squares[name])
            gradient_rms = np.sqrt(self.squares[name] / (1 - 0.999**self.done)) + 1e-8
            self.parameters[name] -= (
                learning_rate * self.means[name] / (1 - 0.9**self.done) / gradient_rms
            )
