"""Topic model of violation descriptions, with a topic distribution for each cuisine.

Descriptions are too short for latent Dirichlet allocation to find stable topics. Topics are instead
derived from the word co-occurrence matrix: its leading eigenvectors give a low-dimensional word
embedding, whose extreme points (anchor words) define the topics (Arora et al., 2013). The matrix is
never built explicitly. Each word is a DataFrame row, a matrix product is a join and two aggregations,
and only matrices with one row per topic or trial vector are collected to the driver.
"""

import numpy as np
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    desc,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from platewatch.functions.text import words
from platewatch.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    salted_lookup_join,
)
from platewatch.operators.ranking import top_k_per_group
from platewatch.storage.workspace import materialize

TOP_TERMS = 8

# A word's weight is the fraction of other violation codes that do not use it, raised to this power.
# This gives near-zero weight to boilerplate and notes that inspectors add across many codes.
_SPECIFICITY_POWER = 12

# Added to each word's degree so that a few words that co-occur only with each other do not form a topic.
_DEGREE_PRIOR = 20

_POWER_ITERATIONS = 8
_SCHEMA = "cuisine_description string, topic int, top_terms array<string>, citations double, share double"


def compute_cuisine_topics(silver: DataFrame, topics: int = 12) -> DataFrame:
    """Return `top_terms`, `citations` and `share` for each cuisine and topic.

    Each citation is allocated to its words by weight, and each word to the topics, so a cuisine's shares
    sum to 1. A citation with no positively weighted words is split evenly across topics. Fewer topics
    than requested are returned if the descriptions are too few or too similar.
    """
    doc_counts = silver.dropna(subset="violation_description")
    doc_counts = doc_counts.groupBy(
        "violation_description", "violation_code", "cuisine_description"
    ).count()
    all_words = F.filter(
        array_distinct(words(col("violation_description"))),
        lambda word: length(word) > 1,
    )
    remover = StopWordsRemover(
        inputCol="all_words", outputCol="words", caseSensitive=True
    )
    doc_counts = remover.transform(
        doc_counts.withColumn("all_words", sort_array(all_words))
    )
    doc_counts = materialize(
        doc_counts.withColumn("wording", xxhash64("words")).drop(
            "violation_description", "all_words"
        )
    )

    doc_terms = materialize(
        doc_counts.select("wording", explode("words").alias("word")).distinct()
    )
    hot_words = materialize(find_hot_keys(doc_terms, ["word"]))
    doc_terms = materialize(
        salted_lookup_join(
            doc_terms,
            _compute_word_weights(doc_counts),
            ["word"],
            ["wording"],
            hot_words,
        ).filter("weight > 0")
    )
    if doc_terms.isEmpty():
        return silver.sparkSession.createDataFrame([], _SCHEMA)

    loadings = materialize(
        _compute_topic_loadings(
            _compute_spectral_embedding(doc_terms, hot_words, topics)
        )
    )
    by_topic = loadings.select("word", posexplode("loadings").alias("index", "loading"))
    ranked_words = top_k_per_group(
        by_topic, ["index"], [desc(F.round("loading", 9)), "word"], TOP_TERMS
    )
    top_terms = sort_array(collect_list(struct("position", "word")))["word"].alias(
        "top_terms"
    )
    topic_terms = materialize(ranked_words.groupBy("index").agg(top_terms))
    mixtures = _compute_topic_mixtures(
        doc_counts, doc_terms, loadings, hot_words, topic_terms.count()
    ).join(broadcast_if_small(topic_terms), "index")
    share = col("citations") / F.sum("citations").over(
        Window.partitionBy("cuisine_description")
    )
    topic = (col("index") + 1).alias("topic")
    return mixtures.select(
        "cuisine_description", topic, "top_terms", "citations", share.alias("share")
    )


def _compute_word_weights(doc_counts: DataFrame) -> DataFrame:
    num_other_codes = greatest(
        doc_counts.select(count_distinct("violation_code")).scalar() - 1, lit(1)
    )
    word_codes = doc_counts.select(explode("words").alias("word"), "violation_code")
    code_counts = word_codes.groupBy("word").agg(
        greatest(count_distinct("violation_code") - 1, lit(0)).alias("codes")
    )
    return code_counts.select(
        "word",
        F.pow(1 - col("codes") / num_other_codes, _SPECIFICITY_POWER).alias("weight"),
    )


def _compute_spectral_embedding(
    doc_terms: DataFrame, hot_words: DataFrame, num_dims: int
) -> DataFrame:
    """Embed each word as a `vector` by subspace iteration on the normalised co-occurrence matrix."""
    cooccurrence = col("weight") * F.sum("weight").over(Window.partitionBy("wording"))
    degrees = materialize(
        doc_terms.withColumn("met", cooccurrence)
        .groupBy("word")
        .agg(F.sum("met").alias("degree"))
    )
    value = (col("weight") / sqrt(col("degree") + _DEGREE_PRIOR)).alias("value")
    matrix = materialize(
        salted_lookup_join(doc_terms, degrees, ["word"], ["wording"], hot_words).select(
            "wording", "word", value
        )
    )
    subspace_dim = 2 * num_dims

    def multiply_by_cooccurrence(vectors: DataFrame) -> DataFrame:
        by_doc = salted_lookup_join(
            matrix, vectors, ["word"], ["wording"], hot_words
        ).groupBy("wording")
        doc_vectors = by_doc.agg(
            _weighted_sum("value", subspace_dim),
            collect_list(struct("word", "value")).alias("words"),
        )
        return (
            doc_vectors.select(inline("words"), "vector")
            .groupBy("word")
            .agg(_weighted_sum("value", subspace_dim))
        )

    initial_vector = transform(
        sequence(lit(1), lit(subspace_dim)),
        lambda axis: xxhash64("word", axis) / 2.0**63,
    )
    vectors = degrees.select("word", initial_vector.alias("vector"))
    for _ in range(_POWER_ITERATIONS):
        vectors = multiply_by_cooccurrence(vectors)
    vectors = materialize(vectors)

    # Rayleigh-Ritz: approximate the leading eigenvectors within the span of the trial vectors.
    joined = vectors.join(
        multiply_by_cooccurrence(vectors).withColumnRenamed("vector", "image"), "word"
    )
    exploded = joined.select(
        posexplode("vector").alias("axis", "value"),
        concat("vector", "image").alias("vector"),
    )
    products = sorted(
        exploded.groupBy("axis").agg(_weighted_sum("value", 2 * subspace_dim)).collect()
    )
    gram, projected = np.hsplit(np.array([row.vector for row in products]), 2)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_independent = eigenvalues > 1e-12 * eigenvalues[-1]
    basis = eigenvectors[:, is_independent] / np.sqrt(eigenvalues[is_independent])
    leading_directions = (
        basis @ np.linalg.eigh(basis.T @ projected @ basis).eigenvectors[:, -num_dims:]
    )
    return materialize(
        vectors.select("word", _multiply_by_matrix(leading_directions).alias("vector"))
    )


def _compute_topic_loadings(embedding: DataFrame) -> DataFrame:
    """Compute non-negative loadings on anchor words, each chosen as the farthest from the span of earlier anchors."""
    num_dims = len(embedding.first().vector)
    anchors, residual_basis = [], np.eye(num_dims)
    for _ in range(num_dims):
        squared_distance = aggregate(
            _multiply_by_matrix(residual_basis), lit(0.0), lambda acc, x: acc + x * x
        )
        anchors.append(
            embedding.orderBy(desc(F.round(squared_distance, 9)), "word").first().vector
        )
        residual_basis = np.linalg.svd(anchors).Vh[len(anchors) :].T
    topic_projection = np.linalg.pinv(anchors)
    loadings = _multiply_by_matrix(
        topic_projection / np.linalg.norm(topic_projection, axis=0)
    )
    return embedding.select(
        "word", transform(loadings, lambda x: greatest(x, lit(1e-9))).alias("loadings")
    )


def _compute_topic_mixtures(
    doc_counts: DataFrame,
    doc_terms: DataFrame,
    loadings: DataFrame,
    hot_words: DataFrame,
    topics: int,
) -> DataFrame:
    """Sum `citations` by cuisine and topic `index`, allocating each word in proportion to its squared loadings."""
    word_topics = loadings.select(
        "word", transform("loadings", lambda x: x * x).alias("vector")
    )
    word_topics = word_topics.withColumn(
        "total", aggregate("vector", lit(0.0), lambda acc, x: acc + x)
    )
    doc_topics = salted_lookup_join(
        doc_terms, word_topics, ["word"], ["wording"], hot_words
    ).groupBy("wording")
    doc_topics = doc_topics.agg(
        _weighted_sum("weight / total", topics), F.sum("weight").alias("weight")
    )
    citation_counts = doc_counts.dropna(subset="cuisine_description").select(
        "cuisine_description", "wording", "count"
    )
    topic_weights = coalesce("vector", array_repeat(lit(1 / topics), topics))
    return (
        salted_lookup_join(
            citation_counts, doc_topics, ["wording"], ["cuisine_description"]
        )
        .select("*", posexplode(topic_weights).alias("index", "part"))
        .groupBy("cuisine_description", "index")
        .agg(
            F.sum(col("count") * col("part") / coalesce("weight", lit(1))).alias(
                "citations"
            )
        )
    )


def _weighted_sum(weight_expr: str, num_dims: int) -> Column:
    """Return an aggregate that sums the `vector` column element-wise, weighted by a SQL expression."""
    return expr(
        "array("
        + ", ".join(f"sum({weight_expr} * vector[{axis}])" for axis in range(num_dims))
        + ") AS vector"
    )


def _multiply_by_matrix(matrix: np.ndarray) -> Column:
    """Multiply the `vector` column by a small matrix."""
    columns = from_json(lit(str(matrix.T.tolist())), "array<array<double>>")

    def dot(column: Column) -> Column:
        return aggregate(
            zip_with("vector", column, lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    return transform(columns, dot)
