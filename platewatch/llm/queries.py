"""Corpus operators configured with production settings and applied to the tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) and
`embeddings` (vec_id, embedding). Vocabulary files are read from the directory set in TOKENIZER_DIR.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, xxhash64

from platewatch.errors import SettingsError
from platewatch.llm.bpe import BytePairEncoder, load_encoder
from platewatch.llm.documents import text_or_empty
from platewatch.llm.exact_dedup import find_exact_duplicates
from platewatch.llm.languages import fit_language_model, identify_languages
from platewatch.llm.mixing import mix_sources
from platewatch.llm.near_dedup import SimilaritySettings, find_near_duplicates
from platewatch.llm.neighbours import build_index, search_index
from platewatch.llm.packing import tokenize_and_split, pack_pieces
from platewatch.llm.quality import QualityModel, fit_quality, score_quality
from platewatch.llm.sharding import assign_shards
from platewatch.llm.token_counts import count_tokens, token_count
from platewatch.llm.toxicity import fit_toxicity, score_toxicity
from platewatch.llm.training import in_fold
from platewatch.operators.partitioning import repartition_if_small
from platewatch.sources.tables import table_path
from platewatch.storage.workspace import materialize

COUNTING_VOCABULARY = "byte_bpe_50k.json"
TRAINING_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
RECORD_OVERHEAD_BYTES = 16


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, whose texts share at least 85% of their 3-word shingles."""
    return find_near_duplicates(
        _load_documents(spark, data_dir),
        SimilaritySettings(shingle_words=3, percent=85),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    counts_df = count_tokens(
        _load_documents(spark, data_dir),
        load_named_encoder(COUNTING_VOCABULARY),
        limit=1024,
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    embeddings = _table(spark, data_dir, "embeddings")
    return search_index(
        materialize(build_index(embeddings)),
        embeddings.filter(col("vec_id") % 50 == 0),
        k=5,
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by byte size, keeping identical texts adjacent."""
    text = text_or_empty("text")
    records = _table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
        xxhash64(text).alias("text_hash"),
    )
    sharded_df = assign_shards(
        records, shards=40, size=col("size"), group=col("text_hash")
    )
    return sharded_df.drop("text_hash").withColumn("grown_shard", lit(None).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mixture, training on 75% of the documents."""
    docs = _load_documents(spark, data_dir)
    is_holdout = in_fold("doc_id", folds=4, fold=2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~is_holdout)))
    return predictions.select(
        "doc_id", _holdout_flag(is_holdout), "lang_pred", "score", "mixture"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of each document piece."""
    return build_packing_layout(_load_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on 80% of the labels."""
    is_holdout = in_fold("doc_id", folds=5, fold=0)
    labels = (
        _table(spark, data_dir, "labels").filter(~is_holdout).select("doc_id", "toxic")
    )
    model = fit_toxicity(_table(spark, data_dir, "documents"), labels)
    return score_toxicity(_load_documents(spark, data_dir), model).select(
        "doc_id", _holdout_flag(is_holdout), "score", "predicted"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to better balance its sources at the same token total, one row per document occurrence."""
    mixed_df = mix_sources(
        _with_training_tokens(_load_documents(spark, data_dir)), col("n_tokens")
    )
    return mixed_df.select(
        "row.doc_id",
        "row.source",
        "n_tokens",
        "epoch",
        "position",
        "weight",
        "exponent",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, choosing the largest id in each group as the one to keep."""
    return find_exact_duplicates(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high-quality prose, training on 75% of the labels."""
    scored_df = score_quality(
        _load_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _holdout_flag(_is_quality_holdout()), "score", "predicted"
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = (
        _table(spark, data_dir, "labels")
        .filter(~_is_quality_holdout())
        .select("doc_id", "quality")
    )
    return fit_quality(_table(spark, data_dir, "documents"), labels)


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_and_split(
        docs, load_named_encoder(TRAINING_VOCABULARY), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def training_token_count() -> Column:
    """Return a document's token count in a training sequence, including the end-of-document token."""
    return token_count("text", load_named_encoder(TRAINING_VOCABULARY)) + 1


def load_named_encoder(file_name: str, folder: str | None = None) -> BytePairEncoder:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingsError(f"Set TOKENIZER_DIR to the folder that holds {file_name}.")
    return load_encoder(os.path.join(folder, file_name))


def _with_training_tokens(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", training_token_count().alias("n_tokens"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(_table(spark, data_dir, "documents"), "doc_id")


def _is_quality_holdout() -> Column:
    return in_fold("doc_id", folds=4, fold=2)


def _holdout_flag(is_holdout: Column) -> Column:
    """Build the `held_out` column. Documents with a null id are never trained on, so they count as held out."""
    return coalesce(is_holdout, lit(True)).alias("held_out")
