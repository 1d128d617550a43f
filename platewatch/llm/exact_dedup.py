"""Exact deduplication with content-defined chunking, using only built-in DataFrame functions.

Texts are split into chunks at content-defined boundaries. Each distinct chunk gets an id that is
verified against its bytes, and each text is represented by its recipe: the ordered list of its chunk ids.
Texts are equal if and only if their recipes are, so results do not depend on a collision-free hash.
Content is shuffled once, as small chunks that each task has already deduplicated. A long text is
never shuffled whole, and all later stages shuffle only recipes.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    get,
    is_valid_utf8,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from platewatch.llm.documents import document_key, filter_kept_documents, text_or_empty
from platewatch.operators.joins import broadcast_if_small, salted_lookup_join
from platewatch.storage.workspace import materialize

# Matches through the end of the line or sentence, up to a maximum of 256 characters.
_PHRASE_PATTERN = r"(?s)[^\n.]{0,255}."


@dataclass(frozen=True)
class ChunkingSettings:
    """Chunk size and fingerprint settings. Neither affects which texts are considered duplicates."""

    mean_bytes: int = 1024
    fingerprint_bits: int = 64

    def chunks(self, text: Column) -> Column:
        """Split a text into an ordered array of chunks. An empty text produces one empty chunk.

        Each phrase's hash determines whether it ends a chunk, with probability proportional to its length,
        so an edit only shifts nearby boundaries. Text that is not valid UTF-8 is returned as a single chunk.
        """

        def chunk_phrases(phrases: Column) -> Column:
            def get_next_start(phrase: Column, index: Column) -> Column:
                is_boundary = pmod(
                    xxhash64(phrase), lit(self.mean_bytes)
                ) < octet_length(phrase)
                return when(is_boundary & (index + 1 < size(phrases)), index + 1)

            def build_chunks(starts: Column) -> Column:
                def join_phrases(start: Column, index: Column) -> Column:
                    end = coalesce(get(starts, index + 1), size(phrases))
                    # `slice` would copy all the phrases for each chunk.
                    return array_join(
                        transform(sequence(start, end - 1), lambda i: get(phrases, i)),
                        "",
                    )

                return transform(starts, join_phrases)

            return _let(
                concat(
                    array(lit(0)), array_compact(transform(phrases, get_next_start))
                ),
                build_chunks,
            )

        phrases = regexp_extract_all(text, lit(_PHRASE_PATTERN), 0)
        return when(is_valid_utf8(text), _let(phrases, chunk_phrases)).otherwise(
            array(text)
        )

    def fingerprint(self, chunk: Column | str) -> Column:
        return shiftrightunsigned(xxhash64(chunk), 64 - self.fingerprint_bits)


@dataclass(frozen=True)
class ChunkStore:
    """A deduplicated corpus from which every text can be reconstructed.

    `chunks` has the columns `chunk_id` and `chunk`. `recipes` has the `document` key, its `recipe` of chunk
    ids, its `text_sha256`, and its input row count in `n_rows`.
    """

    chunks: DataFrame
    recipes: DataFrame


def build_chunk_store(
    docs_df: DataFrame,
    chunking: ChunkingSettings = ChunkingSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ChunkStore:
    """Split all texts into chunks and assign a unique id to each distinct chunk.

    A chunk id consists of a fingerprint and a variant. The variant is 0 if a byte comparison confirms that
    the fingerprint has no collisions; otherwise it numbers the colliding chunks.
    """
    texts_df = docs_df.select(
        document_key(id_col, text_col).alias("document"),
        text_or_empty(text_col).alias("text"),
    )
    hashed_df = texts_df.select(
        "document.*", "text", sha2("text", 256).alias("text_sha256")
    )
    exploded_chunks = posexplode(chunking.chunks(col("text"))).alias("place", "chunk")
    occurrences_df = hashed_df.select("id", "version", "text_sha256", exploded_chunks)

    chunks_df = occurrences_df.select("chunk").distinct()
    fingerprints_df = chunks_df.withColumn("fingerprint", chunking.fingerprint("chunk"))
    collisions_df = materialize(
        fingerprints_df.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    colliding_chunks_df = fingerprints_df.limit(0)
    if not collisions_df.isEmpty():
        colliding_chunks_df = materialize(
            fingerprints_df.join(broadcast_if_small(collisions_df), "fingerprint")
        )
    variant = row_number().over(Window.partitionBy("fingerprint").orderBy("chunk"))
    variants_df = broadcast_if_small(
        colliding_chunks_df.select("chunk", variant.alias("variant"))
    )

    def add_chunk_id(df: DataFrame) -> DataFrame:
        id_fields = chunking.fingerprint("chunk").alias("fingerprint"), zeroifnull(
            "variant"
        ).alias("variant")
        return df.join(variants_df, "chunk", "left").withColumn(
            "chunk_id", struct(*id_fields)
        )

    recipes_df = (
        add_chunk_id(occurrences_df)
        .groupBy("id", "version", "text_sha256")
        .agg(
            sort_array(collect_set(struct("place", "chunk_id")))["chunk_id"].alias(
                "recipe"
            ),
            count_if(col("place") == 0).alias("n_rows"),
        )
    )
    return ChunkStore(
        add_chunk_id(chunks_df).select("chunk_id", "chunk"),
        recipes_df.select(
            struct("id", "version").alias("document"), "recipe", "text_sha256", "n_rows"
        ),
    )


def find_exact_duplicates(
    docs_df: DataFrame,
    chunking: ChunkingSettings = ChunkingSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `keep_id`, `group_size`, `kept` and `text_sha256` of each document.

    Texts are duplicates if they are byte-identical, regardless of length; null text is treated as empty. In each
    group the document with the largest id is kept; a null id is kept only if the group has no other. Rows with
    the same id and text count as one document. Other columns are not read, and empty input produces
    empty output.
    """
    decisions_df = _compute_dedup_decisions(
        build_chunk_store(docs_df, chunking, id_col, text_col)
    )
    return decisions_df.select(
        col("document.id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    chunking: ChunkingSettings = ChunkingSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one unchanged input row per distinct text, as selected by `find_exact_duplicates`."""
    return filter_kept_documents(
        docs_df,
        _compute_dedup_decisions(
            build_chunk_store(docs_df, chunking, id_col, text_col)
        ),
        id_col,
        text_col,
    )


def _compute_dedup_decisions(store: ChunkStore) -> DataFrame:
    recipes_df = materialize(store.recipes)
    doc_id = col("document.id")
    groups_df = recipes_df.groupBy("recipe").agg(
        F.max(doc_id).alias("keep_id"), count("*").alias("group_size")
    )
    joined_df = salted_lookup_join(
        recipes_df,
        groups_df.filter("group_size > 1"),
        ["recipe"],
        spread_by=["document"],
    )
    singleton_defaults = {
        "keep_id": coalesce("keep_id", doc_id),
        "group_size": coalesce("group_size", lit(1)),
    }
    return joined_df.withColumns(singleton_defaults).withColumn(
        "kept", doc_id.eqNullSafe(col("keep_id"))
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. In an array function Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]
