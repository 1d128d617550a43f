"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Documents with identical shingle sets collapse into one node. Nodes whose sketches match in a band share
a bucket, and every match is verified on the full texts. Buckets are never capped or expanded into all
pairs up front:

1. Compare each bucket member with the bucket's leader. This resolves a bucket of near-duplicates with
   one comparison per member.
2. Split buckets that still span multiple components, such as texts with a common passage, by prefix
   filtering. This loses no matches, because similar sets must share one of their rarest shingles.
3. Repeat the leader comparison on these smaller buckets. Compare the remaining members across
   components, unless the positional filter (Xiao, Wang, Lin and Yu, 2008) or the bitmap filter (Sandes,
   Teodoro and Melo, 2020) proves that the overlap is too small.
"""

from dataclasses import dataclass
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from platewatch.errors import SettingsError
from platewatch.functions.rows import alias_columns
from platewatch.llm.documents import document_key, filter_kept_documents
from platewatch.llm.ragged import to_lists
from platewatch.llm.sketching import (
    SKETCH_TYPE,
    compute_required_bands,
    compute_shingle_hashes,
    shingle_set,
    sketch_texts,
)
from platewatch.llm.texts import text_udf
from platewatch.operators.components import connected_components
from platewatch.operators.joins import (
    broadcast_if_small,
    find_hot_keys_from_counts,
    find_hot_keys,
    salted_lookup_join,
)
from platewatch.storage.workspace import materialize

# Maps a bucket member's columns to those of the other side of a candidate pair. `size` is the node's shingle
# count, and `reach` is an upper bound on its overlap with any node for which this is the first shared bucket.
_OTHER_COLUMN_NAMES = {
    "node": "other",
    "size": "other_size",
    "reach": "other_reach",
    "component": "other_component",
}
_BITMAP_WORDS = 8


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for near-duplicate matching.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent`. The number of bands is chosen so that a pair exactly at the threshold shares no bucket with
    probability `miss_rate`. This false negative rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6
    bins_per_band: int = 6

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bins_per_band) < 1 or not (
            0 < self.percent <= 100 and 0 < self.miss_rate < 1
        ):
            raise SettingsError(f"{self} is out of range.")

    def sketch(self, text: Column | str) -> Column:
        width = self.shingle_words
        bins_per_band = self.bins_per_band
        bands = compute_required_bands(
            self.percent / 100, bins_per_band, self.miss_rate
        )
        kernel = partial(
            sketch_texts, width=width, bands=bands, bins_per_band=bins_per_band
        )
        return text_udf(kernel, SKETCH_TYPE)(text)

    def shingles(self, text: Column | str) -> Column:
        width = self.shingle_words

        def kernel(texts: pa.BinaryArray) -> pa.ListArray:
            hashes, sizes = compute_shingle_hashes(texts, width)
            return to_lists(hashes.view("int64"), sizes)

        return text_udf(kernel, "array<long>")(text)

    def links(self, text: Column | str, other_text: Column | str) -> Column:
        """Check whether two texts match, comparing exact shingles rather than hashes. Both must contain words."""
        width, percent = self.shingle_words, self.percent

        def kernel(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
            get_shingles = lru_cache(2)(partial(shingle_set, width=width))
            matches = []
            for left_text, right_text in zip(
                texts.cast(pa.binary()), other_texts.cast(pa.binary())
            ):
                left = get_shingles(left_text.as_py())
                right = get_shingles(right_text.as_py())
                overlap = len(left & right)
                matches.append(
                    100 * overlap >= percent * (len(left) + len(right) - overlap)
                )
            return pa.array(matches, pa.bool_())

        return arrow_udf(kernel, "boolean")(text, other_text)

    def allows(self, max_overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes can meet the threshold with at most `max_overlap` shared shingles."""
        return 100 * max_overlap >= self.percent * (size + other_size - max_overlap)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, `n_shingles`, `component_id` (the smallest id in its component) and `kept`.

    Texts are never truncated. A text that is null or has no words matches nothing. Each connected
    component keeps exactly one document, the one with the smallest id; null ids sort last, and a hash of
    the text breaks ties. Rows with the same id and text count as one document. Other columns are ignored,
    and empty input returns no rows.
    """
    decisions = _compute_dedup_decisions(docs, similarity, id_col, text_col)
    return decisions.select(
        col("document.id").alias(id_col), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, returning one unchanged row per component as selected by `find_near_duplicates`."""
    return filter_kept_documents(
        docs,
        _compute_dedup_decisions(docs, similarity, id_col, text_col),
        id_col,
        text_col,
    )


def _compute_dedup_decisions(
    docs: DataFrame, similarity: SimilaritySettings, id_col: str, text_col: str
) -> DataFrame:
    texts = docs.select(
        document_key(id_col, text_col).alias("document"), col(text_col).alias("text")
    )
    sketches = texts.select(
        "document", similarity.sketch("text").alias("sketch")
    ).select("document", "sketch.*")
    # Texts without words must not match each other, so use the document key as their digest.
    digest = when(col("n_shingles") > 0, col("digest")).otherwise(
        to_json("document").cast("binary")
    )
    rows = materialize(
        sketches.withColumns({"digest": digest, "node": monotonically_increasing_id()})
    )
    nodes = materialize(
        rows.groupBy("digest", col("n_shingles").alias("size")).agg(
            F.min("node").alias("node"),
            F.min(struct(isnull("document.id").alias("nameless"), "document")).alias(
                "first"
            ),
            any_value("buckets").alias("buckets"),
            count("*").alias("n_rows"),
        )
    )

    matched_nodes = materialize(
        nodes.drop("buckets").join(
            _find_duplicate_components(nodes, texts, similarity), "node"
        )
    )
    canonical_docs = matched_nodes.groupBy("component").agg(
        F.min("first")["document"].alias("chosen")
    )
    canonical_by_node = salted_lookup_join(
        matched_nodes, canonical_docs, ["component"], ["node"]
    ).select("node", "chosen")
    canonical_by_digest = nodes.join(canonical_by_node, "node", "left").select(
        "digest", coalesce("chosen", "first.document")
    )
    documents = rows.groupBy("document", "digest", "n_shingles").agg(
        count("*").alias("n_rows")
    )
    hot_keys = find_hot_keys_from_counts(nodes, ["digest"], "n_rows")
    decisions = salted_lookup_join(
        documents,
        canonical_by_digest.toDF("digest", "chosen"),
        ["digest"],
        ["document"],
        hot_keys,
    )
    return decisions.withColumns(
        {"component_id": col("chosen.id"), "kept": col("chosen") == col("document")}
    )


def _find_duplicate_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the `component` of each matched `node`, using the three steps in the module docstring."""
    banded = nodes.filter("size > 0").select(
        "node", "size", explode("buckets").alias("bucket")
    )
    members = banded.withColumns({"reach": col("size"), "component": col("node")})
    members = _find_unresolved_buckets(members, leader_by=col("node"))
    candidate_docs = materialize(
        nodes.join(members.select("node").distinct(), "node").select(
            "node", "first.document"
        )
    )
    texts = materialize(
        texts.join(broadcast_if_small(candidate_docs), "document")
        .select("node", "text")
        .distinct()
    )
    matcher = _SimilarityMatcher(texts, similarity)
    components = matcher.merged(None, members)

    # Skip two-member buckets: their only pair has already been compared, whether or not it matched.
    members = _find_unresolved_buckets(
        _update_components(members.filter("n_members > 2"), components),
        leader_by=col("node"),
    )
    if members.isEmpty():
        return components
    members = _find_unresolved_buckets(
        matcher.by_rare_shingles(members), leader_by=col("size") - col("reach")
    )
    components = matcher.merged(components, members)

    # A random leader most likely belongs to the bucket's largest component, which avoids pairing its members.
    members = _find_unresolved_buckets(
        _update_components(members, components), leader_by=xxhash64("bucket", "node")
    )
    return (
        components
        if members.isEmpty()
        else matcher.merged(
            components, _find_cross_group_candidates(members, similarity)
        )
    )


@dataclass(frozen=True)
class _SimilarityMatcher:
    """Pair verification and prefix filtering over the `texts` of nodes that share a bucket."""

    texts: DataFrame
    similarity: SimilaritySettings

    def merged(self, components: DataFrame | None, candidates: DataFrame) -> DataFrame:
        """Verify candidate pairs and merge the matches into `components`.

        Pairs that are already in the same component or cannot meet the threshold are skipped.
        """
        can_match = self.similarity.allows(
            least("reach", "other_reach"), col("size"), col("other_size")
        )
        to_verify = candidates.filter(
            can_match & (col("component") != col("other_component"))
        )
        pairs = materialize(to_verify.select("node", "other").distinct())
        if pairs.isEmpty():
            return pairs.toDF("node", "component") if components is None else components
        edges = self._confirmed(pairs)
        return connected_components(
            edges if components is None else components.union(edges)
        )

    def by_rare_shingles(self, members: DataFrame) -> DataFrame:
        """Re-bucket nodes by prefix filtering: one bucket per shingle that could be a match's rarest shared shingle.

        A member's `reach` counts that shingle and its more frequent ones, which bounds the overlap.
        Its `outline` holds the number of shingles unique to it (`own`) and a parity bitmap of the rest.
        """
        shingle_sets = (
            members.select("node", "size", "component")
            .distinct()
            .join(self.texts, "node")
        )
        shingle_sets = materialize(
            shingle_sets.withColumn("shingles", self.similarity.shingles("text")).drop(
                "text"
            )
        )
        members = shingle_sets.select(
            "node", "size", "component", explode("shingles").alias("bucket")
        )
        counts = materialize(members.groupBy("bucket").count().filter("count > 1"))
        with_counts = salted_lookup_join(
            members,
            counts,
            ["bucket"],
            ["node"],
            find_hot_keys_from_counts(counts, ["bucket"], "count"),
        )
        node_window = Window.partitionBy("node")
        max_overlap = (
            row_number().over(node_window.orderBy(desc("count"), "bucket")).cast("long")
        )
        word_index = pmod(shiftright("bucket", 6), lit(_BITMAP_WORDS))
        bit_mask = expr("shiftleft(1L, int(bucket & 63))")
        bitmap = [
            bit_xor(when(word_index == i, bit_mask).otherwise(0)).over(node_window)
            for i in range(_BITMAP_WORDS)
        ]
        signature = struct(
            (col("size") - count("*").over(node_window)).alias("own"),
            array(bitmap).alias("bitmap"),
        )
        ranked = with_counts.filter("count > 1").withColumns(
            {"reach": max_overlap, "outline": signature}
        )
        prefix_shingles = ranked.filter(
            self.similarity.allows(col("reach"), col("size"), col("reach"))
        )
        return materialize(prefix_shingles.drop("count"))

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose full texts meet the similarity threshold.

        Either side of a pair can be a hot key, so both joins are salted. The non-leader side is joined last.
        """
        hot_nodes = materialize(
            find_hot_keys(
                pairs.select(explode(array("node", "other")).alias("node")), ["node"]
            )
        )
        other_texts = self.texts.toDF("other", "other_text")
        other_hot_nodes = hot_nodes.withColumnRenamed("node", "other")
        with_other_text = salted_lookup_join(
            pairs, other_texts, ["other"], ["node"], other_hot_nodes
        )
        with_both_texts = salted_lookup_join(
            with_other_text, self.texts, ["node"], ["other"], hot_nodes
        )
        return with_both_texts.filter(
            self.similarity.links("text", "other_text")
        ).select("node", "other")


def _find_unresolved_buckets(members: DataFrame, leader_by: Column) -> DataFrame:
    """Return members of buckets that span multiple components, with the bucket leader in the `other*` columns."""
    # min_by calls with the same ordering select the same row, and avoid the sort that a struct min_by needs.
    leader_cols = [
        min_by(name, leader_by).alias(other_name)
        for name, other_name in _OTHER_COLUMN_NAMES.items()
    ]
    bucket_stats = {
        "is_open": F.min("component") < F.max("component"),
        "n_members": count("*"),
        "least": F.min("size"),
    }
    members = members.drop(*_OTHER_COLUMN_NAMES.values(), *bucket_stats)
    buckets = materialize(
        members.groupBy("bucket")
        .agg(*leader_cols, *alias_columns(bucket_stats))
        .filter("is_open")
    )
    hot_keys = find_hot_keys_from_counts(buckets, ["bucket"], "n_members")
    return materialize(
        salted_lookup_join(members, buckets, ["bucket"], ["node"], hot_keys).filter(
            "is_open"
        )
    )


def _find_cross_group_candidates(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Pair members outside the leader's component with those of other components, then apply the bitmap filter."""
    eligible = members.filter(
        similarity.allows(col("reach"), col("size"), col("least"))
    )
    is_outside = (col("component") != col("other_component")).alias("outside")
    members = eligible.select("bucket", *_OTHER_COLUMN_NAMES, "outline", is_outside)
    other_members = (
        members.filter("outside")
        .drop("outside")
        .withColumnsRenamed(_OTHER_COLUMN_NAMES | {"outline": "other_outline"})
    )
    pairs = salted_lookup_join(members, other_members, ["bucket"], ["node"]).filter(
        "NOT outside OR component < other_component"
    )

    # Each differing bit implies at least one shingle in the symmetric difference of the two sets.
    hamming_terms = [
        f"bit_count(outline.bitmap[{i}] ^ other_outline.bitmap[{i}])"
        for i in range(_BITMAP_WORDS)
    ]
    min_difference = expr(
        " + ".join(["outline.own", "other_outline.own", *hamming_terms])
    )
    size = col("size")
    other_size = col("other_size")
    return pairs.filter(
        similarity.allows((size + other_size - min_difference) / 2, size, other_size)
    )


def _update_components(members: DataFrame, components: DataFrame) -> DataFrame:
    joined = members.drop("component").join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))
