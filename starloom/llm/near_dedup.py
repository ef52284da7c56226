"""Near-duplicate detection using MinHash LSH, star-shaped candidate edges and exact verification.

Documents with identical shingle sets collapse into one node, so exact duplicates add no further work.
Within a bucket, each node is compared only with the bucket's center, which takes one edge per member
instead of all pairs. This resolves nearly every bucket, but two members can be similar even when neither
is similar to the center. A second pass therefore re-buckets the members of buckets that still span several
components by their rarest shingles (prefix filtering), separating texts that share only boilerplate. In each
new bucket, nodes outside the largest component become additional star centers, and their edges are
pruned with an upper bound on similarity before verification.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from starloom.llm.batches import limit_batch_size
from starloom.llm.corpus import KEY_FIELD, id_sort_key, row_key, text_or_empty
from starloom.llm.joins import (
    broadcast_or_skew_join,
    prefiltered_join,
    lookup,
    split_by_bitmap_filter,
    materialize_with_size,
)
from starloom.llm.minhash import BITMAP_WORDS, MinHashConfig
from starloom.operators.connectivity import compute_component_labels
from starloom.operators.joins import skew_join
from starloom.operators.rows import select_as
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

SIGNATURE_SCHEMA = (
    f"{KEY_FIELD}, n_shingles bigint, digest binary, buckets array<bigint>"
)
NODE_TEXT_SCHEMA = "node bigint, n_shingles bigint, text string, bitmap array<bigint>"
SHINGLE_SET_SCHEMA = "node bigint, n_shingles bigint, shingles array<bigint>"
# Buckets are salted into chunks of about this many members; a bucket's additional centers are replicated to every chunk.
MEMBERS_PER_CHUNK = 256


def near_duplicate_groups(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Clusters are the connected components of the near-duplicate graph. ``component_id`` is the lowest id
    in the component, nulls last, and that document is kept. Null texts and texts with no words match
    nothing and are kept. Duplicate rows get the same result; a hash breaks ties between different texts
    with the same id.
    """
    is_kept = (col("key") == col("leader")).alias("kept")
    return _assign_representatives(docs, similarity).select(
        "key.doc_id", "n_shingles", col("leader.doc_id").alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`near_duplicate_groups`, deduplicated on id and text."""
    key_counts_df = (
        _assign_representatives(docs, similarity)
        .groupBy("key", (col("key") != col("leader")).alias("dropped"))
        .count()
    )
    duplicate_keys_df = materialize(
        key_counts_df.filter(col("dropped") | (col("count") > 1))
    )
    candidates_df, unaffected_df = split_by_bitmap_filter(
        docs.select(row_key(), struct("*").alias("row")), duplicate_keys_df
    )
    retained_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    deduplicated_df = (
        candidates_df.join(duplicate_keys_df.filter("dropped"), "key", "left_anti")
        .groupBy("key")
        .agg(retained_row)
    )
    return unaffected_df.unionByName(deduplicated_df).select("row.*")


def _min_row_key() -> Column:
    return min_by("key", id_sort_key(col("key.doc_id"), "key.content"))


def _assign_representatives(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, and the key of its component's representative (``leader``)."""
    limit_batch_size(docs.sparkSession)
    texts = docs.select(row_key(), text_or_empty())
    signatures_df = materialize(texts.mapInArrow(similarity.sign, SIGNATURE_SCHEMA))
    nodes = materialize(
        signatures_df.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            _min_row_key().alias("key"),
            first("buckets").alias("buckets"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    labels = _label_components(nodes, texts, similarity)

    # Only nodes with exact duplicates or edges need a representative; every other document represents itself.
    node_labels_df = labels.select(
        explode(array("id", "label")).alias("node"), "label"
    ).distinct()
    clustered_df = lookup(nodes, node_labels_df, "node", "left").filter(
        "copies > 1 OR label IS NOT NULL"
    )
    clustered_df = select_as(
        clustered_df, "digest", "key", label=coalesce("label", "node")
    )
    representatives_df = lookup(
        clustered_df,
        clustered_df.groupBy("label").agg(_min_row_key().alias("leader")),
        "label",
    )
    assigned_df = lookup(
        signatures_df, representatives_df.select("digest", "leader"), "digest", "left"
    )
    return select_as(assigned_df, "key", "n_shingles", leader=coalesce("leader", "key"))


def _label_components(
    nodes: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Compute connected component labels from all near-duplicate pairs that share an LSH bucket."""
    node_buckets_df = nodes.select("node", explode("buckets").alias("bucket"))
    centers_df = node_buckets_df.groupBy("bucket").agg(
        F.min("node").alias("centre"), count("*").alias("size")
    )
    members = materialize(
        lookup(node_buckets_df, centers_df.filter("size > 1").drop("size"), "bucket")
    )
    candidate_nodes_df = materialize(
        nodes.select("node", "key", "n_shingles").join(
            members.select("node").distinct(), "node"
        )
    )
    bodies = (
        prefiltered_join(texts, candidate_nodes_df)
        .dropDuplicates(["key"])
        .select("node", "n_shingles", "text")
    )
    bodies = materialize(bodies.mapInArrow(similarity.add_bitmaps, NODE_TEXT_SCHEMA))

    star_edges_df = materialize(
        select_as(members.filter("node != centre"), src="centre", dst="node").distinct()
    )
    labels = compute_component_labels(
        _verify_candidate_edges(star_edges_df, bodies, similarity)
    )

    unresolved_df, unresolved_bytes = materialize_with_size(
        _find_unresolved_members(members, labels).select("node").distinct()
    )
    if unresolved_bytes:
        prefix_buckets_df = _prefix_filter_buckets(
            broadcast_or_skew_join(
                bodies, unresolved_df, "node", "inner", unresolved_bytes
            ),
            similarity,
        )
        extra_edges_df = materialize(
            _further_stars(
                _find_unresolved_members(prefix_buckets_df, labels), bodies, similarity
            )
        )
        verified_edges_df, metrics = materialize_with_metrics(
            _verify_candidate_edges(extra_edges_df, bodies, similarity)
        )
        if metrics["rows"]:
            labels = compute_component_labels(
                verified_edges_df.unionByName(select_as(labels, src="id", dst="label"))
            )
        release_materialized(extra_edges_df)
    release_materialized(members, candidate_nodes_df, bodies, star_edges_df)
    return labels


def _verify_candidate_edges(
    edges: DataFrame, bodies: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the candidate edges whose exact Jaccard similarity meets the threshold."""
    with_texts_df = edges
    for endpoint in ("src", "dst"):
        texts, _ = split_by_bitmap_filter(
            select_as(bodies, **{endpoint: "node", f"{endpoint}_text": "text"}),
            edges,
            endpoint,
        )
        with_texts_df = skew_join(with_texts_df, texts, endpoint, like=edges)
    return with_texts_df.mapInArrow(similarity.confirm, "src bigint, dst bigint")


def _find_unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    ``largest`` is the label of the bucket's largest component, and ``stars`` is the number of
    members outside it, each of which needs its own star.
    """
    labeled_df = lookup(members, labels.withColumnRenamed("id", "node"), "node", "left")
    labeled_df = select_as(
        labeled_df, "bucket", "node", label=coalesce("label", "node")
    )
    unresolved_buckets_df, unresolved_bytes = materialize_with_size(
        labeled_df.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("label", struct("count", "label")).alias("largest"),
            ceil(F.sum("count") / MEMBERS_PER_CHUNK).alias("pieces"),
            (F.sum("count") - F.max("count")).alias("stars"),
        )
        .filter("stars > 0")
    )
    return broadcast_or_skew_join(
        labeled_df, unresolved_buckets_df, "bucket", "inner", unresolved_bytes
    )


def _prefix_filter_buckets(bodies: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return (bucket, node) rows such that every near-duplicate pair among these nodes shares a bucket.

    With shingles ordered rarest first, the entire overlap of two sets lies in the suffixes that start at
    their first common shingle; ``remains`` is the suffix length. A shingle is therefore used as a node's
    bucket only if that suffix is long enough to match the smallest set in the bucket. Boilerplate shingles
    are frequent, so they sort too late to qualify.
    """
    numerator, denominator = similarity.ratio
    shingle_sets_df = materialize(
        bodies.drop("bitmap").mapInArrow(similarity.list_shingles, SHINGLE_SET_SCHEMA)
    )
    postings_df = shingle_sets_df.select(
        "node", "n_shingles", explode("shingles").alias("shingle")
    )
    shared_shingles_df = lookup(
        postings_df,
        postings_df.groupBy("shingle").count().filter("count > 1"),
        "shingle",
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "shingle"))
        .cast("bigint")
    )
    prefixes_df = shared_shingles_df.withColumn("remains", suffix_length).filter(
        f"remains * {denominator} >= n_shingles * {numerator}"
    )
    prefixes_df = materialize(prefixes_df.drop("count"))
    release_materialized(shingle_sets_df)
    with_min_size_df = lookup(
        prefixes_df,
        prefixes_df.groupBy("shingle").agg(F.min("n_shingles").alias("smallest")),
        "shingle",
    )
    can_reach_threshold = col("remains") * (numerator + denominator) >= numerator * (
        col("n_shingles") + col("smallest")
    )
    return materialize(
        select_as(
            with_min_size_df.filter(can_reach_threshold), "node", bucket="shingle"
        )
    )


def _further_stars(
    unsettled: DataFrame, bodies: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Generate candidate edges from nodes outside a bucket's largest component to its members in other components."""
    unsettled = materialize(unsettled.join(bodies.drop("text"), "node"))
    all_salts = explode(sequence(lit(0), col("pieces") - 1))
    centers_df = (
        unsettled.filter("label != largest")
        .withColumn("piece", all_salts)
        .alias("centre")
    )
    salted_members_df = unsettled.withColumn(
        "piece", pmod(xxhash64("node"), col("pieces"))
    ).alias("other")
    is_cross_component = (col("other.label") == col("other.largest")) | (
        col("other.label") > col("centre.label")
    )
    edges = centers_df.join(salted_members_df, ["bucket", "piece"]).filter(
        is_cross_component & _passes_similarity_bounds(similarity)
    )
    endpoints = "centre.node", "other.node"
    return select_as(edges, src=least(*endpoints), dst=greatest(*endpoints)).distinct()


def _passes_similarity_bounds(similarity: MinHashConfig) -> Column:
    """Return false only if set sizes or bitmaps prove that ``centre`` and ``other`` are below the threshold."""
    numerator, denominator = similarity.ratio
    sizes = col("centre.n_shingles"), col("other.n_shingles")
    hamming_distance = expr(
        " + ".join(
            f"bit_count(centre.bitmap[{i}] ^ other.bitmap[{i}])"
            for i in range(BITMAP_WORDS)
        )
    )

    def is_within_bound(n_differences: Column) -> Column:
        return n_differences.cast("bigint") * (denominator + numerator) <= (
            denominator - numerator
        ) * sum(sizes)

    return is_within_bound(F.abs(sizes[0] - sizes[1])) & is_within_bound(
        hamming_distance
    )
