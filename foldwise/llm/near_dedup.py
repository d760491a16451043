"""Near-duplicate detection using MinHash LSH and star-shaped candidate edges.

Instead of pairing all documents in a bucket, each gets one edge to the bucket's smallest id, the
centre. A document therefore has at most one candidate per band, regardless of the number of
duplicates. Edges are verified against the full shingle sets.

Two members of a star can be similar to each other but not to its centre. When the verified edges
leave a star's members in multiple components, members outside the largest component are compared
with the rest. This runs in bounded-size tiles that emit only the edges that merge components.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm import minhash
from foldwise.llm.batches import (
    Columns,
    select_document_texts,
    to_list_array,
    map_batches,
)
from foldwise.llm.components import components, merged
from foldwise.llm.frames import (
    Hint,
    digest,
    filter_kept_documents,
    choose_join_hint,
    stage,
)
from foldwise.llm.words import sizes_to_offsets
from foldwise.operators.joins import lookup

BLOCK_DOCUMENTS = 1024
BLOCK_BYTES = 4 << 20
_SKETCHES_SCHEMA = "node long, digest binary, size int, n_shingles long, set_digest binary, buckets array<long>"


@dataclass(frozen=True)
class Similarity:
    """Shingle size in words, Jaccard similarity threshold in percent, and LSH banding settings.

    The number of bands, each of ``band_rows`` bins, is chosen so that pairs at the threshold have
    a false negative rate of about ``miss_rate``. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.band_rows, self.percent) < 1
            or self.percent > 100
        ):
            raise ValueError(
                "shingle_words and band_rows must be positive, and percent 1 to 100"
            )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        return minhash.build_shingle_sets(texts, self.shingle_words)

    def _reached(self, overlap, sizes):
        return 100 * overlap >= self.percent * (sizes - overlap)

    def sketch(self, batch: pa.RecordBatch) -> Columns:
        """Compute the size, digest and LSH buckets of each text's shingle set."""
        sets = self._sets(batch["text"])
        n_bands = minhash.required_band_count(
            self.percent / 100, self.band_rows, self.miss_rate
        )
        buckets = minhash.compute_lsh_buckets(sets, n_bands, self.band_rows)
        return {
            "n_shingles": list(map(len, sets)),
            "set_digest": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
            "buckets": to_list_array(
                np.arange(len(sets) + 1) * n_bands, buckets.ravel()
            ),
        }

    def shingles(self, batch: pa.RecordBatch) -> Columns:
        """Return each text's shingle set in a list column."""
        sets = self._sets(batch["text"])
        values = np.concatenate(sets).view(np.int64)
        return {
            "shingles": to_list_array(sizes_to_offsets(list(map(len, sets))), values)
        }

    def confirm(self, batch: pa.RecordBatch) -> Columns:
        """Check whether each row's ``text`` and ``centre_text`` meet the similarity threshold."""
        texts = pc.dictionary_encode(
            pa.concat_arrays([batch["text"], batch["centre_text"]])
        )
        sets = self._sets(texts.dictionary)
        pairs = (
            (sets[i], sets[j]) for i, j in texts.indices.to_numpy().reshape(2, -1).T
        )
        is_match = [
            self._reached(
                len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)
            )
            for a, b in pairs
        ]
        return {"linked": is_match}

    def join_tile(self, tile: pa.Table) -> pa.Table:
        """Compare two blocks and map each merged component to the smallest one connected to it."""
        sets = self._sets(tile["text"].combine_chunks())
        sizes = np.array(list(map(len, sets)))
        block = tile["block"].to_numpy()
        left, right = (
            np.flatnonzero(block == tile[side].to_numpy()) for side in ("low", "high")
        )
        component_ids, labels = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        root = np.arange(len(component_ids))
        if len(left) and len(right):
            overlap = minhash.intersection_sizes(
                [sets[i] for i in left], [sets[i] for i in right]
            )
            i, j = np.nonzero(self._reached(overlap, sizes[left, None] + sizes[right]))
            a, b = labels[left[i]], labels[right[j]]
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                root = root[root]
        return pa.table(
            {"node": component_ids, "component": component_ids[root]}
        ).filter(component_ids != component_ids[root])


def star_edges(sketches: DataFrame) -> DataFrame:
    """Return distinct edges from each ``node``, with its ``size``, to its buckets' centres."""
    members = sketches.select("node", "size", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("centre"), F.count("*").alias("n")
    )
    edges = lookup(members, buckets.filter("n > 1").drop("n"), ["bucket"], "inner")
    return (
        edges.filter("node != centre")
        .groupBy("node", "centre")
        .agg(F.max("size").alias("size"))
    )


def _count_blocks(rows: Column, size: Column) -> Column:
    return F.ceil(F.greatest(rows / BLOCK_DOCUMENTS, size / BLOCK_BYTES))


def _plan_cross_component_stars(members: DataFrame, hint: Hint) -> DataFrame:
    """Return the members of stars that span multiple components, with each star's block counts.

    The first ``stray_blocks`` of a star's ``blocks`` hold members outside its ``main`` component.
    """
    component_stats = members.groupBy("centre", "component").agg(
        F.count("*").alias("rows"), F.sum("size").alias("size")
    )
    largest = F.max(F.struct("rows", "size", "component"))
    n_minor_blocks = _count_blocks(
        F.sum("rows") - largest["rows"], F.sum("size") - largest["size"]
    )
    stars = component_stats.groupBy("centre").agg(
        largest["component"].alias("main"),
        n_minor_blocks.alias("stray_blocks"),
        (n_minor_blocks + _count_blocks(largest["rows"], largest["size"])).alias(
            "blocks"
        ),
    )
    return lookup(members, hint(stars.filter("stray_blocks > 0")), ["centre"], "inner")


def _find_isolated_nodes(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return nodes with too many unshared shingles to match any other text.

    This prunes, in linear time, large buckets of documents that only share a passage.
    """
    shingle_sets = map_batches(
        texts, similarity.shingles, "node long, shingles array<long>"
    )
    with_sizes = shingle_sets.withColumn("n_shingles", F.size("shingles"))
    exploded = with_sizes.select(
        "node", "n_shingles", F.explode("shingles").alias("shingle")
    )
    doc_frequencies = exploded.groupBy("shingle").agg(
        F.count("*").alias("n"),
        F.min("node").alias("node"),
        F.min("n_shingles").alias("total"),
    )
    unshared_counts = doc_frequencies.filter("n = 1").groupBy("node", "total").count()
    return unshared_counts.filter(
        f"100 * (total - count) < {similarity.percent} * total"
    ).select("node")


def _find_member_edges(
    members: DataFrame, texts: DataFrame, similarity: Similarity, hint: Hint
) -> DataFrame:
    """Find edges that connect components within a star without going through its centre."""
    unresolved = stage(
        _plan_cross_component_stars(members, hint).select(*members.columns)
    )
    isolated = _find_isolated_nodes(
        texts.join(hint(unresolved.select("node")), "node", "left_semi"), similarity
    )
    candidates = stage(unresolved.join(hint(isolated), "node", "left_anti"))

    is_minor = F.col("component") != F.col("main")
    node_hash = F.xxhash64("node")
    n_minor_blocks = F.col("stray_blocks")
    n_blocks = F.col("blocks")
    block = F.when(is_minor, F.pmod(node_hash, n_minor_blocks)).otherwise(
        n_minor_blocks + F.pmod(node_hash, n_blocks - n_minor_blocks)
    )
    target_blocks = F.sequence(
        F.lit(0), F.when(is_minor, n_blocks).otherwise(n_minor_blocks) - 1
    )
    tiles = (
        texts.join(hint(_plan_cross_component_stars(candidates, hint)), "node")
        .withColumns({"block": block, "to": F.explode(target_blocks)})
        .select("centre", "component", "text", "block", "to")
        .withColumns({"low": F.least("block", "to"), "high": F.greatest("block", "to")})
        .groupBy("centre", "low", "high")
    )
    return tiles.applyInArrow(
        lambda tile: similarity.join_tile(tile), "node long, component long"
    )


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_sha256`` per row.

    ``component_id`` is the smallest id reachable through verified edges; that document is kept.
    Identical shingle sets are deduplicated before bucketing. Bucket sizes are not capped.

    A null text or one with no words has no shingles and matches nothing. A row with a null id
    also matches nothing and is kept. Duplicate rows get the same result. If an id has multiple
    texts, its candidate edges are verified against the lexicographically greatest. Empty input
    gives an empty result, and other columns are ignored. Very long texts are read in full, and
    their sets use 8 bytes per shingle.
    """
    texts = select_document_texts(docs).withColumnRenamed("doc_id", "node")
    with_metadata = texts.withColumns(
        {"digest": digest("text"), "size": F.octet_length("text")}
    )
    sketches = stage(map_batches(with_metadata, similarity.sketch, _SKETCHES_SCHEMA))
    is_linkable = F.expr("n_shingles > 0 AND node IS NOT NULL")
    distinct_sets = (
        sketches.filter(is_linkable)
        .groupBy("set_digest")
        .agg(
            F.min(F.struct("node", "size", "buckets")).alias("original"),
            F.count("*").alias("n"),
        )
    )
    edges = stage(star_edges(distinct_sets.select("original.*")))
    # The number of edge endpoints is an upper bound on the row count of every id table below.
    hint = choose_join_hint(2 * edges.count())

    endpoints = edges.select(
        F.explode(F.array("node", "centre")).alias("node")
    ).distinct()
    endpoint_texts = texts.join(hint(endpoints), "node", "left_semi")
    candidates = stage(endpoint_texts.groupBy("node").agg(F.max("text").alias("text")))
    centres = candidates.toDF("centre", "centre_text")
    pairs = candidates.join(hint(edges), "node").join(centres, "centre")
    checked_edges = map_batches(
        pairs, similarity.confirm, "node long, centre long, linked boolean"
    )
    star_components = hint(components(checked_edges.filter("linked").drop("linked")))
    members = merged(edges.withColumn("component", F.col("node")), star_components)
    member_components = hint(
        components(_find_member_edges(members, candidates, similarity, hint))
    )

    representatives = distinct_sets.filter("n > 1").select(
        "set_digest", F.col("original.node").alias("original")
    )
    component = F.coalesce(F.when(is_linkable, F.col("original")), "node")
    initial_assignments = lookup(sketches, representatives, ["set_digest"]).withColumn(
        "component", component
    )
    return merged(
        merged(initial_assignments, star_components), member_components
    ).select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.expr("node <=> component AS kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, deduplicated and with all columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, similarity))
