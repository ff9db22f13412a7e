"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

1. Weight shingles by their corpus-wide document frequency. A document with most of its weight in unique shingles
   cannot be similar to any other, which filters out most of a corpus.
2. Collapse the remaining documents with identical shingles into one node. Compute each node's MinHash signature and
   assign it to one LSH bucket per band.
3. Verify every bucket member against the bucket's centre, which links a group of copies of any size in linear time.
4. Verify members still outside a bucket's main cluster, tile by tile, against all bucket members that cannot be pruned
   by weight.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshape.llm import ragged
from wattshape.llm.components import connected_components
from wattshape.llm.frames import (
    Columns,
    broadcast,
    document_key,
    map_arrow_batches,
    settled,
    unique_column_name,
    join_document_results,
)
from wattshape.llm.tally import (
    WindowAggregator,
    WindowBatch,
    aggregate_corpus_windows,
    deduplicate_within_batches,
)
from wattshape.llm.weighted_minhash import WeightedMinHashSampler, WeightedSets
from wattshape.llm.words import TextBuffer, combine_hashes, window_hashes

_DOCUMENT_FREQUENCY = WindowAggregator(np.add, tag_bytes=5)

# Tiles are sized by load, which is a node's shingle count plus this per-row overhead.
_ROW_LOAD = 1 << 8
STAR_LOAD = 1 << 14
TILE_LOAD = 1 << 18

# A document's novelty is the weight of its unique shingles divided by the weight of its shared ones. The novelties of
# a similar pair sum to at most ``1 / threshold - 1``. Novelty is rescaled so that this bound equals the value below.
_NOVELTY_LIMIT = 8

_VECTORS_SCHEMA = """doc_id bigint, text_hash bigint, digest array<bigint>, shingles binary, weights binary, total double,
    novelty double"""


def mark_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_samples: int = 7,
) -> DataFrame:
    """Add ``class_id`` (the smallest id in the document's near-duplicate cluster) and ``is_duplicate``.

    Text is split on ASCII whitespace, ignoring case for A-Z. A shingle's weight is its count in the document times
    ``2 - log(df) / log(N + 1)``, where ``df`` of the ``N`` documents contain it. This inverse document frequency is
    bounded between 1 and 2, because an unbounded one would down-weight the text shared by a large group of copies. A
    pair is similar if its weighted Jaccard similarity, verified exactly, is at least ``threshold``; the default bands
    give 99.95% candidate recall at similarity 0.8. Clusters are the connected components of the similar pairs, and
    every document except the first in its cluster is a duplicate.

    A text shorter than ``shingle_words`` words is a single shingle. Null texts and texts without words never match.
    Null ids sort last, and different texts with the same id are ordered by hash. Identical rows count as one document
    and get the same result. Each text is loaded in full by a single task, regardless of its length.
    """

    def build_result(duplicate: Column) -> Column:
        class_id = F.when(duplicate.isNull(), F.col("doc_id")).otherwise(
            duplicate.class_id
        )
        return F.struct(
            class_id.alias("class_id"), duplicate.isNotNull().alias("is_duplicate")
        )

    return join_document_results(
        docs,
        find_duplicates(docs, threshold, shingle_words, bands, band_samples),
        build_result,
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one unmodified row for the first document of each cluster, as defined by ``mark_near_duplicates``."""
    join_key = unique_column_name(docs, "_key")
    duplicates = find_duplicates(docs, **options).select(F.col("key").alias(join_key))
    return (
        docs.withColumn(join_key, document_key())
        .dropDuplicates([join_key])
        .join(duplicates, join_key, "anti")
        .drop(join_key)
    )


def find_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_samples: int = 7,
) -> DataFrame:
    """Return the ``key`` and ``class_id`` of each document that is not the first in its cluster."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    vectors = settled(
        _build_shingle_vectors(docs, threshold, shingle_words).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    unique_nodes = settled(
        vectors.where("length(shingles) > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("node"))
    )
    members = _assign_lsh_buckets(
        vectors.join(unique_nodes.select("node"), "node"), bands, band_samples
    )
    classes = connected_components(
        _verify_candidates(_build_star_tiles(members), vectors, threshold)
    )
    classes = connected_components(
        classes.union(
            _verify_candidates(
                _build_unmatched_tiles(members, classes), vectors, threshold
            )
        )
    )

    sort_keys = vectors.selectExpr(
        "digest", "struct(doc_id IS NULL, struct(doc_id, text_hash) AS key) AS place"
    )
    labelled_docs = settled(
        sort_keys.join(_with_component_labels(unique_nodes, classes), "digest").select(
            "label", "place"
        )
    )
    canonical_docs = settled(
        labelled_docs.groupBy("label").agg(F.min("place").alias("first"))
    )
    return (
        labelled_docs.join(canonical_docs, "label")
        .where("place > first")
        .selectExpr("place.key", "first.key.doc_id AS class_id")
    )


def _build_shingle_vectors(
    docs: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Build weighted shingle vectors for documents that share at least ``threshold`` of their ``total`` weight.

    Vectors contain only the shared shingles, while ``digest`` covers all of a document's shingles.
    """
    texts = (
        docs.where("text IS NOT NULL")
        .select(document_key().alias("key"), "text")
        .select("key.*", "text")
    )
    doc_sizes = texts.select(
        "doc_id", "text_hash", F.octet_length("text").alias("size")
    ).distinct()
    num_docs, text_bytes = doc_sizes.agg(F.count("*"), F.sum("size")).first()

    def extract_shingles(batch: pa.Table) -> WindowBatch:
        shingles, doc_indices = _hash_shingles(batch["text"], shingle_words)
        doc_shingle_keys = combine_hashes(shingles, doc_indices)
        order = np.argsort(doc_shingle_keys)
        run_offsets, counts = ragged.find_run_offsets(
            doc_shingle_keys[order]
        ), np.zeros(len(order), np.int64)
        counts[order[run_offsets[:-1]]] = np.diff(run_offsets)
        shingles, doc_indices, counts = (
            values[counts > 0] for values in (shingles, doc_indices, counts)
        )
        return WindowBatch(
            shingles,
            shingles,
            np.ones((len(shingles), 1), np.int64),
            (doc_indices, counts),
        )

    def build_vectors(
        batch: pa.Table, windows: WindowBatch, frequencies: np.ndarray
    ) -> Columns:
        (doc_indices, counts), doc_freq = windows.context, frequencies[:, 0]
        weights = (counts * (2 - np.log(doc_freq) / np.log(num_docs + 1))).astype(
            np.float32
        )
        offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
        total_weight = ragged.segment_sums(weights, offsets)
        shared_weight = ragged.segment_sums(weights * (doc_freq > 1), offsets)
        is_candidate = (total_weight > 0) & (
            shared_weight >= threshold * total_weight * (1 - 1e-12)
        )
        shingle_mask, offsets = is_candidate[doc_indices], ragged.lengths_to_offsets(
            np.diff(offsets)[is_candidate]
        )
        shingles, counts, weights, shared_mask = (
            values[shingle_mask]
            for values in (windows.tags, counts, weights, doc_freq > 1)
        )
        salted_hashes = (
            combine_hashes(shingles, salt).view(np.int64) for salt in (counts, ~counts)
        )
        digests = np.column_stack(
            [ragged.segment_sums(hashes, offsets) for hashes in salted_hashes]
        )
        # Only one document per digest in a batch needs to keep its shingles.
        shared_mask &= np.isin(
            ragged.offsets_to_segment_ids(offsets),
            np.unique(digests, axis=0, return_index=True)[1],
        )
        novelty = (total_weight[is_candidate] / shared_weight[is_candidate] - 1) / (
            1 / threshold - 1 + 1e-9
        )
        shared_offsets = ragged.lengths_to_offsets(
            ragged.segment_sums(shared_mask, offsets)
        )
        return {
            "doc_id": batch["doc_id"].filter(is_candidate),
            "text_hash": batch["text_hash"].filter(is_candidate),
            "digest": digests.tolist(),
            "shingles": ragged.to_binaries(shingles[shared_mask], shared_offsets),
            "weights": ragged.to_binaries(weights[shared_mask], shared_offsets),
            "total": total_weight[is_candidate],
            "novelty": _NOVELTY_LIMIT * novelty,
        }

    return aggregate_corpus_windows(
        _DOCUMENT_FREQUENCY,
        deduplicate_within_batches(texts),
        text_bytes or 0,
        extract_shingles,
        build_vectors,
        _VECTORS_SCHEMA,
    )


def _hash_shingles(
    texts: pa.ChunkedArray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's fingerprint and the index of the text that contains it."""
    words = TextBuffer.of(texts, lower=True).words()
    word_counts = words.counts()
    # Zero-pad short texts to the length of one shingle.
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, length), 0)
    hashes = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], padded_counts - word_counts), 0
    )
    shingle_counts = np.maximum(padded_counts - length + 1, 0)
    starts = ragged.concat_ranges(
        ragged.lengths_to_offsets(padded_counts)[:-1], shingle_counts
    )
    return window_hashes(hashes, length)[starts], np.repeat(
        np.arange(len(word_counts)), shingle_counts
    )


def _assign_lsh_buckets(nodes: DataFrame, bands: int, band_samples: int) -> DataFrame:
    """Return the members of each LSH bucket with multiple nodes. Its ``centre`` is the node with the lowest novelty."""
    get_sampler = broadcast(
        nodes.sparkSession, WeightedMinHashSampler.of(bands * band_samples)
    )

    def hash_bands(batch: pa.RecordBatch) -> Columns:
        sets, signatures = _to_weighted_sets(batch), []
        # Collapse a node's unique shingles into one element with their combined weight. Similarities are unaffected.
        unique_elements = batch["digest"].flatten().to_numpy()[::2].view(np.uint64)
        unique_weights = np.maximum(
            sets.totals - ragged.segment_sums(sets.weights, sets.bounds), 1e-30
        )
        for (start, end), element, weight in zip(
            pairwise(sets.bounds), unique_elements, unique_weights, strict=True
        ):
            elements = np.append(sets.elements[start:end], element)
            weights = np.append(sets.weights[start:end], weight)
            signatures.append(get_sampler().sample(elements, weights))
        positional_hashes = combine_hashes(
            np.array(signatures), np.arange(bands * band_samples)
        )
        buckets = positional_hashes.reshape(-1, band_samples).sum(axis=1).view(np.int64)
        return {
            "node": batch["node"],
            "novelty": batch["novelty"],
            "load": np.diff(sets.bounds) + _ROW_LOAD,
            "buckets": ragged.to_lists(buckets, bands * np.arange(len(batch) + 1)),
        }

    input_df = nodes.select("shingles", "weights", "total", "digest", "node", "novelty")
    banded_df = settled(
        map_arrow_batches(
            input_df,
            hash_bands,
            "node bigint, novelty double, load bigint, buckets array<bigint>",
        )
    )
    members = banded_df.selectExpr(
        "explode(buckets) AS bucket", "node", "novelty", "load"
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.min_by("node", "novelty").alias("centre"),
        F.count("*").alias("size"),
        F.sum("load").alias("bucket_load"),
    )
    binned_members = members.withColumn("novelty", F.col("novelty").cast("int"))
    return settled(
        binned_members.join(settled(bucket_stats.where("size > 1")), "bucket")
    )


def _build_star_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that each compare a centre (the probe) against a subset of the members of its buckets."""
    candidate_pairs = (
        members.where("node != centre")
        .groupBy("centre", "node")
        .agg(F.max("bucket_load").alias("load"))
    )
    tiled_pairs = candidate_pairs.selectExpr(
        "*", f"array(centre, pmod(xxhash64(node), ceil(load / {STAR_LOAD}))) AS tile"
    )
    probes = tiled_pairs.selectExpr(
        "tile", "centre AS node", "true AS probe"
    ).distinct()
    return probes.union(tiled_pairs.selectExpr("tile", "node", "false")).withColumn(
        "label", F.col("node")
    )


def _build_unmatched_tiles(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Build tiles that compare members outside a bucket's main cluster against candidates within the novelty bound.

    Each (bucket, novelty) pair gets a grid of tiles, with probes split across rows and candidates across columns.
    """
    remaining_members = members.where("size > 2 AND node != centre").select(
        "bucket", "node", "novelty", "load"
    )
    labelled_members = settled(_with_component_labels(remaining_members, classes))
    cluster_loads = labelled_members.groupBy("bucket", "label").agg(
        F.sum("load").alias("load")
    )
    bucket_stats = cluster_loads.groupBy("bucket").agg(
        F.max_by("label", "load").alias("main"), F.count("*").alias("classes")
    )
    unresolved_members = labelled_members.join(
        settled(bucket_stats.where("classes > 1")), "bucket"
    )
    candidates = unresolved_members.withColumn(
        "novelty", F.expr(f"explode(sequence(0, {_NOVELTY_LIMIT} - 1 - novelty))")
    )
    probes = unresolved_members.where("label != main").withColumn("probe", F.lit(True))
    comparison_nodes = settled(
        probes.unionByName(candidates.withColumn("probe", F.lit(False))).drop(
            "main", "classes"
        )
    )

    grids = comparison_nodes.groupBy("bucket", "novelty").agg(
        _count_splits(F.expr("sum(IF(probe, load, 0))")).alias("rows"),
        _count_splits(F.expr("sum(IF(probe, 0, load))")).alias("columns"),
        F.expr("min(label) < max(label) AS mixed"),
    )
    row_expr = "pmod(xxhash64(node), rows)"
    column_expr = "pmod(xxhash64(node), columns)"
    row_tiles = f"transform(sequence(0, columns - 1), at -> array(bucket, novelty, {row_expr}, at))"
    column_tiles = f"transform(sequence(0, rows - 1), at -> array(bucket, novelty, at, {column_expr}))"
    grid_nodes = comparison_nodes.join(
        settled(grids.where("rows > 0 AND columns > 0 AND mixed")),
        ["bucket", "novelty"],
    )
    return grid_nodes.selectExpr(
        f"explode(IF(probe, {row_tiles}, {column_tiles})) AS tile",
        "node",
        "probe",
        "label",
    )


def _count_splits(load: Column) -> Column:
    """Return the number of splits for one side of a tile grid.

    Each split replicates the other side, so the smaller ``STAR_LOAD`` task size only applies up to eight splits.
    """
    return F.greatest(
        F.ceil(load / TILE_LOAD), F.least(F.ceil(load / STAR_LOAD), F.lit(8))
    )


def _verify_candidates(
    tiles: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return enough edges between labels to connect each probe to every similar node in its tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("probe", "descending")])
        edges = _to_weighted_sets(tile).spanning_links(
            tile["probe"].to_numpy().sum(), tile["label"].to_numpy(), threshold
        )
        return pa.table(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["node", "root"]
        )

    tile_vectors = tiles.join(
        vectors.select("node", "shingles", "weights", "total"), "node"
    )
    return tile_vectors.groupBy("tile").applyInArrow(
        find_edges, "node bigint, root bigint"
    )


def _to_weighted_sets(batch: pa.Table | pa.RecordBatch) -> WeightedSets:
    elements, offsets = ragged.from_arrow(batch["shingles"], np.uint64)
    return WeightedSets(
        elements,
        ragged.from_arrow(batch["weights"], np.float32)[0],
        offsets,
        batch["total"].to_numpy(),
    )


def _with_component_labels(nodes: DataFrame, classes: DataFrame) -> DataFrame:
    return (
        nodes.join(classes, "node", "left")
        .withColumn("label", F.coalesce("root", "node"))
        .drop("root")
    )
