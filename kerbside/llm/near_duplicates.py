"""Cluster documents with similar word shingle sets, and keep one document per cluster.

1. Reduce each text to a digest of its shingle set and a HyperMinHash sketch. Deduplicate identical sets.
2. Select sets that share an LSH band as candidates.
3. Cluster the candidates whose estimated similarity is near or above the threshold.
4. Shuffle only those candidates' texts, and verify exact Jaccard similarity within each cluster.

Thousands of pages from one template can share bands without being similar. Such a group skips the
estimate and becomes one candidate cluster, where an exact prefix filter on rare shingles prunes comparisons.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from kerbside.llm import hyperminhash
from kerbside.llm.batches import (
    binaries,
    get_bytes_and_offsets,
    to_list_array,
    offsets_of,
    apply_text_udf,
)
from kerbside.llm.hyperminhash import BUCKETS
from kerbside.llm.linking import BLOCK_BYTES, SimilarityPredicate, build_spanning_edges
from kerbside.llm.prefix_filter import group_by_rare_shingles
from kerbside.llm.tables import match_ids
from kerbside.llm.words import NOT_SPACE, Words
from kerbside.operators.components import connected_components
from kerbside.operators.skew import SkewAwareLookup
from kerbside.workspace import materialize_as_files


def find_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `n_shingles`, `component_id`, the `kept` flag and `n_rows` for each `doc_id`.

    Texts are split on ASCII whitespace and A-Z is lowercased. A shingle is `width` words, or the whole
    text if shorter. Two documents match if the Jaccard similarity of their shingle sets is at least
    `threshold`. A component is identified by its smallest id, which is the one kept. There are no false
    positives; the false negative rate is about 1 in 100,000 at the threshold and far lower above it.

    Null texts and texts without words never match. Rows with the same id are one document, represented
    by the text with the most shingles if their texts differ. Rows with a null id are excluded.
    """
    texts = documents.select(col("doc_id").cast("bigint"), "text").dropna(
        subset="doc_id"
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    sketches = materialize_as_files(_sketch_documents(texts, width))
    unique_sets = materialize_as_files(_deduplicate_sets(sketches, threshold))
    sketch_matcher = partial(_make_sketch_predicate, threshold)
    exact_matcher = partial(_make_exact_predicate, width, threshold)

    def link_all(members: DataFrame) -> DataFrame:
        return members.select(col("node").alias("a"), col("group").alias("b"))

    def link_by_rare_shingles(members: DataFrame) -> DataFrame:
        return build_spanning_edges(
            group_by_rare_shingles(members, width, threshold),
            exact_matcher,
            block_bytes,
        )

    candidate_edges = build_spanning_edges(
        _group_by_band(unique_sets), sketch_matcher, block_bytes, link_all
    )
    candidates = _with_texts(connected_components(candidate_edges), unique_sets, texts)
    verified_edges = build_spanning_edges(
        candidates, exact_matcher, block_bytes, link_by_rare_shingles
    )

    component_lookup = SkewAwareLookup(
        _assign_component_ids(unique_sets, connected_components(verified_edges)),
        ["digest"],
    )
    labelled = component_lookup.join(
        sketches.select("doc_id", "n_shingles", "digest", "n_rows"), "left"
    )
    component_id = coalesce("component_id", "doc_id")
    is_kept = (col("doc_id") == component_id).alias("kept")
    return labelled.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept, "n_rows"
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each component, breaking ties by longest text.

    All rows with a null id are kept.
    """
    duplicates = find_near_duplicates(documents, width, threshold)
    duplicates = materialize_as_files(duplicates.where("NOT kept OR n_rows > 1"))
    unique_rows = match_ids(documents, duplicates, "left_anti")
    repeated_ids = duplicates.where("kept")
    if repeated_ids.isEmpty():
        return unique_rows
    tied_rows = match_ids(documents, repeated_ids, "left_semi").select(
        "doc_id", struct("*").alias("row")
    )
    longest_row = max_by("row", struct(length("row.text"), to_json("row")))
    return unique_rows.union(
        tied_rows.groupBy("doc_id").agg(longest_row.alias("row")).select("row.*")
    )


def _sketch_documents(texts: DataFrame, width: int) -> DataFrame:
    def sketch_batch(batch: pa.Array, text_hashes: pa.Array) -> pa.Array:
        sets = Words(batch, NOT_SPACE).shingle_sets(width)
        fields = {
            "n_shingles": pa.array(map(len, sets)),
            "digest": pa.array(
                hashlib.sha256(shingles).digest()[:16] for shingles in sets
            ),
            "text_hash": text_hashes,
            "registers": binaries(
                hyperminhash.compute_sketches(sets).ravel(),
                np.arange(len(sets) + 1) * BUCKETS,
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    result_type = "struct<n_shingles: bigint, digest: binary, text_hash: bigint, registers: binary>"
    rows = texts.withColumn(
        "sketch",
        apply_text_udf(sketch_batch, result_type, col("text"), col("text_hash")),
    )
    doc_sketches = rows.groupBy("doc_id").agg(
        F.max("sketch").alias("sketch"), F.count("*").alias("n_rows")
    )
    return doc_sketches.select("doc_id", "n_rows", "sketch.*")


def _deduplicate_sets(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with its smallest id as `node`, `copies` and `bands`."""
    band_size = hyperminhash.band_length(threshold)

    def compute_band_keys(registers: pa.Array) -> pa.Array:
        return to_list_array(
            hyperminhash.band_keys(_to_register_matrix(registers), band_size)
        )

    canonical = F.min(
        struct(col("doc_id").alias("node"), "text_hash", "registers")
    ).alias("first")
    groups = sketches.where(col("n_shingles") > 0).groupBy("digest")
    unique_sets = groups.agg(canonical, F.count("*").alias("copies")).select(
        "digest", "copies", "first.*"
    )
    return unique_sets.withColumn(
        "bands", apply_text_udf(compute_band_keys, "array<bigint>", col("registers"))
    )


def _group_by_band(unique_sets: DataFrame) -> DataFrame:
    """Group sets that share an LSH band, using the smallest node with that band as the group id.

    Near-duplicates share dozens of bands, which this collapses into one or a few groups.
    """
    node_bands = unique_sets.select("node", explode("bands").alias("band"))
    shared_bands = (
        node_bands.groupBy("band")
        .agg(when(F.count("*") > 1, F.min("node")).alias("group"))
        .dropna()
    )
    members = SkewAwareLookup(materialize_as_files(shared_bands), ["band"]).join(
        node_bands
    )
    members = materialize_as_files(members.select("group", "node").distinct())
    return SkewAwareLookup(members, ["node"]).join(
        unique_sets.select("node", col("registers").alias("payload"))
    )


def _with_texts(
    components: DataFrame, unique_sets: DataFrame, texts: DataFrame
) -> DataFrame:
    candidates = materialize_as_files(
        SkewAwareLookup(components, ["node"]).join(
            unique_sets.select("node", "text_hash")
        )
    )
    rows = SkewAwareLookup(candidates, ["node", "text_hash"]).join(
        texts.withColumnRenamed("doc_id", "node")
    )
    payload = col("text").cast("binary").alias("payload")
    return rows.select(col("component").alias("group"), "node", payload).distinct()


def _assign_component_ids(unique_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Return the `component_id` for each `digest` that has multiple copies or at least one edge."""
    min_nodes = materialize_as_files(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    linked_nodes = materialize_as_files(
        SkewAwareLookup(min_nodes, ["component"]).join(components).drop("component")
    )
    rows = SkewAwareLookup(linked_nodes, ["node"]).join(
        unique_sets.select("digest", "node", "copies"), "left"
    )
    rows = rows.where((col("copies") > 1) | col("smallest").isNotNull())
    return materialize_as_files(
        rows.select("digest", coalesce("smallest", "node").alias("component_id"))
    )


def _make_sketch_predicate(threshold: float, payloads: pa.Array) -> SimilarityPredicate:
    registers = _to_register_matrix(payloads)
    return lambda index, candidates: hyperminhash.may_reach_threshold(
        registers[index], registers[candidates], threshold
    )


def _make_exact_predicate(
    width: int, threshold: float, payloads: pa.Array
) -> SimilarityPredicate:
    """Build an exact Jaccard predicate using integer arithmetic on shingles dictionary-encoded per block."""
    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()
    shingle_ids: dict[tuple[bytes, ...], int] = defaultdict(count().__next__)

    def encode_shingles(text: bytes) -> np.ndarray:
        words = text.lower().split()
        shingles = zip(*(words[shift:] for shift in range(min(width, len(words)))))
        return np.fromiter(set(map(shingle_ids.__getitem__, shingles)), np.int64)

    shingle_sets = [encode_shingles(text) for text in payloads.to_pylist()]
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    last_seen_in = np.full(len(shingle_ids), -1, np.int32)

    def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
        last_seen_in[shingle_sets[index]] = index
        is_shared = (
            last_seen_in[np.concatenate([shingle_sets[i] for i in candidates.tolist()])]
            == index
        )
        intersection_sizes = np.add.reduceat(
            is_shared, offsets_of(sizes[candidates])[:-1], dtype=np.int64
        )
        return denominator * intersection_sizes >= numerator * (
            sizes[index] + sizes[candidates] - intersection_sizes
        )

    return is_similar


def _to_register_matrix(registers: pa.Array) -> np.ndarray:
    return get_bytes_and_offsets(registers)[0].reshape(-1, BUCKETS)
