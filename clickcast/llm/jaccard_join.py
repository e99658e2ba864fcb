"""Exact Jaccard self-join on word shingles using T-occurrence search.

1. Compute each shingle's document frequency to order shingles from rare to common. Prune documents
   with too many unique shingles to reach the similarity threshold.
2. Deduplicate identical sets, then partition them into shards of bounded size that tend to
   co-locate similar sets.
3. Select candidate shard pairs by prefix filtering: similar sets share one of their rarest shingles.
4. In each task, build one shard's inverted index and search it with DivideSkip. Tasks return link
   counts and a spanning forest rather than all matching pairs.

Counting links among g near-duplicates takes g * g / 2 comparisons. When only components are needed,
a trial search with a fixed cost per set connects such groups first, and step 4 skips pairs that
are already connected.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clickcast.llm.batches import (
    Words,
    from_blobs,
    hash_range_ids,
    lengths_to_offsets,
    run_starts,
    sort_hashes,
    to_blobs,
)
from clickcast.llm.components import connected_components
from clickcast.llm.divide_skip import InvertedIndex
from clickcast.llm.frames import (
    pack_docs,
    scratch_tables,
    unpack_docs,
    sanitized_text,
    with_group_totals,
)
from clickcast.llm.set_shards import (
    candidate_shard_pairs,
    assign_shards,
    assign_trial_shards,
    tree_shard_pairs,
)
from clickcast.runtime import materialize

PARTITION_BYTES = 4 << 20
SHARD_SHINGLES = 1 << 17
SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "n_shingles": pa.int64(),
        "shingles": pa.binary(),
        "anchor": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "n_probes": pa.int64(),
    }
)


@dataclass(frozen=True)
class JaccardThreshold:
    """Sets match when 100 * intersection >= percent * union. All bounds use integer arithmetic."""

    percent: int

    def overlap(self, size, other_size):
        """Return the minimum overlap required for sets of these sizes to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def smallest_partner(self, size: int) -> int:
        return -(-self.percent * size // 100)

    def largest_partner(self, size: int) -> int:
        return 100 * size // self.percent


def _postings(texts: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle, row index) pairs in `texts`."""
    shingles, counts = Words(texts["text"].combine_chunks()).windows(width)
    order, shingles = sort_hashes(shingles)
    rows = np.repeat(np.arange(len(texts)), counts)[order]
    is_new = np.ones(len(rows), bool)
    is_new[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    return shingles[is_new], rows[is_new]


def _count_partition_shingles(width: int, n_buckets: int, texts: pa.Table) -> pa.Table:
    """Compute document frequencies within a partition, returning one row per shingle bucket.

    Within a bucket, shingles are identified by 32-bit fingerprints. Collisions overestimate
    frequencies, which slightly weakens pruning but never drops a match.
    """
    shingles, _ = _postings(texts, width)
    shingle_starts = run_starts(shingles)
    counts = np.diff(shingle_starts, append=len(shingles)).astype(np.uint32)
    buckets = hash_range_ids(shingles[shingle_starts], n_buckets)
    bucket_starts = run_starts(buckets)
    return pa.table(
        {
            "cell": pa.repeat(texts["cell"][0], len(bucket_starts)),
            "bucket": buckets[bucket_starts],
            "tags": to_blobs(shingles[shingle_starts].astype(np.uint32), bucket_starts),
            "counts": to_blobs(counts, bucket_starts),
        }
    )


def _compute_frequency_levels(bucket: pa.Table) -> pa.Table:
    """Return log-scaled global frequencies of each partition's shingles (0 means one document)."""
    fingerprints, lengths = from_blobs(bucket["tags"], np.uint32)
    order, fingerprints = sort_hashes(fingerprints.astype(np.uint64))
    starts = run_starts(fingerprints)
    totals = np.add.reduceat(
        from_blobs(bucket["counts"], np.uint32)[0][order], starts, dtype=float
    )
    levels = np.empty(len(fingerprints), np.uint8)
    levels[order] = np.repeat(
        np.ceil(4 * np.log2(totals)), np.diff(starts, append=len(fingerprints))
    )
    level_blobs = to_blobs(levels, lengths_to_offsets(lengths)[:-1])
    return pa.table(
        {"cell": bucket["cell"], "bucket": bucket["bucket"], "levels": level_blobs}
    )


def _build_set_record(
    shingles: np.ndarray, levels: np.ndarray, similarity: JaccardThreshold
) -> dict:
    """Build a record with a set's size and digest, plus search fields if a match is possible.

    Any matching set shares a shingle in `prefix`, and one of equal or greater size shares one of
    the first `n_probes`. Shingles unique to this document sort first and are omitted.
    """
    size = len(shingles)
    record = {"digest": xxhash.xxh3_128_digest(shingles), "n_shingles": size}
    n_shared = np.count_nonzero(levels)
    if size and n_shared >= similarity.smallest_partner(size):
        shared = shingles[np.argsort(levels, kind="stable")[-n_shared:]].view(np.int64)
        record["shingles"] = shingles[levels > 0].tobytes()
        record["anchor"] = shared.min()
        record["prefix"] = shared[: n_shared - similarity.smallest_partner(size) + 1]
        record["n_probes"] = n_shared - similarity.overlap(size, size) + 1
    return record


def _build_partition_sets(
    width: int, similarity: JaccardThreshold, texts: pa.Table, frequencies: pa.Table
) -> pa.Table:
    shingles, rows = _postings(texts, width)
    levels, _ = from_blobs(frequencies.sort_by("bucket")["levels"], np.uint8)
    levels = np.repeat(levels, np.diff(run_starts(shingles), append=len(shingles)))
    row_order, _ = sort_hashes(rows.view(np.uint64))
    offsets = np.cumsum(np.bincount(rows, minlength=len(texts)))[:-1]
    sets = zip(
        np.split(shingles[row_order], offsets), np.split(levels[row_order], offsets)
    )
    records = [
        {"doc_id": doc_id, **_build_set_record(*pair, similarity)}
        for doc_id, pair in zip(texts["doc_id"].to_pylist(), sets)
    ]
    return pa.Table.from_pylist(records, SETS_SCHEMA)


def _shingle_sets(
    docs: DataFrame, width: int, similarity: JaccardThreshold, partition_bytes: int
) -> DataFrame:
    """Return one SETS_SCHEMA row per document.

    Texts are hashed into evenly sized partitions (`cell`). Counts are pre-aggregated to avoid skew,
    so even a shingle found in most documents is shuffled only once per partition.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    n_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 1
    n_partitions = math.ceil(n_bytes / partition_bytes)
    partitions = texts.withColumn(
        "cell", pmod(xxhash64("doc_id", "text"), lit(n_partitions))
    )
    frequencies = (
        partitions.groupBy("cell")
        .applyInArrow(
            lambda part: _count_partition_shingles(
                width, math.ceil(n_partitions / 2), part
            ),
            "cell long, bucket long, tags binary, counts binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            _compute_frequency_levels, "cell long, bucket long, levels binary"
        )
    )
    return (
        partitions.groupBy("cell")
        .cogroup(frequencies.groupBy("cell"))
        .applyInArrow(
            lambda part, levels: _build_partition_sets(width, similarity, part, levels),
            from_arrow_schema(SETS_SCHEMA),
        )
    )


def _distinct_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate the sets that passed pruning, keeping the smallest `doc_id` for each."""
    set_columns = [
        name for name in SETS_SCHEMA.names if name not in ("doc_id", "digest")
    ]
    return (
        sets.where("anchor is not null")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            *(F.first(name).alias(name) for name in set_columns),
        )
    )


def _find_similar_pairs(
    rows: pa.Table, similarity: JaccardThreshold
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query (`asking`) row with its matches among later indexed (`asked`) rows."""
    sizes = rows["n_shingles"].to_numpy()
    shards = rows["shard"].to_numpy()
    shingles, lengths = from_blobs(rows["shingles"], np.uint64)
    sets = np.split(shingles, np.cumsum(lengths)[:-1])
    indexed = np.flatnonzero(shards == rows["asked"][0].as_py())
    if not len(indexed):
        return
    index = InvertedIndex([sets[k] for k in indexed])
    indexed_sizes = sizes[indexed]
    for row in np.flatnonzero(shards == rows["asking"][0].as_py()):
        first = bisect_right(indexed, row)
        last = bisect_right(indexed_sizes, similarity.largest_partner(sizes[row]))
        if first < last:
            min_overlap = int(similarity.overlap(sizes[row], indexed_sizes[first]))
            candidates, overlaps = index.search(sets[row], min_overlap, first, last)
            is_match = overlaps >= similarity.overlap(
                sizes[row], indexed_sizes[candidates]
            )
            if is_match.any():
                yield row, indexed[candidates[is_match]]


def _search_shard_pair(similarity: JaccardThreshold, rows: pa.Table) -> pa.Table:
    """Return the linked document count and local root for each set matched in this shard pair."""
    rows = rows.sort_by([("n_shingles", "ascending"), ("digest", "ascending")])
    roots = rows["doc_id"].to_numpy().copy()
    copies = rows["copies"].to_numpy()
    n_links = np.zeros(len(rows), np.int64)
    for row, neighbors in _find_similar_pairs(rows, similarity):
        n_links[row] += copies[neighbors].sum()
        n_links[neighbors] += copies[row]
        roots_to_merge = np.unique(roots[np.append(neighbors, row)])
        if len(roots_to_merge) > 1:
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    columns = {
        "digest": rows["digest"],
        "node": rows["doc_id"],
        "other": roots,
        "weight": n_links,
    }
    return pa.table(columns).filter(n_links > 0)


def _search(
    routes: DataFrame, shards: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Co-locate and search each shard pair in `routes`. A shard may be paired with itself."""
    members = shards.select(
        "shard", "doc_id", "digest", "copies", "n_shingles", "shingles"
    )
    return (
        routes.withColumn("shard", explode(array_distinct(array("asking", "asked"))))
        .join(members, "shard")
        .groupBy("asking", "asked")
        .applyInArrow(
            lambda rows: _search_shard_pair(similarity, rows),
            "digest binary, node long, other long, weight long",
        )
    )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    shard_shingles: int = SHARD_SHINGLES,
    cell_bytes: int = PARTITION_BYTES,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking shingle sets with Jaccard similarity of at least `min_percent`.

    Returns (doc_id, n_shingles, component_id, n_links): the set size, the smallest id in the
    connected component, and the number of other rows linked directly. There are no false negatives.
    Words are ASCII-lowercased, and shingles are compared by 64-bit hash. `shard_shingles` and
    `cell_bytes` (the target partition size) bound task memory and do not affect the result.

    If `count_links` is false, `n_links` is omitted. The components are the same, and a large group
    of near-duplicates takes linear rather than quadratic time.

    Each input row produces one output row, and other columns are ignored. A text shorter than
    `shingle_words` forms one shingle. A null or wordless text has no shingles or links. Rows with
    the same id share a component. A row with a null id has no links and a null component.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    similarity = JaccardThreshold(min_percent)
    is_valid = col("doc_id").isNotNull() & (col("n_shingles") > 0)

    with scratch_tables(docs.sparkSession, "jaccard") as checkpoint:
        sets = checkpoint(_shingle_sets(docs, shingle_words, similarity, cell_bytes))
        distinct_sets, known_roots = (
            checkpoint(_distinct_sets(sets.where(is_valid))),
            None,
        )
        if not count_links:
            trials = checkpoint(assign_trial_shards(distinct_sets, shard_shingles))
            known_roots = connected_components(
                _search(tree_shard_pairs(trials), trials, similarity), checkpoint
            )
        shards = checkpoint(assign_shards(distinct_sets, shard_shingles, known_roots))
        matches = checkpoint(_search(candidate_shard_pairs(shards), shards, similarity))

        # A set's weights sum to its number of copies plus the number of documents it links to.
        sizes = sets.select("digest", "doc_id", "n_shingles")
        weights = sizes.where(is_valid).withColumn("weight", lit(1))
        weights = weights.unionByName(
            matches.select("digest", "weight"), allowMissingColumns=True
        )
        aggs = [F.min("doc_id").alias("other"), (F.sum("weight") - 1).alias("n_links")]
        members = checkpoint(
            with_group_totals(weights, "digest", "doc_id", *aggs).where(is_valid)
        )

        edges = matches.select("node", "other").union(members.select("doc_id", "other"))
        roots = connected_components(
            edges if count_links else edges.union(known_roots), checkpoint
        )
        rows = members.unionByName(sizes.where(~is_valid), allowMissingColumns=True)
        result = rows.join(roots, col("doc_id") == col("node"), "left").select(
            "doc_id",
            "n_shingles",
            coalesce("root", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )
        return materialize(result if count_links else result.drop("n_links"))


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    If several rows share that id, the first in text order is kept. Rows with a null id are dropped
    because they cannot be identified. Documents without words never match, so all are kept.
    """
    components = jaccard_components(docs, count_links=False, **options)
    root_ids = components.where("doc_id = component_id").select("doc_id")
    window = Window.partitionBy("doc_id").orderBy(asc_nulls_last("row.text"))
    root_docs = pack_docs(docs).drop("text").join(root_ids, "doc_id", "semi")
    return unpack_docs(
        root_docs.withColumn("place", row_number().over(window)).where("place = 1")
    )
