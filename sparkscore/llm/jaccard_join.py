"""Exact Jaccard self-join of documents on word shingles, returning clusters and link counts.

Identical sets are deduplicated before the join. Similar sets must share a prefix token, so only sets in the same
posting list and size band are compared. Posting lists with the same smallest document id form a group, and large
groups are split into tiles of bounded size. Compact bitmap signatures prune false-positive candidates to avoid
shuffling their texts. Each tile is joined by ``set_skipping`` and emits one row per set rather than one per
pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    posexplode,
    sequence,
    sort_array,
    when,
)

from sparkscore.llm.batches import iter_chunks
from sparkscore.llm.components import connected_components
from sparkscore.llm.corpus import materialize, select_document_texts
from sparkscore.llm.set_skipping import TileMember, JaccardThreshold, find_links_in_tile
from sparkscore.llm.shingles import ShingleSetBuilder, build_frequency_table
from sparkscore.operators.joins import LookupTable
from sparkscore.runtime import arrow_schema, broadcast, shuffle_partitions

# Approximate size limits for each of the two blocks in a tile.
SETS_PER_BLOCK = 1024
SHINGLES_PER_BLOCK = 1 << 19
# Width of a size band, as a multiple of the size range of a set's possible smaller matches.
BAND_WIDTH = 4
SIGNATURE_BITS_PER_PREFIX_TOKEN = 10

_GROUP_KEYS = ["owner", "band"]
_SUMMARY_SCHEMA = "doc_id bigint, size bigint, smallest_partner bigint, digest binary, signature binary, prefix array<bigint>"
_TILE_SCHEMA = "tile array<long>, size long, doc_id long, copies long, listed array<int>, is_indexed boolean, side long"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    count_links: bool = True,
    side_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Text is split on ASCII whitespace with A-Z lower-cased; fewer than ``shingle_words`` words form a single shingle.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and, with
    ``count_links``, ``n_links``. Counting must compare every near-duplicate pair; without it, pairs already known to
    be in the same cluster are skipped. Null or blank text is never linked. Rows with a null id are dropped, and
    duplicate rows count once. ``side_sets`` bounds memory use and does not affect the result.
    """
    texts = select_document_texts(docs)
    threshold = JaccardThreshold.of(similarity)
    with broadcast(
        docs.sparkSession, build_frequency_table(texts, shingle_words)
    ) as frequency_table:
        sets = ShingleSetBuilder(shingle_words, frequency_table)
        summaries = materialize(
            texts.mapInArrow(
                partial(_summarise_shingle_sets, sets=sets, threshold=threshold),
                _SUMMARY_SCHEMA,
            )
        )
        by_digest = summaries.filter("size > 0").groupBy("digest")
        representatives = materialize(
            by_digest.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )
        members = materialize(_group_members(summaries, representatives, threshold))
        links = _find_links(
            _assign_tiles(members, side_sets, neighbours_only=not count_links),
            texts,
            sets,
            threshold,
        )
        roots = connected_components(links.drop("n"))
        if (
            not count_links
            and not (
                large_groups := LookupTable(
                    _count_blocks(members, side_sets).filter("n_open > 3"), _GROUP_KEYS
                )
            ).is_empty
        ):
            pending = _mark_largest_cluster(
                large_groups.join_to(members, "left_semi", salt_by="doc_id"), roots
            )
            pending_ids = LookupTable(pending.select("doc_id").distinct(), ["doc_id"])
            pending_texts = pending_ids.join_to(texts, "left_semi", salt_by="doc_id")
            extra_links = _find_links(
                _assign_tiles(pending, side_sets), pending_texts, sets, threshold
            )
            roots = connected_components(roots.union(extra_links.drop("n")))

    per_set = representatives.withColumnRenamed("doc_id", "node").join(
        roots, "node", "left"
    )
    output_exprs = [
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, node, doc_id) AS component_id",
    ]
    if count_links:
        per_set = per_set.join(
            links.groupBy("node").agg(F.sum("n").alias("n")), "node", "left"
        )
        output_exprs.append("coalesce(copies - 1, 0) + coalesce(n, 0) AS n_links")
    return summaries.join(per_set, "digest", "left").selectExpr(*output_exprs)


def _summarise_shingle_sets(
    batches: Iterable[pa.RecordBatch],
    sets: ShingleSetBuilder,
    threshold: JaccardThreshold,
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        token_sets = sets.of(chunk["text"])
        sizes = np.array([len(tokens) for tokens in token_sets])
        min_match_sizes = threshold.smallest_partner(sizes)
        prefixes = [
            tokens[:length]
            for tokens, length in zip(token_sets, sizes - min_match_sizes + 1)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "size": sizes,
                "smallest_partner": min_match_sizes,
                "digest": [
                    xxhash.xxh3_128_digest(tokens.tobytes()) for tokens in token_sets
                ],
                "signature": [
                    _bitmap_signature(tokens, len(prefix))
                    for tokens, prefix in zip(token_sets, prefixes)
                ],
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )


def _bitmap_signature(tokens: np.ndarray, prefix_length: int) -> bytes:
    """Build an XOR bitmap signature in which each token flips one bit.

    The Hamming distance between two signatures is a lower bound on the number of tokens in which their sets differ.
    The number of bits is a power of two, so a longer signature can be folded to the length of a shorter one.
    """
    n_bits = max(
        1 << (SIGNATURE_BITS_PER_PREFIX_TOKEN * prefix_length).bit_length(), 64
    )
    return np.packbits(
        np.bincount(tokens & (n_bits - 1), minlength=n_bits) & 1
    ).tobytes()


def _group_members(
    summaries: DataFrame, representatives: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return one row per group (``owner``, ``band``) and member set, with the positions of its tokens in that group.

    A set is indexed in its own size band and probes every band that could hold a smaller match.
    """
    log_width = max(BAND_WIDTH * math.log(threshold.whole / threshold.part), 0.1)

    def size_band(size_col: str) -> Column:
        return floor(log(size_col) / log_width)

    # Anti-join on the few duplicate ids to avoid shuffling the prefixes.
    duplicate_ids = LookupTable(
        summaries.select("doc_id").join(representatives, "doc_id", "left_anti"),
        ["doc_id"],
    )
    deduplicated = duplicate_ids.join_to(summaries, "left_anti", salt_by="doc_id")
    banded = deduplicated.withColumn(
        "band", explode(sequence(size_band("smallest_partner"), size_band("size")))
    )
    postings = banded.select(
        "doc_id", "band", posexplode("prefix").alias("position", "token")
    )
    posting_stats = postings.groupBy("token", "band").agg(
        F.min("doc_id").alias("owner"), count("*").alias("n")
    )
    members = postings.join(posting_stats.filter("n > 1"), ["token", "band"]).groupBy(
        *_GROUP_KEYS, "doc_id"
    )
    member_positions = members.agg(sort_array(collect_list("position")).alias("listed"))
    enriched = member_positions.join(
        summaries.select("doc_id", "size", "signature"), "doc_id"
    )
    enriched = enriched.join(representatives.drop("digest"), "doc_id")
    return enriched.withColumns(
        {"is_indexed": col("band") == size_band("size"), "is_settled": lit(False)}
    )


def _mark_largest_cluster(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Set ``is_settled`` for each group's current largest cluster, whose members need no further mutual comparison."""
    clustered = members.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    clustered = materialize(clustered.withColumn("root", coalesce("root", "doc_id")))
    largest = (
        clustered.groupBy(*_GROUP_KEYS, "root")
        .count()
        .groupBy(*_GROUP_KEYS)
        .agg(max_by("root", "count").alias("largest"))
    )
    marked = LookupTable(largest, _GROUP_KEYS).join_to(
        clustered, "inner", salt_by="doc_id"
    )
    return marked.withColumn("is_settled", expr("root = largest")).select(
        *members.columns
    )


def _count_blocks(members: DataFrame, side_sets: int) -> DataFrame:
    """Count the blocks each group needs for its unsettled (``n_open``) and settled (``n_settled``) members."""

    def required_blocks(condition: Column) -> Column:
        size = when(condition, col("size"))
        fractional_blocks = greatest(
            count(size) / side_sets, (F.sum(size) - F.max(size)) / SHINGLES_PER_BLOCK
        )
        return least(ceil(fractional_blocks), count(size))

    is_settled = col("is_settled")
    return members.groupBy(*_GROUP_KEYS).agg(
        required_blocks(~is_settled).alias("n_open"),
        required_blocks(is_settled).alias("n_settled"),
    )


def _assign_tiles(
    members: DataFrame, side_sets: int, neighbours_only: bool = False
) -> DataFrame:
    """Return one row per member and ``tile``, which is a pair of blocks.

    Each unsettled block is paired with itself and every other block in its group. With ``neighbours_only``, the
    other blocks are limited to its two neighbours in a ring, which still covers every pair for up to three blocks.
    """
    split_groups = LookupTable(
        _count_blocks(members, side_sets).filter("n_open > 1 OR n_settled > 0"),
        _GROUP_KEYS,
    )
    with_counts = (
        split_groups.join_to(members, "left", salt_by="doc_id")
        .fillna({"n_open": 1, "n_settled": 0})
        .filter("n_open > 0")
    )
    block_expr = "IF(is_settled, n_open + pmod(xxhash64(doc_id), n_settled), pmod(xxhash64(doc_id), n_open)) AS side"
    paired_blocks = "sequence(0, n_open - 1 + IF(is_settled, 0, n_settled))"
    if neighbours_only:
        paired_blocks = "array_distinct(array(pmod(side - 1, n_open), side, pmod(side + 1, n_open)))"
    replicated = with_counts.selectExpr("*", block_expr).selectExpr(
        "*", f"explode({paired_blocks}) AS other"
    )
    tile = array(*_GROUP_KEYS, least("side", "other"), greatest("side", "other")).alias(
        "tile"
    )
    return replicated.select(
        tile, "size", "doc_id", "copies", "listed", "is_indexed", "side", "signature"
    )


def _find_links(
    tiles: DataFrame,
    texts: DataFrame,
    sets: ShingleSetBuilder,
    threshold: JaccardThreshold,
) -> DataFrame:
    def partition_by_tile(df: DataFrame) -> DataFrame:
        partitioned = df.repartition(shuffle_partitions(df.sparkSession), "tile")
        return partitioned.sortWithinPartitions("tile", "size", "doc_id")

    filter_fn = partial(
        _filter_tile_candidates, threshold=threshold, schema=arrow_schema(_TILE_SCHEMA)
    )
    candidates = (
        partition_by_tile(tiles)
        .mapInArrow(filter_fn, _TILE_SCHEMA)
        .join(texts, "doc_id")
    )
    join_fn = partial(_join_tiles, sets=sets, threshold=threshold)
    return materialize(
        partition_by_tile(candidates).mapInArrow(
            join_fn, "node bigint, reached bigint, n bigint"
        )
    )


def _iter_tiles(rows: Iterable[dict]) -> Iterator[tuple[list[dict], bool]]:
    """Yield the rows of each tile and whether it spans two different blocks."""
    for (*_, block, other_block), tile in groupby(rows, lambda row: row["tile"]):
        yield list(tile), block != other_block


def _filter_tile_candidates(
    batches: Iterable[pa.RecordBatch], threshold: JaccardThreshold, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose signature is close enough in Hamming distance to another in the same tile to allow a link."""
    for tile, is_cross_block in _iter_tiles(
        row for batch in batches for row in batch.to_pylist()
    ):
        signatures = [np.frombuffer(row["signature"], np.uint64) for row in tile]
        n_words = min(map(len, signatures))
        bits = np.array(
            [
                np.bitwise_xor.reduce(signature.reshape(-1, n_words))
                for signature in signatures
            ]
        )
        sizes, blocks = np.array([(row["size"], row["side"]) for row in tile]).T
        is_candidate = np.zeros(len(tile), bool)
        for i in range(1, len(tile)):
            max_distance = (
                sizes[:i] + sizes[i] - 2 * threshold.overlap(sizes[:i], sizes[i])
            )
            is_close = np.bitwise_count(bits[:i] ^ bits[i]).sum(axis=1) <= max_distance
            if is_cross_block:
                is_close &= blocks[:i] != blocks[i]
            is_candidate[:i] |= is_close
            is_candidate[i] = is_close.any()
        if is_candidate.any():
            yield pa.RecordBatch.from_pylist(list(compress(tile, is_candidate)), schema)


def _join_tiles(
    batches: Iterable[pa.RecordBatch],
    sets: ShingleSetBuilder,
    threshold: JaccardThreshold,
) -> Iterator[pa.RecordBatch]:
    """For each linked set in a tile, yield the smallest id in its local component and its linked document count."""
    rows = (
        row | {"tokens": tokens}
        for chunk in iter_chunks(batches)
        for row, tokens in zip(
            chunk.drop_columns("text").to_pylist(), sets.of(chunk["text"])
        )
    )
    for tile, is_cross_block in _iter_tiles(rows):
        members = [
            TileMember(
                row["tokens"], np.array(row["listed"]), row["is_indexed"], row["side"]
            )
            for row in tile
        ]
        ids, copies = np.array([(row["doc_id"], row["copies"]) for row in tile]).T
        roots = ids.copy()
        n_links = np.zeros(len(tile), np.int64)
        for i, matches in find_links_in_tile(members, threshold, is_cross_block):
            n_links[i] += copies[matches].sum()
            n_links[matches] += copies[i]
            if (roots[matches] != roots[i]).any():
                merged_roots = np.append(roots[matches], roots[i])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
        if (has_links := n_links > 0).any():
            yield pa.record_batch(
                {
                    "node": ids[has_links],
                    "reached": roots[has_links],
                    "n": n_links[has_links],
                }
            )
