"""Cluster exact and near-duplicate documents using b-bit MinHash LSH.

Documents with identical shingle sets are deduplicated first. The rest become candidate pairs if
their packed signatures match in any band. A similarity estimate from signature popcounts prunes
unlikely pairs, and the remainder are verified against the full shingle sets. Verification runs in
two passes, so the cost of a large near-duplicate cluster is roughly linear in its size:

1. Compare each member of an LSH bucket with the bucket's most central member, its hub.
2. If a bucket still spans multiple components, compare the members outside its largest component
   with all the others.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starshelf.llm.batches import as_matrix, release_memory, use_small_batches
from starshelf.llm.expressions import text_or_empty
from starshelf.llm.minhash import MinHash
from starshelf.llm.tiles import Tile, assign_tiles
from starshelf.operators.components import smallest_reachable
from starshelf.operators.joins import Salting, lookup_join, bitmap_filtered_join
from starshelf.sources.scratch import materialize, materialize_as_parquet

# Approximate number of shingles per tile side. Each document counts as at least 1,000.
SHINGLES_PER_TILE = 1_000_000

_DOCUMENT_WEIGHT = 1_000
_LARGE_TILE_BYTES = 1 << 19
_BUCKET_COLUMNS = ["band", "bits"]


def near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    tile_shingles: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    Groups are the connected components of the near-duplicate graph. `component_id` is the smallest
    `doc_id` in the component, and that document is kept. Text is never truncated. Text that is null
    or has no words never matches. Rows with a null `doc_id` never match either; they are kept with
    a null `component_id`. Duplicate rows get the same result, empty input returns no rows, and
    other columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sketches = materialize_as_parquet(
        _with_sketches(texts, minhash).drop("text"), "sketches"
    )
    valid_sketches = sketches.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )

    exact_duplicates = materialize(_find_identical_shingle_sets(valid_sketches))
    unique_sketches = bitmap_filtered_join(
        valid_sketches.select("doc_id", "signature"), exact_duplicates, "doc_id", "anti"
    )
    members = _bucket_members(unique_sketches)
    candidate_texts = bitmap_filtered_join(
        texts, members.select("doc_id").distinct(), "doc_id", "semi"
    )
    candidate_docs = materialize_as_parquet(
        _with_sketches(candidate_texts.distinct(), minhash), "candidates"
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        edges = _verify_tile_candidates(tile, minhash)
        if tile.nbytes > _LARGE_TILE_BYTES:
            release_memory()
        return edges

    def find_edges(candidates: DataFrame) -> DataFrame:
        with_sizes = materialize(
            candidates.join(candidate_docs.select("doc_id", "n_shingles"), "doc_id")
        )
        weight = F.greatest("n_shingles", F.lit(_DOCUMENT_WEIGHT))
        tiles = assign_tiles(
            with_sizes, _BUCKET_COLUMNS, "doc_id", weight, tile_shingles
        ).drop("n_shingles")
        by_tile = candidate_docs.join(tiles.hint("shuffle_hash"), "doc_id").groupBy(
            *_BUCKET_COLUMNS, "tile"
        )
        return by_tile.applyInArrow(verify_tile, "a long, b long")

    hub_components = materialize(
        smallest_reachable(find_edges(_build_hub_buckets(members)))
    )
    remaining_edges = find_edges(_find_unresolved_buckets(members, hub_components))
    components = smallest_reachable(
        exact_duplicates.union(hub_components).union(remaining_edges)
    ).toDF("doc_id", "smallest")

    joined = bitmap_filtered_join(
        sketches.select("doc_id", "n_shingles"), components, "doc_id", "left"
    )
    component_id = F.coalesce("smallest", "doc_id")
    is_canonical = component_id.eqNullSafe(F.col("doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `near_duplicates` marks as `kept`, preserving all input columns."""
    duplicate_ids = (
        near_duplicates(docs, minhash).where(~F.col("kept")).select("doc_id")
    )
    return bitmap_filtered_join(docs, duplicate_ids, "doc_id", "anti")


def _with_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    @F.arrow_udf("n_shingles long, digest binary, signature array<long>")
    def compute_sketch(batch: pa.Array) -> pa.Array:
        shingle_sets = minhash.shingle_sets(batch)
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "signature": pa.array(
                map(minhash.signature, shingle_sets), pa.list_(pa.int64())
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    return texts.withColumn("sketch", compute_sketch("text")).select(
        "doc_id", "text", "sketch.*"
    )


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate's `doc_id` to the smallest `doc_id` with the same shingle set."""
    digests = sketches.select("doc_id", "digest")
    digest_stats = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    joined = lookup_join(
        digests, digest_stats.where(F.col("n") > 1).drop("n"), ["digest"]
    )
    return joined.where(F.col("doc_id") != F.col("first")).select("doc_id", "first")


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of each LSH bucket with multiple documents, along with its `hub`.

    The hub is the member with the most bucket collisions across all bands, so in a cluster of
    edited copies it is the text closest to the original.
    """
    bands = sketches.select("doc_id", F.posexplode("signature").alias(*_BUCKET_COLUMNS))
    buckets = materialize(
        bands.groupBy(*_BUCKET_COLUMNS).count().where(F.col("count") > 1)
    )
    salting = Salting.measure(buckets, _BUCKET_COLUMNS, F.sum("count"))
    members = salting.join(salting.spread(bands), buckets)
    collision_count = F.sum("count").over(Window.partitionBy("doc_id")).alias("mates")
    members = materialize(
        members.select(*_BUCKET_COLUMNS, "doc_id", collision_count).distinct()
    )
    hub_id = F.max(F.struct("mates", "doc_id"))["doc_id"].alias("hub")
    hubs = members.groupBy(*_BUCKET_COLUMNS).agg(hub_id)
    return materialize(salting.join(salting.spread(members.drop("mates")), hubs))


def _build_hub_buckets(members: DataFrame) -> DataFrame:
    """Build one bucket per hub with only the hub active, so each candidate is compared once."""
    return members.select(
        F.lit(0).alias("band"),
        F.col("hub").alias("bits"),
        "doc_id",
        F.col("doc_id").alias("group"),
        (F.col("doc_id") == F.col("hub")).alias("active"),
    ).distinct()


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Find buckets whose non-hub members span multiple groups; mark all but the largest active."""
    non_hubs = members.where(F.col("doc_id") != F.col("hub"))
    non_hubs = non_hubs.join(components.toDF("doc_id", "group"), "doc_id", "left")
    group = F.coalesce("group", "doc_id").alias("group")
    non_hubs = materialize(non_hubs.select(*_BUCKET_COLUMNS, "doc_id", group))
    largest_group = F.max(F.struct("count", "group"))["group"].alias("largest")
    buckets = (
        non_hubs.groupBy(*_BUCKET_COLUMNS, "group").count().groupBy(*_BUCKET_COLUMNS)
    )
    unresolved = (
        buckets.agg(largest_group, F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    is_active = (F.col("group") != F.col("largest")).alias("active")
    return lookup_join(non_hubs, unresolved, _BUCKET_COLUMNS).select(
        *non_hubs.columns, is_active
    )


def _verify_tile_candidates(rows: pa.Table, minhash: MinHash) -> pa.Table:
    """Verify a tile's candidate pairs and return edges merging their groups, at most one per row."""
    tile = Tile(rows, "doc_id", "group")
    signatures = as_matrix(rows["signature"])
    band = rows["band"][0].as_py()
    shingle_sets = minhash.shingle_sets(rows["text"].combine_chunks())
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    codes, uniques = pd.factorize(np.concatenate(shingle_sets))
    shingle_sets, in_left_set = np.split(codes, np.cumsum(sizes)), np.zeros(
        len(uniques), bool
    )

    right = tile.right[sizes[tile.right] > 0]
    for row in tile.left:
        candidates = right[
            tile.owns(row, right) & (tile.groups[right] != tile.groups[row])
        ]
        signature_xor = signatures[candidates] ^ signatures[row]
        # Verify a pair that collides in multiple bands only in the first one.
        is_first_collision = signature_xor[:, :band].all(axis=1)
        candidates = candidates[is_first_collision][
            minhash.is_plausible(signature_xor[is_first_collision])
        ]
        if len(candidates):
            in_left_set[shingle_sets[row]] = True
            hits = in_left_set[np.concatenate([shingle_sets[i] for i in candidates])]
            in_left_set[shingle_sets[row]] = False
            overlap = np.add.reduceat(
                hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
            )
            tile.connect(
                row,
                candidates[
                    minhash.is_link(overlap, sizes[row] + sizes[candidates] - overlap)
                ],
            )

    initial_groups = rows["group"].to_numpy()
    group_ids, first_rows = np.unique(initial_groups, return_index=True)
    is_relabeled = group_ids != tile.groups[first_rows]
    return pa.table(
        {"a": group_ids[is_relabeled], "b": tile.groups[first_rows][is_relabeled]}
    )
