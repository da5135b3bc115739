"""Near-duplicate document clustering using MinHash LSH and connected components.

Documents with identical shingle sets are deduplicated first. The rest are compared in two passes, neither of
which materializes a bucket's pairs or caps their number:

1. Each document is compared with the *pivot* (the member with the smallest id) of each of its buckets. This
   takes linear time and connects a cluster of highly similar documents of any size.
2. Buckets that still span multiple components are split into tiles. Every pair of tiles is compared, unless
   both belong to the bucket's largest component.

Comparisons run in blocks, keyed by the `meeting` column. Each block is filtered by signature first, and full
shingle sets are built and compared only for the remaining candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, count, struct

from doorstep.llm.frames import (
    BROADCAST_IDS,
    select_ids_and_texts,
    materialize_join_side,
)
from doorstep.llm.minhash import (
    ANY_BAND,
    EDGE_SCHEMA,
    SET_SCHEMA,
    SKETCH_SCHEMA,
    MinHash,
)
from doorstep.operators.components import connected_components
from doorstep.operators.skew import skew_join
from doorstep.storage.scratch import materialize

# Approximate number of documents per tile. A long document counts once per thousand shingles.
TILE_DOCUMENTS = 1000
SHINGLES_PER_DOCUMENT = 1000
# Pivot blocks are much smaller than tiles, because each additional block replicates only the pivot.
PROBES_PER_PIVOT_BLOCK = 64


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), tile: int = TILE_DOCUMENTS
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept` flag.

    Words are split on ASCII whitespace and A-Z is lowercased; texts are never truncated. Null, empty and blank
    texts match nothing. Rows with the same id are treated as one document, which can match through any of its
    texts. A row with a null id matches nothing, has no component and is kept. Other columns are ignored, and
    empty input produces empty output. `tile` bounds per-task memory and does not affect the result.
    """
    sketches, components = _sketch_and_cluster(
        select_ids_and_texts(docs), minhash, tile
    )
    labelled = sketches.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "ifnull(component, doc_id) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as `kept`, with all their original columns."""
    _, components = _sketch_and_cluster(
        select_ids_and_texts(docs), minhash, TILE_DOCUMENTS
    )
    duplicate_ids = materialize_join_side(components.select("node"), BROADCAST_IDS)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["node"], "left_anti"
    )


def _sketch_and_cluster(
    texts: DataFrame, minhash: MinHash, tile: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row's sketch and the `component` of each `node`, omitting each component's smallest node."""
    sketches = materialize(texts.mapInArrow(minhash.sketch, SKETCH_SCHEMA))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    unique_sketches = materialize(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            count("*").alias("copies"),
            *[
                any_value(name).alias(name)
                for name in ("n_shingles", "signature", "buckets")
            ],
        )
    )
    canonical_ids = unique_sketches.filter("copies > 1").select("digest", "node")
    exact_matches = skew_join(
        valid_sketches.select("digest", "doc_id"),
        canonical_ids,
        ["digest"],
        spread_by=["doc_id"],
    )
    members = materialize(_shared_buckets(unique_sketches))

    pivot_edges = _verify_candidate_pairs(
        _assign_pivot_blocks(members, min(tile, PROBES_PER_PIVOT_BLOCK)),
        unique_sketches,
        texts,
        minhash,
    )
    components = connected_components(
        materialize(pivot_edges.union(exact_matches.select("doc_id", "node")))
    )
    tile_edges = materialize(
        _verify_candidate_pairs(
            _assign_tile_blocks(members, components, tile),
            unique_sketches,
            texts,
            minhash,
        )
    )
    return sketches, _merge_components(components, connected_components(tile_edges))


def _shared_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return a row for each `node` in each multi-member `bucket`, with the bucket's `pivot`, `size` and `load`."""
    members = unique_sketches.selectExpr(
        "node",
        f"int(ceil(n_shingles / {SHINGLES_PER_DOCUMENT})) AS weight",
        "posexplode(buckets) AS (band, bucket)",
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"),
        count("*").alias("size"),
        F.sum("weight").alias("load"),
    )
    return skew_join(
        members,
        materialize(bucket_stats.filter("size > 1")),
        ["bucket"],
        spread_by=["node"],
    )


def _assign_pivot_blocks(members: DataFrame, probes_per_block: int) -> DataFrame:
    """Assign bucket members to blocks that compare them with their pivot.

    The block count is a power of two, so that most bands hash a given probe document to the same block.
    """
    n_blocks_sql = f"shiftleft(1L, int(ceil(log2(ceil(load / {probes_per_block})))))"
    assignments = members.filter("node <> pivot").selectExpr(
        f"xxhash64(pivot, pmod(xxhash64(node), {n_blocks_sql})) AS meeting",
        "stack(2, pivot, true, node, false) AS (node, is_host)",
    )
    return assignments.distinct().selectExpr(
        "*", "NOT is_host AS is_guest", "node AS component", f"{ANY_BAND} AS band"
    )


def _assign_tile_blocks(
    members: DataFrame, components: DataFrame, tile: int
) -> DataFrame:
    """Assign blocks that cover every pair of non-pivot nodes in the same bucket but different components."""
    non_pivots = members.filter("size > 2 AND node <> pivot").join(
        components, "node", "left"
    )
    non_pivots = materialize(
        non_pivots.selectExpr(
            "bucket", "band", "node", "weight", "ifnull(component, node) AS component"
        )
    )
    component_loads = non_pivots.groupBy("bucket", "component").agg(
        F.sum("weight").alias("load")
    )
    bucket_stats = component_loads.groupBy("bucket").agg(
        F.sum("load").alias("load"), F.max(struct("load", "component")).alias("largest")
    )
    # Mixed tiles are numbered first. If a bucket exceeds one tile, its largest component gets its own tiles after them.
    tile_layouts = bucket_stats.filter("largest.load < load").selectExpr(
        "bucket",
        f"IF(load > {tile}, largest.component, NULL) AS largest",
        f"ceil((load - largest.load) / {tile}) AS mixed",
        f"IF(load > {tile}, ceil(largest.load / {tile}), 0) AS pure",
    )
    assignments = skew_join(
        non_pivots, materialize(tile_layouts), ["bucket"], spread_by=["node"]
    ).selectExpr(
        "*",
        "IF(component = largest, mixed + pmod(xxhash64(node), pure), pmod(xxhash64(node), mixed)) AS own",
        "explode(sequence(0, mixed - 1 + IF(component = largest, 0, pure))) AS opposite",
    )
    return assignments.selectExpr(
        "xxhash64(bucket, least(own, opposite), greatest(own, opposite)) AS meeting",
        "node",
        "own <= opposite AS is_host",
        "own >= opposite AS is_guest",
        "component",
        "band",
    )


def _verify_candidate_pairs(
    assignments: DataFrame,
    unique_sketches: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Return the verified edges between the build-side and probe-side components of each block."""
    block_sketches = assignments.join(
        unique_sketches.select("node", "signature", "buckets"), "node"
    )
    candidates = materialize(
        _partition_by_block(block_sketches).mapInArrow(
            minhash.screen, block_sketches.schema
        )
    )
    candidate_ids = materialize_join_side(
        candidates.selectExpr("node AS doc_id").distinct(), BROADCAST_IDS
    )
    shingle_sets = (
        texts.join(candidate_ids, "doc_id", "left_semi")
        .distinct()
        .mapInArrow(minhash.full_sets, SET_SCHEMA)
    )
    return _partition_by_block(candidates.join(shingle_sets, "node")).mapInArrow(
        minhash.confirm, EDGE_SCHEMA
    )


def _partition_by_block(assignments: DataFrame) -> DataFrame:
    return assignments.repartition("meeting").sortWithinPartitions("meeting")


def _merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel components after some of them were found to be connected."""
    label_mapping = merges.selectExpr("node AS component", "component AS merged")
    joined = skew_join(
        components, label_mapping, ["component"], "left", spread_by=["node"]
    )
    return joined.selectExpr("node", "ifnull(merged, component) AS component").union(
        merges
    )
