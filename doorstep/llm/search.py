"""Exact top-k inner-product search that runs blocks of queries against a sharded, impact-ordered index."""

import math
from collections.abc import Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, pmod, size, struct

from doorstep.llm.arrays import list_array, list_parts
from doorstep.llm.batches import Batches, slice_batches
from doorstep.llm.impacts import LEVELS, ImpactShard, to_padded_matrix
from doorstep.operators.frames import top_n_per_group
from doorstep.operators.sizing import get_shuffle_partitions
from doorstep.storage.scratch import materialize

SHARD_VALUES = 1 << 20
BLOCK_VALUES = 1 << 18
SHARD_FIELDS = [field.name for field in fields(ImpactShard)]
INDEX_SCHEMA = ", ".join(f"{name} array<long>" for name in SHARD_FIELDS)


def quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and a `vector` quantised as floor(scale * x), dropping rows with any null or non-finite value."""
    is_finite = "forall(embedding, x -> ifnull(abs(double(x)) < double('inf'), false))"
    return embeddings.filter(f"vec_id IS NOT NULL AND {is_finite}").selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
    )


def build_index(vectors: DataFrame, shard_values: int = SHARD_VALUES) -> DataFrame:
    """Index the output of `quantise_embeddings` without a shuffle. Each output row is a shard and can be persisted."""

    def build_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "vector", shard_values):
            values, offsets = list_parts(batch["vector"])
            matrix = to_padded_matrix(
                values, offsets, dimensions=max(1, np.diff(offsets).max())
            )
            shard = ImpactShard.build(batch["vec_id"].to_numpy(), matrix)
            parts = {name: getattr(shard, name).ravel() for name in SHARD_FIELDS}
            yield pa.record_batch(
                {
                    name: list_array(part, np.array([0, len(part)]))
                    for name, part in parts.items()
                }
            )

    return vectors.select("vec_id", "vector").mapInArrow(build_shards, INDEX_SCHEMA)


def top_k(
    index: DataFrame, queries: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return each query's top k matches by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    `queries` must have `vec_id` and `vector` columns. Ties are broken by smallest id, and candidates with the
    query's own id are excluded. If there are fewer than k candidates, all are returned. Duplicate candidates
    are ranked separately; queries are deduplicated by id, keeping the minimum vector. Shorter or empty vectors
    are zero-padded. Scores must fit in 64 bits. Other columns are ignored, and the result is empty if there
    are no queries or no candidates.

    Every shard is joined with every block of about `block_values` query components, so nothing is broadcast
    and per-task memory is independent of the size of either input.
    """
    if k < 1:
        raise ValueError("k must be positive")
    shards = materialize(index)
    unique_queries = materialize(
        queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    num_blocks = math.ceil(
        (unique_queries.select(F.sum(size("vector") + 1)).first()[0] or 1)
        / block_values
    )
    num_shards = max(1, shards.count())

    grouped_queries = unique_queries.groupBy(
        pmod(F.hash("vec_id"), num_blocks).alias("block")
    )
    query_blocks = grouped_queries.agg(
        collect_list(struct("vec_id", "vector")).alias("queries")
    )
    join_sides = (
        shards.selectExpr(
            "*",
            f"pmod(hash(ids), {num_shards}) AS lane",
            f"explode(sequence(0, {num_blocks - 1})) AS block",
        ),
        query_blocks.selectExpr("*", f"explode(sequence(0, {num_shards - 1})) AS lane"),
    )
    # Use an explicit partition count, because these tasks are far more CPU-intensive than their input size suggests.
    num_partitions = get_shuffle_partitions(index.sparkSession)
    shard_side, query_side = (
        side.repartition(num_partitions, "lane", "block") for side in join_sides
    )
    joined = shard_side.hint("merge").join(query_side, ["lane", "block"])
    candidates = joined.mapInArrow(
        lambda batches: _search_cells(batches, k),
        "query_id long, vec_id long, score long",
    )
    ranked = top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_cells(batches: Batches, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shard, queries = _read_shard(batch, row), batch["queries"][row].values
            query_ids = queries.field("vec_id").to_numpy()
            vectors = to_padded_matrix(
                *list_parts(queries.field("vector")), shard.vectors.shape[1]
            )
            ids, scores = zip(
                *(
                    shard.search(vector, k, shard.ids == qid)
                    for qid, vector in zip(query_ids, vectors)
                )
            )
            hit_query_ids = np.repeat(query_ids, [len(hits) for hits in ids])
            yield pa.record_batch(
                {
                    "query_id": hit_query_ids,
                    "vec_id": np.concatenate(ids),
                    "score": np.concatenate(scores),
                }
            )


def _read_shard(batch: pa.RecordBatch, row: int) -> ImpactShard:
    ids, vectors, postings, *segments = (
        batch[name][row].values.to_numpy() for name in SHARD_FIELDS
    )
    by_level = [part.reshape(-1, LEVELS) for part in segments]
    return ImpactShard(
        ids, vectors.reshape(len(ids), -1), postings.reshape(-1, len(ids)), *by_level
    )
