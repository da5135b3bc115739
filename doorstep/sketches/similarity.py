"""Near-duplicate segment detection: MinHash candidate generation followed by exact Jaccard similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from doorstep.models.segments import SEGMENT_KEY, drop_missing_segment_ids
from doorstep.operators.overlap import compute_set_overlaps
from doorstep.operators.sizing import broadcast_if_small
from doorstep.storage.scratch import materialize

SIGNATURE_BINS = 256

# Four standard errors of a similarity estimated from SIGNATURE_BINS bins.
ERROR_MARGIN = 2 / SIGNATURE_BINS**0.5


def find_similar_segments(members: DataFrame, threshold: float) -> DataFrame:
    """Return segment pairs with a Jaccard similarity of at least `threshold`. `members` should be materialized.

    One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each household once and keeps a segment's
    minimum hash per bin. This aggregates map-side, so candidate generation shuffles signatures rather than
    memberships. Only the candidate segments' memberships are shuffled to compute the exact similarity.
    """
    members = drop_missing_segment_ids(members)
    id_hash = xxhash64("household_id")
    bins = members.groupBy(*SEGMENT_KEY, pmod(id_hash, lit(SIGNATURE_BINS))).agg(
        F.min(id_hash).alias("least_hash")
    )
    signatures = materialize(bins.select(*SEGMENT_KEY, "least_hash"))
    # The larger signature has no more bins than the union of both, so this ratio is never below the MinHash estimate.
    candidate_pairs = compute_set_overlaps(
        signatures, SEGMENT_KEY, "least_hash"
    ).filter(f"shared / greatest(a.size, b.size) >= {threshold - ERROR_MARGIN}")
    candidate_segments = materialize(
        candidate_pairs.selectExpr("inline(array(a, b))")
        .select(*SEGMENT_KEY)
        .distinct()
    )
    candidate_members = members.join(
        broadcast_if_small(candidate_segments), list(SEGMENT_KEY), "left_semi"
    )
    similar_pairs = compute_set_overlaps(
        candidate_members, SEGMENT_KEY, "household_id"
    ).filter(col("jaccard") >= threshold)
    return similar_pairs.selectExpr(
        "a.segment_source AS source_a",
        "a.segment_id AS id_a",
        "b.segment_source AS source_b",
        "b.segment_id AS id_b",
        "jaccard",
    )
