"""Random train/validation split with exact proportions that keeps each query's rows together."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.schema import SUBSET, TRAIN, VALIDATION

TRAIN_SHARE = 0.85
DEFAULT_SEED = 42

# Each radix selection pass determines this many more leading bits of the threshold hash.
_BITS_PER_PASS = 10
# Once at most this many candidate hashes remain, select the threshold with a top-k.
_FINAL_TICKETS = 2_000


def with_subset(
    rows: DataFrame,
    query: str,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``subset`` column that assigns all rows of a query to either 'train' or 'validation'."""
    return rows.withColumn(SUBSET, build_split_column(rows, query, train_share, seed))


def build_split_column(
    rows: DataFrame,
    query: str,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return an expression that maps the ``query`` column to its subset name.

    Query IDs are hashed with the seed, and exactly ``train_share`` of the queries (rounded half to even) go to
    training: those with the lowest hashes. Only the threshold, the largest training hash, has to be found, so the
    split needs no global sort or join and depends only on the seed and the set of IDs. The hash is collision-free
    on integer IDs, so they never tie.
    """
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    query_hash = F.xxhash64(F.lit(seed).cast("bigint"), query)
    hashes_df = rows.select(query_hash.alias("ticket")).distinct()

    shift = 64 - _BITS_PER_PASS
    prefix_counts = _count_by_hash_prefix(hashes_df, shift)
    target_rank = round(train_share * sum(count for _, count in prefix_counts))
    if target_rank == 0:
        return F.lit(VALIDATION)
    while True:
        for prefix, count in prefix_counts:
            if target_rank <= count:
                break
            target_rank -= count
        hashes_df = hashes_df.filter(F.shiftright("ticket", shift) == prefix)
        if count <= _FINAL_TICKETS:
            threshold = (
                hashes_df.orderBy("ticket")
                .limit(target_rank)
                .agg(F.max("ticket"))
                .first()[0]
            )
            return F.when(query_hash <= threshold, TRAIN).otherwise(VALIDATION)
        shift -= _BITS_PER_PASS
        prefix_counts = _count_by_hash_prefix(hashes_df, shift)


def _count_by_hash_prefix(hashes_df: DataFrame, shift: int) -> list[tuple[int, int]]:
    """Return ``(prefix, count)`` pairs in ascending prefix order, at most 2^_BITS_PER_PASS of them."""
    return sorted(hashes_df.groupBy(F.shiftright("ticket", shift)).count().collect())
