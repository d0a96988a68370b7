"""Join strategies that handle key skew or avoid shuffling one side."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    rand,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from balcao.scratch import create_scratch_folder, with_known_size
from balcao.session import fits_broadcast, get_shuffle_partitions, estimate_task_count
from balcao.sources.layouts import DIRECT_BUCKETS, Layout

# Maximum number of 64-bit cells in a Bloom filter; enough for five million keys.
BLOOM_FILTER_CELLS = 1 << 20

# Each task keeps this many leading rows, then samples the rest at a decreasing rate.
_SAMPLING_THRESHOLD = 500
# Size salt buckets at a fraction of a task, since they are distributed unevenly across tasks.
_SALT_BUCKETS_PER_TASK = 4

# `lookup`, or another left join with a compatible signature.
LookupJoin = Callable[..., DataFrame]


def find_hot_keys(rows: DataFrame, key: str, share: float) -> dict[object, float]:
    """Return the row share of each `key` value, including null, whose share exceeds `share`.

    Shares are estimated in one pass: each task samples its n-th row with probability proportional
    to 1/n and weights it by the inverse of that probability.
    """
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    weighted = rows.select(
        key, greatest(row_index / _SAMPLING_THRESHOLD, lit(1)).alias("_weight")
    )
    sampled = weighted.filter(rand(0) * col("_weight") < 1)
    key_counts = sampled.groupBy(key).agg(F.sum("_weight").alias("_rows"))
    total_rows = key_counts.agg(F.sum("_rows")).scalar()
    shares = key_counts.select(key, (col("_rows") / total_rows).alias("_share"))
    return dict(shares.filter(col("_share") > share).collect())


def estimate_salt_buckets(
    rows: DataFrame, key: str, num_tasks: int | None = None
) -> dict[object, int]:
    """Return the number of salt buckets each hot key needs to avoid overloading a task.

    Bucket counts scale with each key's row share, so the total is at most eight per task.
    """
    target_buckets = _SALT_BUCKETS_PER_TASK * (
        num_tasks or get_shuffle_partitions(rows.sparkSession)
    )
    shares = find_hot_keys(rows, key, 1 / target_buckets)
    return {
        value: 2 ** math.ceil(math.log2(share * target_buckets))
        for value, share in shares.items()
    }


def _salt_bucket_count(key: str, salt_buckets: Mapping[object, int]) -> Column:
    """Build an expression for the salt bucket count of each row's key.

    Counts are powers of two, so a few set lookups cover any number of keys.
    """
    keys_by_count = defaultdict(list)
    for value, count in salt_buckets.items():
        keys_by_count[count].append(value)
    bucket_count = when(isnull(key), salt_buckets.get(None, 1))
    for count, values in keys_by_count.items():
        bucket_count = bucket_count.when(col(key).isin(values), count)
    return bucket_count.otherwise(1)


def _salt_join_inputs(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    salt_buckets: Mapping[object, int],
    spread_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to the facts and replicate each dimension row once per salt bucket of its key."""
    bucket_count = _salt_bucket_count(key, salt_buckets)
    salted_facts = facts.withColumn(
        "_salt", pmod(xxhash64(*spread_by), bucket_count).cast("int")
    )
    salted_dim = dimension.withColumn(
        "_salt", explode(sequence(lit(0), bucket_count - 1))
    )
    return salted_facts, salted_dim


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: Sequence[str],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a dimension with one or a few rows per key, salting hot keys.

    A dimension that passes the size check is left for Spark to broadcast. Otherwise both sides are
    shuffled, with the facts of each hot key salted and its dimension rows replicated across the
    salt buckets. The result always matches a plain join: sampling errors only affect how evenly
    the tasks are balanced.

    Args:
        facts: The large side, with repeated join keys.
        dimension: The lookup side, with one or a few rows per key.
        key: The join key column, present on both sides.
        how: "left", "inner", "left_semi" or "left_anti".
        spread_by: Fact columns that vary within a key. Hashing them instead of using a random
            salt keeps task retries deterministic.
        profile: A DataFrame used to detect hot keys. It should have a similar key distribution
            to `facts` but be cheaper to read, such as the source files.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    profile = facts if profile is None else profile
    can_broadcast = fits_broadcast(dimension) or fits_broadcast(profile)
    if can_broadcast or not (salt_buckets := estimate_salt_buckets(profile, key)):
        return facts.join(dimension, key, how)
    salted_facts, salted_dim = _salt_join_inputs(
        facts, dimension, key, salt_buckets, spread_by
    )
    return salted_facts.join(salted_dim, [key, "_salt"], how).drop("_salt")


def lookup_in_place(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    spread_by: Sequence[str],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Perform a left `lookup` without shuffling or sorting facts that are bucketed by `key`.

    Facts with hot keys are read separately, by file instead of by bucket, and their few dimension
    rows are broadcast. Facts not bucketed by `key` give the same result but require a shuffle.
    """
    profile = facts if profile is None else profile
    if fits_broadcast(dimension) or fits_broadcast(profile):
        return lookup(facts, dimension, key, spread_by=spread_by, profile=profile)
    hinted_dim = dimension.hint("shuffle_hash")
    if not (
        salt_buckets := estimate_salt_buckets(
            profile, key, estimate_task_count(profile)
        )
    ):
        return facts.join(hinted_dim, key, "left")
    is_hot_key = col(key).isin(
        [value for value in salt_buckets if value is not None]
    ) | isnull(key)
    hot_joined = facts.filter(is_hot_key).join(
        broadcast(dimension.filter(is_hot_key)), key, "left"
    )
    return (
        facts.filter(~is_hot_key).join(hinted_dim, key, "left").unionByName(hot_joined)
    )


def bulk_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    spread_by: Sequence[str],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Perform a left `lookup` on a wide fact table whose rows and columns are all needed.

    Instead of being shuffled, the facts are eagerly written to bucketed Parquet, which is much more
    compact than shuffle files. They are shuffled only if they need too many buckets. Either way
    the join avoids a sort, and its task count scales with the size of the facts.
    """
    profile = facts if profile is None else profile
    if fits_broadcast(dimension) or fits_broadcast(profile):
        return facts.join(dimension, key, "left")
    spark = facts.sparkSession
    num_tasks = estimate_task_count(profile)
    join_keys = [key, "_salt"]
    # Spark never splits an oversized bucket, so use more salt buckets for hot keys.
    salt_buckets = estimate_salt_buckets(
        profile, key, _SALT_BUCKETS_PER_TASK * num_tasks
    )
    salted_facts, salted_dim = _salt_join_inputs(
        facts, dimension, key, salt_buckets, spread_by
    )
    if num_tasks > DIRECT_BUCKETS:
        salted_facts = salted_facts.repartition(num_tasks, *join_keys)
    else:
        layout = Layout(
            bucket_by=join_keys, buckets=num_tasks, files_per_task=DIRECT_BUCKETS
        )
        folder = create_scratch_folder(spark)
        layout.write(salted_facts, f"{folder}/rows")
        salted_facts = layout.read(
            spark, folder, ["rows"], salted_facts.schema.toNullable()
        )
    return salted_facts.join(salted_dim.hint("shuffle_hash"), join_keys, "left").drop(
        "_salt"
    )


def sparse_lookup(
    facts: DataFrame, dimension: DataFrame, key: str, *, spread_by: Sequence[str]
) -> DataFrame:
    """Perform a left `lookup` where few facts match, shuffling only the candidate matches.

    The facts are scanned more than once, so they should be cheap to read.
    """
    dimension = with_known_size(dimension)
    if fits_broadcast(dimension):
        return facts.join(dimension, key, "left")
    candidates, unmatched = split_by_bloom_filter(facts, dimension, key)
    joined = lookup(candidates, dimension, key, spread_by=spread_by)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: str, cells: int = BLOOM_FILTER_CELLS
) -> DataFrame:
    """Keep rows whose `key` is in `keys_df`, plus some false positives, without shuffling `rows`.

    The Bloom filter has at most `cells` rows, so it is safe to broadcast for any number of keys.
    Too many keys only increase the false positive rate.
    """
    return split_by_bloom_filter(rows, keys_df, key, cells)[0]


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: str, cells: int = BLOOM_FILTER_CELLS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate matches (see `apply_bloom_filter`) and definite non-matches."""
    key_hash = xxhash64(key)
    cell = pmod(key_hash, lit(cells))
    bitmask = lit(0)
    for shift in (40, 46, 52):
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom = keys_df.groupBy(cell.alias("_cell")).agg(bit_or(bitmask).alias("_bits"))
    might_match = (cell == col("_cell")) & (bitmask.bitwiseAND(col("_bits")) == bitmask)
    candidates, unmatched = (
        rows.join(broadcast(bloom), might_match, how) for how in ("semi", "anti")
    )
    return candidates, unmatched


def join_on_key(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared key columns.

    The first key column must be non-null. The others are compared with null-safe equality.
    """
    return _join(
        left,
        right,
        key,
        how,
        lambda left_col, right_col: left_col.eqNullSafe(right_col),
    )


def join_in_buckets(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join like `join_on_key`, without shuffling a side that is bucketed by the first key column.

    Spark would shuffle on every equi-join column, so the other key columns are compared with a
    range predicate. This suits keys with few rows per value of the first column.
    """

    def match_by_range(left_col: Column, right_col: Column) -> Column:
        return array(left_col).between(array(right_col), array(right_col))

    return _join(left, right, key, how, match_by_range)


def _join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    predicate: Callable[[Column, Column], Column],
) -> DataFrame:
    first_key, *other_keys = key
    if not other_keys:
        return left.join(right, first_key, how)
    aliases = {name: f"_right_{name}" for name in key}
    condition = [col(first_key) == col(aliases[first_key])]
    condition += [predicate(col(name), col(aliases[name])) for name in other_keys]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
