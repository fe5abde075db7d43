"""Detect and mitigate data skew so that hot keys do not overload individual tasks."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, xxhash64

from rowtide.functions.sql import quote_identifier
from rowtide.operators.sizes import MIB, estimated_bytes, fits_broadcast

MAX_BUCKETS = 4096
_TINY_BYTES = MIB // 4
_SMALL_TASK_BYTES = 16 * MIB
_FULL_PROFILE_BYTES = 256 * MIB
_PROFILE_ROWS_PER_BUCKET = 1000


@dataclass(frozen=True)
class SkewProfile:
    """Distribution statistics from one scan of a few columns, bounded in size by ``MAX_BUCKETS``.

    The profile only affects partitioning. Results do not depend on its accuracy.
    """

    key_hash: str
    hot_hashes: list[int]
    cuts: dict[str, list[int]]
    has_hot_position: bool
    """Whether a single value of the first ordering column fills more than one bucket."""

    @property
    def is_hot(self) -> str:
        """SQL predicate that matches rows with a hot key."""
        return f"{self.key_hash} IN ({', '.join(f'{value}L' for value in self.hot_hashes)})"


def get_bucket_count(spark: SparkSession) -> int:
    """Return how many equal buckets to split work into: a few per task, to balance the load."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        4 * max(num_partitions, spark.sparkContext.defaultParallelism), MAX_BUCKETS
    )


def profile_skew(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> SkewProfile:
    """Find hot keys and equal-frequency bucket boundaries for each integer ``order_by`` column.

    Both come from quantile sketches: a key that fills more than one bucket shows up as the same
    hash at two adjacent quantiles. As in Spark's range partitioner, large tables are sampled to
    keep the sketches that have to be merged small.
    """
    num_buckets = get_bucket_count(df.sparkSession)
    # The sketch works on doubles, which hold 52 bits of the hash exactly.
    key_hash = f"shiftright(xxhash64({', '.join(map(quote_identifier, keys))}), 12)"
    projected_df = df.selectExpr(
        f"{key_hash} AS key_hash", *map(quote_identifier, order_by)
    )
    if estimated_bytes(projected_df) > _FULL_PROFILE_BYTES:
        projected_df = projected_df.sample(
            min(
                1.0,
                _PROFILE_ROWS_PER_BUCKET * num_buckets / max(projected_df.count(), 1),
            )
        )
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    hashes, *boundaries = projected_df.approxQuantile(
        projected_df.columns, probabilities, relativeError=0.25 / num_buckets
    )
    return SkewProfile(
        key_hash,
        hot_hashes=[
            int(value) for value, count in Counter(hashes).items() if count > 1
        ],
        cuts={
            name: sorted({min(int(value), 2**63 - 1) for value in values})
            for name, values in zip(order_by, boundaries)
        },
        has_hot_position=any(
            len(set(values)) < len(values) for values in boundaries[:1]
        ),
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
    salt_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting hot keys to avoid skew.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. A lookup table within the broadcast
    threshold is left for Spark to broadcast. Otherwise, hot key rows are salted by ``salt_by``
    (default: all columns), and only those keys' rows in ``lookup_df`` are replicated per salt.
    If given, ``skewed_like`` is profiled for hot keys as a cheaper proxy for ``df``.
    """
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, list(join_keys), how)
    profile = profile_skew(df if skewed_like is None else skewed_like, join_keys)
    if not profile.hot_hashes:
        return df.join(lookup_df, list(join_keys), how)
    num_salts = expr(f"if({profile.is_hot}, {get_bucket_count(df.sparkSession)}L, 1L)")
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(*(salt_by or df.columns)), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def spread(df: DataFrame, by: str) -> DataFrame:
    """Repartition a small scan on ``by`` so that expensive per-row work uses every core.

    A scan that is large enough to split well, or too small to justify a shuffle, is left unchanged.
    """
    if (
        _TINY_BYTES
        < estimated_bytes(df)
        <= _default_parallelism(df) * _SMALL_TASK_BYTES
    ):
        return df.repartition(_default_parallelism(df), by)
    return df


def repartition_for_write(df: DataFrame, by: str, key: str) -> DataFrame:
    """Cluster rows on ``by`` for writing, splitting skewed values across tasks.

    Small tables are range partitioned, as rebalancing would leave one task writing all the files.
    """
    if estimated_bytes(df) > _SMALL_TASK_BYTES:
        return df.hint("rebalance", by)
    return df.repartitionByRange(_default_parallelism(df), by, key)


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
