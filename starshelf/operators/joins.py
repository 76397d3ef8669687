"""Skew-aware joins for data with hot keys, such as a bestseller or a prolific reviewer.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, which is not the case when rows are joined to their own aggregate. These joins salt the
hot keys instead.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.functions.bits import block_index, bit_mask_in_block
from starshelf.session import (
    ROW_BYTES,
    fixed_partitions,
    shuffle_partitions,
    estimate_task_count,
)
from starshelf.sources.scratch import materialize, materialize_with_metrics

HOT_KEY_SETTING = "spark.starshelf.hotKeyRows"
HOT_KEY_ROWS = 50_000
# Salt buckets are sized so that a task with average load gets at least this many.
PIECES_PER_TASK = 16
SIEVE_SETTING = "spark.starshelf.sieveWords"
SIEVE_WORDS = 2**20

_HASH = "_key_hash"
_SALT = "_salt"
_SALTS = "_salts"


@dataclass(frozen=True)
class Salting:
    """A salting plan for a join: the hash and number of salt buckets of each hot key.

    A key is hot if its load exceeds both `spark.starshelf.hotKeyRows` and the average task load
    divided by `PIECES_PER_TASK`. The hot key table, `crowded`, therefore has at most
    `PIECES_PER_TASK` rows per shuffle partition and is safe to broadcast. It is None if there are
    no hot keys. `load` is the total load across all keys.
    """

    keys: tuple[str, ...]
    crowded: DataFrame | None
    load: float

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], load: Column | None = None
    ) -> "Salting":
        """Detect hot keys and assign salt buckets in proportion to `load` (default: row count)."""
        spark = rows.sparkSession
        hot_key_threshold = int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
        load = F.count("*") if load is None else load
        key_loads = rows.groupBy(F.xxhash64(*keys).alias(_HASH)).agg(
            load.cast("double").alias("load")
        )
        # Keys within the threshold only contribute to the total, so collapse them into one row.
        candidate_hash = F.when(F.col("load") > hot_key_threshold, F.col(_HASH)).alias(
            _HASH
        )
        key_loads, metrics = materialize_with_metrics(
            key_loads.groupBy(candidate_hash).agg(F.sum("load").alias("load")),
            total=F.sum("load"),
            largest=F.max(F.when(F.col(_HASH).isNotNull(), F.col("load"))),
        )
        total_load = metrics["total"] or 0
        bucket_size = max(
            hot_key_threshold,
            total_load / (PIECES_PER_TASK * shuffle_partitions(spark)),
        )
        if (metrics["largest"] or 0) <= bucket_size:
            return cls(tuple(keys), None, total_load)
        num_salts = F.ceil(F.col("load") / bucket_size).cast("int").alias(_SALTS)
        hot_keys = (
            key_loads.dropna()
            .filter(F.col("load") > bucket_size)
            .select(_HASH, num_salts)
        )
        return cls(tuple(keys), hot_keys, total_load)

    @property
    def columns(self) -> list[str]:
        """The join keys, plus the salt column if there are hot keys."""
        return list(self.keys) if self.crowded is None else [*self.keys, _SALT]

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column `name` that flags rows with a hot key."""
        if self.crowded is None:
            return rows.withColumn(name, F.lit(False))
        return self._with_salts(rows).withColumn(name, F.col(_SALTS) > 1).drop(_SALTS)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into those with regular keys and those with hot keys."""
        flagged = self.mark(rows, "_crowded")
        is_hot_key = F.col("_crowded")
        return flagged.filter(~is_hot_key).drop("_crowded"), flagged.filter(
            is_hot_key
        ).drop("_crowded")

    def spread(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Salt the rows of each hot key, keeping rows with equal `by` values in the same bucket."""
        if self.crowded is None:
            return rows
        # The partition id separates duplicate rows and, unlike a random salt, is stable on retry.
        salt = F.pmod(
            F.hash(*(by or [F.spark_partition_id(), *rows.columns])), F.col(_SALTS)
        )
        return self._with_salts(rows).withColumn(_SALT, salt).drop(_SALTS)

    def join(
        self, salted_rows: DataFrame, other: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join salted rows to `other`, replicating its hot key rows for every salt value."""
        if self.crowded is not None:
            salt_values = F.explode(F.sequence(F.lit(0), F.col(_SALTS) - 1))
            other = self._with_salts(other).withColumn(_SALT, salt_values).drop(_SALTS)
        return salted_rows.join(other.hint("merge"), self.columns, how).drop(_SALT)

    def _with_salts(self, rows: DataFrame) -> DataFrame:
        hashed = rows.withColumn(_HASH, F.xxhash64(*self.keys))
        return (
            hashed.join(F.broadcast(self.crowded), _HASH, "left")
            .fillna({_SALTS: 1})
            .drop(_HASH)
        )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup` table with few rows per key.

    The lookup is materialized and its size estimated first. If it fits within
    `spark.sql.autoBroadcastJoinThreshold`, it is broadcast and `rows` is not shuffled. Otherwise
    a salted shuffle join is used, which reads the keys of `rows` an extra time, so pass a scan or
    a materialized result.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be joined with how={how!r}")
    return _skew_aware_lookup_join(rows, lookup, keys, how, key_source=rows)


def enrich(rows: DataFrame, *lookups: tuple[DataFrame, Sequence[str]]) -> DataFrame:
    """Left-join each (lookup, join keys) pair using the same strategy as `lookup_join`.

    Hot keys are detected on the original `rows`, so no join is executed just to plan the next.
    """
    enriched = rows
    for lookup, keys in lookups:
        enriched = _skew_aware_lookup_join(
            enriched, lookup, keys, "left", key_source=rows
        )
    return enriched


def split_by_bitmap_filter(
    rows: DataFrame, build_side: DataFrame, number: Column
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches on the integer key `number`.

    The keys of `build_side` are hashed into a bitmap of at most `spark.starshelf.sieveWords` rows,
    which is broadcast to avoid shuffling `rows`. The false positive rate rises as the bitmap fills.
    """
    num_words = int(rows.sparkSession.conf.get(SIEVE_SETTING, str(SIEVE_WORDS)))
    word_index = F.pmod(F.xxhash64(block_index(number)), F.lit(num_words)).alias("word")
    bitmap = build_side.groupBy(word_index).agg(
        F.bit_or(bit_mask_in_block(number)).alias("bits")
    )
    probe_side = rows.select(
        F.struct("*").alias("row"), word_index, bit_mask_in_block(number).alias("bit")
    )
    joined = probe_side.join(F.broadcast(bitmap), "word", "left")
    might_match = F.zeroifnull(F.col("bits").bitwiseAND(F.col("bit"))) != 0
    return joined.filter(might_match).select("row.*"), joined.filter(
        ~might_match
    ).select("row.*")


def bitmap_filtered_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join wide `rows` on an integer key to a narrow `lookup` that matches a subset of them.

    Only rows that pass `split_by_bitmap_filter` are shuffled, and none are sorted. A left or anti
    join reads `rows` twice, so pass a scan or a materialized result.
    """
    lookup = materialize(lookup)
    candidates, unmatched = split_by_bitmap_filter(rows, lookup, F.col(key))
    joined = candidates.join(lookup.hint("shuffle_hash"), key, how)
    return joined.union(unmatched.join(lookup.limit(0), key, how))


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], load: Column | None = None
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to split them across tasks.

    A key's load is its output size: the product of its row counts on both sides. Salting balances
    that work, but the caller is responsible for keeping it small. If `load` can be expressed as an
    aggregate over `left` alone, pass it to avoid counting `right`.
    """
    if load is None:
        is_left = F.col("on_left")
        tagged_keys = left.select(*keys, F.lit(True).alias("on_left"))
        tagged_keys = tagged_keys.union(right.select(*keys, F.lit(False)))
        salting = Salting.measure(
            tagged_keys, keys, F.count_if(is_left) * 1.0 * F.count_if(~is_left)
        )
    else:
        salting = Salting.measure(left, keys, load)
    spark = left.sparkSession
    num_partitions = max(
        shuffle_partitions(spark), estimate_task_count(spark, salting.load * ROW_BYTES)
    )
    # Set the partition count explicitly, because AQE would size tasks by their input alone.
    return salting.join(
        salting.spread(left).repartition(num_partitions, *salting.columns), right
    )


@contextmanager
def repeated_join(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins `rows` to successive lookups, for iterative algorithms.

    The rows are salted, partitioned, sorted and cached once, so each join shuffles only its lookup.
    Materialize any join results you need before exiting the context, which unpersists the cache.
    """
    with fixed_partitions(rows.sparkSession):
        salting = Salting.measure(rows, [key])
        num_partitions = shuffle_partitions(rows.sparkSession)
        partitioned = salting.spread(rows).repartition(num_partitions, *salting.columns)
        partitioned = partitioned.sortWithinPartitions(*salting.columns).persist()
        try:
            # Spark only uses a cached table's partitioning once the cache is materialized.
            partitioned.count()
            yield lambda lookup: salting.join(partitioned, lookup)
        finally:
            partitioned.unpersist()


def _skew_aware_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    key_source: DataFrame,
) -> DataFrame:
    lookup, metrics = materialize_with_metrics(
        lookup, bytes=F.sum(_estimate_row_bytes(lookup))
    )
    if (metrics["bytes"] or 0) <= _get_broadcast_threshold(rows.sparkSession):
        return rows.join(F.broadcast(lookup), list(keys), how)
    salting = Salting.measure(key_source, keys)
    return salting.join(salting.spread(rows), lookup, how)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    row_bytes = F.lit(8 * (len(rows.columns) + 1))
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.zeroifnull(F.octet_length(name))
        elif dtype in ("array<int>", "array<bigint>", "array<float>", "array<double>"):
            row_bytes += 8 * F.zeroifnull(F.array_size(name))
        elif dtype.startswith(("array", "map", "struct")):
            row_bytes += F.zeroifnull(F.octet_length(F.to_json(name)))
    return row_bytes


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
