"""Versioned Parquet tables with atomic commits and tracking of committed batch IDs.

Each commit writes a new directory under `data/`, then a numbered manifest under `versions/`
that lists the active directories. Until that manifest exists, readers see the previous version.
A table supports concurrent readers, but only one writer at a time.
"""

import json
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starshelf.operators.joins import split_by_bitmap_filter
from starshelf.sources import files

# Compact a table once its delta files reach this fraction of the base size.
COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict = field(default_factory=dict)
    base: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    # All batches below `next_batch` are committed; `early_batches` lists out-of-order commits.
    next_batch: int = 0
    early_batches: list[int] = field(default_factory=list)

    def holds(self, batch_id: int) -> bool:
        if batch_id < 0:
            raise ValueError(f"batch ids start at 0, not {batch_id}")
        return batch_id < self.next_batch or batch_id in self.early_batches

    def successor(
        self, schema: dict, base: list[str], changes: list[str], batch_id: int | None
    ) -> "_Version":
        next_batch = self.next_batch
        early_batches = set(self.early_batches)
        if batch_id is not None and not self.holds(batch_id):
            early_batches.add(batch_id)
        while next_batch in early_batches:
            early_batches.remove(next_batch)
            next_batch += 1
        return _Version(
            self.number + 1, schema, base, changes, next_batch, sorted(early_batches)
        )


class VersionedTable:
    """A table that is overwritten atomically.

    Directories written by this instance are deleted once none of the last `keep_versions` versions
    references them, so a stream does not fill the disk. Those from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keep_versions: int = 20) -> None:
        self._spark = spark
        self._path = path
        self._folders = files.TempDirManager(spark, f"{path}/data")
        self._recent: deque[_Version] = deque(maxlen=max(1, keep_versions))

    def exists(self) -> bool:
        """Return whether at least one version has been committed."""
        return self._has_version(1)

    def holds(self, batch_id: int) -> bool:
        """Return whether `batch_id` has been committed."""
        return self._latest().holds(batch_id)

    def next_batch(self) -> int:
        """Return the lowest uncommitted batch ID."""
        return self._latest().next_batch

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        latest = self._latest()
        return self._stored_rows(latest, latest.base + latest.changes)

    def superseded_folders(self) -> list[str]:
        """List directories not referenced by the latest version, for the owner to clean up."""
        latest = self._latest()
        data_dir = f"{self._path}/data"
        unused = set(files.list_dir(self._spark, data_dir)) - {
            *latest.base,
            *latest.changes,
        }
        return [f"{data_dir}/{name}" for name in sorted(unused)]

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with `df`, which may be derived from `read()`."""
        latest = self._latest()
        self._commit(
            latest.successor(df.schema.jsonValue(), [self._write(df)], [], batch_id)
        )

    def _stored_rows(self, version: _Version, dir_names: list[str]) -> DataFrame:
        if version.number == 0:
            raise FileNotFoundError(f"nothing has been committed to {self._path}")
        paths = [f"{self._path}/data/{name}" for name in dir_names]
        return self._spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *paths
        )

    def _write(self, df: DataFrame) -> str:
        name = self._folders.new_name()
        df.write.parquet(f"{self._path}/data/{name}")
        return name

    def _commit(self, version: _Version) -> None:
        manifest = json.dumps(asdict(version))
        files.create_text(self._spark, self._version_file(version.number), manifest)
        self._recent.append(version)
        self._folders.remove_all_but(
            {
                name
                for retained in self._recent
                for name in retained.base + retained.changes
            }
        )

    def _latest(self) -> _Version:
        # Version numbers are contiguous, so binary search finds the latest without listing files.
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        number = bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._has_version(n)
        )
        if number == 0:
            return _Version()
        return _Version(
            **json.loads(files.read_text(self._spark, self._version_file(number)))
        )

    def _has_version(self, number: int) -> bool:
        return files.exists(self._spark, self._version_file(number))

    def _version_file(self, number: int) -> str:
        return f"{self._path}/versions/{number:010d}.json"


class AppendOnlyTable(VersionedTable):
    """An append-only table with exactly-once batch writes and tiered compaction.

    Every `fan_in` directories in a tier are compacted into one in the next tier, so the directory
    count and write amplification grow only logarithmically with the number of batches.
    """

    def __init__(self, spark: SparkSession, path: str, fan_in: int = 16) -> None:
        if fan_in < 2:
            raise ValueError(f"fan_in must be at least 2, not {fan_in}")
        super().__init__(spark, path)
        self._fan_in = fan_in

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append `df` to the table, unless `batch_id` is already committed."""
        latest = self._latest()
        if latest.holds(batch_id):
            return
        base_dirs = [*latest.base, self._write(df)]
        version = latest.successor(df.schema.jsonValue(), base_dirs, [], batch_id)
        tier_writes = version.number
        while tier_writes % self._fan_in == 0:
            older_dirs = version.base[: -self._fan_in]
            tier_dirs = version.base[-self._fan_in :]
            compacted_dir = self._write(self._stored_rows(version, tier_dirs))
            version = replace(version, base=[*older_dirs, compacted_dir])
            tier_writes //= self._fan_in
        self._commit(version)


class MergeOnReadTable(VersionedTable):
    """A keyed merge-on-read table whose write cost scales with batch size, not table size.

    `combine` reduces rows to one per value of `keys`, and may drop keys. Batches are stored as
    delta files and merged at read time with only the base rows they may affect. Every
    `max_changes` batches, the deltas are compacted into one directory, or into the base if they
    have reached `COMPACTION_RATIO` of its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        max_changes: int = 16,
    ) -> None:
        super().__init__(spark, path)
        self._keys = keys
        self._combine = combine
        self._max_changes = max_changes

    def read(self) -> DataFrame:
        """Read the latest version, with one row per key. Unaffected rows are not shuffled."""
        latest = self._latest()
        if not latest.changes:
            return self._stored_rows(latest, latest.base)
        delta_df = self._stored_rows(latest, latest.changes)
        if not latest.base:
            return self._combine(delta_df)
        # False positives from the bitmap filter pass through `combine` unchanged.
        base_df = self._stored_rows(latest, latest.base)
        matched_df, unmatched_df = split_by_bitmap_filter(
            base_df, delta_df, F.xxhash64(*self._keys)
        )
        return unmatched_df.unionByName(self._combine(matched_df.unionByName(delta_df)))

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Merge `df` into the table, unless `batch_id` is already committed."""
        latest = self._latest()
        if batch_id is not None and latest.holds(batch_id):
            return
        delta_dirs = [*latest.changes, self._write(df)]
        schema = latest.schema or df.schema.jsonValue()
        latest = latest.successor(schema, latest.base, delta_dirs, batch_id)
        self._commit(latest)
        if len(delta_dirs) < self._max_changes:
            return
        if self._size(delta_dirs) >= COMPACTION_RATIO * self._size(latest.base):
            self.compact()
        else:
            compacted_dir = self._write(self._stored_rows(latest, delta_dirs))
            self._commit(latest.successor(schema, latest.base, [compacted_dir], None))

    def compact(self) -> None:
        """Rewrite the table with one stored row per key, so that reading it is a plain scan."""
        self.replace(self.read())

    def _size(self, dir_names: list[str]) -> int:
        return sum(
            files.size(self._spark, f"{self._path}/data/{name}") for name in dir_names
        )
