"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, Row, SparkSession

from starshelf.session import is_local
from starshelf.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_materialized: WeakSet[DataFrame] = WeakSet()
_scoped_scratch_dirs: ContextVar[files.TempDirManager | None] = ContextVar(
    "short_lived", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starshelf-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory.

    Its data is deleted when the enclosing `short_lived_scratch` exits, or else on application exit.
    """
    parent = _scratch_parent(spark)
    manager = _scoped_scratch_dirs.get()
    temp_dir = (
        f"{parent}/{manager.new_name()}"
        if manager
        else files.create_temp_dir(spark, parent)
    )
    return f"{temp_dir}/{label}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all data that the current thread materialized within this context.

    Only Spark's ContextCleaner can free a checkpoint, so `materialize` writes Parquet here instead.
    """
    manager = files.TempDirManager(spark, _scratch_parent(spark))
    token = _scoped_scratch_dirs.set(manager)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        manager.remove_all_but(set())


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and truncate its lineage for reuse by downstream steps."""
    if rows not in _materialized:
        get_shared_dir(rows.sparkSession)
        rows = (
            materialize_as_parquet(rows, "rows")
            if _scoped_scratch_dirs.get()
            else rows.checkpoint()
        )
        _materialized.add(rows)
    return rows


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Materialize a DataFrame and collect named aggregates for driver-side control flow.

    An `Observation` would save a scan, but in Spark 4.1 it makes the session unserializable,
    along with any MLlib models trained afterwards.
    """
    rows = materialize(rows)
    return (
        rows,
        rows.agg(*(metric.alias(name) for name, metric in metrics.items())).collect()[
            0
        ],
    )


def materialize_as_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Materialize as Parquet: slower to write, but allows column pruning and row group skipping."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _scratch_parent(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark).rstrip('/')}/starshelf"
