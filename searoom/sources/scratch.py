"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from searoom.sources.files import ManagedDirectory

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_dirs: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "made_in_scope", default=None
)
_codec: ContextVar[str | None] = ContextVar("codec", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="searoom-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory, deleted when the ``scratch_scope`` or application exits."""
    return _create_managed_dir(spark, purpose).path


def _create_managed_dir(spark: SparkSession, purpose: str) -> ManagedDirectory:
    folder = ManagedDirectory(
        spark, f"{get_checkpoint_dir(spark)}/searoom-{purpose}-{uuid.uuid4().hex}"
    )
    scope = _scoped_dirs.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder


def materialize(
    frame: DataFrame,
    purpose: str,
    codec: str | None = None,
    options: Mapping | None = None,
) -> DataFrame:
    """Materialize a DataFrame for reuse or to truncate its lineage.

    Uses Parquet rather than an RDD checkpoint, so reads get column pruning and predicate pushdown,
    and Spark picks join strategies from the actual table size. Large tables may benefit from a
    higher-compression ``codec`` or other Parquet writer ``options``.
    """
    return _write_table(
        frame, create_scratch_dir(frame.sparkSession, purpose), codec, options
    )


class RollingTable:
    """Materialized state for an iterative algorithm, with at most two versions on disk."""

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._folder: ManagedDirectory | None = None

    def replace(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame``, which may read the previous version, then delete that version."""
        previous_dir, self._folder = self._folder, _create_managed_dir(
            frame.sparkSession, self._purpose
        )
        materialized_df = _write_table(frame, self._folder.path)
        if previous_dir:
            previous_dir.remove()
        return materialized_df


def materialize_steps(
    spark: SparkSession, steps: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the DataFrame returned by ``steps`` and clean up its intermediate files.

    Scratch tables are deleted on exit. Shuffle files are deleted as soon as each table is written,
    instead of at the next garbage collection. All tables use Zstandard, which compresses text much
    better than Spark's default codec.
    """
    folder = create_scratch_dir(spark, purpose)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    token = _codec.set("zstd")
    try:
        with scratch_scope():
            return _write_table(steps(), folder)
    finally:
        _codec.reset(token)
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def _write_table(
    frame: DataFrame,
    folder: str,
    codec: str | None = None,
    options: Mapping | None = None,
) -> DataFrame:
    writer = frame.write.options(**(options or {}))
    writer.parquet(f"{folder}/table", compression=codec or _codec.get())
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/table")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, to bound disk usage in long-running jobs."""
    created_dirs: list[ManagedDirectory] = []
    token = _scoped_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for folder in created_dirs:
            folder.remove()
