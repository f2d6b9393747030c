"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there instead of being cached on executors, so losing an executor
only requires retrying its running tasks.
"""

import functools
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import Location

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_LOCAL_MASTER_PATTERN = re.compile(r"local(-cluster)?(\[.*\])?")
_lock = threading.Lock()

# Local properties of the running job. Spark propagates them to its child threads and streams.
_TARGET_PROPERTY = "holdfast.scratch.target"
_OWNER_PROPERTY = "holdfast.scratch.owner"

# The parent of each checkpoint directory set by this module, and the scratch paths per owner.
_parents: dict[str, str] = {}
_allocated_paths: dict[str, list[str]] = {}


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="holdfast-", ignore_cleanup_errors=True)


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, also used by Spark ML.

    Without that setting it lies under ``_scratch`` in the target that this thread's latest job was
    given. With neither, a single-machine session gets a temporary folder that lasts as long as
    the process. On a cluster that is an error, as executors could not share such a folder.
    """
    context = spark.sparkContext
    with _lock:
        current_dir = context.getCheckpointDir()
        if current_dir and current_dir not in _parents:
            return current_dir
        shared_dir = spark.conf.get(
            _CHECKPOINT_DIR_KEY, None
        ) or context.getLocalProperty(_TARGET_PROPERTY)
        if not shared_dir and not _LOCAL_MASTER_PATTERN.fullmatch(context.master):
            raise RuntimeError(
                f"Give a target, or set {_CHECKPOINT_DIR_KEY} to a folder that executors share"
            )
        parent_dir = shared_dir or _get_local_temp_dir().name
        if _parents.get(current_dir) != parent_dir:
            context.setCheckpointDir(parent_dir)
            _parents[context.getCheckpointDir()] = parent_dir
        return context.getCheckpointDir()


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{checkpoint_folder(spark)}/scratch-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Allocate a shared scratch path. It outlives the call, as lazy results may read from it."""
    path = _new_scratch_path(spark)
    _allocated_paths.get(
        spark.sparkContext.getLocalProperty(_OWNER_PROPERTY), []
    ).append(path)
    return path


def job_folder(spark: SparkSession, target: str | None) -> str:
    """Register and return the job's ``target``, or a new scratch directory if none is given."""
    spark.sparkContext.setLocalProperty(
        _TARGET_PROPERTY, f"{target}/_scratch" if target else None
    )
    return str(target) if target else scratch_folder(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write them to scratch Parquet and read them back.

    This truncates lineage like ``checkpoint()``, and also provides column pruning, predicate
    pushdown and accurate size statistics for join planning.
    """
    return _write_and_read(rows, scratch_folder(rows.sparkSession))


@contextmanager
def scratch_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit so long-running jobs do not leak files."""
    path = _new_scratch_path(rows.sparkSession)
    try:
        yield _write_and_read(rows, path)
    finally:
        Location(rows.sparkSession, path).delete()


@contextmanager
def scratch_checkpoint(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`scratch_copy`, but preserve partitioning and row order."""
    checkpoint_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    path = checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    try:
        yield checkpointed
    finally:
        Location(rows.sparkSession, path).delete()


@contextmanager
def tidy_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch directories on exit, leaving those of unrelated threads."""
    context = spark.sparkContext
    owner = uuid.uuid4().hex
    previous_owner, _allocated_paths[owner] = (
        context.getLocalProperty(_OWNER_PROPERTY),
        [],
    )
    context.setLocalProperty(_OWNER_PROPERTY, owner)
    try:
        yield
    finally:
        context.setLocalProperty(_OWNER_PROPERTY, previous_owner)
        for path in _allocated_paths.pop(owner):
            Location(spark, path).delete()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
