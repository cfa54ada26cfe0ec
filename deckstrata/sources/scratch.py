"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are materialized there as Parquet. This truncates their lineage, protects
them from executor loss, and gives the optimizer accurate size statistics for the next step.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deckstrata.sources.filesystem import resolve_path
from deckstrata.sources.parquet import parquet_writer

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPED_MATERIALIZATIONS: ContextVar[list["Stored"]] = ContextVar("short_lived")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="deckstrata-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty, uniquely named directory that is deleted when the application exits."""
    scratch_dir = f"{get_shared_folder(spark)}/deckstrata-{uuid.uuid4().hex}"
    filesystem, path = resolve_path(spark, scratch_dir)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return scratch_dir


@dataclass(frozen=True)
class Stored:
    """A DataFrame materialized on shared storage, with the row counts observed during the write."""

    rows: DataFrame
    row_count: int
    marked_count: int
    _folder: str

    def release(self) -> None:
        """Delete the files to free storage early. The DataFrame cannot be read afterwards."""
        filesystem, path = resolve_path(self.rows.sparkSession, self._folder)
        filesystem.delete(path, True)


def store(
    rows: DataFrame, marked: Column | None = None, lasting: bool = False
) -> Stored:
    """Materialize rows in a new scratch directory, counting all rows and those matching ``marked``.

    If ``lasting`` is set, an enclosing ``short_lived_stores`` scope does not release the result.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_folder(spark)
    metrics = Observation()
    observed_df = rows.observe(
        metrics,
        F.count("*").alias("rows"),
        F.count_if(F.lit(False) if marked is None else marked).alias("marked"),
    )
    parquet_writer(observed_df).mode("append").save(scratch_dir)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir)
    stored = Stored(
        materialized_df, metrics.get["rows"], metrics.get["marked"], scratch_dir
    )
    if not lasting:
        _SCOPED_MATERIALIZATIONS.get([]).append(stored)
    return stored


@contextmanager
def short_lived_stores() -> Iterator[None]:
    """On exit, release the results that this thread materialized within the scope.

    Streams and long-running jobs need this to keep scratch data from accumulating.
    """
    materializations: list[Stored] = []
    token = _SCOPED_MATERIALIZATIONS.set(materializations)
    try:
        yield
    finally:
        _SCOPED_MATERIALIZATIONS.reset(token)
        for stored in materializations:
            stored.release()
