"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presstrace.files import SharedPath
from presstrace.session import temporary_settings

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Without this, even a tiny cached result keeps one partition per shuffle task, as does any output written from it.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A session on a single machine that names no folder gets a temporary one, which goes when the process ends.
    A cluster has to name one, because a folder on one machine is invisible to the others.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(
            f"{SharedPath(spark, configured_dir).uri()}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="presstrace-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the scratch directory to truncate lineage and avoid recomputation."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a private copy of ``rows`` for a ``with`` block. Partitions on a lost executor are recomputed.

    Spark can treat a cache as empty while another job populates or unpersists it. The copy is therefore materialised
    before use, and a unique no-op filter prevents it from being shared with an identical plan in another thread.
    """
    if rows.is_cached:
        yield rows
        return
    with temporary_settings(rows.sparkSession, _ADAPTIVE_CACHE_CONF):
        cached_df = rows.filter(F.lit(uuid.uuid4().hex).isNotNull()).persist()
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()
