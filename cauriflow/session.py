"""Spark session setup and recommended configuration for these jobs."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_SPLIT_TARGET = "spark.sql.files.minPartitionNum"
_split_ref_counts: WeakKeyDictionary[SparkSession, int] = WeakKeyDictionary()
_split_lock = threading.Lock()


def get_session(
    app_name: str = "cauriflow", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Job results never depend on these settings."""
    merged_settings = RECOMMENDED_SETTINGS | (settings or {})
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def parallelism(spark: SparkSession) -> int:
    """Return the partition count to use where Spark cannot adapt it: one per cluster core.

    With dynamic allocation, few executors may be running yet, so the minimum is 200.
    """
    is_dynamic = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return max(spark.sparkContext.defaultParallelism, 200 if is_dynamic else 1)


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Keep input splits consistent across scans of the same files, even as the cluster scales.

    Unless `spark.sql.files.minPartitionNum` is set, Spark targets one split per available core.
    """
    with _split_lock:
        manages_conf = (
            spark in _split_ref_counts or spark.conf.get(_SPLIT_TARGET, None) is None
        )
        if manages_conf and spark not in _split_ref_counts:
            spark.conf.set(_SPLIT_TARGET, parallelism(spark))
        if manages_conf:
            _split_ref_counts[spark] = _split_ref_counts.get(spark, 0) + 1
    try:
        yield
    finally:
        with _split_lock:
            if manages_conf and (remaining_refs := _split_ref_counts.pop(spark) - 1):
                _split_ref_counts[spark] = remaining_refs
            elif manages_conf:
                spark.conf.unset(_SPLIT_TARGET)
