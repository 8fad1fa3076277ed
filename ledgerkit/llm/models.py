"""What Python workers hold in memory: models between tasks, and batches of texts."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable

from pyspark.sql import SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_kept: dict[Hashable, object] = {}


def kept(key: Hashable, build: Callable[[], object]):
    """The model of ``key``, built when first asked for.

    A worker serves many stages and holds one model at a time, so that a
    vocabulary does not stay in memory while other operators run.
    """
    if key not in _kept:
        _kept.clear()
        gc.collect()
        _kept[key] = build()
    return _kept[key]


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in batches of about 4 MB.

    An operator holds a batch several times over: the texts, what it makes of
    them, and the copies on their way.  The session keeps this setting; one
    that it already has stays.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")
