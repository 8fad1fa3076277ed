"""Saving intermediate results where every executor can read them, and naming columns beside a table's own."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from the shared checkpoint folder.

    The folder is the session's ``spark.checkpoint.dir``.  A local session
    without one gets a new temporary folder; on a cluster that would be
    unreadable for the other machines, so the setting is required there.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = context.getConf().get("spark.checkpoint.dir")
        if not folder:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name`` after as many underscores as it takes for the table to have no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
