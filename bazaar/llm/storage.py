"""Cut lineage at results that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bazaar.plans.storage import shared_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    The folder is the session's ``spark.checkpoint.dir``; a session on one machine may leave it unset and then
    uses its warehouse folder.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_root(df.sparkSession)}/checkpoints")
    return df.checkpoint()
