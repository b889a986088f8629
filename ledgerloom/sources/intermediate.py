"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerloom.session import checkpoint_dir


def new_folder(df: DataFrame, name: str) -> str:
    """A path under the session's checkpoint folder that nothing else uses."""
    return f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps start from the files: a lost executor costs no recomputation,
    and values that depend on how rows were dealt to tasks stay as written.
    The files remain in the checkpoint folder, which its owner empties.
    """
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
