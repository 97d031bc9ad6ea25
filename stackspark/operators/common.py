"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame


def fail_if_any(df: DataFrame, message: str) -> None:
    """Raise when ``df`` has any row; the first offending row is shown in the message."""
    first = df.take(1)
    if first:
        raise ValueError(f"{message}: {first[0].asDict()}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the session's shared checkpoint folder and read it back.

    Used where one intermediate feeds several branches of a plan: it is computed
    once, in one job, and its lineage is cut, so a lost executor re-reads the
    written table instead of recomputing it.  Reading back keeps column pruning
    and filter pushdown for every consumer.
    """
    from stackspark.session import new_output_dir

    path = new_output_dir(df.sparkSession, "materialized")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
