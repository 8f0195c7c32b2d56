"""Joining a small aggregate back onto row-level data.

The operators follow one pattern: aggregate the rows once into a small count
table, compute metrics on that table, then annotate rows by joining it back.
The count table is keyed by demographic groups and labels, so it stays small,
but a dataset with free-text values could make it grow. It is therefore
broadcast only after its size has been checked; above the limit the join
falls back to a shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupaudit.config import BROADCAST_MAX_BYTES


def checked_broadcast(small: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Return ``small`` marked for broadcast if its rows, written as JSON, take at most ``max_bytes``.

    The table is cached first so measuring it does not compute it twice; the
    measurement is one short job over an aggregate. Beyond the limit the plain
    table is returned and the join shuffles.
    """
    small = small.cache()
    held = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(small) if held <= max_bytes else small


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    For inputs an operator reads several times: the sampling steps (whose
    plans would otherwise repeat the whole upstream plan for every use), the
    scaled image features, the cases behind a summary. Executors hold nothing
    in memory for it afterwards. The lineage no longer reaches back to the
    scans, so a lost executor costs a re-read of the checkpoint, not a
    recomputation.
    """
    from groupaudit.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
