"""A many-to-one lookup join that survives one key holding a third of the rows.

A plain shuffle join sends every row of a key to one task, so a shared
walk-up account (or the NULL rider) becomes one straggler. Here the few keys
that hold a large share of the big side are found first (a partial-combined
count, so cheap; or counts that an earlier aggregate took along). Each hot key gets a number of salt buckets proportional to
its row count, so every bucket carries about one average partition's worth of
rows; its lookup row is replicated once per bucket and its big-side rows are
spread over the buckets by a hash of the row. NULL keys never match, so they
are only spread, never replicated. All other keys join as usual on bucket 0.
Salts come from row content, not from ``rand()``, so a retried task rebuilds
exactly the same buckets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SALT, _BUCKETS = "__salt", "__buckets"


@dataclass(frozen=True)
class HotKeys:
    """Salt buckets per hot key (and for the NULL key); empty when nothing is hot."""

    salts: dict = field(default_factory=dict)
    null_salts: int = 1

    def __bool__(self) -> bool:
        return bool(self.salts) or self.null_salts > 1


def hot_keys(df: DataFrame, key: str, min_share: float = 0.001, partitions: int | None = None) -> HotKeys:
    """Keys holding at least ``min_share`` of the rows of ``df``, with their salt counts."""
    return hot_counts(df.groupBy(key).count(), key, "count", min_share, partitions)


def hot_counts(counts: DataFrame, key: str, n: str, min_share: float = 0.001, partitions: int | None = None) -> HotKeys:
    """As :func:`hot_keys`, from the number of rows ``n`` of every key, where an aggregate took it along.

    At most ``1 / min_share`` keys can qualify, which bounds what reaches the
    driver and what gets replicated. ``partitions`` (default: the session's
    shuffle partitions) sets the target rows per salt bucket.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    parts = partitions or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = counts.agg(F.sum(n)).first()[0] or 0
    per_bucket = max(1, total // parts)
    rows = counts.where(F.col(n) >= max(1, math.ceil(total * min_share))).select(key, n).collect()
    salts = {k: min(parts, math.ceil(size / per_bucket)) for k, size in rows}
    return HotKeys({k: s for k, s in salts.items() if k is not None and s > 1}, salts.get(None, 1))


def spread_nulls(spark: SparkSession) -> HotKeys:
    """Only rows without a key are spread, over all shuffle partitions; needs no look at the data."""
    return HotKeys(null_salts=int(spark.conf.get("spark.sql.shuffle.partitions")))


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """``big`` joined to ``lookup`` (unique per ``key``) on plain equality of ``key``.

    NULL keys never match. ``hot`` (see :func:`hot_keys`) spreads heavy keys.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports 'left' and 'inner'")
    if not hot:
        return big.join(lookup, key, how)
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    buckets = F.when(F.col(key).isNull(), F.lit(hot.null_salts)).otherwise(F.col(_BUCKETS))
    big_s = _with_buckets(big, key, hot).withColumn(_SALT, F.pmod(row_hash, buckets).cast("int"))
    lookup_s = _with_buckets(lookup, key, hot).withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.col(_BUCKETS) - 1)))
    return big_s.drop(_BUCKETS).join(lookup_s.drop(_BUCKETS), [key, _SALT], how).drop(_SALT)


def _with_buckets(df: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    """``df`` with the number of salt buckets of its key; the table of hot keys is small by definition."""
    if not hot.salts:
        return df.withColumn(_BUCKETS, F.lit(1))
    pairs = F.create_map(*[F.lit(x) for kv in hot.salts.items() for x in kv])
    table = df.sparkSession.range(1).select(F.explode(pairs).alias(key, _BUCKETS))
    return df.join(F.broadcast(table), key, "left").withColumn(_BUCKETS, F.coalesce(_BUCKETS, F.lit(1)))
