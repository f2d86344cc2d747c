"""Batch-keyed partial tables and outputs: the state behind the streaming jobs.

Partials: each micro-batch writes its own compact aggregates (per rider
first-seen minimum, rider-day spans) under ``batch=K``. A replayed
batch overwrites exactly the same folder, so nothing is counted twice;
readers fold the partials of the buckets they need (min/max are associative).

Output tables are stored in the same way: a batch writes only the rows it
changed, one for each key, and readers take each key's row from the last
batch that wrote it. No stored file is ever replaced but by a replay of its own
batch, so a stop at any point loses nothing.

Files hold their rows in order of rider bucket or, for summary rows, of filed day, so Parquet
skips those of other buckets and days. A folder for each of them would give every batch as many
small files as it has days or buckets, which take longer to commit and list than to fill.

A run removes what it wrote itself once two later compactions cover it (see
:class:`Superseded`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocohort.sources import files
from velocohort.sources.schemas import PARTITION_COL
from velocohort.sources.tables import empty, rebalanced

BUCKET = "ubucket"
BATCH = "batch"


def bucket_of(user_col: str = "user_id", buckets: int = 64):
    """Rider bucket: a stable hash of the id (the NULL rider has a bucket too)."""
    return F.pmod(F.xxhash64(F.col(user_col)), F.lit(buckets)).cast("int")


def write_partial(df: DataFrame, root: str, batch_id: int, buckets: int, fmt: str = "parquet") -> None:
    """Write one batch's rows of riders to ``batch=K``, in order of rider bucket (idempotent per batch)."""
    _write(df.withColumn(BUCKET, bucket_of("user_id", buckets)), batch_folder(root, batch_id), BUCKET, fmt)


def write_by_day(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one batch's summary rows to ``batch=K``, in order of filed day (idempotent per batch)."""
    _write(df, batch_folder(root, batch_id), PARTITION_COL, fmt)


def batch_folder(root: str, batch_id: int) -> str:
    """Where one batch writes its rows of the table ``root``."""
    return files.join(root, f"{BATCH}={int(batch_id)}")


def _write(df: DataFrame, folder: str, by: str, fmt: str) -> None:
    rebalanced(df, by).sortWithinPartitions(by).write.mode("overwrite").format(fmt).save(folder)


def _full(schema: T.StructType, by: str) -> T.StructType:
    bucket = [T.StructField(BUCKET, T.IntegerType())] if by == BUCKET else []
    return T.StructType([*schema.fields, *bucket, T.StructField(BATCH, T.LongType())])


def compacted_root(root: str) -> str:
    """Folder holding the compacted versions of a partial table."""
    return root.rstrip("/") + "-compacted"


def compacted_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch numbers ``K`` of complete compactions (``upto=K`` folders with ``_SUCCESS``)."""
    base = compacted_root(root)
    out = []
    for name in files.child_dirs(spark, base):
        if name.startswith("upto=") and files.exists(spark, files.join(base, name, "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_partials(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    fmt: str = "parquet",
    touched: list | None = None,
    before: int | None = None,
    by: str = BUCKET,
) -> DataFrame:
    """Partial rows of every batch (or of batches below ``before``), optionally of the ``touched`` buckets only.

    ``by`` is the column that orders the table: the bucket or, for summary rows, the day.
    The newest complete compaction that covers only batches in range replaces
    the batch partials it folded; later batches are read as they are.
    """
    full = _full(schema, by)
    bases = [k for k in compacted_versions(spark, root) if before is None or k < before]
    parts = []
    upto = None
    if bases:
        upto = bases[-1]
        parts.append(
            spark.read.schema(full).format(fmt).load(files.join(compacted_root(root), f"upto={upto}"))
            .select(*full.fieldNames())
        )
    if files.exists(spark, root):
        df = spark.read.schema(full).format(fmt).load(root).select(*full.fieldNames())
        if upto is not None:
            df = df.where(F.col(BATCH) > F.lit(upto))
        if before is not None:
            df = df.where(F.col(BATCH) < F.lit(int(before)))
        parts.append(df)
    if not parts:
        return empty(spark, full)
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if touched is not None:
        out = out.where(F.col(by).isin(touched))
    return out


def read_batch(spark: SparkSession, root: str, schema: T.StructType, batch_id: int, fmt: str = "parquet", by: str = BUCKET) -> DataFrame:
    """What one batch wrote to ``root``."""
    full, path = _full(schema, by), batch_folder(root, batch_id)
    if not files.exists(spark, path):
        return empty(spark, full)
    return spark.read.schema(full).format(fmt).option("basePath", root).load(path).select(*full.fieldNames())


def compact(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    fold,
    upto: int,
    fmt: str = "parquet",
    by: str = BUCKET,
) -> None:
    """Fold all partials of batches up to ``upto`` into a new complete version ``upto=K``.

    ``fold`` aggregates a partial frame (which keeps its column ``by``) by the
    table's key. Nothing is removed here: readers simply stop reading the folded
    batch partials. After a replay the version exists already and stays as it is.
    """
    if upto in compacted_versions(spark, root):
        return
    folded = fold(read_partials(spark, root, schema, fmt, before=upto + 1, by=by))
    rows = folded.withColumn(BATCH, F.lit(int(upto)).cast("long")).select(*_full(schema, by).fieldNames())
    _write(rows, files.join(compacted_root(root), f"upto={upto}"), by, fmt)


class Superseded:
    """Remembers the folders that one run creates, and removes those that no reader needs any more.

    After compaction ``K`` the one before it, ``P``, is still needed: batch ``K`` may be
    replayed, and running readers may have chosen ``P``. Batches up to ``P`` and compactions
    older than ``P`` are not. Folders that were there before this run are never removed.
    """

    def __init__(self) -> None:
        self.batches: dict[str, dict[int, str]] = {}
        self.compactions: dict[str, dict[int, str]] = {}

    def _note(self, spark: SparkSession, made: dict, root: str, number: int, path: str) -> None:
        if not files.exists(spark, path):
            made.setdefault(root, {})[number] = path

    def will_write(self, spark: SparkSession, root: str, batch_id: int) -> None:
        """Call before batch ``batch_id`` is written to ``root``."""
        self._note(spark, self.batches, root, batch_id, batch_folder(root, batch_id))

    def will_compact(self, spark: SparkSession, root: str, upto: int) -> None:
        """Call before ``root`` is compacted up to ``upto``."""
        self._note(spark, self.compactions, root, upto, files.join(compacted_root(root), f"upto={upto}"))

    def clear(self, spark: SparkSession, root: str) -> None:
        """Remove this run's folders of ``root`` that the last two compactions make useless."""
        versions = compacted_versions(spark, root)
        if len(versions) < 2:
            return
        previous = versions[-2]
        for made, last in ((self.batches, previous), (self.compactions, previous - 1)):
            own = made.get(root, {})
            for number in [n for n in own if n <= last]:
                files.remove_own(spark, own.pop(number))


def newest(rows: DataFrame, key: list[str]) -> DataFrame:
    """Of the ``rows`` of an output table, the one that the last batch wrote for each ``key`` (NULL equals NULL)."""
    rest = [c for c in rows.columns if c not in (*key, BATCH)]
    return rows.groupBy(*key).agg(*[F.max_by(c, BATCH).alias(c) for c in rest], F.max(BATCH).alias(BATCH))


def read_table(
    spark: SparkSession, root: str, schema: T.StructType, key: list[str], fmt: str = "parquet", by: str = BUCKET
) -> DataFrame:
    """An output table as it stands after its last batch."""
    rows = read_partials(spark, root, schema, fmt, by=by).select(*schema.fieldNames(), BATCH)
    return newest(rows, key).select(*schema.fieldNames())
