"""Helpers shared by the corpus operations: staged tables, per-task mapping, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from velocohort.plans.layout import shared_work_dir

#: Documents turned into Python objects at a time inside a task.
ROWS_AT_A_TIME = 256


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the cluster's shared folder and read back.

    Used where a result is read more than once: later steps neither recompute
    it nor depend on the executors that made it.
    """
    spark = df.sparkSession
    path = shared_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, make: Callable, schema: str, rows: int = ROWS_AT_A_TIME) -> DataFrame:
    """Map ``df`` through Python a few rows at a time.

    ``make()`` runs once per task and returns a function from an Arrow record
    batch of at most ``rows`` rows to a dictionary of output columns.
    """
    fields = T.StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out_schema, step = to_arrow_schema(fields), make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield pa.RecordBatch.from_pydict(step(batch.slice(start, rows)), schema=out_schema)

    return df.mapInArrow(run, fields)


def documents(docs: DataFrame, *extra: str) -> DataFrame:
    """The id and whole text of every document (a missing text is empty), plus ``extra`` columns."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *extra)


#: Size of the bitmaps of :func:`marked`: 4 MB at most, in rows of 4 KB.
BITS = 1 << 25


def marked(rows: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """``rows`` with a column ``__maybe``: false where ``key`` is surely not among those of ``chosen``.

    Reads a bitmap of hashed keys whose size is fixed, so it is always small enough
    to broadcast. Only the rows that may match need a join, and so a shuffle.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(BITS)) + 1
    bits = chosen.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("__bucket"))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("__bits"))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("__bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    joined = rows.join(F.broadcast(bits), F.bitmap_bucket_number(slot) == F.col("__bucket"), "left")
    return joined.select(*rows.columns, found.alias("__maybe"))


def _told_apart(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with a column ``__row`` that differs for all rows with an id, and one row of those equal in id and text.

    It is a hash of id and text for the ids in ``repeated``, and else the doc_id.
    """
    rows = marked(docs, repeated, "doc_id")
    maybe = rows.where("__maybe").select(docs.columns)
    single = rows.where("not __maybe").select(docs.columns).unionByName(maybe.join(repeated, "doc_id", "left_anti").select(docs.columns))
    several = maybe.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return single.withColumn("__row", F.col("doc_id")).unionByName(several.withColumn("__row", F.xxhash64("doc_id", "text")))


def one_of_each(docs: DataFrame, groups: Callable[[DataFrame], DataFrame], group: str) -> DataFrame:
    """``docs`` with the row of the smallest doc_id of each group, all columns unchanged; rows without an id all stay.

    ``groups`` maps documents to rows of doc_id, kept and the column ``group``. Where
    an id repeats, each of its texts is passed under a number of its own, so that
    every row is judged by its own text.
    """
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = staged(repeated, "repeated")
    if repeated.isEmpty():
        rows = docs.withColumn("__row", F.col("doc_id"))
        dropped = groups(docs).where("not kept and doc_id is not null").select(F.col("doc_id").alias("__row"))
    else:
        rows = _told_apart(docs, repeated)
        found = groups(rows.select(F.col("__row").alias("doc_id"), "text")).where("doc_id is not null")
        found = staged(found.select(F.col("doc_id").alias("__row"), F.col(group).alias("group")), "groups")
        least = found.join(rows.select("__row", "doc_id"), "__row").groupBy("group").agg(F.min(F.struct("doc_id", "__row")).alias("least"))
        dropped = found.join(least.select("least.__row"), "__row", "left_anti").select("__row")
    dropped = staged(dropped, "dropped")
    rows = marked(rows, dropped, "__row")
    rest = rows.where("__maybe").join(dropped, "__row", "left_anti").select(docs.columns)
    return rows.where("not __maybe").select(docs.columns).unionByName(rest)


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected ``links`` (a, b): rows (node, root), root the smallest node.

    Every node is moved towards the smallest node it can see, first among its
    larger and then among its smaller neighbours, until nothing changes. The
    number of passes grows with the logarithm of the longest chain, and each
    pass holds no more rows than there are links. Loops (a = b) are ignored.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = staged(smaller.union(least).distinct(), "links")
