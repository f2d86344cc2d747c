"""Near-duplicate embeddings: an exact join of all vectors within a cosine of each other.

Only vectors with equal labels are compared. On the unit sphere a cosine of 0.93 or
more is a distance of at most 0.374. Each label's vectors are dealt to the nearest
of a few pivots. By the triangle inequality, a vector can have a neighbour in another
pivot's cell only if it is at most twice that distance farther from that pivot than
from its own; it then visits that cell too. So each cell is joined on its own and no
pair is missed. Equal vectors are joined once and counted as often as they occur.

Where vectors are spread evenly over many dimensions, all distances are much alike
and nearly every vector visits every cell; the join stays exact, but its work then
grows with the square of a label's vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocohort.llm.common import components, map_batches, staged

COSINE = 0.93
#: Vectors that a cell should hold, and pivots at most; larger cells are joined in blocks.
CELL, PIVOTS = 4096, 1024


def _unit(column: pa.Array) -> np.ndarray:
    """Rows of unit length in double precision, from lists of equal length."""
    x = np.array(column.to_pylist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _pivots(points: DataFrame, cell: int) -> dict:
    """Unit pivots by (label, dimensions), chosen by hash; about one for each ``cell`` vectors, ``PIVOTS`` in all."""
    total = max(1, points.count())
    share = min(1 / cell, PIVOTS / 2 / total)
    chosen = points.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < share * (1 << 30)).limit(PIVOTS).collect()
    found: dict = {}
    for r in sorted(chosen, key=lambda r: r.vec_id):
        found.setdefault((r.label, len(r.embedding)), []).append(r.embedding)
    return {k: _unit(pa.array(v)) for k, v in found.items()}


def _visits(points: DataFrame, pivots: dict, reach: float) -> DataFrame:
    """Every vector once for its own cell (home) and once for each other cell it must visit."""
    shared = points.sparkSession.sparkContext.broadcast(pivots)

    def make():
        def step(batch):
            out = {c: [] for c in ("label", "size", "cell", "home", "vec_id", "copies", "unit")}
            rows = zip(*[batch[c].to_pylist() for c in ("label", "vec_id", "copies", "embedding")], strict=True)
            for label, vec_id, copies, embedding in rows:
                unit = _unit(pa.array([embedding]))[0]
                centres = shared.value.get((label, len(embedding)))
                if centres is None:
                    cells, own = [0], 0
                else:
                    distance = np.sqrt(np.maximum(0, 2 - 2 * centres @ unit))
                    own = int(distance.argmin())
                    cells = np.flatnonzero(distance <= distance[own] + 2 * reach + 1e-9).tolist()
                for cell in cells:
                    for column, value in zip(out.values(), (label, len(embedding), cell, cell == own, vec_id, copies, unit.tobytes()), strict=True):
                        column.append(value)
            return out

        return step

    return map_batches(points, make, "label string, size int, cell int, home boolean, vec_id long, copies long, unit binary")


def _joined(cosine: float):
    def join(part: pa.Table) -> pa.Table:
        """Links of the home vectors of one block with the members of another, and their connected parts."""
        ids, copies = part["vec_id"].to_numpy(), part["copies"].to_numpy()
        x = np.frombuffer(b"".join(part["unit"].to_pylist()), np.float64).reshape(len(ids), -1)
        home = np.flatnonzero(part["as_home"].to_numpy(zero_copy_only=False))
        member = np.flatnonzero(~part["as_home"].to_numpy(zero_copy_only=False))
        names, at = np.unique(ids, return_inverse=True)
        links, root = np.zeros(len(names), np.int64), np.arange(len(names))
        for i in range(0, len(home), 512):
            rows = home[i : i + 512]
            a, b = np.nonzero(x[rows] @ x[member].T >= cosine)
            a, b = rows[a], member[b]
            other = ids[a] != ids[b]
            a, b = a[other], b[other]
            np.add.at(links, at[a], copies[b])
            # Each pass takes the smaller root of every link; chains shorten until none differs.
            a, b = at[a], at[b]
            while len(a) and (differ := root[a] != root[b]).any():
                low, high = np.minimum(root[a], root[b])[differ], np.maximum(root[a], root[b])[differ]
                np.minimum.at(root, high, low)
                while (root[root] != root).any():
                    root = root[root]
        touched = (links > 0) | (root != np.arange(len(names)))
        return pa.table({"vec_id": names[touched], "links": links[touched], "root": names[root[touched]]})

    return join


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, cell: int = CELL) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Vectors without a label, missing or all-zero vectors, and those with missing or
    non-finite components link with nothing, nor do vectors of different lengths.
    component_id is the smallest vec_id reachable through links; that vector is kept.
    Rows that repeat a vec_id count as further vectors.
    """
    rows = vectors.select("vec_id", "embedding", F.col("label").cast("string").alias("label"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)
    points = rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    points = staged(points, "vectors")
    reach = float(np.sqrt(2 - 2 * cosine))
    visits = staged(_visits(points, _pivots(points, cell), reach), "visits")
    key = ["label", "size", "cell"]
    sizes = visits.groupBy(*key).agg(
        F.ceil(F.count_if("home") / cell).cast("int").alias("home_blocks"), F.ceil(F.count("*") / cell).cast("int").alias("blocks")
    )
    dealt = visits.join(sizes, key)

    def block(n: str):
        return F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")

    def each(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    content = [*key, "vec_id", "copies", "unit"]
    homes = dealt.where("home").select(*content, block("home_blocks").alias("i"), each("blocks").alias("j"), F.lit(True).alias("as_home"))
    members = dealt.where("home_blocks > 0").select(*content, each("home_blocks").alias("i"), block("blocks").alias("j"), F.lit(False).alias("as_home"))
    found = homes.unionByName(members).groupBy(*key, "i", "j").applyInArrow(_joined(cosine), "vec_id long, links long, root long")
    found = staged(found, "vector-links")
    roots = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec_id")
    linked = (
        points.join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
        .join(roots, "vec_id", "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
    )
    joined = rows.where(usable).join(linked, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
