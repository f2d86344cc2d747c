"""Secrets in texts, told apart by who else has them.

A credential that many owners' documents repeat is an example copied from a
manual; one that only a single owner has may well be live. Every text is searched
for credentials, their digests are counted over the whole corpus by document and
by owner, and each find is then marked as shared or as exposed.

Kinds: ``assign`` (a value given to a name such as password or token), ``access``
(cloud access key ids), ``hex`` (long hexadecimal strings), and, beyond those,
``issued`` (tokens with a provider's own prefix) and ``private`` (private keys).
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocohort.llm.common import documents, map_batches, marked, staged
from velocohort.operators.joins import hot_keys, lookup_join

#: Pattern, group that holds the secret, and the least length of that group.
KINDS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
    "issued": (
        re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}|sk_live_[A-Za-z0-9]{16,}"),
        0,
        1,
    ),
    "private": (re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"), 0, 1),
}
BASE_KINDS = ("assign", "access", "hex")
#: A secret found with this many owners or more is a copied example.
SHARED_OWNERS = 3
SPAN = "struct<kind:string,start:long,end:long,from:long,secret:string>"


def find(text: str) -> list[dict]:
    """All finds in a text by start, then by kind: the match's span, where the secret in it starts, and its digest."""
    spans = []
    for rank, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                digest = hashlib.sha256(m[group].encode("utf-8", "replace")).hexdigest()
                spans.append((m.start(), rank, {"kind": kind, "start": m.start(), "end": m.end(), "from": m.start(group), "secret": digest}))
    return [s for *_, s in sorted(spans, key=lambda s: s[:2])]


def merged(spans) -> list[list[int]]:
    """Spans (start, end) in order, those that overlap joined into one."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def scan(docs: DataFrame, owner: str = "source") -> DataFrame:
    """doc_id, owner and the array of finds for every row of ``docs``."""

    def make():
        return lambda batch: {
            "doc_id": batch["doc_id"],
            "owner": batch["owner"],
            "spans": [find(t) for t in batch["text"].to_pylist()],
        }

    rows = documents(docs, F.col(owner).cast("string").alias("owner"))
    return map_batches(rows, make, f"doc_id long, owner string, spans array<{SPAN}>")


def ownership(finds: DataFrame) -> DataFrame:
    """For each secret in ``finds`` (secret, doc_id, owner): n_documents and n_owners that have it.

    A missing owner counts as one more owner.
    """
    by_owner = finds.select("secret", "doc_id", "owner").distinct().groupBy("secret", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("secret").agg(F.sum("n").alias("n_documents"), F.count("*").alias("n_owners"))


def judged(scanned: DataFrame) -> DataFrame:
    """One row per find of ``scanned``, with n_documents, n_owners and ``exposed`` (too few owners for an example)."""
    finds = scanned.select("doc_id", "owner", F.explode("spans").alias("span")).select("doc_id", "owner", "span.*")
    found = lookup_join(finds, ownership(finds), "secret", hot=hot_keys(finds, "secret", 0.01))
    return found.withColumn("exposed", F.col("n_owners") < SHARED_OWNERS)


def _of_kinds(kinds) -> F.Column:
    return F.filter("spans", lambda s: s.kind.isin(*kinds))


def _joined(kinds=tuple(KINDS)) -> F.Column:
    spans = _of_kinds(kinds)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def report(docs: DataFrame, owner: str = "source") -> DataFrame:
    """Counts, spans and exposure of secrets for every row of ``docs``.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the spans of
    these three kinds), spans (all, as kind:start:end in code points), n_exposed and
    n_shared. Texts that are missing or empty have no finds; rows without an id get
    no exposure counts (null), as finds are counted by id.
    """
    scanned = staged(scan(docs, owner), "secrets")
    verdicts = judged(scanned).groupBy("doc_id").agg(
        F.count_if("exposed").alias("n_exposed"), F.count_if(~F.col("exposed")).alias("n_shared")
    )
    counts = [F.size(_of_kinds((k,))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    rows = scanned.select("doc_id", *counts, F.sha2(_joined(BASE_KINDS), 256).alias("base_sha256"), _joined().alias("spans"))
    none = F.when(F.col("doc_id").isNotNull(), F.lit(0))
    return rows.join(verdicts, "doc_id", "left").withColumns(
        {c: F.coalesce(c, none) for c in ("n_exposed", "n_shared")}
    )


def masked(docs: DataFrame, owner: str = "source", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every exposed secret replaced by ``mask``; copied examples stay as they are.

    Only the secret itself is replaced, not the name it is given to. All rows and
    all other columns stay. Rows without an id are told apart by a hash of their text;
    only a span that holds a secret in a row's own text is replaced.
    """
    keyed = docs.withColumn("__key", F.coalesce("doc_id", F.xxhash64("text")))
    scanned = staged(scan(keyed.withColumn("doc_id", F.col("__key")), owner), "secrets")
    exposed = (
        judged(scanned)
        .where("exposed")
        .groupBy(F.col("doc_id").alias("__key"))
        .agg(F.collect_set("secret").alias("__secrets"))
    )
    exposed = staged(exposed, "exposed")

    def replace(batches):
        for batch in batches:
            at, texts = batch.schema.get_field_index("text"), []
            for text, secrets in zip(batch["text"].to_pylist(), batch["__secrets"].to_pylist(), strict=True):
                parts, end = [], 0
                for start, stop in merged((s["from"], s["end"]) for s in find(text or "") if s["secret"] in secrets):
                    parts += [text[end:start], mask]
                    end = stop
                texts.append(text if text is None else "".join(parts) + text[end:])
            done = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield done.drop_columns(["__secrets"])

    rows = marked(keyed, exposed, "__key")
    rest = rows.where("__maybe").select(keyed.columns)
    changed = rest.join(exposed, "__key").select(*docs.columns, "__secrets").mapInArrow(replace, docs.schema)
    same = rest.join(exposed, "__key", "left_anti").select(docs.columns)
    return rows.where("not __maybe").select(docs.columns).unionByName(same).unionByName(changed)
