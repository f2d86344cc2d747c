"""Token counts without tokenising whole texts.

The model never merges across a space, so a text's count is the sum over its
words. Words are looked up in two tiers inside the task that reads the text: a
small table of the corpus's frequent words, built once and sent to every task, and
a cache of the words that this task has met, which the tokenizer fills on a miss.
Words are never shuffled; only each task's short list of frequent ones is.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocohort.llm.common import documents, map_batches

#: A word is frequent when it makes up this share of all words; so the table has at most 20,000 rows.
FREQUENT = 1 / 20_000
REMEMBERED = 400_000


def words(text: str) -> list[str] | None:
    """The parts of ``text`` whose counts add up, or None where spaces run together.

    Each part stands for itself with a space before it, except those that begin
    with a line break, which have none.
    """
    text = " " + text.replace("▁", " ")
    if "  " in text or " \n" in text:
        return None
    return text[1:].replace("\n", " \n").split(" ")


class Lengths(dict):
    """Word to number of tokens; the tokenizer answers for words not yet known."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent, self.tokenizer = frequent, sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
            self.update(self.frequent)
        # The tokenizer puts a space before the word; a lone space is one token.
        n = len(self.tokenizer.encode(word)) - word.startswith("\n") if word else 1
        self[word] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        parts = words(text)
        return len(self.tokenizer.encode(text)) if parts is None else sum(map(self.__getitem__, parts))


def frequent_words(docs: DataFrame, share: float = FREQUENT) -> list[str]:
    """Words that make up at least ``share`` of the words of all documents.

    A word that is frequent in the corpus is frequent in some task's part of it, so
    each task reports only its own frequent words, 1 / ``share`` at most.
    """

    def frequent(batches):
        seen, total = Counter(), 0
        for batch in batches:
            for text in batch["text"]:
                parts = words(text.as_py()) or ()
                seen.update(parts)
                total += len(parts)
            if len(seen) > 20 / share:
                seen = Counter({w: n for w, n in seen.items() if n >= share * total / 2})
        found = [(w, n) for w, n in seen.items() if n >= share * total]
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in found], pa.string()), "n": pa.array([n for _, n in found], pa.int64())})

    found = documents(docs).select("text").mapInArrow(frequent, "word string, n long")
    counts = found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(int(1 / share))
    return [r.word for r in counts.collect()]


def token_counts(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit for every row of ``docs``.

    ``model`` holds a sentencepiece model. A missing text counts as empty: 0 bytes, 0 tokens.
    """
    lengths = Lengths(model, {})
    shared = docs.sparkSession.sparkContext.broadcast((model, {w: lengths[w] for w in frequent_words(docs)}))

    def make():
        known = Lengths(*shared.value)
        return lambda batch: {"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": [known.count(t) for t in batch["text"].to_pylist()]}

    rows = documents(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    counted = map_batches(rows, make, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
