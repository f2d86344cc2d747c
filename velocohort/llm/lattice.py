"""Sub-word encoding as a shortest path through weighted transducers.

Three transducers are compiled from a sentencepiece model: the normaliser (a space
in front, spaces become the visible mark), the pieces (a tree of characters whose
leaves give piece ids), and the byte fallback (a character outside the vocabulary as its
UTF-8 bytes). A text composed with them is a lattice over its characters.

The model was trained by merging pairs, cheapest first. A step from one piece to the next
costs nothing where these merges would have kept the two apart, and is barred (infinitely
dear) elsewhere. In the (min, +) semiring one path of finite cost is left, and its ids are
those of the sentencepiece library. No piece spans a space or a line break, so paths are
found word by word and remembered. Decoding runs the transducers backwards.
"""

from __future__ import annotations

from itertools import chain, pairwise

import sentencepiece
from pyspark.sql import DataFrame

from velocohort.llm.common import documents, map_batches

MARK = "▁"
REMEMBERED = 300_000
NEVER = float("inf")


class Transducer(dict):
    """A compiled model; as a dictionary, the encodings of words met so far."""

    def __init__(self, model: bytes):
        super().__init__()
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_from, self.pieces, self.tree = {}, [], {}
        self.cost, self.edges, self.apart = {}, {}, {}
        for i in range(source.get_piece_size()):
            piece = source.id_to_piece(i)
            self.pieces.append(piece)
            if source.is_byte(i):
                self.bytes_from[int(piece[1:-1], 16)] = i
            elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
                state = self.tree
                for c in piece:
                    state = state.setdefault(c, {})
                state[""] = i
                self.cost[piece] = -source.get_score(i)
        # Bytes that are no character of their own are shown as stand-ins, which decoding joins up.
        self.shown = list(self.pieces)
        for byte, i in self.bytes_from.items():
            self.shown[i] = bytes([byte]).decode("utf-8", "surrogateescape")

    def __missing__(self, word: str) -> list[int]:
        if len(self) >= REMEMBERED:
            self.clear()
        path = self.shortest_path(word)
        if len(word) < 100:
            self[word] = path
        return path

    def grown(self, piece: str) -> tuple[list, list]:
        """What stood at the left and at the right end of ``piece`` while merges built it, and the cost of the merge that ended it."""
        if piece not in self.edges:
            parts, left, right = list(piece), [], []
            while len(parts) > 1:
                cost, at = min((self.cost.get(a + b, NEVER), i) for i, (a, b) in enumerate(pairwise(parts)))
                if cost == NEVER:
                    break
                if at == 0:
                    left.append((parts[0], cost))
                if at == len(parts) - 2:
                    right.append((parts[-1], cost))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.edges[piece] = [*left, (parts[0], NEVER)], [*right, (parts[-1], NEVER)]
        return self.edges[piece]

    def kept_apart(self, first: int, second: int) -> bool:
        """Whether merges in the joined text of two pieces never cross the place where they meet."""
        right, left = iter(self.grown(self.pieces[first])[1]), iter(self.grown(self.pieces[second])[0])
        (a, a_ends), (b, b_ends) = next(right), next(left)
        while True:
            # Of equally cheap merges the leftmost comes first.
            across = self.cost.get(a + b, NEVER)
            if across < a_ends and across <= b_ends and across < NEVER:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                a, a_ends = next(right)
            else:
                b, b_ends = next(left)

    def shortest_path(self, word: str) -> list[int]:
        """Piece ids on the path through ``word`` whose neighbours merges keep apart.

        All other paths hold a barred step. The search follows the longest piece first and
        turns back at dead ends, each of which it meets once.
        """
        n, tree, apart, size = len(word), self.tree, self.apart, len(self.pieces)
        if len(apart) > REMEMBERED:
            apart.clear()
        path, ends, left, dead = [], [0], [], set()
        while (start := ends[-1]) < n:
            if len(left) < len(ends):  # A place met for the first time: all pieces that begin here.
                state, end, options = tree, start, []
                while end < n and (state := state.get(word[end])) is not None:
                    end += 1
                    if (piece := state.get("")) is not None:
                        options.append((end, piece))
                if not options or options[0][0] > start + 1:
                    options.insert(0, (start + 1, None))  # A character outside the vocabulary, as bytes.
                left.append(options)
            options, before = left[-1], path[-1] if path else None
            while options:
                end, piece = options.pop()
                if end in dead:
                    continue
                if before is not None and piece is not None:
                    pair = before * size + piece
                    if (free := apart.get(pair)) is None:
                        free = apart[pair] = self.kept_apart(before, piece)
                    if not free:
                        continue
                path.append(piece)
                ends.append(end)
                break
            else:
                dead.add(start)
                left.pop()
                ends.pop()
                path.pop()
        if None not in path:
            return path
        raw = [[self.bytes_from[b] for b in word[i].encode("utf-8")] if p is None else [p] for i, p in zip(ends, path, strict=False)]
        return list(chain.from_iterable(raw))

    def encode(self, text: str) -> list[int]:
        """Piece ids of a text; an empty text has none."""
        if not text:
            return []
        normal = MARK + text.replace(" ", MARK)
        if MARK + MARK in normal:
            return self.shortest_path(normal)
        # No piece holds a line break or, but at its start, a mark: the parts between them stand alone.
        parts = (MARK + text.replace(MARK, " ").replace(" ", f" {MARK}")).replace("\n", " \n ").split(" ")
        return list(chain.from_iterable(map(self.__getitem__, parts)))

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids: the marks become spaces, and the space in front goes."""
        text = "".join(map(self.shown.__getitem__, ids)).encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text.replace(MARK, " ")[1:]


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids and lossless (whether the ids decode to the text) for every row of ``docs``.

    A missing text is encoded as an empty one: no ids. The mark itself decodes to a
    space, so a text that holds it is reported as not lossless.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        transducer = Transducer(shared.value)

        def step(batch):
            texts = batch["text"].to_pylist()
            ids = [transducer.encode(t) for t in texts]
            same = [transducer.decode(i) == t for i, t in zip(ids, texts, strict=True)]
            return {"doc_id": batch["doc_id"], "ids": ids, "lossless": same}

        return step

    return map_batches(documents(docs), make, "doc_id long, ids array<int>, lossless boolean", rows=64)


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id and text for every row of ``encoded`` (doc_id, ids); missing ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def make():
        transducer = Transducer(shared.value)
        return lambda batch: {"doc_id": batch["doc_id"], "text": [transducer.decode(i or []) for i in batch["ids"].to_pylist()]}

    return map_batches(encoded.select("doc_id", "ids"), make, "doc_id long, text string")
