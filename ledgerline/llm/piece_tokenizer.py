"""Tokenizing text into the pieces of a given vocabulary, and back.

The most probable way to cut a text into pieces is found by the Viterbi algorithm. Pieces that
begin at a place are looked up in a double-array trie. Bytes that no piece covers become byte
pieces, so every text can be restored exactly.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import as_bytes, slices

#: Stands for a space in the pieces of a model file: U+2581.
MARK = "▁"
#: Pieces hold spaces in front of other text or alone, so texts can be cut before each run of spaces.
_CHUNKS = re.compile(rb" *[^ ]+| +")


@dataclass(frozen=True)
class DoubleArray:
    """A trie of byte strings: the child of node s for byte c is base[s] + c, if check there is s.

    ``value`` is the number of the string that ends at a node, or -1.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, strings: dict[bytes, int]) -> DoubleArray:
        tree: dict = {}
        for string, number in strings.items():
            node = tree
            for c in string:
                node = node.setdefault(c, {})
            node[-1] = number
        base, check, value = (np.full(1 << 16, x, np.int64) for x in (0, -1, -1))
        check[0], waiting = 0, [(0, tree)]
        # Nodes with as many children as an earlier one look for room from where that found it.
        first = [1] * 257
        while waiting:
            state, node = waiting.pop()
            value[state] = node.get(-1, -1)
            children = np.array(sorted(c for c in node if c >= 0), np.int64)
            if not len(children):
                continue
            start = first[len(children)]
            while True:
                if start + 1280 > len(check):
                    base, check, value = (np.append(x, np.full(len(x), y)) for x, y in ((base, 0), (check, -1), (value, -1)))
                room = np.flatnonzero((check[start + np.arange(1024)[:, None] + children] < 0).all(1))
                if len(room):
                    break
                start += 1024
            start = first[len(children)] = start + int(room[0])
            base[state] = start
            check[start + children] = state
            waiting += [(start + c, node[c]) for c in children.tolist()]
        return cls(base, check, value)


@dataclass
class PieceTokenizer:
    """Pieces as bytes with log probabilities; ``byte_ids`` are the 256 pieces that stand for single bytes.

    A space is put before each text and taken off again, as words in the vocabulary begin with
    one. A literal U+2581 in a text matches no piece and is kept as byte pieces.
    """

    pieces: list[bytes]
    scores: list[float]
    byte_ids: list[int]
    #: So many chunks are remembered with their pieces; then the memory starts anew.
    remembered: int = 1 << 19
    trie: DoubleArray = field(init=False)
    known: dict[bytes, bytes] = field(init=False, default_factory=dict)

    def __post_init__(self) -> None:
        special = set(self.byte_ids)
        usable = {p: i for i, p in enumerate(self.pieces) if p and i not in special}
        if any(b" " in p.lstrip(b" ") for p in usable):
            raise ValueError("pieces with a space after other text are not supported")
        self.trie = DoubleArray.build(usable)
        self.log_chance = np.array(self.scores)
        self.byte_score = min(self.scores) - 10.0

    @classmethod
    def load(cls, path: str, ranked: bool = True) -> PieceTokenizer:
        """Read the pieces of a SentencePiece model file that has byte pieces.

        Files of unigram models hold log probabilities (``ranked=False``). Those of BPE models
        only rank their pieces; the ranks become log probabilities by Zipf's law, under which
        chance falls as 1 / rank.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        own = [not (model.IsByte(i) or model.IsControl(i) or model.IsUnknown(i) or model.IsUnused(i)) for i in ids]
        scores = [model.get_score(i) if own[i] else 0.0 for i in ids]
        if ranked:
            order = sorted((i for i in ids if own[i]), key=lambda i: (-scores[i], i))
            whole = math.log(sum(1 / (r + 1) for r in range(len(order))))
            for rank, i in enumerate(order):
                scores[i] = -math.log(rank + 1) - whole
        pieces = [model.id_to_piece(i).replace(MARK, " ").encode() if own[i] else b"" for i in ids]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        for b, i in enumerate(byte_ids):
            if not model.IsByte(i):
                raise ValueError(f"{path} has no piece for byte {b}")
            pieces[i] = bytes([b])
        return cls(pieces, scores, byte_ids)

    def best_pieces(self, chunks: list[bytes]) -> list[np.ndarray]:
        """Viterbi over many chunks at once: piece numbers of each.

        First every piece that begins anywhere is found, one more byte at a time. Then the best
        way to reach each place is worked out, the first places of all chunks before the second.
        Last, the ways are followed back from the ends.
        """
        base, check, value = self.trie.base, self.trie.check, self.trie.value
        text = np.frombuffer(b"".join(chunks), np.uint8).astype(np.int64)
        sizes = np.array([len(c) for c in chunks])
        ends = np.cumsum(sizes)
        end = np.repeat(ends, sizes)
        place = np.arange(len(text)) - (end - np.repeat(sizes, sizes))
        found = [(np.arange(len(text)), np.ones(len(text), np.int64), np.array(self.byte_ids)[text], np.full(len(text), self.byte_score))]
        start, state, size = np.arange(len(text)), np.zeros(len(text), np.int64), 0
        while len(start):
            child = base[state] + text[start + size]
            size += 1
            there = check[child] == state
            start, state = start[there], child[there]
            piece = value[state]
            ending = piece >= 0
            found.append((start[ending], np.full(ending.sum(), size), piece[ending], self.log_chance[piece[ending]]))
            inside = start + size < end[start]
            start, state = start[inside], state[inside]
        start, size, piece, score = map(np.concatenate, zip(*found))
        order = np.lexsort((np.repeat(np.arange(len(found)), [len(x[0]) for x in found]), place[start]))
        start, size, piece, score = start[order], size[order], piece[order], score[order]
        # Places are numbered with one more in front of each chunk, for its start.
        begin = start + np.repeat(np.arange(len(chunks)), sizes)[start]
        best = np.full(len(text) + len(chunks), -np.inf)
        best[ends - sizes + np.arange(len(chunks))] = 0
        came = np.zeros(len(best), np.int64)
        group = place[start] * (1 << 20) + size + (score == self.byte_score) * (1 << 19)
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
        for a, b in zip(cuts, cuts[1:]):
            reached, to = best[begin[a:b]] + score[a:b], begin[a:b] + size[a:b]
            better = reached > best[to]
            best[to[better]] = reached[better]
            came[to[better]] = np.arange(a, b)[better]
        at, first, steps = ends + np.arange(len(chunks)), ends - sizes + np.arange(len(chunks)), []
        chunk = np.arange(len(chunks))
        while len(chunk):
            step = came[at]
            steps.append((chunk, piece[step]))
            at = begin[step]
            going = at > first
            at, first, chunk = at[going], first[going], chunk[going]
        chunk, piece = map(np.concatenate, zip(*steps))
        order = np.argsort(chunk[::-1], kind="stable")
        return np.split(piece[::-1][order].astype(np.int32), np.cumsum(np.bincount(chunk))[:-1])

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Piece numbers of each UTF-8 text; none for an empty one."""
        cut = [_CHUNKS.findall(b" " + t) if t else [] for t in texts]
        new = {c for chunks in cut for c in chunks if c not in self.known}
        if len(self.known) + len(new) > self.remembered:
            self.known.clear()
            new = {c for chunks in cut for c in chunks}
        by_size = sorted(new, key=len)
        for at in range(0, len(by_size), 1 << 15):
            part = by_size[at : at + (1 << 15)]
            for chunk, ids in zip(part, self.best_pieces(part)):
                self.known[chunk] = ids.tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), np.int32) for chunks in cut]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text that was encoded."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))[1:]


def encode_documents(docs: DataFrame, tokenizer: PieceTokenizer, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per input row: the id, ``pieces`` (the numbers of its pieces), ``n_pieces``,
    ``n_byte_pieces`` (those that stand for single bytes) and ``decoded``, which equals the text.
    A NULL or empty text has no pieces and decodes to an empty text. Other columns are ignored.
    """
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encoded(batches):
        tokenizer = shared.value
        in_bytes = np.zeros(len(tokenizer.pieces), bool)
        in_bytes[tokenizer.byte_ids] = True
        for part in slices(batches, 1, most=4 << 20):
            ids = tokenizer.encode(as_bytes(part.column(1)))
            sizes = [len(x) for x in ids]
            pieces = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(np.concatenate(ids)))
            decoded = pa.array([tokenizer.decode(x) for x in ids], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pieces, pa.array(sizes, pa.int64()), pa.array([int(in_bytes[x].sum()) for x in ids], pa.int64()), decoded],
                ["id", "pieces", "n_pieces", "n_byte_pieces", "decoded"],
            )

    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(encoded, f"id {kind}, pieces array<int>, n_pieces bigint, n_byte_pieces bigint, decoded string").withColumnRenamed("id", id_column)
