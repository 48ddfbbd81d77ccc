"""Token sequences of one length for training, packed by multiway differencing.

Documents that a task reads are gathered into groups of bounded size. Parts of a full
sequence's length are cut off long documents first. The rest of each document is an item for
Karmarkar-Karp differencing: every item starts as a partial partition of one full and many
empty windows, and the two partitions with the largest imbalances merge, the fullest windows
of one with the emptiest of the other, until one partition is left. If one of its windows
holds too much, the whole is dealt again to more windows.

The windows then are nearly equal and nearly full. The emptiest ones are cut up to fill the
others, and what is left goes on to the next group. Sequences whose length is a power of two
need no padding, so a task's last rest becomes sequences of such lengths: nothing is padded.

Defined results: a null text counts as empty; a document without tokens (an empty one and no
end id) has no piece; rows that repeat an id are packed one by one, and a null id stays null.
Other columns are left out. A task numbers its sequences in its own range of ids.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.session import ensure_importable

#: Windows of one group. A group's tokens are all that a task keeps at once.
GROUP_WINDOWS = 128
#: Texts that are encoded at once.
ROWS = 500
#: Sequences that one task can number.
IDS_OF_TASK = 2**33

PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


@dataclass
class Piece:
    """Consecutive tokens of one document."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` tokens and the others."""
        rest = Piece(self.doc_id, self.start + length, self.ids[length:], self.doc_tokens)
        return Piece(self.doc_id, self.start, self.ids[:length], self.doc_tokens), rest


def differenced(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each item, by Karmarkar-Karp differencing."""
    if windows == 1:
        return np.zeros(sizes.size, np.int64)
    # A window is known by one of its items; the other items lead to that one.
    leader = np.arange(sizes.size)
    heap = []
    for item, size in enumerate(sizes.tolist()):
        sums, names = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], names[0] = size, item
        heap.append((-size, item, sums, names))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, names = heapq.heappop(heap)
        _, _, others, met = heap[0]
        sums, met = sums + others[::-1], met[::-1]
        both = (names >= 0) & (met >= 0)
        leader[met[both]] = names[both]
        names = np.where(names >= 0, names, met)
        falling = np.argsort(-sums, kind="stable")
        sums, names = sums[falling], names[falling]
        sums -= sums[-1]
        heapq.heapreplace(heap, (-int(sums[0]), order, sums, names))
    while (leader[leader] != leader).any():
        leader = leader[leader]
    return np.unique(leader, return_inverse=True)[1]


def balanced(pieces: list[Piece], size: int) -> list[list[Piece]]:
    """Pieces in nearly equal windows of at most ``size`` tokens."""
    sizes = np.array([p.ids.size for p in pieces], np.int64)
    windows = -(-int(sizes.sum()) // size)
    while True:
        place = differenced(sizes, windows)
        loads = np.bincount(place, weights=sizes)
        if loads.max() <= size:
            break
        windows += max(1, int((loads - size).clip(0).sum()) // size)
    out: list[list[Piece]] = [[] for _ in loads]
    for piece, window in zip(pieces, place.tolist(), strict=True):
        out[window].append(piece)
    return out


def filled(windows: list[list[Piece]], size: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows, topped up with pieces of the emptiest ones, and the pieces left over."""
    windows = sorted(windows, key=lambda own: sum(p.ids.size for p in own))
    full, spare = [], []
    while windows or sum(p.ids.size for p in spare) >= size:
        own = windows.pop() if windows else []
        room = size - sum(p.ids.size for p in own)
        while room:
            if not spare:
                if not windows:
                    return full, own
                spare = windows.pop(0)
            piece = spare.pop()
            if piece.ids.size > room:
                piece, rest = piece.cut(room)
                spare.append(rest)
            own.append(piece)
            room -= piece.ids.size
        full.append(own)
    return full, spare


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Pieces in sequences whose lengths are different powers of two."""
    pieces = pieces[::-1]
    left = sum(p.ids.size for p in pieces)
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        own = []
        while room:
            piece = pieces.pop()
            if piece.ids.size > room:
                piece, rest = piece.cut(room)
                pieces.append(rest)
            own.append(piece)
            room -= piece.ids.size
        yield own


def sequences(pieces: Iterator[Piece], size: int, group: int = GROUP_WINDOWS) -> Iterator[list[Piece]]:
    """The pieces of each sequence, for whole documents as pieces."""
    waiting: list[Piece] = []
    held = 0
    for piece in pieces:
        while piece.ids.size >= size:
            own, piece = piece.cut(size)
            yield [own]
        if piece.ids.size:
            waiting.append(piece)
            held += piece.ids.size
        if held >= group * size:
            full, waiting = filled(balanced(waiting, size), size)
            yield from full
            held = sum(p.ids.size for p in waiting)
    if waiting:
        full, waiting = filled(balanced(waiting, size), size)
        yield from full
        yield from powers_of_two(waiting)


def pack(
    docs: DataFrame,
    encode: Callable[[list[str]], list[np.ndarray]],
    size: int = 2048,
    end_id: int | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Every piece of every document: where it starts, its length and token ids, and its place in a sequence.

    ``encode`` gives the token ids of each of some texts and runs on the executors. ``end_id``
    is put after each document. ``size`` must be a power of two. ``token_ids`` holds the
    piece's ids as little-endian unsigned 32-bit integers.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("size must be a power of two")
    ensure_importable(docs.sparkSession)
    end = np.array([] if end_id is None else [end_id], "<u4")

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[Piece]:
        for rows in batches:
            for at in range(0, len(rows), ROWS):
                part = rows.iloc[at : at + ROWS]
                for own, ids in zip(part["doc_id"], encode([t or "" for t in part["text"]]), strict=True):
                    ids = np.concatenate([ids.astype("<u4", copy=False), end])
                    yield Piece(None if pd.isna(own) else int(own), 0, ids, ids.size)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() * IDS_OF_TASK
        rows: list[tuple] = []
        for number, pieces in enumerate(sequences(whole(batches), size), first):
            offset = 0
            for p in pieces:
                rows.append((p.doc_id, p.start, p.ids.size, p.doc_tokens, number, offset, p.ids.tobytes()))
                offset += p.ids.size
            if len(rows) >= 4 * ROWS:
                yield table(rows)
                rows = []
        yield table(rows)

    def table(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])
        return out.astype({"doc_id": "Int64"})

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(packed, PIECE)
