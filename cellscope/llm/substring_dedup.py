"""Repeated passages by suffixes grouped by prefix.

Every window of ``length`` words is a suffix of its document cut at that depth; two suffixes
that meet in a node so deep share the whole window. To keep groups small and few, suffixes
are first split by a shorter sequence: the smallest hash among the eight-word sequences in
the window, which is the same wherever the window occurs. A sequence that occurs once marks
leaves, and its suffixes go no further. For the others the first place of each window is
found, and all later places are covered words.

Documents are dealt into blocks by a hash of their id. A block names each sequence and
window once, so one that a third of all documents share costs one row per block.

Words are runs of characters other than ASCII white space. Places are ordered by document
id, then by position; documents without an id come last and, like rows that repeat an id,
count as one place each. Null, empty and short texts keep all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.llm.exact_dedup import duplicate_groups
from cellscope.llm.storage import shuffle_partitions
from cellscope.llm.words import window_hashes, word_hashes
from cellscope.session import ensure_importable

LENGTH = 20
SEQUENCE = 8
NO_ID = 2**63 - 1
#: Kinds of notes that blocks get: copies of whole documents, sequences that recur, first places of windows.
COPY, SHARED, FIRST = 0, 1, 2


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """Minimum of every ``span`` consecutive values."""
    width = 1
    while width * 2 <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: values.size - (span - width)], values[span - width :]) if span > width else values


def _sequences(words: np.ndarray, length: int) -> np.ndarray:
    """For every window, the smallest hash among its shorter sequences."""
    return _lowest(window_hashes(words, SEQUENCE), length - SEQUENCE + 1).view(np.int64)


def _texts(rows: pd.DataFrame, notes: pd.DataFrame) -> Iterator[tuple[int, str]]:
    """A block's documents that are no copies of earlier ones."""
    copies = set(notes["place"][notes["kind"] == COPY])
    return ((place, text) for place, text in zip(rows["place"], rows["text"], strict=True) if text and place not in copies)


def _among(values: np.ndarray, sorted_: np.ndarray) -> np.ndarray:
    """Whether each value occurs in a sorted array."""
    if not sorted_.size:
        return np.zeros(values.size, bool)
    return sorted_[np.minimum(np.searchsorted(sorted_, values), sorted_.size - 1)] == values


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Per document: id, number of words, number of words removed, and the words kept, joined by spaces."""
    ensure_importable(docs.sparkSession)
    blocks = 4 * shuffle_partitions(docs)

    def block_of(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int").alias("block")

    dealt = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("place"), F.col(text).alias("text"))
    # Documents without an id are spread by their text.
    spread = F.when(F.col("place") == NO_ID, F.xxhash64("text")).otherwise(F.col("place"))
    dealt = dealt.withColumn("spread", spread).select(block_of("spread"), "place", "text")
    none = F.lit(0).cast("long")
    # Copies of whole documents need no search: every window of theirs starts earlier.
    copies = (
        duplicate_groups(docs, doc_id, text)
        .where("doc_id is not null")
        .groupBy(F.col("doc_id").cast("long").alias("place"))
        .agg(F.min(F.col("doc_id") != F.col("keep_id")).alias("copy"))
        .where("copy")
        .select(block_of("place"), F.lit(COPY).alias("kind"), none.alias("value"), "place", none.alias("start"))
    )

    def sequences(rows: pd.DataFrame, notes: pd.DataFrame) -> pd.DataFrame:
        keys = [np.empty(0, np.int64)]
        for _, own in _texts(rows, notes):
            words = word_hashes(own)
            if words.size >= length:
                every = window_hashes(words, SEQUENCE).view(np.int64)
                keys.append(every[_among(every, np.unique(_sequences(words, length)))])
        names, count = np.unique(np.concatenate(keys), return_counts=True)
        return pd.DataFrame({"block": rows["block"].iloc[:1].repeat(names.size).to_numpy(), "value": names, "again": count > 1})

    named = dealt.groupBy("block").cogroup(copies.groupBy("block")).applyInPandas(sequences, "block int, value long, again boolean")
    same = Window.partitionBy("value")
    shared = (
        named.withColumn("seen", F.count(F.lit(1)).over(same) + F.max(F.col("again").cast("int")).over(same))
        .where("seen > 1")
        .select("block", F.lit(SHARED).alias("kind"), "value", none.alias("place"), none.alias("start"))
    )
    notes = copies.unionByName(shared)

    def places(rows: pd.DataFrame, notes: pd.DataFrame) -> pd.DataFrame:
        keys = np.sort(notes["value"][notes["kind"] == SHARED].to_numpy())
        out = [np.empty((4, 0), np.int64)]
        for place, own in _texts(rows, notes) if keys.size else ():
            words = word_hashes(own)
            if words.size >= length:
                found = _sequences(words, length)
                start = np.flatnonzero(_among(found, keys))
                if start.size:
                    out.append(np.stack([found[start], window_hashes(words, length).view(np.int64)[start], np.full(start.size, place), start]))
        every = np.concatenate(out, axis=1)
        every = every[:, np.lexsort((every[3], every[2], every[1]))]
        first = np.concatenate([[True], every[1, 1:] != every[1, :-1]])[: every.shape[1]]
        found = pd.DataFrame(every[:, first].T, columns=["key", "value", "place", "start"])
        return found.assign(block=rows["block"].iloc[0] if len(rows) else 0)

    seen = dealt.groupBy("block").cogroup(notes.groupBy("block")).applyInPandas(
        places, "key long, value long, place long, start long, block int"
    )
    earliest = F.min(F.struct("place", "start")).over(Window.partitionBy("key", "value"))
    firsts = (
        seen.withColumn("first", earliest)
        .where((F.col("first.place") == F.col("place")) & (F.col("first.start") == F.col("start")))
        .select("block", F.lit(FIRST).alias("kind"), "value", "place", "start")
    )

    def kept(rows: pd.DataFrame, notes: pd.DataFrame) -> pd.DataFrame:
        kinds, values = notes["kind"].to_numpy(), notes["value"].to_numpy()
        keys, copied = np.sort(values[kinds == SHARED]), set(notes["place"][kinds == COPY])
        first = notes[kinds == FIRST]
        mine = {place: set(zip(own["start"], own["value"], strict=True)) for place, own in first.groupby("place")}
        out = []
        for place, own in zip(rows["place"], rows["text"], strict=True):
            words = (own or "").encode("utf-8", "replace").split()
            left = words
            if len(words) >= length:
                if place in copied:
                    left = []
                else:
                    hashes = word_hashes(own)
                    begins = np.flatnonzero(_among(_sequences(hashes, length), keys))
                    if begins.size and place in mine:
                        windows = window_hashes(hashes, length).view(np.int64)[begins]
                        begins = begins[[own not in mine[place] for own in zip(begins.tolist(), windows.tolist(), strict=True)]]
                    if begins.size:
                        covered = np.zeros(len(words) + 1, np.int64)
                        covered[begins] += 1
                        covered[begins + length] -= 1
                        left = [words[k] for k in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]
            out.append((place, len(words), len(words) - len(left), b" ".join(left).decode("utf-8")))
        return pd.DataFrame(out, columns=["place", "n_words", "n_removed", "kept_text"])

    result = dealt.groupBy("block").cogroup(notes.unionByName(firsts).groupBy("block")).applyInPandas(
        kept, "place long, n_words long, n_removed long, kept_text string"
    )
    return result.select(F.when(F.col("place") != NO_ID, F.col("place")).alias("doc_id"), "n_words", "n_removed", "kept_text")
