"""Alignment of the tokens of two tokenizers over the same texts.

One tokenizer (A) reads a space and the text, the other (B) reads the text and adds the space
itself. Tokens cover bytes, and tokens of A and B whose bytes overlap are linked. Groups are
what links hold together. Every token points to the farthest token to its right that it
overlaps; replacing all pointers at once by the pointer's pointer doubles the steps until each
token points to the last one of its group, which names the group.

No token of either tokenizer crosses the start of a word, so words are aligned one by one, and
each only once. How many documents hold a pair of ids linked is counted over the whole corpus.
Documents are cut into chunks of bounded size; a chunk hands over each pair once with its
number of documents, and gets the counts back for the pairs it holds.

Defined results: texts that are null or empty, and texts whose tokens do not join to the text
again, have no tokens; their numbers are 0 and their groups an empty text. Each row is a
document of its own, also where ids repeat or are null. Other columns are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.storage import stored
from cellscope.llm.word_memo import Lists, WordMemo
from cellscope.llm.word_tokens import PLAIN, bytes_of_letters
from cellscope.session import ensure_importable

SPACE = "▁"
#: Texts that are aligned at once.
ROWS = 500
#: Distinct links of documents that one chunk holds; one document more may follow.
CHUNK_LINKS = 2_000_000
#: Chunks that one task can number.
IDS_OF_TASK = 2**20
#: Words that are remembered with their tokens, links and groups.
MAX_WORDS = 500_000


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every A and B token the number of the B token that ends its group; ends are byte offsets."""
    a_next = a_ends.size + np.searchsorted(b_ends, a_ends)
    b_next = np.searchsorted(a_ends, b_ends)
    last = a_ends[b_next] == b_ends
    b_next[last] = a_ends.size + np.flatnonzero(last)
    points = np.concatenate([a_next, b_next])
    while (farther := points[points]).tobytes() != points.tobytes():
        points = farther
    return points[: a_ends.size] - a_ends.size, points[a_ends.size :] - a_ends.size


class Aligner:
    """Tokens, links and groups of words for one pair of tokenizer files."""

    def __init__(self, a_file: str, b_model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(a_file), SentencePieceProcessor(model_proto=b_model)
        # Special tokens in a text are ordinary text.
        self.a.encode_special_tokens = True
        byte = bytes_of_letters()
        vocabulary = self.a.get_vocab()
        a_bytes = [b""] * (1 + max(vocabulary.values()))
        for token, i in vocabulary.items():
            a_bytes[i] = bytes(map(byte.__getitem__, token)) if byte.keys() >= set(token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in pieces):
            raise ValueError("pieces that go on after a word are not supported")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.a_bytes = a_bytes
        # The merges of a byte-level file rank like its ids; words of plain characters need no split rule but this.
        ranks = {own: i for i, own in enumerate(a_bytes) if not own.startswith(b"<|")}
        parts = r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[^\sA-Za-zÀ-ÖØ-öø-ÿ0-9]+|\n"
        self.merges = tiktoken.Encoding("plain", pat_str=parts, mergeable_ranks=ranks, special_tokens={})
        self.a_sizes, self.b_sizes = (np.array([len(own) for own in of], np.int64) for of in (self.a_bytes, self.b_bytes))
        names = [f"{i}{mark}".encode() for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|;"]
        self.names = Lists(np.frombuffer(b"".join(names), np.uint8), [len(name) for name in names])
        self.lone_space = [self.b.piece_to_id(SPACE)]
        self.memo = WordMemo(self._learn, MAX_WORDS)

    def _a_ids(self, words: list[str]) -> list[list[int]]:
        """A's ids of words."""
        plain = [PLAIN(word) is not None for word in words]
        short = [word for word, own in zip(words, plain, strict=True) if own]
        flat = self.merges.encode_to_numpy("".join(short))
        sizes = np.array([len(word.encode()) for word in short], np.int64)
        stops = np.searchsorted(np.cumsum(self.a_sizes[flat]), np.cumsum(sizes), side="right").tolist()
        ids = flat.tolist()
        found = iter([ids[a:b] for a, b in zip([0, *stops], stops)])
        others = self.a.encode_batch([word for word, own in zip(words, plain, strict=True) if not own], add_special_tokens=False)
        coded = iter([own.ids for own in others])
        return [next(found) if own else next(coded) for own in plain]

    def _b_ids(self, words: list[str]) -> list[list[int]]:
        """B's ids of words as they stand inside a text."""
        coded = self.b.encode([word.removeprefix(" ") for word in words], num_threads=1)
        # B puts a space before whatever it reads.
        return [(ids or self.lone_space) if word[0] == " " else ids[1:] for word, ids in zip(words, coded, strict=True)]

    def _learn(self, words: list[str]) -> list[Lists]:
        """For each word: numbers of A tokens, B tokens, groups and whether its tokens join to it; links; groups as text."""
        a, b = self._a_ids(words), self._b_ids(words)
        joins = np.ones(len(words), bool)
        for k, (word, a_ids, b_ids) in enumerate(zip(words, a, b, strict=True)):
            raw = word.encode()
            if b"".join([self.a_bytes[i] for i in a_ids]) != raw or b"".join([self.b_bytes[i] for i in b_ids]) != raw:
                joins[k], a[k], b[k] = False, [], []
        a_count, b_count = (np.array([len(ids) for ids in of], np.int64) for of in (a, b))
        a_ids, b_ids = (np.array([i for ids in of for i in ids], np.int64) for of in (a, b))
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        a_word = np.repeat(np.arange(len(words)), a_count)
        b_word = np.repeat(np.arange(len(words)), b_count)

        a_group, b_group = last_of_group(a_ends, b_ends)
        groups = np.bincount(b_word[b_group == np.arange(b_group.size)], minlength=len(words))
        # Between two ends of tokens lies one A and one B token, and no two such stretches have the same.
        cuts = np.sort(np.concatenate([a_ends, b_ends]))
        cuts = cuts[np.diff(cuts, prepend=0) > 0]
        a_at, b_at = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
        links = Lists(a_ids[a_at] << 32 | b_ids[b_at], np.bincount(a_word[a_at], minlength=len(words)))

        # Tokens in the order of the text of groups: a group's A tokens, then its B tokens.
        side = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        after = np.append(side[1:], -1)
        mark = np.where(after == side, 0, np.where(after == side + 1, 1, 2))
        mark[(mark == 1) & (side % 2 == 1)] = 2
        names = 3 * np.concatenate([a_ids, b_ids])[order] + mark
        of_word = np.concatenate([a_word, b_word])[order]
        sizes = np.bincount(of_word, weights=self.names.sizes[names], minlength=len(words))
        text = Lists(self.names.gathered(names), sizes)
        facts = np.stack([a_count, b_count, groups, joins], axis=1).reshape(-1)
        return [Lists(facts, np.full(len(words), 4)), links, text]

    def align(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
        """Per text: its numbers of A tokens, B tokens and groups; the id pairs of all links; its groups as text."""
        words, count = self.memo.words_of([f" {text}" if text else "" for text in texts])
        facts, links, groups = self.memo.columns
        end = 0
        for n in count.tolist():
            own = words[end : end + n]
            end += n
            *numbers, joins = facts.gathered(own).reshape(-1, 4).sum(axis=0)
            # A word that its tokens do not join to spoils the text.
            if n and joins == n:
                yield np.array(numbers), links.gathered(own), groups.gathered(own)[:-1].tobytes()
            else:
                yield np.zeros(3, np.int64), np.empty(0, np.int64), b""


@lru_cache(maxsize=1)
def aligner_of(a_file: str, b_model: bytes) -> Aligner:
    return Aligner(a_file, b_model)


ROW = "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, counts array<int>"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _chunk(number: int, docs: list[tuple], links: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """The documents of a chunk with places in its list of pairs, and the list itself in a row without numbers."""
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]
    sizes = [pairs.size for pairs, _ in links]
    names, places, holders = np.unique(np.concatenate([pairs for pairs, _ in links]), return_inverse=True, return_counts=True)
    split = np.split(places, np.cumsum(sizes)[:-1])
    for at in range(0, len(docs), ROWS):
        out = pd.DataFrame(docs[at : at + ROWS], columns=columns).astype({"doc_id": "Int64"})
        yield out.assign(chunk=number, pairs=split[at : at + ROWS], counts=[times for _, times in links[at : at + ROWS]])
    head = {"chunk": [number], "pairs": [names], "counts": [holders]} | {name: [None] for name in columns}
    yield pd.DataFrame(head).astype({name: "Int64" for name in columns[:-1]})


def align(
    docs: DataFrame,
    a_file: str,
    b_model: bytes,
    shown: Callable[[bytes], str] = bytes.decode,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Per document: its tokens, groups and links, and how common its links are in the corpus.

    ``a_file`` is the text of a byte-level tokenizer file, ``b_model`` a SentencePiece model.
    ``n_best`` counts links whose pair of ids no other pair with the same A id exceeds in
    documents, and ``count_sum`` adds up the documents of all links. ``groups`` lists the ids of
    each group, as in ``12,7|301;5|8,9``; ``shown`` may turn that text into a shorter one.
    """
    ensure_importable(docs.sparkSession)

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = aligner_of(a_file, b_model)
        number = TaskContext.get().partitionId() * IDS_OF_TASK
        held, rows, links = 0, [], []
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.iloc[at : at + ROWS]
                for own, (numbers, pairs, groups) in zip(part["doc_id"], aligner.align([t or "" for t in part["text"]]), strict=True):
                    rows.append((own, *numbers.tolist(), pairs.size, shown(groups) if groups else ""))
                    links.append(np.unique(pairs, return_counts=True))
                    held += links[-1][0].size
                    if held >= CHUNK_LINKS:
                        yield from _chunk(number, rows, links)
                        held, rows, links = 0, [], []
                        number += 1
        if rows:
            yield from _chunk(number, rows, links)

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    chunks = stored(source.mapInPandas(aligned, ROW))
    heads, members = chunks.where("n_a is null"), chunks.where("n_a is not null")
    held = heads.select(F.col("chunk").alias("of"), F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "own")).select("of", "place", "own.*")
    a_id = F.shiftright("pairs", 32)
    total = held.groupBy("pairs").agg(F.sum("counts").alias("documents"))
    best = total.groupBy(a_id.alias("a_id")).agg(F.max("documents").alias("most"))
    judged = total.withColumn("a_id", a_id).join(best, "a_id").select("pairs", "documents", (F.col("documents") == F.col("most")).alias("best"))
    answers = held.join(judged, "pairs").select("of", "place", "documents", "best")

    def summed(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        documents, best = np.zeros(len(answers), np.int64), np.zeros(len(answers), np.int64)
        documents[answers["place"]], best[answers["place"]] = answers["documents"], answers["best"]
        rows["n_best"] = [int(times @ best[pairs]) for pairs, times in zip(rows["pairs"], rows["counts"], strict=True)]
        rows["count_sum"] = [int(times @ documents[pairs]) for pairs, times in zip(rows["pairs"], rows["counts"], strict=True)]
        return rows[["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]]

    return members.groupBy("chunk").cogroup(answers.groupBy("of")).applyInPandas(summed, RESULT)
