"""Token ids by a tokenizer that lower-cases, drops white space and marks the end of each word.

Such a tokenizer never joins tokens over white space, so ids are worked out word by word. Words
of plain letters, digits and marks take a short way: with the end mark as a last byte, the
merges of the tokenizer's own file are ranks of byte strings. All others, those with
apostrophes, special tokens or further alphabets among them, go through the tokenizer itself.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from cellscope.llm.word_memo import Lists, WordMemo, ends_by_text

WORD_END = "</w>"
#: Words whose letters every Unicode version lower-cases and composes alike.
PLAIN = re.compile(r"[ \n]?(?:(?!<\|)[!-&(-~À-ÖØ-öø-ÿ])+").fullmatch
#: What becomes tokens of its own: letters, a digit, marks; and the tab between two words.
PART = re.compile(r"[a-zß-öø-ÿ]+|[0-9\t]|[^a-zß-öø-ÿ0-9\s]+")


def bytes_of_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class WordEncoder:
    """Encoder of one tokenizer file."""

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_str(file)
        byte = bytes_of_letters()
        special = {own["content"] for own in json.loads(file)["added_tokens"]}
        ranks = {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if token not in special:
                plain = token.removesuffix(WORD_END)
                ranks[bytes(map(byte.__getitem__, plain)) + b"\n" * (plain != token)] = rank
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self.tab = ranks[b"\t\n"]
        self.memo = WordMemo(self._learn)

    def _learn(self, words: list[str]) -> list[Lists]:
        plain = np.array([PLAIN(word) is not None for word in words], bool)
        short = [word[word[0] in " \n" :].lower() for word, own in zip(words, plain, strict=True) if own]
        flat = self.merges.encode_to_numpy(PART.sub(r"\g<0>\n", "".join([f"{word}\t" for word in short]))).astype("<u4")
        stops = np.flatnonzero(flat == self.tab)
        others = [word for word, own in zip(words, plain, strict=True) if not own]
        coded = [own.ids for own in self.tokenizer.encode_batch(others, add_special_tokens=False)]
        sizes = np.zeros(len(words), np.int64)
        sizes[plain] = np.diff(stops, prepend=-1) - 1
        sizes[~plain] = [len(own) for own in coded]
        values = np.empty(int(sizes.sum()), "<u4")
        from_short = np.repeat(plain, sizes)
        values[from_short] = np.delete(flat, stops)
        values[~from_short] = [i for own in coded for i in own]
        return [Lists(values, sizes)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without the tokens that the tokenizer would put around it."""
        words, count = self.memo.words_of([f" {text}" for text in texts])
        ids = self.memo.columns[0]
        return np.split(ids.gathered(words), ends_by_text(ids.sizes[words], count)[:-1]) if texts else []


@lru_cache(maxsize=2)
def encoder_of(file: str) -> WordEncoder:
    return WordEncoder(file)
