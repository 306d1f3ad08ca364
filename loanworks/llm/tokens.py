"""Token ids of texts, from a tokenizer file that splits at white space."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core

from tokenizers import Tokenizer

from loanworks.llm.hashing import BREAKS, CHUNK_BYTES, chunks, find_words, hash_found

REMEMBERED = 1_000_000  # distinct words whose ids a process keeps, about 40 MB
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(65, 91), *range(97, 123)]] = True
MARKS = np.zeros(256, dtype=bool)
MARKS[list(b".,")] = True
LATIN = 0xC3  # first byte of the accented letters of Western Europe; their second bytes are 0x80 to 0xBF
NO_LETTERS = (0x97, 0xB7)  # but these two are the signs for times and divided by
# Byte-level tokenizers write bytes as characters: visible ones as themselves, the others, in order, from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
AS_CHARACTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in VISIBLE)}


class WordEncoder:
    """Encodes texts word by word, and remembers the ids of words it has met.

    For byte-level tokenizers that drop white space, fold case, and never join letters
    with other characters. A text's ids are then its words' ids one after the other, so
    each distinct word is encoded once and not each time it occurs. Known words are
    kept as sorted hashes, each with the place of its ids in one long array.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _ids(self, words: list[bytes], n_plain: int) -> list[list[int]]:
        """The ids of new words. Plain ones, which are letters only, come first, and need no more than the tokenizer's model."""
        text = b"\n".join(words[:n_plain]).decode().lower().encode().decode("latin-1").translate(AS_CHARACTERS)
        plain = text.split(chr(AS_CHARACTERS[10])) if n_plain else []
        others = self.tokenizer.encode_batch_fast([w.decode() for w in words[n_plain:]], add_special_tokens=False)
        return [[t.id for t in self.tokenizer.model.tokenize(w)] for w in plain] + [e.ids for e in others]

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        letters = LETTERS[data]
        second = np.flatnonzero(data[:-1] == LATIN) + 1
        second = second[~np.isin(data[second], NO_LETTERS)]
        letters[second] = letters[second - 1] = True
        before = np.append(0, np.cumsum(letters))
        plain = before[ends] - before[starts] == ends - starts
        order = np.argsort(~plain, kind="stable")
        raw = data.tobytes()
        words = [raw[a:b] for a, b in zip(starts[order].tolist(), ends[order].tolist(), strict=True)]
        found = self._ids(words, int(plain.sum()))
        sizes = np.array([len(ids) for ids in found], np.int64)
        begins = np.cumsum(sizes) - sizes + len(self.ids)
        back = np.argsort(order)
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, begins[back])
        self.sizes = np.insert(self.sizes, at, sizes[back])
        self.hashes = np.insert(self.hashes, at, hashes)
        self.ids = np.append(self.ids, np.array([i for ids in found for i in ids], np.uint32))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, starts, bounds = find_words(texts)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        # A full stop or comma after an ASCII letter is a word of its own. After others it may join an accent.
        last = MARKS[data] & np.append(BREAKS[data[1:]], True)
        last[starts[1:] - 1] |= MARKS[data[starts[1:] - 1]]  # the next document may begin at once
        last[1:] &= LETTERS[data[:-1]]
        last[0] = False
        last[starts] = False
        every = np.sort(np.append(starts, np.flatnonzero(last)))
        bounds = np.append(np.searchsorted(every, starts), len(every))[bounds]
        lower = not any(special in data.tobytes().lower() for special in self.specials)  # those are only special as they are written
        hashes, first, word = np.unique(hash_found(data, every, lower), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            size = np.diff(np.append(every, len(data)))
            spaces = np.add.reduceat(BREAKS[data].astype(np.int64), every)
            some = first[new]
            self._learn(hashes[new], data, every[some], every[some] + size[some] - spaces[some])
            at = np.searchsorted(self.hashes, hashes)
        sizes, begins = self.sizes[at][word], self.starts[at][word]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(begins - ends + sizes, sizes)]
        return ids, np.append(0, ends)[bounds]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text (from ``text_array``) as unsigned 32-bit numbers, without special tokens."""
        for start, end in chunks(texts):
            part = texts.slice(start, end - start)
            if end - start == 1 and part.nbytes > 2 * CHUNK_BYTES:
                pieces = chunks(cut := pa.array(_cut(part[0].as_py()), pa.large_string()))
                yield np.concatenate([self._encode(cut.slice(a, b - a))[0] for a, b in pieces])
                continue
            ids, bounds = self._encode(part)
            yield from np.split(ids, bounds[1:-1])


def _cut(text: str) -> list[str]:
    """A long text in parts, cut at spaces or line ends where there are any."""
    parts, at = [], 0
    while at < len(text):
        end = at + CHUNK_BYTES
        if end < len(text):
            space = max(text.rfind(c, at, end) for c in " \n")
            if space < 0:
                space = min((i for i in (text.find(c, end) for c in " \t\n\v\f\r") if i >= 0), default=len(text))
            end = space + 1
        parts.append(text[at:end])
        at = end
    return parts


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder for this file; tasks on the same worker share what it remembers."""
    return WordEncoder(path)
