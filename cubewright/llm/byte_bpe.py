"""Encode whole texts with a byte-level BPE vocabulary, each distinct word once.

A byte-level pre-tokeniser always starts a new piece at a space that stands
before a visible character, so the text between two such spaces encodes the
same wherever it occurs. Looking those words up in a bounded cache, and giving
only unseen ones to the tokenizer, yields the ids of the whole text at several
times the speed. Every call of the tokenizer has a cost of its own, so the
unseen words of many texts are joined and encoded together. A text that
contains one of the vocabulary's added tokens is encoded as a whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BEFORE_WORD = re.compile(r" (?=\S)")
OTHER_SPACE = re.compile(r" (?!\S)")
# Entries of about 50 bytes. A full cache keeps only the words of the latest block.
CACHE_WORDS = 500_000
# Characters of text that are looked up together.
BLOCK_CHARS = 8_000_000
# Unseen words that the tokenizer gets as one text.
JOINED_WORDS = 100
# Texts in one call of the tokenizer, which returns about a hundred bytes for each token.
BATCH_TEXTS = 200
ID_TYPE = np.dtype("<u4")


def split_words(text: str) -> list[str]:
    """The text cut at every space that stands before a visible character."""
    return BEFORE_WORD.split(text) if OTHER_SPACE.search(text) else text.split(" ")


class ByteBpe:
    """A tokenizer file with a cache of encoded words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added)) if added else None
        self.sizes = self.token_bytes()
        # Known words and the bytes of their ids, side by side in compact arrays.
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of every text as little-endian 32-bit integers; none for null or empty."""
        block, held = [], 0
        for text in texts:
            # An added token may take in the spaces around it or cut a word.
            whole = self.added and self.added.search(text or "")
            block.append([text] if whole else split_words(text or ""))
            held += len(text or "")
            if held > BLOCK_CHARS:
                yield from self._encode_block(block)
                block, held = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, block: list[list[str]]) -> Iterator[bytes]:
        # What stands before the first such space has no space of its own.
        starts = self._ids([words.pop(0) for words in block])
        encoded = self._look_up(pa.array(chain.from_iterable(block), pa.large_string()))
        _, offsets, ids = encoded.buffers()
        ends = np.frombuffer(offsets, np.int64)[np.cumsum([0, *map(len, block)])].tolist()
        for start, first, last in zip(starts, ends, ends[1:]):
            yield start + ids[first:last].to_pybytes() if last > first else start

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = []
        for at in range(0, len(texts), BATCH_TEXTS):
            encoded = self.tokenizer.encode_batch_fast(texts[at : at + BATCH_TEXTS], add_special_tokens=False)
            found += [np.array(e.ids, ID_TYPE).tobytes() for e in encoded]
        return found

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of each word, after learning those that are new."""
        at = pc.index_in(words, self.words)
        unseen = words.filter(at.is_null()).dictionary_encode()
        at = pc.replace_with_mask(at, at.is_null(), pc.add(unseen.indices, pa.scalar(len(self.words), pa.int32())))
        self.words = pa.concat_arrays([self.words, unseen.dictionary])
        self.ids = pa.concat_arrays([self.ids, self._word_ids(unseen.dictionary)])
        encoded = self.ids.take(at)
        if len(self.words) > CACHE_WORDS:
            latest = at.unique()
            self.words, self.ids = self.words.take(latest), self.ids.take(latest)
        return encoded

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word and the space before it; no token crosses from one word to the next."""
        texts = words.to_pylist()
        joined = [" " + " ".join(texts[i : i + JOINED_WORDS]) for i in range(0, len(texts), JOINED_WORDS)]
        ids = b"".join(self._ids(joined))
        token_ends = np.cumsum(self.sizes[np.frombuffer(ids, ID_TYPE)])
        word_ends = np.cumsum(1 + pc.binary_length(words).to_numpy())
        ends = (np.searchsorted(token_ends, word_ends) + 1) * ID_TYPE.itemsize
        offsets = np.concatenate(([0], ends)).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])

    def token_bytes(self) -> np.ndarray:
        """How many bytes of text each id stands for.

        The vocabulary writes every byte as one character, so a token's bytes
        are as many as its characters. Added tokens stand for their own text.
        """
        sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            sizes[number] = len(token)
        return sizes


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The tokenizer of a file, loaded once in each Python worker."""
    # A Spark task has one core; the tokenizer's own threads would only contend.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteBpe(path)
