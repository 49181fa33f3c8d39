"""Token ids of whole Arrow batches, encoding only words that were not seen lately.

The tokenizers used here never join characters across the start of a run of white space, so a text's
ids are those of its words (with the white space before each) one after another. Words are told
apart by 64-bit hashes; each worker process keeps the ids of words that it has seen.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from typing import TYPE_CHECKING

import numpy as np

from fieldstone.llm.texthash import SPACE, chunks, run_hashes

if TYPE_CHECKING:
    from tokenizers import Tokenizer

KEEP_WORDS = 750_000
PART_WORDS = 4096
TEXT_WORDS = 64
PLACES = 1 << 22
#: Last bytes of the UTF-8 white space characters beyond ASCII, and the bytes before those.
_WIDE_SPACE_ENDS = [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
_WIDE_SPACE_MIDDLES = [0xC2, 0x80, 0x81, 0x9A]
_LETTER = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_MARK = np.array([0x21 <= b < 0x7F and not chr(b).isalnum() for b in range(256)])
#: Second bytes, after 0xC3, of the accented Latin letters.
_ACCENTED = np.array([0x80 <= b < 0xC0 and b not in (0x97, 0xB7) for b in range(256)])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The vocabulary file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts with ``encode`` (words to lists of ids), which is called for words not seen lately."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], breaks: np.ndarray = SPACE, marks_apart: bool = True,
                 id_bytes: np.ndarray | None = None):
        """``breaks``: the white space that words begin with; ``marks_apart``: punctuation after a letter begins a new one.

        ``id_bytes``: how many bytes of text each id stands for, if ids spell out the text. New words are then
        encoded many at a time, as running text, which takes half as long.
        """
        self.encode_words, self.breaks, self.marks_apart, self.id_bytes = encode, breaks, marks_apart, id_bytes
        self._forget()

    def _forget(self) -> None:
        # A word's hash gives its place, which holds the number of the last word learnt there. Number 0 is no word.
        self.places = np.zeros(PLACES, np.int32)
        self.keys, self.at, self.sizes = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and how many each word has."""
        texts = [word.decode() for word in words]
        if self.id_bytes is not None:
            # Where a word ends in white space or the next one doesn't begin with it, they would not stay apart.
            apart = [True, *(k % TEXT_WORDS == 0 or not self.breaks[words[k][0]] or texts[k - 1][-1].isspace() for k in range(1, len(words)))]
            cuts = np.append(np.flatnonzero(apart), len(words)).tolist()
            texts = ["".join(texts[a:b]) for a, b in pairwise(cuts)]
        found = self.encode_words(texts)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
        if self.id_bytes is not None:
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
            sizes = np.diff(np.searchsorted(np.cumsum(self.id_bytes[ids]), ends, "right"), prepend=0)
        return ids, sizes

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        ids, sizes = self._encode(words)
        at = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate((self.ids, ids))
        self.places[(keys % PLACES).astype(np.int64)] = np.arange(len(self.keys), len(self.keys) + len(keys))
        self.keys, self.at, self.sizes = (np.concatenate(pair) for pair in ((self.keys, keys), (self.at, at), (self.sizes, sizes)))

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        new = self.breaks[data]
        new[1:] &= ~self.breaks[data[:-1]]
        wide = np.isin(data[1:-1], _WIDE_SPACE_ENDS) & np.isin(data[:-2], _WIDE_SPACE_MIDDLES)
        new[2:] &= ~wide
        if self.marks_apart:
            letter = _LETTER[data[:-1]]
            letter[1:] |= _ACCENTED[data[1:-1]] & (data[:-2] == 0xC3)
            new[1:] |= letter & _MARK[data[1:]]
        new[offsets[:-1][offsets[:-1] < len(data)]] = True
        return np.flatnonzero(new)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        for begin, end in chunks(offsets, 1 << 20):
            own = offsets[begin:end + 1] - offsets[begin]
            part = data[offsets[begin]:offsets[end]]
            if not len(part):
                yield from [np.zeros(0, np.int32)] * (end - begin)
                continue
            starts = self._word_starts(part, own)
            hashes = run_hashes(part, starts)
            if len(self.keys) > KEEP_WORDS:
                self._forget()
            word = self.places.take((hashes % PLACES).astype(np.int64))
            unknown = np.flatnonzero(self.keys.take(word) != hashes)
            if len(unknown):
                keys, first, which = np.unique(hashes[unknown], return_index=True, return_inverse=True)
                word[unknown] = len(self.keys) + which
                stops, new = np.append(starts[1:], len(part)), unknown[first]
                raw = part.tobytes()
                self._learn(keys, [raw[a:b] for a, b in zip(starts[new].tolist(), stops[new].tolist(), strict=True)])
            sizes = self.sizes.take(word)
            ends = np.cumsum(sizes)
            ids = self.ids[np.arange(ends[-1]) + np.repeat(self.at.take(word) - ends + sizes, sizes)]
            cuts = np.concatenate(([0], ends))[np.searchsorted(starts, own)]
            for k in range(end - begin):
                yield ids[cuts[k]:cuts[k + 1]]


def _id_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """How many bytes each id stands for, if the tokenizer's ids spell out every text byte by byte."""
    from tokenizers.pre_tokenizers import ByteLevel

    known, model, split = tokenizer.get_vocab(with_added_tokens=False), tokenizer.model, tokenizer.pre_tokenizer
    if (tokenizer.normalizer is not None or not isinstance(split, ByteLevel) or split.add_prefix_space or not split.use_regex
            or model.end_of_word_suffix or model.continuing_subword_prefix or not known.keys() >= set(ByteLevel.alphabet())):
        return None
    sizes = np.zeros(max(known.values()) + 1, np.int64)
    sizes[list(known.values())] = list(map(len, known))
    return sizes


@lru_cache(4)
def json_encoder(path: str) -> WordEncoder:
    """Encoder for a vocabulary file of the tokenizers library; special tokens are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    spelled = _id_bytes(tokenizer)

    def encode(words: list[str]) -> list[list[int]]:
        # In parts, as the library's own result for a word takes far more memory than its ids.
        part = PART_WORDS if spelled is None else PART_WORDS // TEXT_WORDS
        return [e.ids for a in range(0, len(words), part) for e in tokenizer.encode_batch_fast(words[a:a + part], add_special_tokens=False)]

    return WordEncoder(encode, id_bytes=spelled)
