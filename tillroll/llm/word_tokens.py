"""Fast exact token ids for tokenizers whose tokens never cross white space.

Texts are split at spaces and line feeds, and each distinct word of a block is
tokenised once. Plain words (letters, perhaps with a full stop or comma behind)
go straight to the vocabulary's merge model and are remembered; all others take
the tokenizer's full path.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Remembered words; beyond it the memory starts afresh.
REMEMBERED = 200_000


class WordTokenizer:
    """A lower-casing byte-pair tokenizer applied word by word."""

    def __init__(self, path: str) -> None:
        self.whole = Tokenizer.from_file(path)
        self.model = self.whole.model
        self.known: dict[str, bytes] = {}
        # The byte alphabet of the vocabulary: printable characters stand for themselves.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        self.letters = dict(zip(plain, map(chr, plain))) | {b: chr(256 + i) for i, b in enumerate(rest)}

    @staticmethod
    @lru_cache(1)
    def shared(path: str) -> WordTokenizer:
        """The tokenizer of this process; a reused worker keeps its remembered words."""
        return WordTokenizer(path)

    def _merged(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            spelled = word if word.isascii() else "".join(map(self.letters.__getitem__, word.encode()))
            ids = self.known[word] = np.array([t.id for t in self.model.tokenize(spelled)], "<u4").tobytes()
        return ids

    def word_ids(self, word: str) -> bytes:
        """Ids of a word without white space, as little-endian 32-bit numbers."""
        if word.isascii() or _simple(word):
            if word.isalpha():
                return self._merged(word.lower())
            if word[-1:] in (".", ",") and word[:-1].isalpha():
                return self._merged(word[:-1].lower()) + self._merged(word[-1])
        return np.array(self.whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text; null counts as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        found = [self.word_ids(w) for w in words.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        pool, first = np.frombuffer(b"".join(found), "<u4"), np.cumsum(sizes) - sizes
        which = words.indices.to_numpy()
        counts = sizes[which]
        ends = np.cumsum(counts)
        flat = pool[np.arange(counts.sum()) + np.repeat(first[which] - (ends - counts), counts)]
        bounds = np.concatenate([[0], ends])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return [flat[i:j] for i, j in zip(bounds, bounds[1:])]


@lru_cache(4096)
def _plain_letter(letter: str) -> bool:
    return letter <= "ɏ" and len(letter.lower()) == 1 and unicodedata.normalize("NFC", letter) == letter


def _simple(word: str) -> bool:
    """Whether lower-casing and composing a word cannot depend on more than its single letters."""
    return all(map(_plain_letter, word))
