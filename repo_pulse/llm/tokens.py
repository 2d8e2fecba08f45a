"""Token ids of whole texts, by a vocabulary file of the tokenizers library.

Vocabularies that drop white space encode each word on its own. For those, a batch is cut
into words, each distinct word is encoded once, and the ids are gathered back into texts;
words that a batch repeats are remembered for later ones. Other vocabularies encode text by text.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 16 << 20
REMEMBERED_WORDS = 500_000
REMEMBERED_LENGTH = 40


def default_vocabulary() -> str:
    """The word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_vocabulary(path: str | None = None) -> bytes:
    """Contents of a vocabulary file, for the functions that ship it to tasks."""
    with open(path or default_vocabulary(), "rb") as file:
        return file.read()


class TextEncoder:
    """Encodes Arrow arrays of texts into flat token ids with offsets per text."""

    def __init__(self, vocabulary: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary.decode("utf-8"))
        self.known: dict[str, bytes] = {}
        self.by_word = all(self._ids(f"{a}{gap}{b}") == self._ids(a) + self._ids(b)
                           for a, b in (("ab", "Cd"), (".", "é"), ("7", "'s"))
                           for gap in (" ", "\n", " \n "))
        self.model = self.tokenizer.model
        self.marks = {mark: self._ids(mark) for mark in ("", ".", ",")}
        self.plain_model = all(
            [t.id for t in self.model.tokenize(word)] + ids == self._ids(word + mark)
            for word in ("a", "the", "retrieval", "xqzjvkw") for mark, ids in self.marks.items())
        self.any_case = self._ids("ABC") == self._ids("abc")

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _encode_new(self, words: list[str]) -> dict[str, bytes]:
        """Ids of distinct words. Plain letters, and a full stop or comma after them, go
        straight to the vocabulary's model, which skips the normalisation they don't need."""
        if not self.plain_model:
            return dict(zip(words, self._encode_all(words)))
        plain, rest = {}, []
        for word in words:
            letters = word[:-1] if word[-1:] in (".", ",") else word
            if word.isascii() and letters.isalpha():
                ids = [t.id for t in self.model.tokenize(letters)]
                plain[word] = array("I", ids + self.marks[word[len(letters):]]).tobytes()
            else:
                rest.append(word)
        return plain | dict(zip(rest, self._encode_all(rest)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offset at which each text starts (one more
        offset than texts). A null text has no ids."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.by_word:
            return _joined(self._encode_all(texts.to_pylist()))
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        which = words.indices.to_numpy()
        repeated = np.bincount(which, minlength=len(words.dictionary)) > 1
        ids, starts = self._words(words.dictionary.to_pylist(), repeated)
        lengths = np.diff(starts)[which]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        shift = np.repeat(starts[which] - ends[:-1], lengths)
        bounds = lists.offsets.to_numpy()
        return ids[shift + np.arange(ends[-1])], ends[bounds - bounds[0]]

    def _words(self, words: list[str], repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.any_case:
            words = [w.lower() if w.isascii() else w for w in words]
        known = self.known
        new = list({w for w in words if w not in known})
        fresh = self._encode_new(new)
        parts = [known[w] if w in known else fresh[w] for w in words]
        room = REMEMBERED_WORDS - len(known)
        if room > 0:
            # Most words of a large corpus are rare; remembering them would fill the worker's memory.
            often = {words[i] for i in np.flatnonzero(repeated)}
            known.update([(w, v) for w, v in fresh.items()
                          if w in often and len(w) <= REMEMBERED_LENGTH][:room])
        return _joined(parts)


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int64) // 4
    return np.frombuffer(b"".join(parts), "<u4"), ends


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> TextEncoder:
    """The encoder of a vocabulary, kept while the Python worker lives."""
    return TextEncoder(vocabulary)
