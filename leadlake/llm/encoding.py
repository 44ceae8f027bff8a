"""Token ids of whole texts, encoding each distinct word of a batch once.

This suits tokenizers that drop white space and never join text across it, nor a letter or
digit with a stop such as a comma after it, like byte-pair encodings with an end-of-word mark:
a text's ids are then its words' ids in a row. Words are cut before stops, so that a word is
encoded once whatever follows it.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadlake.llm.texts import Words, find_words, ragged, slices, string_bytes, word_column, word_hashes

WORD_TOKENIZER = "word_bpe_49k.json"

#: Texts are encoded in slices of about this many bytes; the arrays for one take some 50 times as much memory.
ENCODED_BYTES = 1 << 20


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition, read on the driver and sent to the tasks.

    ``path`` is a file; by default ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes columns of texts; remembers the ids of up to ``remembered`` words.

    When there are more, those that were met again since they were learned stay, as most distinct words of
    a large corpus occur only once.
    """

    def __init__(self, definition: str, remembered: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._starts = np.zeros(0, np.int64)
        self._sizes = np.zeros(0, np.int32)
        self._ids = np.zeros(0, np.int32)
        # The words' hashes in ascending order, and the place of the word that each belongs to.
        self._hashes = np.zeros(0, np.uint64)
        self._hashed = np.zeros(0, np.int64)
        self._met_again = np.zeros(0, bool)

    def _make_room(self) -> None:
        """Forget the words that were not met again, or all if the others fill more than half of the room."""
        kept = np.flatnonzero(self._met_again)
        if not 0 < len(kept) <= self._remembered // 2:
            self._forget()
            return
        self._ids = self._ids[ragged(self._starts[kept], self._sizes[kept])]
        self._words, self._sizes = self._words.take(pa.array(kept)), self._sizes[kept]
        self._starts = np.cumsum(self._sizes, dtype=np.int64) - self._sizes
        places = np.cumsum(self._met_again) - 1
        still = self._met_again[self._hashed]
        self._hashes, self._hashed = self._hashes[still], places[self._hashed[still]]
        self._met_again = np.zeros(len(kept), bool)

    def _learn(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Add the ids of new words to those remembered; return the words' places."""
        ids, sizes = [self._ids], []
        for first in range(0, len(words), 1000):
            some = words[first : first + 1000].to_pylist()
            encoding = self._tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(encoding.ids, np.int32))
            places = np.array(encoding.word_ids, np.int64)
            sizes.append(np.bincount(places, minlength=len(some)).astype(np.int32))
        new = np.concatenate(sizes)
        places = np.arange(len(self._words), len(self._words) + len(words))
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(new, dtype=np.int64) - new])
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._sizes = np.concatenate(ids), np.concatenate([self._sizes, new])
        order = np.argsort(hashes)
        at = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, at, hashes[order])
        self._hashed = np.insert(self._hashed, at, places[order])
        self._met_again = np.concatenate([self._met_again, np.zeros(len(words), bool)])
        return places

    def _find(self, words: pa.Array) -> np.ndarray:
        """Each word's place among those remembered; new words are learned.

        Words are looked up by hash and then compared, so two words with one hash are not confused.
        """
        if not len(words):
            return np.zeros(0, np.int64)
        data, offsets = string_bytes(words)
        hashes = word_hashes(Words(data, offsets[:-1], offsets[1:], offsets[:-1]))
        places, known = np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        if len(self._hashes):
            # Searching in ascending order stays close in memory.
            order = np.argsort(hashes)
            at = np.empty(len(hashes), np.int64)
            at[order] = np.minimum(np.searchsorted(self._hashes, hashes[order]), len(self._hashes) - 1)
            places = self._hashed[at]
            known = self._hashes[at] == hashes
            same = pc.equal(self._words.take(pa.array(places[known])), words.filter(pa.array(known)))
            known[known] = same.to_numpy(zero_copy_only=False)
        if len(self._words) and len(self._words) + np.count_nonzero(~known) > self._remembered:
            self._make_room()
            return self._find(words)
        self._met_again[places[known]] = True
        if not known.all():
            places[~known] = self._learn(words.filter(pa.array(~known)), hashes[~known])
        return places

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text."""
        data, offsets = string_bytes(texts)
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for first, last in slices(offsets, ENCODED_BYTES):
            which, document = self._word_places(data, offsets[first : last + 1])
            sizes = self._sizes[which]
            ids.append(self._ids[ragged(self._starts[which], sizes)])
            counts.append(np.bincount(document, sizes, last - first).astype(np.int64))
        return np.concatenate(ids), np.concatenate(counts)

    def count(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """The number of ids of each text."""
        data, offsets = string_bytes(texts)
        counts = [np.zeros(0, np.int64)]
        for first, last in slices(offsets, ENCODED_BYTES):
            which, document = self._word_places(data, offsets[first : last + 1])
            counts.append(np.bincount(document, self._sizes[which], last - first).astype(np.int64))
        return np.concatenate(counts)

    def _word_places(self, data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word of some texts, its place among the remembered words, and its text."""
        words = find_words(data[places[0] : places[-1]], places - places[0], lower=False, stops=True)
        column = word_column(words).dictionary_encode()
        return self._find(column.dictionary)[column.indices.to_numpy()], words.document


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that it remembers words between them."""
    return WordEncoder(definition)
