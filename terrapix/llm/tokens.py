"""Tokenisation of whole texts with a vocabulary file of the ``tokenizers`` library.

The vocabularies used here split at white space before anything else, so the
ids of a text are the ids of its words in sequence.  Each Python worker keeps
the ids of the words it has seen, which makes repeated words a dictionary look-up.
Many texts together need one look-up per distinct word.
"""

from __future__ import annotations

import os
import string
from array import array
from unicodedata import is_normalized

_PUNCTUATION = string.punctuation.encode()

_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARACTERS = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
"""The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from U+0100."""

MAX_CACHED_WORDS = 1_000_000
"""Words remembered per Python worker (about 200 bytes each); beyond it, those not met lately are forgotten."""

TEXT_BYTES_AT_ONCE = 8 << 20
"""Text that is encoded together: enough for words to repeat, and little beside the words remembered."""

_encoders: dict[str, "WordEncoder"] = {}


def default_vocabulary() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder(dict):
    """Token ids of words, as native 32-bit unsigned integers; words are encoded when first looked up."""

    def __init__(self, vocabulary: bytes, max_words: int = MAX_CACHED_WORDS):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenize = self._tokenizer.model.tokenize
        self._max_words = max_words
        self._earlier: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self._earlier.get(word)
        if ids is None:
            stem = word.rstrip(_PUNCTUATION)
            if b"<|" in word:  # may hold a special token
                ids = self._any(word)
            elif not stem or stem == word:
                ids = self._letters(word) or self._any(word)
            elif stem[-1:].isalnum() or self._letters(stem):
                # signs after a letter or digit form a piece of their own; after another sign they join it
                ids = self[stem] + self[word[len(stem):]]
            else:
                ids = self._any(word)
        self[word] = ids
        return ids

    def _letters(self, word: bytes) -> bytes | None:
        """Ids of a word of plain Latin letters, which is one piece for the model once in lower case; else None."""
        text = word.decode().lower()
        if not text.isalpha():
            return None
        if not text.isascii():
            if max(text) >= "\u0250" or not is_normalized("NFC", text):
                return None
            text = text.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return array("I", [t.id for t in self._tokenize(text)]).tobytes()

    def _any(self, word: bytes) -> bytes:
        return array("I", self._tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text without special tokens; empty for NULL."""
        if not text:
            return b""
        self._forget()
        data = text.encode("utf-8", "replace")
        words = (data if b"<|" in data else data.lower()).split()  # special tokens are matched before lower-casing
        return b"".join([self[w] for w in words])

    def encode_all(self, texts) -> list[bytes]:
        """``encode`` for an Arrow array of texts, looking up each distinct word once."""
        import pyarrow as pa
        import pyarrow.compute as pc

        self._forget()
        texts = pc.fill_null(texts, "")
        words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts)))
        places = words.values.dictionary_encode()
        distinct = places.dictionary
        # signs after these letters and digits form a piece of their own, so words that differ in them share a stem
        stems = pc.ascii_rtrim(distinct, characters=string.punctuation)
        apart = pc.and_not(pc.match_substring_regex(stems, "[0-9A-Za-zß-öø-ÿ]$"), pc.match_substring(distinct, "<|"))
        stems = pc.if_else(apart, stems, distinct)
        ids = [self[stem] if len(stem) == len(word) else self[stem] + self[word[len(stem):]]
               for stem, word in zip(_cells(stems), _cells(distinct))]
        ids = pa.array(ids, pa.binary()).take(places.indices)
        return _cells(pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b""))

    def _forget(self) -> None:
        if 2 * len(self) > self._max_words:
            self._earlier = dict(self)
            self.clear()


def _cells(array) -> list[bytes]:
    return array.cast("binary").to_numpy(zero_copy_only=False).tolist()


def text_groups(batches, size: int = TEXT_BYTES_AT_ONCE):
    """The rows of Arrow batches (doc_id, text) in their order, regrouped into batches that end when ``size`` bytes are full."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    held, room = [], size
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()
        ends = np.cumsum(sizes + 64, dtype=np.int64)  # rows without text fill a batch too
        start = done = 0
        while start < len(ends):
            stop = int(np.searchsorted(ends, done + room)) + 1
            held.append(batch.slice(start, stop - start))
            if stop > len(ends):
                room -= int(ends[-1]) - done
                break
            yield pa.concat_batches(held)
            start, done, held, room = stop, int(ends[stop - 1]), [], size
    if held:
        yield pa.concat_batches(held)


def worker_encoder(vocabulary: bytes) -> WordEncoder:
    """The worker's encoder for a vocabulary file's content, made once per Python worker."""
    import zlib

    key = f"{len(vocabulary)}-{zlib.crc32(vocabulary)}"
    if key not in _encoders:
        _encoders[key] = WordEncoder(vocabulary)
    return _encoders[key]


def read_vocabulary(path: str) -> bytes:
    """The vocabulary file's content, read on the driver and shipped with the job (1 to 2 MB)."""
    with open(path, "rb") as f:
        return f.read()
