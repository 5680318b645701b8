"""Token ids of whole texts, encoded with the tokenizers library inside Arrow tasks."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

#: How byte-level vocabularies write bytes: printable Latin-1 characters stand for
#: themselves, the others for the characters from U+0100 on.
BYTE_LETTERS = {b: 256 + n for n, b in enumerate(
    b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255))}


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches between rows so that each part holds about ``most_bytes`` of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def lower_words(texts: pa.Array) -> pa.Array:
    """Lower-cases A-Z, except in words with ``<|``: control strings are matched as they are spelt, before lower-casing."""
    lower, marked = pc.ascii_lower(texts), pc.match_substring(texts, "<|")
    if not pc.any(marked).as_py():
        return lower
    words = pc.ascii_split_whitespace(texts.filter(marked))
    flat = words.flatten()
    flat = pc.if_else(pc.match_substring(flat, "<|"), flat, pc.ascii_lower(flat))
    return pc.replace_with_mask(lower, marked, pc.binary_join(pa.ListArray.from_arrays(words.offsets, flat), " "))


class WordTokenizer:
    """Encodes texts word by word and remembers the ids of words.

    For tokenizers that drop white space and never join characters across it
    (the file's normaliser and split pattern say so), the ids of a text are the
    ids of its words in a row, which the tests check against the library's
    encoding of whole texts. A word that ends in a full stop or comma is looked
    up without it, as the pattern always splits there after a letter. Words of
    Latin letters alone are one unit of the split pattern and go straight to the
    library's model, which takes a quarter of the time. The memory is emptied
    when it would hold more than ``most_words``.
    """

    def __init__(self, path: str, most_words: int = 600_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.most_words = most_words
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        model, rest = self.tokenizer.model, []
        for w in words:
            if w.isalpha() and max(w) < "\u0130":
                letters = w if w.isascii() else w.lower().encode().decode("latin-1").translate(BYTE_LETTERS)
                self.known[w] = array("i", [t.id for t in model.tokenize(letters)]).tobytes()
            else:
                rest.append(w)
        for w, e in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[w] = array("i", e.ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row (int32), and for each text the number of ids up to its end; NULL counts as empty."""
        texts = lower_words(pc.fill_null(texts, ""))
        texts = pc.replace_substring_regex(texts, r"([a-z])([.,])", r"\1 \2")
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) + len(distinct) > self.most_words:
            self.known.clear()
        self._learn([w for w in distinct if w not in self.known])
        pieces = [self.known[w] for w in distinct]
        length = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        flat = np.frombuffer(b"".join(pieces), np.int32)
        which = words.indices.to_numpy(zero_copy_only=False)
        each = length[which]
        upto = np.concatenate([[0], np.cumsum(each)])
        first = np.cumsum(length) - length
        ids = flat[np.repeat(first[which] - upto[:-1], each) + np.arange(upto[-1])]
        ends = upto[lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()]
        return ids, ends

    def encode_documents(self, texts: pa.Array, end_id: int = END_ID) -> list[np.ndarray]:
        """The ids of each text, closed by the end id."""
        ids, ends = self.encode(texts)
        closed = np.insert(ids, ends, end_id)
        return np.split(closed, (ends + np.arange(1, len(ends) + 1))[:-1]) if len(ends) else []


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for a file; tasks that run in the same worker share it and the words it knows."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
