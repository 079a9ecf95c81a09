"""Token ids of whole texts, encoded by the batch.

Most words of a corpus repeat, so a batch is cut into words first and each
distinct word is encoded once. That gives the tokenizer's own ids because such
tokenizers drop white space and never merge across it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Text handled at once, in bytes. Bounds the memory of a task.
CHUNK_BYTES = 1 << 20

# Distinct words a task remembers between batches.
REMEMBERED_WORDS = 150_000

_encoders: dict[int, "TokenEncoder"] = {}


def tokenizer_file(path: str) -> bytes:
    """The content of a tokenizer file, read once and sent along with the tasks. A mere name lies in ``$TOKENIZER_DIR``."""
    with open(path if os.path.dirname(path) else os.path.join(os.environ["TOKENIZER_DIR"], path), "rb") as f:
        return f.read()


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer's definition; by default, of the word-level vocabulary."""
    return tokenizer_file(path or DEFAULT_TOKENIZER).decode()


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` bytes of text each, one row at least."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(size):
            done = size[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(size, done + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def spans_to_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length`` of every span, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class TokenEncoder:
    """Encodes columns of text. Use ``TokenEncoder.of`` to share one per Python worker."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.id_type = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.ends_word = None
        if suffix:
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> TokenEncoder:
        key = hash(definition)
        if key not in _encoders:
            _encoders[key] = cls(definition)
        return _encoders[key]

    def forget_words(self) -> None:
        """Free the remembered words; for the end of a task, as idle Python workers keep their memory."""
        self.known.clear()
        pa.default_memory_pool().release_unused()

    def encode(self, text: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin (one more entry for the end).

        A null text counts as empty. ``end_id`` is appended to every text.
        """
        text = pc.fill_null(text, "")
        if self.ends_word is None:
            each = [np.asarray(e.ids, dtype=self.id_type)
                    for e in self.tokenizer.encode_batch_fast(text.to_pylist(), add_special_tokens=False)]
            ids = np.concatenate([*each, np.empty(0, self.id_type)])
            starts = np.concatenate([[0], np.cumsum([len(e) for e in each], dtype=np.int64)])
        else:
            ids, starts = self._encode_by_word(text)
        if end_id is None:
            return ids, starts
        return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))

    def _encode_by_word(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # The tokenizer lower-cases, and separates a letter or number from the marks
        # after it, so doing both first changes no id and leaves fewer words. Letters
        # beyond Latin-1 stay, as some change in lower case with what follows them.
        text = pc.replace_substring_regex(pc.ascii_lower(text), r"([a-z0-9À-ÖØ-öø-ÿ])([.,;:!?|)]+)(\s|$)", r"\1 \2\3")
        words = pc.ascii_split_whitespace(text)
        coded = words.values.slice(words.offsets[0].as_py()).dictionary_encode()
        coded_ids = self._word_ids(coded.dictionary.to_pylist())
        lengths = np.fromiter(map(len, coded_ids), np.int64, len(coded_ids)) // self.id_type.itemsize
        flat = np.frombuffer(b"".join(coded_ids), self.id_type)
        index = coded.indices.to_numpy(zero_copy_only=False)
        each = lengths[index]
        ids = flat[spans_to_positions((np.cumsum(lengths) - lengths)[index], each)]
        offsets = words.offsets.to_numpy()
        return ids, np.concatenate([[0], np.cumsum(each)])[offsets - offsets[0]]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        new = [w for w, ids in zip(words, found, strict=True) if ids is None]
        if not new:
            return found
        got: dict[str, bytes] = {}
        # A word of letters is one unit to the tokenizer and ends in one
        # end-of-word token, so many can be encoded as one text and told apart.
        letters = [w for w in new if w.isalpha()]
        groups = [letters[i:i + 256] for i in range(0, len(letters), 256)]
        alone = [w for w in new if not w.isalpha()]
        for group, coded in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.asarray(coded.ids, dtype=self.id_type)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(group):
                alone += group
                continue
            data, cuts = ids.tobytes(), [0, *(ends * self.id_type.itemsize).tolist()]
            got.update((w, data[a:b]) for w, a, b in zip(group, cuts, cuts[1:]))
        for word, coded in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False), strict=True):
            got[word] = np.asarray(coded.ids, dtype=self.id_type).tobytes()
        if len(self.known) < REMEMBERED_WORDS:
            self.known.update(got)
        return [got[w] if ids is None else ids for w, ids in zip(words, found, strict=True)]


def binary_rows(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value per span of ``values`` between consecutive ``starts``."""
    offsets = pa.py_buffer((starts * values.itemsize).astype(np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())
