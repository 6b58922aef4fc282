"""Token ids of texts from a tokenizers vocabulary, fast enough for a whole corpus."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Beyond this count, the newer half of the remembered chunks is dropped, to bound a worker's memory. Common words come early and stay.
MAX_CHUNKS = 600_000  # about 30 bytes each
#: Texts are tokenized together until they have so many characters.
CHARACTERS_AT_ONCE = 3_000_000

_space_before_space = re.compile(r"\s ").search
_space_after_word = re.compile(r"(?<=\S) ")


def _chunks(texts: list[str]) -> pa.ListArray:
    """Cuts at each space that follows a word; no byte-level pre-token crosses such a cut. All chunks of a text but the first lack their first space."""
    spaced = [at for at, text in enumerate(texts) if _space_before_space(text)]
    if not spaced:
        return pc.split_pattern(pa.array(texts, pa.string()), " ")
    order = np.arange(len(texts))
    order[spaced] = len(texts) + np.arange(len(spaced))
    plain = pc.split_pattern(pa.array(texts, pa.string()), " ")
    return pa.concat_arrays([plain, pa.array([_space_after_word.split(texts[at]) for at in spaced], plain.type)]).take(pa.array(order))


class ChunkedTokenizer:
    """``encode_batch`` gives what ``tokenizers`` gives, as little-endian unsigned 32-bit ids.

    Most words of a corpus are repeated, so each chunk between spaces is
    tokenized once and remembered. Strings that look like special tokens are
    ordinary text. The file must hold a byte-level BPE tokenizer.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[number for token, number in vocabulary.items() if token.startswith("\u0120")]] = True  # stands for a space
        # The remembered chunks and the ids of each.
        self.known, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _tokenize(self, chunks: list[str]) -> tuple[pa.Array, pa.Array]:
        """The chunks in a new order, and the ids of each.

        Plain words are tokenized as one text, a space before each, and parted again at the tokens that hold a space.
        """
        words, others = [], []
        for chunk in chunks:
            (words if chunk and " " not in chunk and not chunk[-1].isspace() else others).append(chunk)
        made = pa.array([self._ids(f" {chunk}").tobytes() for chunk in others], pa.large_binary())
        if words:
            ids = self._ids(" " + " ".join(words))
            cuts = np.append(4 * np.flatnonzero(self.opens_word[ids]), 4 * len(ids))
            if len(cuts) != len(words) + 1:
                raise ValueError("the tokenizer does not begin a token at each space before a word")
            made = pa.concat_arrays([pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(cuts), pa.py_buffer(ids)]), made])
        return pa.array(words + others, pa.string()), made

    def _remember(self, chunks: pa.Array, ids: pa.Array) -> None:
        if len(self.known) > MAX_CHUNKS:
            self.known, self.ids = self.known[:MAX_CHUNKS // 2], self.ids[:MAX_CHUNKS // 2]
        short = pc.less_equal(pc.utf8_length(chunks), 64)
        self.known, self.ids = pa.concat_arrays([self.known, chunks.filter(short)]), pa.concat_arrays([self.ids, ids.filter(short)])

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each different chunk is looked up once; the ids of all texts are then taken from one table."""
        chunks = _chunks(texts)
        starts = chunks.offsets.to_numpy()
        chunks = chunks.flatten()
        later = np.ones(len(chunks), bool)
        later[starts[:-1]] = False
        firsts = [self._ids(chunk).tobytes() for chunk in chunks.filter(pa.array(~later)).to_pylist()]
        coded = chunks.filter(pa.array(later)).dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=self.known)
        new, new_ids = self._tokenize(coded.dictionary.filter(place.is_null()).to_pylist())
        # The table has the remembered chunks, then the new ones, then the texts' first chunks.
        table = pa.concat_arrays([self.ids, new_ids, pa.array(firsts, pa.large_binary())])
        place = pc.coalesce(place, pc.add(pc.index_in(coded.dictionary, value_set=new), pa.scalar(len(self.known), pa.int32())))
        at = np.empty(len(chunks), "int32")
        at[later] = place.to_numpy()[coded.indices.to_numpy()]
        at[~later] = len(self.known) + len(new) + np.arange(len(texts))
        self._remember(new, new_ids)

        _, offsets, data = table.take(pa.array(at)).buffers()
        ends = np.frombuffer(offsets, "int64")[starts].tolist()
        for start, end in zip(ends[:-1], ends[1:]):
            yield data[start:end].to_pybytes()

    def encode_batch(self, texts: Iterable[str]) -> Iterator[bytes]:
        waiting, n_characters = [], 0
        for text in texts:
            waiting.append(text)
            n_characters += len(text)
            if n_characters >= CHARACTERS_AT_ONCE:
                yield from self._encode(waiting)
                waiting, n_characters = [], 0
        if waiting:
            yield from self._encode(waiting)


_tokenizers: dict[str, ChunkedTokenizer] = {}


def tokenizer(path: str) -> ChunkedTokenizer:
    """One tokenizer for each file and Python worker."""
    if path not in _tokenizers:
        _tokenizers[path] = ChunkedTokenizer(path)
    return _tokenizers[path]


def ids_of(texts: pd.Series, path: str) -> Iterator[bytes]:
    """The ids of each text; a null text counts as empty."""
    return tokenizer(path).encode_batch("" if text is None else text for text in texts)
