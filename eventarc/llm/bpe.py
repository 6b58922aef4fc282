"""Byte-level BPE as a transducer, built state by state while it reads.

``BpeTransducer`` turns a merge table (token bytes -> rank) into a transducer
that reads a piece token by token. The construction rests on a property of BPE:
a token sequence is the encoding of its text exactly if every two neighbours
are, taken alone, the encoding of theirs. So it takes the longest token that
fits the one before, and goes back where none does. A state is what is left to
read, with the longest token there; it is made the first time some input reaches
it and reused from then on.
"""

from __future__ import annotations

import base64
import codecs
import struct
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The pattern that the vocabulary was made with: contractions, then words, numbers and other
#: signs with the space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Beyond these counts all states, and the newer half of the cached pieces, are dropped, to bound a worker's memory.
MAX_STATES = 100_000  # about 100 bytes each
MAX_PIECES = 200_000  # about 200 bytes each
#: Longer pieces are rare, so neither they nor their states are kept.
KEPT_LENGTH = 64
#: So many answers to whether two tokens fit are kept, each in the one place that its tokens give. A prime spreads them.
FITS = (1 << 19) - 1
#: Stands for the rank of a merge that doesn't happen.
NEVER = 1 << 60
#: So many ids are decoded at once.
DECODED_AT_ONCE = 4096
#: So many rows of a frame are Python objects at once.
ROWS_AT_ONCE = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> rank, from a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BpeTransducer:
    """Encodes pieces of bytes by ``ranks``; ids are the ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: What a token can begin with -> the longest token in that, as ``_first`` finds it, or None if not known yet.
        self._begun: dict[bytes, int | None] = {token[:n]: None for token in ranks for n in range(1, len(token) + 1)}
        self._begun[b""] = -1
        self._edges: dict[int, dict] = {0: {}, -1: {}}
        self._fits = array("Q", bytes(8 * FITS))
        self._reset()

    def _reset(self) -> None:
        """Forget all states: ends of pieces and the longest token that each begins with."""
        self._states: dict[bytes, int] = {}

    def merge(self, data: bytes, until: int = 1) -> list[bytes]:
        """BPE by its definition: join the pair of lowest rank, the first of equals, while more than ``until`` parts are left."""
        parts, get = [data[i:i + 1] for i in range(len(data))], self.ranks.get
        while len(parts) > until:
            ranks = [get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            rank = min(ranks)
            if rank == NEVER:
                break
            at = ranks.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _first(self, data: bytes) -> int:
        """The longest token that encodes to itself and begins ``data``, which some token begins with; -1 if there is none."""
        found = self._begun[data]
        if found is None:
            found = self._begun[data] = self.ranks[data] if data in self.ranks and self.merge(data) == [data] else self._first(data[:-1])
        return found

    def _longest(self, piece: bytes, start: int) -> int:
        """The longest token at a place of a piece."""
        end, begun = start + 1, self._begun
        while end <= len(piece) and piece[start:end] in begun:
            end += 1
        return self._first(piece[start:end - 1])

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int, int]]:
        """The parts that stand at the left (0) or right (-1) end of a token while it is merged: bytes, rank when made, rank when taken in."""
        found = self._edges[side].get(token)
        if found is None:
            part, taken, found = self.tokens[token], NEVER, []
            while len(part) > 1:
                made = self.ranks[part]
                found.append((part, made, taken))
                part, taken = self.merge(part, until=2)[side], made
            found.append((part, -1, taken))
            self._edges[side][token] = found
        return found

    def _fit(self, left: int, right: int) -> bool:
        """Whether the two tokens, one after the other, are what their joined bytes encode to."""
        pair = (left << 31 | right) + 1
        at = pair % FITS
        found = self._fits[at]
        if found >> 1 != pair:
            found = self._fits[at] = pair << 1 | self._stay_apart(left, right)
        return found & 1 == 1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo the merges at the border, the latest first. Two parts that meet there must not merge before either is taken in elsewhere."""
        ending, opening, get = iter(self._edge(left, -1)), iter(self._edge(right, 0)), self.ranks.get
        (a, a_made, a_taken), (b, b_made, b_taken) = next(ending), next(opening)
        while True:
            rank = get(a + b, NEVER)
            if rank < a_taken and rank <= b_taken:
                return False
            if a_made > b_made:
                a, a_made, a_taken = next(ending)
            elif b_made >= 0:
                b, b_made, b_taken = next(opening)
            else:
                return True

    def encode(self, piece: bytes) -> list[int]:
        if len(self._states) > MAX_STATES:
            self._reset()
        states, tokens = self._states if len(piece) <= KEPT_LENGTH else None, self.tokens
        out, at, dead = [], 0, set()  # no encoding of the whole piece has a border at a dead place
        while at < len(piece):
            if states is None:
                token = self._longest(piece, at)
            elif (token := states.get(left := piece[at:])) is None:
                token = states[left] = self._longest(piece, at)
            while token < 0 or (end := at + len(tokens[token])) in dead or out and not self._fit(out[-1], token):
                if token >= 0:
                    token = self._first(tokens[token][:-1])
                elif out:
                    dead.add(at)
                    token = out.pop()
                    at -= len(tokens[token])
                else:
                    raise ValueError(f"the vocabulary has no tokens for {piece[:KEPT_LENGTH]!r}")
            out.append(token)
            at = end
        return out


class TextEncoder:
    """Encodes whole texts, each match of the split pattern on its own."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer = BpeTransducer(ranks)
        self.split = regex.compile(pattern).findall
        self.pieces: dict[str, bytes] = {}

    def _packed(self, piece: str) -> bytes:
        ids = self.transducer.encode(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        known = self.pieces
        pieces = self.split(text)
        found = list(map(known.get, pieces))
        if None in found:
            if len(known) > MAX_PIECES:
                oldest = dict(islice(known.items(), MAX_PIECES // 2))  # common pieces come early
                known.clear()
                known.update(oldest)
            for at, piece in enumerate(pieces):
                if found[at] is None:
                    found[at] = ids = known.get(piece) or self._packed(piece)
                    if len(piece) <= KEPT_LENGTH:
                        known[piece] = ids
        return b"".join(found)


def decode_stream(ids: Sequence[int], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text in runs as it becomes complete: a character whose bytes are spread over two runs waits for its last byte.

    Bytes that are no UTF-8 become U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for start in range(0, len(ids), DECODED_AT_ONCE):
        yield machine.decode(b"".join(map(tokens.__getitem__, ids[start:start + DECODED_AT_ONCE])))
    yield machine.decode(b"", final=True)


_encoders: dict[str, TextEncoder] = {}
_tokens: dict[str, dict[int, bytes]] = {}


def _encoder(path: str) -> TextEncoder:
    """One encoder for each file and Python worker."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(read_ranks(path))
    return _encoders[path]


def _token_table(path: str) -> dict[int, bytes]:
    """The bytes of each id. Decoding runs in a worker of its own and needs nothing else."""
    if path not in _tokens:
        _tokens[path] = {rank: token for token, rank in read_ranks(path).items()}
    return _tokens[path]


def _values(column: pa.Array) -> Iterator:
    """A column's values, of which few are Python objects at a time."""
    for start in range(0, len(column), ROWS_AT_ONCE):
        yield from column.slice(start, ROWS_AT_ONCE).to_pylist()


def _joined(values: Iterable[bytes], kind: pa.DataType) -> pa.Array:
    """A column of these bytes, held once: each value is let go when it is added."""
    data, ends = bytearray(), array("q", [0])
    for value in values:
        data += value
        ends.append(len(data))
    column = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return column.cast(kind)


def encode_bpe(text: Column, ranks_file: str) -> Column:
    """The ids of a text column, as binary little-endian unsigned 32-bit numbers; a null text counts as empty.

    ``ranks_file`` is a path that every worker can open.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return _joined(map(_encoder(ranks_file).encode, _values(texts)), pa.binary())

    return encode(F.coalesce(text, F.lit("")))


def decode_bpe(ids: Column, ranks_file: str) -> Column:
    """The text of a column made by ``encode_bpe``; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        tokens = _token_table(ranks_file)
        return _joined(("".join(decode_stream(np.frombuffer(own, "<u4").tolist(), tokens)).encode() for own in _values(ids)), pa.string())

    return decode(F.coalesce(ids, F.lit(b"")))
