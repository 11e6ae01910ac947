"""Kernels that treat a batch of texts as one array of UTF-8 bytes.

Spark hands Arrow string columns to the operators in this package. Their
bytes already lie end to end, so words, word hashes and repeated pieces can be
found for thousands of texts with a few numpy and Arrow calls. Texts are always
used whole; a batch is only cut between texts, to bound the working memory.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, unless a single text is longer.
SLICE_BYTES = 1 << 19

#: Byte classes for ``runs``: 0 separates, any other value is kept together.
WORD_CLASSES = np.ones(256, np.uint8)
WORD_CLASSES[[0x20, *range(0x09, 0x0E)]] = 0

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def release_memory() -> None:
    """Give freed memory back to the system, as all workers of an executor share its memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bytes, offsets) for consecutive groups of texts (or binary values).

    Null reads as empty.
    A group has about ``size`` bytes. Text i of a group is ``bytes[offsets[i]:offsets[i + 1]]``.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string()
    column = pc.fill_null(column.cast(kind), pa.scalar(b"", pa.binary()).cast(kind))
    if not len(column):
        return
    _, ends, content = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last
    release_memory()


def runs(data: np.ndarray, offsets: np.ndarray,
         classes: np.ndarray = WORD_CLASSES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of one byte class: starts, ends, and the first run of each text.

    Runs never cross texts. The runs of text i are ``firsts[i]:firsts[i + 1]``.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    kind = classes[data]
    change = np.empty(len(data) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    used = kind[starts] != 0
    starts, ends = starts[used], ends[used]
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (in place), so that each bit depends on all."""
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte runs, reading eight bytes of every run at a time."""
    sizes = ends - starts
    hashes = mix(sizes.astype(np.uint64) + np.uint64(0x51ED270B))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    live = np.arange(len(starts))
    done = 0
    while len(live):
        rest = np.minimum(sizes[live] - done, 8).astype(np.uint64)
        keep = np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - rest * np.uint64(8))
        hashes[live] = mix((hashes[live] * np.uint64(0x2545F4914F6CDD1D))
                           ^ (blocks[starts[live] + done] & keep))
        done += 8
        live = live[sizes[live] > done]
    return hashes


LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: Visible ASCII characters other than letters.
MARK = np.zeros(256, bool)
MARK[0x21:0x7F] = ~LETTER[0x21:0x7F]


def after_letters(data: np.ndarray) -> np.ndarray:
    """Where an ASCII letter is followed by an ASCII digit or punctuation mark."""
    return np.flatnonzero(LETTER[data[:-1]] & MARK[data[1:]]) + 1


class PieceCodes:
    """Remembers the bytes that ``encode`` gives for each distinct piece of text.

    ``encode`` maps a list of distinct strings to a list of byte strings; it is
    called with few strings at a time, as tokenizers need much memory for each.
    When the answers kept take about ``limit`` bytes, those not used since the last
    time that this happened are forgotten, to be worked out anew when needed.
    """

    #: What Python adds to each piece and its code.
    ENTRY_BYTES = 200

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 16 << 20):
        self.encode, self.limit, self.used = encode, limit, 0
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, pieces: list[str]) -> list[bytes]:
        if self.used > self.limit:
            self.recent, self.older, self.used = {}, self.recent, 0
        recent, older = self.recent, self.older
        missing = []
        for piece in pieces:
            if piece not in recent:
                self.used += self.ENTRY_BYTES + 2 * len(piece)
                if piece in older:
                    recent[piece] = older[piece]
                else:
                    missing.append(piece)
        for i in range(0, len(missing), 2000):
            some = missing[i:i + 2000]
            recent.update(zip(some, self.encode(some), strict=True))
        return [recent[piece] for piece in pieces]


def encode_pieces(data: np.ndarray, offsets: np.ndarray, cuts: list[np.ndarray],
                  codes: PieceCodes) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate, text by text, the codes of the pieces between ``cuts``.

    ``cuts`` are the places where a text may be cut without changing its
    codes. Returns the codes' bytes and where each text's bytes begin and end.
    """
    mark = np.zeros(len(data) + 1, bool)
    for at in (*cuts, offsets):
        mark[at] = True
    edges = np.flatnonzero(mark)
    if len(edges) < 2:
        return np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges),
                                              pa.py_buffer(np.ascontiguousarray(data)))
    coded = pieces.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    joined = pa.array(codes(distinct), pa.large_binary()).take(coded.indices)
    _, ends, content = joined.buffers()
    ends = np.frombuffer(ends, np.int64)[:len(edges)]
    content = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    return content[:ends[-1]], ends[np.searchsorted(edges, offsets)]


def binary_column(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """One binary value for each text, from (bytes, offsets) of consecutive slices."""
    arrays = [pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(content))])
        for content, offsets in parts]
    return pa.concat_arrays(arrays).cast(pa.binary()) if arrays else pa.array([], pa.binary())
