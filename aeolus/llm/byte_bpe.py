"""Byte-level BPE in two tiers, and its exact inverse.

A pre-token that is itself in the vocabulary is resolved by one probe of a
minimal perfect hash. The others are built up from their bytes: neighbours sit
in a linked list, and a heap yields the pair of lowest rank to merge next, so
even a very long pre-token takes n log n steps.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeolus.llm.text_arrays import (
    SLICE_BYTES,
    PieceCodes,
    after_letters,
    binary_column,
    encode_pieces,
    text_slices,
)
from aeolus.session import ship_package

#: How a text splits into pre-tokens before any merge.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token, rank), by rank from 0 without gaps."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """Minimal perfect hash from the vocabulary's tokens to their ranks.

    Each token falls into a bucket. Large buckets come first and search for a
    seed that sends all their tokens to free slots; buckets of one token then
    take the slots that are left, stored as a negative number.
    """

    def __init__(self, tokens: list[bytes]):
        import xxhash

        self.tokens, self.size = tokens, len(tokens)
        self.seeds = [0] * self.size
        self.ranks = [-1] * self.size
        buckets: dict[int, list[int]] = {}
        for rank, token in enumerate(tokens):
            buckets.setdefault(xxhash.xxh3_64_intdigest(token) % self.size, []).append(rank)
        free = None
        for bucket, members in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(members) == 1:
                free = free or iter([i for i, r in enumerate(self.ranks) if r < 0])
                slot = next(free)
                self.seeds[bucket], self.ranks[slot] = -slot - 1, members[0]
                continue
            seed = 1
            while True:
                slots = {xxhash.xxh3_64_intdigest(tokens[r], seed) % self.size: r for r in members}
                if len(slots) == len(members) and all(self.ranks[s] < 0 for s in slots):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for slot, rank in slots.items():
                self.ranks[slot] = rank

    def find(self, token: bytes) -> int:
        """The rank of ``token``, or -1 if the vocabulary lacks it."""
        import xxhash

        seed = self.seeds[xxhash.xxh3_64_intdigest(token) % self.size]
        slot = -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(token, seed) % self.size
        rank = self.ranks[slot]
        return rank if self.tokens[rank] == token else -1


class BytePairEncoder:
    """Encodes text with a ranked vocabulary that holds every single byte."""

    def __init__(self, vocabulary: PerfectHash, pattern: str = SPLIT_PATTERN):
        import regex

        self.vocabulary = vocabulary
        self.split = regex.compile(pattern).findall
        known = {token: rank for rank, token in enumerate(vocabulary.tokens)}
        self.single = [known[bytes([b])] for b in range(256)]
        #: Rank of the token that two neighbouring tokens make, for every such pair.
        self.joined = {(known[token[:k]], known[token[k:]]): rank for token, rank in known.items()
                       for k in range(1, len(token)) if token[:k] in known and token[k:] in known}

    def merge(self, pre_token: bytes) -> list[int]:
        """Merge the bytes of a pre-token, lowest rank first and leftmost on ties."""
        ids = [self.single[b] for b in pre_token]
        joined, n = self.joined, len(ids)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(rank, i) for i in range(n - 1)
                if (rank := joined.get((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i] if ids[i] >= 0 else n
            if j >= n or joined.get((ids[i], ids[j])) != rank:
                continue  # one of the two has been merged since
            ids[i], ids[j] = rank, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (right := joined.get((rank, ids[k]))) is not None:
                    heapq.heappush(heap, (right, i))
            if (h := before[i]) >= 0 and (left := joined.get((ids[h], rank))) is not None:
                heapq.heappush(heap, (left, h))
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for pre_token in self.split(text):
            raw = pre_token.encode()
            rank = self.vocabulary.find(raw)
            if rank >= 0:
                ids.append(rank)
            else:
                ids += self.merge(raw)
        return ids


def single_spaces(data: np.ndarray) -> np.ndarray:
    """Where a lone space stands between two visible characters.

    The split pattern always begins a pre-token there, so a text can be cut at
    these places. Characters that may be multi-byte white space count as white
    space; that only makes a piece longer.
    """
    at = np.flatnonzero(data == 0x20)
    at = at[(at > 2) & (at < len(data) - 1)]
    last, second, third, following = data[at - 1], data[at - 2], data[at - 3], data[at + 1]
    plain = (last > 0x20) & (following > 0x20) & ~np.isin(following, (0xC2, 0xE1, 0xE2, 0xE3))
    wide = (last >= 0x80) & ((second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3)))
    return at[plain & ~wide]


def encode_column(tokens: list[bytes], pattern: str = SPLIT_PATTERN):
    """A column function: text to its token ids (little-endian unsigned 32-bit).

    Null and empty texts have no ids.
    """
    vocabulary = PerfectHash(tokens)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BytePairEncoder(vocabulary, pattern)
        codes = PieceCodes(lambda pieces: [array("I", encoder.encode(p)).tobytes() for p in pieces],
                           limit=32 << 20)
        for texts in batches:
            yield binary_column([encode_pieces(data, offsets, [single_spaces(data), after_letters(data)],
                                               codes)
                                 for data, offsets in text_slices(texts, 16 * SLICE_BYTES)])

    return encode


def decode_column(tokens: list[bytes]):
    """A column function: token ids, as ``encode_column`` gives them, to UTF-8 bytes.

    Null reads as no ids. An id beyond the vocabulary raises an error.
    """
    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = pa.array(tokens, pa.large_binary())
        for column in batches:
            parts = []
            for ids, offsets in text_slices(column):
                joined = vocabulary.take(pa.array(np.ascontiguousarray(ids).view("<u4")))
                _, ends, content = joined.buffers()
                ends = np.frombuffer(ends, np.int64)[:len(joined) + 1] if len(joined) else np.zeros(1, int)
                content = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
                parts.append((content[:ends[-1]], ends[offsets // 4]))
            yield binary_column(parts)

    return decode


def bpe_digest(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not used.
    """
    ship_package(docs.sparkSession)
    tokens = read_ranks(rank_path)
    encoded = docs.select("doc_id", encode_column(tokens)("text").alias("ids"))
    decoded = encoded.withColumn("decoded", decode_column(tokens)("ids"))
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
