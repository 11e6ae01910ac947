"""Packing by binary-length pieces: every sequence comes from one document.

A tokenized document is cut into pieces whose lengths are powers of two, whole
windows first and then the binary digits of the rest. Pieces of one length form
a bucket, from which batches of equal-length sequences are drawn. No sequence
crosses documents and none needs padding.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeolus.llm.text_arrays import (
    LOWER,
    PieceCodes,
    after_letters,
    binary_column,
    encode_pieces,
    runs,
    text_slices,
)
from aeolus.session import ship_package

WINDOW_TOKENS = 4096
END_OF_DOCUMENT = 2
#: First letter after the Latin blocks.
LATIN_END = "\u0250"
#: Byte-level vocabularies write bytes without a visible Latin-1 character as
#: code points from 256 on, counted upwards from byte 0.
BYTE_LETTERS = {b: 256 + 33 + i for i, b in enumerate([*range(127, 161), 173])}


def word_encoder(tokenizer_json: str) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to their token ids, both as (values, offsets).

    ``tokenizer_json`` is a tokenizer that lower-cases, drops white space and
    never joins a letter with a digit or punctuation mark. So a text may be cut
    there without changing its ids, and repeated words are tokenized once. Strings of special tokens inside a text
    are ordinary text. Empty texts have no ids.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    merge = tokenizer.model.tokenize

    def ids(pieces: list[str]) -> list[bytes]:
        # Latin words need no normalisation or splitting, only merging
        words = [piece.lower() for piece in pieces]
        latin = [word.isalpha() and max(word) < LATIN_END for word in words]
        others = iter(tokenizer.encode_batch_fast(
            [piece for piece, plain in zip(pieces, latin) if not plain],
            add_special_tokens=False))
        return [array("I", [x.id for x in merge(word.encode().decode("latin-1")
                                                .translate(BYTE_LETTERS))]
                      if plain else next(others).ids).tobytes()
                for word, plain in zip(words, latin)]

    codes = PieceCodes(ids)

    def encode(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, _ = runs(data, offsets)
        content, places = encode_pieces(LOWER[data], offsets, [starts, ends, after_letters(data)], codes)
        return content.view("<u4"), places // 4

    return encode


def binary_lengths(total: int, window: int = WINDOW_TOKENS) -> list[int]:
    """Lengths of the pieces of ``total`` tokens: whole windows, then the rest's binary digits."""
    rest = total % window
    return [window] * (total // window) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_documents(docs: DataFrame, tokenizer_json: str, window: int = WINDOW_TOKENS,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per sequence: doc_id, start, length, ids, doc_tokens, batch, sequence_id.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not used, and rows
    that repeat are packed again. Each document's ids end with ``end_id``, so a
    null or empty text becomes one sequence of length 1. ``length`` is the
    bucket: a power of two of at most ``window``. Sequences with the same ``batch``
    have equal lengths and fill at most one window together; every task draws
    batches from its own buckets, so a frequent length isn't gathered anywhere.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, drawn = word_encoder(tokenizer_json), Counter()
        for batch in batches:
            first = 0
            for data, offsets in text_slices(batch.column("text")):
                ids, ends = encode(data, offsets)
                ids = np.insert(ids, ends[1:], end_id)
                totals = np.diff(ends) + 1
                lengths = [binary_lengths(total, window) for total in totals.tolist()]
                counts = np.array([len(some) for some in lengths])
                lengths = np.array([length for some in lengths for length in some])
                edges = np.concatenate([[0], np.cumsum(lengths)])
                document = np.repeat(np.arange(len(totals)), counts)
                places = []
                for length in lengths.tolist():
                    places.append(drawn[length] * length // window)
                    drawn[length] += 1
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(first + document)),
                    pa.array(edges[:-1] - (np.cumsum(totals) - totals)[document]),
                    pa.array(lengths),
                    binary_column([(ids.view(np.uint8), edges * 4)]),
                    pa.array(totals[document]),
                    pa.array(places, pa.int64())], ["doc_id", "start", "length", "ids", "doc_tokens", "place"])
                first += len(totals)

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, place long")
    return pieces.select("doc_id", "start", "length", "ids", "doc_tokens",
                         F.concat_ws("-", F.spark_partition_id(), "length", "place").alias("batch"),
                         F.monotonically_increasing_id().alias("sequence_id"))


def packing_digest(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """What went into which sequence, with a checksum in place of the ids."""
    with open(tokenizer_path, encoding="utf-8") as file:
        packed = pack_documents(docs, file.read())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"), "batch")
