"""Exact Jaccard join of documents on word shingles, as a sparse matrix product.

Documents are the rows and shingles the columns of an incidence matrix; the
product with its transpose counts the shingles that two documents share. Only
columns that can matter are multiplied: with shingles ranked from rare to
frequent, two sets that are similar enough must meet in the first few of each
(how many follows from their sizes). Documents that meet in such a column form a
block with its first document. A product over a sample of columns splits blocks
that met by chance, and the product over all columns, taken in strips that drop
rows which can no longer reach the bound, decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeolus.llm.components import connected_components
from aeolus.llm.text_arrays import LOWER, mix, run_hashes, runs, text_slices
from aeolus.session import scratch_path, ship_package

WORDS = 5
#: Documents link from this many hundredths of Jaccard similarity on.
PERCENT = 75
#: Counters of the frequency sketch. It only ranks shingles, so its size affects speed alone.
SKETCH = 1 << 22
SKETCH_PIECES = 64
#: Incidences that one task groups, and documents on a side of one product.
BUCKET_ENTRIES = 1_000_000
TILE = 1024
#: Smallest hashes of a set that screen it. Linked sets share about three quarters
#: of them; the chance that they share less than one quarter is below 1e-15.
SAMPLE = 64
#: Slots of the bitmap that tells which documents' shingles are needed (a prime).
BITMAP = 8_388_593


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each whole text.

    A text of fewer than five words has its whole sequence as one shingle; a
    text without words has none.
    """
    weights = mix(np.arange(1, WORDS + 1, dtype=np.uint64))
    for data, offsets in text_slices(texts):
        data = LOWER[data]
        starts, ends, firsts = runs(data, offsets)
        words = run_hashes(data, starts, ends)
        whole = max(len(words) - WORDS + 1, 0)
        shingles = np.zeros(whole, np.uint64)
        for k in range(WORDS):
            shingles += words[k:k + whole] * weights[k]
        mix(shingles)
        for first, last in zip(firsts[:-1], firsts[1:]):
            if last - first >= WORDS:
                yield np.unique(shingles[first:last - WORDS + 1])
            elif last > first:
                few = (words[first:last] * weights[:last - first]).sum() + np.uint64(last - first)
                yield mix(np.array([few], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> int:
    """A 64-bit hash of a set, equal for equal sets."""
    return int(mix(np.array([mix(shingles.copy()).sum()], np.uint64)).view(np.int64)[0])


def digest_sets(docs: DataFrame) -> DataFrame:
    """Set size, signature and sample of each document, and the parts of a frequency sketch."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH, np.uint32)
        for batch in batches:
            sizes, signatures, samples = [], [], []
            waiting: list[np.ndarray] = []
            for shingles in shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                signatures.append(signature(shingles))
                samples.append((shingles[:SAMPLE] >> np.uint64(32)).astype(np.uint32).tobytes())
                waiting.append(shingles)
                if len(waiting) == 1000 or len(sizes) == batch.num_rows:
                    np.add.at(counts, (np.concatenate(waiting) % np.uint64(SKETCH)).astype(np.int64), np.uint32(1))
                    waiting = []
            none = pa.nulls(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(signatures, pa.int64()),
                 pa.array(samples, pa.binary()), none.cast(pa.int32()), none.cast(pa.binary())],
                ["doc_id", "n_shingles", "set_id", "sample", "piece", "counts"])
        none = pa.nulls(SKETCH_PIECES, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, pa.nulls(SKETCH_PIECES, pa.binary()), pa.array(range(SKETCH_PIECES), pa.int32()),
             pa.array([part.tobytes() for part in np.split(counts, SKETCH_PIECES)], pa.binary())],
            ["doc_id", "n_shingles", "set_id", "sample", "piece", "counts"])

    return stored(docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_shingles long, set_id long, sample binary, piece int, counts binary"),
        "shingle-digests")


def frequency_levels(digests: DataFrame, shingles: int) -> np.ndarray:
    """Rank of each sketch counter from rare to frequent, 0 to 63.

    ``shingles`` is the sum of all set sizes, from which the mean count follows. So tasks
    can rank their counters, and only one byte of each comes to the driver.
    """
    mean = max(shingles / SKETCH, 1)

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(SKETCH // SKETCH_PIECES, np.int64)
        for part in table["counts"]:
            total += np.frombuffer(part.as_buffer(), np.uint32)
        return pa.table({"piece": table["piece"][:1], "levels": pa.array([ranks(total, mean).tobytes()], pa.binary())})

    parts = (digests.where("piece is not null").select("piece", "counts").groupBy("piece")
             .applyInArrow(add, "piece int, levels binary").toArrow().sort_by("piece"))
    levels = np.zeros(SKETCH, np.uint8)
    for piece, found in zip(np.split(levels, SKETCH_PIECES), parts["levels"]):
        piece[:] = np.frombuffer(found.as_buffer(), np.uint8)
    return levels


def ranks(counts: np.ndarray, mean: float) -> np.ndarray:
    """Up to the mean count in equal steps (0 to 15), then by the excess over its deviation.

    Most shingles are in one text only, so a counter's usual count comes from
    chance; even a few texts that share a shingle then lift it over its like.
    """
    excess = np.maximum(counts - mean, 0) / np.sqrt(mean)
    return np.where(counts < mean, 16 * counts / mean,
                    np.minimum(16 + 4 * np.log2(1 + excess), 63)).astype(np.uint8)


def meeting_places(docs: DataFrame, levels: np.ndarray, buckets: int) -> DataFrame:
    """Pairs (hub, set_id): sets that meet in a rare column, beside its first set."""
    def incidences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        keys, sets, waiting = [], [], 0

        def packed() -> pa.RecordBatch:
            entries = np.column_stack([np.concatenate(keys), np.concatenate(sets)])
            bucket = ((entries[:, 0] >> np.uint64(1)) % np.uint64(buckets)).astype(np.int32)
            entries = entries[np.argsort(bucket, kind="stable")]
            used, counts = np.unique(bucket, return_counts=True)
            ends = np.cumsum(counts)
            return pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array([entries[e - c:e].tobytes() for c, e in zip(counts, ends)],
                                          pa.binary())], ["bucket", "entries"])

        for batch in batches:
            for shingles in shingle_sets(batch["text"]):
                size = len(shingles)
                if not size or (set_id := signature(shingles)) in seen:
                    continue
                if len(seen) < 1_000_000:  # equal sets need one entry; more do no harm
                    seen.add(set_id)
                # overlap of at least PERCENT of the larger set, or of twice that over 1 + it
                probe = size - -(-PERCENT * size // 100) + 1
                index = size - -(-2 * PERCENT * size // (100 + PERCENT)) + 1
                level = levels[(shingles % np.uint64(SKETCH)).astype(np.int64)].astype(np.uint64)
                first = np.sort(level << np.uint64(58) | shingles >> np.uint64(6))[:probe] << np.uint64(1)
                first[:index] |= np.uint64(1)
                keys.append(first)
                sets.append(np.full(len(first), set_id, np.int64).view(np.uint64))
                waiting += len(first)
                if waiting > 400_000:
                    yield packed()
                    keys, sets, waiting = [], [], 0
        if waiting:
            yield packed()

    def meet(table: pa.Table) -> pa.Table:
        entries = np.concatenate([np.frombuffer(x, np.uint64).reshape(-1, 2)
                                  for x in table["entries"].to_pylist()])
        column, sets = entries[:, 0] >> np.uint64(1), entries[:, 1].view(np.int64)
        order = np.lexsort((sets, column))
        column, sets, index = column[order], sets[order], entries[order, 0] & np.uint64(1)
        starts = np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))
        group = np.repeat(np.arange(len(starts)), np.diff([*starts, len(column)]))
        hubs = sets[starts][group]
        last = sets[np.concatenate([starts[1:], [len(column)]]) - 1][group]
        useful = (hubs != last) & (np.maximum.reduceat(index, starts)[group] > 0)
        pairs = np.unique(np.column_stack([hubs[useful], sets[useful]]), axis=0)
        return pa.table({"hub": pairs[:, 0], "set_id": pairs[:, 1]})

    return (docs.select("text").mapInArrow(incidences, "bucket int, entries binary").groupBy("bucket")
            .applyInArrow(meet, "hub long, set_id long").distinct())


def shared_by_linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least overlap of linked sets of these sizes."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def shared_by_samples(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least overlap of samples of these sizes for which their sets may be linked."""
    return -(-np.maximum(a, b) // 4)


def any_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Overlap of sets of these sizes that have anything in common."""
    return np.ones(np.broadcast(a, b).shape, np.int64)


def links_between(sets: list[np.ndarray], least: Callable) -> np.ndarray:
    """Whether each two sets are linked, as a matrix; every set is linked with itself.

    Two sets are linked if they share at least ``least(size, size)`` members.
    """
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    row, column = row[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    width = min(max(256, (4 << 20) // len(sets)), int(column.max(initial=0)) + 1)
    need = least(sizes[:, None], sizes)
    overlap = np.zeros(need.shape, np.float32)
    alive = np.ones(len(sets), bool)
    left = np.bincount(row, minlength=len(sets))
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        here = (column >= start) & (column < start + width)
        rows = np.flatnonzero(alive)
        place = np.cumsum(alive) - 1
        left -= np.bincount(row[here], minlength=len(sets))
        here &= alive[row]
        strip = np.zeros((len(rows), width), np.float32)
        strip[place[row[here]], column[here] - start] = 1
        overlap[np.ix_(rows, rows)] += strip @ strip.T
        reach = overlap + np.minimum(left[:, None], left) >= need
        np.fill_diagonal(reach, False)
        alive &= reach.any(1)
    links = overlap >= need
    np.fill_diagonal(links, True)
    return links


def first_linked(links: np.ndarray) -> np.ndarray:
    """For each row the first one that it is linked with, directly or by others."""
    first = np.arange(len(links))
    while True:
        reached = np.where(links, first, len(links)).min(1)
        if (reached == first).all():
            return first
        first = reached


def needed_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (with doc_id) and its documents' shingles, without shuffling texts."""
    word = F.floor(F.pmod("doc_id", F.lit(BITMAP)) / 63)
    bits = np.zeros(BITMAP // 63 + 1, np.int64)
    found = (wanted.where("doc_id is not null").groupBy(word.alias("word")).agg(F.bit_or(F.expr(
        f"shiftleft(1L, cast(pmod(pmod(doc_id, {BITMAP}), 63) as int))")).alias("bits")).toArrow())
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["doc_id"].is_valid())
            slot = batch["doc_id"].to_numpy() % BITMAP
            batch = batch.filter(pa.array((bits[slot // 63] >> (slot % 63) & 1).astype(bool)))
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([s.tobytes() for s in shingle_sets(part["text"])], pa.binary())],
                    ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, shingles binary").join(wanted, "doc_id")


def in_tiles(members: DataFrame) -> DataFrame:
    """``members`` (hub, set_id) dealt to pairs of tiles (hub, i, j) of bounded size.

    Every two members of a hub meet in the pair of their own tiles (``tile``);
    two of the same tile also meet in others.
    """
    tiles = members.groupBy("hub").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    return (members.join(tiles, "hub").withColumn("tile", F.pmod(F.xxhash64("set_id"), "tiles"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
            .select("hub", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"),
                    "tile", "set_id"))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read back."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Each document's doc_id, n_shingles, component_id and n_links.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not used. Words
    are split at ASCII white space, with A to Z in lower case. Documents link
    when they share at least 75 % of their shingles; ``component_id`` is the
    smallest id reachable by links, ``n_links`` the number of other documents
    that a document itself links with. Null texts and texts without words link
    with nothing and are their own component.
    """
    ship_package(docs.sparkSession)
    digests = digest_sets(docs)
    of_docs = digests.where("piece is null")
    shingles = of_docs.agg(F.sum("n_shingles")).first()[0] or 0
    levels = frequency_levels(digests, shingles)
    entries = shingles * (100 - PERCENT) // 100
    owners = (of_docs.where("n_shingles > 0").groupBy("set_id")
              .agg(F.min("doc_id").alias("owner"), F.any_value("sample").alias("sample"),
                   F.count("*").alias("copies")))
    members = stored(meeting_places(docs, levels, entries // BUCKET_ENTRIES + 1), "shingle-hubs")

    def screen(table: pa.Table) -> pa.Table:
        sets = table["set_id"].to_numpy()
        order = np.argsort(sets)  # so that a group is named alike wherever it is found
        samples = table["sample"].to_pylist()
        first = first_linked(links_between([np.frombuffer(samples[i], np.uint32) for i in order],
                                           shared_by_samples))
        group = np.bincount(first, minlength=len(first))[first] > 1
        return pa.table({"hub": sets[order][first[group]], "set_id": sets[order][group]})

    def multiply(table: pa.Table) -> pa.Table:
        owner, tile = table["doc_id"].to_numpy(), table["tile"].to_numpy()
        links = links_between([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()],
                              shared_by_linked)
        first = first_linked(links)
        # a pair counts where its own tiles meet, in the first hub that both sets have
        i, j, hub = (table[name][0].as_py() for name in ("i", "j", "hub"))
        links &= (np.minimum(tile[:, None], tile) == i) & (np.maximum(tile[:, None], tile) == j)
        np.fill_diagonal(links, False)
        if links.any():
            earlier = [np.array(hubs, np.int64) for hubs in table["hubs"].to_pylist()]
            links &= ~links_between([hubs[hubs < hub] for hubs in earlier], any_shared)
        partners = links @ table["copies"].to_numpy()
        used = (first != np.arange(len(first))) | (partners > 0)
        return pa.table({"a": owner[used], "b": owner[first[used]], "partners": partners[used]})

    samples = owners.select("set_id", "sample")
    members = stored(in_tiles(members).join(samples, "set_id").groupBy("hub", "i", "j")
                     .applyInArrow(screen, "hub long, set_id long").distinct(), "shingle-groups")
    wanted = (members.groupBy("set_id").agg(F.collect_list("hub").alias("hubs")).join(owners, "set_id")
              .select(F.col("owner").alias("doc_id"), "set_id", "hubs", "copies"))
    links = stored(in_tiles(members).join(needed_sets(docs, wanted), "set_id").groupBy("hub", "i", "j")
                   .applyInArrow(multiply, "a long, b long, partners long"), "shingle-links")
    roots = connected_components(links)
    partners = links.groupBy(F.col("a").alias("owner")).agg(F.sum("partners").alias("partners"))
    of_sets = (owners.select("set_id", "owner", "copies").join(partners, "owner", "left")
               .join(roots, F.col("owner") == F.col("id"), "left"))
    return (of_docs.join(of_sets, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .otherwise(F.coalesce("root", "owner")).alias("component_id"),
                    F.when(F.col("n_shingles") == 0, F.lit(0).cast("long"))
                    .otherwise(F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without those that a document of smaller id stands for, columns unchanged."""
    others = near_duplicate_groups(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
