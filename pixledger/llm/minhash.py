"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

A document is the set of its distinct word shingles. Each of a fixed number of
permutations gives two values of its signature, the smallest and the largest
shingle, so half as many hashes are needed as with minima alone. Five values
make a band, and documents that agree on a whole band are candidates.

Documents with equal sets are merged before anything else. The others are
gathered into groups that share bands, and each group goes to one task with its
full sets, which confirms the links and reports a spanning forest of them, never
all pairs. A group too large for a task is taken apart by band, and a band too
large is cut into blocks, every two of which meet in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.llm.components import connected_components
from pixledger.llm.rows import broadcast_if_small, map_batches, map_values, read_table
from pixledger.llm.words import slices
from pixledger.sources.workspace import shared_root

SHINGLE_WORDS = 4
#: Least shared part of two linked documents' shingles, in percent of all they have.
LEAST_PERCENT = 80
PERMUTATIONS = 80
#: Signature values in a band. Of pairs that just reach 80 %, 3 in a million agree on none of the 32 bands.
BAND_VALUES = 5
#: Most shingles that a block of documents holds; each document counts 1,024 more.
BLOCK_SHINGLES = 1 << 21
_SPACE = re.compile(rb"[\x20\x09-\x0D]")

_BANDS = 2 * PERMUTATIONS // BAND_VALUES
_random = np.random.default_rng(12)
_odd = lambda shape: _random.integers(0, 1 << 63, shape, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX, _TIMES, _PLUS, _BAND_TIMES = _odd(1)[0], _odd((PERMUTATIONS, 1)), _odd((PERMUTATIONS, 1)), _odd((_BANDS, BAND_VALUES))


def shingle_set(text: bytes | None, words_in_shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct word shingles, A-Z lower-cased.

    Words are runs without ASCII white space. A text with fewer words than a
    shingle is one shingle; one without words has none.
    """
    words = np.concatenate([np.fromiter(map(xxhash.xxh64_intdigest, part.split()), np.uint64)
                            for part in slices((text or b"").lower(), _SPACE)])
    width = min(words_in_shingle, len(words))
    if not width:
        return words
    count = len(words) - width + 1
    made = words[:count].copy()
    for k in range(1, width):
        made = made * _MIX + words[k:count + k]
    return np.unique(made)


def band_keys(shingles: np.ndarray, at_once: int = 4096) -> np.ndarray:
    """A hash of each band of the set's signature."""
    low, high = np.full(PERMUTATIONS, ~np.uint64(0)), np.zeros(PERMUTATIONS, np.uint64)
    for k in range(0, len(shingles), at_once):
        moved = shingles[k:k + at_once] * _TIMES + _PLUS
        low, high = np.minimum(low, moved.min(axis=1)), np.maximum(high, moved.max(axis=1))
    keys = (np.concatenate((low, high)).reshape(_BANDS, BAND_VALUES) * _BAND_TIMES).sum(axis=1, dtype=np.uint64)
    return (keys ^ keys >> np.uint64(31)).view(np.int64)


def signatures(docs: DataFrame, words_in_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The first column of ``docs`` and, of the text in its second, the number of shingles, a digest of their set and its bands."""

    def start():
        def work(text: bytes | None) -> tuple:
            shingles = shingle_set(text, words_in_shingle)
            return (len(shingles), xxhash.xxh128_digest(shingles.tobytes()), band_keys(shingles)) if len(shingles) else (0, None, None)
        return work

    return map_values(docs, start, "n_shingles long, digest binary, bands array<long>")


def shingle_sets(docs: DataFrame, words_in_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The first column of ``docs`` and, of the text in its second, the digest, shingles and bands as plain bytes."""

    def start():
        def work(text: bytes | None) -> tuple:
            data = (shingles := shingle_set(text, words_in_shingle)).tobytes()
            return xxhash.xxh128_digest(data), data, band_keys(shingles).tobytes()
        return work

    return map_values(docs, start, "digest binary, shingles binary, bands binary")


def linked_sets(sets: list[np.ndarray], bands: np.ndarray, side: np.ndarray, least_percent: int) -> np.ndarray:
    """For each set the first of its component, where sets with a common band and enough common shingles are linked.

    Sets of two sides (0 and 1) are only compared across; if all are on one side, with each other.
    """
    by_size = np.argsort(sizes := np.fromiter(map(len, sets), np.int64, len(sets)), kind="stable")
    sizes, bands, side = sizes[by_size], bands[by_size], side[by_size]
    tokens = np.unique(np.concatenate([sets[k] for k in by_size]), return_inverse=True)[1]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    root, marked, across = np.arange(len(sets)), np.zeros(tokens.max() + 1, bool), side.any()
    for k in range(len(sets) - 1):
        end = np.searchsorted(sizes, sizes[k] * 100 // least_percent, "right")  # larger sets can't be close enough
        near = (bands[k + 1:end] == bands[k]).any(axis=1) & (root[k + 1:end] != root[k])
        others = np.flatnonzero(near & (side[k + 1:end] != side[k]) if across else near) + k + 1
        if not len(others):
            continue
        marked[mine := tokens[starts[k]:starts[k + 1]]] = True
        common = np.fromiter((np.count_nonzero(marked[tokens[starts[j]:starts[j + 1]]]) for j in others), np.int64, len(others))
        marked[mine] = False
        joined = root[others[100 * common >= least_percent * (sizes[k] + sizes[others] - common)]]
        if len(joined):
            joined = np.append(joined, root[k])
            root[np.isin(root, joined)] = joined.min()
    made = np.empty_like(root)
    made[by_size] = by_size[root]
    return made


def _forest_rows(batches: Iterator[pa.RecordBatch], least_percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each unit of work; the first three columns name it and its rows stand together."""

    def links(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        digests, side, sets, bands = zip(*rows)
        if len(set(digests)) > 1:
            root = linked_sets(sets, np.stack(bands), np.array(side, np.int8), least_percent)
            if pairs := [(digests[k], digests[r]) for k, r in enumerate(root.tolist()) if k != r]:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.binary()) for column in zip(*pairs)], names=["a", "b"])

    last, held = None, []
    for batch in batches:
        names = list(zip(*(batch.column(k).to_pylist() for k in range(3))))
        for k, name in enumerate(names):
            if name != last and held:
                yield from links(held)
                held = []
            last = name
            digest, side, shingles, bands = (batch.column(c)[k] for c in range(3, 7))
            held.append((digest.as_py(), side.as_py(), np.frombuffer(shingles.as_py(), np.uint64), np.frombuffer(bands.as_py(), np.int64)))
    if held:
        yield from links(held)


def _units(members: DataFrame, block_shingles: int) -> DataFrame:
    """Which task compares which sets: ``unit``, ``first``, ``second``, ``digest`` and ``side``.

    ``members`` has a row for every band that a set shares with others: ``band``, ``digest``, ``weight`` and the
    ``first`` digest of the band.
    """
    groups = connected_components(members.select("digest", "first"))
    member_groups = (members.join(groups.withColumnsRenamed({"node": "digest", "root": "of"}), "digest", "left")
                     .select("digest", "weight", "band", F.coalesce("of", "digest").alias("of")))
    whole = member_groups.select("digest", "weight", "of").distinct()
    large = whole.groupBy("of").agg(F.sum("weight").alias("total")).where(F.col("total") > block_shingles).select("of")
    small = whole.join(large, "of", "left_anti").select("digest", F.lit(1).alias("blocks"), F.col("of").alias("unit"))
    by_band = member_groups.join(large, "of", "left_semi").withColumn("unit", F.unhex(F.hex("band")))
    blocks = by_band.groupBy("unit").agg(F.ceil(F.sum("weight") / block_shingles).cast("int").alias("blocks"))
    placed = (small.unionByName(by_band.join(blocks, "unit").select("digest", "blocks", "unit"))
              .withColumn("block", F.pmod(F.xxhash64("digest"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    first = F.least("block", "other")
    return placed.select("unit", first.alias("first"), F.greatest("block", "other").alias("second"), "digest",
                         (F.col("block") != first).cast("int").alias("side"))


def near_duplicates(docs: DataFrame, words_in_shingle: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    ``docs`` has a key column and a text column, in this order; further columns
    are ignored. Two documents are linked if ``least_percent`` of all their
    distinct shingles are in both. Returns the key, ``n_shingles`` and
    ``component_id``, the smallest key reachable over links, its own included.
    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows with a repeated key are judged each by its text; rows without a key
    are linked like others, and a group without any key has none.
    """
    shared_root(docs.sparkSession)
    key, text = docs.columns[:2]
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    made = signatures(docs.select(F.struct("key", F.xxhash64("text").alias("text")).alias("row"), "text"), words_in_shingle)
    made = made.select("row.*", "n_shingles", "digest", "bands").checkpoint()
    known = made.where("n_shingles > 0")
    texts = known.groupBy("digest").agg(*(F.first(c).alias(c) for c in ("text", "n_shingles", "bands")))
    filed = texts.select("digest", "text", (F.col("n_shingles") + 1024).alias("weight"), F.explode("bands").alias("band"))
    shared = filed.groupBy("band").agg(F.min("digest").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = filed.join(shared, "band").checkpoint()

    # Only documents that share a band are read again, one for each set.
    wanted = broadcast_if_small(members.select("text").distinct())
    again = (docs.withColumn("hash", F.xxhash64("text")).join(wanted.withColumnRenamed("text", "hash"), "hash", "left_semi")
             .dropDuplicates(["hash"]).select("hash", "text"))
    sets = shingle_sets(again, words_in_shingle).dropDuplicates(["digest"]).checkpoint()
    unit = ["unit", "first", "second"]
    work = _units(members, block_shingles).join(sets, "digest").select(*unit, "digest", "side", "shingles", "bands")
    links = map_batches(work.repartition(*unit).sortWithinPartitions(*unit), partial(_forest_rows, least_percent=least_percent),
                        "a binary, b binary")
    roots = connected_components(links).withColumnsRenamed({"node": "digest"})
    of_set = (known.groupBy("digest").agg(F.min("key").alias("key")).join(roots, "digest", "left")
              .select("digest", "key", F.coalesce("root", "digest").alias("root")))
    groups = of_set.groupBy("root").agg(F.min("key").alias("component_id"))
    found = made.join(of_set.join(groups, "root").select("digest", "component_id"), "digest", "left")
    return found.select(F.col("key").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document; the one that gives its group the name is kept."""
    found = near_duplicates(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
