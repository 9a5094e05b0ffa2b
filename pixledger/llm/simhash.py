"""Near-duplicate documents by SimHash, linked through a Gray-order index.

A document's 64-bit fingerprint holds the majority of its shingles' hash bits.
Equal fingerprints are merged first, so a group of copies is one entry of the
index however large it is. Two fingerprints that differ in at most ``k`` bits
agree on at least one of ``k + 1`` bit ranges; the index therefore files every
fingerprint once per range, under the bits it has there. These are the index's
top nodes. Inside a node the fingerprints are sorted by Gray rank, which puts
those with few differing bits near each other, and runs of them form a tree
whose nodes keep the bits that all their fingerprints share. Two nodes whose
shared bits already differ in more than ``k`` places are dropped with
everything below them.

Top nodes with many fingerprints are split into blocks, and every pair of
blocks is one unit of work. Each unit reports a spanning forest of its links,
never all pairs, and the forests are joined into components by Spark.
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
from pixledger.llm.rows import map_batches, map_values, read_table
from pixledger.llm.words import slices
from pixledger.sources.workspace import shared_root

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Most fingerprints in a block of a top node.
BLOCK = 2048
#: Children of a tree node.
FANOUT = 16
_HASHES_AT_ONCE = 1 << 16
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def fingerprint(text: bytes | None, words_in_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, A-Z lower-cased; 0 if there is no word.

    Words are runs without ASCII white space. Shingles count as often as they
    occur; a text with fewer words than a shingle is one shingle.
    """
    ones, n, carried = np.zeros(64, np.int64), 0, []
    done, data = 0, (text or b"").lower()
    for part in slices(data, _SPACE):
        words = carried + part.split()
        done += len(part)
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1)) if words else ends
        count = len(words) - words_in_shingle + 1
        if count < 1 and done == len(data) and n == 0 and words:
            starts, ends, count = starts[:1], ends[-1:], 1
        elif count > 0:
            ends = ends[words_in_shingle - 1:]
        if count > 0:
            spans = zip(starts[:count].tolist(), ends.tolist(), strict=True)
            hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, count)
            for k in range(0, count, _HASHES_AT_ONCE):
                bits = np.unpackbits(hashes[k:k + _HASHES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
                ones += bits.sum(axis=0, dtype=np.int64)
            n += count
        carried = words[max(0, len(words) - words_in_shingle + 1):] if words_in_shingle > 1 else []
    return int.from_bytes(np.packbits(2 * ones > n).tobytes())


def fingerprints(docs: DataFrame, words_in_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The key column of ``docs`` and ``fingerprint``, a signed long, of its text column."""
    key, text = docs.columns[:2]

    def start():
        return lambda data: (int(np.uint64(fingerprint(data, words_in_shingle)).astype(np.int64)),)

    return map_values(docs.select(key, F.col(text).cast("binary")), start, "fingerprint long")


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the Gray-code order."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


class GrayTree:
    """Fingerprints in Gray order under nodes that keep the bits their members share."""

    def __init__(self, codes: np.ndarray):
        self.order = np.argsort(gray_rank(codes), kind="stable")
        pattern = codes[self.order]
        shared = np.full(len(pattern), ~np.uint64(0))
        self.levels = [(pattern, shared)]  # leaves first
        while len(pattern) > 1:
            cuts = np.arange(0, len(pattern), FANOUT)
            ones = np.bitwise_and.reduceat(pattern & shared, cuts)
            zeros = np.bitwise_and.reduceat(~pattern & shared, cuts)
            pattern, shared = ones, ones | zeros
            self.levels.append((pattern, shared))

    def within(self, other: GrayTree, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of places (in each tree's input) at most ``max_bits`` apart, some at a time."""
        top = max(len(self.levels), len(other.levels)) - 1
        todo = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while todo:
            level, a, b = todo.pop()
            (pa_, ma), (pb, mb) = (t.levels[min(level, len(t.levels) - 1)] for t in (self, other))
            near = np.bitwise_count((pa_[a] ^ pb[b]) & ma[a] & mb[b]) <= max_bits
            a, b = a[near], b[near]
            if level == 0:
                if len(a):
                    yield self.order[a], other.order[b]
                continue
            for k in range(0, len(a), 4096):
                x, y = (_children(t, level, n[k:k + 4096]) for t, n in ((self, a), (other, b)))
                left = np.repeat(x, y.shape[1], axis=1).ravel()
                right = np.tile(y, (1, x.shape[1])).ravel()
                real = (left >= 0) & (right >= 0)
                if self is other:
                    real &= left <= right
                todo.append((level - 1, left[real], right[real]))


def _children(tree: GrayTree, level: int, nodes: np.ndarray) -> np.ndarray:
    """A row of child numbers for each node, -1 where there is none."""
    if level >= len(tree.levels):  # a shorter tree's root waits for the other tree
        return nodes[:, None]
    children = nodes[:, None] * FANOUT + np.arange(FANOUT)
    return np.where(children < len(tree.levels[level - 1][0]), children, -1)


def spanning_forest(codes: np.ndarray, side: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code the first code of its component, linking codes at most ``max_bits`` apart.

    ``side`` parts the codes of two blocks: 0 and 1 are compared with each other,
    and a block alone (all 0) with itself.
    """
    root = np.arange(len(codes))
    mine = np.flatnonzero(side == 0)
    other = np.flatnonzero(side == 1)
    tree = GrayTree(codes[mine])
    pairs = tree.within(GrayTree(codes[other]), max_bits) if len(other) else tree.within(tree, max_bits)
    second = other if len(other) else mine
    for a, b in pairs:
        a, b = mine[a], second[b]
        while (open_ := root[a] != root[b]).any():
            a, b = a[open_], b[open_]
            high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
    return root


def _forest_rows(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links of each unit; the first four columns name it and its rows stand together."""

    def links(unit: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch | None:
        codes, side = np.concatenate([u[0] for u in unit]), np.concatenate([u[1] for u in unit])
        if len(codes) < 2 or not (side == 0).any():
            return None
        root = spanning_forest(codes.view(np.uint64), side, max_bits)
        linked = root != np.arange(len(codes))
        return pa.RecordBatch.from_arrays([pa.array(codes[linked]), pa.array(codes[root[linked]])], names=["a", "b"]) if linked.any() else None

    held: list[tuple[np.ndarray, np.ndarray]] = []
    last = None
    for batch in batches:
        *names, code, side = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(6))
        unit = np.stack(names)
        cuts = [0, *(np.flatnonzero((unit[:, 1:] != unit[:, :-1]).any(axis=0)) + 1).tolist(), len(code)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if (now := unit[:, start].tolist()) != last and held:
                if made := links(held):
                    yield made
                held = []
            last = now
            held.append((code[start:end], side[start:end]))
    if held and (made := links(held)):
        yield made


def similar_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at most ``max_bits`` apart, directly or through others.

    ``codes`` has one long column of distinct values. Not every close pair is a
    link, but the two are always connected.
    """
    name = codes.columns[0]
    cuts = [round(64 * k / (max_bits + 1)) for k in range(max_bits + 2)]
    nodes = F.array(*(
        F.struct(F.lit(k).alias("range"), F.shiftrightunsigned(F.shiftleft(F.col(name), low), 64 - high + low).alias("bits"))
        for k, (low, high) in enumerate(zip(cuts, cuts[1:]))))
    filed = codes.select(F.col(name).alias("code"), F.explode(nodes).alias("node")).select("code", "node.*")
    sizes = filed.groupBy("range", "bits").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    mine = F.pmod(F.xxhash64("code"), F.coalesce("blocks", F.lit(1))).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1), lambda other: F.struct(
        F.least(other, "block").alias("first"), F.greatest(other, "block").alias("second")))
    units = (filed.join(sizes, ["range", "bits"], "left").withColumn("block", mine)
             .select("range", "bits", "code", "block", F.explode(pairs).alias("pair"))
             .select("range", "bits", "pair.first", "pair.second", "code",
                     (F.col("block") != F.col("pair.first")).alias("side")))
    unit = ["range", "bits", "first", "second"]
    return map_batches(units.repartition(*unit).sortWithinPartitions(*unit),
                       partial(_forest_rows, max_bits=max_bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words_in_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to.

    ``docs`` has a unique key column and a text column, in this order. Returns
    the key, ``fingerprint`` (long) and ``component_id``: the smallest key
    reachable over fingerprints at most ``max_bits`` apart, its own included.
    Documents without words share fingerprint 0.
    """
    shared_root(docs.sparkSession)
    key = docs.columns[0]
    prints = fingerprints(docs, words_in_shingle).checkpoint()
    codes = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = connected_components(similar_fingerprints(codes.select("fingerprint"), max_bits))
    groups = (codes.join(roots, codes["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    firsts = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    of_code = groups.join(firsts, "root").select("fingerprint", "component_id")
    return prints.join(of_code, "fingerprint").select(key, "fingerprint", "component_id")


def simhash_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
