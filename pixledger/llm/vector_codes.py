"""Compress vectors to short codes with one codebook for each part of a vector.

A vector of whole numbers is cut into equal parts, and each part is replaced by
the number of the nearest entry in its codebook. Nearest entries are found by
Orchard's search: every entry keeps the others sorted by their distance from it.
A search walks the list of the best entry so far, jumps to the list of a better
one as soon as it meets it, never measures an entry twice, and stops where the
list goes beyond twice the current distance, as nothing there can be nearer.

Only codebooks, whose size the parameters fix, ever reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pixledger.llm.rows import broadcast_if_small, map_batches, map_values, read_table
from pixledger.llm.vector_search import is_finite, whole_components
from pixledger.sources.workspace import shared_root

PARTS = 16
#: Entries of a codebook; a code has two hexadecimal digits a part, so 256 at most.
ENTRIES = 64
ROUNDS = 2
#: Largest size of a component; squared distances of larger ones might not fit into 64 bits.
LARGEST = 1 << 26
_VECTORS_AT_ONCE = 4096


class Codebook:
    """Entries for one part of the vectors, each with all entries in the order of their distance from it."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each part's nearest entry; of equally near ones the first."""
        best = np.zeros(len(parts), np.int64)
        distance = ((parts - self.entries[0]) ** 2).sum(axis=1)
        seen = np.zeros((len(parts), len(self.entries)), bool)
        seen[:, 0] = True
        place = np.zeros(len(parts), np.int64)
        open_ = np.arange(len(parts))
        while len(open_):
            # Twice the distance is four times its square.
            open_ = open_[self.apart[best[open_], place[open_]] <= 4 * distance[open_]]
            entry = self.order[best[open_], place[open_]]
            place[open_] += 1
            new = ~seen[open_, entry]
            rows, entry = open_[new], entry[new]
            seen[rows, entry] = True
            found = ((parts[rows] - self.entries[entry]) ** 2).sum(axis=1)
            better = (found < distance[rows]) | ((found == distance[rows]) & (entry < best[rows]))
            rows = rows[better]
            best[rows], distance[rows], place[rows] = entry[better], found[better], 0
            open_ = open_[place[open_] < len(self.entries)]
        return best, distance


def _cut(column: pa.Array, books: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Start and parts (vector, part, component) of some vectors at a time; missing components are 0."""
    parts, _, width = books.shape
    for at in range(0, len(column), _VECTORS_AT_ONCE):
        some = column.slice(at, _VECTORS_AT_ONCE)
        sizes = some.value_lengths().to_numpy(zero_copy_only=False)
        made = np.zeros((len(some), parts * width), np.int64)
        made[np.arange(parts * width) < sizes[:, None]] = some.flatten().to_numpy(zero_copy_only=False)
        if len(made) and np.abs(made).max() > LARGEST:
            raise ValueError(f"vector components beyond {LARGEST} can't be coded")
        yield at, made.reshape(-1, parts, width)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for the vectors: an array by part, entry and component.

    ``vectors`` has a key and an array of longs, in this order. The codebooks
    start as the parts of the vectors with the smallest keys (rows without a key
    last, equal keys by vector). In each round every part goes to its nearest
    entry, and each entry that got any becomes their mean, rounded down. Shorter
    vectors are filled with zeros, and so is a last part that isn't full.
    """
    key, vector = vectors.columns[:2]
    vectors = vectors.select(key, vector)
    width = -(-(vectors.agg(F.max(F.size(vector))).first()[0] or 0) // parts)
    first = vectors.orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).toArrow().column(1).combine_chunks()
    books = np.zeros((parts, len(first), width), np.int64)
    for at, made in _cut(first, books):
        books[:, at:at + len(made)] = made.transpose(1, 0, 2)
    for _ in range(rounds if books.size else 0):
        for row in _entry_sums(vectors, books).collect():  # at most one row for each component of the codebooks
            books[row.part, row.entry, row.place] = row.total // row.n
    return books


def _entry_sums(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``n`` and component sums of the parts nearest to each entry; every task adds up its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = [Codebook(book) for book in books]
        n, total = np.zeros(books.shape[:2], np.int64), np.zeros_like(books)
        for batch in batches:
            for _, made in _cut(batch.column(1), books):
                for part, book in enumerate(searched):
                    entry, _ = book.nearest(made[:, part])
                    n[part] += np.bincount(entry, minlength=len(n[part]))
                    np.add.at(total[part], entry, made[:, part])
        part, entry, place = np.nonzero(np.broadcast_to(n[:, :, None] > 0, total.shape))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (part, entry, place, n[part, entry], total[part, entry, place])],
                                         names=["part", "entry", "place", "n", "total"])

    sums = map_batches(vectors, run, "part long, entry long, place long, n long, total long")
    return sums.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """The first column of ``vectors``, the ``code`` of the vector in its second, and ``error``.

    A code has the number of each part's nearest entry in two hexadecimal
    digits; the error is the squared distance between the vector and what its
    code stands for.
    """
    vectors = vectors.select(*vectors.columns[:2])
    schema = T.StructType([vectors.schema[0], *T.StructType.fromDDL("code string, error long")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = [Codebook(book) for book in books] if books.size else []
        for batch in batches:
            for at, made in _cut(batch.column(1), books):
                codes, error = np.zeros(made.shape[:2], np.uint8), np.zeros(len(made), np.int64)
                for part, book in enumerate(searched):
                    codes[:, part], distance = book.nearest(made[:, part])
                    error += distance
                keys = batch.column(0).slice(at, len(made)).cast(arrow[0].type)
                yield pa.RecordBatch.from_arrays([keys, pa.array([c.tobytes().hex() for c in codes]), pa.array(error)], schema=arrow)

    return map_batches(vectors, run, schema)


def decode(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """The first column of ``codes`` and the ``vector`` that the code in its second stands for; null for null."""

    def start():
        parts = np.arange(len(books))
        return lambda code: (None if code is None else books[parts, list(bytes.fromhex(code))].ravel(),)

    return map_values(codes.select(*codes.columns[:2]), start, "vector array<long>")


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components, by part, entry and place, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code and error of every finite vector, with the error of all vectors of its label and a digest of the codebooks.

    Null vectors and those with null or infinite components are left out;
    vectors without a label count as one label.
    """
    shared_root(spark)
    kept = (read_table(spark, source_dir, "embeddings").where(is_finite(F.col("embedding")))
            .select("vec_id", whole_components(F.col("embedding")).alias("vector"), "label"))
    books = learn_codebooks(kept)
    coded = encode(kept.select(F.struct("vec_id", "label").alias("row"), "vector"), books).select("row.*", "code", "error").checkpoint()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(broadcast_if_small(labels), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256")))
