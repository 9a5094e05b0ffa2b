"""Exact nearest vectors by inner product, with block-at-a-time pruning.

Vectors are cut into blocks by document range. A block keeps the largest and
smallest value of each component, so that the sum of a query's components times
these bounds the score of every vector in it. Each query visits blocks in the
order of their bounds, scores whole blocks through their matrix, and stops when
the next bound can't reach its k-th best score.

Spark brings vectors and queries together; neither passes through the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixledger.llm.rows import map_batches, read_table

BLOCK_ROWS = 256
#: Vectors that a task holds at once, about.
PART_ROWS = 32_768


class Block:
    """A range of vectors with the bounds of their components."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.high, self.low = vectors.max(axis=0), vectors.min(axis=0)


def search_blocks(blocks: list[Block], query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the query's ``k`` best vectors other than its own; ties go to smaller ids."""
    up, down = np.maximum(query, 0), np.minimum(query, 0)
    bounds = np.stack([b.high for b in blocks]) @ up + np.stack([b.low for b in blocks]) @ down
    ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for at in np.argsort(-bounds, kind="stable"):
        if len(ids) == k and bounds[at] < scores[-1]:
            break
        block = blocks[at]
        own = block.vectors @ query
        good = (block.ids != query_id) & ((own >= scores[-1]) if len(ids) == k else True)
        if good.any():
            ids, scores = np.concatenate((ids, block.ids[good])), np.concatenate((scores, own[good]))
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
    return ids, scores


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; missing components are 0."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    made = np.zeros((len(column), width), np.int64)
    made[np.repeat(np.arange(len(column)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return made


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, itself left out.

    Both tables have a unique long key, never null, and an array of longs, in this order;
    shorter vectors are filled with zeros, null ones count as empty. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Vectors are dealt
    to parts of bounded size, ranges of keys together, and every query goes to
    each part.
    """
    n, width = vectors.agg(F.count("*"), F.max(F.size(vectors.columns[1]))).first()
    width = max(width or 0, queries.agg(F.max(F.size(queries.columns[1]))).first()[0] or 0, 1)
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    parts = max(n // PART_ROWS, min(n // BLOCK_ROWS, tasks)) + 1

    def rows(df: DataFrame, part: Column, is_query: bool) -> DataFrame:
        key, vector = df.columns[:2]
        return df.select(part.alias("part"), F.lit(is_query).alias("is_query"), F.col(key).alias("key"),
                         F.coalesce(F.col(vector), F.array().cast("array<long>")).alias("vector"))

    own_range = F.pmod(F.xxhash64(F.floor(F.col(vectors.columns[0]) / BLOCK_ROWS)), F.lit(parts)).cast("int")
    dealt = rows(vectors, own_range, False).unionByName(rows(queries, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))), True))
    found = map_batches(dealt.repartition("part").sortWithinPartitions("part", "is_query", "key"),
                        partial(_search, k=k, width=width), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(batches: Iterator[pa.RecordBatch], k: int, width: int) -> Iterator[pa.RecordBatch]:
    """Each part's best vectors for each query. A part's vectors come before the queries, which aren't kept."""
    part, held, blocks = None, [], []
    for batch in batches:
        parts, is_query, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(3))
        cuts = np.flatnonzero((parts[1:] != parts[:-1]) | (is_query[1:] != is_query[:-1])) + 1
        for start, end in itertools.pairwise([0, *cuts.tolist(), len(parts)]):
            if start == end:
                continue
            if parts[start] != part:
                part, held, blocks = parts[start], [], []
            ids, rows = keys[start:end], _matrix(batch.column(3).slice(start, end - start), width)
            if not is_query[start]:
                held.append((ids, rows))
                continue
            if held:
                own, vectors = (np.concatenate(c) for c in zip(*held, strict=True))
                blocks = [Block(own[at:at + BLOCK_ROWS], vectors[at:at + BLOCK_ROWS]) for at in range(0, len(own), BLOCK_ROWS)]
                held = []
            if blocks:
                best = [search_blocks(blocks, query_id, query, k) for query_id, query in zip(ids, rows, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, [len(found) for found, _ in best])), *(pa.array(np.concatenate(c)) for c in zip(*best, strict=True))],
                    names=["query_id", "vec_id", "score"])


def whole_components(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, fine), F.lit(False))


def vector_search_job(spark: SparkSession, source_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` nearest vectors of every vector whose id ``every`` divides."""
    vectors = (read_table(spark, source_dir, "embeddings").where(is_finite(F.col("embedding")))
               .select("vec_id", whole_components(F.col("embedding")).alias("vector")))
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)
