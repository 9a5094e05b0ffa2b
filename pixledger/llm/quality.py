"""Text quality as perplexity under a Kneser-Ney model of trusted text.

The model predicts each byte of a text from the four before it, by interpolated
modified Kneser-Ney smoothing of n-gram counts. Tasks count the n-grams of
their documents, and Spark adds the counts up and joins them, spread by n-gram,
into the probability of every n-gram that the corpus holds. These go out in
shards of bounded size; each shard is joined to all documents' n-grams, and the
shards' sums give each document's perplexity.

Documents are judged within their language: those far above the perplexity of
its trusted documents, by the quartiles of these, are marked. The model never
saw the trusted documents that set this limit, as it knows those it learned from
too well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pixledger.llm.rows import broadcast_if_small, map_batches, read_table
from pixledger.sources.workspace import shared_root

ORDER = 5
#: Most n-grams in a shard of the model.
SHARD_GRAMS = 2_000_000
#: A document may lie so many interquartile ranges above the upper quartile, in log perplexity.
FENCE = 3.0
#: Bytes of average text that are thought added to each document, which steadies short ones.
PRIOR_BYTES = 300
#: One trusted document in so many sets the limits instead of training the model.
SET_ASIDE = 3
_START = b"\n" * (ORDER - 1)
_BYTES_AT_ONCE = 1 << 20


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text numbers, their counts of n-grams, and the n-grams as integers, about a megabyte at a time."""
    numbers, parts, size = [], [], 0

    def coded():
        data = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64)
        codes = np.zeros(max(0, len(data) - ORDER + 1), np.int64)
        for k in range(ORDER):
            codes = codes << 8 | data[k:len(codes) + k]
        counts = np.array([len(p) - len(_START) for p in parts])
        ends = np.cumsum(counts + len(_START))
        real = np.ones(len(data), bool)  # no n-gram spans two parts
        for k in range(1, ORDER):
            real[ends - k] = False
        return np.array(numbers), counts, codes[real[:len(codes)]]

    for number, text in enumerate(texts):
        data = _START + (text.as_py() or b"")
        for at in range(0, len(data) - len(_START), _BYTES_AT_ONCE):
            numbers.append(number)
            parts.append(data[at:at + _BYTES_AT_ONCE + len(_START)])
            size += len(parts[-1])
            if size >= _BYTES_AT_ONCE:
                yield coded()
                numbers, parts, size = [], [], 0
    if parts:
        yield coded()


def count_grams(docs: DataFrame) -> DataFrame:
    """``gram`` and ``n``, how often trusted texts hold it, for each n-gram of any text.

    ``docs`` has a binary text column and a flag that tells trusted texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pd.Series(dtype=np.int64)
        for batch in batches:
            trusted = batch.column(1).to_numpy(zero_copy_only=False)
            for numbers, counts, grams in _grams(batch.column(0)):
                codes, distinct = pd.factorize(grams)
                n = np.bincount(codes, np.repeat(trusted[numbers], counts), len(distinct)).astype(np.int64)
                held = held.add(pd.Series(n, distinct), fill_value=0) if len(held) else pd.Series(n, distinct)
        yield pa.RecordBatch.from_arrays([pa.array(held.index.to_numpy(np.int64)), pa.array(held.to_numpy(np.int64))], names=["gram", "n"])

    return map_batches(docs, count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _last(gram: str, n: int) -> Column:
    """The last ``n`` bytes of an n-gram."""
    return F.col(gram).bitwiseAND(F.lit((1 << 8 * n) - 1))


def discounts(n: list[int]) -> list[float]:
    """What modified Kneser-Ney smoothing takes from counts of 1, 2 and more; ``n``: how many counts are 1, 2, 3 and 4."""
    if not all(n):  # too few n-grams of this order to estimate them
        return [0.5, 1.0, 1.5]
    share = n[0] / (n[0] + 2 * n[1])
    return [min(max(k + 1 - (k + 2) * share * n[k + 1] / n[k], 0.0), k + 1.0) for k in range(3)]


def gram_costs(counts: DataFrame) -> DataFrame:
    """``gram`` and ``cost``, the negative log probability of its last byte after the others."""
    levels = {ORDER: counts.select("gram", "n")}
    for n in range(ORDER - 1, 0, -1):
        # Below the highest order a gram counts once for each byte that stands before it in trusted text.
        levels[n] = levels[n + 1].groupBy(_last("gram", n).alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n"))
    frequent = reduce(DataFrame.unionByName, (
        level.agg(F.lit(n).alias("order"), F.array(*(F.count_if(F.col("n") == k) for k in range(1, 5))).alias("counts"))
        for n, level in levels.items()))
    taken_of = {row["order"]: discounts(row["counts"]) for row in frequent.collect()}

    found = None
    context = Window.partitionBy(F.shiftright("gram", 8))  # one of at most 256 n-grams
    for n in range(1, ORDER + 1):
        d = taken_of[n]
        taken = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
        level = levels[n].withColumn("taken", taken).select(
            "gram", (F.col("n") - F.col("taken")).alias("own"), F.sum("n").over(context).alias("total"), F.sum("taken").over(context).alias("freed"))
        if found is None:
            level = level.withColumn("below", F.lit(1 / 256))
        else:
            level = level.withColumn("end", _last("gram", n - 1)).join(found, "end")
        chance = F.when(F.col("total") > 0, (F.col("own") + F.col("freed") * F.col("below")) / F.col("total")).otherwise(F.col("below"))
        found = level.select(F.col("gram").alias("end"), chance.alias("below"))
    return found.select(F.col("end").alias("gram"), (-F.log("below")).alias("cost"))


def text_costs(docs: DataFrame, costs: DataFrame) -> DataFrame:
    """Each text's bytes ``n_bytes`` and their total ``cost``; ``docs`` has a key and a binary text column."""
    key = docs.columns[0]
    schema = T.StructType([docs.schema[0], *T.StructType.fromDDL("n_bytes long, cost double")])
    arrow = to_arrow_schema(schema)
    shards = costs.count() // SHARD_GRAMS + 1
    found = []
    for shard in range(shards):
        part = costs.where(F.pmod(F.xxhash64("gram"), F.lit(shards)) == shard).toArrow().sort_by("gram")
        known, cost = part["gram"].to_numpy(), np.append(part["cost"].to_numpy().astype(np.float32), np.float32(0))

        def add_up(batches: Iterator[pa.RecordBatch], known=known, cost=cost) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                size, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
                for numbers, counts, grams in _grams(batch.column(1)):
                    codes, distinct = pd.factorize(grams)
                    at = np.searchsorted(known, distinct)
                    at[np.append(known, -1)[at] != distinct] = len(known)  # in another shard
                    np.add.at(size, numbers, counts)
                    np.add.at(total, numbers, np.add.reduceat(cost[at][codes], np.cumsum(counts) - counts))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), pa.array(total)], schema=arrow)

        found.append(map_batches(docs, add_up, schema))
    return reduce(DataFrame.unionByName, found).groupBy(key).agg(F.max("n_bytes").alias("n_bytes"), F.sum("cost").alias("cost"))


def score_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Perplexity of each document and whether it is fit to keep.

    ``docs`` has a unique key, a text and a language column, in this order;
    ``trusted`` has the keys of the documents to learn from. Returns the key,
    ``lang``, ``perplexity`` (per byte), ``threshold`` (its language's, or that
    of all trusted documents where it has none) and ``keep``. Null and empty
    texts have no perplexity and aren't kept. Without trusted documents every
    text is kept.
    """
    shared_root(docs.sparkSession)
    key, text, lang = docs.columns[:3]
    ids = broadcast_if_small(trusted.select(F.col(trusted.columns[0]).alias(key)).dropna().distinct().withColumn("trusted", F.lit(True)))
    marked = docs.select(key, F.col(text).cast("binary").alias("text"), F.col(lang).alias("lang")).join(ids, key, "left")
    aside = F.pmod(F.xxhash64(key), F.lit(SET_ASIDE)) == 0
    marked = marked.withColumns({"learned": F.coalesce(F.col("trusted") & ~aside, F.lit(False)),
                                 "aside": F.coalesce(F.col("trusted") & aside, F.lit(False))})
    counts = count_grams(marked.select("text", "learned")).checkpoint()
    costs = text_costs(marked.select(F.struct(key, "lang", "aside").alias("row"), "text"), gram_costs(counts).checkpoint()).select(
        f"row.{key}", "row.lang", "row.aside", "n_bytes", "cost").checkpoint()

    average = costs.where("aside").groupBy("lang").agg((F.sum("cost") / F.sum("n_bytes")).alias("usual"))
    overall = costs.agg(F.sum("cost") / F.greatest(F.sum("n_bytes"), F.lit(1))).first()[0] or 0.0
    judged = costs.join(average.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")), "left").withColumn(
        "level", (F.col("cost") + PRIOR_BYTES * F.coalesce("usual", F.lit(overall))) / (F.col("n_bytes") + PRIOR_BYTES)).drop("_lang", "usual")
    quartiles = F.percentile_approx("level", [0.25, 0.75], 10_000)
    fence = quartiles[1] + FENCE * (quartiles[1] - quartiles[0])
    known = judged.where("aside and n_bytes > 0")
    of_lang = known.groupBy(F.col("lang").alias("_lang")).agg(fence.alias("fence"))
    of_all = known.agg(fence).first()[0]
    threshold = F.coalesce("fence", F.lit(of_all).cast("double"))
    return judged.join(of_lang, F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        key, "lang", F.when(F.col("n_bytes") > 0, F.exp(F.col("cost") / F.col("n_bytes"))).alias("perplexity"),
        F.exp("level").alias("steadied"), F.exp(threshold).alias("threshold"),
        ((F.col("n_bytes") > 0) & F.coalesce(F.col("level") <= threshold, F.lit(True))).alias("keep"))


def quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perplexity of every document and whether to keep it; those labelled good and not toxic are trusted."""
    trusted = read_table(spark, source_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")
    return score_quality(read_table(spark, source_dir, "documents").select("doc_id", "text", "lang"), trusted)
