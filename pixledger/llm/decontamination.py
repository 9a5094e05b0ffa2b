"""Find benchmark items that leaked into training documents, also edited ones.

A leaked passage keeps some word n-grams of its item even after edits, and no
one knows which. So every n-gram of an item is a seed: where a document holds
one, a Smith-Waterman alignment of the item with the words around it decides.
Items shorter than an n-gram are searched for as they stand. In scripts without
spaces between words each character counts as a word. Common word sequences start many alignments; those whose words can't reach the
least score in any order are skipped.

The benchmark is taken in blocks of a fixed number of words, and each block is
sent to all tasks; documents are never shuffled.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pixledger.llm.rows import map_batches, read_table
from pixledger.llm.words import WORD, slices

#: Words in a seed; a shorter benchmark item is one seed, so only exact copies of it are found.
SEED_WORDS = 4
#: Least alignment score, as a share of a perfect copy's.
LEAST_SCORE = 0.6
#: Of longer items a passage is enough: as much as would be of an item of so many words.
LONG_PASSAGE = 50
#: Most benchmark words in a block, which bounds what is sent to each task.
BLOCK_WORDS = 500_000

#: A character, in UTF-8, of the scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = re.compile(rb"[\xE3-\xE9][\x80-\xBF]{2}|\xE0[\xB8-\xBF][\x80-\xBF]|\xE1(?:[\x80\x81\x9E\x9F][\x80-\xBF]|\x82[\x80-\x9F])"
                       rb"|\xEF[\xA4-\xAB\xBC-\xBE][\x80-\xBF]|\xF0[\xA0-\xBF][\x80-\xBF]{2}")
_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, SEED_WORDS, np.uint64) | np.uint64(1)


def spaced(text: str | None) -> bytes:
    """The text in lower case, with spaces around each character that is a word by itself."""
    data = (text or "").lower().encode("utf-8", "replace")
    return data if data.isascii() else _UNSPACED.sub(rb" \g<0> ", data)


@dataclass
class Items:
    """A block of benchmark items as word numbers."""

    keys: list
    words: list[np.ndarray]
    numbers: dict[bytes, int]

    def read(self, text: str | None) -> np.ndarray:
        """The text's words as this block's word numbers, -1 for words that no item has."""
        parts = [np.fromiter(map(self.numbers.get, found, itertools.repeat(-1)), np.int32, len(found))
                 for part in slices(spaced(text)) if (found := WORD.findall(part))]
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def number_items(rows: list[tuple]) -> Items:
    """``rows``: key and text of each item. Items without words are left out."""
    numbers: dict[bytes, int] = {}
    keys, words = [], []
    for key, text in rows:
        found = WORD.findall(spaced(text))
        if found:
            keys.append(key)
            words.append(np.array([numbers.setdefault(w, len(numbers)) for w in found], np.int32))
    return Items(keys, words, numbers)


def gram_codes(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the n-grams of ``size`` known words, and their places."""
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(words, size)
    places = np.flatnonzero((windows >= 0).all(axis=1))
    return ((windows[places].astype(np.uint64) + np.uint64(1)) * _MULTIPLIERS[:size]).sum(axis=1, dtype=np.uint64), places


def known(codes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which ``codes`` are in the sorted array ``wanted``."""
    return wanted[np.minimum(np.searchsorted(wanted, codes), len(wanted) - 1)] == codes


@dataclass
class Seeds:
    """The n-grams of one size that are searched for."""

    #: Code of each n-gram, with the items and offsets where it stands.
    places: dict[int, list[tuple[int, int]]]
    #: All codes in order.
    codes: np.ndarray


def find_seeds(items: Items) -> dict[int, Seeds]:
    """All n-grams of the items by their size, which is less than ``SEED_WORDS`` for shorter items only."""
    found: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
    for item, words in enumerate(items.words):
        size = min(SEED_WORDS, len(words))
        for offset, code in enumerate(gram_codes(words, size)[0].tolist()):
            found[size][code].append((item, offset))
    return {size: Seeds(dict(places), np.array(sorted(places), np.uint64)) for size, places in found.items()}


def most_score(item: np.ndarray, text: np.ndarray) -> int:
    """A bound that ``align`` never exceeds: all words of the item match, in any order and however often."""
    total = np.concatenate(([0], np.where(np.isin(text, item), 2, -1).cumsum()))
    return int((total - np.minimum.accumulate(total)).max())


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two word sequences and where it ends in ``text``.

    A match gives 2, a different, missing or added word takes 1.
    """
    column = np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        step = np.zeros(len(text) + 1, np.int64)
        step[1:] = np.maximum(row[:-1] + np.where(text == word, 2, -1), row[1:] - 1)
        # A gap in the item takes 1 a word: the best start to the left, less its distance.
        row = np.maximum(np.maximum.accumulate(np.maximum(step, 0) + column) - column, 0)
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best, end


def leaks_in(words: np.ndarray, items: Items, seeds: dict[int, Seeds]) -> dict[int, tuple[float, int, int]]:
    """Score, first and last word of the best copy of each item that the document's words hold."""
    starts: dict[int, set[int]] = defaultdict(set)
    for n, sought in seeds.items():
        codes, places = gram_codes(words, n)
        hit = known(codes, sought.codes)
        for code, place in zip(codes[hit].tolist(), places[hit].tolist(), strict=True):
            for item, offset in sought.places[code]:
                size = len(items.words[item])
                starts[item].add((place - offset) // size)  # one alignment for all seeds of a copy, two at a border
    found: dict[int, tuple[float, int, int]] = {}
    for number, where in starts.items():
        item, best, copy = items.words[number], 0, None
        size = len(item)
        least = LEAST_SCORE * 2 * min(size, LONG_PASSAGE)
        for k in sorted(where):
            low = max(0, k * size - size // 2)
            near = words[low:(k + 2) * size + size // 2]
            if most_score(item, near) < max(least, best + 1):
                continue
            score, end = align(item, near)
            if score >= least and score > best:
                best, copy = score, (low, near[:end])
            if score == 2 * size:  # short items may have very many copies
                break
        if copy:
            low, near = copy
            back = align(item[::-1], near[::-1])[1]  # the same alignment from its other end
            found[number] = best / (2 * size), low + len(near) - back, low + len(near) - 1
    return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    key, text = benchmark.columns[:2]
    size = F.coalesce(F.octet_length(text), F.lit(0)) / 2 + 1  # a word and its gap take two bytes at least
    total = benchmark.agg(F.sum(size)).first()[0] or 0
    count = int(total // BLOCK_WORDS) + 1
    for k in range(count):
        yield [tuple(r) for r in benchmark.where(F.pmod(F.xxhash64(key, text), F.lit(count)) == k).select(key, text).collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents hold, whole or edited.

    Both tables have a key column and a text column, in this order. Returns a
    row for each document and item: the document's key, ``item_id``, ``score`` (the
    share of the whole item that is copied, 1 for a perfect copy), ``first_word``
    and ``last_word`` of the copy in the document, and ``item_words``. An edited
    copy is found if it keeps ``SEED_WORDS`` words in a row somewhere, and an item
    with fewer ``item_words`` only as an exact copy.
    Null and empty texts hold nothing; an item given twice is reported twice.
    """
    docs = docs.select(*docs.columns[:2])
    schema = T.StructType([docs.schema[0], T.StructField("item_id", benchmark.schema[0].dataType),
                           *T.StructType.fromDDL("score double, first_word long, last_word long, item_words long")])
    found = [_leaks_of_block(docs, number_items(rows), schema) for rows in _blocks(benchmark)]
    return reduce(DataFrame.unionByName, found)


def _leaks_of_block(docs: DataFrame, items: Items, schema: T.StructType) -> DataFrame:
    if not items.keys:
        return docs.sparkSession.createDataFrame([], schema)
    arrow = to_arrow_schema(schema)
    seeds = find_seeds(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key.as_py(), items.keys[item], *copy, len(items.words[item]))
                    for key, text in zip(batch.column(0), batch.column(1), strict=True)
                    for item, copy in leaks_in(items.read(text.as_py()), items, seeds).items()]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, kind.type) for v, kind in zip(zip(*rows), arrow, strict=True)], schema=arrow)

    return map_batches(docs, search, schema)


def benchmark_leaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the alignment's score."""
    return find_leaks(read_table(spark, source_dir, "documents").select("doc_id", "text"),
                      read_table(spark, source_dir, "benchmark").select("item_id", "text"))
