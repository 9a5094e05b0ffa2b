"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. The vectors of three letters in
a row, rotated by their place and multiplied, stand for the trigram, and the
sum of a text's trigram vectors is its profile. A language's prototype is the
sum over all its training texts. A text gets the language whose prototype has
the largest cosine with its profile. What all languages have in common says
nothing about any of them, so the mean of the prototypes is taken out of each.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pixledger.llm.rows import map_batches, read_table

DIMENSIONS = 1024
UNDETERMINED = "und"
_SEED = 20240615
#: Characters whose trigrams are counted at once.
_CHARS_AT_ONCE = 1 << 20


@functools.cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@functools.lru_cache(maxsize=1 << 16)
def letter_vector(code: int) -> np.ndarray:
    """The random vector of a code point; 0 stands for anything between words."""
    return np.random.default_rng([_SEED, code]).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def _slices(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Text numbers and texts, long ones in slices that share two characters, some characters at a time."""
    numbers, parts, size = [], [], 0
    for number, text in enumerate(texts):
        for at in range(0, max(1, len(text or "") - 2), _CHARS_AT_ONCE):
            part = (text or "")[at:at + _CHARS_AT_ONCE + 2]
            numbers.append(number)
            parts.append(part)
            size += len(part)
            if size >= _CHARS_AT_ONCE:
                yield numbers, parts
                numbers, parts, size = [], [], 0
    if parts:
        yield numbers, parts


def trigram_profiles(texts: list[str | None], groups: np.ndarray, n_groups: int) -> np.ndarray:
    """The summed trigram vectors of each group of texts; ``groups`` gives each text's group."""
    total = np.zeros((n_groups, DIMENSIONS), np.float64)
    for numbers, parts in _slices(texts):
        # Each text stands between two spaces of its own, so a trigram starts among the characters and spaces
        # of the text that has its middle letter.
        codes = np.frombuffer(f" {'  '.join(parts)} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = [len(p.lower()) + 2 for p in parts]
        codes = np.where(_is_letter()[codes], codes, 0).astype(np.int64)
        owner = np.repeat(groups[numbers], lengths)[:len(codes) - 2]
        kept = codes[1:-1] != 0  # a trigram has a letter in its middle
        trigrams, distinct = pd.factorize((codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])[kept])
        if not len(distinct):
            continue
        present, compact = np.unique(owner[kept], return_inverse=True)
        for at in range(0, len(distinct), 1 << 13):  # alphabets with thousands of letters have many trigrams
            some = distinct[at:at + (1 << 13)]
            here = (trigrams >= at) & (trigrams < at + len(some)) if len(distinct) > 1 << 13 else slice(None)
            counts = np.bincount(compact[here] * len(some) + trigrams[here] - at, minlength=len(present) * len(some))
            total[present] += counts.reshape(len(present), -1).astype(np.float32) @ _trigram_vectors(some)
    return total


def _trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    made = np.ones((len(trigrams), DIMENSIONS), np.int8)
    for turn, shift in ((2, 42), (1, 21), (0, 0)):
        letters, which = np.unique(trigrams >> shift & 0x1FFFFF, return_inverse=True)
        made *= np.stack([np.roll(letter_vector(int(c)), turn) for c in letters])[which]
    return made.astype(np.float32)


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Each language's prototype, from all rows of ``labelled``: a text and a language column.

    Rows without a text or language are left out. Tasks add up their texts per
    language and Spark adds up the tasks, so the driver gets one vector for
    each language.
    """
    fields = "lang string, place int, total double"
    schema = to_arrow_schema(T.StructType.fromDDL(fields))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            groups, langs = pd.factorize(batch.column(1).to_pandas())
            for lang, profile in zip(langs, trigram_profiles(batch.column(0).to_pylist(), groups, len(langs)), strict=True):
                sums[lang] = sums.get(lang, 0) + profile
        for lang, profile in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(profile)], schema=schema)

    text, lang = labelled.columns[:2]
    sums = map_batches(labelled.select(text, lang).dropna(), add_up, fields).groupBy("lang", "place").agg(F.sum("total").alias("total"))
    prototypes: dict[str, np.ndarray] = {}
    for row in sums.collect():
        prototypes.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["place"]] = row["total"]
    return {lang: prototypes[lang] for lang in sorted(prototypes)}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """The language of each document's whole text.

    ``docs`` has a key column and a text column, in this order. Returns the key,
    ``lang_pred`` and ``score``: the cosine, 0 at least. Null texts, texts
    without a letter and any text where no language was learned get ``und``
    and 0.
    """
    langs = list(prototypes)
    units = np.array([v / (np.linalg.norm(v) or 1) for v in prototypes.values()]).reshape(-1, DIMENSIONS)
    shared = units.mean(axis=0) if len(langs) > 1 else np.zeros(DIMENSIONS)
    own = units - shared
    own /= np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-12)
    schema = T.StructType([docs.schema[0], *T.StructType.fromDDL("lang_pred string, score double")])
    arrow = to_arrow_schema(schema)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                profiles = trigram_profiles(part.column(1).to_pylist(), np.arange(part.num_rows), part.num_rows)
                length = np.linalg.norm(profiles, axis=1)
                scaled = profiles / np.maximum(length, 1e-12)[:, None]
                lettered = (length > 0) & bool(langs)
                if langs:
                    best = ((scaled - shared) @ own.T).argmax(axis=1)
                    score = np.clip((scaled * units[best]).sum(axis=1), 0, 1)
                names = [langs[best[i]] if ok else UNDETERMINED for i, ok in enumerate(lettered)]
                scores = np.where(lettered, score, 0.0) if langs else np.zeros(part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores)], schema=arrow)

    return map_batches(docs.select(*docs.columns[:2]), predict, schema)


def held_out(key: str):
    """A third of all rows, by a checksum of their key, that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def language_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the two thirds that aren't held out."""
    docs = read_table(spark, source_dir, "documents")
    prototypes = learn_languages(docs.where(~held_out("doc_id")).select("text", "lang"))
    found = identify_language(docs.select("doc_id", "text"), prototypes)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
