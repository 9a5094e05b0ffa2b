"""BPE encoding by forced boundaries, and decoding.

Two neighbouring bytes that stand together in no vocabulary entry can never be
merged, so a word may be cut between them. The fragments are merged one by one
and remembered: words share fragments more often than they repeat. Joining the
fragments' tokens gives what merging the whole word would.

Reads tokenizer files with a lower-casing normalizer, words by pattern, a
byte-level alphabet and an end-of-word suffix.
"""

from __future__ import annotations

import functools
import json
import os
import struct
import unicodedata
from functools import partial

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.llm.rows import map_values, read_table

#: Entries kept in a cache before it starts anew.
_REMEMBERED = 400_000
_ID_BITS = 24


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the others for the code
    points from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class _Remembered(dict):
    """Values made on first use; emptied when full."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if len(self) >= _REMEMBERED:
            self.clear()
        self[key] = made = self.make(key)
        return made


class Tokenizer:
    """Encodes texts to token ids, packed as little-endian unsigned 32-bit integers, and back."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        #: For two neighbouring ids, packed into one integer, the rank of their merge and the id it makes.
        self.merges = {self.ids[a] << _ID_BITS | self.ids[b]: rank << _ID_BITS | self.ids[a + b]
                       for rank, (a, b) in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t.encode() for t, i in (self.ids | self.special).items()}
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern)
        self.alphabet = byte_alphabet()
        self.joined = {pair for t in self.ids for pair in zip(t.removesuffix(self.suffix), t.removesuffix(self.suffix)[1:])}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.of_fragment = _Remembered(self._merge)
        self.of_word = _Remembered(self._encode_word)

    def encode(self, text: str) -> bytes:
        """Token ids of ``text``; no special tokens are added, those in the text are kept whole."""
        parts = self.cut_special.split(text) if self.cut_special else [text]
        out = []
        for number, part in enumerate(parts):
            if number % 2:
                out.append(struct.pack("<I", self.special[part]))
            else:
                # Letters are lower-cased one by one: a final sigma isn't special.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out.extend(map(self.of_word.__getitem__, self.words.findall(plain)))
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The tokens' strings joined by spaces, in UTF-8."""
        return b" ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))

    def _encode_word(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(self.alphabet)
        out, start = [], 0
        for k, pair in enumerate(zip(letters, letters[1:]), 1):
            if pair not in self.joined:
                out.append(self.of_fragment[letters[start:k], False])
                start = k
        out.append(self.of_fragment[letters[start:], True])
        return b"".join(out)

    def _merge(self, fragment: tuple[str, bool]) -> bytes:
        """Ids of a fragment; the flag says whether its word ends there."""
        letters, ends = fragment
        ids = [self.ids[c] for c in letters]
        if ends:
            ids[-1] = self.ids[letters[-1] + self.suffix]
        merge_of, none = self.merges.get, 1 << 62
        merges = [merge_of(a << _ID_BITS | b, none) for a, b in zip(ids, ids[1:])]
        merges.append(none)  # its last place ends each search
        while (least := min(merges)) != none:
            merges[-1], made = least, least & (1 << _ID_BITS) - 1
            k = merges.index(least)
            while k < len(merges) - 1:  # every place of the pair, from the left
                ids[k] = made
                del ids[k + 1], merges[k]
                if k:
                    merges[k - 1] = merge_of(ids[k - 1] << _ID_BITS | made, none)
                if k < len(merges) - 1:
                    merges[k] = merge_of(made << _ID_BITS | ids[k + 1], none)
                k = merges.index(least, k)
            merges[-1] = none
        return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, read once per Python process."""
    return Tokenizer(path)


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Each document's token ids as ``ids``, little-endian unsigned 32-bit integers.

    ``docs`` has a key column and a text column, in this order; ``tokenizer`` is
    a file present on every machine. Null and empty texts have no ids.
    """
    return _map_ids(docs, tokenizer, lambda coder, text: (coder.encode(text or ""),), "ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The decoded ``text`` of packed ids; ``encoded`` has a key column and the ids, null read as none."""
    made = _map_ids(encoded, tokenizer, lambda coder, ids: (coder.decode(ids or b""),), "text binary")
    return made.withColumn("text", F.col("text").cast("string"))


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The ``ids`` of each document, as from ``encode_texts``, and the ``text`` that they decode to."""
    made = _map_ids(docs, tokenizer, lambda coder, text: (ids := coder.encode(text or ""), coder.decode(ids)), "ids binary, text binary")
    return made.withColumn("text", F.col("text").cast("string"))


def _map_ids(rows: DataFrame, tokenizer: str | None, work, fields: str) -> DataFrame:
    path = tokenizer or default_tokenizer()
    return map_values(rows.select(*rows.columns[:2]), lambda: partial(work, load_tokenizer(path)), fields)


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of each document's ids and of the text they decode to."""
    return encode_and_decode(docs, tokenizer).select(
        docs.columns[0], (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def token_digests_job(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return the digests of both."""
    return token_digests(read_table(spark, source_dir, "documents").select("doc_id", "text"), tokenizer)
