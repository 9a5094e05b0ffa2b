"""Find licence notices with a positional index of rare licence words.

Every notice is a short sequence of words. The index files each notice under
its rarest words, those that the fewest notices use, with their offsets. A
document looks up only these words: each occurrence, less its offset, proposes
a place where the notice would start, and places that the document's other
licence words don't confirm are dropped. A match must also contain the
notice's key phrase word for word. Phrases are notices that consist of their
key phrase, so every place where one stands is found.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.llm.rows import map_values, read_table
from pixledger.llm.words import WORD, slices

#: Too common in any text to tell a licence; they hold a place in a notice but aren't compared.
COMMON = frozenset(b"a all an and any are as be for from in is it not of on or that the this to with without you".split())


@dataclass(frozen=True)
class Notice:
    """Words of a licence notice and the phrase in it, free of common words, that must stand word for word."""

    label: str
    text: str
    key: str
    #: Least share of the notice's licence words in their places.
    least: float = 0.75


#: Phrases that name a licence; each is its own key.
PHRASES = (
    Notice("mit", "mit license", "mit license"),
    Notice("apache", "apache license", "apache license"),
    Notice("gpl", "general public license", "general public license"),
)

#: Opening words of widely used licences and of the lines that grant them.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2", "apache license version 2"),
    Notice("gpl-2.0", "gnu general public license version 2", "general public license version 2"),
    Notice("gpl-3.0", "gnu general public license version 3", "general public license version 3"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice("agpl", "gnu affero general public license", "affero general public license"),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2", "mozilla public license"),
    Notice("cc-by", "licensed under cc by 4", "cc by 4"),
    Notice("cc-by-sa", "licensed under cc by sa 4", "cc by sa"),
    Notice("cc-by-nc", "licensed under cc by nc 4", "cc by nc"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "hereby granted free"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
           "use copy modify"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "unencumbered software released"),
)


class NoticeIndex:
    """Postings of each notice's rarest words: word -> (notice number, offset)."""

    def __init__(self, notices: tuple[Notice, ...], anchors: int = 3):
        self.notices = notices
        self.words = [n.text.encode().split() for n in notices]
        self.compared = [[(k, w) for k, w in enumerate(ws) if w not in COMMON] for ws in self.words]
        self.keys = [_find(ws, n.key.encode().split()) for ws, n in zip(self.words, notices, strict=True)]
        used_by = Counter(w for ws in self.words for w in set(ws))
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, places in enumerate(self.compared):
            rare = sorted(places, key=lambda place: (used_by[place[1]], place[0]))[:anchors]
            for offset, word in rare:
                self.postings[word].append((number, offset))
        self.vocabulary = frozenset(w for places in self.compared for _, w in places)

    def matches(self, found: dict[int, bytes]) -> list[tuple[int, int, float]]:
        """(notice number, start, share of words in place), by start. ``found``: licence words by position."""
        places = {(number, at - offset) for at, word in found.items() for number, offset in self.postings.get(word, ())}
        out = []
        for number, start in places:
            compared = self.compared[number]
            share = sum(found.get(start + k) == w for k, w in compared) / len(compared)
            first, size = self.keys[number]
            if start >= 0 and share >= self.notices[number].least and all(
                    found.get(start + k) == self.words[number][k] for k in range(first, first + size)):
                out.append((number, start, share))
        return sorted(out, key=lambda m: (m[1], m[0]))


def _find(words: list[bytes], key: list[bytes]) -> tuple[int, int]:
    return next(i for i in range(len(words)) if words[i:i + len(key)] == key), len(key)


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES) -> DataFrame:
    """Licence notices in each document.

    ``docs`` has a key column and a text column, in this order. Returns the key,
    ``n_words`` and ``matches``: label, text of the notice, its first word's
    position (from 0) and the share of its words in place. Null and empty texts
    have no words and no matches; every row of ``docs`` gives one row.
    """

    def start():
        index = NoticeIndex(notices)

        def scan(data: bytes | None) -> tuple:
            n, found = 0, {}
            for piece in slices((data or b"").lower()):
                words = WORD.findall(piece)
                if not index.vocabulary.isdisjoint(words):
                    found.update((i, w) for i, w in enumerate(words, n) if w in index.vocabulary)
                n += len(words)
            return n, [{"label": notices[k].label, "notice": notices[k].text, "start": at, "share": share}
                       for k, at, share in index.matches(found)]

        return scan

    key, text = docs.columns[:2]
    return map_values(docs.select(key, F.col(text).cast("binary")), start,
                      "n_words long, matches array<struct<label: string, notice: string, start: long, share: double>>")


def license_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, as counts, word positions and labels."""
    found = scan_licenses(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    base = F.filter("matches", lambda m: m["notice"].isin([p.text for p in PHRASES]))
    starts = F.transform(base, lambda m: m["start"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"))
