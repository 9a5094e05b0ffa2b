"""Prepare a corpus of documents for training, one operator after the other.

Each stage takes the documents that the one before kept, and its result is
written and read again before the next. Run it with ``run(spark, folder)``,
where the folder holds ``documents`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.llm.bpe import encode_and_decode
from pixledger.llm.decontamination import find_leaks
from pixledger.llm.language import UNDETERMINED, identify_language, learn_languages
from pixledger.llm.pii import pii_spans, redact
from pixledger.llm.rows import broadcast_if_small, read_table
from pixledger.llm.simhash import near_duplicates
from pixledger.sources.workspace import new_folder


def identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with the language that their text is in, whatever label they came with; texts without letters go."""
    found = identify_language(docs.select(F.struct("*").alias("row"), "text"), learn_languages(docs.select("text", "lang")))
    kept = found.where(F.col("lang_pred") != UNDETERMINED)
    return kept.select(*(F.col("lang_pred").alias(c) if c == "lang" else F.col(f"row.{c}") for c in docs.columns))


def deduplicated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates.

    Only texts are compared: of rows that repeat an id and its text one stays,
    different texts under one id all stay. Documents without an id are treated
    alike and stay where no near-duplicate has an id.
    """
    path = new_folder(spark, "corpus-numbered")  # written, as row numbers may differ each time they are made
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    numbered = spark.read.parquet(path)
    rank = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    groups = near_duplicates(numbered.select(rank.alias("rank"), "doc.text"))
    firsts = groups.where("rank.row = component_id.row").select("rank.row")
    return numbered.join(firsts, "row", "left_semi").select("doc.*")


def decontaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; each is judged by its text, as ids may be missing or repeated."""
    hashed = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("hash"))
    leaks = find_leaks(hashed.select("hash", "doc.text"), read_table(spark, source_dir, "benchmark").select("item_id", "text"))
    held = leaks.select("hash").distinct().checkpoint()
    return hashed.join(broadcast_if_small(held), "hash", "left_anti").select("doc.*")


def redacted(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    found = docs.select(F.struct("*").alias("doc"), pii_spans(F.col("text")).alias("spans"))
    made = found.select("doc", redact(F.col("doc.text"), F.col("spans")).alias("text"))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return made.select(*({"text": F.col("text"), "n_chars": n_chars.alias("n_chars")}.get(c, F.col("doc")[c].alias(c)) for c in docs.columns))


def tokenized(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, packed as 32-bit integers, and the text they decode to."""
    made = encode_and_decode(docs.select("doc_id", "text"))
    return made.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "text")


STAGES = [
    ("language", identified),
    ("near-duplicates", deduplicated),
    ("decontamination", decontaminated),
    ("personal data", redacted),
    ("tokens", tokenized),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
