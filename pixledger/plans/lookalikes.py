"""Merchants whose names are one or two typing errors apart.

Names are never compared with all others. An index files each name under
shortened spellings, so that names within two edits of each other meet there:

- A name of moderate length is filed under every spelling that is left after
  taking out at most two characters. Two edits apart, two names share one of
  them, and names that share one are at most four edits apart. These spellings
  are hundreds a name, so they are made only after a name has gone to the tasks
  that look for them. A task is chosen by a spelling's outline, every third of
  its characters, which many spellings of a name have in common.
- For longer names these would be too many. They are cut into three pieces, of
  which two edits leave one whole, and looked up by the same piece, found up to
  two places further left or right, in names up to two characters shorter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixledger.functions.text import normalized_col

#: Longest name filed under its shortened spellings, about 1,300 of them.
SHORT = 48
MOST_EDITS = 2
#: An outline is every ``STEP``-th character of a spelling.
STEP = 3


def _without(text: Column, place: Column) -> Column:
    """``text`` without its character at ``place``; whole if there is none."""
    return F.concat(F.substr(text, F.lit(1), place - 1), F.substr(text, place + 1))


def _outlines(name: Column) -> Column:
    """Every outline that ``name`` has without up to two of its characters, hashed, and where they are taken out.

    An outline begins with characters of the name itself. From block ``first``
    on they come from one place further, and from block ``second`` on from two.
    """
    blocks = F.floor(F.length(name) / STEP).cast("int")
    moved = [F.regexp_replace(F.substr(name, F.lit(STEP + by)), f"(?s)(.).{{0,{STEP - 1}}}", "$1") for by in range(MOST_EDITS + 1)]

    def outline(first: Column, second: Column) -> Column:
        text = F.concat(F.substr(moved[0], F.lit(1), first), F.substr(moved[1], first + 1, second - first), F.substr(moved[2], second + 1))
        return F.struct(F.hash(text).alias("outline"), first.alias("first"), second.alias("second"))

    return F.flatten(F.transform(F.sequence(F.lit(0), blocks), lambda first: F.transform(
        F.sequence(first, blocks), lambda second: outline(first, second))))


def _shortened(name: Column, first: Column, second: Column) -> Column:
    """Hashes of ``name`` without a character of block ``first`` and then one of block ``second``; either may be missing."""
    places = lambda block: F.sequence(block * STEP + 1, F.least((block + 1) * STEP, F.length(name) + 1))
    once = F.transform(places(first), lambda i: F.struct(i.alias("place"), _without(name, i).alias("text")))
    twice = F.transform(once, lambda one: F.transform(
        F.filter(places(second), lambda j: j >= one["place"]), lambda j: F.xxhash64(_without(one["text"], j))))
    return F.array_distinct(F.flatten(twice))


def _pieces(name: Column, length: Column, shifts: range) -> Column:
    """Hashes of the three pieces that a name of ``length`` has, as found in ``name`` at places shifted by ``shifts``."""
    cut = [F.floor(length * k / 3).cast("int") for k in range(4)]
    return F.array(*(F.xxhash64(length, F.lit(k), F.substr(name, cut[k] + 1 + by, cut[k + 1] - cut[k]))
                     for k in range(3) for by in shifts))


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """The ``rows`` whose ``keys`` belong to more than one name."""
    same = Window.partitionBy(*keys)
    return rows.withColumn("_shared", F.min("name").over(same) != F.max("name").over(same)).where("_shared").drop("_shared")


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs ``name_a`` < ``name_b`` of the distinct strings in the only column of ``names`` that are one or two ``edits`` apart.

    An edit inserts, removes or replaces one character. Empty strings are left out.
    """
    known = names.select(F.col(names.columns[0]).alias("name")).where("name != ''").withColumn("size", F.length("name"))
    # The names are few bytes, which Spark would put into one task, but each becomes hundreds of rows.
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = known.repartition(tasks)
    outlined = known.where(F.col("size") <= SHORT + MOST_EDITS).select("name", F.inline(_outlines(F.col("name")))).repartition(tasks, "outline")
    # Equal spellings have equal outlines, so they meet where they are made. Most outlines and spellings belong to one name only.
    spelled = _shared(outlined, "outline").select("name", "outline", F.explode(_shortened(*map(F.col, ("name", "first", "second")))).alias("key"))
    short = _shared(spelled, "outline", "key").select("name", "key").repartition(tasks, "key").distinct()
    long = known.where(F.col("size") > SHORT)
    filed = long.select("name", F.explode(_pieces(F.col("name"), F.col("size"), range(1))).alias("key"))
    places = F.flatten(F.array(*(_pieces(F.col("name"), F.col("size") - less, range(-MOST_EDITS, MOST_EDITS + 1))
                                 for less in range(MOST_EDITS + 1))))
    looked_up = long.select("name", F.explode(F.array_distinct(places)).alias("key"))

    def meeting(left: DataFrame, right: DataFrame, which: Column) -> DataFrame:
        # Spark takes the index for as small as the names and would send all of it through the driver to every task.
        return left.alias("l").join(right.alias("r").hint("merge"), "key").where(which).select(
            F.least("l.name", "r.name").alias("name_a"), F.greatest("l.name", "r.name").alias("name_b"))

    met = meeting(short, short, F.col("l.name") < F.col("r.name")).union(meeting(filed, looked_up, F.col("l.name") != F.col("r.name")))
    # Names up to four edits apart meet; those too far apart go before the pairs are shuffled.
    return met.withColumn("edits", F.levenshtein("name_a", "name_b", MOST_EDITS)).where(F.col("edits") > 0).distinct()


def lookalike_merchants(merchants: DataFrame) -> DataFrame:
    """Pairs of merchant names at most two edits apart, with the merchants that bear them.

    Case, accents and repeated white space make no difference; names that only
    differ in those count as one.
    """
    named = merchants.select("merchant_id", normalized_col("merchant_name").alias("name")).where("name != ''").checkpoint()
    pairs = similar_names(named.select("name").distinct()).checkpoint()
    wanted = pairs.select(F.explode(F.array("name_a", "name_b")).alias("name")).distinct()
    # Merged, as a well compressed table of merchants also looks small enough to be sent whole.
    bearers = named.join(wanted.hint("merge"), "name").groupBy("name").agg(F.sort_array(F.collect_list("merchant_id")).alias("merchants"))
    for side in "ab":
        pairs = pairs.join(bearers.withColumnsRenamed({"name": f"name_{side}", "merchants": f"merchants_{side}"}), f"name_{side}")
    return pairs.select("name_a", "name_b", "edits", "merchants_a", "merchants_b")
