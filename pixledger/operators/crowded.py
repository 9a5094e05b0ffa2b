"""Groups that one task can take, told apart from larger ones.

Most groups are small and need a single shuffle by their key. Only a group
that would keep one task busy while the others wait is worth spreading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a group that one task may take.
MOST_ROWS = 100_000
#: Numbers for each shuffle partition by which groups are counted.
_NUMBERS = 64


def crowded(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Whether a row's group of ``keys`` may have more ``rows`` than one task may take, for any table with these columns.

    Groups are hashed to a few numbers for each shuffle partition, so what the
    driver reads is small however many groups there are. A group that shares
    its number with a large one counts as large. Null keys are keys too.
    """
    numbers = _NUMBERS * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.pmod(F.xxhash64(*keys), F.lit(numbers))
    counted = rows.groupBy(number.alias("number")).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > MOST_ROWS)
    return number.isin([r.number for r in counted.select("number").collect()])
