"""Text normalization for name and message matching.

Normalized text is the canonical decomposition (NFD) with combining marks
removed (those that make up an emoji stay), lower-cased, with runs of white
space made one space and the ends trimmed: 'Café  Sol ' and 'CAFE SOL' both
become 'cafe sol'. Spark SQL has no Unicode decomposition, so texts with other
than ASCII characters go through an Arrow-batched pandas UDF; built-in
functions do the rest.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The UDF below travels to executors by value, so Python workers need only
# the standard library and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_text(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    # Accents have a combining class; the marks that make up an emoji have none and stay.
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.lower().split())


@F.pandas_udf(T.StringType())
def normalized(texts: pd.Series) -> pd.Series:
    """Column version of :func:`normalize_text`, one Arrow batch at a time."""
    return texts.map(normalize_text, na_action="ignore")


def normalized_col(c: Column | str) -> Column:
    text = F.col(c) if isinstance(c, str) else c
    plain = ~text.rlike(r"[^\x00-\x7F]")
    spaced = F.trim(F.regexp_replace(F.lower(text), r"[\x09-\x0D\x1C-\x20]+", " "))
    # Python gets nulls in place of the plain texts.
    return F.when(plain, spaced).otherwise(normalized(F.when(~plain, text)))
