"""Text folding for category spellings.

Spark has no Unicode normalisation function, so the canonical form is
computed by a vectorised pandas UDF. Callers apply it to *distinct* spellings
only (a handful per category) and join the result back, so Python sees a tiny
fraction of the rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The category names the shop producer sends.
OFFICIAL_CATEGORIES = [
    "Eletrônicos",
    "Livros",
    "Moda",
    "Casa e Cozinha",
    "Esportes",
    "Beleza",
    "Brinquedos",
    "Alimentos",
]


def canonical_text(s: str | None) -> str | None:
    """Compatibility-decompose, drop combining marks, lower-case, trim, collapse spaces."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.lower().split())


def _canonical_series(values: pd.Series) -> pd.Series:
    return values.map(canonical_text, na_action="ignore")


def canonical(col: Column) -> Column:
    """Column form of :func:`canonical_text` (a vectorised pandas UDF)."""
    return F.pandas_udf(_canonical_series, "string")(col)


def with_canonical(df: DataFrame, column: str, out: str = "canonical") -> DataFrame:
    """Add the canonical form of ``column``, computing it once per distinct value.

    The distinct spellings are folded in Python and joined back; adaptive
    execution broadcasts that small side when its measured size allows and
    shuffles it otherwise.
    """
    spellings = df.select(column).distinct().filter(F.col(column).isNotNull())
    folded = spellings.select(column, canonical(F.col(column)).alias(out))
    return df.join(folded, column, "left")
