"""Text measures and keys.

``byte_length`` counts UTF-8 bytes (what many tools call ``length``), while
``char_length`` counts code points; they differ for every non-ASCII character.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulo.functions.numeric import col

FRACTION_SLASH = "⁄"


def byte_length(s: str | Column) -> Column:
    """UTF-8 byte length."""
    return F.octet_length(col(s)).cast("int")


def char_length(s: str | Column) -> Column:
    """Number of code points, without normalisation."""
    return F.char_length(col(s)).cast("int")


def char_index(s: str | Column, needle: str) -> Column:
    """1-based code point position of ``needle`` in ``s``; 0 when absent."""
    return F.instr(col(s), needle).cast("int")


def edge_blanks(s: str | Column) -> Column:
    """Leading plus trailing blanks (spaces)."""
    s = col(s)
    n = F.char_length(s)
    return ((n - F.char_length(F.ltrim(s))) + (n - F.char_length(F.rtrim(s)))).cast("int")


def normalised_key(s: str | Column) -> Column:
    """Blanks trimmed, inner runs of blanks collapsed to one space, lower-cased."""
    return F.lower(F.regexp_replace(F.trim(col(s)), " {2,}", " "))


def composed(df: DataFrame, s: str) -> DataFrame:
    """Bring column ``s`` to Unicode normalisation form C, in which a letter and its accent are one character.

    ASCII text is in that form already and doesn't leave the JVM.
    """
    @F.pandas_udf("string")
    def form_c(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")
    return df.withColumn(s, F.when(F.octet_length(s) == F.char_length(s), F.col(s)).otherwise(form_c(s)))


def sex_group(s: str | Column) -> Column:
    """Sex trimmed and upper-cased, kept only when it is F or M."""
    g = F.upper(F.trim(col(s)))
    return F.when(g.isin("F", "M"), g)
