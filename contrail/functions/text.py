"""Text expressions: Java-style splitting, trimming and name keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_pattern(text: str) -> str:
    """A Java regular expression matching ``text`` literally."""
    return "".join("\\" + ch if ch.isascii() and not ch.isalnum() else ch for ch in text)


def java_split(c: Column | str, delimiter: str) -> Column:
    """Split text at every occurrence of a literal delimiter, the way the JVM's
    ``String.split`` does: leading empty pieces are kept, trailing empty pieces
    are dropped, and text without a match (including '') is one piece.

    So 'UK FR' split at 'UK' is ['', ' FR'], 'FR UK' is ['FR '] and 'UK' is [].
    """
    c = _col(c)
    pieces = F.split(c, literal_pattern(delimiter), -1)
    last_filled = F.array_max(F.transform(pieces, lambda x, i: F.when(x != F.lit(""), i)))
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(last_filled.isNull(), F.array().cast("array<string>"))
        .otherwise(F.slice(pieces, 1, last_filled + 1))
    )


def token_count(c: Column | str) -> Column:
    """Number of pieces of the text when split at single spaces (Java rules)."""
    return F.size(java_split(c, " "))


# Characters U+0000 to U+0020: what the JVM's String.trim removes.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def strip_controls(c: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 (spaces, tabs, CR) from both ends."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode composed form (NFC); Spark SQL has no built-in for it."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def squeeze_spaces(c: Column | str) -> Column:
    """Trim white space at both ends and cut inner runs of it to one space."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"^\s+|\s+$", ""), r"\s+", " ")


def name_key(first: Column | str, last: Column | str) -> Column:
    """Normalised person-name key: NFC, lower case, single-spaced, trimmed
    parts joined by one space; a null part counts as empty."""

    def part(c: Column) -> Column:
        return squeeze_spaces(F.lower(nfc(F.coalesce(_col(c), F.lit("")))))

    return F.concat_ws(" ", part(first), part(last))
