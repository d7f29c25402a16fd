"""Parser for delivered CSV files held as one row per physical line.

Delivered files land as rows ``(file, line_no, received_at, line)``. Keeping
lines as rows (instead of re-reading files) lets Spark parse every line in
parallel, bind each line to its own file's header by a join on ``file`` and
report bad lines individually, whatever the size of a file.

CSV rules, as the loaders use them:

* one trailing carriage return per line is dropped; line 1 is the header;
  lines empty after that are skipped;
* fields split at commas; a field starting with a double quote runs to the
  next lone quote, doubled quotes inside mean one quote, and the quotes are
  removed; elsewhere a quote is an ordinary character;
* a line whose quote never closes, or with text between a closing quote and
  the next comma, is malformed;
* fields bind to header names; extra fields are ignored; missing or empty
  fields are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.ids import parse_int64
from contrail.functions.text import strip_controls
from contrail.operators.lineage import written

FLIGHTS = "flights"
PASSENGERS = "passengers"
OTHER = "other"

FLIGHT_FILE_MARK = "/flightData-"
PASSENGER_FILE_MARK = "/passengers-"

FLIGHT_COLUMNS = ["passengerId", "flightId", "from", "to", "date"]
PASSENGER_COLUMNS = ["passengerId", "firstName", "lastName"]

# One CSV field: a quoted field with doubled quotes inside, an unquoted field
# that does not start with a quote, or nothing. Possessive quantifiers: a
# doubled quote inside a quoted field is always an escaped quote, so nothing
# needs backtracking and long junk lines are matched in one linear pass.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)'
# A whole well-formed line.
_LINE = "^" + _FIELD + "(?:," + _FIELD + r")*+\z"
# Each field preceded by a comma (the line is given a leading comma), so that
# no match is empty and every field is found in order.
_COMMA_FIELD = r',("(?:[^"]++|"")*+"|[^,"][^,]*+|)'


def file_kind(file: Column) -> Column:
    """'flights', 'passengers' or 'other', from the delivered file name."""
    return (
        F.when(file.contains(FLIGHT_FILE_MARK), F.lit(FLIGHTS))
        .when(file.contains(PASSENGER_FILE_MARK), F.lit(PASSENGERS))
        .otherwise(F.lit(OTHER))
    )


def drop_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def csv_fields(text: Column) -> Column:
    """The unquoted fields of one CSV line, or null when it is malformed."""
    quoted_path = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_COMMA_FIELD), 1),
        lambda f: F.when(
            f.startswith('"'),
            F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    return (
        F.when(~text.contains('"'), F.split(text, ",", -1))
        .when(text.rlike(_LINE), quoted_path)
    )


def parse_lines(feed: DataFrame) -> DataFrame:
    """Classify and split every delivered line.

    Keeps the data lines (not line 1, not empty) and adds ``kind`` (from the
    file name unless the rows carry one), ``text`` (the line without its
    trailing CR), ``fields`` (null when malformed) and ``header`` (the fields
    of line 1 of the same file). The headers, one row per file, are written
    first: the join then plans with their true size and leaves the lines where
    they are as long as the headers fit a broadcast.
    """
    kind = F.col("kind") if "kind" in feed.columns else file_kind(F.col("file"))
    lines = feed.select(
        "file",
        "line_no",
        "received_at",
        F.col("line"),
        kind.alias("kind"),
        drop_trailing_cr(F.col("line")).alias("text"),
    )
    headers = lines.where(F.col("line_no") == 1).select(
        "file", csv_fields(F.col("text")).alias("header")
    ).dropDuplicates(["file"])
    if not feed.isStreaming:
        headers = written(headers, "feed-headers")
    data = lines.where((F.col("line_no") > 1) & (F.col("text") != ""))
    return data.join(headers, "file", "left").withColumn("fields", csv_fields(F.col("text")))


def bind_fields(columns: list[str]) -> list[Column]:
    """Columns bound by header name from ``fields``/``header``; empty or missing
    fields (and every column of a malformed line) are null."""
    out = []
    for name in columns:
        pos = F.array_position(F.col("header"), F.lit(name))
        value = F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))
        out.append(F.nullif(value, F.lit("")).alias(name))
    return out


def parsed_kind(feed: DataFrame, kind: str) -> DataFrame:
    return parse_lines(feed).where(F.col("kind") == kind)


def scan_flight_strings(feed: DataFrame) -> DataFrame:
    """Booking lines bound by header name, every column kept as text."""
    return parsed_kind(feed, FLIGHTS).select("file", "line_no", *bind_fields(FLIGHT_COLUMNS))


def scan_flights(feed: DataFrame) -> DataFrame:
    """Booking lines bound by header name with both ids as 64-bit integers."""
    return scan_flight_strings(feed).select(
        "file",
        "line_no",
        parse_int64("passengerId").alias("passengerId"),
        parse_int64("flightId").alias("flightId"),
        "from",
        "to",
        "date",
    )


def scan_passenger_strings(feed: DataFrame) -> DataFrame:
    return parsed_kind(feed, PASSENGERS).select("file", "line_no", *bind_fields(PASSENGER_COLUMNS))


def scan_passengers(feed: DataFrame) -> DataFrame:
    """Passenger lines bound by header name with a 64-bit integer id."""
    return scan_passenger_strings(feed).select(
        "file",
        "line_no",
        parse_int64("passengerId").alias("passengerId"),
        "firstName",
        "lastName",
    )


def scan_positional(feed: DataFrame) -> DataFrame:
    """Booking lines read the way a plain line-splitting program reads them:
    header skipped, cut at every comma (quotes mean nothing), pieces trimmed of
    U+0000-U+0020, bound by position. Rows keep ``file`` and ``line_no`` so
    that line order can be restored by sorting on them."""
    kind = F.col("kind") if "kind" in feed.columns else file_kind(F.col("file"))
    data = (
        feed.select("file", "line_no", kind.alias("kind"), drop_trailing_cr(F.col("line")).alias("text"))
        .where(F.col("kind") == FLIGHTS)
        .where((F.col("line_no") > 1) & (F.col("text") != ""))
        .withColumn("pieces", F.split(F.col("text"), ",", -1))
    )
    cols = [
        F.nullif(strip_controls(F.get(F.col("pieces"), i)), F.lit("")).alias(name)
        for i, name in enumerate(FLIGHT_COLUMNS)
    ]
    return data.select("file", "line_no", *cols)
