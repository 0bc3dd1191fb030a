"""'::'-delimited user, movie and rating lines to typed rows.

The files have no quoting or escapes. One trailing CR is removed, the text is
split at every '::', missing fields are NULL and extra fields are ignored, and
a field that is exactly ``\\N`` is NULL. Integer columns take the field with
surrounding spaces removed when it is a signed decimal in the 32-bit range;
anything else becomes NULL, so every line yields exactly one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import trimmed_int

# Column layouts of the three files: (name, type) in field order.
USER_FIELDS = [("userid", "int"), ("sex", "string"), ("age", "int"), ("occupation", "int"), ("zipcode", "int")]
MOVIE_FIELDS = [("movieid", "int"), ("moviename", "string"), ("movietype", "string")]
RATING_FIELDS = [("userid", "int"), ("movieid", "int"), ("rate", "int"), ("times", "int")]

NULL_TOKEN = "\\N"


def _strip_cr(text: Column) -> Column:
    return F.regexp_replace(text, "\r\\z", "")


def _field_count(text: Column) -> Column:
    """Number of '::'-separated fields; a blank line has one."""
    return ((F.length(text) - F.length(F.replace(text, F.lit("::"), F.lit("")))) / 2 + 1).cast("int")


def _piece(text: Column, index: int) -> Column:
    """Field ``index`` (0-based) by a plain, non-regex search for '::' ('' when missing)."""
    return F.split_part(text, F.lit("::"), F.lit(index + 1))


def _text_field(text: Column, count: Column, index: int) -> Column:
    raw = F.when(count > index, _piece(text, index))
    return F.when(raw != F.lit(NULL_TOKEN), raw)


def _parse(lines: DataFrame, layout, text: Column) -> DataFrame:
    """Integer fields parse straight from their piece (a missing or \\N piece never reads as a
    number); text fields also need the field count to tell a missing field from an empty one."""
    clean = lines.select("line_id", _strip_cr(text).alias("_t"))
    t = F.col("_t")
    counted = clean.select("line_id", "_t", _field_count(t).alias("_n"))
    cols = []
    for i, (name, kind) in enumerate(layout):
        if kind == "int":
            cols.append(trimmed_int(_piece(t, i)).alias(name))
        else:
            cols.append(_text_field(t, F.col("_n"), i).alias(name))
    return counted.select("line_id", *cols)


def latin1_text(raw: Column) -> Column:
    """ISO-8859-1 bytes to text: each byte becomes the character of the same code point."""
    return F.decode(raw, "ISO-8859-1")


def parse_users(user_lines: DataFrame) -> DataFrame:
    """(line_id, line) to (line_id, userid, sex, age, occupation, zipcode)."""
    return _parse(user_lines, USER_FIELDS, F.col("line"))


def parse_movies(movie_lines: DataFrame) -> DataFrame:
    """(line_id, line as Latin-1 bytes) to (line_id, movieid, moviename, movietype)."""
    return _parse(movie_lines, MOVIE_FIELDS, latin1_text(F.col("line")))


def parse_ratings(rating_lines: DataFrame) -> DataFrame:
    """(line_id, line) to (line_id, userid, movieid, rate, times)."""
    return _parse(rating_lines, RATING_FIELDS, F.col("line"))


def _plain_line(layout) -> str:
    """Pattern of lines that surely read cleanly: no single ':' in a text, no integer of 2,000,000,000 or more."""
    number = r"(?:\\N| *[+-]?[01]?[0-9]{1,9} *)"
    return r"\A" + "::".join(number if kind == "int" else "[^:]*" for _, kind in layout) + r"\r?\z"


def dat_rejects(lines: DataFrame, table_name: str, layout, text: Column | None = None) -> DataFrame:
    """Lines that do not read cleanly: ('fields' | 'value') per line.

    'fields' when the field count differs from the layout (a blank line has one
    field); otherwise 'value' when an integer field is neither exactly ``\\N``
    nor readable by the parse rule. Nearly all lines are clean, and one pattern
    settles most of them; only the others are split and checked field by field.
    """
    text = F.col("line") if text is None else text
    doubtful = lines.filter(~text.rlike(_plain_line(layout)))
    clean = doubtful.select("line_id", _strip_cr(text).alias("_t"))
    counted = clean.select("line_id", "_t", _field_count(F.col("_t")).alias("_n"))
    bad_value = F.lit(False)
    for i, (_, kind) in enumerate(layout):
        if kind != "int":
            continue
        raw = _piece(F.col("_t"), i)
        bad_value = bad_value | ~((raw == F.lit(NULL_TOKEN)) | trimmed_int(raw).isNotNull())
    reason = (
        F.when(F.col("_n") != len(layout), F.lit("fields"))
        .when(bad_value, F.lit("value"))
    )
    return (
        counted.select(F.lit(table_name).alias("table_name"), "line_id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def read_dat_lines(spark: SparkSession, path: str, as_bytes: bool = False) -> DataFrame:
    """Read a '::' text file or folder as (line_id, line) rows ready for the parsers.

    ``as_bytes`` keeps each line's bytes as they are, which the movie parser needs: it decodes
    ISO-8859-1 itself. ``line_id`` is unique and increases with the position inside each file.
    """
    line = F.col("value").cast("binary") if as_bytes else F.col("value")
    return spark.read.option("lineSep", "\n").text(path).select(F.monotonically_increasing_id().alias("line_id"), line.alias("line"))
