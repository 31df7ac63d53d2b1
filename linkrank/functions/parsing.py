"""Parsing of link lines ``SRC: DST DST ...`` into column expressions.

Layout is loose and numbers are strict:

* the source is the text before the first ``:`` (the whole line if there is
  none), trimmed of every character up to U+0020;
* the destinations are the text between the first and the second ``:``,
  split on runs of white space, each piece trimmed the same way, empty pieces
  skipped; text after a second ``:`` is ignored;
* every number is a base-10 signed 64-bit integer with an optional sign and
  leading zeros, ASCII digits only.

A line that breaks these rules must fail a ranking job.  ``checked`` is a
filter condition for that: it passes every good line and fails on a bad one,
and unlike a column no plan leaves it out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Java's String.trim() removes: U+0000 to U+0020.
TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+$"
# Java's \s: space, tab, LF, VT, FF, CR.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def trimmed(col: Column) -> Column:
    return F.regexp_replace(col, TRIM_PATTERN, "")


def is_long(text: Column) -> Column:
    """True when ``text`` is a base-10 signed 64-bit integer (no spaces)."""
    return text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def source_text(value: Column) -> Column:
    return trimmed(F.split(value, ":", -1).getItem(0))


def destination_tokens(value: Column) -> Column:
    """Non-empty trimmed tokens between the first and second ``:``."""
    between = F.coalesce(F.get(F.split(value, ":", -1), 1), F.lit(""))
    tokens = F.transform(F.split(between, WHITESPACE_RUN, -1), trimmed)
    return F.filter(tokens, lambda t: t != F.lit(""))


def is_blank(value: Column) -> Column:
    return F.regexp_replace(value, r"[\x00-\x20]", "") == F.lit("")


def problem(value: Column) -> Column:
    """Why the strict parse rejects a line: 'blank', 'source', 'destination' or null."""
    return (
        F.when(is_blank(value), F.lit("blank"))
        .when(~is_long(source_text(value)), F.lit("source"))
        .when(~F.forall(destination_tokens(value), is_long), F.lit("destination"))
    )


def is_plain(value: Column) -> Column:
    """True for nearly all lines: digits, a colon, and digits parted by single spaces, no number of over 18 digits.

    Such a line parses in any case, and with far less work.
    """
    return value.rlike(r"^[0-9]+:[0-9 ]*\z") & ~value.rlike("[0-9]{19}")


def checked(value: Column) -> Column:
    """True for a line that parses; evaluating it fails the job on any other."""
    reason = F.when(~is_plain(value), problem(value))
    complaint = F.concat(F.lit("unparsable link line ("), reason, F.lit("): "), value)
    return F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(complaint).cast("boolean"))


def parsed_source(value: Column) -> Column:
    """The line's source id, null if it has none."""
    plain = F.substring_index(value, ":", 1).try_cast("bigint")
    return F.when(is_plain(value), plain).otherwise(source_text(value).try_cast("bigint"))


def parsed_destinations(value: Column) -> Column:
    """Destination ids in written order, repeats and self links kept."""
    plain = F.array_compact(F.split(F.trim(F.substring_index(value, ":", -1)), " ").try_cast("array<bigint>"))
    return F.when(is_plain(value), plain).otherwise(F.transform(destination_tokens(value), lambda t: t.try_cast("bigint")))
