"""Column expressions for tokenizing text, naming documents and reading numbers.

Every function returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a letter, decimal digit or underscore, then any run of those or of
# nonspacing (combining) marks. Spaces, tabs, vertical tabs and form feeds that
# touch a word are swallowed with it. Written with explicit Unicode classes, so
# the rule does not depend on the JDK's idea of a word boundary.
WORD_PATTERN = r"[ \t\x0B\f]*([\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*)[ \t\x0B\f]*"

# Pieces of a line are separated at carriage returns and line feeds.
LINE_BREAK_PATTERN = r"[\r\n]"

# Characters trimmed from both ends by the title rule: everything up to U+0020.
CONTROL_OR_SPACE_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# A plain or exponent decimal, with optional sign.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The special values a stored weight or rank may hold.
SPECIAL_FLOAT_PATTERN = r"^[+-]?(NaN|Infinity)\z"


def tokens(text: Column) -> Column:
    """Array of the tokens of ``text``, in order.

    Words are isolated between line breaks, then the text is split at line
    breaks; every non-empty piece that is left (a punctuation run, a run of
    spaces) is a token as well. Case and Unicode form are kept; null gives null.
    """
    isolated = F.regexp_replace(text, F.lit(WORD_PATTERN), F.lit("\n$1\n"))
    return F.array_remove(F.split(isolated, LINE_BREAK_PATTERN), "")


def base_name(path: Column) -> Column:
    """Text after the last '/' of a path (the whole path if it has none)."""
    return F.substring_index(path, "/", -1)


def is_hidden_name(name: Column) -> Column:
    """True for base names that file listings skip: those starting with '.' or '_'."""
    return F.substring(name, 1, 1).isin(".", "_")


def trim_control(text: Column) -> Column:
    """Remove characters up to U+0020 (controls and space) from both ends."""
    return F.regexp_replace(text, CONTROL_OR_SPACE_EDGES, "")


def is_decimal(text: Column) -> Column:
    """True if ``text`` is a plain or exponent decimal number."""
    return text.rlike(DECIMAL_PATTERN)


def lenient_double(text: Column) -> Column:
    """Read a stored number: trimmed decimal, NaN or Infinity, else 0.0.

    Other spellings that a plain cast would take (hex, 'd' or 'f' suffixes,
    'inf') are rejected so that only the documented forms carry a value.
    """
    t = trim_control(text)
    ok = t.rlike(DECIMAL_PATTERN) | t.rlike(SPECIAL_FLOAT_PATTERN)
    return F.when(ok, t.try_cast("double")).otherwise(F.lit(0.0))


def double_text(value: Column) -> Column:
    """A double as text that reads back to the same double (shortest round-trip form)."""
    return value.cast("string")
