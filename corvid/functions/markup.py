"""Column expressions for wiki page-dump lines: titles and links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from corvid.functions.text import trim_control

# Text between the first '<title>' and the next '</title>'.
TITLE_PATTERN = r"(?s)<title>(.*?)</title>"

# A link: '[[' up to the nearest ']]'.
LINK_PATTERN = r"(?s)\[\[.*?\]\]"

# A tag: '<' up to the nearest '>'.
TAG_PATTERN = r"<[^>]*>"


def page_title(line: Column) -> Column:
    """The trimmed title of a dump line; '' when there is none."""
    return trim_control(F.regexp_extract(line, TITLE_PATTERN, 1))


def page_links(line: Column) -> Column:
    """Links of a dump line in order: each '[[..]]' with every '[[' and ']]' removed.

    Links anywhere in the line count; they are not trimmed, and empty ones are dropped.
    """
    raw = F.regexp_extract_all(line, F.lit(LINK_PATTERN), F.lit(0))
    cleaned = F.transform(raw, lambda x: F.replace(F.replace(x, F.lit("[[")), F.lit("]]")))
    return F.filter(cleaned, lambda x: x != "")


def without_tags(line: Column) -> Column:
    """The text of a dump line: every tag becomes a line break, so that words on its sides stay apart."""
    return F.regexp_replace(line, F.lit(TAG_PATTERN), F.lit("\n"))


def meant_title(link: Column) -> Column:
    """The title that a link text stands for: no label after '|', no section after '#', single spaces, no stray brackets."""
    target = F.substring_index(F.substring_index(link, "|", 1), "#", 1)
    return F.regexp_replace(F.regexp_replace(target, r"[ \t_]+", " "), r"^[ \[\]]+|[ \[\]]+\z", "")


def any_first_case(title: Column) -> Column:
    """A key that titles share if they differ at most in the case of their first character."""
    return F.concat(F.lower(F.substring(title, 1, 1)), F.substring(title, 2, 1 << 30))
