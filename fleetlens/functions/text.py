"""Parsing of captured command output: interface listings and link probes.

Output text is split into lines at ``\\n``, ``\\r\\n`` or ``\\r``. All parsing
is plain string and regex functions, so a malformed probe yields null rather
than failing a task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.lists import col_of

LINE_BREAK = r"\r\n|\r|\n"

#: Interface-name prefixes that discovery never watches (case-sensitive).
EXCLUDED_PREFIXES = ("lo", "docker")


def lines(text: Column | str) -> Column:
    """The text's lines; null text gives null."""
    return F.split(col_of(text), LINE_BREAK, -1)


def colon_field(line: Column) -> Column:
    """Text between the first and second ``:`` (to the end if only one)."""
    return F.get(F.split(line, ":", 3), 1)


def strip_blanks(c: Column) -> Column:
    """Remove spaces and tabs from both ends."""
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+\z", "")


def listing_name(line: Column) -> Column:
    """Interface name of one listing line, or null.

    A line names an interface when it contains ``mtu`` (also inside
    ``minmtu``) and a colon; the name is the text between the first and
    second colon with blanks stripped, suffixes such as ``@if5`` kept.
    """
    return F.when(line.contains("mtu") & line.contains(":"), strip_blanks(colon_field(line)))


def is_excluded_name(name: Column | str) -> Column:
    """True for names that start with ``lo`` or ``docker`` (so ``lowpan0`` too)."""
    name = col_of(name)
    cond = F.lit(False)
    for prefix in EXCLUDED_PREFIXES:
        cond = cond | name.startswith(prefix)
    return cond


def _after(output: Column, marker: str) -> Column:
    """Text from the first ``marker`` to the end of its line."""
    return F.regexp_extract(output, re.escape(marker) + r"([^\r\n]*)", 1)


def _line_with(output: Column, marker: str) -> Column:
    """The first line of ``output`` that contains ``marker`` (whole line).

    Lines end at ``\\r`` or ``\\n``. The line is assembled from the text
    between the previous line break and the marker, the marker, and the text
    from the marker to the next line break. Only forward substring searches
    and a regex anchored on the literal marker are used, so the cost stays
    linear in the text with no array of lines; a regex that must guess where
    a line starts is many times slower on long tool output.
    """
    head = F.split(output, re.escape(marker), 2)[0]
    before = F.substring_index(F.substring_index(head, "\n", -1), "\r", -1)
    return F.concat(before, F.lit(marker), _after(output, marker))


def speed_line(output: Column | str) -> Column:
    """The first line of ``output`` with ``Speed:``, which has the same speed; null without one."""
    output = col_of(output)
    return F.when(output.contains("Speed:"), _line_with(output, "Speed:"))


def speed_text(output: Column | str) -> Column:
    """Digits and ``+`` of the first ``Speed:`` line's value; null without one.

    The value is the line's text between its first and second colon.
    ``1000Mb/s`` gives ``'1000'``, ``2.5Gb/s`` gives ``'25'`` and ``Unknown!``
    gives ``''``: units are ignored on purpose, as the link monitor did.
    """
    output = col_of(output)
    line = _line_with(output, "Speed:")
    value = F.substring_index(F.substring_index(line, ":", 2), ":", -1)
    return F.when(output.contains("Speed:"), F.regexp_replace(value, r"[^0-9+]", ""))


def speed_value(text: Column | str) -> Column:
    """Speed text as a whole number with an optional leading ``+``, else null."""
    text = col_of(text)
    return F.when(text.rlike(r"^\+?[0-9]+$"),
                  F.regexp_replace(text, r"^\+", "").try_cast("bigint"))


def link_status(output: Column | str) -> Column:
    """1 when the link is up, 0 when down, null when the probe failed.

    Exactly one line must contain ``Link detected``; the status is 1 when its
    last blank-separated word is exactly ``yes`` (trailing blanks ignored) and
    0 otherwise, so ``YES`` and ``detected:yes`` are 0. No such line, two of
    them, or null output give null, which means "unknown", never "down".
    """
    output = col_of(output)
    marker = "Link detected"
    two_lines = output.rlike(marker + r"[^\r\n]*[\r\n][\s\S]*" + marker)
    # A last word "yes" can only stand behind the marker, so the start of the line isn't searched for.
    return F.when(output.contains(marker) & ~two_lines,
                  _after(output, marker).rlike(r"[ \t]yes[ \t]*\z").cast("int"))
