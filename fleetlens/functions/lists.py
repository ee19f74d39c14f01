"""Id and address lists: flattening to text and normalizing group ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separator of flattened id and address lists in every report.
LIST_SEP = ", "

#: Prefix given to every normalized process-group reference of a service.
GROUP_PREFIX = "PROCESS_GROUP-"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nested_list(struct_col: str, field: str) -> Column:
    """``struct_col.field`` as a list; null when the struct or list is missing."""
    return F.col(struct_col).getField(field)


def join_list(items: Column | str) -> Column:
    """Items joined with ``', '`` in list order, null items skipped.

    A null or empty list gives ``''`` (``concat_ws`` semantics), which is what
    every report expects for a missing list.
    """
    return F.concat_ws(LIST_SEP, col_of(items))


def split_list(text: Column | str) -> Column:
    """Split flattened text at ``', '``; ``''`` gives one empty slot."""
    return F.split(col_of(text), LIST_SEP)


def present_items(items: Column | str) -> Column:
    """Items that are neither null nor ``''``; a null list stays null."""
    return F.filter(col_of(items), lambda x: x.isNotNull() & (x != F.lit("")))


def normalize_group_ids(items: Column | str) -> Column:
    """Drop null and ``''`` references and rewrite the rest as group ids.

    Each remaining item becomes ``PROCESS_GROUP-`` plus its text after the
    last ``-`` (the whole item when it has no ``-``). Case is kept, and a
    normalized id maps to itself.
    """
    return F.transform(
        present_items(items),
        lambda x: F.concat(F.lit(GROUP_PREFIX), F.substring_index(x, "-", -1)))


def empty_to_null(c: Column | str) -> Column:
    """``''`` read back as null, as a spreadsheet round trip does."""
    c = col_of(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)
