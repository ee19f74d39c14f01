"""IP address text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.lists import col_of


def is_ipv4(address: Column | str) -> Column:
    """Four dot-separated decimal numbers, each from 0 to 255."""
    parts = F.split(col_of(address), r"\.", -1)
    return F.coalesce(
        (F.size(parts) == 4) & F.forall(
            parts, lambda p: p.rlike(r"^[0-9]+$") & (p.try_cast("decimal(38,0)") <= 255)),
        F.lit(False))


def address_family(address: Column | str) -> Column:
    """``'ipv4'``, ``'ipv6'`` (contains ``:``) or ``'other'``."""
    address = col_of(address)
    return (F.when(is_ipv4(address), "ipv4")
            .when(address.contains(":"), "ipv6")
            .otherwise("other"))
