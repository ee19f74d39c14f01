"""Licence notices in documents, found by diagonal voting.

Every run of three words of every document is joined with the runs of the known
notices. A hit lies on the diagonal "place in the document minus place in the
notice"; a full copy puts all its hits on one diagonal, and a word more or less
moves the rest to the next. Hits are counted per diagonal, neighbouring
diagonals are merged into spans, and a span is accepted if its hits cover most
words of the notice. Short fixed phrases are notices too: they stand wherever one
diagonal has all their runs.

The known notices are a small fixed table, so the join needs no shuffle; only
hits and one row per document are.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

#: Phrases whose exact occurrences are counted, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Names and telling passages of common licences, and their labels.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " and associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "you may not use this file except in compliance with the License": "apache-2",
    "General Public License, version 3": "gpl-3",
    "GNU General Public License": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met": "bsd",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "subject to the terms of the Mozilla Public License": "mpl",
    "Lesser General Public License, version 3": "lgpl-3",
    "GNU Lesser General Public License": "lgpl",
    "Affero General Public License, version 3": "agpl-3",
    "GNU Affero General Public License": "agpl",
    "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM": "mit",
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED"
    " WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A"
    " PARTICULAR PURPOSE ARE DISCLAIMED": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
    " hereby granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "CC0 1.0 Universal": "cc0",
    "has waived all copyright and related or neighboring rights": "cc0",
    "Creative Commons Attribution": "cc-by",
    "CC BY 4.0": "cc-by",
    "CC BY 3.0": "cc-by",
    "Creative Commons Attribution-Share Alike": "cc-by-sa",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "Creative Commons Attribution-No Derivative Works": "cc-by-nd",
}

RUN = 3
#: Diagonals at most this far apart belong to one span.
DRIFT = 2
#: Least share of a notice's words that a span has to cover.
COVERED = 0.85

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, lower-cased; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), "")


def _known_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    rows = []
    for known, exact in ((phrases, True), (notices, False)):
        for text, label in known.items():
            words = [w for w in re.split(_BETWEEN_WORDS, text.lower()) if w]
            if len(words) < RUN:
                raise ValueError(f"a notice needs {RUN} words at least: {text!r}")
            rows += [(words[i:i + RUN], f"{exact} {' '.join(words)}", label, exact, i, len(words))
                     for i in range(len(words) - RUN + 1)]
    table = spark.createDataFrame(
        rows, "run array<string>, notice string, label string, exact boolean, at int, size int")
    return table.select(F.xxhash64(*[F.col("run")[i] for i in range(RUN)]).alias("run"),
                        "notice", "label", "exact", "at", "size")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document with the phrases and licences found in its whole text.

    ``n_base`` counts the places of all phrases; ``first_word`` and ``last_word``
    are the least and greatest word where one begins, null without any. ``labels``
    has the labels of phrases and of accepted spans, ``base_labels`` those of
    phrases alone. ``score`` is the greatest share of a notice that was found, 1
    for a phrase. A null text is empty: no words, no labels, score 0. Repeated rows
    are scanned each for itself; other columns are ignored.
    """
    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id"),
                        text_words(F.col("text")).alias("words"))
    # The place -1 gives every document a row, also one without words.
    places = words.select("row", "doc_id", "words", F.size("words").cast("long").alias("n_words"), F.explode(
        F.sequence(F.lit(-1), F.greatest(F.size("words") - RUN, F.lit(-1)))).alias("place"))
    run = F.xxhash64(*[F.get("words", F.col("place") + i) for i in range(RUN)])
    known = _known_runs(docs.sparkSession, phrases, notices)
    hits = (places.select("row", "doc_id", "n_words", "place", F.when(F.col("place") >= 0, run).alias("run"))
            .join(F.broadcast(known), "run", "left").filter("notice is not null or place = -1")
            .select("row", "doc_id", "n_words", "notice", "label", "exact", "at", "size",
                    (F.col("place") - F.col("at")).alias("diagonal"))
            .repartition("row"))
    votes = hits.groupBy("row", "doc_id", "n_words", "notice", "label", "exact", "size", "diagonal").agg(
        F.count("at").alias("votes"), F.collect_set("at").alias("ats"))
    in_order = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > DRIFT)
    spans = (votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("apart").over(in_order))
             .groupBy("row", "doc_id", "n_words", "notice", "label", "exact", "size", "span")
             .agg(F.min("diagonal").alias("begin"), F.max("votes").alias("votes"),
                  F.flatten(F.collect_list("ats")).alias("ats")))
    covered = F.size(F.array_distinct(F.flatten(
        F.transform("ats", lambda at: F.sequence(at, at + (RUN - 1))))))
    share = F.when(F.col("exact"), (F.col("votes") == F.col("size") - (RUN - 1)).cast("double")).otherwise(
        covered / F.col("size"))
    found = spans.withColumn("share", F.when(F.col("notice").isNotNull(), share))
    base = F.col("exact") & (F.col("share") == 1)
    # A name inside a longer one that was found is not a licence of its own.
    found = found.withColumn("end", F.when(F.col("share") >= COVERED, F.col("begin") + F.col("size")))
    longer = Window.partitionBy("row").orderBy("begin", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    inside = ~F.col("exact") & (F.col("end") <= F.max("end").over(longer))
    found = found.withColumn("inside", F.coalesce(inside, F.lit(False)))
    return found.groupBy("row", "doc_id", "n_words").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("begin"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("begin"))).cast("long").alias("last_word"),
        _joined(F.when(base, F.col("label"))).alias("base_labels"),
        _joined(F.when(F.col("end").isNotNull() & ~F.col("inside"), F.col("label"))).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score")).drop("row")


def _joined(label: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(label)), ",")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
