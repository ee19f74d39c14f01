"""Mix sources to target weights by pivotal rounding.

Every document of a source should be taken ``target / source size`` times. The
whole part of that is certain. Of the rest, two documents at a time trade words:
one gains what the other loses, in random direction, until one of them is taken
entirely or not at all, while the words expected of the two stay the same. The
other goes on to the next. This runs in small groups whose open documents meet in
groups again, up a tree, until one document per source is left open. That one
gives only its first words, so that the source comes out at its target.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fleetlens.session import saved

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and how often a document may be taken.
SHARE = 1.5
MOST_COPIES = 2
#: Documents rounded together on one level of the tree.
GROUP = 64

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``(source, source_size, documents, target)`` for the sources in ``sizes``.

    Targets are in proportion to the weights. Where that exceeds what a source may
    give at most, the excess goes to the others by weight. Sources are ordered by
    how soon they reach their limit: the first one that stays below it with what
    the earlier ones leave settles the words per unit of weight for all below it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, len(weights)) + 1)
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")).withColumn("weight", weight)
    limit = F.col("source_size") * F.lit(MOST_COPIES)
    soonest = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = soonest.rowsBetween(Window.unboundedPreceding, -1)
    everyone = soonest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    used = F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    unit = (F.sum("source_size").over(everyone) * F.lit(share) - used) / weight_left
    settled = sources.withColumn("unit", F.when(unit <= limit / F.col("weight"), unit))
    unit = F.first("unit", ignorenulls=True).over(everyone)
    return settled.withColumn("target", F.least(limit.cast("double"), F.coalesce(unit, F.lit(0.0)) * F.col("weight"))
                              ).select("source", "source_size", "documents", "target")


def _trade(open_doc: Column, other: Column) -> Column:
    """Let two documents trade words; ``settled`` is now whole, ``open`` the other one."""
    def words(doc: Column) -> tuple[Column, Column]:
        return doc["part"] * doc["size"], (1 - doc["part"]) * doc["size"]

    (has, lacks), (other_has, other_lacks) = words(open_doc), words(other)
    gain, loss = F.least(lacks, other_has), F.least(has, other_lacks)
    random = (F.xxhash64(open_doc["doc_id"], other["doc_id"], F.lit(1)).bitwiseAND(F.lit((1 << 52) - 1))
              / F.lit(float(1 << 52)))
    gains = random * (gain + loss) < loss
    first_settles = F.when(gains, lacks <= other_has).otherwise(has <= other_lacks)

    def doc(of: Column, part: Column) -> Column:
        return F.struct(of["rank"].alias("rank"), of["row"].alias("row"), of["doc_id"].alias("doc_id"),
                        of["size"].alias("size"), part.alias("part"))

    def within(part: Column) -> Column:
        return F.least(F.greatest(part, F.lit(0.0)), F.lit(1.0))

    moved = F.when(gains, gain).otherwise(-loss)
    whole = gains.cast("double")
    return F.when(first_settles, F.struct(
        doc(open_doc, whole).alias("settled"), doc(other, within(other["part"] - moved / other["size"])).alias("open"))
    ).otherwise(F.struct(
        doc(other, 1 - whole).alias("settled"),
        doc(open_doc, within(open_doc["part"] + moved / open_doc["size"])).alias("open")))


def _round_group(docs: Column) -> Column:
    """All documents of a group, each whole but the last."""
    start = F.struct(docs[0].alias("open"), F.slice(docs, 1, 0).alias("settled"))

    def step(state: Column, other: Column) -> Column:
        return F.transform(F.array(_trade(state["open"], other)), lambda both: F.struct(
            both["open"].alias("open"), F.concat(state["settled"], F.array(both["settled"])).alias("settled")))[0]

    return F.aggregate(F.slice(docs, F.lit(2), F.size(docs)), start, step,
                       lambda state: F.concat(state["settled"], F.array(state["open"])))


def pivotal_rounding(docs: DataFrame) -> DataFrame:
    """``(row, part)``: ``part`` rounded to 0 or 1 for all rows but one per source.

    ``docs`` has ``row, doc_id, source, size, part, documents`` with the number of
    rows of the source last; sizes are above zero.
    """
    rank = F.xxhash64(F.lit(2), "doc_id")
    left = docs.select("source", "documents", F.struct(rank.alias("rank"), "row", "doc_id", "size", "part").alias("doc"))
    most = docs.agg(F.max("documents")).first()[0] or 0
    done, groups, level = [], F.col("documents"), 0
    while most > 1:
        most, groups, level = -(-most // GROUP), F.ceil(groups / GROUP), level + 1
        group = F.pmod(F.xxhash64(F.lit(level), "doc.doc_id"), groups)
        rounded = saved(left.groupBy("source", "documents", group.alias("group"))
                        .agg(_round_group(F.sort_array(F.collect_list("doc"))).alias("docs"))
                        .select("source", "documents", F.posexplode("docs").alias("at", "doc"),
                                (F.col("at") == F.size("docs") - 1).alias("open")), "mix-rounded")
        done.append(rounded.filter("not open"))
        left = rounded.filter("open")
    return reduce(DataFrame.unionByName, [x.select("doc.row", "doc.part") for x in [*done, left]])


def word_count(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``docs`` with the ``source_size``, the ``target`` and the words ``taken`` of each.

    ``docs`` has ``doc_id``, ``source`` and ``size``, the number of words (see
    :func:`word_count`). ``taken`` is a multiple of the size for all documents but
    one per source. A document without words is never taken; a null source is a
    source, the last one. The choice depends on ids alone, so that reruns agree.
    Repeated rows count each for itself. Other columns are kept, except for those
    that are named like an added one.
    """
    table = saved(docs.drop("row", "source_size", "target", "taken")
                  .withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    targets = saved(source_targets(table, weights, share).withColumnRenamed("source", "of"), "mix-targets")
    wanted = saved(table.select("row", "doc_id", "source", "size")
                   .join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "mix-wanted")
    copies = F.col("target") / F.greatest("source_size", F.lit(1))
    parts = saved(pivotal_rounding(wanted.filter("size > 0").withColumn("part", copies - F.floor(copies))),
                  "mix-parts")
    taken = F.round((F.floor(copies) + F.coalesce("part", F.lit(0.0))) * F.col("size")).cast("long")
    chosen = wanted.join(parts, "row", "left").select("row", "source_size", "target", taken.alias("taken"))
    return table.join(chosen.hint("merge"), "row").drop("row")


def whole_documents(mixed: DataFrame) -> DataFrame:
    """A mix whose documents are all taken whole, so that no text is cut.

    The one that :func:`mix_sources` takes in part goes in or stays out at random, as
    likely as its part is large. A source then misses its target by less than that
    document, and meets it on average.
    """
    part = F.col("taken") % F.greatest("size", F.lit(1))
    random = F.xxhash64("doc_id", F.lit(3)).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))
    return mixed.withColumn("taken", F.col("taken") - part + F.when(random * F.col("size") < part, F.col("size")).otherwise(0))


def take_words(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each row as often as it is taken.

    ``mixed`` comes from :func:`mix_sources` and has the ``text``. Where part of a
    document is taken, one row has only its first words, as they were written.
    """
    again = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))).alias("copy")
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    behind_words = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
    first = F.array_join(F.slice(F.split("text", behind_words), F.lit(1), left.cast("int")), "")
    return mixed.filter("taken > 0").select("*", again).withColumn(
        "text", F.when(left < F.col("size"), first).otherwise(F.col("text"))).drop("copy")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken")
