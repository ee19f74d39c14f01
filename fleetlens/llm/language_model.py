"""Score texts with a hashed maximum-entropy language model.

The next token depends on the ones before it through hashed features: the last
one, the last two together, and the second and third last alone. The softmax is
factored by class: the features give the probability of the token's class, and the first
two of them that of its member of the class. The most frequent tokens are classes of their own,
the others share classes by their last letters. The most frequent tokens of a shared
class are members of their own, the others share members, where their shares come
from smoothed counts. With all weights at zero the model equals the smoothed counts.

Text is encoded once, in blocks of documents with a vocabulary of their own. Only
these vocabularies are joined with the counts of the corpus, not every token.
Weights are trained by gradient steps on every block's partition and averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm.words import distinct, mix, slices, split
from fleetlens.session import bound_batches, saved

CLASSES = 32
#: Classes of one token each; the end of a text is always one of them.
FREQUENT = 16
#: Members of a shared class, and how many of them are one token each.
MEMBERS = 32
NAMED = 24
#: Tokens looked at for members of their own.
CANDIDATES = 1024
#: Least and greatest number of rows, as powers of two, that features are hashed to in
#: each of the two tables of weights. Between them it is the root of the tokens learned from.
ROW_BITS = (12, 15)
#: Tokens per gradient step.
STEP = 1 << 13

END = np.uint64(1)
_BLOCK = ("block long, doc_ids array<long>, learned array<boolean>, sizes array<int>, codes binary,"
          " tokens array<long>, tails array<byte>, counts array<int>")


def encode(docs: DataFrame) -> DataFrame:
    """Blocks of documents as token numbers, with the block's own vocabulary.

    ``docs`` has ``doc_id, text, learned``. ``codes`` are the numbers of all tokens
    in a row, as short as the vocabulary allows and all their low bytes first, which packs well, ``tokens`` the hashes they stand for, ``tails`` the classes by last
    letters and ``counts`` how often each occurs in documents to learn from.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text"):
                words = split(part.column("text"), lower=True)
                counts = words.counts
                at = np.arange(len(words)) + words.doc_index()
                tokens = np.full(len(words) + len(counts), END, np.uint64)
                tokens[at] = words.hashes()
                last = words.data[words.ends - 1].astype(np.int64)
                before = np.where(words.ends - words.starts > 1, words.data[words.ends - 2], 0)
                tails = np.zeros(len(tokens), np.int64)
                tails[at] = FREQUENT + (before * 31 + last * 17) % (CLASSES - FREQUENT)
                first, codes = distinct(tokens)
                learned = part.column("learned").to_numpy(zero_copy_only=False)
                seen = np.bincount(codes, np.repeat(learned, counts + 1), len(first)).astype(np.int32)
                yield pa.record_batch([pa.array([x], field.type) for x, field in zip(
                    (block, part.column("doc_id").to_pylist(), learned, (counts + 1).astype(np.int32),
                     _planes(codes.astype(np.min_scalar_type(len(first)))), tokens[first].view(np.int64), tails[first].astype(np.int8), seen),
                    _BLOCK_TYPES, strict=True)], schema=_BLOCK_TYPES)
                block += 1

    return docs.select("doc_id", "text", "learned").mapInArrow(run, _BLOCK)


_BLOCK_TYPES = pa.schema([
    ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("learned", pa.list_(pa.bool_())),
    ("sizes", pa.list_(pa.int32())), ("codes", pa.binary()), ("tokens", pa.list_(pa.int64())),
    ("tails", pa.list_(pa.int8())), ("counts", pa.list_(pa.int32()))])


def _planes(codes: np.ndarray) -> bytes:
    """All first bytes of ``codes``, then all second ones, and so on."""
    return codes.view(np.uint8).reshape(len(codes), codes.itemsize).T.tobytes()


@dataclass
class Model:
    """Counts of the training tokens and the weights of both factors of the softmax.

    A cell is a class and a member of it, as one number. ``words`` are the tokens, in order,
    whose cells, ``cells``, hold nothing else. Weights of classes come first, then those of members.
    """

    total: int
    kinds: int
    words: np.ndarray
    cells: np.ndarray
    class_logs: np.ndarray
    member_logs: np.ndarray
    weights: np.ndarray

    def cells_of(self, tokens: np.ndarray, tails: np.ndarray) -> np.ndarray:
        """The cell of each token of a vocabulary."""
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        member = NAMED + (tokens >> np.uint64(40)).astype(np.int64) % (MEMBERS - NAMED)
        return np.where(self.words[at] == tokens, self.cells[at], np.maximum(tails, FREQUENT) * MEMBERS + member)

    def factors(self, contexts: np.ndarray, cells: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """For classes and then members: tokens that have a choice, their rows, logs without context, and truth."""
        kinds, members = np.divmod(cells, MEMBERS)
        size = len(self.weights) // 2
        rows = (contexts >> np.uint64(30)).astype(np.int64)
        yield np.arange(len(cells)), rows & (size - 1), np.broadcast_to(self.class_logs, (len(cells), CLASSES)), kinds
        shared = np.flatnonzero(kinds >= FREQUENT)
        kinds = kinds[shared]
        salt = mix(kinds.astype(np.uint64) + np.uint64(1)).astype(np.int64)
        yield shared, size + ((rows[shared, :2] ^ salt[:, None]) & (size - 1)), self.member_logs[kinds], members[shared]

    def gains(self, contexts: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """By how much context raises the log probability of each token."""
        total = np.zeros(len(cells))
        for chosen, rows, start, truth in self.factors(contexts, cells):
            total[chosen] += _errors(self.weights, rows, start, truth)[0] - start[np.arange(len(truth)), truth]
        return total


def _errors(weights: np.ndarray, rows: np.ndarray, start: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the true choices, and all probabilities less the truth."""
    logits = weights.take(rows[:, 0], 0)
    for feature in range(1, rows.shape[1]):
        logits += weights.take(rows[:, feature], 0)
    logits += start
    logits -= logits.max(1, keepdims=True)
    odds = np.exp(logits)
    total = odds.sum(1)
    at = np.arange(len(truth))
    logs = logits[at, truth] - np.log(total)
    odds /= total[:, None]
    odds[at, truth] -= 1
    return logs, odds


def _contexts(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Four hashed features for each token, by the tokens before it in its text."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    back = []
    for distance in (1, 2, 3):
        past = np.zeros(len(tokens), np.uint64)
        past[distance:] = tokens[:-distance]
        past[place < distance] = 0
        back.append(past)
    found = [back[0], back[0] * np.uint64(0x9E3779B97F4A7C15) + back[1], *back[1:]]
    return np.stack([mix(x + np.uint64(i + 1)) for i, x in enumerate(found)], 1)


def _read_block(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.asarray(row["sizes"], np.int64)
    planes = np.frombuffer(row["codes"], np.uint8).reshape(-1, int(sizes.sum()))
    codes = np.ascontiguousarray(planes.T).view(f"u{len(planes)}")[:, 0]
    return codes, np.asarray(row["tokens"], np.int64).view(np.uint64), np.asarray(row["tails"], np.int64), sizes


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows with lists as numpy arrays, or as Arrow arrays where they hold nulls, as ids may."""
    def numbers(values: pa.Array) -> np.ndarray | pa.Array:
        return values if values.null_count else values.to_numpy(zero_copy_only=False)

    for i in range(batch.num_rows):
        yield {name: numbers(column[i].values) if pa.types.is_list(column.type) and column[i].is_valid else column[i].as_py()
               for name, column in zip(batch.schema.names, batch.columns, strict=True)}


def _row_sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``rows``, how often each occurs, and the sum of its ``values``."""
    # Numbers of 16 bits sort in linear time, and floats add up faster two by two, as complex numbers.
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    ordered = rows[order]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    sums = np.add.reduceat(values.take(order, 0).view(np.complex64), first, axis=0).view(np.float32)
    return ordered[first], np.diff(first, append=len(rows)), sums


def _train_weights(blocks: DataFrame, start: Model, rate: float = 0.15) -> np.ndarray:
    """Gradient steps over each partition from the same start, averaged by use."""
    shared = blocks.sparkSession.sparkContext.broadcast(start)
    width = start.weights.shape[1]
    names = ["row", "uses", *[f"w{k}" for k in range(width)]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = replace(shared.value, weights=shared.value.weights.copy())
        seen, uses = np.full(len(model.weights), 1e-6, np.float32), np.zeros(len(model.weights), np.int64)
        for batch in batches:
            for row in _rows(batch):
                codes, tokens, tails, sizes = _read_block(row)
                learned = np.flatnonzero(np.repeat(row["learned"], sizes))
                cells = model.cells_of(tokens, tails)[codes]
                contexts = _contexts(tokens[codes], sizes)
                for at in range(0, len(learned), STEP):
                    chosen = learned[at:at + STEP]
                    for _, rows, logs, truth in model.factors(contexts[chosen], cells[chosen]):
                        if not len(rows):
                            continue
                        _, errors = _errors(model.weights, rows, logs, truth)
                        for feature in rows.T:
                            used, counts, gradient = _row_sums(feature, errors)
                            uses[used] += counts
                            seen[used] += np.einsum("ij,ij->i", gradient, gradient) / width
                            gradient *= (rate / np.sqrt(seen[used]))[:, None]
                            model.weights[used] = model.weights.take(used, 0) - gradient
        used = np.flatnonzero(uses)
        summed = model.weights[used] * uses[used, None]
        yield pa.record_batch([pa.array(used), pa.array(uses[used]),
                               *[pa.array(summed[:, k].astype(np.float64)) for k in range(width)]], names)

    kinds = "row long, uses long, " + ", ".join(f"{n} double" for n in names[2:])
    columns = ["learned", "sizes", "codes", "tokens", "tails"]
    table = blocks.select(*columns).mapInArrow(run, kinds).groupBy("row").agg(
        *[F.sum(n).alias(n) for n in names[1:]]).toArrow()
    weights = np.zeros_like(start.weights)
    uses = table.column("uses").to_numpy()
    for k in range(width):
        weights[table.column("row").to_numpy(), k] = table.column(f"w{k}").to_numpy() / uses
    return weights


def _cells(counts: DataFrame) -> tuple[dict[int, int], np.ndarray]:
    """Cells of the tokens that have one to themselves, and the smoothed count of every cell."""
    mass = np.full(CLASSES * MEMBERS, 0.5 / (CLASSES * MEMBERS))
    own, taken = {int(END): 0}, [0] * CLASSES
    for row in counts.orderBy(F.desc(F.col("token") == int(END)), F.desc("count"), "token").limit(CANDIDATES).collect():
        if row["token"] not in own:
            if len(own) < FREQUENT:
                own[row["token"]] = len(own) * MEMBERS
            elif taken[row["tail"]] < NAMED:
                own[row["token"]] = row["tail"] * MEMBERS + taken[row["tail"]]
                taken[row["tail"]] += 1
            else:
                continue
        mass[own[row["token"]]] += row["count"] + 0.5
    member = NAMED + F.shiftrightunsigned("token", 40) % (MEMBERS - NAMED)
    for cell, weight in counts.filter(~F.col("token").isin(list(own))).groupBy(
            F.col("tail").cast("long") * MEMBERS + member).agg(F.sum(F.col("count") + 0.5)).collect():
        mass[cell] += weight
    return own, mass.reshape(CLASSES, MEMBERS)


def train(blocks: DataFrame, counts: DataFrame) -> Model:
    """The model of encoded documents; ``counts`` has ``token, tail, count`` of those to learn from."""
    total, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    own, mass = _cells(counts)
    words = np.array(list(own), np.int64).view(np.uint64)
    order = np.argsort(words)
    classes = mass.sum(1)
    rows = 1 << int(np.clip(np.log2(total + 1) / 2, *ROW_BITS))
    start = Model(total, kinds, words[order], np.array(list(own.values()))[order],
                  np.log(classes / classes.sum()).astype(np.float32),
                  np.log(mass / classes[:, None]).astype(np.float32), np.zeros((2 * rows, MEMBERS), np.float32))
    return replace(start, weights=_train_weights(blocks, start))


def score_blocks(blocks: DataFrame, counts: DataFrame, model: Model) -> DataFrame:
    """Scores of all documents in ``blocks``."""
    own = blocks.select("block", F.posexplode("tokens").alias("number", "token"))
    known = saved(own.join(counts.select("token", "count"), "token").groupBy("block").agg(
        F.collect_list("number").alias("numbers"), F.collect_list("count").alias("known")), "token-counts")
    shared = blocks.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for row in _rows(batch):
                codes, tokens, tails, sizes = _read_block(row)
                doc = np.repeat(np.arange(len(sizes)), sizes)
                found = np.zeros(len(tokens), np.int64)
                if row["numbers"] is not None:
                    found[row["numbers"]] = row["known"]
                logs = np.log10((found + 0.5) / (model.total + 0.5 * (model.kinds + 1)))
                cells, contexts = model.cells_of(tokens, tails)[codes], _contexts(tokens[codes], sizes)
                gain = np.concatenate([model.gains(contexts[i:i + STEP], cells[i:i + STEP])
                                       for i in range(0, len(codes), STEP)])
                base = np.bincount(doc, logs[codes], len(sizes))
                yield pa.record_batch(
                    [row["doc_ids"], pa.array(sizes),
                     pa.array(np.bincount(doc, found[codes] > 0, len(sizes)).astype(np.int64)), pa.array(base),
                     pa.array(base + np.bincount(doc, gain, len(sizes)) / np.log(10))], names)

    columns = ["block", "doc_ids", "sizes", "codes", "tokens", "tails"]
    return blocks.select(*columns).join(known, "block", "left").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def score_documents(docs: DataFrame, learned: F.Column) -> DataFrame:
    """Log probabilities of all texts by a model of those where ``learned`` is true.

    ``base_score`` is that of the smoothed token counts alone, ``score`` that of the
    whole model, both to base 10; ``n_known`` counts tokens seen in training. A null
    or empty text is only its end. Repeated rows are learned and scored each for
    itself; columns other than ``doc_id`` and ``text`` are ignored.
    """
    bound_batches(docs.sparkSession, 16 << 20)
    blocks = saved(encode(docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))), "encoded-texts")
    words = blocks.select(F.explode(F.arrays_zip("tokens", "tails", "counts")).alias("one"))
    counts = saved(words.filter("one.counts > 0").groupBy(F.col("one.tokens").alias("token")).agg(
        F.min("one.tails").alias("tail"), F.sum("one.counts").alias("count")), "corpus-counts")
    model = train(blocks, counts)
    return score_blocks(blocks, counts, model).withColumn("train_tokens", F.lit(model.total).cast("long"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by what four fifths of them teach."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
