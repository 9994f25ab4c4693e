"""Text likelihood by prediction with partial matching over bytes.

The model is a trie of byte contexts, up to ``ORDER`` bytes long, counted over
the training documents.  A byte is coded in the longest context in which it has
been seen; leaving a context costs its escape probability, estimated by the
number of different bytes seen there.  Bytes that a longer context has ruled
out are excluded from the shorter ones, so all probabilities add up to one.

The trie is never held in one place.  Documents are dealt into blocks.  Each
block asks for the contexts and words that occur in it, in packed arrays that
are dealt by their last two context bytes; there, the counts of all blocks
meet, and the answers go back to the blocks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import utf8
from tessera.session import materialize

ORDER = 5

# Text per block, and text whose contexts are counted in one step, in bytes.
BLOCK_BYTES = 12_000_000
STEP_BYTES = 2_000_000

# The shortest contexts have up to this many bytes with the one after them.  Their counts, at most one for each
# run of bytes of this length, go to all tasks.
SHORT = 3
SHORT_MASK = np.uint64((1 << 8 * SHORT) - 1)

# Keys that wait to be added up.
MERGED_KEYS = 2_000_000

# The end of a text; no word contains it.
END = b"\n"


def tokens(text: bytes) -> list[bytes]:
    """The words of a text, A-Z in lower case, and its end."""
    return [*text.lower().split(), END]


def contexts(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``ORDER`` bytes before it, and where each text's bytes begin.

    Words are coded with the space after them; before a text stand end marks.
    """
    coded = [b" ".join(words) for words in texts]
    padded = np.frombuffer(b"".join(END * ORDER + text for text in coded), np.uint8).astype(np.uint64)
    grams = np.zeros(max(0, len(padded) - ORDER), np.uint64)
    for shift in range(ORDER + 1):
        grams = grams << np.uint64(8) | padded[shift:len(padded) - ORDER + shift]
    starts = np.cumsum([0, *(len(text) + ORDER for text in coded)])
    own = np.ones(len(grams), bool)
    for shift in range(1, ORDER + 1):
        own[starts[1:-1] - shift] = False
    return grams[own], np.cumsum([0, *map(len, coded[:-1])])


def _steps(texts: list[bytes]) -> Iterator[slice]:
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= STEP_BYTES or i == len(texts) - 1:
            yield slice(first, i + 1)
            first, size = i + 1, 0


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their summed counts."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0)
    number, distinct = pd.factorize(np.concatenate(keys))
    order = np.argsort(distinct)
    return distinct[order], np.bincount(number, np.concatenate(counts), len(distinct))[order]


def block_counts(texts: list[bytes], training: np.ndarray) -> tuple[tuple, tuple]:
    """Contexts and word hashes of a block, each with its counts in the training texts."""
    grams, gram_counts, known, others = [], [], Counter(), set()
    for step in _steps(texts):
        split = [tokens(t) for t in texts[step]]
        found, starts = contexts(split)
        weight = np.repeat(training[step].astype(float), np.diff([*starts, len(found)]))
        merged = _merged([found], [weight])
        grams.append(merged[0])
        gram_counts.append(merged[1])
        for words, counted in zip(split, training[step]):
            known.update(words) if counted else others.update(words)
    words = [*known, *(others - known.keys())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    counts = np.zeros(len(words))
    counts[:len(known)] = list(known.values())
    return _merged(grams, gram_counts), _merged([hashes], [counts])


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of keys in a sorted table, and which keys it has."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    rows = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return rows, table[rows] == keys


def code_lengths(keys: np.ndarray, counts: np.ndarray, short_keys: np.ndarray, short_counts: np.ndarray) -> np.ndarray:
    """log10 probability of each context's last byte.

    ``keys`` are distinct, sorted, and hold everything that was counted under
    their last ``SHORT`` context bytes.  ``short_keys`` are all runs of ``SHORT``
    bytes in the whole training text, for the shortest contexts.
    """
    seen = counts > 0

    def level(order: int) -> tuple[np.ndarray, np.ndarray]:
        known, n = (keys[seen], counts[seen]) if order >= SHORT else (short_keys, short_counts)
        short, number = np.unique(known & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
        return short, np.bincount(number, n, len(short))

    score, open_ = np.zeros(len(keys)), np.ones(len(keys), bool)
    ruled_out, ruled_out_bytes = np.zeros(len(keys)), np.zeros(len(keys))
    grams, n = level(ORDER)
    for order in range(ORDER, -1, -1):
        above, number = np.unique(grams >> np.uint64(8), return_inverse=True)
        total, different = np.bincount(number, n, len(above)), np.bincount(number, minlength=len(above))
        short = keys & np.uint64((1 << 8 * (order + 1)) - 1)
        context, known = _find(above, short >> np.uint64(8))
        row, met = _find(grams, short)
        if len(above):
            left = np.where(known, total[context] - ruled_out, 0)
            left_bytes = np.where(known, different[context] - ruled_out_bytes, 0)
            coded = open_ & met
            score[coded] += np.log10(n[row[coded]] / (left + left_bytes)[coded])
            escaped = open_ & ~met & (left > 0)
            score[escaped] += np.log10((left_bytes / np.maximum(left + left_bytes, 1))[escaped])
            open_ &= ~met
        if order:
            lower, lower_n = level(order - 1)
            if len(above):
                inherited = lower_n[_find(lower, grams & np.uint64((1 << 8 * order) - 1))[0]]
                ruled_out = np.where(known, np.bincount(number, inherited, len(above))[context], 0)
                ruled_out_bytes = np.where(known, different[context], 0)
            grams, n = lower, lower_n
    score[open_] -= math.log10(max(1, 256 - len(grams)))
    return score


def _dealt(keys: np.ndarray, buckets: int, of_contexts: bool) -> np.ndarray:
    """The bucket of each key: contexts by their last ``SHORT`` bytes, words by their hash."""
    if of_contexts:
        keys = (keys >> np.uint64(8) & SHORT_MASK) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)
    return (keys % np.uint64(buckets)).astype(np.int64) + (0 if of_contexts else buckets)


def _by_bucket(keys: np.ndarray, buckets: int, of_contexts: bool) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of the keys of each bucket, in order."""
    dealt = _dealt(keys, buckets, of_contexts)
    order = np.argsort(dealt, kind="stable")
    cuts = np.flatnonzero(np.diff(dealt[order])) + 1
    for rows in np.split(order, cuts):
        if len(rows):
            yield int(dealt[rows[0]]), rows


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Likelihood of every text under a model of those that are not held out.

    Returns ``id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under single
    word frequencies, each raised by one half) and ``score`` (under the context
    model).  Null texts count as empty: their end is their only token.  Rows
    with equal ids are scored one by one.  A null ``held_out`` means training.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    size = source.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), blocks // 8)
    dealt = source.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))

    def ask(table: pa.Table) -> pa.Table:
        texts = utf8(table["text"].combine_chunks())
        asked = block_counts(texts, ~table["held_out"].to_numpy())
        rows = [(bucket, keys[at].tobytes(), counts[at].astype(np.int64).tobytes())
                for (keys, counts), of_contexts in zip(asked, (True, False))
                for bucket, at in _by_bucket(keys, buckets, of_contexts)]
        bucket, keys, counts = zip(*rows)
        return pa.table({"bucket": pa.array(bucket, pa.int32()), "block": pa.array([table["block"][0].as_py()] * len(rows), pa.int32()),
                         "keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary())})

    asked = materialize(dealt.groupBy("block").applyInArrow(ask, "bucket int, block int, keys binary, counts binary"), "ppm-asked")

    def short_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, totals, waiting = [], [], 0
        for batch in batches:
            for keys, counts in zip(batch.column(0), batch.column(1)):
                runs.append(np.frombuffer(keys.as_buffer(), np.uint64) & SHORT_MASK)
                totals.append(np.frombuffer(counts.as_buffer(), np.int64))
                waiting += len(runs[-1])
                if waiting > MERGED_KEYS:
                    found, total = _merged(runs, totals)
                    runs, totals, waiting = [found], [total], 0
        found, total = _merged(runs, totals)
        used = total > 0
        yield pa.RecordBatch.from_arrays([pa.array(found[used].astype(np.int64)), pa.array(total[used].astype(np.int64))], ["run", "n"])

    runs = (asked.where(F.col("bucket") < buckets).select("keys", "counts").mapInArrow(short_runs, "run long, n long")
            .groupBy("run").agg(F.sum("n").alias("n")).toArrow().sort_by("run"))
    short_keys, short_counts = runs["run"].to_numpy().astype(np.uint64), runs["n"].to_numpy().astype(float)

    def answer(table: pa.Table) -> pa.Table:
        asked_keys = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        keys, counts = _merged(asked_keys, [np.frombuffer(c, np.int64) for c in table["counts"].to_pylist()])
        bucket = table["bucket"][0].as_py()
        values = code_lengths(keys, counts, short_keys, short_counts) if bucket < buckets else counts
        known = [0] * table.num_rows
        tokens_ = [0] * table.num_rows
        if bucket >= buckets:
            known[0], tokens_[0] = int((counts > 0).sum()), int(counts.sum())
        return pa.table({"bucket": table["bucket"], "block": table["block"],
                         "answers": pa.array([values[np.searchsorted(keys, k)].tobytes() for k in asked_keys], pa.binary()),
                         "words": pa.array(known, pa.int64()), "tokens": pa.array(tokens_, pa.int64())})

    answered = materialize(asked.groupBy("bucket").applyInArrow(
        answer, "bucket int, block int, answers binary, words long, tokens long"), "ppm-answered")
    vocabulary, train_tokens = answered.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    names = ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        raw = utf8(texts["text"].combine_chunks())
        found = dict(zip(answers["bucket"].to_pylist(), answers["answers"].to_pylist()))
        words, grams = {}, []
        for step in _steps(raw):
            split = [tokens(t) for t in raw[step]]
            for text in split:
                words.update(dict.fromkeys(text))
            grams.append(pd.unique(contexts(split)[0]))
        grams = np.sort(pd.unique(np.concatenate(grams)))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        distinct = np.unique(hashes)
        lengths, counts = np.zeros(len(grams)), np.zeros(len(distinct))
        for values, keys, of_contexts in ((lengths, grams, True), (counts, distinct, False)):
            for bucket, at in _by_bucket(keys, buckets, of_contexts):
                values[at] = np.frombuffer(found[bucket])
        seen = counts[np.searchsorted(distinct, hashes)]
        frequency = np.log10((seen + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)))
        words = dict(zip(words, range(len(words))))
        rows = []
        for step in _steps(raw):
            split = [tokens(t) for t in raw[step]]
            coded, starts = contexts(split)
            number, own = pd.factorize(coded)
            scores = np.add.reduceat(lengths[np.searchsorted(grams, own)][number], starts)
            for text, total in zip(split, scores):
                at = np.fromiter(map(words.__getitem__, text), np.int64, len(text))
                rows.append((len(text), int((seen[at] > 0).sum()), train_tokens, float(frequency[at].sum()), float(total)))
        columns = [pa.array(column) for column in zip(*rows)]
        return pa.table([texts["id"], texts["held_out"], *columns], names=names)

    schema = T.StructType([source.schema["id"], T.StructField("held_out", T.BooleanType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("n_known", T.LongType()), T.StructField("train_tokens", T.LongType()),
                           T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])
    return dealt.groupBy("block").cogroup(answered.select("block", "bucket", "answers").groupBy("block")).applyInArrow(score, schema)
