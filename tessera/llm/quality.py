"""Quality rules: plain text statistics, then a likelihood ratio against trusted text.

The ratio compares two bags of hashed word n-grams: that of documents known to
be good and that of the whole corpus.  A document whose n-grams are much rarer
in good text than in the corpus scores below zero.  Single words and pairs of
neighbouring words have a ratio each, since words in senseless order are rare
only as pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import words

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Hashed n-gram counts are kept in this many buckets for each n, whatever the corpus.
BUCKETS = 1 << 16

# Trusted documents that the target distribution is estimated from, at most.
TRUSTED_DOCUMENTS = 20_000

# Repeated windows of a text that are looked up one by one; beyond, they are sorted.
LOOKED_UP_WINDOWS = 100

# Added to the counts of a word's and a pair's bucket.  Most pairs of a small corpus stand in one document only,
# which says nothing about them, so they take more evidence.
WORD_PRIOR = 1
PAIR_PRIOR = 8

# Mean log-likelihood ratio per word, and per pair of words, that a document needs.
MIN_RATIO = -0.35
MIN_PAIR_RATIO = -0.18

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words of ``_words`` in a three-word window found twice or more, all occurrences included.

    The steps are columns of their own, because an expression that a lambda
    function refers to is computed again for every element.  Most texts repeat
    few windows and look each window up in that short list; a text that repeats
    many sorts its windows together with their places instead.
    """
    count = F.greatest(F.size("_words") - 2, F.lit(0))
    windows = F.transform(F.slice("_words", 1, count), lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    sorted_windows = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array("_windows"))
    repeated = F.array_distinct(F.filter("_sorted", lambda h, i: F.coalesce(h == F.get("_sorted", i - 1), F.lit(False))))
    many = F.size("_repeated") > LOOKED_UP_WINDOWS
    placed = F.when(many, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    by_place = F.filter("_placed", lambda x, i: F.coalesce(x["h"] == F.get("_placed", i - 1)["h"], F.lit(False))
                        | F.coalesce(x["h"] == F.get("_placed", i + 1)["h"], F.lit(False)))
    by_lookup = F.array_compact(F.transform("_windows", lambda h, i: F.when(F.array_contains("_repeated", h), i)))
    starts = F.when(many, F.transform(by_place, lambda x: x["i"])).when(F.size("_repeated") > 0, by_lookup)
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2))))
    return (docs.withColumn("_windows", windows).withColumn("_sorted", sorted_windows)
            .withColumn("_repeated", repeated).withColumn("_placed", placed)
            .withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("long"))
            .drop("_windows", "_sorted", "_repeated", "_placed"))


def _with_statistics(docs: DataFrame, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return (_with_repeated_words(docs.withColumn("_lines", lines))
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.concat_ws("", "_words")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")})
            .drop("_lines"))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with word, character, symbol and repetition counts of each text; null counts as empty."""
    return _with_statistics(docs.withColumn("_words", words(F.col(text_col))), text_col).drop("_words")


def _bucket(*tokens: Column) -> Column:
    return F.pmod(F.xxhash64(*tokens), F.lit(BUCKETS)).cast("int")


def _pairs(tokens: Column) -> Column:
    """Buckets of the pairs of neighbours in an array of words."""
    count = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.transform(F.slice(tokens, 1, count), lambda w, i: _bucket(w, F.get(tokens, i + 1)))


def bucket_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[list[float], list[float]]:
    """Log of trusted over corpus probability for every bucket of words and of pairs, smoothed.

    The corpus side counts every document.  ``trusted`` holds ids of good
    documents; a repeatable choice of ``TRUSTED_DOCUMENTS`` of them is used.
    """
    ids = trusted.select(F.col(id_col).alias("_id")).where("_id is not null").distinct()
    ids = ids.orderBy(F.xxhash64("_id"), "_id").limit(TRUSTED_DOCUMENTS)
    good = docs.join(F.broadcast(ids), docs[id_col] == F.col("_id"), "left_semi")

    def counts(of: DataFrame) -> tuple[list[int], list[int]]:
        tokens = of.select(words(F.col(text_col)).alias("_words"))
        # Each word comes with the one before it, so one pass counts both; the first word has none.
        placed = tokens.select(F.posexplode("_words").alias("at", "word"), "_words").select(
            F.explode(F.array(_bucket(F.col("word")),
                              F.when(F.col("at") > 0, _bucket(F.get("_words", F.col("at") - 1), F.col("word")) + BUCKETS))).alias("bucket"))
        found = [0] * (2 * BUCKETS)
        for bucket, n in placed.where("bucket is not null").groupBy("bucket").count().collect():
            found[bucket] = n
        return found[:BUCKETS], found[BUCKETS:]

    def ratios(target: list[int], corpus: list[int], prior: int) -> list[float]:
        # Trusted count over the count expected from the corpus, each raised by the prior:
        # buckets too rare to tell stay near zero, however small the corpus.
        share = sum(target) / max(1, sum(corpus))
        return [math.log((t + prior) / (c * share + prior)) for t, c in zip(target, corpus)]

    return tuple(map(ratios, counts(good), counts(docs), (WORD_PRIOR, PAIR_PRIOR)))


def quality_verdicts(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     min_ratio: float = MIN_RATIO, min_pair_ratio: float = MIN_PAIR_RATIO) -> DataFrame:
    """``docs`` with text statistics, ``base_failed``, ``ratio``, ``pair_ratio`` and ``kept``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEATED_PERCENT`` percent of them in repeated three-word windows.
    ``ratio`` and ``pair_ratio``: mean log-likelihood ratio per word and per
    pair of neighbouring words; null without any.  ``kept``: not
    ``base_failed``, and both ratios high enough.  Without trusted documents
    every bucket is judged by the corpus alone.  A column of ``docs`` with one
    of these names is replaced.
    """
    def mean(ratios: list[float], grams: str) -> Column:
        table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")  # folded to one constant
        return F.try_divide(F.aggregate(grams, F.lit(0.0), lambda acc, b: acc + F.get(table, b)), F.size(grams))

    word_ratios, pair_ratios = bucket_ratios(docs, trusted, id_col, text_col)
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text_col).alias("_text"), words(F.col(text_col)).alias("_words"))
    grams = rows.withColumns({"_grams": F.transform("_words", lambda w: _bucket(w)), "_pairs": _pairs(F.col("_words"))})
    scored = _with_statistics(grams.withColumns({"ratio": mean(word_ratios, "_grams"), "pair_ratio": mean(pair_ratios, "_pairs")}), "_text")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    good = (F.coalesce("ratio", F.lit(0.0)) >= min_ratio) & (F.coalesce("pair_ratio", F.lit(0.0)) >= min_pair_ratio)
    judged = scored.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & good)
    # Behind explode, a filter on the verdict can't pull the statistics into one nested expression.
    names = [c for c in judged.columns if not c.startswith("_")]
    added = judged.select("_row", F.explode(F.array(F.struct(*names))).alias("_verdict"))
    return added.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c not in names], "_verdict.*")
