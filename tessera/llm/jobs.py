"""Corpus jobs over the tables of a folder; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os
from itertools import combinations_with_replacement
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessera.llm.bitplanes import read_token_ids, write_token_ids
from tessera.llm.chat_tree import prefix_tree, read_conversations
from tessera.llm.contamination import contaminated
from tessera.llm.merge_automaton import decode_tokens, encode_texts
from tessera.llm.mixing import mix_sources
from tessera.llm.passages import shared_passages
from tessera.llm.pieces import piece_counts
from tessera.llm.pivot_codes import vector_codes
from tessera.llm.ppm import score_texts
from tessera.llm.quality import quality_verdicts
from tessera.llm.sharding import shard_by_bytes
from tessera.llm.simhash import simhash_groups
from tessera.llm.whitening import whiten
from tessera.llm.words import word_count
from tessera.session import fresh_dir, materialize
from tessera.sources.tables import read_table

# Shards that a training run reads.
SHARDS = 24

# Bytes that a shard's framing adds to each document.
FRAME_BYTES = 8

# Token id that ends each document in the token files.
END_ID = 2

# Steps per unit to which embedding entries are rounded down, and what is added before whitening.
VECTOR_SCALE = 1024
VECTOR_SHIFT = 100_000


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near copies."""
    groups = simhash_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"),
                         F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in one of 24 contiguous shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + FRAME_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return (shard_by_bytes(sized, SHARDS, ["doc_id", "text_crc32"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of documents that reviewers found good and harmless."""
    return read_table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text statistics and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_verdicts(docs, good_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "pair_ratio")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, towards weighted targets."""
    docs = read_table(spark, tables_dir, "documents")
    # Stored, because the mix reads the sizes twice and counting words is its dearest step.
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return mix_sources(sized).select("doc_id", "size", "source_size", "target",
                                     (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents into plane files and read back each document's place and checksum."""
    return stored_tokens(spark, read_table(spark, tables_dir, "documents"), tokenizer)


def stored_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of ``docs`` and describe what the files hold; ``tokenizer`` is a tokenizer file."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = fresh_dir(spark, "token-ids")
    write_token_ids(docs, path, Path(tokenizer).read_text(encoding="utf-8"), END_ID)
    return read_token_ids(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Greedy piece count of every document, to plan batches without encoding."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=tokenizer)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return piece_counts(read_table(spark, tables_dir, "documents"), pieces).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the item, the place and the edits."""
    found = contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Store conversations as a prefix tree, read them back and describe each one.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` the
    text under the loss mask, ``formatted_chars`` the length with all marks.
    """
    turns = read_conversations(*prefix_tree(conversations))
    spoken = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    loss = F.concat_ws("", F.col("turns.loss"))
    return turns.select(
        F.col("id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["chars"]).alias("formatted_chars"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document under models trained on four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(read_table(spark, tables_dir, "documents"), held_out).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share, with their place, class and number of copies."""
    return shared_passages(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document with the merge automaton, decode it again and describe both results."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    settings = Path(tokenizer).read_text(encoding="utf-8")
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), settings).select(
        F.struct("id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids")).alias("id"), "tokens")
    return decode_tokens(encoded, settings).select(
        F.col("id.id").alias("doc_id"), "id.n_tokens", F.col("id.ids").alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str, components: int = 8) -> DataFrame:
    """Each embedding on the main directions of all embeddings, with unit variance.

    ``identity_error`` tells how far the covariance matrix of the result is
    from the identity.  ``deviation`` is null where a long can't hold it.
    """
    table, found = whiten(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", components, VECTOR_SCALE, VECTOR_SHIFT)
    count = found.count if found else 0
    explained = [float(v / found.total) for v in found.variances] if found else []
    error = 0.0
    if explained:
        table = materialize(table, "whitened")
        pairs = list(combinations_with_replacement(range(len(explained)), 2))
        together = table.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
        error = max(abs(value - (i == j)) for value, (i, j) in zip(together, pairs))
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return table.select("id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), F.col("value").alias("whitened"),
        F.try_element_at(shares, F.col("place") + 1).alias("explained"), F.lit(error).alias("identity_error"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of four bytes for each embedding, with its error and that of all embeddings of its label."""
    coded, entries = vector_codes(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", scale=VECTOR_SCALE, keep=("label",))
    coded = materialize(coded.select("id", "kept.label", "numbers", "error"), "vector-codes")
    by_label = materialize(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, entries.reshape(-1).tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias("vec_id"), F.concat_ws("", F.transform("numbers", lambda n: F.lower(F.lpad(F.hex(n), 2, "0")))).alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
