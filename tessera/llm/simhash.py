"""Near-duplicate documents by SimHash fingerprints.

A fingerprint condenses the word shingles of a text into 64 bits; texts that
differ in few shingles differ in few bits.  Fingerprints at most ``max_bits``
apart are linked, and linked documents form a group.

Links are found without comparing all pairs.  The 64 bits are cut into
``max_bits // 2 + 1`` segments, so two linked fingerprints have a segment in
which they differ by one bit at most.  Each segment is indexed once per bit
with that bit blanked; fingerprints that are equal under one of these keys
meet and are verified.  A key shared by very many fingerprints is cut again in
the same way on its remaining bits, which loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import utf8
from tessera.operators.components import connected_components
from tessera.session import materialize

HASH_SEED = 42
BITS = 64

# Fingerprints under one key that are compared directly; larger keys are cut again.
DIRECT_GROUP = 4096


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in more than half of the hashes."""
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    set_bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(set_bits, bitorder="little").view(np.uint64)[0])


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the word shingles of a UTF-8 text, with A-Z lower-cased.

    Repeated shingles count each time.  A text with fewer words than a shingle
    is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
        count = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        count = len(words) - shingle_words + 1
    return majority_bits(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (a signed long holding the 64 bits) of every row; null text counts as empty."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in utf8(batch.column(1))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    schema = T.StructType([source.schema["id"], T.StructField("fingerprint", T.LongType())])
    return source.mapInArrow(hashed, schema)


def _segments(bits: list[int], max_bits: int) -> list[list[int]]:
    """The bits cut into so many segments that ``max_bits`` differences leave one with a single one at most."""
    cuts = max_bits // 2 + 1
    return [bits[len(bits) * i // cuts:len(bits) * (i + 1) // cuts] for i in range(cuts)]


def _mixed(values: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ values >> np.uint64(shift)) * np.uint64(factor)
    return values ^ values >> np.uint64(31)


def blanked_keys(prints: np.ndarray, parents: np.ndarray, segments: list[list[int]]) -> np.ndarray:
    """A row of keys per fingerprint: for each bit, its segment with that bit blanked, under the parent key."""
    masks = np.array([sum(1 << b for b in segment if b != bit) for segment in segments for bit in segment], np.uint64)
    salts = _mixed(np.array([bit + 1 for segment in segments for bit in segment], np.uint64))
    return _mixed(_mixed(prints[:, None] & masks ^ salts) ^ parents[:, None])


def _keyed(prints: DataFrame, segments: list[list[int]]) -> DataFrame:
    """``bit``, ``key`` and ``fingerprint`` for every blanked key of the rows' ``fingerprint`` under their ``key``."""
    bits = np.array([bit for segment in segments for bit in segment], np.int32)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parents, found = (np.asarray(column).view(np.uint64) for column in batch.columns)
            keys = blanked_keys(found, parents, segments)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(bits, len(found))), pa.array(keys.reshape(-1).view(np.int64)),
                 pa.array(np.repeat(found, len(bits)).view(np.int64))], ["bit", "key", "fingerprint"])

    return prints.select("key", "fingerprint").mapInArrow(spread, "bit int, key long, fingerprint long")


def link_group(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``max_bits``, as few as a spanning tree needs.

    Grows each component from one member: whatever lies near a member joins and
    leaves the rest, so a tight group takes one comparison per member.
    """
    rest, links = np.unique(prints).view(np.uint64), []
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            links += [(at.view(np.int64), x) for x in rest[near].view(np.int64)]
            queue += list(rest[near])
            rest = rest[~near]
    return links


def _links_under_keys(keyed: DataFrame, max_bits: int) -> DataFrame:
    groups = keyed.groupBy("key").agg(F.collect_set("fingerprint").alias("members")).select("members")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pair for members in batch.column(0)
                     for pair in link_group(members.values.to_numpy(zero_copy_only=False), max_bits)]
            pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return groups.mapInArrow(linked, "a long, b long")


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``max_bits`` apart."""
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be between 0 and 7")
    bits = list(range(BITS))
    segments = _segments(bits, max_bits)
    keyed = _keyed(prints.select(F.lit(0).cast("long").alias("key"), "fingerprint"), segments)
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Spark's estimate doesn't know that each fingerprint has 64 keys, so it would send millions of keys through the driver.
    met = materialize(keyed.join(shared.hint("merge"), "key"), "simhash-keys")
    groups = met.where(F.col("n") <= DIRECT_GROUP).select("key", "fingerprint")
    for segment in segments:
        rest = [bit for bit in bits if bit not in segment]
        large = met.where((F.col("n") > DIRECT_GROUP) & F.col("bit").between(segment[0], segment[-1]))
        if rest:
            large = _keyed(large, _segments(rest, max_bits))
        groups = groups.unionByName(large.select("key", "fingerprint"))
    return _links_under_keys(groups, max_bits)


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Every row's ``id``, ``fingerprint`` and ``component``: the smallest id reachable over links.

    Rows with equal fingerprints are linked, texts without words among them.
    Repeated rows are kept; a null id is never the smallest one, and a group
    with null ids only has a null component.  Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "simhash-prints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-distinct")
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    rooted = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component"))
    # Stored, so that the last join reads both sides straight from a shuffle and can split a large group.
    components = materialize(rooted.join(firsts, "root").select("fingerprint", "component"), "simhash-components")
    return prints.join(components, "fingerprint").select("id", "fingerprint", "component")
