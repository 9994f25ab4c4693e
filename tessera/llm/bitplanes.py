"""Token ids of documents in compressed plane files.

Documents are stored in ascending id order as one long run of token ids.  The
run is cut into chunks of whole documents, and a chunk into blocks of
``BLOCK_IDS`` ids.  A block is transposed, so that the lowest bytes of all its
ids lie together, then the next ones, and each of these four planes is
compressed with Zstandard: the upper planes of a small vocabulary nearly vanish.

A stored folder has two tables.  ``chunks`` has the planes with the ids and
lengths of their documents; ``index`` tells at which token each chunk starts.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.prefix import running_totals
from tessera.llm.word_split import PreTokens, Remembered, word_runs
from tessera.llm.words import utf8

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 19
PLANES = 4

# Words whose ids a Python worker remembers, at most.
REMEMBERED_WORDS = 800_000


class WordEncoder:
    """Encodes texts with the tokenizer library, remembering the ids of words and their parts.

    If the tokenizer joins text across white space, whole texts are encoded.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.split = PreTokens(tokenizer_json)
        self.tokenizer = self.split.tokenizer
        self.parts = Remembered(REMEMBERED_WORDS // 2, self._part)
        self.words = Remembered(REMEMBERED_WORDS, lambda word: self.parts.joined(self.split.split(word.decode())))

    def _part(self, part: str | int) -> bytes:
        ids = [part] if isinstance(part, int) else [token.id for token in self.tokenizer.model.tokenize(part)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        if not self.split.wordwise:
            ids = self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()
        return b"".join(map(self.words.joined, word_runs(text)))


_encoders: dict[int, WordEncoder] = {}


def word_encoder(tokenizer_json: str) -> WordEncoder:
    """This process's encoder for a tokenizer, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def pack_ids(ids: np.ndarray) -> bytes:
    """Blocks of ids as compressed byte planes, each plane behind its length."""
    compressor, parts = zstandard.ZstdCompressor(level=1), []
    for start in range(0, len(ids), BLOCK_IDS):
        block = ids[start:start + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, PLANES)
        for plane in range(PLANES):
            packed = compressor.compress(block[:, plane].tobytes())
            parts += [struct.pack("<I", len(packed)), packed]
    return b"".join(parts)


def unpack_ids(packed: bytes) -> np.ndarray:
    """The ids that :func:`pack_ids` stored."""
    decompressor, planes, at = zstandard.ZstdDecompressor(), [], 0
    while at < len(packed):
        (size,) = struct.unpack_from("<I", packed, at)
        planes.append(np.frombuffer(decompressor.decompress(packed[at + 4:at + 4 + size]), np.uint8))
        at += 4 + size
    blocks = [np.stack(planes[i:i + PLANES], axis=1).reshape(-1).view("<u4") for i in range(0, len(planes), PLANES)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_token_ids(docs: DataFrame, path: str, tokenizer_json: str, end_id: int,
                    id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, end it with ``end_id`` and store the ids under ``path``.

    ``tokenizer_json`` is the content of a tokenizer file.  Null texts count as
    empty; null ids come first, and rows with equal ids are each stored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = source.repartitionByRange("id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id())
    end = struct.pack("<I", end_id)
    names = ["part", "chunk", "ids", "lengths", "n_tokens", "planes"]

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, part = word_encoder(tokenizer_json), 0, 0
        ids, tokens, size = [], [], 0

        def chunk() -> pa.RecordBatch:
            lengths = pa.array([[len(t) // 4 for t in tokens]], pa.list_(pa.int64()))
            column = pa.concat_arrays(ids)
            held = pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
            planes = pack_ids(np.frombuffer(b"".join(tokens), "<u4"))
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([number], pa.int32()), held, lengths,
                                               pa.array([size], pa.int64()), pa.array([planes], pa.binary())], names)

        for batch in batches:
            for start in range(0, len(batch), 200):
                rows = batch.slice(start, 200)
                part = rows.column(2)[0].as_py()
                taken = 0
                encoded = [encoder.encode(t) + end for t in utf8(rows.column(1))]
                for i, t in enumerate(encoded):
                    tokens.append(t)
                    size += len(t) // 4
                    if size >= CHUNK_IDS:
                        ids.append(rows.column(0).slice(taken, i + 1 - taken))
                        yield chunk()
                        ids, tokens, size, number, taken = [], [], 0, number + 1, i + 1
                if taken < len(rows):
                    ids.append(rows.column(0).slice(taken))
        if tokens:
            yield chunk()

    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("chunk", T.IntegerType()),
        T.StructField("ids", T.ArrayType(source.schema["id"].dataType)), T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("n_tokens", T.LongType()), T.StructField("planes", T.BinaryType())])
    ordered.mapInArrow(chunks, schema).write.parquet(f"{path}/chunks")
    stored = docs.sparkSession.read.schema(schema).parquet(f"{path}/chunks").select("part", "chunk", "n_tokens")
    (running_totals(stored, ["part", "chunk"], "n_tokens")
     .select("part", "chunk", F.col("before").alias("start")).write.parquet(f"{path}/index"))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``id``, ``start`` (tokens before it) and ``tokens`` (little-endian 32-bit ids)."""
    stored = spark.read.parquet(f"{path}/chunks")
    placed = stored.join(spark.read.parquet(f"{path}/index"), ["part", "chunk"]).select("ids", "lengths", "planes", "start")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, lengths, planes, start = (batch.column(i)[row] for i in range(4))
                run, ends = unpack_ids(planes.as_py()).tobytes(), np.cumsum(lengths.values.to_numpy())
                starts = np.concatenate([[0], ends[:-1]])
                tokens = pa.array([run[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(starts + start.as_py()), tokens], ["id", "start", "tokens"])

    schema = T.StructType([T.StructField("id", stored.schema["ids"].dataType.elementType),
                           T.StructField("start", T.LongType()), T.StructField("tokens", T.BinaryType())])
    return placed.mapInArrow(documents, schema)
