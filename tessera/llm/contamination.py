"""Benchmark passages in training documents, found by approximate matching.

Benchmark texts are searched in segments.  If a segment of n characters occurs
in a document with at most k edits, then both share at least n + 1 - q(k + 1)
character q-grams, and these lie on diagonals (document position minus segment
position) within k of each other.  So shared q-grams are counted in overlapping
bands of diagonals, and only bands that reach this number are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.prefix import running_totals
from tessera.llm.words import utf8
from tessera.session import materialize

Q = 8

# Longer benchmark texts are searched in overlapping segments of these lengths, one every so many characters.
# The long ones stand more edits in one place; the short ones find quotes of a part, verbatim from 80 + 20 - 1 characters.
SEGMENTS = ((160, 80), (80, 20))
SEGMENT = max(length for length, _ in SEGMENTS)

# Edits allowed per character of a segment.
EDIT_RATE = 0.1

# Benchmark text searched in one pass over the documents; more takes more passes.
PASS_CHARS = 2_500_000

# Document text searched in one step; longer documents are searched in overlapping slices.
SLICE_CHARS = 1_000_000

SPREAD = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 20


def normal_form(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def qgrams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit code for every run of ``Q`` characters."""
    grams, length, factor = codes, 1, int(SPREAD)
    while length < Q:
        grams = grams[:-length] * np.uint64(factor) + grams[length:]
        factor, length = factor * factor % (1 << 64), 2 * length
    return grams


class SegmentIndex:
    """The q-grams of benchmark segments, with where they occur."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, self.codes, grams, segments, places, whole = [], [], [], [], [], []
        for number, text in items:
            codes = code_points(normal_form(text))
            whole.append(qgrams(codes) if len(codes) >= Q else np.zeros(0, np.uint64))
            spans = set()
            for length, step in SEGMENTS:
                last = max(0, len(codes) - length)
                spans |= {(start, min(start + length, len(codes))) for start in (*range(0, last, step), last)}
            for start, end in sorted(spans):
                segment = codes[start:end]
                if len(segment) < Q:
                    continue
                found = qgrams(segment)
                grams.append(found)
                segments.append(np.full(len(found), len(self.items)))
                places.append(np.arange(len(found)))
                self.items.append(number)
                self.codes.append(segment)
        self.lengths = np.array([len(c) for c in self.codes], dtype=np.int64)
        # As many edits as the rate allows and the q-gram bound can still tell from none in common.
        self.edits = np.minimum((self.lengths * EDIT_RATE).astype(np.int64), (self.lengths - Q) // Q)
        self.needed = self.lengths + 1 - Q * (self.edits + 1)
        grams = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(grams, kind="stable")
        self.segment = np.concatenate(segments)[order] if segments else np.zeros(0, np.int64)
        self.place = np.concatenate(places)[order] if places else np.zeros(0, np.int64)
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        # The same q-grams by their place in whole benchmark texts: far fewer than in overlapping segments.
        rows = np.searchsorted(self.grams, np.concatenate([*whole, np.zeros(0, np.uint64)]))
        order = np.argsort(rows, kind="stable")
        self.text = np.repeat(np.arange(len(whole)), [len(w) for w in whole])[order]
        self.text_place = np.concatenate([*map(np.arange, map(len, whole)), np.zeros(0, np.int64)])[order]
        self.text_count = np.bincount(rows, minlength=len(self.grams))
        self.text_first = np.cumsum(self.text_count) - self.text_count
        self.longest = max(map(len, whole), default=0)
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * SPREAD) >> np.uint64(64 - FILTER_BITS)

    def _gathered(self, at: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The q-grams that lie in a band with as many shared ones as any segment needs at least.

        Here a band belongs to a whole benchmark text and is as wide as the
        widest band of a segment, so it loses no q-gram of a match.
        """
        count = self.text_count[row]
        entry = np.repeat(self.text_first[row] - np.cumsum(count) + count, count) + np.arange(count.sum())
        band = (np.repeat(at, count) - self.text_place[entry] + self.longest) // (int(self.edits.max()) + 1) + 1
        keys = self.text[entry] << 40 | band
        found, which, shared = np.unique(keys, return_inverse=True, return_counts=True)
        # Each half band with its right and left neighbour.
        next_one = np.append(found[1:] == found[:-1] + 1, False)
        pair = shared + np.where(next_one, np.append(shared[1:], 0), 0)
        most = np.maximum(pair, np.where(np.insert(next_one[:-1], 0, False), np.insert(pair[:-1], 0, 0), 0))
        kept = np.zeros(len(at), dtype=bool)
        kept[np.repeat(np.arange(len(at)), count)[most[which] >= self.needed.min()]] = True
        return at[kept], row[kept]

    def regions(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segments and first diagonals of the bands that hold enough shared q-grams."""
        grams = qgrams(codes)
        at = np.flatnonzero(self.filter[self._slot(grams)])
        row = np.searchsorted(self.grams, grams[at])
        row[row == len(self.grams)] = 0
        same = self.grams[row] == grams[at]
        at, row = self._gathered(at[same], row[same])
        count = self.count[row]
        entry = np.repeat(self.first[row] - np.cumsum(count) + count, count) + np.arange(count.sum())
        segment = self.segment[entry]
        diagonal = np.repeat(at, count) - self.place[entry] + SEGMENT
        # Bands of 2(k+1) diagonals overlap by half, so k+1 neighbouring diagonals share one.
        half = self.edits[segment] + 1
        band = diagonal // half
        keys = np.concatenate([segment << 40 | band, segment << 40 | (band - 1)])
        keys, shared = np.unique(keys, return_counts=True)
        segment, band = keys >> 40, keys & ((1 << 40) - 1)
        enough = shared >= self.needed[segment]
        segment, band = segment[enough], band[enough]
        return segment, band * (self.edits[segment] + 1) - SEGMENT

    def align(self, codes: np.ndarray, segment: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
        """Fewest edits between each segment and a stretch of text along its band."""
        # Segments of one length go together, so that short ones aren't padded.
        order, edits = np.argsort(self.lengths[segment], kind="stable"), np.zeros(len(segment), dtype=np.int64)
        for i in range(0, len(order), 2000):
            part = order[i:i + 2000]
            edits[part] = self._align(codes, segment[part], diagonal[part])
        return edits

    def _align(self, codes: np.ndarray, segment: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
        lengths, spare = self.lengths[segment], int(self.edits[segment].max())
        # k edits touch at most k+1 neighbouring diagonals, and some band holds all of these.
        width, rows = 2 * (spare + 1), int(lengths.max())
        letters = np.zeros((len(segment), rows), dtype=np.uint32)
        for row, number in enumerate(segment):
            letters[row, :lengths[row]] = self.codes[number]
        place = diagonal[:, None] + np.arange(rows + width)
        text = np.where((place >= 0) & (place < len(codes)), codes[np.clip(place, 0, len(codes) - 1)], 0).astype(np.uint32)
        column = np.arange(width, dtype=np.int16)
        costs, best = np.zeros((len(segment), width), dtype=np.int16), np.zeros(len(segment), dtype=np.int64)
        for i in range(rows):
            # On a diagonal a letter is kept or replaced; to the left it is left out; along the row text is skipped.
            step = costs + (text[:, i:i + width] != letters[:, i:i + 1])
            np.minimum(step[:, :-1], costs[:, 1:] + 1, out=step[:, :-1])
            costs = np.minimum.accumulate(step - column, axis=1) + column
            ended = np.flatnonzero(lengths == i + 1)
            if len(ended):
                best[ended] = costs[ended].min(axis=1)
        return best

    def search(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """(text number, item, start, end, edits) of every segment found."""
        # Crossing from one text to the next costs more edits than any segment may have.
        gap = np.zeros(int(self.edits.max(initial=0)) + 1, np.uint64)
        codes = np.concatenate([part for text in texts for part in (code_points(text), gap)])
        if len(codes) < Q or not len(self.grams):
            return []
        segment, diagonal = self.regions(codes)
        if not len(segment):
            return []
        edits = self.align(codes, segment, diagonal)
        good = edits <= self.edits[segment]
        starts = np.cumsum([0, *(len(text) + len(gap) for text in texts)])
        found = []
        for number, first, cost in zip(segment[good], diagonal[good], edits[good]):
            middle = first + self.edits[number] + self.lengths[number] // 2
            text = int(np.searchsorted(starts, max(middle, 0), side="right")) - 1
            begin = max(0, int(first - starts[text]))
            found.append((text, self.items[number], begin, begin + int(self.lengths[number]), int(cost)))
        return found


def _passes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in parts that a worker can hold, each of at most ``PASS_CHARS`` characters and one text."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text is not null")
    placed = running_totals(items.withColumn("size", F.length("text").cast("long")), ["item", "text"], "size")
    placed = materialize(placed.withColumn("turn", F.floor(F.col("before") / PASS_CHARS)), "benchmark-passes")
    for (turn,) in placed.select("turn").distinct().orderBy("turn").collect():
        yield [(r.item, r.text) for r in placed.where(F.col("turn") == turn).collect()]


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold benchmark text: ``id``, ``item``, ``start``, ``end``, ``edits``.

    One row per document and benchmark item, with the longest stretch found, of
    several the one that needs the fewest edits, as character positions in the document's normal form (within
    a few characters).  Null texts and benchmark texts under ``Q`` characters
    match nothing; rows with equal ids are reported together.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    item_type = benchmark.schema[item_col].dataType
    schema = T.StructType([source.schema["id"], T.StructField("item", item_type), T.StructField("start", T.LongType()),
                           T.StructField("end", T.LongType()), T.StructField("edits", T.LongType())])
    overlap = 2 * SEGMENT
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _passes(benchmark, item_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(SegmentIndex(items))

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            def matches(ids, offsets, texts):
                hits = shared.value.search(texts)
                rows, item, start, end, edits = zip(*hits) if hits else [()] * 5
                moved = [offsets[r] for r in rows]
                return pa.RecordBatch.from_arrays(
                    [pa.array([ids[r] for r in rows], batch.schema.field(0).type),
                     pa.array(item, pa.int64() if isinstance(item_type, T.LongType) else None),
                     pa.array([a + b for a, b in zip(start, moved)], pa.int64()),
                     pa.array([a + b for a, b in zip(end, moved)], pa.int64()), pa.array(edits, pa.int64())],
                    schema.names)

            for batch in batches:
                ids, offsets, texts, size = [], [], [], 0
                for number, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                    text = normal_form(text.decode())
                    for at in range(0, max(1, len(text) - overlap), SLICE_CHARS):
                        ids.append(number)
                        offsets.append(at)
                        texts.append(text[at:at + SLICE_CHARS + overlap])
                        size += len(texts[-1])
                        if size >= SLICE_CHARS:
                            yield matches(ids, offsets, texts)
                            ids, offsets, texts, size = [], [], [], 0
                if texts:
                    yield matches(ids, offsets, texts)

        found = found.unionByName(source.mapInArrow(searched, schema))
    best = F.min(F.struct((F.col("start") - F.col("end")).alias("longest"), "edits", "start", "end"))
    return found.groupBy("id", "item").agg(best.alias("best")).select("id", "item", "best.start", "best.end", "best.edits")
