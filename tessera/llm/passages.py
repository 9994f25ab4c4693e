"""Passages that several documents share, word for word or nearly so.

Two kinds of paragraphs are compared.  Natural ones are the lines of a text,
each taken whole, however short or long.  For passages that cross lines or are
part of one, a text is also cut into overlapping paragraphs of ``PARAGRAPH``
words.  Where these begin depends on the words only: at the five-word shingle
with the smallest hash among ``NEARBY`` neighbours.  Those whose first shingle
occurs once in the corpus are dropped early.

Paragraphs get MinHash signatures of all their shingles.  Those that agree in a
band are compared by exact Jaccard similarity, and similar ones form classes.

A passage of ``PARAGRAPH`` words or more that stands word for word in two
documents is always found, and covered to its ends: the paragraphs at which it
begins and ends are added wherever they are (see :func:`_passage_ends`).

A text that very many documents share with small changes puts very many
paragraphs under one band key.  Such a group is split without losing a link:
see :func:`_links_in_large_groups` and :func:`_links_in_large_line_groups`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import utf8
from tessera.operators.components import connected_components
from tessera.session import materialize, shuffle_files_removed, stored_for_now

PARAGRAPH = 30
NEARBY = 21
SHINGLE = 5
SIMILAR = 0.8

# Two paragraphs of similarity 0.8 agree in one of 8 bands of 3 values with probability 0.997.
BANDS, ROWS = 8, 3

# Shingles of a paragraph that repeats none.
FULL = PARAGRAPH - SHINGLE + 1

# Paragraphs under one band key that are compared in one step; larger groups are split.
DIRECT_GROUP = 1024

# Bytes of shingles in groups that are compared in one vectorised step.
STEP_BYTES = 1 << 20

# Mixed shingles computed in one vectorised step; so many fit a processor's cache.
STEP_SHINGLES = 1 << 15

MIX = np.uint64(0x9E3779B97F4A7C15)
SALTS = np.random.default_rng(5).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """A hash for every run of ``SHINGLE`` words."""
    count = len(words) - SHINGLE + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(SHINGLE):
        total ^= hashes[i:i + count]
        total *= MIX
        total ^= total >> np.uint64(29)
    return total


def smallest_nearby(shingles: np.ndarray, nearby: int) -> np.ndarray:
    """Positions of the smallest shingle among any ``nearby`` neighbours, the first one if it repeats."""
    lowest = over_runs(shingles, nearby, np.minimum)
    edge = np.zeros(nearby - 1, np.uint64)
    found = np.flatnonzero(over_runs(np.concatenate([edge, lowest, edge]), nearby, np.maximum) == shingles)
    ordered = np.sort(shingles[found])
    if not (ordered[1:] == ordered[:-1]).any():
        return found
    windows = np.lib.stride_tricks.sliding_window_view(shingles, nearby)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def anchors(shingles: np.ndarray) -> np.ndarray:
    """Positions of the smallest shingle among any ``NEARBY`` neighbours, and among all places where a short text has paragraphs."""
    count = len(shingles) + SHINGLE - PARAGRAPH
    if count < 1:
        return np.zeros(0, np.int64)
    found = smallest_nearby(shingles, NEARBY)
    return found if count >= NEARBY else np.union1d(found, shingles[:count].argmin())


def over_runs(values: np.ndarray, length: int, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``combine`` over every run of ``length`` values in a row, in steps that double the run; runs may overlap in the last one."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values, width = combine(values[..., :-step], values[..., step:]), width + step
    return values


def passage_keys(shingles: np.ndarray) -> np.ndarray:
    """A hash for every run of ``PARAGRAPH`` words."""
    return over_runs(shingles, FULL, lambda a, b: (a ^ a >> np.uint64(29)) * MIX + b)


def shared_everywhere(shingles: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Starts of the runs of ``PARAGRAPH`` words in which each smallest shingle is one of ``repeated``.

    What is smallest among ``NEARBY`` neighbours inside a run doesn't depend on
    the words around it, so no run that occurs elsewhere too is left out.
    """
    smallest = over_runs(shingles, NEARBY, np.minimum)
    return np.flatnonzero(over_runs(among(smallest, np.sort(repeated)), FULL - NEARBY + 1, np.logical_and))


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value is one of the ``ordered`` ones, of which there is at least one."""
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def line_content(words: list[bytes]) -> int:
    """A hash of a line's words; it differs from that of a passage of the same words."""
    return xxhash.xxh3_64_intdigest(b" ".join(words), 1) - (1 << 63)


def words_and_lines(text: bytes) -> tuple[list[bytes], list[tuple[int, int, int]]]:
    """The words of a text, and start, end and content of each line with words."""
    words, found = [], []
    for line in text.split(b"\n"):
        held = line.split()
        if held:
            found.append((len(words), len(words) + len(held), line_content(held)))
            words += held
    return words, found


def paragraph_shingles(shingles: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """The distinct shingles of each paragraph, in order; 32 bits of a hash tell these few apart."""
    sets = np.sort((shingles[starts[:, None] + np.arange(FULL)] >> np.uint64(32)).astype(np.uint32), axis=1)
    repeats = (sets[:, 1:] == sets[:, :-1]).any(axis=1)
    return [(distinct(held) if repeated else held).tobytes() for held, repeated in zip(sets, repeats)]


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; on short arrays several times faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])]


def smallest_mixed(shingles: np.ndarray, passages: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row for each value of a MinHash signature, with a column for each passage and then for each line of a text.

    Passages are given by their starts, lines by the starts and ends of their shingles.
    """
    short = np.append(shingles >> np.uint64(32), np.uint64(0))  # a line may end where the shingles do
    borders, rows = np.stack([starts, ends], axis=1).reshape(-1), []
    step = max(1, STEP_SHINGLES // len(short))
    for at in range(0, len(SALTS), step):
        mixed = short * SALTS[at:at + step, None]
        mixed ^= mixed >> np.uint64(32)
        found = [over_runs(mixed, FULL, np.minimum)[:, passages]] if len(passages) else []
        found += [np.minimum.reduceat(mixed, borders, axis=1)[:, ::2]] if len(borders) else []
        rows.append(np.concatenate(found, axis=1))
    return np.concatenate(rows)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """A row of keys per band, for signatures that are columns."""
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], signatures.shape[1], axis=1)
    for number, values in enumerate(signatures):
        keys[number // ROWS] = (keys[number // ROWS] ^ values) * MIX
    return keys.view(np.int64)


def flat_sets(held: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all sets in one row, and where each set begins."""
    sizes = np.fromiter(map(len, held), np.int64, len(held)) // 4
    return np.frombuffer(b"".join(held), np.uint32).astype(np.uint64), np.cumsum(sizes) - sizes


def shingle_table(held: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sets of shingles as rows of a table, and their sizes; unused places hold what no shingle equals."""
    sizes = np.fromiter(map(len, held), np.int64, len(held)) // 4
    table = np.tile(np.arange(FULL, dtype=np.uint64) | np.uint64(1 << 32), (len(held), 1))
    table[np.arange(FULL) < sizes[:, None]] = np.frombuffer(b"".join(held), np.uint32)
    return table, sizes


def similar(shingles: np.ndarray, places: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the Jaccard similarity of sets ``a`` and ``b`` is at least ``SIMILAR``; equal entries of ``a`` follow each other.

    ``shingles`` holds all sets in one row, each in order, and ``places`` where they begin and the last one ends.
    """
    sizes = np.diff(places)
    new = np.append(True, a[1:] != a[:-1])

    def numbered(sets: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shingles of some sets, each with a number before it, and where the sets begin."""
        starts = np.cumsum(sizes[sets]) - sizes[sets]
        at = np.arange(sizes[sets].sum()) + np.repeat(places[sets] - starts, sizes[sets])
        return shingles[at] | np.repeat(numbers.astype(np.uint64) << np.uint64(32), sizes[sets]), starts

    # With these numbers, a shingle of ``b`` is only found in its own ``a``.
    ordered, _ = numbered(a[new], np.arange(new.sum()))
    searched, starts = numbered(b, np.cumsum(new) - 1)
    shared = np.add.reduceat(among(searched, ordered), starts, dtype=np.int64)
    return shared >= SIMILAR * (sizes[a] + sizes[b] - shared)


def group_links(groups: pa.ListArray) -> np.ndarray:
    """Pairs of ``content`` that connect the similar members of each group, as few as spanning trees need.

    In each round one member of every group is compared with those not yet
    reached: a reached one if there is any, else the first.
    """
    members, lengths = groups.flatten(), groups.value_lengths().to_numpy(zero_copy_only=False)
    shingles, places = flat_sets(members.field("shingles").to_pylist())
    places = np.append(places, len(shingles))
    group, rows = np.repeat(np.arange(len(lengths)), lengths), np.arange(len(members))
    reached, links = np.zeros(len(rows), bool), [np.zeros((0, 2), np.int64)]
    while len(rows):
        starts = np.flatnonzero(np.append(True, group[rows[1:]] != group[rows[:-1]]))
        sizes = np.diff(np.append(starts, len(rows)))
        chosen = np.repeat(np.minimum.reduceat(np.where(reached[rows], rows, rows + len(members)), starts) % len(members), sizes)
        reached[chosen] = True
        a, b = chosen[~reached[rows]], rows[~reached[rows]]
        if not len(b):
            break
        found = similar(shingles, places, a, b)
        links.append(np.stack([a[found], b[found]], axis=1))
        reached[b[found]] = True
        unfinished = np.repeat(np.logical_or.reduceat(~reached[rows], starts), sizes)
        rows = rows[unfinished & (rows != chosen)]
    return members.field("content").to_numpy()[np.concatenate(links)]


def compare_groups(groups: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between similar paragraphs of each row's ``members``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column(0)
            sizes = pc.binary_length(held.flatten().field("shingles")).to_numpy(zero_copy_only=False).astype(np.int64)
            step = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(held.value_lengths()))[:-1]] // STEP_BYTES
            borders = [0, *np.flatnonzero(np.diff(step)) + 1, len(held)]
            for start, end in pairwise(borders):
                pairs = group_links(held.slice(start, end - start))
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return groups.select("members").mapInArrow(compare, "a long, b long")


def shortened_keys(table: np.ndarray) -> np.ndarray:
    """A row of keys per full set: one for every choice of two shingles to leave out."""
    mixed = (table + np.uint64(1)) * MIX
    mixed = (mixed ^ mixed >> np.uint64(32)) * MIX
    a, b = np.triu_indices(FULL, 1)
    return mixed.sum(axis=1, dtype=np.uint64)[:, None] - mixed[:, a] - mixed[:, b]


def _links_in_large_groups(members: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` for groups too large for one step: rows of ``band``, ``n``, ``content`` and ``shingles``.

    Two paragraphs of ``FULL`` (26) different shingles are similar exactly if
    they share 24, that is, if they are equal once each leaves out two.  So an
    equality join over the shortened sets finds all their links, and each set
    is linked to the smallest one only.  Paragraphs that repeat a shingle are
    few; they are compared with the whole group, block by block.
    """
    repetitive = F.octet_length("shingles") < 4 * FULL

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = shortened_keys(shingle_table(batch.column(1).to_pylist())[0])
            rows = np.repeat(np.arange(len(keys)), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)), batch.column(0).take(pa.array(rows))],
                                             ["key", "content"])

    keyed = (members.where(~repetitive).select("content", "shingles").dropDuplicates(["content"])
             .mapInArrow(shorten, "key long, content long"))
    smallest = materialize(keyed.groupBy("key").agg(F.min("content").alias("a"), F.max("content").alias("last"))
                           .where("a < last").select("key", "a"), "passage-shortened")
    # Spark's estimate doesn't know that each set has 325 keys, so it would send them all through the driver.
    links = keyed.hint("merge").join(smallest, "key").where("a < content").select("a", F.col("content").alias("b")).distinct()

    return links.unionByName(compare_groups(_blocks(members, repetitive)))


def _blocks(members: DataFrame, chosen: Column) -> DataFrame:
    """Groups ``members`` of bounded size in which the ``chosen`` paragraphs of each band meet all others."""
    repeating = members.groupBy("band").agg(F.count_if(chosen).alias("few")).where("few > 0")
    blocks, few_blocks = (F.ceil(F.col(size) / DIRECT_GROUP) for size in ("n", "few"))
    number = F.xxhash64("content")
    member = F.struct("content", "shingles").alias("member")
    placed = members.join(repeating, "band")
    few = placed.where(chosen).select("band", F.pmod(number, few_blocks).alias("few_block"),
                                      F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), member)
    everyone = placed.select("band", F.explode(F.sequence(F.lit(0).cast("long"), few_blocks - 1)).alias("few_block"),
                             F.pmod(number, blocks).alias("block"), member)
    return few.unionByName(everyone).groupBy("band", "few_block", "block").agg(F.collect_set("member").alias("members"))


def _links_in_large_line_groups(members: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` for groups of lines too large for one step.

    Most lines of such a group are like its first one, which connects them.
    The others are compared with the whole group, block by block.
    """
    firsts = members.groupBy("band").agg(F.min(F.struct("content", "shingles")).alias("first"))
    paired = members.join(firsts, "band").select("band", "n", "content", "shingles", F.col("first.content").alias("a"),
                                                 F.col("first.shingles").alias("others"))

    def liken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, places = flat_sets(batch.column(3).to_pylist() + batch.column(5).to_pylist())
            own = np.arange(batch.num_rows)
            near = similar(shingles, np.append(places, len(shingles)), own, own + len(own)) if len(own) else own.astype(bool)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(near)],
                                             ["band", "n", "content", "shingles", "a", "near"])

    likened = materialize(paired.mapInArrow(liken, "band long, n long, content long, shingles binary, a long, near boolean"),
                          "passage-lines")
    return (likened.where("near").select("a", F.col("content").alias("b"))
            .unionByName(compare_groups(_blocks(likened, ~F.col("near")))))


def deal_out(buckets: int, keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """A row for each bucket of keys, with the bytes of the keys and of the other columns."""
    dealt = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(dealt, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(dealt[order])) + 1) if len(order) else []
    columns = {"keys": keys, **columns}
    return pa.RecordBatch.from_arrays(
        [pa.array([int(dealt[p[0]]) for p in parts], pa.int32()),
         *(pa.array([column[p].tobytes() for p in parts], pa.binary()) for column in columns.values())], ["bucket", *columns])


def _repeated_starts(docs: DataFrame) -> DataFrame:
    """``id`` and ``starts`` of the anchors whose shingle is an anchor elsewhere too."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, starts = [np.zeros(0, np.uint64)], [], []
            for number, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                shingles = shingle_hashes(text.lower().split())
                found = anchors(shingles)
                keys.append(shingles[found])
                ids.append(np.full(len(found), number))
                starts.append(found)
            keys, ids, starts = np.concatenate(keys), np.concatenate([[], *ids]).astype(np.int64), np.concatenate([[], *starts]).astype(np.int32)
            yield deal_out(buckets, keys, ids=ids, starts=starts)

    def meet(table: pa.Table) -> pa.Table:
        keys, ids, starts = (np.frombuffer(b"".join(table[name].to_pylist()), kind)
                             for name, kind in (("keys", np.uint64), ("ids", np.int64), ("starts", np.int32)))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
        return pa.table({"id": ids[again], "start": starts[again]})

    packed = docs.mapInArrow(deal, "bucket int, keys binary, ids binary, starts binary")
    return (packed.groupBy("bucket").applyInArrow(meet, "id long, start int")
            .groupBy("id").agg(F.collect_set("start").alias("starts")))


def _passage_ends(packed: DataFrame) -> DataFrame:
    """The first and last ``PARAGRAPH`` words of each passage that several documents share word for word.

    ``packed`` holds runs of words by hash, with the shingles ``before`` and
    ``after`` them.  A run that several documents hold begins a shared passage
    where the words before it differ, and ends one where those after it do.
    """

    def meet(table: pa.Table) -> pa.Table:
        keys, ids, starts, before, after = (
            np.frombuffer(b"".join(table[name].to_pylist()), kind)
            for name, kind in (("keys", np.uint64), ("ids", np.int64), ("starts", np.int32), ("before", np.uint32), ("after", np.uint32)))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))

        def range_of(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return np.minimum.reduceat(column[order], first), np.maximum.reduceat(column[order], first)

        (low, high), (least, most), (least_after, most_after) = map(range_of, (ids, before, after))
        ends = (low < high) & ((least < most) | (least == 0) | (least_after < most_after) | (least_after == 0))
        chosen = np.repeat(ends, np.diff(np.append(first, len(keys)))) & (starts[order] >= 0)
        return pa.table({"id": ids[order][chosen], "start": starts[order][chosen], "content": keys[chosen].view(np.int64)})

    return packed.groupBy("bucket").applyInArrow(meet, "id long, start int, content long")


def _paragraphs(source: DataFrame) -> DataFrame:
    """``id``, ``start``, ``end``, ``content``, ``line`` and ``compared`` of all paragraphs.

    Paragraphs of equal content are copies.  Those that aren't ``compared`` are
    not searched for similar ones.
    """
    buckets = int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_schema = pa.schema([("id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("content", pa.int64()), ("line", pa.bool_())])
    runs_schema = pa.schema([("bucket", pa.int32()), *((name, pa.binary()) for name in ("keys", "ids", "starts", "before", "after"))])

    def both(batch: pa.RecordBatch) -> pa.RecordBatch:
        """The batch with nulls in the columns of the other kind."""
        columns = [*rows_schema, *runs_schema]
        return pa.RecordBatch.from_arrays([batch.column(c.name) if c.name in batch.schema.names else pa.nulls(batch.num_rows, c.type)
                                           for c in columns], [c.name for c in columns])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, passages, runs = [], [], []
            for number, text, found in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2).to_pylist()):
                words, lines = words_and_lines(text.lower())
                whole += [(number, *line, True) for line in lines]
                if not found:
                    continue
                shingles = shingle_hashes(words)
                found = np.sort(np.array(found, np.int64))
                found = found[found < len(shingles)]  # rows that share an id share their starts
                if not len(found) or len(shingles) < FULL:
                    continue
                keys, repeated = passage_keys(shingles), shingles[found]
                found = found[found < len(keys)]
                passages.append((np.full(len(found), number), found, keys[found]))
                at = shared_everywhere(shingles, repeated)
                around = np.concatenate([[0], (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1), [0]]).astype(np.uint32)
                # Paragraphs listed above are marked by a negative start.
                listed = np.zeros(len(keys), bool)
                listed[found] = True
                runs.append((keys[at], np.full(len(at), number), np.where(listed[at], ~at, at).astype(np.int32),
                             around[at], around[at + FULL + 1]))
            columns = list(zip(*whole)) or [()] * len(rows_schema)
            yield both(pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, rows_schema)], schema=rows_schema))
            if runs:
                ids, starts, contents = map(np.concatenate, zip(*passages))
                columns = ids, starts, starts + PARAGRAPH, contents.view(np.int64), np.zeros(len(ids), bool)
                yield both(pa.RecordBatch.from_arrays([pa.array(c.astype(f.type.to_pandas_dtype())) for c, f in zip(columns, rows_schema)],
                                                      schema=rows_schema))
                keys, ids, places, before, after = map(np.concatenate, zip(*runs))
                yield both(deal_out(buckets, keys, ids=ids, starts=places, before=before, after=after))

    starts = materialize(_repeated_starts(source), "passage-starts")
    described = source.join(starts, "id", "left").mapInArrow(
        describe, "id long, start int, end int, content long, line boolean, "
                  "bucket int, keys binary, ids binary, starts binary, before binary, after binary")
    # The runs of words take most of the room and are only needed here.
    with stored_for_now(described, "passage-runs") as stored:
        ends = _passage_ends(stored.where("bucket is not null").select(*runs_schema.names))
        long_enough = ~F.col("line") | (F.col("end") - F.col("start") >= SHINGLE)
        return materialize(stored.where("bucket is null").select(*rows_schema.names, long_enough.alias("compared")).unionByName(
            ends.select("id", "start", (F.col("start") + PARAGRAPH).alias("end"), "content",
                        F.lit(False).alias("line"), F.lit(False).alias("compared"))), "passage-paragraphs")


def _texts_with(source: DataFrame, contents: DataFrame) -> DataFrame:
    """``text``, and the ``places`` of those contents of which it is the ``first`` text."""
    places = contents.groupBy(F.col("first.id").alias("id")).agg(
        F.collect_list(F.struct("first.start", "first.end", "content", "line")).alias("places"))
    return source.join(places, "id").select("text", "places")


def read_places(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text its shingles, the starts of its passages, the starts and ends of the shingles of its lines, and all their contents."""
    places = batch.column(1)
    lengths = places.value_lengths().to_numpy(zero_copy_only=False)
    start, end, content, line = (places.flatten().field(name).to_numpy(zero_copy_only=False) for name in ("start", "end", "content", "line"))
    for text, last, length in zip(utf8(batch.column(0)), np.cumsum(lengths), lengths):
        words = text.lower().split()
        shingles, own = shingle_hashes(words), np.arange(last - length, last)
        own = own[end[own] <= len(words)]  # another text may share the id
        passages = own[~line[own]]
        if len(passages):
            passages = passages[passage_keys(shingles)[start[passages]].view(np.int64) == content[passages]]
        whole = np.array([at for at in own[line[own]].tolist() if line_content(words[start[at]:end[at]]) == content[at]], np.int64)
        if len(passages) or len(whole):
            yield shingles, start[passages], start[whole], end[whole] - SHINGLE + 1, content[np.concatenate([passages, whole])]


def _shingles(source: DataFrame, contents: DataFrame) -> DataFrame:
    """``content``, ``shingles`` and ``line`` of some contents, read from the texts.

    Shingles take more room than the texts, so they are not stored for all paragraphs.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, for_lines, sets = [], [], []
            for shingles, passages, starts, ends, content in read_places(batch):
                found.append(content)
                for_lines.append(np.arange(len(content)) >= len(passages))
                sets += paragraph_shingles(shingles, passages) if len(passages) else []
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                sets += [distinct(short[start:end]).tobytes() for start, end in zip(starts, ends)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(sets, pa.binary()), pa.array(np.concatenate(for_lines))],
                                                 ["content", "shingles", "line"])

    return _texts_with(source, contents).mapInArrow(read, "content long, shingles binary, line boolean")


def _bands(source: DataFrame, contents: DataFrame) -> DataFrame:
    """``band`` and ``content``: the keys under which similar contents meet, read from the texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, for_lines, signatures = [], [], []
            for shingles, passages, starts, ends, content in read_places(batch):
                found.append(content)
                for_lines.append(np.arange(len(content)) >= len(passages))
                signatures.append(smallest_mixed(shingles, passages, starts, ends))
            if found:
                # Lines have band keys of their own.
                keys = band_keys(np.concatenate(signatures, axis=1)) ^ np.concatenate(for_lines)
                yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1)), pa.array(np.tile(np.concatenate(found), BANDS))], ["band", "content"])

    return _texts_with(source, contents).mapInArrow(read, "band long, content long")


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Paragraphs that several documents share: ``id``, ``start``, ``end``, ``class_id``, ``copies``, ``kept``.

    ``start`` and ``end`` are word positions.  Paragraphs are the lines of a
    text and stretches of ``PARAGRAPH`` words; the two form classes of their
    own, and a ``class_id`` of lines ends in ``:line``.  Paragraphs of one class
    are linked by similarity of at least ``SIMILAR``, directly or through
    others, and ``copies`` counts them.  ``kept`` marks the first of a class by
    id and start; the others can be removed.  Ids are integers; rows without id
    or text have no paragraphs.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    with shuffle_files_removed(docs.sparkSession):
        paragraphs = _paragraphs(source)
        contents = materialize(paragraphs.groupBy("content").agg(
            F.min(F.struct("id", "start", "end")).alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("copies"),
            F.bool_or("line").alias("line"), F.bool_or("compared").alias("compared")), "passage-contents")
        labelled = _labelled(contents, connected_components(_similar_contents(source, contents.where("compared"))))
    return (paragraphs.select("id", "start", "end", "content", "line").join(labelled, "content")
            .select("id", "start", "end",
                    F.concat_ws(":", "first.id", "first.start", F.when(F.col("line"), "line")).alias("class_id"), "copies",
                    (F.struct("id", "start") == F.col("first")).alias("kept")))


def _similar_contents(source: DataFrame, contents: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar contents."""
    # Most paragraphs are alone in their bands; only the others are stored, and read again for their shingles.
    company_size = F.count(F.lit(1)).over(Window.partitionBy("band"))
    banded = materialize(_bands(source, contents).withColumn("n", company_size).where("n > 1").drop("n"), "passage-bands")
    # Paragraphs that meet in several bands with the same company are compared once.
    company = [F.count(F.lit(1)).alias("n"), F.min("content").alias("low"), F.max("content").alias("high"),
               F.bit_xor("content").alias("mixed")]
    shared = (banded.groupBy("band").agg(*company)
              .groupBy("n", "low", "high", "mixed").agg(F.min("band").alias("band")).select("band", "n"))
    accompanied = contents.join(banded.select("content").distinct(), "content", "left_semi")
    with stored_for_now(_shingles(source, accompanied), "passage-shingles") as shingles:
        met = materialize(banded.join(shared, "band").join(shingles, "content"), "passage-met")
    groups = met.where(F.col("n") <= DIRECT_GROUP).groupBy("band", "line").agg(F.collect_list(F.struct("content", "shingles")).alias("members"))
    large = met.where(F.col("n") > DIRECT_GROUP)
    return (compare_groups(groups).unionByName(_links_in_large_groups(large.where(~F.col("line"))))
            .unionByName(_links_in_large_line_groups(large.where("line"))))


def _labelled(contents: DataFrame, roots: DataFrame) -> DataFrame:
    """``content``, with ``first`` and ``copies`` of its class, where several documents hold the class."""
    contents = contents.select("content", F.struct("first.id", "first.start").alias("first"), "last", "copies")
    roots = materialize(roots, "passage-roots")
    linked = materialize(contents.join(roots, F.col("content") == F.col("node")).drop("node"), "passage-linked")
    classes = linked.groupBy("root").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("copies").alias("copies"))
    # Most contents are linked to no other and stand in one document, so they need no grouping.
    alone = contents.where("first.id < last").join(roots, F.col("content") == F.col("node"), "left_anti")
    return materialize(linked.select("content", "root").join(classes.where("first.id < last"), "root").select("content", "first", "copies")
                       .unionByName(alone.select("content", "first", "copies")), "passage-labels")
