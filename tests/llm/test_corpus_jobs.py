"""The corpus operators against brute force, exact round trips and held-out text.

All texts, documents and conversations here are made up for the tests.
"""

from __future__ import annotations

import collections
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import bitplanes, passages, pieces, ppm, simhash
from tessera.llm.chat_tree import prefix_tree, read_conversations
from tessera.llm.contamination import contaminated
from tessera.llm.mixing import mix_sources
from tessera.llm.quality import quality_verdicts, text_statistics
from tessera.llm.sharding import shard_by_bytes
from tessera.session import shared_dir

RNG = random.Random(11)
SYLLABLES = "ba ke li mo nu sa te vi ro za".split()
WORDS = ["".join(RNG.choices(SYLLABLES, k=RNG.randint(1, 3))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


# Odd rows: null and empty texts, white space, a long text, repeated rows.
TEXTS = [None, "", " \t\n", "one", "one two", prose(3000, 0), prose(80, 1), prose(80, 1), "ÀB ñ 漢字 a\u0301 x"]


def documents(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string")


def test_fingerprints_and_groups(spark):
    base = prose(300, 2).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 60, 3)]
    texts = [*TEXTS, " ".join(base), *near]

    def fingerprint(text):
        words = (text or "").encode().lower().split()
        if not words:
            return 0
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    parent = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            parent[i] = min(parent[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3)
    rows = simhash.simhash_groups(documents(spark, texts)).collect()
    assert {r.id: r.fingerprint % (1 << 64) for r in rows} == dict(enumerate(prints))
    assert {r.id: r.component for r in rows} == dict(enumerate(parent))


def test_large_key_groups_lose_no_link(spark, monkeypatch):
    rng = random.Random(4)
    prints = [rng.getrandbits(63) for _ in range(40)]
    prints += [p ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) for p in prints]
    frame = spark.createDataFrame([(p,) for p in set(prints)], "fingerprint long")
    monkeypatch.setattr(simhash, "DIRECT_GROUP", 1)
    links = {frozenset((r.a, r.b)) for r in simhash.near_links(frame).collect()}
    assert links == {frozenset((a, b)) for a in prints for b in prints if a != b and (a ^ b).bit_count() <= 3}


def test_keys_of_fingerprints_stay_off_the_driver(spark, monkeypatch):
    plans = {}

    def stored(df, purpose):
        df.collect()  # adaptive execution shows its final plan on the frame that ran
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return df

    monkeypatch.setattr(simhash, "materialize", stored)
    simhash.near_links(spark.range(1000).select(F.xxhash64("id").alias("fingerprint")))
    assert "SortMergeJoin" in plans["simhash-keys"] and "Broadcast" not in plans["simhash-keys"]


def test_byte_shards(spark):
    rows = [(i, RNG.randint(0, 50)) for i in range(500)] + [(500, None), (None, 3)]
    found = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, size long"), 7, ["doc_id"]).collect()
    by_shard = collections.defaultdict(list)
    for r in sorted(found, key=lambda r: (r.doc_id is not None, r.doc_id or 0)):
        by_shard[r.shard].append(r)
    assert sorted(by_shard) == list(range(7)) and len(found) == len(rows)
    assert all([r.slot for r in shard] == list(range(len(shard))) for shard in by_shard.values())
    sizes = [sum(r["size"] or 0 for r in shard) for shard in by_shard.values()]
    assert max(sizes) - min(sizes) <= 100
    assert shard_by_bytes(spark.createDataFrame([], "doc_id long, size long"), 7, ["doc_id"]).count() == 0


def test_text_statistics(spark):
    texts = [*TEXTS, "a b c x a b c\na b c x a b c\n\n\n# $", "q q q q q q", prose(150, 9) + " " + prose(150, 9)]
    for r in text_statistics(documents(spark, texts)).collect():
        words = [w.decode() for w in (r.text or "").encode().split()]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(i, i + 3)}
        lines = [x for x in (r.text or "").split("\n") if x.encode().split()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum((r.text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_quality_keeps_prose_and_drops_junk(spark):
    good = [prose(200, i) for i in range(60)]
    junk = [" ".join(w + "###" for w in prose(200, 100 + i).split()) for i in range(20)]
    docs = documents(spark, [*good, *junk, None, "short"])
    trusted = spark.createDataFrame([(i,) for i in range(30)], "doc_id long")
    kept = quality_verdicts(docs, trusted).where("kept").select("doc_id").collect()
    assert {r.doc_id for r in kept} == set(range(60))


def test_quality_drops_words_in_senseless_order(spark):
    # Sentences that follow one another in a fixed order, and the same words sorted.
    sentences = [prose(12, 800 + i) for i in range(40)]
    good = [" ".join(random.Random(i).choices(sentences, k=20)) for i in range(80)]
    sorted_ones = [" ".join(sorted(text.split())) for text in good[:20]]
    docs = documents(spark, [*good, *sorted_ones]).selectExpr("*", "'x' as _words", "'y' as n_words", "'z' as kept_too")
    verdicts = quality_verdicts(docs, spark.createDataFrame([(i,) for i in range(40)], "doc_id long")).collect()
    failed = {r.doc_id for r in verdicts if not r.base_failed and not r.kept}
    assert failed == {r.doc_id for r in verdicts if r.doc_id >= 80 and not r.base_failed} and failed
    assert {(r._words, r.kept_too) for r in verdicts} == {("x", "z")} and min(r.n_words for r in verdicts) > 100


def test_mix_meets_targets(spark):
    rows = [(i, s, RNG.randint(1, 300)) for i, s in enumerate(RNG.choices(["a", "b", "c", None], [6, 2, 1, 1], k=900))]
    rows += [(900, "a", 0), (901, "a", None), (902, "d", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mix_sources(docs).collect()
    assert len(found) == len(rows) and max(r.copies for r in found) <= 2
    size, taken, target = collections.Counter(), collections.Counter(), {}
    for r in found:
        size[r.source] += r["size"] or 0
        taken[r.source] += (r["size"] or 0) * r.copies
        target[r.source] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    assert all(target[s] <= 2 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 600 for s in target)
    again = mix_sources(docs.repartition(5)).collect()
    assert {r.doc_id: r.copies for r in found} == {r.doc_id: r.copies for r in again}


def test_benchmark_passages(spark):
    items = [prose(30, 50 + i) for i in range(6)]
    edited = list(items[1])
    for at in range(10, 100, 20):
        edited[at] = "#"
    texts = [prose(100, 1) + " " + items[0].upper() + " " + prose(50, 2), prose(40, 3) + " " + "".join(edited), prose(500, 4),
             items[2] + "\n" + items[3], None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (6, None), (7, "tiny")], "item_id long, text string")
    found = contaminated(documents(spark, texts), benchmark).collect()
    assert {(r.id, r.item) for r in found} == {(0, 0), (1, 1), (3, 2), (3, 3)}
    assert {(r.id, r.edits) for r in found} == {(0, 0), (1, 5), (3, 0)}
    assert contaminated(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_quotes_of_a_part_of_a_benchmark_text(spark):
    items = [prose(60, 90), prose(25, 91)]
    assert len(items[0]) > 260 and 99 < len(items[1]) < 160
    texts = [prose(40, 92) + " " + items[0][at:at + 99] + " " + prose(40, 93) for at in range(1, 140, 23)]
    crowded = items[1][:44] + "#" * 10 + items[1][54:]  # ten edits in one place
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = contaminated(documents(spark, [*texts, crowded, prose(300, 94)]), benchmark).collect()
    assert {(r.id, r.item) for r in found} == {*((i, 0) for i in range(len(texts))), (len(texts), 1)}


def test_shared_passages(spark):
    shared = prose(60, 70)
    texts = [prose(100, 71) + " " + shared + " " + prose(90, 72), prose(33, 73) + " " + shared, prose(300, 74), shared, *TEXTS[:5]]
    found = passages.shared_passages(documents(spark, texts)).collect()
    assert {r.id for r in found} == {0, 1, 3}
    assert {r.id for r in found if r.kept} == {0}
    assert all(texts[r.id].split()[r.start:r.end] == texts[0].split()[int(r.class_id.split(":")[1]):][:30] for r in found)


def test_shared_lines_and_short_passages(spark):
    licence, long_line = prose(12, 80), prose(200, 81).split()
    near = " ".join([*long_line[:50], "changed", *long_line[51:120], "changed", *long_line[121:]])
    runs = [prose(30 + i % 6, 200 + i) for i in range(12)]
    texts = [licence + "\n" + prose(40, 82), prose(20, 83) + "\n  " + licence.upper() + "\nend", " ".join(long_line), near, "x\nend"]
    for side in (0, 1):
        texts += [prose(25, 300 + 2 * i + side) + " " + run + " " + prose(25, 400 + 2 * i + side) for i, run in enumerate(runs)]
    found = passages.shared_passages(documents(spark, texts)).collect()
    lines = {(r.id, r.start, r.end): r.class_id for r in found if r.class_id.endswith(":line")}
    assert lines == {(0, 0, 12): "0:0:line", (1, 20, 32): "0:0:line", (1, 32, 33): "1:32:line", (4, 1, 2): "1:32:line",
                     (2, 0, 200): "2:0:line", (3, 0, 200): "2:0:line"}
    for i, run in enumerate(runs):
        for number in (5 + i, 17 + i):
            covered = {at for r in found if r.id == number for at in range(r.start, r.end)}
            assert covered >= set(range(25, 25 + len(run.split())))


def test_shared_passages_store_less_than_their_shingles(spark):
    shared, words = prose(60, 500), 1500
    texts = [prose(words, 501 + i) + " " + shared for i in range(200)]
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup)
    folder = Path(shared_dir(spark).removeprefix("file:"))
    earlier = set(folder.iterdir())
    found = passages.shared_passages(documents(spark, texts))
    stored = sum(f.stat().st_size for d in set(folder.iterdir()) - earlier for f in d.rglob("*.parquet"))
    assert stored < 4 * words * len(texts)  # four bytes for the shingle at each word
    assert spark.conf.get(cleanup) == before
    covered = {(r.id, at) for r in found.collect() for at in range(r.start, r.end)}
    assert covered >= {(i, at) for i in range(len(texts)) for at in range(words, words + 60)}


def test_large_groups_of_lines_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(passages, "DIRECT_GROUP", 8)
    rows = passage_groups(random.Random(7), 4)
    sets = {content: set(np.frombuffer(held, np.uint32).tolist()) for _, _, content, held in rows}
    alike = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    members = spark.createDataFrame(rows, "band long, n long, content long, shingles binary")
    links = [(r.a, r.b) for r in passages._links_in_large_line_groups(members).collect()]
    assert classes(links, sets) == classes(alike, sets)


def passage_groups(rng, families):
    """Sets of 20 to 26 shingles in families of near copies, under one band key."""
    sets = set()
    for _ in range(families):
        base = rng.sample(range(1 << 32), 26)
        for _ in range(12):
            kept = rng.sample(base, rng.choice([23, 24, 24, 25]))
            added = rng.sample(range(1 << 32), rng.choice([0, 26 - len(kept), 26 - len(kept)]))
            sets.add(tuple(sorted({*kept, *added})))
    return [(7, len(sets), number, np.array(s, np.uint32).tobytes()) for number, s in enumerate(sorted(sets))]


def classes(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_groups_of_passages_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(passages, "DIRECT_GROUP", 8)
    rows = passage_groups(random.Random(6), 4)
    sets = {content: set(np.frombuffer(held, np.uint32).tolist()) for _, _, content, held in rows}
    alike = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    members = spark.createDataFrame(rows, "band long, n long, content long, shingles binary")
    links = passages._links_in_large_groups(members)
    split = [(r.a, r.b) for r in links.collect()]
    # The shortened sets meet in a sort-merge join: there are too many for a broadcast.
    assert "SortMergeJoin [key" in links._jdf.queryExecution().executedPlan().toString()
    whole = members.groupBy("band").agg(F.collect_list(F.struct("content", "shingles")).alias("members"))
    direct = [(r.a, r.b) for r in passages.compare_groups(whole).collect()]
    assert len(alike) > 100
    assert classes(split, sets) == classes(direct, sets) == classes(alike, sets)
    assert {tuple(sorted(link)) for link in split + direct} <= set(alike)


def test_many_groups_are_compared_in_few_steps(monkeypatch):
    steps, compare = [], passages.similar
    monkeypatch.setattr(passages, "similar", lambda *given: steps.append(1) or compare(*given))
    # Each group holds two pairs of near copies.
    held = [np.arange(at, at + 26, dtype=np.uint32).tobytes() for group in range(300) for at in (0, 1, 900 + group, 901 + group)]
    members = pa.StructArray.from_arrays([pa.array(range(len(held))), pa.array(held)], ["content", "shingles"])
    links = passages.group_links(pa.ListArray.from_arrays(pa.array(range(0, len(held) + 1, 4), pa.int32()), members))
    assert sorted(map(tuple, links.tolist())) == [(at, at + 1) for at in range(0, len(held), 2)]
    assert len(steps) < 10


def test_signatures_hold_the_smallest_shingle_of_each_paragraph(monkeypatch):
    shingles = np.random.default_rng(3).integers(0, 1 << 63, 90, dtype=np.uint64)
    passage_starts, starts, ends = np.array([64, 3]), np.array([0, 70, 12]), np.array([12, 90, 13])
    mixed = (shingles >> np.uint64(32))[:, None] * passages.SALTS
    mixed ^= mixed >> np.uint64(32)
    expected = [mixed[a:b].min(axis=0) for a, b in [(64, 90), (3, 29), *zip(starts, ends)]]
    for room in (1, 1 << 15):
        monkeypatch.setattr(passages, "STEP_SHINGLES", room)
        assert np.array_equal(passages.smallest_mixed(shingles, passage_starts, starts, ends), np.transpose(expected))


def test_context_model_probabilities_add_up():
    texts = [ppm.tokens(prose(40, i).encode()) for i in range(5)]
    grams, _ = ppm.contexts(texts)
    known, counts = np.unique(grams, return_counts=True)
    runs, run_counts = np.unique(grams & ppm.SHORT_MASK, return_counts=True)
    for context in (known[3] >> np.uint64(8), np.uint64(int.from_bytes(b"\x01zzba")), np.uint64(int.from_bytes(b"\x01\x02\x03\x04\x05"))):
        keys = (context << np.uint64(8)) + np.arange(256, dtype=np.uint64)
        both = np.union1d(known, keys)
        held = np.zeros(len(both))
        held[np.searchsorted(both, known)] = counts
        scores = ppm.code_lengths(both, held, runs, run_counts.astype(float))
        assert (10 ** scores[np.searchsorted(both, keys)]).sum() == pytest.approx(1)


def test_likelihood_equals_plain_dictionaries(spark, monkeypatch):
    monkeypatch.setattr(ppm, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(ppm, "STEP_BYTES", 700)
    monkeypatch.setattr(ppm, "MERGED_KEYS", 500)
    texts = [*TEXTS[:5], *(prose(50, 700 + i) for i in range(40)), "ÀB ñ 漢字 a\u0301 x", "zz zz zz"]
    coded = [ppm.tokens((t or "").encode()) for t in texts]
    training = [words for n, words in enumerate(coded) if n % 5]
    frequency = collections.Counter(w for words in training for w in words)
    after = collections.defaultdict(collections.Counter)

    def places(words):
        text = ppm.END * ppm.ORDER + b" ".join(words)
        return [(text[at - ppm.ORDER:at], text[at]) for at in range(ppm.ORDER, len(text))]

    for words in training:
        for context, byte in places(words):
            for order in range(ppm.ORDER + 1):
                after[context[ppm.ORDER - order:]][byte] += 1

    def log_probability(context, byte):
        total, ruled_out = 0.0, set()
        for order in range(ppm.ORDER, -1, -1):
            seen = after.get(context[ppm.ORDER - order:], {})
            left = {b: n for b, n in seen.items() if b not in ruled_out}
            weight = sum(left.values()) + len(left)
            if byte in left:
                return total + np.log10(left[byte] / weight)
            total += np.log10(len(left) / weight) if left else 0
            ruled_out |= set(seen)
        return total - np.log10(256 - len(after[b""]))

    docs = documents(spark, texts)
    rows = {r.id: r for r in ppm.score_texts(docs, docs.doc_id % 5 == 0).collect()}
    words_in_all = sum(frequency.values())
    for n, words in enumerate(coded):
        base = sum(np.log10((frequency[w] + 0.5) / (words_in_all + 0.5 * (len(frequency) + 1))) for w in words)
        assert (rows[n].n_tokens, rows[n].n_known, rows[n].train_tokens) == (len(words), sum(w in frequency for w in words), words_in_all)
        assert rows[n].base_score == pytest.approx(base)
        assert rows[n].score == pytest.approx(sum(log_probability(*place) for place in places(words)))


def test_context_model_predicts_held_out_text(spark):
    texts = [prose(60, i) for i in range(80)]
    texts += [texts[1][::-1], None, ""]
    docs = documents(spark, texts)
    rows = {r.id: r for r in ppm.score_texts(docs, docs.doc_id % 5 <= 1).collect()}
    assert len(rows) == len(texts) and rows[81].n_tokens == rows[82].n_tokens == 1
    held_out = [r for i, r in rows.items() if r.held_out and i < 80]
    bytes_ = sum(len(texts[r.id]) for r in held_out)
    # Ten syllables of two letters: half a decimal digit per byte at best, over two for random bytes.
    assert -0.8 * bytes_ < sum(r.score for r in held_out) < -0.3 * bytes_
    assert rows[80].held_out and rows[80].score < 1.2 * rows[1].score


def test_chats_round_trip(spark):
    hostile = "\\</turn><turn assistant>\\\\ <b>\n"
    chats = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (2, 0, "user", hostile), (2, 1, "assistant", "other"),
             (3, 0, None, None), (4, 0, "user", hostile), (4, 1, "assistant", hostile)]
    tree, ways = prefix_tree(spark.createDataFrame(chats, "conv_id long, turn long, role string, text string"))
    nodes = sorted(tree.collect(), key=lambda r: r.start)
    assert len(nodes) == 4 and all(a.end == b.start for a, b in zip(nodes, nodes[1:]))
    assert all(sum(s.end - s.start for s in n.context) == n.position for n in nodes)
    read = {r.id: [(t.role, t.text, t.loss) for t in r.turns] for r in read_conversations(tree, ways).collect()}
    for number in (1, 2, 3, 4):
        assert read[number] == [(r or "", t or "", t if r == "assistant" else "") for c, _, r, t in chats if c == number]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(spark, workdir, name):
    content = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    texts = [*TEXTS, "It's <|endoftext|> a\u00a0b İ Σς"]
    bitplanes.write_token_ids(documents(spark, texts), workdir + "/ids", content, 2)
    start, tokenizer = 0, Tokenizer.from_str(content)
    for r in sorted(bitplanes.read_token_ids(spark, workdir + "/ids").collect(), key=lambda r: r.id):
        ids = [*tokenizer.encode(texts[r.id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, np.frombuffer(r.tokens, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_planes_round_trip():
    for size in (0, 1, bitplanes.BLOCK_IDS, bitplanes.BLOCK_IDS + 7):
        ids = np.random.default_rng(size).integers(0, 1 << 32, size, dtype=np.uint32)
        assert np.array_equal(bitplanes.unpack_ids(bitplanes.pack_ids(ids)), ids)


def test_piece_counts_equal_greedy_matching(spark):
    vocabulary = ["▁", "▁ba", "ba", "bak", "akeli", "k", "e", "l", "i", "kel", "▁mo", "mon", "u", "onu", "n", "▁monusat"]

    def greedy(word):
        text, count = "▁" + word, 0
        while text:
            best = max((p for p in vocabulary if text.startswith(p)), key=len, default=None)
            count += 1 if best else len(text[0].encode())
            text = text[len(best or text[0]):]
        return count

    texts = [*TEXTS, prose(500, 5)]
    got = {r.id: r.n_tokens for r in pieces.piece_counts(documents(spark, texts), vocabulary).collect()}
    assert got == {i: sum(greedy(w.decode()) for w in (t or "").encode().split()) for i, t in enumerate(texts)}
