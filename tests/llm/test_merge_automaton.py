"""The merge automaton against merging by hand and against the tokenizer library.

All texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import struct
import tracemalloc
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tessera.llm.merge_automaton import Decoder, Encoder, MergeAutomaton, _coder, decode_tokens, encode_texts
from tessera.llm.word_split import RUN_BYTES, word_runs

# Letters of many scripts, marks that combine, odd spaces, control characters and special tokens.
SIGNS = ["a", "b", "e", "th", "ing", "A", "'", "'s", " ", "\n", "\x1c", "\x00", "é", "é", "́", "É", "ß", "Σ", "İ", "ı", "1", "12",
         ".", "...", "<|endoftext|>", "<|start", "漢", " ", "　", "😀", "’", "¼", "ʰ", "​", "_", "ﬁ"]


@pytest.fixture(scope="module")
def settings() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def merged(word: str, merges: list[tuple[str, str]]) -> list[str]:
    """Every merge applied in order, each from left to right."""
    tokens = list(word)
    for pair in merges:
        done = []
        for token in tokens:
            if done and (done[-1], token) == pair:
                done[-1] = "".join(pair)
            else:
                done.append(token)
        tokens = done
    return tokens


@pytest.mark.parametrize("merges", [
    [("a", "a"), ("aa", "aa"), ("a", "b"), ("aa", "b")],
    [("a", "b"), ("b", "a"), ("ab", "a"), ("ba", "ba"), ("ab", "ab")],
    [("b", "b"), ("a", "bb"), ("bb", "b"), ("abb", "a"), ("a", "a")],
])
def test_every_short_word_is_merged_as_by_hand(merges):
    vocabulary = {text: n for n, text in enumerate(["a", "b", *("".join(m) for m in merges)])}
    automaton = MergeAutomaton(vocabulary, merges)
    for length in range(1, 10):
        for word in map("".join, itertools.product("ab", repeat=length)):
            assert automaton.encode(word.encode()) == [vocabulary[t] for t in merged(word, merges)], word


def test_round_trip_equals_the_library(spark, settings):
    rng = random.Random(5)
    texts = [None, "", " \n", "word " * 3000, "x" * 5000, *("".join(rng.choices(SIGNS, k=rng.randint(1, 30))) for _ in range(1500))]
    ids = [None if n % 50 == 7 else n // 2 for n in range(len(texts))]
    rows = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id long, text string, tokens string")
    library = Tokenizer.from_str(settings)
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    encoded = encode_texts(rows, settings)
    order = lambda row: (row[0] is None, row[0] or 0, row[1])
    found = sorted(((r.id, bytes(r.tokens)) for r in encoded.collect()), key=order)
    assert found == sorted(((i, struct.pack(f"<{len(e)}I", *e)) for i, e in zip(ids, expected)), key=order)
    decoded = sorted(((r.id, r.text) for r in decode_tokens(encoded, settings).collect()), key=order)
    assert decoded == sorted(((i, library.decode(e, skip_special_tokens=False)) for i, e in zip(ids, expected)), key=order)


def test_an_encoder_stays_small(settings):
    rng = random.Random(7)
    words = [" ".join("".join(rng.choices("etaoinshrdlu", k=9)) for _ in range(500)).encode() for _ in range(60)]
    tracemalloc.start()
    try:
        encoder = Encoder(settings)
        start = tracemalloc.get_traced_memory()[0]
        for text in words:
            encoder.convert(text)
        used = tracemalloc.get_traced_memory()[0] - start
    finally:
        tracemalloc.stop()
    assert encoder.automaton.steps > 50_000
    assert used < 300 * encoder.automaton.steps


def test_a_decoding_worker_frees_its_encoder(settings):
    encoder = _coder(Encoder, settings)
    ids = encoder.convert(b"some words to remember")
    assert encoder.words and encoder.parts and encoder.automaton.readings
    assert _coder(Decoder, settings).convert(ids) == b"some</w> words</w> to</w> remember</w>"
    assert not (encoder.words or encoder.parts or encoder.automaton.readings)
    assert _coder(Encoder, settings).convert(b"some words to remember") == ids


def test_empty_table(spark, settings):
    assert decode_tokens(encode_texts(spark.createDataFrame([], "doc_id long, text string"), settings), settings).count() == 0


def test_long_texts_are_cut_between_words():
    text = b" ".join(b"w%d" % n for n in range(400_000)) + b" " + b"y" * (2 * RUN_BYTES) + b"\tend"
    runs = list(word_runs(text))
    assert len(runs) > 2 and [w for run in runs for w in run] == text.split()


def test_two_merges_for_one_token_are_refused():
    with pytest.raises(ValueError, match="two merges"):
        MergeAutomaton({"a": 0, "aa": 1, "aaa": 2}, [("a", "a"), ("aa", "a"), ("a", "aa")])
