"""Byte-pair encoding and decoding with an automaton over tokens.

The automaton accepts exactly the token sequences that the merges produce.  It
starts with one state per letter and an arc for every letter between any two of
them; a state stands for the token read last.  Each merge (u, v), in order, is
built in as a gadget:

- the state of u loses its arc for v;
- the new token uv gets a state with the arcs that the state of v had;
- every state with an arc for u gets an arc for uv.

Most pairs of tokens keep an arc, so a table of all arcs would have billions of
entries.  ``follows`` therefore finds an arc by going back through the gadgets
that made it.  Reading a word letter by letter, the possible last tokens form
the states of a deterministic automaton, whose transition table is filled as
words need it.  The last token at each letter, followed back from the end of
the word, gives the tokens: the labels of the arcs taken.
"""

from __future__ import annotations

import json
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.word_split import PreTokens, Remembered, byte_letters, word_runs
from tessera.llm.words import utf8

# Letters are bytes; the last byte of a word is a letter of its own.
LETTERS = 512
END = 256

START = -1

# A token and a node of the letter tree share an integer: the node has the lower bits.
NODE_BITS = 32
NODE = (1 << NODE_BITS) - 1

# Transitions, words and parts of words that a Python worker remembers, at most: some 100 MB.
# Any worker may come to hold an encoder, and an executor has two for each core.
REMEMBERED_STEPS = 300_000
REMEMBERED_WORDS = 200_000

# Rows that go through Python at a time.
ROWS = 500


class Reading(dict):
    """A state of the automaton over letters: its row of the transition table, filled on demand.

    ``possible`` holds the tokens that the next letters may belong to: the
    token before each, and how far it has been read.  There are many readings,
    so these pairs are packed into bytes, eight for each.
    """

    __slots__ = ("automaton", "id", "length", "possible")

    def __init__(self, automaton: MergeAutomaton, last: int, possible: bytes):
        super().__init__()
        self.automaton, self.possible = automaton, possible
        self.id, self.length = (START, 0) if last == START else (automaton.ids[last], automaton.lengths[last])

    def __missing__(self, letter: int) -> Reading:
        self[letter] = self.automaton.step(self.possible, letter)
        return self[letter]


class MergeAutomaton:
    """Encodes single pre-tokens under a list of merges.

    ``vocabulary`` maps token texts to ids, ``merges`` lists pairs of token
    texts in order, and ``suffix`` marks a token that ends a word.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        letters = byte_letters()
        self.end = END if suffix else 0
        texts = letters + [letter + suffix for letter in letters] if suffix else letters + [""] * END
        self.ids = [vocabulary.get(text, -1) for text in texts]
        spelled = [(n,) for n in range(LETTERS)]
        self.first, self.second = list(range(LETTERS)), list(range(LETTERS))
        state: dict[str, int | None] = {text: n for n, text in enumerate(texts) if text}
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            u, v, text = state[left], state[right], left + right
            if state.get(text) is not None:
                raise ValueError(f"two merges make the token {text!r}")
            # Earlier merges may leave nothing for this one: then no gadget is built.
            state[text] = None
            if u is None or v is None or not self.follows(u, v):
                continue
            state[text] = self.merged[u, v] = len(self.ids)
            self.ids.append(vocabulary[text])
            spelled.append(spelled[u] + spelled[v])
            self.first.append(u)
            self.second.append(v)
        self.lengths = array("i", map(len, spelled))
        self.child: dict[int, int] = {}
        self.token, self.inner = array("i", [START]), bytearray(1)
        for n, spelling in enumerate(spelled):
            node = 0
            for letter in spelling:
                key = node * LETTERS + letter
                if key not in self.child:
                    self.child[key] = len(self.token)
                    self.inner[node] = True
                    self.inner.append(False)
                    self.token.append(START)
                node = self.child[key]
            self.token[node] = n
        self.readings: dict[bytes | int, Reading] = {}
        self.forget()

    def forget(self) -> None:
        """Free the transition table, which is filled again as words need it."""
        # Readings lead to each other in circles, which would keep them in memory for long.
        for reading in self.readings.values():
            reading.clear()
        self.begin = Reading(self, START, array("q", [START << NODE_BITS]).tobytes())
        self.readings, self.steps = {}, 0

    def follows(self, a: int, b: int) -> bool:
        """Whether token ``b`` can come right after token ``a``: whether state ``a`` has an arc for it."""
        merges = len(self.ids)
        while True:
            if self.merged.get((a, b), merges) < merges:
                return False
            if a < LETTERS and b < LETTERS:
                return True
            if a > b:
                a, merges = self.second[a], a
            else:
                b, merges = self.first[b], b + 1

    def step(self, possible: bytes, letter: int) -> Reading:
        """Where reading stands after one more letter."""
        going, last = array("q"), START
        child, inner, tokens = self.child.get, self.inner, self.token
        for pair in memoryview(possible).cast("q"):
            node = child((pair & NODE) * LETTERS + letter)
            if node is not None:
                before = pair >> NODE_BITS
                if inner[node]:
                    going.append(before << NODE_BITS | node)
                # Only one token can be the last one.
                if last == START and (token := tokens[node]) != START and (before == START or self.follows(before, token)):
                    last = token
        going.append(last << NODE_BITS)
        # No token goes on after the last letter of a word.
        packed = b"" if letter >= END else going.tobytes()
        self.steps += 1
        key = packed or last
        if key not in self.readings:
            self.readings[key] = Reading(self, last, packed)
        return self.readings[key]

    def encode(self, word: bytes) -> list[int]:
        """The token ids of one pre-token."""
        if self.steps > REMEMBERED_STEPS:
            self.forget()
        state, seen = self.begin, []
        for letter in word[:-1]:
            state = state[letter]
            seen.append(state)
        state = state[word[-1] + self.end]
        found, at = [state.id], len(word) - state.length
        while at:
            state = seen[at - 1]
            found.append(state.id)
            at -= state.length
        return found[::-1]


class Encoder:
    """Encodes texts under a tokenizer file with byte-level merges."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        model = settings["model"]
        if model["type"] == "BPE":
            # Splitting needs no vocabulary, which the library would keep a second time.
            self.split = PreTokens(json.dumps(settings | {"model": model | {"vocab": {}, "merges": []}}))
        if model["type"] != "BPE" or not self.split.wordwise:
            raise ValueError("the tokenizer must use byte pairs and drop white space")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.byte = {letter: b for b, letter in enumerate(byte_letters())}
        self.parts = Remembered(REMEMBERED_WORDS, self._part)
        self.words = Remembered(REMEMBERED_WORDS, lambda word: self.parts.joined(self.split.split(word.decode())))

    def _part(self, part: str | int) -> bytes:
        if isinstance(part, int):
            return struct.pack("<I", part)
        ids = self.automaton.encode(part.encode() if part.isascii() else bytes(map(self.byte.__getitem__, part)))
        return struct.pack(f"<{len(ids)}I", *ids)

    def forget(self) -> None:
        """Free what texts have left in memory."""
        self.words.clear()
        self.parts.clear()
        self.automaton.forget()

    def convert(self, text: bytes) -> bytes:
        """The token ids of a UTF-8 text as little-endian 32-bit integers."""
        return b"".join(map(self.words.joined, word_runs(text)))


class Decoder:
    """Writes out the labels of token ids."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        if settings["decoder"] is not None:
            raise ValueError("only tokenizers without a decoder of their own are supported")
        named = settings["model"]["vocab"] | {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.labels = [b""] * (max(named.values()) + 1)
        for text, n in named.items():
            self.labels[n] = text.encode()

    def convert(self, tokens: bytes) -> bytes:
        """The labels of little-endian 32-bit ids, joined by spaces, as UTF-8."""
        return b" ".join(map(self.labels.__getitem__, np.frombuffer(tokens, "<u4").tolist()))


_coders: dict[tuple[type, int], Encoder | Decoder] = {}


def _coder(kind: type, tokenizer_json: str) -> Encoder | Decoder:
    """This process's coder for a tokenizer, kept between tasks.  While it decodes, encoders remember no texts."""
    key = kind, hash(tokenizer_json)
    if kind is Decoder:
        for coder in _coders.values():
            if isinstance(coder, Encoder):
                coder.forget()
    if key not in _coders:
        _coders[key] = kind(tokenizer_json)
    return _coders[key]


def _coded(rows: DataFrame, tokenizer_json: str, coder: type, name: str, kind: T.DataType) -> DataFrame:
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert_one = _coder(coder, tokenizer_json).convert
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                made = pa.array(map(convert_one, utf8(part.column(1))), pa.binary())
                made = made.cast(pa.string()) if kind == T.StringType() else made
                yield pa.RecordBatch.from_arrays([part.column(0), made], ["id", name])

    return rows.mapInArrow(convert, T.StructType([rows.schema[0], T.StructField(name, kind)]))


def encode_texts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``tokens`` (little-endian 32-bit ids) of every row.

    ``tokenizer_json`` is the content of a tokenizer file.  Null and empty
    texts have no tokens.  Every row is kept, also with a null or repeated id;
    other columns are not looked at.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return _coded(rows, tokenizer_json, Encoder, "tokens", T.BinaryType())


def decode_tokens(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``id`` and ``text`` of every row of :func:`encode_texts`; no tokens give an empty text."""
    return _coded(encoded.select("id", "tokens"), tokenizer_json, Decoder, "text", T.StringType())
