"""Cutting texts into the pre-tokens of a tokenizer file, and remembering what words gave."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import islice

import regex
from tokenizers import Tokenizer

# The split pattern of lower-case word tokenizers, as their files state it.
# Nothing that it matches holds white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Pre-tokenizers that always cut at white space and drop it.
WORDWISE = {"Whitespace", "WhitespaceSplit", "BertPreTokenizer"}

# Visible characters for which Unicode's composed form and lower case need no context.
PLAIN = re.compile("[!-~¡-įı-ɏ]*")

# Bytes of a text that are split into words at a time.
RUN_BYTES = 1 << 20

GAP = re.compile(rb"[\x20\x09-\x0D]")


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


def word_runs(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, in lists from about a megabyte each."""
    start = 0
    while len(text) - start > RUN_BYTES:
        gap = GAP.search(text, start + RUN_BYTES)
        if not gap:
            break
        yield text[start:gap.start()].split()
        start = gap.end()
    yield text[start:].split() if start else text.split()


class Remembered(dict):
    """What ``make`` gives for each key, computed once.  When full, it forgets the older half."""

    def __init__(self, most: int, make: Callable):
        super().__init__()
        self.most, self.make = most, make

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value

    def joined(self, keys: list) -> bytes:
        """The values of the keys, one after the other."""
        if len(self) > self.most:
            for key in list(islice(self, len(self) // 2)):
                del self[key]
        return b"".join(map(self.__getitem__, keys))


class PreTokens:
    """Splits words as a tokenizer does before it applies its merges."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        steps = settings["pre_tokenizer"] or {}
        steps = steps.get("pretokenizers", [steps])
        normal = settings["normalizer"] or {"normalizers": []}
        normal = [n.get("type") for n in normal.get("normalizers", [normal])]
        first = steps[0]
        worded = first.get("pattern") == {"Regex": WORD_PATTERN} and first["behavior"] == "Removed" and first["invert"]
        # Whether a word has the same tokens alone as in its text.
        self.wordwise = (first.get("type") in WORDWISE or worded) and set(normal) <= {"NFC", "Replace", "Lowercase", "BertNormalizer"}
        byte_level = [s.get("type") for s in steps[1:]] == ["ByteLevel"] and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]
        # Whether plain words can be split here instead of by the library, which takes several times as long.
        self.quick = worded and byte_level and normal == ["NFC", "Replace", "Lowercase"]
        self.quick &= not any(t["content"].isalpha() for t in settings["added_tokens"])
        self.pattern = regex.compile(WORD_PATTERN)
        self.letters = {b: letter for b, letter in enumerate(byte_letters())}
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if self.special else None
        self.odd = any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in settings["added_tokens"])
        self.wordwise &= not self.odd

    def split(self, word: str) -> list[str | int]:
        """The pre-tokens of a text without white space; a special token is given as its id."""
        if self.quick and word.isascii() and word.isalpha():
            return [word.lower()]
        if self.cut and self.cut.search(word):
            return [part for text in self.cut.split(word) if text
                    for part in ([self.special[text]] if text in self.special else self._plain(text))]
        return self._plain(word)

    def _plain(self, word: str) -> list[str]:
        if self.quick and PLAIN.fullmatch(word):
            parts = self.pattern.findall(word.lower())
            return parts if word.isascii() else [p.encode().decode("latin-1").translate(self.letters) for p in parts]
        normal = self.tokenizer.normalizer.normalize_str(word) if self.tokenizer.normalizer else word
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
