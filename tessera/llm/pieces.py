"""Token counts by greedy longest match, in time linear in the text.

The vocabulary is a trie.  When a word leaves the trie, the failure link of the
node leads to where matching goes on, and the pieces that the greedy match has
completed by then are known in advance as a number.  No piece is ever built.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import utf8

# Stands before the first character of a word in the vocabulary.
WORD_START = "▁"

# Words whose counts a Python worker remembers, at most.
REMEMBERED_WORDS = 1_000_000


class PieceCounter:
    """Counts the pieces of words under a vocabulary.

    A character that is not a piece by itself counts as one piece per UTF-8
    byte where no longer piece covers it.
    """

    def __init__(self, pieces: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for char in piece:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][char]
            whole[node] = node != 0
        self.failure, self.popped = [0] * len(self.next), [0] * len(self.next)
        queue = deque()
        for char, node in self.next[0].items():
            self.popped[node] = 1 if whole[node] else len(char.encode())
            queue.append(node)
        while queue:
            parent = queue.popleft()
            for char, node in self.next[parent].items():
                queue.append(node)
                if whole[node]:
                    self.popped[node] = 1
                else:
                    self.popped[node] = self.popped[parent]
                    self.failure[node], more = self._follow(self.failure[parent], char)
                    self.popped[node] += more
        self.known: dict[bytes, int] = {}

    def _follow(self, node: int, char: str) -> tuple[int, int]:
        """Where matching stands after one more character, and the pieces completed on the way."""
        done = 0
        while char not in self.next[node]:
            if node == 0:
                return 0, done + len(char.encode())
            done += self.popped[node]
            node = self.failure[node]
        return self.next[node][char], done

    def count(self, word: str) -> int:
        """Pieces in one word."""
        node = total = 0
        for char in WORD_START + word:
            node, done = self._follow(node, char)
            total += done
        while node:
            total += self.popped[node]
            node = self.failure[node]
        return total

    def count_text(self, text: bytes) -> int:
        """Pieces in all words of a UTF-8 text."""
        words = text.split()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for word in words:
            if word not in self.known:
                self.known[word] = self.count(word.decode())
        return sum(map(self.known.__getitem__, words))


_counters: dict[int, PieceCounter] = {}


def piece_counts(docs: DataFrame, pieces: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``n_tokens`` of every row: pieces in its text, 0 for null or empty texts."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    vocabulary = "\0".join(pieces)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(vocabulary)
        if key not in _counters:
            _counters[key] = PieceCounter(vocabulary.split("\0"))
        for batch in batches:
            counts = np.array([_counters[key].count_text(t) for t in utf8(batch.column(1))], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts)], ["id", "n_tokens"])

    return source.mapInArrow(counted, T.StructType([source.schema["id"], T.StructField("n_tokens", T.LongType())]))
