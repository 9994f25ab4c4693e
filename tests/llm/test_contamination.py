"""The benchmark search against aligning every segment with every place; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from tessera.llm.contamination import SegmentIndex, code_points, contaminated, normal_form
from tests.llm.test_corpus_jobs import prose

SCHEMA = "doc_id long, text string"


def fewest_edits(segment: np.ndarray, text: np.ndarray) -> int:
    """Edits between the segment and the stretch of text most like it."""
    column, costs = np.arange(len(text) + 1), np.zeros(len(text) + 1, dtype=np.int64)
    for letter in segment:
        step = costs + 1
        step[1:] = np.minimum(step[1:], costs[:-1] + (text != letter))
        costs = np.minimum.accumulate(step - column) + column
    return int(costs.min())


def edited(text: str, share: float, rng: random.Random) -> str:
    letters = list(text)
    for _ in range(int(len(text) * share)):
        at = rng.randrange(len(letters))
        letters[at:at + 1] = rng.choice([[], ["q"], [letters[at], "x"]])
    return "".join(letters)


def test_search_equals_aligning_everywhere(spark):
    rng = random.Random(3)
    items = [(i, prose(n, 40 + i)) for i, n in enumerate((5, 12, 30, 60, 60, 90))] + [(6, "short"), (7, None)]
    docs = [prose(150, 60 + i) for i in range(12)]
    for i in range(40):
        _, text = items[i % 6]
        start = rng.randrange(max(1, len(text) - 100))
        quote = text[start:start + rng.randint(60, 260)]
        docs.append(f"{prose(40, 100 + i)} {edited(quote, rng.choice([0, 0.04, 0.08, 0.1, 0.14]), rng)} {prose(30, 200 + i)}")
    index = SegmentIndex([x for x in items if x[1]])
    expected = {(n, index.items[s]) for n, text in enumerate(docs) for s in range(len(index.items))
                if fewest_edits(index.codes[s], code_points(normal_form(text))) <= index.edits[s]}
    rows = spark.createDataFrame(list(enumerate(docs)), SCHEMA).coalesce(1)
    found = contaminated(rows, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.id, r.item) for r in found.collect()} == expected
    assert 15 < len(expected) < 40


def test_halves_in_neighbouring_documents_are_no_leak(spark):
    leak = prose(40, 7)
    half = len(leak) // 2
    texts = [prose(50, 8) + " " + leak[:half], leak[half:] + " " + prose(50, 9), prose(50, 10) + " " + leak]
    items = spark.createDataFrame([(1, leak[half - 60:half + 60])], "item_id long, text string")
    found = contaminated(spark.createDataFrame(list(enumerate(texts)), SCHEMA).coalesce(1), items)
    assert [(r.id, r.edits) for r in found.collect()] == [(2, 0)]
