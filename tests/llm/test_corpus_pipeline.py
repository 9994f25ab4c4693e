"""The pipeline's stages on documents whose ids are null or repeated."""

from __future__ import annotations

import collections

import corpus_pipeline
from tessera.llm.mixing import source_targets
from tests.llm.test_corpus_jobs import prose

SCHEMA = "doc_id long, text string, source string"


def test_near_copies_are_dropped_row_by_row(spark, workdir):
    a, b, c, d = (prose(120, 500 + i) for i in range(4))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, c), (1, d), (2, c), (None, d)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    left = corpus_pipeline.drop_near_copies(spark, docs, workdir).collect()
    assert collections.Counter((r.doc_id, r.text) for r in left) == collections.Counter([(None, a), (None, b), (1, c), (1, d)])


def test_leaks_are_dropped_row_by_row(spark, workdir):
    leak, clean = prose(40, 510), [prose(90, 511), prose(90, 512)]
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    rows = [(i, t, "x") for i, text in zip((None, 3), clean) for t in (text, text + " " + leak)]
    left = corpus_pipeline.drop_leaks(spark, spark.createDataFrame(rows, SCHEMA), workdir).collect()
    assert sorted(r.text for r in left) == sorted(clean)


def test_mix_meets_targets_whatever_the_ids(spark, workdir):
    rows = [(None if i % 3 == 0 else i % 7, prose(20 + i % 30, 600 + i), "abc"[i % 3 if i % 2 else 0]) for i in range(240)]
    rows += [(5, prose(30, 599), None)] * 2
    size, taken = collections.Counter(), collections.Counter()
    for _, text, source in rows:
        size[source] += len(text.split())
    mixed = corpus_pipeline.mix(spark, spark.createDataFrame(rows, SCHEMA), workdir).collect()
    for r in mixed:
        taken[r.source] += len(r.text.split())
    targets = source_targets(spark.createDataFrame([*size.items()], "source string, source_size long")).collect()
    assert all(abs(taken[r.source] - r.target) <= 60 for r in targets)
    assert {r.doc_id for r in mixed} == {None, *range(7)}


def test_quality_stage_keeps_columns_named_like_its_own(spark, workdir):
    good = [prose(120, 900 + i) for i in range(30)]
    rows = [(i, t, "x", i, "kept") for i, t in enumerate([*good, None, "too short"])]
    docs = spark.createDataFrame(rows, SCHEMA + ", row_id int, n_words string")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, workdir)
    assert kept.columns == [*docs.columns, corpus_pipeline.ROW]
    assert sorted(tuple(r)[:5] for r in kept.collect()) == rows[:30]
    assert corpus_pipeline.drop_near_copies(spark, kept, workdir).count() == 30
