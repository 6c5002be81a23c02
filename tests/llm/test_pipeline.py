"""The corpus pipeline from documents to packed sequences, and the queries it shares its rules with."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from docketlink.llm import queries


def test_decisions_of_every_stage_take_effect(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    good = {r.doc_id for r in queries.quality(spark, root).where("kept").collect()}
    classes = {r.doc_id: r.class_id for r in queries.near_duplicate_classes(spark, root).collect()}
    pieces = corpus_pipeline.run(spark, root).collect()
    packed = {r.doc_id for r in pieces}
    assert packed and packed <= good
    assert len({classes[i] for i in packed}) == len(packed)

    sequences = defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096


def test_toxicity_learns_from_the_other_three_quarters(spark, data_dir):
    rows = queries.toxicity(spark, f"{data_dir}/sf0.001").collect()
    assert {r.held_out for r in rows} == {True, False}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_removed_bytes_add_up(spark, data_dir):
    rows = queries.repeat_removal(spark, f"{data_dir}/sf0.001").collect()
    assert all((r.n_removed > 0) == (r.n_spans > 0) and r.n_removed <= r.n_bytes for r in rows)
    assert any(r.n_removed for r in rows)
