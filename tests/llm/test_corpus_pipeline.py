"""The corpus pipeline, stage by stage, on small documents made up for these tests."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed_blocks string"


def prose(name, lines):
    return "\n".join(" ".join(f"{name}{i}w{k}" for k in range(12)) + "." for i in range(lines))


def test_each_stage_takes_what_the_one_before_kept(spark):
    passage, near = prose("shared", 5), " ".join(f"nearly{k}" for k in range(300))
    texts = {
        1: f"{prose('apple', 8)}\n{passage}",
        2: f"{prose('berry', 8)}\n{passage}",
        3: f"{prose('cedar', 2)}\n{passage}",
        4: near,
        5: near.replace("nearly150 ", "other "),
        6: "too short",
        7: None,
    }
    rows = [(i, t, None, "s", len(t or ""), "x") for i, t in texts.items()] + [(None, prose("delta", 9), None, None, None, None)]
    docs, kept = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs.columns, stage(spark, docs, "")
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == before
    assert set(kept["quality rules"]) == {1, 2, 3, 4, 5, None}
    cut = kept["line dedup"]
    # The third is left with fewer words than the quality rules ask for.
    assert set(cut) == {1, 2, 4, 5, None} and cut[1]["text"] == texts[1] and cut[2]["text"] == prose("berry", 8)
    assert cut[2]["n_chars"] == len(cut[2]["text"])
    assert set(kept["near-duplicates"]) == {1, 2, 4, None}
    assert set(kept["source mixing"]) <= {1, 2, 4, None} and len(kept["source mixing"]) >= 2
    assert set(kept["byte-level BPE"]) == set(kept["source mixing"])
