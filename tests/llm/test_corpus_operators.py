"""Corpus operators against plain Python versions, on small rows made up for these tests."""

from __future__ import annotations

import base64
import gc
import hashlib
import os
import re
import struct
import sys
import textwrap

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from skewlog.llm import (
    byte_bpe,
    fingerprints,
    licenses,
    line_dedup,
    mixture,
    near_duplicates,
    quality_rules,
    secrets,
    toxicity,
    web_archive,
)
from skewlog.llm.jobs import read_rank_file
from skewlog.llm.text_tasks import map_texts

PROSE = " ".join(f"word{i * 7 % 101}x{i}" for i in range(60))
TEXTS = {
    1: None,
    2: "",
    3: "One word",
    4: PROSE,
    5: PROSE,
    6: PROSE.replace("word7x1 ", "other "),
    7: "na " * 80,
    8: "漢字 é 👍 " * 30,
    9: "A$$$ B### C*** " * 30,
    10: " ".join(f"tokens{i}" for i in range(30_000)),
    # Made-up credentials.
    11: 'token=secret : abcdefghijkl password: "hunter2hunter2" AKIA1234567890123 ' + "0123456789abcdef" * 2,
    12: "a line\na line\n\na line",
}
SCHEMA = "doc_id long, text string, lang string, source string, _text string"


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with null languages and sources, and a column whose name an operator also uses."""
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", "x") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures_and_verdicts(docs):
    rows = by_id(quality_rules.report_quality(docs))
    for i, text in TEXTS.items():
        found = words(text)
        runs = [tuple(found[k : k + 3]) for k in range(len(found) - 2)]
        covered = {k + j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(3)} if len(runs) < 1000 else set()
        assert rows[i]["n_words"] == len(found)
        assert rows[i]["n_repeat_words"] == len(covered)
    assert rows[12]["n_dup_lines"] == 2
    kept = {i for i, r in rows.items() if r["kept"]}
    assert {4, 5, 6, 10} <= kept and not kept & {1, 2, 3, 7, 9}
    filtered = quality_rules.filter_documents(docs)
    assert {r["doc_id"] for r in filtered.collect()} == kept and filtered.columns == docs.columns


def test_verdict_does_not_depend_on_rule_order(docs):
    orders = [list(quality_rules.RULES), list(quality_rules.RULES)[::-1]]
    first, second = [sorted(map(tuple, quality_rules.report_quality(docs, order=o).collect())) for o in orders]
    assert first == second


def plain_anchors(text):
    """Closed syncmers of three words, found word by word: ``{hash: first position}``."""
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    number = lambda n, seed: xxhash.xxh64(struct.pack("<q", n), seed=seed).intdigest()
    hashes = [signed(xxhash.xxh64(w.encode(), seed=42).intdigest()) for w in words(text)]
    chosen = {}
    for i, (a, b, c) in enumerate(zip(hashes, hashes[1:], hashes[2:])):
        if not b < min(a, c):
            chosen.setdefault(number(c, number(b, number(a, 42))) >> 24, i)
    return chosen


def test_fingerprints_and_likeness_equal_a_plain_version(spark):
    texts = [PROSE, TEXTS[6], PROSE[: len(PROSE) // 2] + " and other words", "na " * 80, " ".join(PROSE.split()[::-1])]
    rows = [(i, a, b, "x") for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    pairs = spark.createDataFrame(rows, "doc_id long, text string, other string, fingerprint_text string")
    for row in fingerprints.compare_texts(pairs, "text", "other").collect():
        _, text, other, _ = rows[row["doc_id"]]
        mine, theirs = plain_anchors(text), plain_anchors(other)
        first = {}
        for anchor in row["fingerprint"].split("."):
            value, position = (int(part, 16) for part in anchor.split("@"))
            first.setdefault(value, position)
        assert first == mine
        assert row["near_other"] == pytest.approx(len(mine.keys() & theirs.keys()) / len(mine.keys() | theirs.keys()))


def test_fingerprints_of_odd_texts(spark):
    rows = [(None, ""), ("", "x"), ("one", "one"), ("漢字とかな交じり", "漢字とかな交じり"), ("w" * 100_000, None)]
    found = fingerprints.compare_texts(spark.createDataFrame(rows, "text string, other string"), "text", "other").collect()
    assert [r["near_other"] for r in found] == [1.0, 0.0, 1.0, 1.0, 0.0]
    assert found[0]["fingerprint"] == "" != found[2]["fingerprint"] == found[2]["fingerprint_other"]


def test_fingerprint_of_a_long_text_shows_one_changed_word(spark):
    rows = [(TEXTS[10], TEXTS[10].replace("tokens15000 ", "other "))]
    found = fingerprints.compare_texts(spark.createDataFrame(rows, "text string, other string"), "text", "other").first()
    one, two = [set(found[c].split(".")) for c in ("fingerprint", "fingerprint_other")]
    assert len(one) > 15_000 and 0 < len(one - two) <= 3
    assert 0.999 < found["near_other"] < 1


def test_mixture_meets_targets(spark):
    rows = [(i, "w " * (i % 7), None, None if i % 10 == 0 else "ab"[i % 3 == 0]) for i in range(600)]
    mixed = by_id(mixture.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert len(mixed) == 600
    totals = {}
    for i, _, _, source in rows:
        r = mixed[i]
        assert r["size"] == i % 7 and r["taken"] in (0, r["size"], 2 * r["size"])
        totals.setdefault(source, [r["target"], 0, r["source_size"]])[1] += r["taken"]
    assert abs(sum(t[0] for t in totals.values()) - 1.5 * sum(t[2] for t in totals.values())) < 1
    assert all(abs(target - taken) <= 12 and target <= 2 * size for target, taken, size in totals.values())


def test_mixed_corpus_takes_rows_with_null_and_repeated_ids_by_themselves(spark):
    rows = [(None if i % 4 == 0 else i % 7, f"row{i} " * 10, "s", "x") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    taken = mixture.take_mixture(table, budget_share=2.0)
    assert taken.columns == table.columns
    assert sorted(r["text"] for r in taken.collect()) == sorted(r[1] for r in rows * 2)


def test_mixed_corpus_has_the_rows_of_the_mix_without_moving_texts(spark):
    # Made-up texts of random words, larger than what Spark may send to all tasks here.
    draw = np.random.default_rng(5)
    text = lambda i: " ".join(draw.integers(0, 2**40, i % 50 * 4).astype(str))
    rows = [(None if i % 40 == 0 else i // 2, text(i), ["a", "b", None, "c"][i % 7 % 4]) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "20k")
    try:
        taken = mixture.take_mixture(table, budget_share=0.9)
        assert "SortMergeJoin" not in taken._jdf.queryExecution().executedPlan().toString()
        counts = {r["text"]: r["count"] for r in taken.groupBy("text").count().collect()}
    finally:
        spark.conf.set(limit, before)
    expected = {r["text"]: r["copies"] for r in mixture.mix_sources(table, budget_share=0.9, carried=["text"]).collect() if r["copies"]}
    assert {*expected.values()} == {1, 2} and sum(counts.values()) > 100
    # Rows without an id stand in either order.
    own = {t for d, t, _ in rows if d is not None and [r[0] for r in rows].count(d) == 1}
    assert {t: n for t, n in counts.items() if t in own} == {t: n for t, n in expected.items() if t in own}
    assert abs(sum(counts.values()) - sum(expected.values())) <= 2


def test_near_duplicates_equal_brute_force(docs):
    rows = by_id(near_duplicates.group_near_duplicates(docs, shingle_words=2))
    assert rows[4]["component_id"] == rows[5]["component_id"] == rows[6]["component_id"] == 4
    assert {i for i, r in rows.items() if not r["kept"]} == {5, 6}
    assert rows[1]["n_shingles"] == rows[2]["n_shingles"] == 0 and rows[3]["n_shingles"] == 1


def test_bayesian_limits_keep_similar_pairs():
    draw = np.random.default_rng(0)
    agree = draw.random((20_000, near_duplicates.BANDS * near_duplicates.ROWS)) < 0.8
    alive, _ = near_duplicates.surviving(np.ones(agree.shape, np.uint32), agree.astype(np.uint32), 80)
    assert len(alive) > 19_980


def test_copied_passage_goes_from_later_document(spark):
    passage = [" ".join(f"p{i}w{k}" for k in range(20)) for i in range(3)]
    rows = [(1, "\n".join(["own a", *passage, "end a"])), (2, "\n".join(["own b", passage[0], "", *passage[1:], "end b"]))]
    rows += [(3, "own a\nshort shared line"), (4, None), (5, rows[0][1])]
    cleaned = by_id(line_dedup.remove_copied_blocks(spark.createDataFrame(rows, "doc_id long, text string")))
    assert cleaned[1]["text"] == rows[0][1] and cleaned[2]["text"] == "own b\nend b" and cleaned[2]["copied_from"] == [1]
    assert cleaned[3]["text"] == rows[2][1] and cleaned[4]["text"] is None and cleaned[5]["text"] == ""


def test_rows_that_share_an_id_keep_their_own_text(spark):
    passage = "\n".join(f"line {i} " + " ".join(f"w{i}x{k}" for k in range(11)) for i in range(4))
    own = " ".join(f"own{k}" for k in range(60))
    rows = [(1, passage, "x"), (2, f"start\n{passage}\nend", "x"), (2, own, "x"), (2, own, "x"), (2, f"{passage}\nrest", "x")]
    cleaned = line_dedup.remove_copied_blocks(spark.createDataFrame(rows, "doc_id long, text string, removed_blocks string"))
    assert sorted(r["text"] for r in cleaned.collect()) == sorted([passage, "start\nend", own, own, "rest"])


def test_repeated_and_moved_passages_are_cut(spark):
    p, q = ["\n".join(f"{name}{i} " + " ".join(f"{name}{i}w{k}" for k in range(11)) for i in range(4)) for name in "pq"]
    texts = [f"x\n{p}\ny\n{p}\nz\n{q}", f"a\n{p}\nb", f"c\n{q}\nd\n{p}\ne\n{p}\nf"]
    cleaned = by_id(line_dedup.remove_copied_blocks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [cleaned[i]["text"] for i in range(3)] == [texts[0], "a\nb", "c\nd\ne\nf"]


def test_moved_passages_with_changes_are_aligned():
    p, q = list(range(10)), list(range(20, 30))
    earlier = [*p[:5], 90, *p[5:], *q[:5], 91, *q[5:]]
    assert line_dedup.copied_places([*q, 80, *p], earlier, [4] * 21, 30) == [*range(10), *range(11, 21)]


def test_spaces_between_words_do_not_change_a_sentence():
    even, uneven = line_dedup.units("One two three. Four\n five "), line_dedup.units("One  two\tthree. \r Four\n\v five")
    assert even[:2] == uneven[:2] and even[1] == [3, 1, 1]


def test_lines_in_another_order_are_no_copy():
    lines = list(range(20))
    assert line_dedup.copied_places(lines[::-1], lines, [10] * 20, 30) in [[k] for k in range(20)]


def test_cuts_equal_a_plain_version(spark):
    """Copied runs of whole lines among made-up texts of distinct lines, found by comparing every pair."""
    draw = np.random.default_rng(4)
    pool = [[f"p{p}l{i} " + " ".join(f"p{p}l{i}w{k}" for k in range(9)) for i in range(draw.integers(2, 7))] for p in range(12)]
    texts = []
    for d in range(40):
        parts = [[f"own{d}x{j} line"] + pool[p] for j, p in enumerate(draw.choice(12, draw.integers(0, 4), replace=False))]
        texts.append([line for part in parts for line in part] + [f"end{d}"])
    expected = []
    for d, lines in enumerate(texts):
        seen = {line for earlier in texts[:d] for line in earlier}
        runs = [[]]
        for line in lines:
            runs[-1].append(line) if line in seen else runs.extend([[line], []])
        expected.append("\n".join(line for run in runs for line in run if run[0] not in seen or len(run) * 10 < line_dedup.MIN_WORDS))
    table = spark.createDataFrame([(d, "\n".join(lines)) for d, lines in enumerate(texts)], "doc_id long, text string")
    cleaned = by_id(line_dedup.remove_copied_blocks(table))
    assert [cleaned[d]["text"] for d in range(40)] == expected


def test_copied_sentences_inside_lines_are_cut(spark):
    passage = " ".join(" ".join(f"s{i}w{k}" for k in range(12)) + "." for i in range(3))
    texts = [f"Own start. {passage} Own end.", f"Other start.  {passage} Other end.\nnext", f"Third. {passage}\nlast"]
    cleaned = by_id(line_dedup.remove_copied_blocks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [cleaned[i]["text"] for i in range(3)] == [texts[0], "Other start.  Other end.\nnext", "Third. \nlast"]


def test_byte_bpe_equals_the_reference_library(docs):
    import tiktoken

    ranks = read_rank_file()
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    encoded = byte_bpe.encode_documents(docs, ranks)
    texts, rows = by_id(byte_bpe.decode_documents(encoded, ranks)), by_id(encoded)
    for i, text in TEXTS.items():
        assert rows[i]["ids"] == own.encode_ordinary(text or "")
        assert texts[i]["text"] == (text or "")
        assert not rows[i]["ends"] or rows[i]["ends"][-1] == len(text)


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Byte-level BPE by its definition: the neighbours whose joint token ranks lowest merge first."""
    parts = [bytes([b]) for b in piece]
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[p] for p in parts]


def test_byte_bpe_digests_equal_plain_merging(spark):
    ranks = byte_bpe.read_ranks(read_rank_file())
    texts = [None, "", PROSE, "It's 12 words,\n\n  or so...  ", "漢字 é 👍\u00a0Straße\t<|endoftext|>", "pneumonoultramicroscopic " * 3]
    found = by_id(byte_bpe.digest_round_trip(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), read_rank_file()))
    for i, text in enumerate(texts):
        pieces = [p.encode() for p in byte_bpe.splitter().findall(text or "")]
        ids = [t for p in pieces for t in ([ranks[p]] if p in ranks else merge_bytes(p, ranks))]
        digests = [hashlib.sha256(b).hexdigest() for b in (",".join(map(str, ids)).encode(), (text or "").encode())]
        assert [*found[i]] == [i, len(ids), *digests]


def test_byte_bpe_encodes_very_long_white_space():
    text = " " * 2_000_000 + "x"
    ids = byte_bpe.encode(text, read_rank_file())
    assert byte_bpe.decode(ids, read_rank_file()) == text.encode()


def test_byte_bpe_keeps_many_pieces_in_its_cache():
    cache = byte_bpe.PieceCache(byte_bpe.load_tokenizer(read_rank_file()))
    for i in range(200_000):
        cache[f" word{i}"]
    assert len(cache) == 200_000
    assert sum(map(sys.getsizeof, (cache, *cache, *cache.values()))) < cache.limit


def test_secret_spans(docs):
    rows = by_id(secrets.report_secrets(docs))
    assert (rows[11]["n_assign"], rows[11]["n_access"], rows[11]["n_hex"]) == (1, 1, 1)
    assert rows[11]["spans"].startswith("assign:28:")
    assert rows[1]["spans"] == rows[4]["spans"] == ""


def test_random_values_are_found_behind_their_names(spark, data_root):
    # Made-up credentials: digests written in base64, cut to the length of common keys.
    value = lambda i, n: re.sub(r"[+/=]", "x", base64.b64encode(hashlib.sha512(str(i).encode()).digest()).decode())[:n]
    names = {"client_credential=": 24, "aws_secret_access_key=": 40, "/internal/settings/session_": 32}
    rows = [(k, f"see {name}{value(k, n)} end") for k, (name, n) in enumerate(list(names.items()) * 20)]
    ordinary = [(100, "client_credential=read_from_the_settings_file /internal/settings/session_manager_factory")]
    ratios = secrets.train_ratios(secrets.labelled_samples(spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))))
    found = by_id(secrets.find_secrets(spark.createDataFrame(rows + ordinary, "doc_id long, text string"), ratios))
    hits = sum(any(span["end"] == len(text) - 4 for span in found[i]["added"]) for i, text in rows)
    assert hits >= 0.9 * len(rows) and found[100]["added"] == []


def test_license_wordings_are_told_apart(spark):
    rows = [(1, "x\nThis work is licensed under the GNU General Public License, version 3.\ny"), (2, None), (3, "my driving licence")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["start"], r["license"], r["differences"]) for r in found] == [(1, 2, "GPL-3.0-only", [])]


def test_wrapped_and_neighbouring_license_notices():
    mit, bsd = licenses.NOTICES[2][1], next(text for name, text in licenses.NOTICES if name == "BSD-3-Clause")
    for name, wording in (("MIT", mit), ("BSD-3-Clause", bsd)):
        text = "Some code\n\n# " + "\n# ".join(textwrap.wrap(wording, 60)) + "\n\nmore"
        ((start, end, found, gain, changes),) = licenses.find_notices(text)
        assert (found, changes) == (name, []) and gain > 0 and text[start:end].split()[-1] == wording.split()[-1]
    for between in "\n", " ":
        text = f"Licensed under the MIT License.{between}Licensed under CC BY 4.0."
        assert [(n[0], n[2], n[4]) for n in licenses.find_notices(text)] == [(0, "MIT", []), (32, "CC-BY-4.0", [])]


@pytest.mark.parametrize(
    "text,license",
    [
        ("Licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0-only"),
        ("Licensed under the GNU Affero General Public License, version 4.", None),
        ("licensed under CC BY-ND 4.0", "CC-BY-ND-4.0"),
        ("Licensed under CC BY-ND 3.0.", None),
        ("Released under CC BY 4.0.", "CC-BY-4.0"),
        ("// SPDX-License-Identifier: MIT", "MIT"),
        ("/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0-or-later"),
        ("Distributed under the terms of the MIT license", "MIT"),
        ("This work is licensed under the GNU General Public License, version 2 or later.", "GPL-2.0-or-later"),
        (
            "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
            "option) any later version.",
            "GPL-2.0-or-later",
        ),
        ("The license of the driver was renewed in version 2 of the form.", None),
    ],
)
def test_the_right_license_or_none(spark, text, license):
    assert [n[2] for n in licenses.find_notices(f"Words before. {text} Words after.")] == ([license] if license else [])


def test_every_wording_is_found_in_documents(spark):
    rows = [(i, f"before {text} after") for i, (_, text) in enumerate(licenses.NOTICES)] + [(None, None)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(i, name) for i, (name, _) in enumerate(licenses.NOTICES)]


def test_archive_round_trip(spark):
    pages = [(1, "http://a.org/x", "é"), (2, None, None), (3, "http://[bad", ""), (4, "http://A.org/x", "é"), (5, "n\r\n", "a\r\n\r\nb")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = web_archive.write_archive(table)
    rows = {r["page_id"]: r for r in web_archive.read_captures(folder, web_archive.find_captures(folder, table)).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in rows.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 2), 4: ("revisit", 1), 5: ("response", None)
    }
    for i, _, html in pages:
        payload = (html or "").encode()
        assert rows[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[i]["payload_bytes"] == len(payload)


def test_records_are_read_back_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "READ_BYTES", 2000)
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 7)
    table = spark.range(60).selectExpr("id as page_id", "concat('http://h', id % 9, '.org:8080/') as url", "sha2(string(id), 512) as html")
    folder = web_archive.write_archive(table)
    read = web_archive.read_captures(folder, web_archive.find_captures(folder, table))
    assert read.rdd.getNumPartitions() > 5
    assert sorted(r["page_id"] for r in read.collect()) == list(range(60))


def test_url_keys_tell_ports_apart():
    keys = {"http://a.org:8080/x": "org,a:8080)/x", "http://a.org:80/x": "org,a)/x", "https://a.org/x": "org,a)/x", "http://a.org:99999/": "http://a.org:99999/"}
    assert {url: web_archive.url_key(url) for url in keys} == keys


@pytest.mark.parametrize("marks,score", [([], 0.0), ([0, 0, None], 0.0), ([1, 1, 1], 1.0)])
def test_toxicity_without_labels_of_both_kinds(spark, marks, score):
    table = spark.createDataFrame([(i, "some words", 1) for i in range(6)] + [(None, None, None)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i + 1, m) for i, m in enumerate(marks)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(table, labels).collect()
    assert len(rows) == 7 and {(r["score"], r["predicted"]) for r in rows} == {(score, int(score))}


def test_toxicity_on_held_out_documents(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
    scored = toxicity.score_toxicity(read("documents"), read("labels")).join(read("labels"), "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["toxic"] for r in scored) >= 0.9 * len(scored)


def test_every_labelled_document_is_learned_from(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD", 7)
    rows = [(i, f"word{i} " + ("nasty thing" if i % 4 == 0 else "kind thing"), int(i % 4 == 0)) for i in range(60)]
    model = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3), 1)
    for text, toxic in [("nasty", [0, 15]), ("kind", [45, 0]), ("thing", [45, 15])]:
        held = model.held[:, toxicity.ngram_rows([text])[0]]
        assert (held.min(axis=1) == toxic).all()
    # Each document's own word was counted, too.
    assert all(model.held[t, toxicity.ngram_rows([f"word{i}"])[0]].min() >= 1 for i, _, t in rows)


def test_batched_scores_equal_a_plain_version(monkeypatch):
    texts = ["one", "", "the bad two", "a b", "good words stand here and there " * 3, None]
    model = toxicity.train(["the good one", "that bad two"] * 10, np.array([0, 1] * 10))
    expected = []
    for text in texts:
        used, local = np.unique(toxicity.WORD.findall(text or ""), return_inverse=True)
        embedded = model.embed([*used]) if len(used) else np.empty((0, toxicity.DIMENSIONS))
        expected.append(toxicity.pooled(local, embedded, model.filters)[0] @ model.weights + model.bias)
    for size in (4, 50_000):
        monkeypatch.setattr(toxicity, "PIECE_WORDS", size)
        assert np.allclose(toxicity.Scorer(model).logits(texts)[0], expected, atol=1e-4)


def test_language_is_that_of_the_whole_text(monkeypatch):
    model = toxicity.train(["the good one", "that bad one"] * 10, np.array([0, 1] * 10))
    monkeypatch.setattr(toxicity, "PIECE_WORDS", 10)
    _, languages = toxicity.Scorer(model).logits(["the and of " * 4 + "der und ist " * 20])
    assert toxicity.LANGUAGES[languages[0]] == "de"


def test_empty_tables(docs):
    none = docs.limit(0)
    results = [
        quality_rules.report_quality(none), fingerprints.compare_texts(none, "text", "lang"), mixture.mix_sources(none),
        near_duplicates.group_near_duplicates(none), line_dedup.remove_copied_blocks(none), secrets.report_secrets(none),
        licenses.scan_licenses(none), byte_bpe.encode_documents(none, read_rank_file()),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_caches_of_texts_end_with_their_task(spark):
    docs = spark.createDataFrame([(i, f"made up words {i}") for i in range(40)], "doc_id long, text string").coalesce(1)

    def start():
        seen = []
        return lambda text: (seen.append(text) or len(seen),)

    counted = map_texts(docs, {"n": pa.int32()}, "n int", start)
    # The same Python worker runs the task again.
    for _ in range(2):
        assert [r["n"] for r in counted.collect()] == [*range(1, 41)]


def test_python_workers_keep_no_texts_after_their_tasks(spark):
    texts = [(i, " ".join(f"made{i}up{k}" for k in range(3_000))) for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)

    def cached(batches):
        """Pieces of text that dictionaries of this worker still hold."""
        for _ in batches:
            gc.collect()
            held = (x for x in gc.get_objects() if isinstance(x, dict) and type(x).__module__.startswith("skewlog."))
            yield pa.RecordBatch.from_pydict({"n": pa.array([sum(map(len, held))], pa.int64())})

    byte_bpe.encode_documents(docs, read_rank_file()).write.format("noop").mode("overwrite").save()
    near_duplicates.describe(docs, 5).write.format("noop").mode("overwrite").save()
    workers = spark.range(64).repartition(16).mapInArrow(cached, "n long")
    assert sum(r["n"] for r in workers.collect()) == 0
