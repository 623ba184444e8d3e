"""Operators that compare texts across a corpus, on small corpora made by the tests."""

from __future__ import annotations

import collections
import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmend.llm import components, contamination, copies, passages, recurrent
from starmend.llm.texts import split_words


def prose(seed: int, size: int) -> list[str]:
    """Made-up words that hardly repeat."""
    source = random.Random(seed)
    return ["".join(source.choice("aeioubcdfg") for _ in range(6)) for _ in range(size)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def test_near_copies_form_classes(spark):
    base, other = prose(1, 120), prose(2, 120)
    near = list(base)
    near[40], near[90] = "changed", "twice"
    shuffled = list(base)
    random.Random(3).shuffle(shuffled)
    texts = [" ".join(base), " ".join(near), " ".join(base).upper() + ".", " ".join(other), " ".join(shuffled), None, "", "a b", "A, b!"]
    docs = frame(spark, texts).union(spark.createDataFrame([(0, texts[0]), (None, texts[0])], "doc_id long, text string"))
    rows = copies.find_copies(docs).collect()
    classes = collections.defaultdict(list)
    for r in rows:
        classes[r.class_id].append(r.doc_id)
    assert sorted(sorted(x, key=str) for x in classes.values()) == [[0, 0, 1, 2, None], [3], [4], [5, 6], [7, 8]]
    assert sum(r.is_first for r in rows) == len(classes)
    kept = copies.drop_copies(docs.withColumn("row", F.lit("x")))
    assert kept.columns == ["doc_id", "text", "row"]
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 7]
    assert copies.find_copies(docs.limit(0)).count() == 0


def test_near_copies_within_a_family_of_one_template(spark):
    # Made-up letters: 100 words in common and 40 of their own. Copies differ in every fifth own word, so that
    # all runs of five words that they share are the template's.
    template, texts = prose(40, 100), []
    for i in range(12):
        own = prose(50 + i, 40)
        texts.append(" ".join(template + own))
        if 0 < i < 11:
            texts.append(" ".join(template + [f"new{i}" if j % 5 == 2 else w for j, w in enumerate(own)]))
    classes = collections.defaultdict(list)
    for r in copies.find_copies(frame(spark, texts)).collect():
        classes[r.class_id].append(r.doc_id)
    assert sorted(map(sorted, classes.values())) == [[0], *([i, i + 1] for i in range(1, 21, 2)), [21]]


def test_a_large_group_is_compared_in_parts(spark, monkeypatch):
    # Made-up letters: a family as above, whose rows share the template's sketches.
    template, texts = prose(40, 100), []
    for i in range(8):
        own = prose(70 + i, 40)
        texts += [" ".join(template + own), " ".join(template + [f"new{i}" if j % 5 == 2 else w for j, w in enumerate(own)])]
    expected = {(r.doc_id, r.class_id) for r in copies.find_copies(frame(spark, texts)).collect()}
    monkeypatch.setattr(copies, "PART_ROWS", 3)
    spark.conf.set("starmend.broadcast.maxBytes", "1")
    try:
        found = {(r.doc_id, r.class_id) for r in copies.find_copies(frame(spark, texts)).collect()}
    finally:
        spark.conf.unset("starmend.broadcast.maxBytes")
    assert found == expected == {(i, i - i % 2) for i in range(16)}


def test_unlike_texts_are_told_apart_before_they_are_aligned():
    source = random.Random(5)
    words = lambda n: np.array([source.randrange(copies.CHARACTERS) for _ in range(n)], np.uint64)
    text, other = words(200), words(200)
    edited = np.concatenate([text[:50], words(7), text[60:]])
    starts = np.cumsum([0, len(text), len(edited), len(other)])
    marks = copies.word_marks(np.concatenate([text, edited, other]), starts).reshape(3, -1)
    lacks = lambda a, b: sum(int(x & ~y & 0xFFFFFFFFFFFFFFFF).bit_count() for x, y in zip(marks[a].tolist(), marks[b].tolist()))
    assert max(lacks(0, 1), lacks(1, 0)) <= 10 and lacks(0, 2) > 40


def test_edits_are_counted_as_by_a_full_table():
    source = random.Random(8)
    for _ in range(1500):
        a, b = ("".join(source.choice("abc") for _ in range(source.randrange(12))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            above, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        assert [copies.within_edits(a, b, most) for most in range(13)] == [row[-1] <= most for most in range(13)]


def test_marks_of_many_short_texts_take_little_memory():
    characters, starts = np.arange(100_000, dtype=np.uint64) % np.uint64(copies.CHARACTERS), np.arange(0, 100_001, 5)
    tracemalloc.start()
    copies.word_marks(characters, starts)
    assert tracemalloc.get_traced_memory()[1] < 30_000_000
    tracemalloc.stop()


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = collections.defaultdict(set)
    for r in rows:
        groups[r.component].add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(61)), list(range(100, 140)), [200, 201, 202]]


def test_repeated_passages_match_brute_force(spark):
    shared = prose(5, 60)
    texts = [
        " ".join(prose(6, 50) + shared + prose(7, 20)), " ".join(shared[10:50] + prose(8, 90)), " ".join(shared[:34]),
        "from " * 90, "a b " * 17 + "c", None, "", " ".join(prose(9, 35)), " ".join(prose(9, 35)), " ".join(prose(10, 200)),
    ]
    rows = passages.remove_repeated(frame(spark, texts)).collect()
    words = {i: split_words(t or "") for i, t in enumerate(texts)}
    often = collections.Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    for r in rows:
        w = words[r.doc_id]
        gone = {i + j for i in range(len(w) - 34) if often[tuple(w[i : i + 35])] > 1 for j in range(35)}
        assert (r.n_words, r.n_removed, r.kept_text) == (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    assert sum(r.n_removed for r in rows) > 200


def test_benchmark_passages_are_found_despite_substitutions(spark):
    item, short = prose(20, 30), prose(21, 8)
    changed = list(item)
    changed[5] = changed[12] = changed[20] = "other"
    texts = [
        " ".join(prose(22, 40) + item + prose(23, 9)), " ".join(prose(24, 40) + changed).upper(), " ".join(prose(25, 400)),
        " ".join(item[:8] + prose(26, 50)), " ".join(short), None, "",
    ]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(short)), (9, None)], "item_id long, text string")
    found = contamination.find_overlaps(frame(spark, texts), benchmark).collect()
    assert {r.doc_id: [o.item_id for o in r.overlaps] for r in found if r.overlaps} == {0: [7], 1: [7]}
    assert [(o.first_word, o.end_word, o.n_equal) for o in found[0].overlaps] == [(40, 70, 30)]
    docs = frame(spark, texts).withColumn("overlaps", F.lit(1))
    kept = contamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5, 6]


def test_masks_leave_no_gap_for_two_substitutions():
    size = contamination.STRETCH
    for a in range(size):
        for b in range(a, size):
            assert any(
                all(mask[i] == "0" or at + i not in (a, b) for i in range(len(mask)))
                for mask in contamination.MASKS for at in range(size - len(mask) + 1)
            )


def test_network_gradients():
    source = np.random.default_rng(0)
    ids, bounds = source.integers(0, recurrent.VOCABULARY, 60), np.array([0, 20, 33, 60])
    inputs, begins, targets, place = recurrent.lanes(ids, bounds, 2)
    net, start = recurrent.Network.fresh(np.ones(recurrent.VOCABULARY)), np.zeros((2, recurrent.HIDDEN), np.float32)
    live = place >= 0

    def loss() -> float:
        return -float(net.log_probabilities(net.forward(inputs, begins, start)[live], targets[live]).astype(float).mean())

    gradients, _ = net.gradients(inputs, begins, targets, live, start)
    for name, gradient in gradients.items():
        at, values = int(np.abs(gradient).argmax()), net.parts[name].reshape(-1)
        value, losses = values[at], []
        for step in (0.01, -0.01):
            values[at] = value + step
            losses.append(loss())
        values[at] = value
        assert gradient.ravel()[at] == pytest.approx((losses[0] - losses[1]) / 0.02, rel=0.02)


def test_language_model_beats_counts_on_held_out_texts(spark):
    # Two made-up languages: within a text, its first words tell which words can follow.
    source = random.Random(4)
    kinds = [prose(30, 40), prose(31, 40)]
    texts = [" ".join(source.choice(kinds[i % 2]) for _ in range(120)) for i in range(300)] + [None, "", "Unseen"]
    rows = recurrent.score_documents(frame(spark, texts).withColumn("Score", F.lit(0)), F.col("doc_id") % 5 == 1).collect()
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    counts = collections.Counter(w for i, t in tokens.items() if i % 5 != 1 for w in t)
    total = sum(counts.values())
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 5 == 1, len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_copies_with_most_runs_of_words_in_common_are_found(spark):
    """Of pairs with a Jaccard similarity of five-word runs between 0.8 and 0.9, nine in ten at least are classed together."""
    source, texts, close = random.Random(8), [], []
    runs = lambda words: {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    while len(close) < 150:
        size = source.randrange(60, 400)
        base = prose(1000 + len(texts), size)
        other = list(base)
        if source.random() < 0.5:
            for _ in range(max(size // 45, 1)):
                other[source.randrange(size)] = f"new{len(texts)}"
        else:
            at = source.randrange(size)
            other[at:at] = prose(90_000 + len(texts), size // 7)
        a, b = runs(base), runs(other)
        if 0.8 <= len(a & b) / len(a | b) < 0.9:
            close.append(len(texts))
            texts += [" ".join(base), " ".join(other)]
    classes = {r.doc_id: r.class_id for r in copies.find_copies(frame(spark, texts)).collect()}
    assert sum(classes[i] == classes[i + 1] for i in close) >= 0.9 * len(close)
    # No two pairs are alike.
    assert len(set(classes.values())) >= len(close)
