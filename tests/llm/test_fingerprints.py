"""Fingerprints add up, ignore order, and tell how much two texts share."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmend.llm import fingerprints as fp
from tests.llm.test_corpus import prose

SCHEMA = "doc_id long, text string"


def lines(seed: int, size: int) -> list[str]:
    words = prose(seed, size * 5)
    return [" ".join(words[i * 5 : i * 5 + 5]) + "\n" for i in range(size)]


def test_order_does_not_matter_but_every_piece_does(spark):
    pieces = lines(1, 40)
    texts = ["".join(pieces), "".join(reversed(pieces)), "".join(pieces[:-1]), "".join(pieces) + pieces[0], "".join(pieces).upper()]
    rows = spark.createDataFrame(enumerate(texts), SCHEMA).select("doc_id", fp.fingerprint(F.col("text")).alias("f")).collect()
    found = [r.f for r in sorted(rows)]
    assert found[0] == found[1] and len({tuple(f) for f in found}) == 4
    # The two hashes behind a fingerprint are independent.
    assert len(found[0]) == fp.LANES and found[0][:64] != found[0][64:]


def test_pieces_are_added_and_deleted(spark):
    pieces = lines(2, 30)
    frame = spark.createDataFrame([("".join(pieces), "".join(pieces[:10]), "".join(pieces[10:]))], "whole string, head string, tail string")
    whole, head, tail = (fp.fingerprint(F.col(c)) for c in frame.columns)
    row = frame.select((fp.combined(head, tail) == whole).alias("added"), (fp.without(whole, head) == tail).alias("deleted")).first()
    assert row.added and row.deleted


def test_sums_wrap_within_their_lanes(spark):
    # One made-up sentence 40,000 times over: every lane passes 2^15.
    frame = spark.createDataFrame([("Again. " * 40_000, "Again. " * 39_999, "Again. ")], "long string, less string, one string")
    long, less, one = (fp.fingerprint(F.col(c)) for c in frame.columns)
    row = frame.select(fp.without(long, less).alias("rest"), one.alias("one")).first()
    assert row.rest == row.one


def test_likeness_follows_the_shared_part(spark):
    a, b = lines(3, 60), lines(4, 60)
    texts = ["".join(a), "".join(a[:30] + b[:30]), "".join(b), "", None]
    frame = spark.createDataFrame([(texts[0], t) for t in texts], "a string, b string")
    rows = frame.select(fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))).alias("n")).collect()
    assert rows[0].n == 1.0
    assert rows[1].n == pytest.approx(0.5, abs=0.25) and all(0 <= r.n < 0.35 for r in rows[2:])


def test_neighbours_across_groups_of_ids(spark):
    # Ids far apart, negative and in one group; a null text; a clashing extra column.
    texts = {5: "abcdef", 6: None, 4_100: "wxyz12345", 2**40: "MN", -7: "q" * 9, 2**62: "long " * 50_000}
    docs = spark.createDataFrame(list(texts.items()), SCHEMA).withColumn("fingerprint", F.lit("x"))
    order = sorted(texts, reverse=True)
    want = {}
    for doc, after in zip(order, order[1:] + order[:1]):
        text, other = texts[doc] or "", texts[after] or ""
        half = len(text) // 2
        want[doc] = (len(text), text[: len(text) - half] + other[:half])
    compared = fp.compare_neighbours(docs)
    assert {r.doc_id: (r.n_chars, r.edited) for r in compared.collect()} == want
    # Fingerprints travel with their texts.
    own = docs.select("doc_id", fp.fingerprint(F.col("text")).alias("own"))
    following = {r.doc_id: r.own for r in own.collect()}
    for r in compared.collect():
        assert r.fingerprint == following[r.doc_id]
        assert r.next_fingerprint == following[order[(order.index(r.doc_id) + 1) % len(order)]]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(2, "aaaa"), (2, "aaaa"), (1, "zz"), (1, "bb"), (None, "nn")], SCHEMA)
    edited = sorted((str(r.doc_id), r.edited) for r in fp.compare_neighbours(docs).collect())
    assert edited == [("1", "bn"), ("1", "zn"), ("2", "aabb"), ("2", "aabb"), ("None", "na")]
    assert fp.compare_neighbours(docs.limit(0)).count() == 0
    assert [r.edited for r in fp.compare_neighbours(docs.where("text = 'aaaa'").limit(1)).collect()] == ["aaaa"]
