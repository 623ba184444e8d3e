"""Fingerprints that are sums of hashed passages, so that they can be compared, added and taken apart.

A text is cut behind line breaks and sentence ends. Each piece is hashed to a
vector of LANES entries, each +1 or -1; the fingerprint is the sum of these
vectors, modulo 2^16 in every lane. It follows that

* texts with the same pieces have the same fingerprint, in whatever order,
* the fingerprint of a text with a piece added or deleted is that of the text
  plus or minus that of the piece (:func:`combined`, :func:`without`),
* the products of two fingerprints' lanes tell how many pieces the texts share
  (:func:`likeness`), to about 0.1 with 128 lanes.

Two texts that differ in one piece agree in one of 2^128 cases. A null text
counts as empty. All of this is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmend.operators.sizing import broadcast_if_small
from starmend.sources.locations import shared_root

PIECE_END = r"(?<=\n)|(?<=[.!?] )"
LANES = 128
_SEEDS = range(LANES // 64)
# The lowest bit of either half: two counts in one long, each safe from the other below 2^31 pieces.
_BIT_PAIR = 0x0000000100000001


def _wrapped(value: Column) -> Column:
    """The value modulo 2^16, from -2^15."""
    return (F.pmod(value + 32768, F.lit(65536)) - 32768).cast("short")


def _hashed(pieces: Column, seed: int) -> Column:
    return F.transform(pieces, lambda piece: F.xxhash64(piece, F.lit(seed)))


def fingerprint(text: Column) -> Column:
    """LANES sums of the signs that the text's pieces hash to, as an array of short."""
    # A text that ends with a break has an empty piece behind it.
    pieces = F.filter(F.split(F.coalesce(text, F.lit("")), PIECE_END), lambda piece: piece != "")
    hashes = F.array(*(_hashed(pieces, seed) for seed in _SEEDS))

    def lane_pair(held: Column, bit: Column) -> Column:
        """Pieces whose hash has the bit set count +1, the others -1; likewise 32 bits further up."""
        ones = F.aggregate(
            held, F.lit(0).cast("long"), lambda n, h: n + F.call_function("shiftrightunsigned", h, bit).bitwiseAND(F.lit(_BIT_PAIR))
        )
        pair = F.transform(F.array(ones), lambda n: F.array(n.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftright(n, 32)))
        return F.transform(F.flatten(pair), lambda n: _wrapped(2 * n - F.size(held)))

    bits = F.array(*(F.lit(i) for i in range(32)))
    return F.flatten(F.flatten(F.transform(hashes, lambda held: F.transform(bits, lambda bit: lane_pair(held, bit)))))


def combined(a: Column, b: Column) -> Column:
    """Fingerprint of the pieces of both."""
    return F.zip_with(a, b, lambda x, y: _wrapped(x.cast("long") + y))


def without(a: Column, b: Column) -> Column:
    """Fingerprint of the pieces of ``a`` after those of ``b`` are deleted from it."""
    return F.zip_with(a, b, lambda x, y: _wrapped(x.cast("long") - y))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common pieces, 0 to 1; exactly 1 for equal fingerprints only."""

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda i, j: i.cast("double") * j), F.lit(0.0), lambda n, i: n + i)

    return F.when(a == b, 1.0).otherwise(F.greatest(2 * product(a, b) / (product(a, a) + product(b, b)), F.lit(0.0)))


def as_text(lanes: Column) -> Column:
    """Four hexadecimal digits a lane."""
    return F.array_join(F.transform(lanes, lambda n: F.lpad(F.hex(F.pmod(n.cast("long"), F.lit(65536))), 4, "0")), "")


# Ids in one group differ in so many low bits; so do groups in one group of the next level.
_GROUP_BITS = (12, 16, 16)


def _with_next_greater(rows: DataFrame, levels: tuple[int, ...] = _GROUP_BITS) -> DataFrame:
    """Rows (place, entry) with ``after``, the entry at the next greater place; the greatest has the first entry.

    Places are sorted within groups of bounded size. Only the first entry of
    each group goes on to the next level, and the last level has 2^20 groups at most.
    """
    if not levels:
        order = Window.orderBy("place")
        first = F.first("entry").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return rows.withColumn("after", F.coalesce(F.lead("entry").over(order), first))
    grouped = rows.withColumn("group", F.shiftright("place", levels[0]))
    near = grouped.withColumn("near", F.lead("entry").over(Window.partitionBy("group").orderBy("place")))
    groups = _with_next_greater(grouped.groupBy(F.col("group").alias("place")).agg(F.min("entry").alias("entry")), levels[1:])
    far = groups.select(F.col("place").alias("group"), "after")
    return near.join(far, "group").select("place", "entry", F.coalesce("near", "after").alias("after"))


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, of the texts after an edit, and of each one's next document.

    Documents stand in descending order of doc_id, and the first follows the
    last. The edit replaces the last half of a text (rounded down) by as much of
    the beginning of the next one, or by all of it. Returns doc_id, n_chars,
    edited, fingerprint, edited_fingerprint and next_fingerprint for each row.

    A null text is empty and a null doc_id comes last. Rows with equal doc_id
    stay, and have the same next document; where that has several rows, the
    text that sorts first counts. Other columns are left out. An empty table
    gives no rows.
    """
    shared_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    rows = docs.select("doc_id", place.alias("place"), text.alias("text"), F.length(text).cast("long").alias("n_chars"))
    longest = rows.groupBy("place").agg(F.max("n_chars").alias("n_chars")).checkpoint()
    before = _with_next_greater(longest.select("place", F.struct("place", "n_chars").alias("entry"))).select("place", "after")
    # Every text goes to its own place with its first half, and to the place before it with its beginning.
    half = F.floor(F.col("n_chars") / 2)
    own = F.struct(
        "place", "doc_id", "n_chars", F.expr("substring(text, 1, int(n_chars - floor(n_chars / 2)))").alias("kept"),
        "fingerprint", F.lit(None).cast("struct<text: string, fingerprint: array<short>>").alias("next"), F.lit(True).alias("own"),
    )
    sent = F.struct(
        F.col("after.place").alias("place"), F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("n_chars"),
        F.lit(None).cast("string").alias("kept"), F.lit(None).cast("array<short>").alias("fingerprint"),
        F.struct(F.expr("substring(text, 1, int(floor(after.n_chars / 2)))").alias("text"), "fingerprint").alias("next"),
        F.lit(False).alias("own"),
    )
    parts = (
        rows.withColumn("fingerprint", fingerprint(F.col("text")))
        .join(broadcast_if_small(before), "place")
        .select(F.explode(F.array(own, sent)).alias("part"))
        .select("part.*")
    )
    met = parts.withColumn("next", F.min("next").over(Window.partitionBy("place"))).where("own")
    edited = F.concat("kept", F.substring("next.text", F.lit(1), half.cast("int")))
    return met.select(
        "doc_id", "n_chars", edited.alias("edited"), "fingerprint", F.col("next.fingerprint").alias("next_fingerprint")
    ).withColumn("edited_fingerprint", fingerprint(F.col("edited")))
