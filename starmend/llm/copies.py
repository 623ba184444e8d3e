"""Near-copies of documents by Order MinHash and alignment.

A k-mer is five words in a row, labelled with how often it stood earlier in
the text. Each of several hash functions picks the two k-mers with the smallest
hashes and keeps them in text order. Texts of high edit similarity are likely
to share such an ordered pair, texts with the same words in another order are
not. Texts that share one are aligned word by word, unless other texts already
link them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmend.llm.components import connected_components
from starmend.llm.texts import keep, slices
from starmend.llm.wordhash import LETTERS, mix, run_hashes, word_hashes
from starmend.operators.sizing import broadcast_if_small, broadcast_limit, measured_bytes

KMER = 5
SIMILARITY = 0.8
SKETCHES = 20
_random = np.random.default_rng(715_517)
MULTIPLIERS = _random.integers(1, 1 << 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# For the alignment each word is one of these characters, which take two bytes in UTF-8.
FIRST_CHARACTER, CHARACTERS = 0x80, 0x780
# A text's marks tell which words it has and how often, in so many bits: a bound on the edits between two texts.
MARKS = 4096
# Texts are hashed in slices of so many bytes, since each word takes some hundred bytes meanwhile.
HASHED_BYTES = 250_000
# A group that shares a sketch is compared in parts of so many rows.
PART_ROWS = 2000
LARGEST = np.uint64(0xFFFFFFFFFFFFFFFF)


def occurrence_numbers(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones stand before it in the same text; ``text`` numbers the texts."""
    own = mix(values ^ mix(text.astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    fresh = np.concatenate([[True], own[order][1:] != own[order][:-1]])[: len(own)]
    numbers = np.empty(len(own), np.uint64)
    numbers[order] = np.arange(len(own)) - np.maximum.accumulate(np.where(fresh, np.arange(len(own)), 0))
    return numbers


def order_sketches(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts of at least KMER words, by index, and their sketches: one row each."""
    long = np.flatnonzero(np.diff(starts) >= KMER)
    if not len(long):
        return long, np.zeros((0, SKETCHES), np.int64)
    counts = np.diff(starts)[long] - KMER + 1
    begins = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(long)), counts)
    at = np.arange(len(text)) - begins[text] + starts[long][text]
    kmers = run_hashes(words, KMER)[at]
    number = occurrence_numbers(kmers, text)
    again = number > 0
    kmers[again] = mix(kmers[again] + number[again])
    sketches = np.empty((len(long), SKETCHES), np.uint64)
    for j, multiplier in enumerate(MULTIPLIERS):
        hashed = kmers * multiplier
        least, place = [], []
        for _ in range(2):
            low = np.minimum.reduceat(hashed, begins)
            where = np.flatnonzero(hashed == low[text])
            first = np.full(len(long), len(text))
            np.minimum.at(first, text[where], where)
            least.append(low)
            place.append(first)
            hashed[where] = LARGEST
        ordered = place[0] <= place[1]
        a, b = np.where(ordered, least[0], least[1]), np.where(ordered, least[1], least[0])
        sketches[:, j] = mix(a + mix(b + np.uint64(j)))
    return long, sketches.view(np.int64)


def word_marks(characters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, MARKS bits in 64-bit integers: one bit is set for each character and how often it stood before."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    bit = mix(characters + np.uint64(CHARACTERS) * occurrence_numbers(characters, text)) % np.uint64(MARKS)
    marks = np.zeros((len(starts) - 1) * (MARKS // 64), np.uint64)
    np.bitwise_or.at(marks, text * (MARKS // 64) + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return marks.view(np.int64)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """``values`` cut into one list per size."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values.ravel(), pa.int64()))


def _store(docs: DataFrame, text: str, carry: list[str]) -> DataFrame:
    """``docs`` written to the shared folder with a number per row, a digest of its words, its sketches, marks and letters.

    Columns of ``carry`` are stored as c0, c1, ...
    """
    own = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(carry)]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), *own, F.col(f"`{text}`").alias("text"))
    made = [T.StructField("digest", T.BinaryType()), T.StructField("sketches", T.ArrayType(T.LongType())), T.StructField("marks", T.ArrayType(T.LongType())), T.StructField("letters", T.StringType())]
    schema = T.StructType([*rows.schema.fields[:-1], *made])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", HASHED_BYTES):
                words, starts = word_hashes([t or "" for t in part.column("text").to_pylist()], LETTERS)
                characters = words % np.uint64(CHARACTERS)
                letters = characters.astype("<u4") + np.uint32(FIRST_CHARACTER)
                spans = list(zip(starts.tolist(), starts[1:].tolist()))
                long, found = order_sketches(words, starts)
                n_sketches = np.zeros(len(spans), np.int64)
                n_sketches[long] = SKETCHES
                new = [
                    pa.array([hashlib.md5(words[a:b].tobytes()).digest() for a, b in spans], pa.binary()),
                    _lists(found, n_sketches),
                    _lists(word_marks(characters, starts), np.full(len(spans), MARKS // 64)),
                    pa.array([letters[a:b].tobytes().decode("utf-32-le") for a, b in spans], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], names=schema.names)

    return keep(rows.mapInArrow(run, schema), "copies")


def _most_edits(a: str, b: str, similarity: float) -> str:
    """SQL for the edits allowed between texts of ``a`` and ``b`` words."""
    return f"cast(floor(greatest({a}, {b}) * {1 - similarity:.6f} + 0.000001) as int)"


def _may_be_alike(similarity: float, own: str = "", other: str = "other_") -> list[str]:
    """SQL tests that hold for any two texts that are at least ``similarity`` alike when aligned.

    Each side has the columns size and marks behind its prefix.
    """
    most = _most_edits(f"{own}size", f"{other}size", similarity)
    lacks = lambda x, y: f"aggregate(zip_with({x}marks, {y}marks, (m, n) -> bit_count(m & ~n)), 0, (m, n) -> m + n) <= {most}"
    # Each edit takes away one mark at most, and adds one at most.
    return [f"abs({own}size - {other}size) <= {most}", lacks(own, other), lacks(other, own)]


def _shared_start(a: str, b: str) -> int:
    """How many characters ``a`` and ``b`` begin with in common."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether ``most`` insertions, deletions and replacements of characters turn ``a`` into ``b``.

    The differences between neighbouring cells of the alignment's table are kept
    as bits, one whole column in an integer.
    """
    same = _shared_start(a, b)
    a, b = a[same:], b[same:]
    same = _shared_start(a[::-1], b[::-1])
    a, b = a[: len(a) - same], b[: len(b) - same]
    if not a or not b or max(len(a), len(b)) <= most:
        return max(len(a), len(b)) <= most
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, edits = full, 0, len(a)
    for left, c in zip(range(len(b) - 1, -1, -1), b):
        equal = places.get(c, 0)
        level = (((equal & up) + up) ^ up) | equal | down
        more, fewer = down | (full & ~(level | up)), up & level
        if more & last:
            edits += 1
        elif fewer & last:
            edits -= 1
        if edits - left > most:
            return False
        more, fewer = more << 1 | 1, fewer << 1
        flat = equal | down
        up, down = (fewer | ~(flat | more)) & full, more & flat & full
    return edits <= most


def align(stored: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) of rows that are at least ``similarity`` alike when aligned."""
    wanted = pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct()
    spelled = stored.select("row", F.length("letters").alias("size"), "marks", "letters").join(broadcast_if_small(wanted), "row", "left_semi")
    sized = pairs
    for side in ("a", "b"):
        sized = sized.join(spelled.select(F.col("row").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("size", "marks", "letters"))), side)
    near = sized.where(" and ".join(_may_be_alike(similarity, "a_", "b_")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [within_edits(x.as_py(), y.as_py(), most.as_py()) for x, y, most in zip(*batch.columns[2:])]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    rows = near.select("a", "b", "a_letters", "b_letters", F.expr(_most_edits("a_size", "b_size", similarity)).alias("most"))
    return rows.mapInArrow(run, pairs.select("a", "b").schema)


def similar_classes(stored: DataFrame, similarity: float) -> DataFrame:
    """(node, component) for rows of different texts that are linked by similar texts.

    Any two rows that share a sketch are compared, unless they are already in one
    class. First each row meets the first and the last row of its groups, which
    links most copies in time proportional to a group's size. Where a group then
    still has several classes, its rows outside the largest meet all others; their
    words are counted first, and only pairs that may be similar are aligned.
    """
    heads = stored.groupBy("digest").agg(F.min("row").alias("row")).select("row")
    slots = stored.select("row", "sketches").join(heads, "row", "left_semi").select("row", F.explode("sketches").alias("slot"))
    ends = slots.groupBy("slot").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first < last")
    shared = keep(slots.join(ends, "slot"), "copies")
    met = shared.select("row", F.explode(F.array("first", "last")).alias("other")).where("row <> other")
    pairs = keep(met.select(F.least("row", "other").alias("a"), F.greatest("row", "other").alias("b")).distinct(), "copies")
    classes = connected_components(align(stored, pairs, similarity))

    inner = shared.where("row <> first and row <> last").select("slot", "row")
    placed = inner.join(classes.withColumnRenamed("node", "row"), "row", "left").select("slot", "row", F.coalesce("component", "row").alias("class"))
    sizes = placed.groupBy("slot", "class").agg(F.count(F.lit(1)).alias("n")).groupBy("slot")
    parts = (F.lit(1) + F.floor(F.sum("n") / PART_ROWS)).cast("int").alias("parts")
    mixed = sizes.agg(F.max(F.struct("n", "class"))["class"].alias("largest"), F.count(F.lit(1)).alias("classes"), parts).where("classes > 1")
    members = keep(placed.join(mixed.select("slot", "largest", "parts"), "slot"), "copies")
    if members.isEmpty():
        return classes
    looks = stored.select("row", F.length("letters").alias("size"), "marks", "sketches", "letters").join(broadcast_if_small(members.select("row").distinct()), "row")
    # Dealt by row, since one group may hold most rows.
    members = keep(members.join(looks, "row").repartition("row"), "copies")
    about = ("row", "class", "size", "marks", "sketches", "letters")
    others = members.where("class <> largest").select("slot", "parts", *(F.col(c).alias(f"other_{c}") for c in about))
    tests = [
        "own_slot = slot and class <> other_class and (class = largest or row < other_row)",
        *_may_be_alike(similarity),
        # Rows that share several sketches are aligned for one of them.
        "array_min(array_intersect(sketches, other_sketches)) = own_slot",
        f"levenshtein(letters, other_letters, {_most_edits('size', 'other_size', similarity)}) >= 0",
    ]
    members = members.withColumnRenamed("slot", "own_slot").withColumn("own_part", F.expr("pmod(xxhash64(row), parts)").cast("int")).drop("parts")
    size = measured_bytes(others)
    if size > broadcast_limit(stored.sparkSession):
        # A join by sketch alone would leave a large group to one task.
        others = others.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        tests.insert(0, "own_part = part")
    alike = members.join(broadcast_if_small(others, size=size), F.expr(" and ".join(tests)))
    merged = connected_components(alike.selectExpr("class as a", "other_class as b"))
    moved = classes.join(merged.toDF("component", "further"), "component", "left").select("node", F.coalesce("further", "component").alias("component"))
    return keep(moved.union(merged.join(classes, "node", "left_anti")), "copies")


def _classify(stored: DataFrame, key: str, similarity: float) -> DataFrame:
    """(row, first, key) for each row of a class of two or more: the row that stands for the class, and its key.

    That is the row with the smallest key; null keys come last.
    """
    links = similar_classes(stored, similarity).withColumnRenamed("node", "head")
    heads = stored.groupBy("digest").agg(F.min("row").alias("head"))
    placed = stored.select("row", "digest", F.col(key).alias("key")).join(heads, "digest").join(links, "head", "left")
    placed = placed.select("row", "key", F.coalesce("component", "head").alias("class"))
    first = F.min(F.struct(F.col("key").isNull().alias("none"), "key", "row")).alias("first")
    groups = placed.groupBy("class").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1")
    return placed.join(groups, "class").select("row", F.col("first.row").alias("first"), F.col("first.key").alias("key"))


def find_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its key, ``class_id`` and ``is_first``.

    Documents of one class are copies of each other, or linked through copies:
    ``similarity`` is 1 less the share of words to insert, delete or replace,
    apart from letter case and punctuation. ``class_id`` is the smallest key of
    the class and ``is_first`` marks the one row that stands for it, also where
    rows are repeated or keys are null. A text without copies is its own class.
    Null and empty texts are copies of each other; texts of under five words
    only match whole.

    Candidates share a sketch. Of texts that have four fifths of their runs of
    five words in common, nearly all do. Where changed words are scattered, so
    that few such runs are left, fewer do: 97 of 100 pairs with a tenth of their
    words changed, 59 of 100 with a fifth.
    """
    stored = _store(docs, text, [key])
    classes = _classify(stored, "c0", similarity)
    out = stored.select("row", "c0").join(classes, "row", "left")
    alone = F.col("first").isNull()
    return out.select(F.col("c0").alias(key), F.when(alone, F.col("c0")).otherwise(F.col("key")).alias("class_id"), (alone | (F.col("first") == F.col("row"))).alias("is_first"))


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """``docs``, columns unchanged, with one row of each class of ``find_copies``."""
    stored = _store(docs, text, docs.columns)
    surplus = keep(_classify(stored, f"c{docs.columns.index(key)}", similarity).where("row <> first").select("row"), "copies")
    kept = stored.join(broadcast_if_small(surplus), "row", "left_anti")
    return kept.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)))
