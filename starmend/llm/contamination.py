"""Benchmark decontamination with spaced seeds.

A mask keeps some of the words in a short stretch and ignores the others, so
its hash survives substitutions at ignored places. Hashes of the benchmark's
items are looked up at every word of every document; around each hit the two
texts are compared word by word, and a stretch with few differences counts as
an overlap. Letter case and punctuation play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starmend.llm.texts import slices
from starmend.llm.wordhash import LETTERS, STEP, mix, word_hashes

# Two texts overlap where STRETCH words in a row hold at most DIFFERENT substitutions. For any two places among
# twelve, one of these masks fits between them somewhere: no such stretch goes unseen.
STRETCH, DIFFERENT = 12, 2
MASKS = ("1011111", "100111011", "1110100011")
BLOCK_BYTES = 8_000_000
FILTER_BITS = 22


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the words that ``mask`` keeps, for each place where the whole mask fits."""
    size = max(0, len(words) - len(mask) + 1)
    total = np.zeros(size, np.uint64)
    for i, kept in enumerate(mask):
        if kept == "1":
            total = (total + words[i : i + size]) * np.uint64(STEP)
    return mix(total)


class SeedIndex:
    """The seeds of a block of benchmark items."""

    def __init__(self, texts: list[str]):
        self.words, self.starts = word_hashes(texts, LETTERS)
        sizes = np.diff(self.starts)
        item = np.repeat(np.arange(len(texts)), sizes)
        self.tables = []
        for mask in MASKS:
            hashes = seed_hashes(self.words, mask)
            at = np.arange(len(hashes))
            inside = item[at] == item[at + len(mask) - 1] if len(hashes) else np.zeros(0, bool)
            at = at[inside & (sizes[item[at]] >= STRETCH)]
            at = at[np.argsort(hashes[at], kind="stable")]
            seen = np.zeros(1 << FILTER_BITS, bool)
            seen[(hashes[at] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
            self.tables.append((mask, hashes[at], at, seen))
        self.item = item

    def overlaps(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """(text, item, first word, end word, equal words) for each item that overlaps a text, at its best place."""
        words, starts = word_hashes(texts, LETTERS)
        places = []
        for mask, keys, at, seen in self.tables:
            hashes = seed_hashes(words, mask)
            near = np.flatnonzero(seen[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
            first, last = np.searchsorted(keys, hashes[near]), np.searchsorted(keys, hashes[near], "right")
            times = last - first
            # A seed may stand in several places of the benchmark; each gives a pair of places to compare.
            which = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
            spot, own = np.repeat(near, times), at[which]
            places.append(np.stack([spot - (own - self.starts[self.item[own]]), self.item[own], np.searchsorted(starts, spot, "right") - 1], 1))
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        for begin, item, text in np.unique(np.concatenate(places), axis=0).tolist():
            low, high = max(begin, starts[text]), min(begin + self.starts[item + 1] - self.starts[item], starts[text + 1])
            shift = self.starts[item] - begin
            same = np.concatenate([[0], np.cumsum(words[low:high] == self.words[low + shift : high + shift])])
            good = np.flatnonzero(same[STRETCH:] - same[:-STRETCH] >= STRETCH - DIFFERENT)
            if len(good):
                a, b = int(good[0]), int(good[-1]) + STRETCH
                best = (int(same[b] - same[a]), int(low - starts[text]) + a, int(low - starts[text]) + b)
                found[text, item] = max(found.get((text, item), best), best)
        return [(text, item, a, b, equal) for (text, item), (equal, a, b) in sorted(found.items())]


def benchmark_blocks(benchmark: DataFrame, text: str, key: str) -> Iterator[list[tuple]]:
    """The benchmark's distinct (key, text) rows in blocks of about BLOCK_BYTES, the most that one task is sent."""
    items = benchmark.select(F.col(key).alias("k"), F.col(text).alias("t")).where("t IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("t"), F.lit(blocks)) == block).collect()]


def find_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "item_id") -> DataFrame:
    """``docs`` with ``overlaps``: the benchmark items found in each text.

    An entry holds the item's ``key`` column, the overlap's ``first_word`` and
    ``end_word`` in the text (words of letters and digits from 0, end exclusive)
    and ``n_equal``, the equal words in it. Items of under 12 words are too short
    to tell from chance and match nothing, nor do null or empty texts; without
    overlaps the array is empty. Both tables hold their texts in ``text``. The
    benchmark is sent to the tasks in blocks of bounded size, each of which all
    documents pass in the same scan. A column named ``overlaps`` is replaced.
    """
    entry = T.StructType([T.StructField(key, benchmark.schema[key].dataType), *(T.StructField(x, T.LongType()) for x in ("first_word", "end_word", "n_equal"))])
    kept = [f for f in docs.schema.fields if f.name.lower() != "overlaps"]
    schema = T.StructType([*kept, T.StructField("overlaps", T.ArrayType(entry))])
    out = docs.select(*(F.col(f"`{f.name}`") for f in kept), F.array().cast(T.ArrayType(entry)).alias("overlaps"))

    def searcher(items: list[tuple]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, names = SeedIndex([t for _, t in items]), entry.names
            kind = to_arrow_schema(schema).field("overlaps").type
            for batch in batches:
                for part in slices(batch, text):
                    found = part.column("overlaps").to_pylist()
                    for i, item, *span in index.overlaps([t or "" for t in part.column(text).to_pylist()]):
                        found[i].append(dict(zip(names, (items[item][0], *span))))
                    columns = [*part.columns[:-1], pa.array(found, kind)]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        return run

    for items in benchmark_blocks(benchmark, text, key):
        if items:
            out = out.mapInArrow(searcher(items), schema)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "item_id") -> DataFrame:
    """The rows of ``docs``, columns unchanged, that overlap no benchmark item."""
    columns = [F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(docs.columns)]  # no name can clash
    found = find_overlaps(docs.select(*columns, F.col(text)), benchmark, text, key)
    return found.where(F.size("overlaps") == 0).select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns)))
