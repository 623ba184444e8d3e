"""Removal of passages that stand more than once in a corpus, by repeated-phrase automata.

A passage of 35 words that recurs brings its phrases along. So one phrase of 20
words is drawn from every 35 by smallest hash, and those that occur twice in
the corpus are confirmed. Documents then go in shards to the tasks; each shard
compiles the confirmed phrases it holds into an Aho-Corasick automaton and
streams its documents through it to locate every occurrence. What surrounds
the occurrences is compared window by window over the whole corpus, and words
in a window that stands elsewhere too are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starmend.llm.texts import slices, split_words
from starmend.llm.wordhash import run_hashes, word_hashes
from starmend.operators.sizing import broadcast_limit
from starmend.sources.locations import new_run_folder, shared_root

WINDOW = 35
PHRASE = 20
# Phrases that start within one window; a power of two, for _sliding.
STARTS = WINDOW - PHRASE + 1
FIRST_CHARACTER, CHARACTERS = 0x10000, 0xF0000


def _sliding(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """``pick`` over each STARTS values in a row."""
    step = 1
    while step < STARTS:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _inside(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """For each place, whether ``length`` words from it on lie in one text."""
    text_end = np.repeat(starts[1:], np.diff(starts))
    return (np.arange(len(text_end)) + length <= text_end)[:size]


def drawn_phrases(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all phrases, and the places of those with the smallest hash in a window of one text."""
    phrases = run_hashes(words, PHRASE)
    if len(words) < WINDOW:
        return phrases, np.zeros(0, np.int64)
    least = _sliding(np.minimum, phrases)
    least[~_inside(starts, len(least), WINDOW)] = 0
    edge = np.zeros(STARTS - 1, np.uint64)
    return phrases, np.flatnonzero(phrases == _sliding(np.maximum, np.concatenate([edge, least, edge])))


def _phrases_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words, starts = word_hashes([t or "" for t in part.column("text").to_pylist()])
            phrases, at = drawn_phrases(words, starts)
            text = np.searchsorted(starts, at, "right") - 1
            rows, times = np.unique(np.stack([text.astype(np.uint64), phrases[at]], 1), axis=0, return_counts=True)
            ids = part.column("id").to_numpy()[rows[:, 0].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, 1].view(np.int64)), pa.array(ids), pa.array(times)], names=["phrase", "id", "n"])


def locate(words: np.ndarray, starts: np.ndarray, confirmed: list[np.ndarray]) -> np.ndarray:
    """Places of windows that hold an occurrence of any text's confirmed phrases."""
    phrases, at = drawn_phrases(words, starts)
    text = np.searchsorted(starts, at, "right") - 1
    bounds = np.searchsorted(text, np.arange(len(confirmed) + 1))
    known = [at[a:b][np.isin(phrases[at[a:b]], c)] for a, b, c in zip(bounds, bounds[1:], confirmed)]
    letters = ((words % np.uint64(CHARACTERS)).astype("<u4") + np.uint32(FIRST_CHARACTER)).tobytes().decode("utf-32-le")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for place in np.concatenate(known).tolist():
        automaton.add_word(letters[place : place + PHRASE])
    size = max(0, len(words) - WINDOW + 1)
    if not len(automaton) or not size:
        return np.zeros(0, np.int64)
    automaton.make_automaton()
    found = np.fromiter((end for end, _ in automaton.iter(letters)), np.int64) - PHRASE + 1
    # A window holds the phrase at ``p`` if it starts at one of p - STARTS + 1 ... p.
    change = np.zeros(len(words) + STARTS + 1, np.int64)
    np.add.at(change, np.maximum(found - STARTS + 1, 0), 1)
    np.add.at(change, found + 1, -1)
    return np.flatnonzero((np.cumsum(change)[:size] > 0) & _inside(starts, size, WINDOW))


def _windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words, starts = word_hashes([t or "" for t in part.column("text").to_pylist()])
            confirmed = [np.array(x, np.int64).view(np.uint64) for x in part.column("phrases").to_pylist()]
            at = locate(words, starts, confirmed)
            text = np.searchsorted(starts, at, "right") - 1
            columns = [run_hashes(words, WINDOW)[at].view(np.int64), part.column("id").to_numpy()[text], (at - starts[text]).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["window", "id", "start"])


def _with_small(docs: DataFrame, found: DataFrame, size: int, how: str) -> DataFrame:
    """``docs`` joined by id with ``found``, which is broadcast if its ``size`` in bytes is small."""
    return docs.join(F.broadcast(found) if size <= broadcast_limit(docs.sparkSession) else found, "id", how)


def repeated_runs(texts: DataFrame) -> tuple[DataFrame, int]:
    """(id, runs) for each text with a window that stands elsewhere too, and the table's size in bytes.

    ``texts`` has ``id``, a hash of the text, and ``text``. A run is (first,
    last): the first words of its first and last window.
    """
    drawn = texts.mapInArrow(_phrases_of, "phrase long, id long, n long")
    twice = drawn.groupBy("phrase").agg(F.sum("n").alias("n")).where("n > 1").select("phrase")
    held = drawn.join(twice, "phrase").groupBy("id").agg(F.collect_set("phrase").alias("phrases")).checkpoint()
    size = held.agg(F.sum(F.size("phrases") * 8 + 48)).first()[0] or 0
    folder = new_run_folder(texts.sparkSession, "windows")  # read twice below
    _with_small(texts, held, size, "inner").select("id", "text", "phrases").mapInArrow(_windows_of, "window long, id long, start int").write.parquet(folder)
    windows = texts.sparkSession.read.parquet(folder)
    again = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    starts = windows.join(again, "window").groupBy("id").agg(F.sort_array(F.collect_set("start")).alias("s"))
    first = F.filter("s", lambda x, i: F.coalesce(F.get("s", i - 1) != x - 1, F.lit(True)))
    last = F.filter("s", lambda x, i: F.coalesce(F.get("s", i + 1) != x + 1, F.lit(True)))
    runs = starts.select("id", first.alias("first"), last.alias("last")).checkpoint()
    return runs, runs.agg(F.sum(F.size("first") * 8 + 64)).first()[0] or 0


def remove_repeated(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    Removed is each word in a window of 35 words of one text that also starts
    elsewhere, in another text or the same; all windows are judged on the texts
    as given. ``kept_text`` has the other words, joined by one space. Words are
    what white space parts, unchanged. Texts of under 35 words, null and empty
    ones lose nothing; a text that stands twice loses every word if it has 35.
    A column named like an output is replaced.
    """
    shared_root(docs.sparkSession)
    identity = F.xxhash64(F.col(f"`{text}`"))
    runs, size = repeated_runs(docs.where(F.col(f"`{text}`").isNotNull()).select(identity.alias("id"), F.col(f"`{text}`").alias("text")))
    new = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())]
    kept = [f for f in docs.schema.fields if f.name.lower() not in {n.name for n in new}]
    schema = T.StructType([*kept, *new])
    own = [F.col(f"`{f.name}`").alias(f"c{i}") for i, f in enumerate(kept)]
    joined = _with_small(docs.select(identity.alias("id"), F.col(f"`{text}`").alias("text"), *own), runs, size, "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = to_arrow_schema(schema)
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for body, first, last in zip(*(part.column(c).to_pylist() for c in ("text", "first", "last"))):
                    words = split_words(body or "")
                    left, at = [], 0
                    for a, b in zip(first or (), last or ()):
                        left += words[at:a]
                        at = max(at, b + WINDOW)
                    left += words[at:]
                    rows.append((len(words), len(words) - len(left), " ".join(left)))
                made = [pa.array(v, kinds.field(f.name).type) for v, f in zip(zip(*rows), new)]
                yield pa.RecordBatch.from_arrays([*(part.column(f"c{i}") for i in range(len(kept))), *made], names=schema.names)

    return joined.select("text", "first", "last", *(f"c{i}" for i in range(len(kept)))).mapInArrow(run, schema)
