"""A gated recurrent language model: trained on a whole corpus, scoring whole documents.

Word counts come first, from all training documents. The frequent words form
the network's vocabulary; any other word is "rare" to it, and its probability is
that of a rare word times its share of their counts. Each partition trains a
copy of the network on its documents by backpropagation through time, truncated
to windows but with the state carried across them; the copies are averaged and
go on from there with the next share of the documents. Scoring carries the
state from the first word of a document to its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmend.llm.texts import slices
from starmend.llm.wordhash import word_hashes
from starmend.sources.locations import shared_root

# White space parts words; A-Z count as lower case.
LOWER = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
END = np.uint64(0)  # stands among the word hashes for the end of a document
CLASSES, CLASS_SIZE = 32, 32
VOCABULARY = CLASSES * CLASS_SIZE
RARE = VOCABULARY - 1  # the network's id for every word outside its vocabulary
HIDDEN = 16
WINDOW = 16
LANES = 256
ROUNDS = 2
RATE = 0.05
LARGEST = 4.0  # of a weight in the output layer; states lie between -1 and 1
FREQUENT_WORDS = 400_000  # at most so many counts are sent to each task; those of other words are joined
SLICE = 8_000_000


def tokens_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with END after each text, and the texts' bounds among them."""
    words, starts = word_hashes(texts, LOWER)
    return np.insert(words, starts[1:], END), starts + np.arange(len(starts))


class Network:
    """A GRU with a class-factored output softmax; ``parts`` are its parameters by name."""

    SHAPES = {
        "E": (VOCABULARY, 3 * HIDDEN), "U": (HIDDEN, 3 * HIDDEN),
        "C": (HIDDEN, CLASSES), "c": (CLASSES,), "W": (CLASSES, HIDDEN, CLASS_SIZE), "w": (CLASSES, CLASS_SIZE),
    }

    def __init__(self, flat: np.ndarray):
        self.parts, at = {}, 0
        self.flat = flat.astype(np.float32)
        for name, shape in self.SHAPES.items():
            size = int(np.prod(shape))
            self.parts[name] = self.flat[at : at + size].reshape(shape)
            at += size

    @classmethod
    def fresh(cls, counts: np.ndarray) -> Network:
        """Random weights, and biases that give each word its share of ``counts``."""
        size = sum(int(np.prod(s)) for s in cls.SHAPES.values())
        net = cls(np.random.default_rng(11).normal(0, 0.1, size))
        shares = (counts.reshape(CLASSES, CLASS_SIZE) + 0.5) / (counts.sum() + 0.5 * VOCABULARY)
        net.parts["w"][:] = np.log(shares)
        net.parts["c"][:] = np.log(shares.sum(1))
        return net

    def forward(self, inputs: np.ndarray, begins: np.ndarray, h: np.ndarray, kept: list | None = None) -> np.ndarray:
        """States after each step of ``inputs`` (steps x lanes); a lane's state is cleared where a text begins."""
        E, U = self.parts["E"], self.parts["U"]
        states = np.empty((*inputs.shape, HIDDEN), np.float32)
        for t, (ids, new) in enumerate(zip(inputs, begins)):
            h = np.where(new[:, None], np.float32(0), h)
            x, u = E[ids], h @ U
            gates = 1 / (1 + np.exp(-(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])))
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            n = np.tanh(x[:, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
            if kept is not None:
                kept.append((h, z, r, n, u[:, 2 * HIDDEN :]))
            h = n + z * (h - n)
            states[t] = h
        return states

    def log_probabilities(self, states: np.ndarray, targets: np.ndarray, gradient: dict | None = None) -> np.ndarray:
        """Natural log probability of each target; with ``gradient``, also adds the output layer's and sets "states"."""
        C, c, W, w = (self.parts[k] for k in "CcWw")
        group, member = np.divmod(targets, CLASS_SIZE)
        rows = np.arange(len(targets))

        def softmax(logits: np.ndarray, at: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            chosen = logits[own, at]
            share = np.exp(logits, out=logits)  # LARGEST keeps it finite
            total = share @ np.ones(share.shape[1], np.float32)
            if gradient is not None:
                share *= (1 / total)[:, None]
            return chosen - np.log(total), share

        result, share = softmax(states @ C + c, group, rows)
        if gradient is not None:
            share[rows, group] -= 1
            gradient["C"], gradient["c"], gradient["states"] = states.T @ share, share.sum(0), share @ C.T
            gradient["W"], gradient["w"] = np.zeros_like(W), np.zeros_like(w)
        order = np.argsort(group, kind="stable")
        bounds = np.searchsorted(group[order], np.arange(CLASSES + 1))
        for k in range(CLASSES):
            if bounds[k] == bounds[k + 1]:
                continue
            own = order[bounds[k] : bounds[k + 1]]
            near = states[own]
            log_share, share = softmax(near @ W[k] + w[k], member[own], np.arange(len(own)))
            result[own] += log_share
            if gradient is not None:
                share[np.arange(len(own)), member[own]] -= 1
                gradient["W"][k], gradient["w"][k] = near.T @ share, share.sum(0)
                gradient["states"][own] += share @ W[k].T
        return result

    def gradients(self, inputs: np.ndarray, begins: np.ndarray, targets: np.ndarray, live: np.ndarray, h: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean loss over one window, where ``live``, and the state to carry on with."""
        kept: list = []
        states = self.forward(inputs, begins, h, kept)
        grad: dict = {}
        self.log_probabilities(states[live], targets[live], grad)
        above = np.zeros_like(states)
        above[live] = grad.pop("states")
        U, later = self.parts["U"], np.zeros_like(h)
        grad["U"] = np.zeros_like(U)
        into = np.empty((*inputs.shape, 3 * HIDDEN), np.float32)
        for t in range(len(inputs) - 1, -1, -1):
            before, z, r, n, un = kept[t]
            d = above[t] + later
            dn = d * (1 - z) * (1 - n * n)
            dz = d * (before - n) * z * (1 - z)
            dr = dn * un * r * (1 - r)
            into[t] = np.concatenate([dz, dr, dn], 1)
            du = np.concatenate([dz, dr, dn * r], 1)
            grad["U"] += before.T @ du
            later = np.where(begins[t][:, None], np.float32(0), d * z + du @ U.T)
        ids = inputs.ravel()
        order = np.argsort(ids, kind="stable")
        found, first = np.unique(ids[order], return_index=True)
        grad["E"] = np.zeros_like(self.parts["E"])
        grad["E"][found] = np.add.reduceat(into.reshape(-1, 3 * HIDDEN)[order], first, axis=0)
        scale = np.float32(1 / max(1, live.sum()))
        return {k: v * scale for k, v in grad.items()}, states[-1]


def lanes(ids: np.ndarray, bounds: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """Texts dealt to ``count`` lanes of like length, one after another.

    Returns steps x lanes arrays: inputs (the token before), whether a text
    begins, targets, and each target's place in ``ids`` (-1: none).
    """
    sizes = np.diff(bounds)
    loads, dealt = np.zeros(count, np.int64), [[] for _ in range(count)]
    for i in np.argsort(-sizes, kind="stable").tolist():
        lane = int(loads.argmin())
        dealt[lane].append(np.arange(bounds[i], bounds[i + 1]))
        loads[lane] += sizes[i]
    place = np.full((count, int(loads.max(initial=0))), -1, np.int64)
    for lane, texts in enumerate(dealt):
        if texts:
            place[lane, : loads[lane]] = np.concatenate(texts)
    place = np.ascontiguousarray(place.T)
    first = np.zeros(len(ids) + 1, bool)
    first[bounds[:-1]] = True
    begins = first[place] | (place < 0)
    return np.where(begins, 0, ids[place - 1]), begins, np.where(place < 0, 0, ids[place]), place


class Vocabulary:
    """Counts of frequent words by hash, and the network's ids: 0 ends a text, RARE is any word not listed."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        listed = np.lexsort((words, -counts))
        listed = listed[words[listed] != END][: VOCABULARY - 2]
        chosen = words[listed]
        self.listed = np.sort(chosen)
        self.ids = np.argsort(chosen).astype(np.int64) + 1
        self.shares = np.zeros(VOCABULARY)
        self.shares[1 : len(listed) + 1] = counts[listed]
        self.shares[0] = counts[words == END].sum()
        self.rare = total - self.shares.sum()  # tokens outside the network's vocabulary
        self.shares[RARE] = self.rare

    def network_ids(self, tokens: np.ndarray) -> np.ndarray:
        if not len(self.listed):
            return np.where(tokens == END, 0, RARE)
        at = np.minimum(np.searchsorted(self.listed, tokens), len(self.listed) - 1)
        return np.where(tokens == END, 0, np.where(self.listed[at] == tokens, self.ids[at], RARE))

    def frequent_counts(self, tokens: np.ndarray) -> np.ndarray:
        """The training count of each token, or 0 if it is not among the frequent ones."""
        if not len(self.words):
            return np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, self.counts[at], 0)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            yield part, *tokens_of([t or "" for t in part.column("text").to_pylist()])


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each token stands in the column ``text``, by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in _texts(batches):
            words, counts = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = FREQUENT_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the words above a count that at most ``most`` words reach."""
    steps = counts.groupBy(F.floor(F.log2("n") * 4).alias("step")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("n"))
    least, held = None, 0
    for row in sorted(steps.collect(), key=lambda r: -r["step"]):
        held += row["words"]
        if held > most:
            break
        least = row["n"]
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    table = counts.where(F.col("n") >= least).toArrow()
    return table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()


def train_copy(net: Network, squares: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> None:
    """One pass over some texts: a step of Adagrad after each window."""
    # Fewer lanes for few tokens, so that these too make about 64 steps.
    count = min(LANES, len(bounds) - 1, max(4, len(ids) // (64 * WINDOW)))
    inputs, begins, targets, place = lanes(ids, bounds, count)
    h = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    for t in range(0, len(inputs), WINDOW):
        window = slice(t, t + WINDOW)
        # Lanes that have ended drop out.
        open_ = np.flatnonzero(place[t] >= 0)
        live = place[window][:, open_] >= 0
        grad, state = net.gradients(inputs[window][:, open_], begins[window][:, open_], targets[window][:, open_], live, h[open_])
        h[open_] = state
        flat = np.clip(np.concatenate([grad[k].ravel() for k in Network.SHAPES]), -1, 1)
        squares += flat * flat
        net.flat -= RATE * flat / (np.sqrt(squares) + 1e-6)
        for name in "CW":
            np.clip(net.parts[name], -LARGEST, LARGEST, out=net.parts[name])


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Network:
    """The network after one pass over the column ``text``, in ``rounds`` shares with an average after each."""
    spark = docs.sparkSession
    net, shared = Network.fresh(vocabulary.shares), spark.sparkContext.broadcast(vocabulary)
    for turn in range(rounds):
        weights = spark.sparkContext.broadcast(net.flat)

        def run(batches: Iterator[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            own, squares, seen = Network(weights.value.copy()), np.full(len(weights.value), 1e-4, np.float32), 0
            for _, tokens, bounds in _texts(batches):
                train_copy(own, squares, shared.value.network_ids(tokens), bounds)
                seen += len(tokens)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([own.flat])], names=["seen", "flat"])

        part = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn).select("text")
        copies = part.mapInArrow(run, "seen long, flat array<float>").select("seen", F.posexplode("flat").alias("i", "x"))
        mean = copies.groupBy("i").agg((F.sum(F.col("x") * F.col("seen")) / F.sum("seen")).alias("x")).toArrow()
        if mean.num_rows:
            flat = np.empty(len(net.flat))
            flat[mean["i"].to_numpy()] = mean["x"].to_numpy()
            net = Network(flat)
    return net


def score_texts(net: Network, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log probability of each token, with the state carried through each text."""
    inputs, begins, targets, place = lanes(ids, bounds, min(2 * LANES, len(bounds) - 1))
    scores, h = np.zeros(len(ids)), np.zeros((inputs.shape[1], HIDDEN), np.float32)
    for t in range(0, len(inputs), WINDOW):
        window, open_ = slice(t, t + WINDOW), np.flatnonzero(place[t] >= 0)
        states = net.forward(inputs[window][:, open_], begins[window][:, open_], h[open_])
        h[open_] = states[-1]
        at = place[window][:, open_]
        live = at >= 0
        scores[at[live]] = net.log_probabilities(states[live], targets[window][:, open_][live])
    return scores


def score_documents(docs: DataFrame, held_out: Column, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with log10 probabilities of each whole text.

    Learns from the rows where ``held_out`` is not true. New columns:
    ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (by counts alone, each plus a
    half) and ``score`` (by the network). Null and empty texts are one end. With
    no training rows every token is unknown. Columns of these names are replaced.
    """
    spark = docs.sparkSession
    shared_root(spark)
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    known = F.coalesce(held_out, F.lit(False))
    learning = docs.where(~known).select(body.alias("text"))
    counts = count_words(learning).checkpoint()
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    vocabulary = Vocabulary(*frequent_words(counts), totals["n"])
    net = train(learning, vocabulary)
    shared, weights = spark.sparkContext.broadcast(vocabulary), spark.sparkContext.broadcast(net.flat)

    made = {"held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"}
    own = [c for c in docs.columns if c != text and c.lower() not in made]
    rows = docs.select(body.alias("text"), F.xxhash64(body).alias("id"), known.alias("held"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(own)))
    measures = {"tokens": T.LongType(), "known": T.LongType(), "logs": T.DoubleType(), "unlisted": T.LongType(), "unlisted_logs": T.DoubleType(), "network": T.DoubleType(), "rest": T.ArrayType(T.LongType())}
    schema = T.StructType([*rows.schema.fields[1:], *(T.StructField(k, v) for k, v in measures.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = shared.value, Network(weights.value)
        for part, tokens, bounds in _texts(batches):
            ids, seen = words.network_ids(tokens), words.frequent_counts(tokens)
            known, rare = seen > 0, ids == RARE
            total = lambda x: np.add.reduceat(x, bounds[:-1])
            logs = np.where(known, np.log10(seen + 0.5), 0.0)
            rest = np.concatenate([[0], np.cumsum(~known)])[bounds]
            columns = [
                np.diff(bounds), total(known.astype(np.int64)), total(logs), total(rare.astype(np.int64)), total(np.where(rare, logs, 0.0)),
                total(score_texts(model, ids, bounds)) / np.log(10),
            ]
            others = pa.ListArray.from_arrays(pa.array(rest.astype(np.int32)), pa.array(tokens[~known].view(np.int64)))
            yield pa.RecordBatch.from_arrays([*part.columns[1:], *map(pa.array, columns), others], names=schema.names)

    scored = rows.mapInArrow(run, schema).checkpoint()
    # Words that are not frequent: their counts are joined, once for each different text.
    others = scored.select("id", F.explode("rest").alias("word")).groupBy("id", "word").agg(F.count(F.lit(1)).alias("times"))
    copies = scored.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    found = others.join(counts, "word", "left").groupBy("id").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs"),
    )
    found = found.join(copies, "id", "left").select("id", *((F.col(c) / F.coalesce("copies", F.lit(1))).alias(c) for c in ("more", "more_logs")))
    n, v = totals["n"], totals["v"]
    more, more_logs = F.coalesce("more", F.lit(0.0)), F.coalesce("more_logs", F.lit(0.0))
    rare_mass = float(np.log10(vocabulary.rare + 0.5 * (v + 1)))
    return scored.join(found, "id", "left").select(
        *(F.col(f"c{i}").alias(c) for i, c in enumerate(own)),
        F.col("held").alias("held_out"),
        F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.round(more)).cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") + more_logs - F.col("tokens") * float(np.log10(n + 0.5 * (v + 1)))).alias("base_score"),
        (F.col("network") + F.col("unlisted_logs") + more_logs - F.col("unlisted") * rare_mass).alias("score"),
    )
