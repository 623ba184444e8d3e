"""Hard negatives: rows of another label that an anchor scores nearly as high as its positives.

Scores are exact inner products of whole-numbered vectors. Several candidates
are packed into one wide integer per dimension, each in a field of its own and
biased so that no field borrows from the next. One multiplication per entry of
the anchor then scores all of them, and shifts and masks take the scores out.

Anchors and rows meet in blocks of bounded size. Each block keeps the few best
rows of each anchor, and these are ranked across the blocks: first for the
positives, whose scores set the bounds, then for the negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmend.llm.vectors import matrix, of_usual_length
from starmend.sources.locations import shared_root

# Rows and anchors that one task holds at a time.
BLOCK = 8192
# Anchors scored at once within a block, which bounds the matrix of scores.
TURN = 256
# A double holds whole numbers of so many bits exactly, and its products are the fastest.
DOUBLE_BITS = 53
# Fields of one integer where a double can't hold two.
WIDE_FIELDS = 32

FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of every anchor with every row, exact as long as they fit 64 bits."""
    if not len(anchors) or not len(rows):
        return np.zeros((len(anchors), len(rows)), np.int64)
    low_anchor, low_row = int(anchors.min()), int(rows.min())
    anchors, rows = anchors - low_anchor, rows - low_row
    length = rows.shape[1]
    width = max((length * int(anchors.max()) * int(rows.max())).bit_length(), 1)
    fields = DOUBLE_BITS // width
    whole, kind = (np.int64, np.float64) if fields > 1 else (object, object)
    fields = fields if fields > 1 else WIDE_FIELDS
    share = -(-len(rows) // fields)
    padded = np.zeros((fields * share, length), np.int64)
    padded[: len(rows)] = rows
    wide = sum(padded[i * share : (i + 1) * share].astype(whole) << (i * width) for i in range(fields))
    product = (anchors.astype(kind) @ wide.T.astype(kind)).astype(whole)
    mask = (1 << width) - 1
    scores = np.concatenate([((product >> (i * width)) & mask) for i in range(fields)], axis=1)[:, : len(rows)]
    # Take the bias out: (a - p)(r - q) = ar - pr - qa + pq, summed over the entries.
    bias = low_anchor * rows.sum(axis=1) + low_anchor * low_row * length
    return (scores + bias + low_row * anchors.sum(axis=1)[:, None]).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > most:
        places = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return places[np.lexsort((ids[places], -scores[places]))][:most]


def _blocks(table: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int):
    """Both sides dealt to a grid of blocks, so that each anchor meets each row in one of them."""
    across, down = -(-n_rows // BLOCK), -(-n_anchors // BLOCK)
    every_row_block, every_anchor_block = F.sequence(F.lit(0), F.lit(across - 1)), F.sequence(F.lit(0), F.lit(down - 1))
    own = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    rows = table.select("*", own(across).alias("row_block"), F.explode(every_anchor_block).alias("anchor_block"))
    asked = anchors.select("*", own(down).alias("anchor_block"), F.explode(every_row_block).alias("row_block"))
    keys = ["row_block", "anchor_block"]
    # Both sides come from one table: new column names tell them apart.
    return asked.toDF(*asked.columns).groupBy(*keys).cogroup(rows.toDF(*rows.columns).groupBy(*keys))


def _arrays(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors, sorted by label."""
    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
    order = np.argsort(labels, kind="stable")
    return ids[order], labels[order], matrix(table["vector"], length)[order]


def _as_table(found: list[tuple]) -> pa.Table:
    names = [c.split()[0] for c in FOUND.split(", ")]
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})


def _ranked(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """The best negatives of each anchor and positive, ranked from 1.

    ``rows`` has ``id`` and ``label`` (long) and ``vector`` (array of long);
    ``is_anchor`` picks the anchors. An anchor's positives are the
    ``positives`` highest scored other rows of its label. Its negatives for one
    of them are the highest scored rows of other labels between ``low`` and
    ``high`` per cent of that score. Ties go to the smaller id.

    Rows with a null take no part, nor do those whose vector has not the usual
    length. Of rows with equal id, the one with the smallest label and vector
    counts. Other columns are ignored. No rows give no negatives. Entries of up
    to 26 bits and 2048 dimensions keep scores within 64 bits.
    """
    shared_root(rows.sparkSession)
    given = rows.select("id", "label", "vector").dropna()
    usual, length = of_usual_length(given, "vector")
    one = usual.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")
    table = one.withColumn("is_anchor", is_anchor).checkpoint()
    n_rows, n_anchors = table.agg(F.count("id"), F.count_if("is_anchor")).first()
    anchors = table.where("is_anchor").drop("is_anchor")
    table = table.drop("is_anchor")
    if not n_anchors:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")

    def near_positives(asked: pa.Table, held: pa.Table) -> pa.Table:
        anchor_ids, anchor_labels, anchor_vectors = _arrays(asked, length)
        ids, labels, vectors = _arrays(held, length)
        found = []
        for label in np.unique(anchor_labels):
            mine, same = slice(*np.searchsorted(anchor_labels, [label, label + 1])), slice(*np.searchsorted(labels, [label, label + 1]))
            own_ids = ids[same]
            for begin in range(mine.start, mine.stop, TURN):
                turn = slice(begin, min(begin + TURN, mine.stop))
                for anchor, scores in zip(anchor_ids[turn], packed_scores(anchor_vectors[turn], vectors[same])):
                    other = own_ids != anchor
                    near = _best(scores[other], own_ids[other], positives)
                    fill = np.full(len(near), anchor)
                    found.append((fill, fill, np.zeros_like(near), own_ids[other][near], scores[other][near]))
        return _as_table(found)

    def near_negatives(asked: pa.Table, held: pa.Table) -> pa.Table:
        order = np.argsort(asked["label"].to_numpy(), kind="stable")
        wanted = [asked["positives"][int(i)].as_py() for i in order]
        anchor_ids, anchor_labels, anchor_vectors = _arrays(asked, length)
        ids, labels, vectors = _arrays(held, length)
        found = []
        for begin in range(0, len(anchor_ids), TURN):
            for i, scores in enumerate(packed_scores(anchor_vectors[begin : begin + TURN], vectors), begin):
                least = min(p["score"] for p in wanted[i])
                near = np.flatnonzero((100 * scores >= low * least) & (labels != anchor_labels[i]))
                for positive in wanted[i]:
                    score = positive["score"]
                    inside = near[(low * score <= 100 * scores[near]) & (100 * scores[near] <= high * score)]
                    best = inside[_best(scores[inside], ids[inside], negatives)]
                    fill = np.ones(len(best), np.int64)
                    found.append((fill * anchor_ids[i], fill * positive["id"], fill * score, ids[best], scores[best]))
        return _as_table(found)

    near = _ranked(_blocks(table, anchors, n_rows, n_anchors).applyInArrow(near_positives, FOUND), ["anchor_id"], positives)
    scored = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = anchors.join(scored, "id")
    mined = _ranked(_blocks(table, asked, n_rows, n_anchors).applyInArrow(near_negatives, FOUND), ["anchor_id", "positive_id"], negatives)
    return mined.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
