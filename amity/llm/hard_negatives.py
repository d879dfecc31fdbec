"""Hard negatives for anchors: close to them, but less so than their positives, and of another label.

The inner products are searched the way LEMP does it.  Vectors are sorted by label and length, so
that a run of them is a bucket of one label and nearly one length.  A bucket keeps its vectors in
the order of each coordinate.  For a wanted product, the length of a bucket bounds the angle to the
anchor, and with it the values that a vector may have in the anchor's largest coordinates, its
focus.  Only vectors within all of these ranges are compared exactly.

Anchors are looked up in blocks of fixed size, each against all vectors.  The bound of an anchor
rises while a task finds better vectors, and each task hands on no more rows than are wanted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.vectors import usable_vector, whole_numbers
from amity.operators.relational import top_k_per_group
from amity.session import cut_lineage

SCALE = 256
ANCHORS_PER_BLOCK = 20_000
BUCKET_ROWS = 4096
FOCUS = 3


class Bucket:
    """Vectors of one label and similar length, sorted by each of their coordinates."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.length = math.sqrt((rows**2).sum(1).max())
        self.order = np.argsort(rows, axis=0)
        self.values = np.take_along_axis(rows, self.order, axis=0)

    def feasible(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each anchor's focus coordinates, with the lowest and highest value that allows a product of ``least``."""
        focus = np.argsort(-np.abs(anchors), axis=1)[:, :FOCUS]
        size = np.maximum(np.linalg.norm(anchors, axis=1), 1e-9)
        length = max(self.length, 1e-9)
        wanted = np.arccos(np.clip(least / (size * length), -1, 1))[:, None]
        own = np.arccos(np.clip(np.take_along_axis(anchors, focus, axis=1) / size[:, None], -1, 1))
        low, high = np.cos(np.minimum(own + wanted, np.pi)), np.cos(np.maximum(own - wanted, 0))
        high[least > size * length * (1 + 1e-9)] = -2  # out of reach
        slack = 1e-3 + 1e-6 * length  # more than the rounding of the angles
        return focus, low * length - slack, high * length + slack

    def candidates(self, focus: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Rows with all focus coordinates in range: the shortest range's rows, tested on the others."""
        ranges = [(np.searchsorted(self.values[:, c], a), np.searchsorted(self.values[:, c], b, "right"), c) for c, a, b in zip(focus, low, high)]
        start, end, shortest = min(ranges, key=lambda r: r[1] - r[0])
        found = self.order[start:end, shortest]
        for c, a, b in zip(focus, low, high):
            if c != shortest and len(found):
                values = self.rows[found, c]
                found = found[(values >= a) & (values <= b)]
        return found


class Search:
    """The best rows so far for every wanted range of products of every anchor."""

    def __init__(self, ranges: np.ndarray, wanted: int):
        self.low, self.high = ranges[..., 0].copy(), ranges[..., 1]  # [anchor, range]; the low end rises
        self.wanted = wanted
        self.best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def offer(self, anchor: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Keep the best rows in range; equal products go by the smaller id."""
        top = scores.max(initial=-np.inf)
        for n in np.flatnonzero(self.low[anchor] <= np.minimum(top, self.high[anchor])):
            fit = (scores >= self.low[anchor, n]) & (scores <= self.high[anchor, n])
            if fit.any():
                old_ids, old_scores = self.best.get((anchor, n), (ids[:0], scores[:0]))
                all_ids, all_scores = np.append(old_ids, ids[fit]), np.append(old_scores, scores[fit])
                first = np.lexsort((all_ids, -all_scores))[: self.wanted]
                self.best[anchor, n] = all_ids[first], all_scores[first]
                if len(first) == self.wanted:
                    self.low[anchor, n] = all_scores[first[-1]]


def buckets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, Bucket]]:
    """Runs of one label, at most ``BUCKET_ROWS`` long, of rows sorted by label and length."""
    for batch in batches:
        labels = batch.column("label").to_numpy()
        cuts = np.flatnonzero(np.diff(labels)) + 1
        for start, end in zip(np.append(0, cuts), np.append(cuts, len(labels))):
            for at in range(start, end, BUCKET_ROWS):
                part = batch.slice(at, min(BUCKET_ROWS, end - at))
                yield labels[at], Bucket(part.column("id").to_numpy(), whole_numbers(part.column("vector"), width, SCALE).astype(np.float64))


def best_matches(rows: DataFrame, anchors: list, ranges: np.ndarray, wanted: int, same_label: bool) -> DataFrame:
    """``anchor``, ``range``, ``rank``, ``id``, ``score``: the highest products in each range of each anchor.

    ``anchors`` are rows with ``id``, ``label`` and ``vector``; ``ranges`` has the lowest and highest
    product for each anchor and range.  Matches have the anchor's label or another one, and another id.
    """
    ids, labels = (np.array([a[c] for a in anchors], np.int64) for c in ("id", "label"))
    points = whole_numbers(pa.array([a["vector"] for a in anchors], pa.list_(pa.float64())), len(anchors[0]["vector"]), SCALE).astype(np.float64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(ranges, wanted)
        for label, bucket in buckets(batches, points.shape[1]):
            chosen = np.flatnonzero((labels == label) == same_label)
            least = found.low[chosen].min(axis=1, initial=np.inf)
            for anchor, *limits in zip(chosen, *bucket.feasible(points[chosen], least)):
                rows_ = bucket.candidates(*limits)
                rows_ = rows_[bucket.ids[rows_] != ids[anchor]]
                found.offer(anchor, bucket.ids[rows_], bucket.rows[rows_] @ points[anchor])
        for (anchor, n), (row_ids, scores) in found.best.items():
            size = len(row_ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, anchor)), pa.array(np.full(size, n)), pa.array(row_ids), pa.array(scores.astype(np.int64))], ["anchor", "range", "id", "score"]
            )

    matches = rows.mapInArrow(search, "anchor bigint, range bigint, id bigint, score bigint")
    return top_k_per_group(matches, ["anchor", "range"], [F.col("score").desc(), F.col("id")], wanted)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    Scores are inner products of vectors in steps of 1 / 256, rounded down.  The positives of an
    anchor are the ``positives`` other rows of its label with the highest scores.  A negative has
    another label and between ``least_percent`` and ``most_percent`` of the positive's score.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``; equal scores rank by the smaller id.

    Rows with a null id or label, a null vector, or a null, non-finite or huge component (32,768 or
    more) take no part, nor do vectors that are not as wide as the anchors.  A repeated anchor is
    looked up once; other repeated rows are rows of their own.  Other columns are not read.
    """

    def known(table: DataFrame) -> DataFrame:
        named = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).alias("vector"))
        return named.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & usable_vector(F.col("vector")))

    spark = vectors.sparkSession
    queries = cut_lineage(known(anchors).distinct())
    size = queries.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    order = ["label", "length", "id"]
    rows = known(vectors).filter(F.size("vector") == (size["width"] or 0)).withColumn("length", length)
    rows = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order)).drop("length")
    result = spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    blocks = math.ceil(size["n"] / ANCHORS_PER_BLOCK)
    for block in range(blocks):
        some = queries.filter((F.pmod(F.xxhash64("id"), F.lit(blocks)) == block) & (F.size("vector") == size["width"])).collect()
        if some:
            result = result.union(_block_negatives(rows, some, positives, negatives, least_percent, most_percent))
    return result


def _block_negatives(rows: DataFrame, anchors: list, positives: int, negatives: int, least_percent: int, most_percent: int) -> DataFrame:
    """``hard_negatives`` of one block of anchors, written to the checkpoint folder so that the block can be forgotten."""
    spark = rows.sparkSession
    everything = np.full((len(anchors), 1, 2), [-np.inf, np.inf])
    pairs = best_matches(rows, anchors, everything, positives, same_label=True).collect()  # at most ``positives`` an anchor
    ranges = np.full((len(anchors), positives, 2), [np.inf, -np.inf])
    for p in pairs:
        ranges[p["anchor"], p["rank"] - 1] = -(-least_percent * p["score"] // 100), most_percent * p["score"] // 100
    named = [(p["anchor"], p["rank"] - 1, anchors[p["anchor"]]["id"], p["id"], p["score"]) for p in pairs]
    known = spark.createDataFrame(named, "anchor bigint, range bigint, anchor_id bigint, positive_id bigint, positive_score bigint")
    found = best_matches(rows, anchors, ranges, negatives, same_label=False).join(known, ["anchor", "range"])
    return cut_lineage(found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
