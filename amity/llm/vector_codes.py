"""Vectors compressed to one small code a part, by memoised grid cells.

Every part of a vector is replaced by the number of the nearest entry in that part's codebook.
Space is cut into a coarse grid.  The first point that falls into a cell settles which entries can
be nearest to anything in it: an entry whose least distance to the cell is more than some other
entry's greatest distance cannot.  The cell's short list is remembered, and only its entries are
compared with the points of the cell.  All arithmetic is on whole numbers, so codes and codebooks
do not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from amity.llm.vectors import usable_vector, whole_numbers
from amity.session import cut_lineage

SCALE = 4096
#: Cells are 2**9 steps wide, an eighth of a unit.
CELL_BITS = 9
CELLS_KEPT = 50_000


class CellCache:
    """The entries of one part's codebook that can be nearest to a point, by grid cell."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.short_lists: dict[bytes, np.ndarray] = {}

    def not_dominated(self, cells: np.ndarray) -> np.ndarray:
        """For each cell and entry, whether no other entry is nearer to the whole cell."""
        low = cells[:, None] << CELL_BITS
        high = low + (1 << CELL_BITS) - 1
        below, above = low - self.entries, self.entries - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
        greatest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
        return least <= greatest.min(1)[:, None]

    def short_list(self, cells: np.ndarray) -> np.ndarray:
        keys = [cell.tobytes() for cell in cells.astype(np.int32)]
        if len(self.short_lists) > CELLS_KEPT:
            self.short_lists.clear()
        new = [i for i, key in enumerate(keys) if key not in self.short_lists]
        if new:
            self.short_lists.update(zip((keys[i] for i in new), self.not_dominated(cells[new])))
        return np.array([self.short_lists[key] for key in keys])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest entry, the lowest of equally near ones, and the squared distance."""
        cells, cell_of = np.unique(points >> CELL_BITS, axis=0, return_inverse=True)
        point, entry = np.nonzero(self.short_list(cells)[cell_of.ravel()])
        distances = np.full((len(points), len(self.entries)), np.iinfo(np.int64).max)
        distances[point, entry] = ((points[point] - self.entries[entry]) ** 2).sum(1)
        return distances.argmin(1), distances.min(1)


def nearest_entries(codebooks: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function from vectors to the codes and squared distances of all parts, for ``[part, entry, position]``."""
    caches = [CellCache(entries) for entries in codebooks]

    def assign(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = np.split(vectors, len(caches), axis=1)
        codes, errors = zip(*(cache.nearest(part) for cache, part in zip(caches, parts)))
        return np.stack(codes, 1), np.stack(errors, 1)

    return assign


def _by_id() -> list[Column]:
    return [F.asc_nulls_last("id"), F.asc("vector")]


def coded_rows(vectors: DataFrame, id_col: str, vector_col: str, parts: int) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be coded together: usable, and as wide as the one with the smallest id."""
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(usable_vector(F.col("vector")))
    first = usable.orderBy(*_by_id()).select(F.size("vector")).first()
    width = first[0] if first else 0
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    return usable.filter(F.size("vector") == width)


def train_codebooks(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, id_col: str = "vec_id", vector_col: str = "embedding"
) -> np.ndarray:
    """Codebooks, indexed ``[part, entry, position]``, by ``rounds`` of k-means over all vectors.

    The vectors with the smallest ids are the first entries; there are fewer entries if there are
    fewer vectors.  An entry moves to the rounded-down mean of its parts and stays if it has none.
    Rows that ``encode_vectors`` leaves out do not count.  An empty table gives codebooks without
    entries.
    """
    rows = cut_lineage(coded_rows(vectors, id_col, vector_col, parts))
    first = pa.array([r["vector"] for r in rows.orderBy(*_by_id()).limit(entries).collect()], pa.list_(pa.float64()))
    if not len(first):
        return np.zeros((parts, 0, 0), np.int64)
    width = len(first[0])
    codebooks = whole_numbers(first, width, SCALE).reshape(len(first), parts, width // parts).swapaxes(0, 1)
    for _ in range(rounds):
        books = codebooks

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            assign = nearest_entries(books)
            totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)  # the last one counts
            for batch in batches:
                points = whole_numbers(batch.column("vector"), width, SCALE)
                codes, _ = assign(points)
                counted = np.concatenate([points.reshape(len(points), parts, -1), np.ones((len(points), parts, 1), np.int64)], 2)
                np.add.at(totals, (np.arange(parts), codes), counted)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["slot", "total"])

        totals = np.zeros(books.shape[0] * books.shape[1] * (books.shape[2] + 1), np.int64)
        for r in rows.select("vector").mapInArrow(sums, "slot bigint, total bigint").groupBy("slot").agg(F.sum("total").alias("total")).collect():
            totals[r["slot"]] = r["total"]
        totals = totals.reshape(*books.shape[:2], -1)
        counts = totals[..., -1:]
        codebooks = np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), books)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id``, ``code`` (a byte for each part) and ``error`` (squared distance) of every vector.

    Components count in steps of 1 / 4096, rounded down.  Null vectors, vectors with a null,
    non-finite or huge component (32,768 or more) and those of another width than the codebooks
    are left out.  Repeated rows and null ids are coded like others.  ``keep`` names columns to
    take along.  At most 256 entries fit a byte.
    """
    parts, _, dims = codebooks.shape
    width = parts * dims
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("_vector"), *keep)
    rows = rows.filter(usable_vector(F.col("_vector")) & (F.size("_vector") == width))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assign = nearest_entries(codebooks)
        for batch in batches:
            if batch.num_rows:
                codes, errors = assign(whole_numbers(batch.column("_vector"), width, SCALE))
                coded = [pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()), pa.array(errors.sum(1))]
                names = ["vec_id", *keep]
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *coded], [*names, "code", "error"])

    return rows.mapInArrow(encode, rows.drop("_vector").schema.add("code", BinaryType()).add("error", LongType()))
