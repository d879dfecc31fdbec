"""Array-of-double vector math, evaluated inside the JVM."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long arrays; null when either is null."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def squared_distance(a: Column, b: Column) -> Column:
    """Summed squared coordinate differences of two equally long arrays."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v
    )


def literal_vector(values) -> Column:
    """A constant ``array<double>`` column."""
    return F.array(*[F.lit(float(v)) for v in values])


def sparse_vector(indices: Column, values: Column, size: int) -> Column:
    """A Spark ML vector from ascending indices and their values.

    A vector column is a struct inside, and its JSON form can be parsed as one, which builds the
    vectors without Python.
    """
    fields = F.struct(F.lit(0).alias("type"), F.lit(size).alias("size"), indices.alias("indices"), values.alias("values"))
    return F.from_json(F.to_json(F.struct(fields.alias("v"))), StructType([StructField("v", VectorUDT())]))["v"]
