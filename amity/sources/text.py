"""Line-oriented text formats: readers that give the raw table shapes, and text sinks.

Readers never infer a schema.  Sinks refuse an existing output unless ``overwrite``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.parsing import DIGITS
from amity.sources.schemas import TABLES


#: The ``::``-separated text file sets of a rating collection, with the columns that no good line leaves empty.
RATING_FILES = {"movies": ["mid"], "users": ["uid"], "ratings": ["uid", "mid", "rating"]}


# ---------------------------------------------------------------- readers

def read_adjacency_text(spark: SparkSession, path: str) -> DataFrame:
    """``user<TAB>friend,friend,...`` lines as (user_id, friends string).

    Tabs at the end of a line are ignored.  Lines without exactly one other tab, with a user that
    is no 64-bit integer, or with an empty friend field are skipped.
    """
    parts = F.split(F.regexp_replace("value", "\t+$", ""), "\t", -1)
    lines = spark.read.text(path).select(parts.alias("_p"))
    ok = (F.size("_p") == 2) & F.trim(F.col("_p")[0]).rlike(DIGITS) & (F.trim(F.col("_p")[1]) != "")
    return lines.filter(ok).select(
        F.trim(F.col("_p")[0]).try_cast("bigint").alias("user_id"), F.col("_p")[1].alias("friends")
    ).filter(F.col("user_id").isNotNull())


def read_named_adjacency_text(spark: SparkSession, path: str) -> DataFrame:
    """Friend sets with text ids from ``user<TAB>friend,friend,...`` lines: (user_id, friends array<string>).

    A friend is any piece between commas that is not empty without its surrounding spaces.  The
    lines of a user are united; repeats and the user's own id are left out, and so are users
    without friends.
    """
    lines = spark.read.text(path).select(F.split("value", "\t", 2).alias("_p")).filter(F.size("_p") == 2)
    pieces = F.transform(F.split(F.col("_p")[1], ","), lambda t: F.trim(t))
    entries = lines.select(F.trim(F.col("_p")[0]).alias("user_id"), F.explode(pieces).alias("friend"))
    usable = entries.filter("friend != '' AND friend != user_id")
    return usable.groupBy("user_id").agg(F.collect_set("friend").alias("friends"))


def parse_delimited(lines: DataFrame, table: str, required: Sequence[str], sep: str = "::") -> DataFrame:
    """Text lines (``value``) with ``row``, the typed row of ``table``, null if the line is bad.

    Fields are split at every ``sep`` and an empty field is null.  A good line has a field for
    every column, integers where the table has them, and a value in the ``required`` columns.
    """
    columns = TABLES[table].fields
    lines, parts = lines.select("value", F.split("value", sep, -1).alias("parts")), F.col("parts")
    texts = [F.when(F.get(parts, F.lit(i)) != "", F.get(parts, F.lit(i))) for i in range(len(columns))]
    good = F.size(parts) == len(columns)
    typed = []
    for column, text in zip(columns, texts):
        value = text if column.dataType.simpleString() == "string" else F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast(column.dataType))
        good = good & (value.isNotNull() if column.name in required else (value.isNotNull() | text.isNull()))
        typed.append(value.alias(column.name))
    return lines.select("value", F.when(good, F.struct(*typed)).alias("row"))


def read_profile_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw profile lines as (line), ready for ``parse_profiles``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_delimited(spark: SparkSession, path: str, table: str, sep: str = "::") -> DataFrame:
    """``movies``, ``ratings`` or ``users`` rows from the good ``sep``-separated lines, with the declared schema.

    There is no quoting, so commas and single colons inside a title stay intact.  Bad lines, such as
    those with a separator inside a title, are left out; ``parse_delimited`` shows which they are.
    """
    parsed = parse_delimited(spark.read.text(path), table, RATING_FILES[table], sep)
    return parsed.filter("row IS NOT NULL").select("row.*")


def read_dense_matrix_text(spark: SparkSession, path: str) -> DataFrame:
    """``id v1 v2 ...`` lines (space-separated) as (mid, features array<double>)."""
    parts = F.filter(F.split(F.trim(F.col("value")), " +"), lambda t: t != "")
    lines = spark.read.text(path).select(parts.alias("_p")).filter(F.size("_p") >= 1)
    return lines.select(
        F.col("_p")[0].try_cast("bigint").alias("mid"),
        F.transform(F.slice("_p", 2, F.size("_p") - 1), lambda t: t.try_cast("double")).alias("features"),
    ).filter(F.col("mid").isNotNull())


def read_labeled_points_text(spark: SparkSession, path: str) -> DataFrame:
    """``id,f1,...,fn,class`` lines as (id, features, label) with the class as written."""
    parts = F.split("value", ",", -1)
    lines = spark.read.text(path).select(parts.alias("_p")).filter(F.size("_p") >= 3)
    n = F.size("_p")
    return lines.select(
        F.col("_p")[0].try_cast("bigint").alias("id"),
        F.transform(F.slice("_p", 2, n - 2), lambda t: t.try_cast("double")).alias("features"),
        F.element_at("_p", -1).try_cast("int").alias("label"),
    ).filter(F.col("id").isNotNull())


def read_labeled_text_tsv(spark: SparkSession, path: str) -> DataFrame:
    """``text<TAB>label`` lines as (text, label double); the text may not hold a tab."""
    schema = "text string, label double"
    return spark.read.csv(path, schema=schema, sep="\t", quote="", escape="", header=False)


def read_pairs_text(spark: SparkSession, path: str) -> DataFrame:
    """``user_a,user_b`` lines as (request_id, user_a, user_b), numbered by a hash of the pair."""
    pairs = spark.read.csv(path, schema="user_a bigint, user_b bigint", ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True)
    return pairs.filter("user_a IS NOT NULL").select(F.xxhash64("user_a", "user_b").alias("request_id"), "user_a", "user_b")


def read_table_text(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The raw table ``table`` from text files in its usual line format."""
    if table in ("movies", "ratings", "users"):
        return read_delimited(spark, path, table)
    if table == "labeled_texts":
        return read_labeled_text_tsv(spark, path).select(F.xxhash64("text", "label").alias("doc_id"), "text", "label")
    readers = {
        "friend_lists": read_adjacency_text, "profile_lines": read_profile_text, "pair_requests": read_pairs_text,
        "item_vectors": read_dense_matrix_text, "labeled_points": read_labeled_points_text,
    }
    return readers[table](spark, path)


# ---------------------------------------------------------------- line builders

def _str(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def key_value_line(keys: Sequence[Column | str], value: Column | str | None,
                   key_sep: str = ", ", sep: str = "\t") -> Column:
    """``k1, k2<TAB>value``; the value alone when there are no keys, the keys alone with no value.

    Nulls are written as nothing, between their separators.
    """
    key = F.concat_ws(key_sep, *[F.coalesce(_str(k), F.lit("")) for k in keys]) if keys else None
    if value is None:
        return key
    if key is None:
        return _str(value)
    return F.concat(key, F.lit(sep), F.coalesce(_str(value), F.lit("")))


def tuple_line(cols: Sequence[Column | str]) -> Column:
    """``(a,b,c)``, the form of saved pairs and of a relational dump."""
    return F.concat(F.lit("("), F.concat_ws(",", *[F.coalesce(_str(c), F.lit("")) for c in cols]), F.lit(")"))


def bag_text_fields(bag: str, fields: Sequence[str]) -> Column:
    """``{(a,b),(c,d)}`` for an array of structs with the given field names."""
    items = F.transform(F.col(bag), lambda s: tuple_line([s[f].cast("string") for f in fields]))
    return F.concat(F.lit("{"), F.array_join(items, ","), F.lit("}"))


def vector_line(col: Column | str) -> Column:
    """``[1.0,0.0,3.0]``"""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("["), F.array_join(F.transform(c, lambda x: x.cast("string")), ","), F.lit("]"))


# ---------------------------------------------------------------- sinks

def write_lines(lines: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a one-column string DataFrame as text lines; refuse an existing path unless ``overwrite``."""
    (lines.toDF("value").write.mode("overwrite" if overwrite else "errorifexists").text(path))


def write_key_value(df: DataFrame, path: str, keys: Sequence[str], value: str | None,
                    key_sep: str = ", ", sep: str = "\t", overwrite: bool = False) -> None:
    write_lines(df.select(key_value_line(keys, value, key_sep, sep)), path, overwrite)


def write_tuples(df: DataFrame, path: str, overwrite: bool = False) -> None:
    write_lines(df.select(tuple_line(df.columns)), path, overwrite)


def write_vectors(df: DataFrame, path: str, col: str = "features", overwrite: bool = False) -> None:
    write_lines(df.select(vector_line(col)), path, overwrite)


def write_table(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ``df`` as a Parquet table."""
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
