from pyspark.sql import SparkSession

from amity.sources.schemas import TABLES


def table(spark: SparkSession, name: str, rows):
    return spark.createDataFrame(rows, TABLES[name])


def friend_sets_from_lines(spark, lines):
    """Friend lists from ``user<TAB>friends`` strings, the layout of the raw adjacency files."""
    from amity.sources.tables import parse_friend_lists
    rows = []
    for line in lines:
        if "\t" not in line:
            continue
        u, f = line.split("\t", 1)
        rows.append((int(u), f))
    return parse_friend_lists(table(spark, "friend_lists", rows))
