"""Profiles that describe the same person: a similarity join on names, street, zip code and birth date."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.session import cut_lineage

DETAILS = ["street", "zip", "dob"]


def _piece(length: Column, n: int, pieces: int) -> tuple[Column, Column]:
    """Start (from 1) and length of piece ``n`` of a name cut into nearly equal pieces, the later ones longer."""
    short = pieces - length % pieces
    base = F.floor(length / pieces).cast("int")
    return 1 + n * base + F.greatest(F.lit(n) - short, F.lit(0)), base + (F.lit(n) >= short).cast("int")


def name_keys(name: Column, max_edits: int) -> tuple[Column, Column]:
    """Keys of a name as the shorter and as the longer one of a pair: names within ``max_edits`` share one.

    A name is cut into one piece more than there may be edits, so one piece is left whole and stands
    in the other name, moved by no more than the edits before and after it allow.
    """
    pieces, size = max_edits + 1, F.length(name)
    key = lambda length, n, start, chars: F.struct(length.alias("length"), F.lit(n).alias("n"), F.substring(name, start, chars).alias("text"))
    own = [key(size, n, *_piece(size, n, pieces)) for n in range(pieces)]
    found = []
    for longer in range(max_edits + 1):
        length = size - longer
        for n in range(pieces):
            start, chars = _piece(length, n, pieces)
            for moved in range(max(-n, longer - max_edits + n), min(n, longer + max_edits - n) + 1):
                fits = (length >= 0) & (start + moved >= 1) & (start + moved + chars - 1 <= size)
                found.append(F.when(fits, key(length, n, start + moved, chars)))
    return F.array(*own), F.array_compact(F.array(*found))


def same_person_profiles(profiles: DataFrame, max_edits: int = 2) -> DataFrame:
    """(user_a, user_b, edits): ids whose profiles have nearly the same name and two equal details.

    ``profiles`` has user_id, first_name, last_name, street, zip and dob.  Names are compared in lower
    case by single-character insertions, deletions and replacements, at most ``max_edits``.  Of street,
    zip and dob two must be equal and not empty.  Candidates meet on two details and a piece of the
    name, so a large house whose people share street and zip code is not compared pair by pair.  Only
    ids are sent to these meetings; the profiles of ids that meet are compared after.
    """
    name = F.trim(F.lower(F.concat("first_name", F.lit(" "), "last_name")))
    people = cut_lineage(profiles.select("user_id", name.alias("name"), *[F.when(F.col(d) != "", F.col(d)).alias(d) for d in DETAILS]).distinct())
    both = [F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.struct(F.lit(a).alias("what"), F.col(a).alias("first"), F.col(b).alias("second")))
            for a, b in combinations(DETAILS, 2)]
    placed = people.withColumn("details", F.explode(F.array_compact(F.array(*both))))
    own, found = name_keys(F.col("name"), max_edits)
    side = lambda keys, s: placed.select(F.col("user_id").alias("user_id" + s), "details", F.explode(keys).alias("piece")).select(
        F.xxhash64("details", "piece").alias("key"), "user_id" + s
    )
    pairs = side(own, "_a").join(side(found, "_b"), "key").filter("user_id_a != user_id_b")
    pairs = pairs.select(F.least("user_id_a", "user_id_b").alias("user_a"), F.greatest("user_id_a", "user_id_b").alias("user_b")).distinct()
    for s in ("_a", "_b"):
        pairs = pairs.join(people.select(F.col("user_id").alias("user" + s), *[F.col(c).alias(c + s) for c in ["name", *DETAILS]]), "user" + s)
    equal = sum(F.coalesce((F.col(d + "_a") == F.col(d + "_b")).cast("int"), F.lit(0)) for d in DETAILS)
    matches = pairs.filter(equal >= 2).withColumn("edits", F.levenshtein("name_a", "name_b", max_edits)).filter("edits >= 0")
    return matches.groupBy("user_a", "user_b").agg(F.min("edits").alias("edits"))
