"""Profile-derived operators: ages, contact labels and friend-age statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions.dates import age_in_years
from amity.functions.formatting import name_zip, postal_address
from amity.functions.parsing import month_day_year

def profile_ages(profiles: DataFrame, as_of: dt.date | str) -> DataFrame:
    """(user_id, dob, age): completed years at ``as_of``; null when dob is not a real M/d/yyyy date."""
    return profiles.select("user_id", "dob", age_in_years(month_day_year("dob"), as_of).alias("age"))

def contact_labels(profiles: DataFrame) -> DataFrame:
    """(user_id, name_zip, address) built from the fields as written."""
    return profiles.select(
        "user_id",
        name_zip("first_name", "last_name", "zip").alias("name_zip"),
        postal_address("street", "city", "state").alias("address"),
    )

def known_ages(ages: DataFrame) -> DataFrame:
    """(user_id, age) for users whose profiles give exactly one non-null age."""
    per_user = ages.filter(F.col("age").isNotNull()).groupBy("user_id").agg(
        F.min("age").alias("_lo"), F.max("age").alias("_hi")
    )
    return per_user.filter(F.col("_lo") == F.col("_hi")).select("user_id", F.col("_lo").alias("age"))

def friend_ages(edges: DataFrame, ages: DataFrame) -> DataFrame:
    """(user_id, friend_id, age): one row per edge and per profile of the friend with an age."""
    friend = ages.filter(F.col("age").isNotNull()).select(
        F.col("user_id").alias("friend_id"), "age"
    )
    return edges.join(friend, "friend_id").select("user_id", "friend_id", "age")

def average_friend_age(edges: DataFrame, known: DataFrame, directions=("out", "in")) -> DataFrame:
    """(user_id, direction, avg_friend_age, n_known).

    'out' averages the known ages of the friends a user lists; 'in' those of the users
    who list them.  The mean is truncated toward zero.  Sums and counts aggregate
    partially before the shuffle, so a user listed by millions costs one row per task.
    """
    parts = []
    if "out" in directions:
        out = edges.join(known.withColumnRenamed("user_id", "friend_id"), "friend_id").select(
            "user_id", "age", F.lit("out").alias("direction")
        )
        parts.append(out)
    if "in" in directions:
        inc = edges.join(known, "user_id").select(
            F.col("friend_id").alias("user_id"), "age", F.lit("in").alias("direction")
        )
        parts.append(inc)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    agg = rows.groupBy("user_id", "direction").agg(
        F.sum("age").alias("_sum"), F.count("age").alias("n_known")
    )
    return agg.select(
        "user_id", "direction",
        (F.col("_sum") / F.col("n_known")).cast("long").cast("int").alias("avg_friend_age"),
        "n_known",
    )

def top_users_by_friend_age(
    edges: DataFrame, known: DataFrame, labels: DataFrame, k: int = 20
) -> DataFrame:
    """The ``k`` users whose listed friends are oldest on average, with their address.

    Users are ranked by truncated average descending, then user id; the top ``k`` are
    taken before addresses are attached, so users without a profile leave a gap.  The
    smallest address is used when a user has several profiles.  Sorted best first.
    """
    avg = average_friend_age(edges, known, directions=("out",))
    top = avg.orderBy(F.col("avg_friend_age").desc(), F.col("user_id").asc()).limit(k).select(
        "user_id", "avg_friend_age"
    )
    addresses = labels.join(F.broadcast(top.select("user_id")), "user_id", "left_semi").groupBy(
        "user_id"
    ).agg(F.min("address").alias("address"))
    return (
        F.broadcast(top).join(addresses, "user_id")
        .select("user_id", "address", "avg_friend_age")
        .orderBy(F.col("avg_friend_age").desc(), F.col("user_id").asc())
    )
