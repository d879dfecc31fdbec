"""Profile parsing, ages and friend-age statistics on hand-made lines."""

import datetime as dt

from amity.operators import graph, profiles as prof
from amity.sources import tables
from helpers import friend_sets_from_lines, table

# Names, streets and dates below are made up for the test.
LINES = [
    "1,Ada,Ash,1 Elm St,Avon,OH,04401,x,x,1/1/1960",
    "2,Bo,Birch,2 Elm St,Avon,OH,04402,x,x,1/1/1990",
    "3,Cy,Cedar,3 Elm St,Avon,OH,04403,x,x,1/1/1950",
    "4,Di,Dale,4 Elm St,Avon,OH,04404,x,x,1/1/1980",
    "5,Ed,Eyre,5 Elm St,Avon,OH,04405,x,x,3/2/1980",
    "6,Fi,Fern,6 Elm St,Avon,OH,04406,x,x,junk",
    "7,too,short",
    "9,Io,Ivy,9 Elm St,Avon,OH,04409,x,x,2/29/2000",
    "10,Jo,Jay,10 Elm St,Avon,OH,04410,x,x,03/01/1999",
]
GRAPH = ["1\t2,3,4", "2\t1,3,9,10", "3\t1,2,9,10", "4\t1,5", "5\t4", "6\t7", "7\t6", "9\t2,3", "10\t2,3"]


def profiles(spark, extra=()):
    return tables.parse_profiles(table(spark, "profile_lines", [(x,) for x in list(LINES) + list(extra)]))


def test_ages(spark):
    ages = {r.user_id: r.age for r in prof.profile_ages(profiles(spark), "2016-03-01").collect()}
    assert ages == {1: 56, 2: 26, 3: 66, 4: 36, 5: 35, 6: None, 9: 16, 10: 17}
    early = {r.user_id: r.age for r in prof.profile_ages(profiles(spark), dt.date(2015, 2, 28)).collect()}
    assert early[9] == 14


def test_bad_dates_are_null(spark):
    # deliberately broken dates, made up for the test
    bad = ["11,A,B,s,c,st,1,x,x,2/30/1987", "12,A,B,s,c,st,1,x,x,13/5/1990", "13,A,B,s,c,st,1,x,x,1981-03-07",
           "14,A,B,s,c,st,1,x,x,2/29/1999", "15,A,B,s,c,st,1,x,x, 4/5/1970 "]
    ages = {r.user_id: r.age for r in prof.profile_ages(profiles(spark, bad), "2016-03-01").collect()}
    assert [ages[i] for i in (11, 12, 13, 14)] == [None] * 4
    assert ages[15] == 45


def test_quarantine(spark):
    # a header, an empty line, an unquoted comma and a repeat: malformed input made up for the test
    lines = table(spark, "profile_lines", [(x,) for x in LINES] + [
        ("id,first_name,last_name,street,city,state,zip,phone,member_code,dob",), ("",),
        ("8,A,B,1 Main St, Apt 2,c,st,1,x,x,1/1/1970",), (LINES[0],), ("16,A,B,s,c,st,1,x,x,1/1/1970,,",),
    ])
    good, bad = tables.parse_profiles_with_quarantine(lines)
    assert sorted(r.user_id for r in good.collect()) == [1, 2, 3, 4, 5, 6, 9, 10, 16]
    assert bad.count() == 4
    report = tables.profile_line_report(lines).first()
    assert (report.n_valid, report.n_invalid) == (10, 4)


def test_average_friend_age(spark):
    edges = graph.friend_edges(friend_sets_from_lines(spark, GRAPH))
    known = prof.known_ages(prof.profile_ages(profiles(spark), "2016-03-01"))
    got = {(r.user_id, r.direction): r.avg_friend_age for r in prof.average_friend_age(edges, known).collect()}
    out = {u: a for (u, d), a in got.items() if d == "out"}
    assert out == {1: 42, 2: 38, 3: 28, 4: 45, 5: 36, 9: 46, 10: 46}
    assert all(got[(u, "in")] == a for (u, d), a in got.items() if d == "out" and (u, "in") in got)


def test_top_users(spark):
    p = profiles(spark)
    edges = graph.friend_edges(friend_sets_from_lines(spark, GRAPH))
    known = prof.known_ages(prof.profile_ages(p, "2016-03-01"))
    top = prof.top_users_by_friend_age(edges, known, prof.contact_labels(p), k=3).collect()
    assert [r.user_id for r in top] == [9, 10, 4]
    assert top[0].address == "9 Elm St, Avon, OH"


def test_mutual_details(spark):
    edges = graph.friend_edges(friend_sets_from_lines(spark, GRAPH))
    labels = prof.contact_labels(profiles(spark))
    pairs = table(spark, "pair_requests", [(1, 1, 9)])
    got = graph.mutual_friend_details(edges, labels, pairs).first()
    assert list(got.details) == ["Bo Birch:04402", "Cy Cedar:04403"]


def age_by_definition(dob, as_of):
    """Completed years from an M/d/yyyy string, or None, written directly from the rule."""
    import re
    s = dob.strip(" ")
    if not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", s):
        return None
    m, d, y = (int(x) for x in s.split("/"))
    try:
        born = dt.date(y, m, d)
    except ValueError:
        return None
    return as_of.year - born.year - ((as_of.month, as_of.day) < (born.month, born.day))


def test_ages_match_definition_on_random_dates(spark):
    import random
    rnd = random.Random(3)
    as_of = dt.date(2016, 3, 1)
    dobs = []
    for i in range(300):
        m, d, y = rnd.randint(0, 14), rnd.randint(0, 32), rnd.randint(1899, 2020)
        form = rnd.choice(["{m}/{d}/{y}", "{m:02d}/{d:02d}/{y}", "{y}-{m:02d}-{d:02d}", " {m}/{d}/{y} ", "{m}/{d}/{y2}"])
        dobs.append(form.format(m=m, d=d, y=y, y2=y % 100))  # made-up dates, many impossible on purpose
    lines = [(f"{i},A,B,s,c,st,1,x,x,{dob}",) for i, dob in enumerate(dobs)]
    ages = {r.user_id: r.age for r in prof.profile_ages(
        tables.parse_profiles(table(spark, "profile_lines", lines)), as_of).collect()}
    assert ages == {i: age_by_definition(dob, as_of) for i, dob in enumerate(dobs)}
