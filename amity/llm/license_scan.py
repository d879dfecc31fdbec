"""Licence notices found by Dice similarity over word bigrams.

A document is cut into its lines, its paragraphs and the whole text.  Each passage and each
licence template is normalised (lower case, words of letters and digits) and becomes a bag of
word bigrams.  Two bags whose sizes differ too much cannot reach the threshold, so a template
is listed under every size it can match, and passages meet only the templates of their own
size.  The comparison is one equality join with the small template table.

A notice may also stand inside a longer passage.  So wherever a text has one of a template's rare
words, the words around it are compared too, as many as the template has.  The rare words are
chosen so that no passage without one can reach the threshold; texts without any are done early.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amity.session import cut_lineage

#: Words that many texts have; notices are looked for by their other words.
COMMON_WORDS = frozenset(
    "a above all an and any are as at be by can copies copy do file files following for form free from have in is it its list made may"
    " must name new no not of on or other out part person program project provided public see source such terms that the these this to"
    " under use used version with without work you your".split()
)
#: Windows are cut from blocks of so many words, so that no row holds a long text more than once.
BLOCK_WORDS = 256

#: Licence identifiers and the notices by which texts usually declare them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
     " compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
     " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the"
     " rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
     " persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
     " that the following conditions are met:"),  # the beginning of every BSD licence; what follows tells which one
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
     " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any"
     " later version."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to"
     " this work."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
     " products derived from this software without specific prior written permission."),
    # only here does the disclaimer follow the second condition
    ("BSD-2-Clause", "this list of conditions and the following disclaimer in the documentation and/or other materials provided with"
     " the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED"
     " WARRANTIES"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
     " provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Zlib", "Released under the zlib License."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it"
     " and redistribute it freely, subject to the following restrictions:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1."),
    ("EPL-1.0", "This program is made available under the terms of the Eclipse Public License v1.0."),
    ("EPL-2.0", "This program is made available under the terms of the Eclipse Public License 2.0."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("Artistic-2.0", "Released under the Artistic License 2.0."),
]

#: Licences of the GNU project, with their names and versions.
GNU_LICENCES = [
    ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]
#: All licences have notices with the same subjects, so that only name and version make the difference.
SUBJECTS = ["", "This work is ", "This library is ", "This program is ", "This software is ", "This project is "]
for _licence, _name, _version in GNU_LICENCES:
    NOTICES += [(_licence, f"{_subject}licensed under the GNU {_name} Public License, version {_version}.") for _subject in SUBJECTS]
    NOTICES += [
        (_licence, f"you can redistribute it and/or modify it under the terms of the GNU {_name} Public License as published by the Free"
         f" Software Foundation, either version {_version} of the License, or (at your option) any later version."),
        (_licence, f"you can redistribute it and/or modify it under the terms of the GNU {_name} Public License as published by the Free"
         f" Software Foundation; version {_version} of the License."),
    ]

#: Creative Commons licences by the parts of their names; each came out in all versions.
CC_LICENCES = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}
NOTICES += [
    (f"CC-{_short}-{_version}", _notice)
    for _short, _name in CC_LICENCES.items() for _version, _reach in CC_VERSIONS.items()
    for _notice in (f"Licensed under CC {_short} {_version}.", f"This work is licensed under a Creative Commons {_name} {_version} {_reach} License.")
]


def plain_text(text: Column) -> Column:
    """Lower-case words of letters and digits between single spaces; line feeds stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def plain_words(plain: Column) -> Column:
    """The words of a normalised text, across its lines."""
    return F.split(F.trim(F.regexp_replace(plain, r"[\n ]+", " ")), " ")


def word_bigrams(words: Column) -> Column:
    """All neighbouring pairs of an array of words, repeats included."""
    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, pairs), F.slice(words, 2, pairs), lambda a, b: F.concat_ws(" ", a, b))


def shared_bigrams(a: Column, b: Column) -> Column:
    """How many bigrams two bags have in common, repeats included."""
    times = lambda bag, x: F.size(bag) - F.size(F.array_remove(bag, x))
    return F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))


def notice_table(spark: SparkSession, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """``licence`` and ``notice`` rows of the given or the built-in notices."""
    rows = F.array(*[F.struct(F.lit(a).alias("licence"), F.lit(b).alias("notice")) for a, b in notices or NOTICES])
    return spark.range(1).select(F.inline(rows))


def rare_positions(words: list[str], threshold: float) -> list[int]:
    """Positions of words of which every passage similar enough to the notice has at least one.

    Such a passage lacks a limited share of the notice's bigrams, and the words chosen are part of more.
    """
    lacking = (len(words) - 1) * (2 - 2 * threshold) / (2 - threshold) + 1e-9
    covered: set[int] = set()
    chosen = []

    def rank(at: int) -> tuple:
        gain = len({at - 1, at} & set(range(len(words) - 1)) - covered)
        return gain == 0, words[at] in COMMON_WORDS or words[at].isdigit(), -gain, at

    while len(covered) <= lacking and len(covered) < len(words) - 1:
        chosen.append(min(range(len(words)), key=rank))
        covered |= {chosen[-1] - 1, chosen[-1]} & set(range(len(words) - 1))
    return chosen


def notice_anchors(notices: DataFrame, threshold: float) -> list[dict]:
    """One entry per notice and rare word in it, with the number of words ``before`` it."""
    rows = notices.select("licence", plain_words(plain_text(F.col("notice"))).alias("words")).dropna().distinct().collect()
    return [
        {"word": words[at], "before": at, "length": len(words), "licence": licence, "template": [f"{a} {b}" for a, b in zip(words, words[1:])]}
        for licence, words in rows for at in rare_positions(words, threshold)
    ]


def dice(words: Column, template: Column) -> Column:
    """Similarity of some words to a template's bigrams."""
    return 2 * shared_bigrams(word_bigrams(words), template) / (F.size(words) - 1 + F.size(template))


def notices_inside(texts: DataFrame, anchors: list[dict], threshold: float) -> DataFrame:
    """``doc_id``, ``passage``, ``licence`` and ``similarity`` of notices anywhere in the ``plain`` texts.

    Of matches that overlap, the one with the most bigrams in common with its template stays.
    """
    reach = max(a["length"] for a in anchors)
    schema = "array<struct<word: string, before: int, length: int, licence: string, template: array<string>>>"
    anchor_table = texts.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(anchors)), schema)))
    blocks = lambda words: F.transform(
        F.sequence(F.lit(1), F.size(words), F.lit(BLOCK_WORDS)),
        lambda at: F.struct(
            at.alias("at"), F.slice(words, at, F.lit(BLOCK_WORDS)).alias("own"),
            F.slice(words, F.greatest(at - reach, F.lit(1)), F.lit(BLOCK_WORDS + 2 * reach)).alias("near"),
        ),
    )
    first = F.col("at") + F.col("nth") - F.col("before")
    size = F.least(first, F.lit(1)) - 1 + F.col("length")  # less if the text starts within the window
    matches = (
        texts.select("doc_id", F.monotonically_increasing_id().alias("row"), F.explode(F.transform(F.array(plain_words(F.col("plain"))), blocks)).alias("blocks"))
        .select("doc_id", "row", F.inline("blocks"))
        .filter(F.arrays_overlap("own", any_of(anchors)))
        .select("doc_id", "row", "at", "near", F.posexplode("own").alias("nth", "word"))
        .join(F.broadcast(anchor_table), "word")
        .withColumn("start", F.greatest(first, F.lit(1)))
        .withColumn("words", F.slice("near", F.col("start") - F.greatest(F.col("at") - reach, F.lit(1)) + 1, size))
        .select("doc_id", "row", "start", "words", "licence", "template", dice(F.col("words"), F.col("template")).alias("similarity"))
        .filter(F.col("similarity") >= threshold)
        .withColumn("common", F.col("similarity") * (F.size("words") - 1 + F.size("template")))
        .withColumn("end", F.col("start") + F.size("words"))
    )
    so_far = Window.partitionBy("row").orderBy("start", "end")
    apart = F.col("start") >= F.max("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    match = F.struct((-F.col("common")).alias("order"), (-F.col("similarity")).alias("distance"), "licence", "start", "end", F.array_join("words", " ").alias("passage"))
    free = lambda kept, new: ~F.exists(kept, lambda old: (old["start"] < new["end"]) & (new["start"] < old["end"]))
    return (
        matches.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("group", F.sum("apart").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "row", "group").agg(F.array_sort(F.collect_set(match)).alias("found"))
        .select("doc_id", F.inline(F.aggregate(
            "found", F.slice("found", 1, 0), lambda kept, new: F.when(free(kept, new), F.concat(kept, F.array(new))).otherwise(kept)
        )))
        .select("doc_id", "passage", "licence", (-F.col("distance")).alias("similarity"))
    )


def any_of(anchors: list[dict]) -> Column:
    """The anchors' words as an array."""
    return F.array(*[F.lit(w) for w in sorted({a["word"] for a in anchors})]).cast("array<string>")


def find_licences(
    docs: DataFrame, notices: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The licences that each document declares.

    Every line, paragraph and whole text is given to the notice most similar to it, if the Dice
    coefficient of their word bigrams is at least ``threshold``; of equally similar notices the
    licence that sorts first wins.  So is every notice inside a longer passage.  Returns one row per document and licence: ``doc_id``,
    ``licence``, ``similarity`` (the best), ``passages`` (how many different passages declare it)
    and ``passage`` (the most similar one, normalised).

    ``notices`` is a list of templates kept by hand; it is broadcast, each template once for every
    bigram count that it can match.  Documents without a notice, with a null or an empty text give
    no row.  Rows with the same id, null included, count as one document.  Other columns are not
    read.
    """
    anchors = notice_anchors(notices, threshold)
    spread = (2 - threshold) / threshold
    templates = (
        notices.select("licence", word_bigrams(plain_words(plain_text(F.col("notice")))).alias("template"))
        .select("*", F.explode(F.sequence(F.ceil(F.size("template") / spread), F.floor(F.size("template") * spread))).alias("n"))
        .filter("n > 0")
    )
    most = templates.agg(F.max("n")).first()[0] or 0

    texts = cut_lineage(  # normalising all texts costs more than the rest, so it is done once
        docs.select(F.col(id_col).alias("doc_id"), plain_text(F.col(text_col)).alias("plain"))
        .filter(F.arrays_overlap(F.split(F.translate("plain", "\n", " "), " "), any_of(anchors)))
    )
    plain = F.col("plain")
    passages = F.concat(F.split(plain, r"\n"), F.split(plain, r"\n *\n"), F.array(plain))
    spaces = F.length("passage") - F.length(F.replace("passage", F.lit(" "), F.lit("")))
    matched = (
        texts.select("doc_id", F.explode(F.array_distinct(passages)).alias("passage"))
        .withColumn("passage", F.trim(F.regexp_replace("passage", r"[\n ]+", " ")))
        .withColumn("n", spaces.cast("bigint"))
        .filter(F.col("n").between(1, most))
        .withColumn("words", F.split("passage", " "))
        .filter(F.arrays_overlap("words", any_of(anchors)))
        .join(F.broadcast(templates), "n")
        .select("doc_id", "passage", "licence", dice(F.col("words"), F.col("template")).alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )
    if anchors:
        matched = matched.unionByName(notices_inside(texts, anchors, threshold))
    best = F.min(F.struct((-F.col("similarity")).alias("distance"), "licence")).alias("best")
    return (
        matched.groupBy("doc_id", "passage").agg(best)
        .select("doc_id", "passage", F.col("best.licence").alias("licence"), (-F.col("best.distance")).alias("similarity"))
        .groupBy("doc_id", "licence")
        .agg(
            F.max("similarity").alias("similarity"),
            F.count(F.lit(1)).alias("passages"),
            F.min_by("passage", F.struct(-F.col("similarity"), F.col("passage"))).alias("passage"),
        )
    )
