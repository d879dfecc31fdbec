import re
from collections import Counter

from amity.llm.license_scan import NOTICES, find_licences, notice_table


def bigrams(text):
    words = [w for w in re.split(r"[^\w]+|_", text.lower()) if w]
    return Counter(zip(words, words[1:]))


def brute(text, threshold=0.8):
    out = {}
    passages = {*re.split(r"\n", text), *re.split(r"\n\s*\n", text), text}
    for passage in {" ".join(w for w in re.split(r"[^\w]+|_", p.lower()) if w) for p in passages}:
        a, best = bigrams(passage), None
        for licence, notice in NOTICES:
            b = bigrams(notice)
            dice = 2 * (a & b).total() / (a.total() + b.total())
            if dice >= threshold and (best is None or (-dice, licence) < best):
                best = (-dice, licence)
        if best:
            dice, n = out.get(best[1], (0, 0))
            out[best[1]] = (max(dice, -best[0]), n + 1)
    return {k: (round(d, 9), n) for k, (d, n) in out.items()}


def test_matches_brute_force(spark):
    mit, gpl = NOTICES[4][1], NOTICES[8][1]
    texts = [
        "some prose\nReleased under the MIT License.\nmore", "Released under the MIT License", "released UNDER the  mit -- license!",
        mit, mit.replace("Software", "Work", 2), mit.replace(", ", ",\n") + "\n\nunrelated words follow here", gpl,
        gpl.replace("3", "2"), gpl.replace("3", "9") + "\n" + gpl, "license", "the the the the", "word " * 50_000 + "\n" + gpl,
        "", "\n\n", "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.\nLicensed under CC BY-NC 4.0.",
    ]
    docs = spark.createDataFrame([(i, t, "n", "x") for i, t in enumerate(texts)], "doc_id int, text string, n string, licence string")
    got = {}
    for r in find_licences(docs, notice_table(spark)).collect():
        got.setdefault(r.doc_id, {})[r.licence] = (round(r.similarity, 9), r.passages)
    assert got == {i: b for i, t in enumerate(texts) if (b := brute(t))}


def test_null_texts_repeated_rows_and_empty_tables(spark):
    schema = "doc_id int, text string"
    rows = [(1, None), (2, "Released under the MIT License."), (2, "Released under the MIT License."), (None, "Licensed under CC BY 4.0.")]
    got = find_licences(spark.createDataFrame(rows, schema), notice_table(spark)).collect()
    assert sorted((r.doc_id or 0, r.licence, r.passages) for r in got) == [(0, "CC-BY-4.0", 1), (2, "MIT", 1)]
    assert find_licences(spark.createDataFrame([], schema), notice_table(spark)).collect() == []


def test_notices_inside_longer_passages(spark):
    mit, filler = NOTICES[4][1], "stone river lamp quiet " * 300
    texts = {
        "Copyright 2020 Acme. Licensed under CC BY 4.0.": {"CC-BY-4.0": 1},
        f"{filler} and this is licensed under CC BY-NC 4.0 by us, {filler}": {"CC-BY-NC-4.0": 1},
        f"{filler} {mit} {filler} Released under the MIT License. {filler}": {"MIT": 2},
        "We say: released under the MIT License, or licensed under CC BY-SA 4.0, as you like it.": {"MIT": 1, "CC-BY-SA-4.0": 1},
        f"{filler} This work is licensed under the GNU General Public License, version 3. {filler}": {"GPL-3.0": 1},
        f"{filler} the licence of a driver, licensed under no terms, {filler}": {},
    }
    got = {t: {} for t in texts}
    docs = spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")
    for r in find_licences(docs, notice_table(spark)).collect():
        got[r.doc_id][r.licence] = r.passages
    assert list(got.values()) == list(texts.values())


BSD_START = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

"""
BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

"""
BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY ARE DISCLAIMED."""


def test_kinds_and_versions_are_told_apart(spark):
    texts = {
        "All rights reserved.": {"LicenseRef-All-Rights-Reserved"},
        "Copyright 2020 Acme, all rights reserved, see our terms": {"LicenseRef-All-Rights-Reserved"},
        "This library is licensed under the GNU Lesser General Public License, version 2.1.": {"LGPL-2.1"},
        "This library is licensed under the GNU Lesser General Public License, version 3.": {"LGPL-3.0"},
        "It says: this work is licensed under the GNU General Public License, version 2. So be it.": {"GPL-2.0"},
        "Licensed under CC BY-ND 4.0.": {"CC-BY-ND-4.0"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": {"CC-BY-SA-3.0"},
        "Released under the ISC License.": {"ISC"},
        BSD_START + BSD_END: {"BSD", "BSD-2-Clause"},
        BSD_START + BSD_THIRD + BSD_END: {"BSD", "BSD-3-Clause"},
    }
    got = {t: set() for t in texts}
    for r in find_licences(spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string"), notice_table(spark)).collect():
        got[r.doc_id].add(r.licence)
    assert list(got.values()) == list(texts.values())


def test_every_notice_is_given_to_its_own_licence(spark):
    docs = spark.createDataFrame([(a, f"so {b} and on") for a, b in NOTICES], "doc_id string, text string")
    wrong = [(r.doc_id, r.licence, r.passage) for r in find_licences(docs, notice_table(spark)).collect() if r.doc_id != r.licence]
    assert not wrong
