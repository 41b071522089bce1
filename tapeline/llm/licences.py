"""Find known licence texts and notices by the digest of their canonical form.

The catalogue has the texts in ``licence_texts``, one file per licence, and the notices
below.  All of it is DataFrame expressions and a join with the catalogue.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licence texts use for the same word or phrase.
EQUIVALENT_SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "organisation": "organization", "authorisation": "authorization", "favour": "favor",
    "per cent": "percent", "non commercial": "noncommercial", "https": "http",
    "copyright owner": "copyright holder", "copyright owners": "copyright holders",
}
# Catalogues with more texts are joined by shuffling instead of broadcasting.
MAX_BROADCAST_ROWS = 50_000
# A line is compared with the texts that begin with the same words: this many, or fewer for
# texts that are shorter.
LEAD_WORDS, SHORT_LEAD_WORDS = 8, 3
TEXTS = Path(__file__).parent / "licence_texts"

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any
means."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/."""

# The part that all BSD licences share, whoever the copyright holder is.
BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
{}Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.
{}Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""

# Licence, and a text or notice that names it.
KNOWN_LICENCES = [
    ("MIT", MIT),
    ("MIT", "MIT License\n\n" + MIT),
    ("ISC", ISC),
    ("ISC", "ISC License\n\n" + ISC),
    ("Unlicense", UNLICENSE),
    ("Apache-2.0", APACHE_HEADER),
    ("MPL-2.0", MPL_HEADER),
    ("BSD", BSD_CONDITIONS.format("", "")),
    ("BSD", BSD_CONDITIONS.format("1. ", "2. ")),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("all-rights-reserved", "All rights reserved."),
]

# Names that one-line notices use.
NAMES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD": ["BSD License"], "BSD-2-Clause": ["BSD 2-Clause License"], "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    **{f"{short}-{version}": [f"GNU {name} v{version}", f"GNU {name}, version {version.removesuffix('.0')}",
                              f"GNU {name} version {version.removesuffix('.0')}"]
       for short, name, versions in [("GPL", "General Public License", ["2.0", "3.0"]),
                                     ("LGPL", "Lesser General Public License", ["2.1", "3.0"]),
                                     ("AGPL", "Affero General Public License", ["3.0"])]
       for version in versions},
    **{f"CC-{short}-{version}": [f"CC {short} {version}", f"Creative Commons {name} {version} {area} License"]
       for version, area in [("3.0", "Unported"), ("4.0", "International")]
       for short, name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                           ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                           ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                           ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]},
}
NOTICES = ["{}", "Licensed under {}", "Licensed under the {}", "Released under the {}", "Distributed under the {}",
           "This work is licensed under {}", "This work is licensed under the {}", "This work is licensed under a {}",
           "This project is licensed under the {}"]


def worded_lines(text: Column) -> Column:
    """``text, position`` of the lines that have words, in canonical form.

    That is lower case, without copyright lines, punctuation and differences in spelling.
    """
    plain = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\n]*(copyright\b|\(c\)|©)[^\n]*\d{4}[^\n]*$", " ")
    words = F.regexp_replace(F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " "), " ?\n ?", " \n ")
    spellings = dict(EQUIVALENT_SPELLINGS)
    for old, new in EQUIVALENT_SPELLINGS.items():
        if " " in old:  # also with a line break inside
            spellings[old.replace(" ", " \n ")] = new.replace(" ", " \n ") if " " in new else new + " \n"
    same = reduce(lambda column, pair: F.replace(column, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")),
                  spellings.items(), F.concat(F.lit(" "), words, F.lit(" ")))
    lines = F.transform(F.split(same, "\n", -1), lambda line, i: F.struct(F.trim(line).alias("text"), i.alias("position")))
    return F.filter(lines, lambda line: line["text"] != "")


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, text`` of the built-in catalogue."""
    rows = list(KNOWN_LICENCES)
    for file in sorted(TEXTS.glob("*.txt")):
        text = file.read_text("utf-8")
        rows.append((file.stem, text))
        # The terms alone, as titles, addresses and the advice after the end vary.
        start, end = text.find("TERMS AND CONDITIONS"), text.find("END OF TERMS AND CONDITIONS")
        if 0 <= start < end:
            rows.append((file.stem, text[start:end]))
    rows += [(licence, notice.format(name)) for licence, names in NAMES.items() for name in names for notice in NOTICES]
    rows += [(licence, f"SPDX-License-Identifier: {licence}") for licence in NAMES]
    return spark.createDataFrame(rows, "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, scope, position, licence`` wherever an entire text equals a known one.

    Compared are the whole document (``scope`` "document", ``position`` 0), each of its
    lines ("line", counted from 0) and each run of neighbouring lines ("lines", at the first
    one), so that a text inside a document is found too, however it is wrapped.  Both
    sides are compared in canonical form; a text that has no words in that form, such as a
    null or empty one, matches nothing.  ``known`` has ``licence`` and ``text``; equal
    texts of several licences give a row each.
    """
    text = F.array_join(worded_lines(F.col("text"))["text"], " ")
    catalogue = (known.select("licence", text.alias("text")).filter("text <> ''").distinct()
                 .withColumn("n_words", F.size(F.split("text", " "))))
    shortest, count = catalogue.agg(F.min("n_words"), F.count(F.lit(1))).first()
    few = min(SHORT_LEAD_WORDS, shortest or 1)
    begins = lambda text, n: F.substring_index(text, " ", n)
    catalogue = catalogue.select(
        "licence", F.when(F.col("n_words") < LEAD_WORDS, begins("text", few)).otherwise(begins("text", LEAD_WORDS)).alias("lead"),
        F.length("text").alias("size"), F.sha2("text", 256).alias("digest"), "n_words")
    # No text has more lines than words.
    reach = {r.lead: r.n for r in catalogue.groupBy("lead").agg(F.max("n_words").alias("n")).collect()}
    longest = F.create_map(*[F.lit(x) for pair in (reach or {"": 0}).items() for x in pair])

    texts = F.col("lines.text")
    lead = lambda n: F.filter(F.transform("texts", lambda _, i: F.struct(
        i.alias("at"), begins(F.array_join(F.slice("texts", i + 1, n), " "), n).alias("lead"))), lambda x: x["lead"].isin(list(reach)))
    found = (docs.select("doc_id", F.contains("text", F.lit("\n")).alias("wrapped"), worded_lines(F.col("text")).alias("lines"))
             .select("doc_id", "wrapped", texts.alias("texts"), F.col("lines.position").alias("positions"))
             .select("doc_id", "wrapped", "texts", "positions", F.array_distinct(F.concat(lead(LEAD_WORDS), lead(few))).alias("leads"))
             .select("doc_id", "wrapped", F.size("texts").alias("n_lines"), F.explode(F.transform("leads", lambda x: F.struct(
                 x["at"].alias("at"), x["lead"].alias("lead"), F.get("positions", x["at"]).alias("position"),
                 F.array_join(F.slice("texts", x["at"] + 1, F.element_at(longest, x["lead"])), "\n").alias("run")))).alias("x"))
             .select("doc_id", "wrapped", "n_lines", "x.*"))
    run = F.left("run", F.col("size"))
    ends = F.substring("run", F.col("size") + 1, F.lit(1)).isin("", "\n")
    matches = (found.join(F.broadcast(catalogue) if count <= MAX_BROADCAST_ROWS else catalogue, "lead")
               .filter(ends & (F.sha2(F.translate(run, "\n", " "), 256) == F.col("digest")))
               .withColumn("n", F.size(F.split(run, "\n"))))
    whole, one = (F.col("at") == 0) & (F.col("n") == F.col("n_lines")), F.col("n") == 1
    place = lambda scope, position: F.struct(F.lit(scope).alias("scope"), position.cast("int").alias("position"))
    # A text of one line is covered by the whole.
    places = F.array_compact(F.array(F.when(whole, place("document", F.lit(0))),
                                     F.when(one & F.col("wrapped"), place("line", F.col("position"))),
                                     F.when(~one & ~whole, place("lines", F.col("position")))))
    return matches.select("doc_id", "licence", F.explode(places).alias("x")).select("doc_id", "x.scope", "x.position", "licence").distinct()
