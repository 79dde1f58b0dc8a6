"""Known licence texts in documents, by a join on canonical digests.

A text is brought to canonical form (lower case, one spelling for equivalent
words, no punctuation, no copyright lines) and hashed as a whole. Equal digests
mean equal licence texts. Both the entire text of a document and each of its
lines are looked up, since most documents state their licence in one line.
Full texts are known in their usual forms, such as with and without the title.
"""

from __future__ import annotations

from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Spellings that mean the same in a licence, each with the form used instead.
EQUIVALENT = {
    "licence": "license", "sublicence": "sublicense", "organisation": "organization", "authorised": "authorized",
    "http://": "https://", "©": "(c)", "&": " and ", "merchantibility": "merchantability", "per cent": "percent",
}

# Licence texts and the notices commonly used in their place.
KNOWN_TEXTS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
    ("all-rights-reserved", "All rights reserved."),
]

# Licences in the folder licence_texts, each with the number of lines of its title.
TITLE_LINES = {
    "Apache-2.0": 3, "BSD-2-Clause": 1, "BSD-3-Clause": 1, "CC0-1.0": 2, "GPL-2.0": 2, "GPL-3.0": 2, "LGPL-2.0": 2,
    "LGPL-2.1": 2, "LGPL-3.0": 2, "MPL-1.1": 2, "MPL-2.0": 1,
}
# Other titles in use.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "BSD-2-Clause": ["The 2-Clause BSD License", "BSD License"],
    "BSD-3-Clause": ["The 3-Clause BSD License", "BSD License"],
}
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Words that follow "copyright" in the sentences of licences, where a line may start with it.
_IN_SENTENCES = ("holders?|owners?|ownership|notices?|laws?|lines?|disclaimers?|interests?|permissions?|licenses?|treaty|"
                 "treaties|statements?|patents?|doctrines|rights?|protection|like|and|or|the|those|on|in|if|is|are|also|to|for|of")
COPYRIGHT_LINE = ("^((c |copyright )+([0-9]{4}|c [0-9]{4})|(c )?copyright c( |$)"
                  f"|(c )?copyright (?!({_IN_SENTENCES})( |$)))")


def usual_forms(name: str, title: str, body: str) -> list[tuple[str, str]]:
    """A full licence text with and without its title, a reservation of rights, list numbers and what follows its terms."""
    bodies = {body, body.replace("\n1. ", "\n* ").replace("\n2. ", "\n* ").replace("\n3. ", "\n* ")} if "BSD" in name else {body}
    if END_OF_TERMS in body:
        terms = body[:body.index(END_OF_TERMS)]
        bodies |= {terms, terms + END_OF_TERMS}
    titles = {"", title, *TITLES.get(name, [])}
    return [(name, "\n".join(parts)) for parts in product(sorted(titles), ("", "All rights reserved."), sorted(bodies))]


def _full_texts() -> list[tuple[str, str]]:
    found = [form for name, text in KNOWN_TEXTS if len(text) > 500 for form in usual_forms(name, "", text)]
    for name, n in TITLE_LINES.items():
        text = (files(__package__) / "licence_texts" / f"{name}.txt").read_text("utf-8")
        lines = [line.strip() for line in text.splitlines() if line.strip()]
        found += usual_forms(name, "\n".join(lines[:n]), "\n".join(lines[n:]))
    return found


KNOWN_TEXTS += _full_texts()


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line; lines left empty and copyright lines are dropped."""
    text = F.lower(text)
    for spelling, instead in EQUIVALENT.items():
        text = F.replace(text, F.lit(spelling), F.lit(instead))
    lines = F.split(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}\n]+", " "), " ?\n ?")
    return F.filter(F.transform(lines, lambda line: F.trim(line)),
                    lambda line: (line != "") & ~line.rlike(COPYRIGHT_LINE))


def digests(lines: Column) -> Column:
    """The digest of the whole text, then that of each line."""
    return F.transform(F.concat(F.array(F.array_join(lines, " ")), lines), lambda part: F.sha2(part, 256))


def known_digests(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """``digest, licence`` for each pair of a licence's name and text."""
    known = spark.createDataFrame(texts, "licence string, text string")
    return known.select(digests(canonical_lines(F.col("text")))[0].alias("digest"), "licence").distinct()


def licence_scan(documents: DataFrame, known: DataFrame) -> DataFrame:
    """The known licences that each document states.

    ``documents`` needs ``doc_id`` and ``text``, ``known`` is a table of
    ``digest, licence``; other columns are ignored. Returns one row per
    distinct ``doc_id``: ``licences``, the sorted names of those whose text is
    the entire document or one of its lines (empty if none, also for null and
    empty texts), and ``entire``, whether the whole document is a licence text.
    """
    parts = documents.select("doc_id", F.posexplode_outer(digests(canonical_lines(F.col("text")))).alias("part", "digest"))
    return (parts.join(known.select("digest", "licence"), "digest", "left").groupBy("doc_id")
            .agg(F.sort_array(F.collect_set("licence")).alias("licences"),
                 F.coalesce(F.max((F.col("part") == 0) & F.col("licence").isNotNull()), F.lit(False)).alias("entire")))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The known licences that every document in ``folder`` states."""
    return licence_scan(spark.read.parquet(f"{folder}/documents.parquet"), known_digests(spark, KNOWN_TEXTS))
