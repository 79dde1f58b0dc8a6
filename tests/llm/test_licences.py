"""Licence texts are found whatever their layout; other texts are not."""

from importlib.resources import files
from textwrap import fill

from ledgerlens.llm import licences as li


def test_scan(spark):
    mit = next(text for name, text in li.KNOWN_TEXTS if len(text) > 500)
    reset = "Copyright (c) 2019 A. Person\n\n" + mit.upper().replace("\n\n", "\n  \n").replace(",", " ,").replace('"', "“")
    rows = [(1, reset, "x"), (2, "Some prose.\n  licensed under  CC-BY-NC 4.0 \nAll Rights Reserved", "x"),
            (3, mit + " And more.", "x"), (4, None, "x"), (5, "", "x"), (6, "Licensed under CC BY-NC 4.0. Or not.", "x"),
            (7, "Released under the MIT licence", "x"), (7, "Released under the MIT licence", "x"), (8, "…!\n" * 2000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licence string")
    known = li.known_digests(spark, li.KNOWN_TEXTS)
    found = {r.doc_id: (r.licences, r.entire) for r in li.licence_scan(docs, known).collect()}
    assert found == {1: (["MIT"], True), 2: (["CC-BY-NC-4.0", "all-rights-reserved"], False), 3: ([], False),
                     4: ([], False), 5: ([], False), 6: ([], False), 7: (["MIT"], True), 8: ([], False)}
    assert li.licence_scan(docs.limit(0), known).count() == 0


def test_full_texts_in_their_usual_forms(spark):
    mit = next(text for name, text in li.KNOWN_TEXTS if len(text) > 500)
    texts = {name: (files(li.__package__) / "licence_texts" / f"{name}.txt").read_text("utf-8") for name in li.TITLE_LINES}
    bsd = texts["BSD-3-Clause"].split("\n", 1)[1]
    rows = [("MIT", f"MIT License\n\nCopyright (c) Microsoft Corporation.\n\n{mit}"),
            ("MIT", f"The MIT License (MIT)\n\nCopyright Some Person <some@example.org>\n\n{mit}"),
            ("BSD-3-Clause", f"Copyright (c) 2020, Some Person\nAll rights reserved.\n{bsd}"),
            ("BSD-3-Clause", bsd.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")),
            ("Apache-2.0", texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Some Person")),
            ("Apache-2.0", texts["Apache-2.0"].split("APPENDIX")[0]),
            *texts.items(), *((name, text.split("\n\n", 1)[1]) for name, text in texts.items() if "BSD" in name),
            *((name, "\n\n".join(fill(part, width) for part in text.split("\n\n")))
              for name, text in (("MIT", mit), ("BSD-2-Clause", texts["BSD-2-Clause"])) for width in range(40, 100, 7))]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r for r in li.licence_scan(docs, li.known_digests(spark, li.KNOWN_TEXTS)).collect()}
    assert [(i, name) for i, (name, _) in enumerate(rows) if not found[i].entire or name not in found[i].licences] == []
