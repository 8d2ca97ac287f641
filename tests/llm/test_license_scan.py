import random
import re
import textwrap

from pyspark.sql import functions as F

from fanlens.llm.license_scan import TEMPLATES, align, scan
from tests.llm.helpers import docs_of


def test_alignment_is_ordered_and_finds_whole_copies():
    rng = random.Random(1)
    for _ in range(300):
        a, b = (rng.choices("abcdefghijklmnop", k=rng.randint(0, 30)) for _ in "ab")
        pairs = align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
        assert len(align(a, a)) == len(a)


def test_notices(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("aeioulnrst", k=5)) for _ in range(n))  # made-up words
    mit = TEMPLATES["MIT text"].replace("AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE COMPANY").upper()
    texts = [None, "", prose(50), f"{prose(7)}\n{TEMPLATES['GPL-3.0']}\n{prose(9000)}", f"{mit} {prose(30)} {TEMPLATES['MIT text']}",
             "Licensed under the\nApache license, version 2.0. " * 3, "This work is licensed", "licensed under the apache " + prose(20)]
    rows = {r[0]: r[1] for r in docs_of(spark, texts).select("doc_id", scan(F.col("text"))).collect()}
    assert [len(rows[i]) for i in range(8)] == [0, 0, 0, 1, 2, 3, 0, 0]
    assert tuple(rows[3][0]) == ("GPL-3.0", 1.0, 7, 19)
    assert {s.license for s in rows[4]} == {"MIT text"} and 0.95 < rows[4][0].coverage < 1 == rows[4][1].coverage
    assert [s.start for s in rows[5]] == [0, 7, 14]
    assert docs_of(spark, []).select(scan(F.col("text"))).collect() == []


def names(spark, texts):
    rows = docs_of(spark, texts).select("doc_id", scan(F.col("text")).alias("s")).collect()
    return [[s.license for s in r.s] for r in sorted(rows)]


def test_every_template_is_found_as_itself(spark):
    """Also behind comment signs, as in source files."""
    assert names(spark, list(TEMPLATES.values())) == [[name] for name in TEMPLATES]
    headers = {n: " * " + "\n * ".join(textwrap.wrap(t, 70)) for n, t in TEMPLATES.items() if n.endswith("header")}
    assert names(spark, list(headers.values())) == [[name] for name in headers]


def test_common_marks_in_source_files(spark):
    wrapped = " ".join(f"{w} //" if i % 2 else w for i, w in enumerate(TEMPLATES["MIT text"].split()))
    cases = {"SPDX-License-Identifier: MIT": ["MIT"], "/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */ int x;": ["GPL-2.0-only", "MIT"],
             "# SPDX-License-Identifier:": [], "Licensed under the GNU GPL v3.": ["GPL-3.0 name"], "Licensed under the GNU LGPL v3.": ["LGPL-3.0 name"],
             "This project is licensed under the terms of the MIT license.": ["MIT terms"], f"// {wrapped}": ["MIT text"]}
    assert names(spark, list(cases)) == list(cases.values())


def test_words_that_tell_licenses_apart(spark):
    cases = {"Released under the BSD License.": ["BSD"], "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
             "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
             "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
             "Released under the Example License.": [], "Licensed under CC BY-NC 9.0.": [],
             "Released under the MIT License. Licensed under the Apache License, Version 2.0.": ["MIT", "Apache-2.0"],
             re.sub("(?i)GNU General", "GNU Affero General", TEMPLATES["GPL-3.0 text"]): ["AGPL-3.0 header"]}
    assert names(spark, list(cases)) == list(cases.values())
