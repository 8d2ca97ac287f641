"""License notices in texts, found by patience alignment with template texts.

Text and template are aligned at the words that are unique in both; the longest increasing
subsequence of these anchors keeps their order, and the gaps between them are aligned the same way.
The share of template words that get a partner is the coverage, so a notice with other names, line
breaks or small changes still counts. The words that name a license, its variant and its version must
all be there in a notice. Of templates that match the same words, the one that explains most is reported.

Only stretches with runs of three template words are aligned, one run for each ten words of the
template; hashes of such runs are compared for a whole batch at a time. Words without a letter or digit, such as
comment signs, are passed over. SPDX lines name their licenses themselves and need no template."""

from __future__ import annotations

import functools
import re
from bisect import bisect_left
from collections import Counter
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fanlens.llm.text import Words, chunks

_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution. """
_ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
    acknowledgement: This product includes software developed by the organization. """
_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission. """
_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
    ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
    LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
    CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
    SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_GNU_HEADER = """This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
    This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
    of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received a
    copy of the GNU {name} along with this {what}."""
_GNU = {"GPL": ("program", "General Public License", ("2", "3")), "AGPL": ("program", "Affero General Public License", ("3",)),
        "LGPL": ("library", "Lesser General Public License", ("2.1", "3"))}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Public license notices, file headers and full texts, by SPDX identifier where there is one.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
        BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
        language governing permissions and limitations under the License.""",
    "MIT": "Released under the MIT License.",
    "ISC": "Licensed under the ISC License.",
    "BSD": "Licensed under the BSD License.",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0.",
    "MPL-2.0 header": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "CC0-1.0": "Licensed under CC0 1.0.",
    "MIT text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
        NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
        EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
        ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC text": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
        PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
        DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
        NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause text": _CONDITIONS + _DISCLAIMER,
    "BSD-3-Clause text": f"{_CONDITIONS}3. {_ENDORSEMENT}{_DISCLAIMER}",
    "BSD-4-Clause text": f"{_CONDITIONS}{_ADVERTISING}4. {_ENDORSEMENT}{_DISCLAIMER}",
}
for _id in ("MIT", "ISC", "BSD", "BSD-2-Clause", "BSD-3-Clause"):
    TEMPLATES[f"{_id} terms"] = f"This project is licensed under the terms of the {_id.replace('-', ' ', 1)} license."
for _id, (_what, _name, _versions) in _GNU.items():
    for _v in _versions:
        _key = f"{_id}-{_v}" if "." in _v else f"{_id}-{_v}.0"
        TEMPLATES[_key] = f"This work is licensed under the GNU {_name}, version {_v}."
        TEMPLATES[f"{_key} short"] = f"Licensed under the {_id}v{_v}."
        TEMPLATES[f"{_key} name"] = f"Licensed under the GNU {_id} v{_v}."
        TEMPLATES[f"{_key} header"] = _GNU_HEADER.format(what=_what, name=_name, version=_v)
for _id, _name in _CC.items():
    for _v, _scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        TEMPLATES[f"CC-{_id}-{_v}"] = f"Licensed under CC {_id} {_v}."
        TEMPLATES[f"CC-{_id}-{_v} notice"] = f"This work is licensed under a Creative Commons {_name} {_v} {_scope} License."
for _file in sorted(files("fanlens.llm").joinpath("licenses").iterdir(), key=lambda f: f.name):
    TEMPLATES[f"{_file.name.removesuffix('.txt')} text"] = _file.read_text(encoding="utf-8")

#: Words that tell licenses apart, besides those with a digit; nothing may stand between a NAME and the word after it.
NAMES = {"apache", "mit", "isc", "bsd", "mozilla", "gnu", "cc"}
VARIANT = re.compile(r".*\d.*|by(-\w+)*|attribution(-\w+)*|lesser|affero|[al]?gpl")
#: Longer templates are told apart by their wording.
NOTICE_WORDS = 150
RUN = 3
SPDX = b"spdx-license-identifier:"
JOINED = {"and", "or", "with"}


def _bare(word: str) -> str:
    return word.strip(".,;:()\"'").lower()


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of equal words, increasing in both lists."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, k, j, m = todo.pop()
        while i < k and j < m and a[i] == b[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        while i < k and j < m and a[k - 1] == b[m - 1]:
            k, m = k - 1, m - 1
            out.append((k, m))
        once = [{w: p for p, w in enumerate(x, s) if n[w] == 1} for x, s in ((a[i:k], i), (b[j:m], j)) for n in [Counter(x)]]
        anchors = sorted((p, once[1][w]) for w, p in once[0].items() if w in once[1])
        tails, back, ends = [], [], []  # longest increasing subsequence of the template places
        for n, (_, place) in enumerate(anchors):
            at = bisect_left(tails, place)
            tails[at:at + 1], ends[at:at + 1] = [place], [n]
            back.append(ends[at - 1] if at else -1)
        chain, n = [], ends[-1] if ends else -1
        while n >= 0:
            chain.append(anchors[n])
            n = back[n]
        for p, q in chain:
            out.append((p, q))
            todo.append((p + 1, k, q + 1, m))
            k, m = p, q
        if chain:
            todo.append((i, k, j, m))
    return sorted(out)


class _Solid(Words):
    """The words that hold a letter, a digit or a character beyond ASCII. ``all_bounds``: bounds among all
    words; ``places``: number of each kept word among them."""

    def __init__(self, texts: list[str]):
        super().__init__(texts, fold=True)
        telling = np.append(0, np.cumsum(_TELLING[self.data]))
        self.places = np.flatnonzero(telling[self.ends] > telling[self.starts])
        self.hashes, self.starts, self.ends = self.hashes[self.places], self.starts[self.places], self.ends[self.places]
        self.all_bounds, self.bounds = self.bounds, np.searchsorted(self.places, self.bounds)

    def read(self, lo: int, hi: int) -> list[str]:
        return [_bare(self.data[a:b].tobytes().decode("utf-8", "replace")) for a, b in zip(self.starts[lo:hi], self.ends[lo:hi])]


_TELLING = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])
_SPDX = _Solid([SPDX.decode()]).hashes[0]


class _Templates:
    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self.names = [n for n, _ in templates]
        solid = [_Solid([t]) for _, t in templates]
        self.words, runs = [s.read(0, len(s.hashes)) for s in solid], [s.windows(RUN) for s in solid]
        self.keys = np.concatenate(runs)
        self.owners = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.owners = self.keys[order], self.owners[order]
        self.hint = np.zeros(1 << 24, bool)
        self.hint[(self.keys >> np.uint64(40)).astype(np.int64)] = True
        self.telling = [{j for j, w in enumerate(t) if w in NAMES or VARIANT.fullmatch(w)} if len(t) < NOTICE_WORDS else set()
                        for t in self.words]

    def hits(self, runs: np.ndarray) -> dict[int, list[int]]:
        """Template number -> word places at which one of its runs begins."""
        places = np.flatnonzero(self.hint[(runs >> np.uint64(40)).astype(np.int64)])
        first, last = (np.searchsorted(self.keys, runs[places], side=s).tolist() for s in ("left", "right"))
        out: dict[int, dict[int, None]] = {}
        for p, a, b in zip(places.tolist(), first, last):
            for owner in self.owners[a:b].tolist():
                out.setdefault(owner, {})[p] = None
        return {t: list(found) for t, found in out.items()}

    def names_it(self, t: int, own: list[str], pairs: list[tuple[int, int]]) -> bool:
        """Whether the aligned words hold all that tells the license apart, and no longer name than its own."""
        if not self.telling[t] <= {j for _, j in pairs}:
            return False
        return not any(self.words[t][j] in NAMES and n == j + 1 and any(re.search(r"\w", w) for w in own[i + 1:m])
                       for (i, j), (m, n) in zip(pairs, pairs[1:]))

    def scan(self, texts: list[str], least: float) -> list[list[tuple[str, float, int, int]]]:
        words, found = _Solid(texts), [[] for _ in texts]
        for t, places in self.hits(words.windows(RUN)).items():
            size, done, tried = len(self.words[t]), -1, -1
            for p in places:
                if p < done or p < tried:
                    continue
                i = int(np.searchsorted(words.bounds, p, side="right")) - 1
                lo, hi = max(int(words.bounds[i]), done, p - size // 2), min(int(words.bounds[i + 1]), p + size + size // 4 + 1)
                if bisect_left(places, hi) - bisect_left(places, lo) < size // 10:
                    continue
                own = words.read(lo, hi)
                pairs = align(own, self.words[t])
                if pairs and len(pairs) >= least * size and self.names_it(t, own, pairs):
                    done = lo + pairs[-1][0] + 1
                    proof = {lo + a for a, b in pairs if b in self.telling[t] or not self.telling[t]}
                    found[i].append((len(pairs), len(pairs) / size, t, {lo + a for a, _ in pairs}, proof))
                elif size >= NOTICE_WORDS:  # a copy that begins in the next quarter would have been in sight
                    tried = min(p + size // 4, int(words.bounds[i + 1]))
        out = [self.best(x) for x in found]
        for p in np.flatnonzero(words.hashes == _SPDX).tolist():
            i = int(np.searchsorted(words.bounds, p, side="right")) - 1
            out[i] += self.identifiers(words, p + 1, int(words.bounds[i + 1]))
        return [sorted(((n, c, int(words.places[a] - start), int(words.places[b - 1] + 1 - start)) for n, c, a, b in x), key=lambda s: (s[2], s[0]))
                for x, start in zip(out, words.all_bounds)]

    @staticmethod
    def identifiers(words: _Solid, at: int, end: int) -> list[tuple[str, float, int, int]]:
        """The licenses of an SPDX line, such as ``MIT`` or ``(MIT OR Apache-2.0)``, from its word ``at`` on."""
        out = []
        while at < end:
            name = words.data[words.starts[at]:words.ends[at]].tobytes().decode("utf-8", "replace").strip("(),;\"'*/")
            out.append((name, 1.0, at, at + 1))
            if at + 2 >= end or words.read(at + 1, at + 2)[0] not in JOINED:
                break
            at += 2
        return out

    def best(self, found: list[tuple]) -> list[tuple[str, float, int, int]]:
        """Without those whose telling words mostly belong to a template that explains more words."""
        taken, out = set(), []
        for _, coverage, t, places, proof in sorted(found, key=lambda x: (-x[0], -x[1], x[2])):
            if 2 * len(proof & taken) < len(proof):
                taken |= places
                out.append((self.names[t], coverage, min(places), max(places) + 1))
        return out


@functools.cache
def _templates(templates: tuple[tuple[str, str], ...]) -> _Templates:
    return _Templates(templates)


def scan(text: Column, templates: dict[str, str] | None = None, least: float = 0.8) -> Column:
    """``array<struct<license, coverage, start, end>>``: every stretch of words (numbered from 0, the end
    exclusive) that covers at least the share ``least`` of a template's words, among them those that tell
    the license apart, case and outer punctuation aside; and every license that an SPDX line names, with coverage 1. NULL and empty texts have none. Templates need three words or more."""
    known = tuple((templates or TEMPLATES).items())

    @F.arrow_udf("array<struct<license: string, coverage: double, start: int, end: int>>")
    def run(col: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
        found = [x for part in chunks(col) for x in _templates(known).scan(part, least)]
        return pa.array([[dict(zip(("license", "coverage", "start", "end"), s)) for s in x] for x in found], kind)

    return run.asNondeterministic()(text)
