"""License detection with ordered signature rules.

Licenses have hand-written signatures of their names and versions, which are looked for by themselves, in a license notice
and in an SPDX line, and of sentences from their texts, which tell a license that does not name itself. Identifiers such as
``MIT`` count where a line declares them (``SPDX-License-Identifier: MIT OR ISC`` or ``"license": "MIT"``). A rule runs only on
texts that hold its keyword. Where detections overlap, one that lies within another of the same or a higher priority
gives way.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chargeflow.llm.batches import add_columns
from chargeflow.llm.words import FOLD, find_words, text_bytes

#: Bytes of words: digits, small letters and all of UTF-8 beyond ASCII; texts are lower-cased before.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_IN, _GAP = r"[0-9a-z\x80-\xff]", r"[^0-9a-z\x80-\xff]+"

#: Phrases whose every place counts, and their labels.
BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: What may stand between the name of a GNU license and its version.
_NOTICE = "(gpl) (agpl) (lgpl) (as published by the free software foundation) (either)"
#: label: signatures. Words stand between single blanks, which match any gap; a word in
#: brackets may be absent. ``#3`` is a version: 3, v3, v 3 or version 3; ``...`` is up to 2000 bytes of any text.
LICENSES = {
    "agpl-3.0": (f"affero general public license {_NOTICE} #3", "affero gpl #3", "agpl #3", "agplv3"),
    "agpl": ("gnu affero general public license", "affero general public license"),
    "gpl-3.0": (f"gnu general public license {_NOTICE} #3", "gpl #3", "gplv3"),
    "gpl-2.0": (f"gnu general public license {_NOTICE} #2", "gpl #2", "gplv2"),
    "lgpl-3.0": (f"lesser general public license {_NOTICE} #3", "lgpl #3", "lgplv3"),
    "lgpl-2.1": (f"lesser general public license {_NOTICE} #2 1", "lgpl #2 1", "lgplv2 1"),
    "lgpl-2.0": (f"library general public license {_NOTICE} #2",),
    "lgpl": ("gnu lesser general public license", "lesser general public license", "library general public license"),
    "gfdl": ("gnu free documentation license",),
    "apache-2.0": ("apache license #2 0", "apache software license #2 0", "apache #2 0",
                   "apache org licenses license 2 0"),
    "apache-1.1": ("apache license #1 1", "apache software license #1 1"),
    "bsd-2-clause": ("bsd 2 clause (license)", "simplified bsd (license)", "freebsd license"),
    "bsd-3-clause": ("bsd 3 clause (license)", "new bsd license", "modified bsd license"),
    "bsd-4-clause": ("bsd 4 clause (license)", "original bsd license"),
    "bsd": ("bsd license", "bsd style license"),
    "0bsd": ("zero clause bsd (license)", "0bsd"),
    "mpl-2.0": ("mozilla public license #2 0", "mpl #2 0"),
    "mpl-1.1": ("mozilla public license #1 1", "mpl #1 1"),
    "mpl": ("mozilla public license",),
    "epl-2.0": ("eclipse public license #2 0", "epl #2 0"),
    "epl-1.0": ("eclipse public license #1 0", "epl #1 0"),
    "epl": ("eclipse public license",),
    "cddl": ("common development and distribution license",),
    "eupl": ("european union public licence", "european union public license"),
    "isc": ("isc license",),
    "zlib": ("zlib license", "zlib libpng license"),
    "unlicense": ("the unlicense", "unlicense org"),
    "wtfpl": ("wtfpl",),
    "artistic-2.0": ("artistic license #2 0",),
    "artistic": ("artistic license",),
    "boost-1.0": ("boost software license",),
    "python-2.0": ("python software foundation license", "psf license"),
    "php-3.0": ("php license",),
    "ruby": ("ruby license",),
    "postgresql": ("postgresql license",),
    "openssl": ("openssl license",),
    "ofl-1.1": ("sil open font license",),
    "ms-pl": ("microsoft public license",),
    "ms-rl": ("microsoft reciprocal license",),
    "bsl-1.1": ("business source license",),
    "sspl-1.0": ("server side public license",),
    "elastic-2.0": ("elastic license",),
    "odbl": ("open database license", "open data commons open database license"),
    "odc-by": ("open data commons attribution license",),
    "pddl": ("public domain dedication and license",),
    "cc0": ("cc0 (1 0) (universal)", "cc0"),
    "cc-by-nc-nd": ("cc by nc nd (4 0)", "cc by nc nd (3 0)"),
    "cc-by-nc-sa": ("cc by nc sa (4 0)", "cc by nc sa (3 0)"),
    "cc-by-nc": ("cc by nc (4 0)", "cc by nc (3 0)"),
    "cc-by-nd": ("cc by nd (4 0)", "cc by nd (3 0)"),
    "cc-by-sa": ("cc by sa (4 0)", "cc by sa (3 0)"),
    "cc-by-nc-4.0": ("creative commons attribution noncommercial (4 0) (international)",
                     "creative commons attribution non commercial (4 0) (international)"),
    "cc-by-sa-4.0": ("creative commons attribution sharealike (4 0) (international)",
                     "creative commons attribution share alike (4 0) (international)"),
    "cc-by-4.0": ("cc by 4 0", "creative commons attribution 4 0 (international)"),
    "creative-commons": ("creative commons license", "creativecommons org licenses"),
    "public-domain": ("released into the public domain", "dedicated to the public domain"),
    "all-rights-reserved": ("all rights reserved",),
    "proprietary": ("proprietary and confidential", "proprietary license"),
}
_FREE = "permission is hereby granted free of charge"
_FORMS = "redistribution and use in source and binary forms"
_USE = "permission to use copy modify (and) (or) distribute this software"
#: Sentences of license texts and notices, which need no name beside them.
BODIES = {
    "mit": (_FREE, "licensed under (the) (terms) (of) (the) mit"),
    "boost-1.0": (f"{_FREE} to any person or organization obtaining a copy of the software and accompanying documentation",),
    "ofl-1.1": (f"{_FREE} to any person obtaining a copy of the font software",),
    "bsd": (_FORMS, "licensed under (the) (terms) (of) (the) bsd"),
    "bsd-2-clause": (f"{_FORMS} ... other materials provided with the distribution this software is provided by",),
    "bsd-3-clause": (f"{_FORMS} ... neither the name", f"{_FORMS} ... may not be used to endorse or promote products"),
    "bsd-4-clause": (f"{_FORMS} ... all advertising materials mentioning features ... "
                     "may not be used to endorse or promote products derived",),
    "isc": (f"{_USE} for any purpose with or without fee is hereby granted", "licensed under (the) (terms) (of) (the) isc"),
    "0bsd": (f"{_USE} for any purpose with or without fee is hereby granted the software is provided",),
    "postgresql": (f"{_USE} and its documentation for any purpose without fee and without a written agreement",),
    "zlib": ("this software is provided as is without any express or implied warranty in no event will the authors",),
    "unlicense": ("this is free and unencumbered software released into the public domain",),
    "wtfpl": ("do what the fuck you want to public license",),
    "openssl": ("software developed by the openssl project",),
    "python-2.0": ("psf is making python available to licensee",),
    "artistic": ("the intent of this document is to state the conditions under which a package may be copied",),
    "apache-1.1": ("this product includes software developed by the apache software foundation",),
}
#: SPDX identifiers in small letters, without what follows a GNU version, and their labels.
IDENTIFIERS = {name: name for name in (
    "mit mit-0 isc 0bsd bsd-2-clause bsd-3-clause bsd-4-clause apache-1.1 apache-2.0 mpl-1.1 mpl-2.0 epl-1.0 epl-2.0 "
    "gpl-2.0 gpl-3.0 lgpl-2.0 lgpl-2.1 lgpl-3.0 agpl-3.0 zlib unlicense wtfpl artistic-2.0 python-2.0 ruby postgresql "
    "openssl ofl-1.1 ms-pl ms-rl sspl-1.0 elastic-2.0 cc-by-4.0 cc-by-sa-4.0 cc-by-nc-4.0").split()} | {
    "bsl-1.0": "boost-1.0", "busl-1.1": "bsl-1.1", "php-3.0": "php-3.0", "php-3.01": "php-3.0", "psf-2.0": "python-2.0",
    "cddl-1.0": "cddl", "cddl-1.1": "cddl", "eupl-1.1": "eupl", "eupl-1.2": "eupl", "odbl-1.0": "odbl", "odc-by-1.0": "odc-by",
    "pddl-1.0": "pddl", "cc0-1.0": "cc0", "cc-by-nc-nd-4.0": "cc-by-nc-nd", "cc-by-nc-sa-4.0": "cc-by-nc-sa",
    "cc-by-nd-4.0": "cc-by-nd", "artistic-1.0": "artistic", "gfdl-1.2": "gfdl", "gfdl-1.3": "gfdl", "gpl-2": "gpl-2.0",
    "gpl-3": "gpl-3.0"}
_ID = rb"[0-9a-z][0-9a-z.+-]*"
#: A line that declares a license, and the identifiers in it.
DECLARED = re.compile(rb"license(?:-identifier)?[\"']?[ \t]*[:=][ \t\"'(\[]*(" + _ID
                      + rb"(?:[ \t()]+(?:or|and|with)[ \t(]+" + _ID + rb")*)")
IDENTIFIER, LATER = re.compile(_ID), re.compile(r"(-only|-or-later|\+|\.)+$")

#: What a signature is looked for in: extra words before it, their priority, and how much a match tells.
CONTEXTS = (
    ("spdx license identifier", 3, 0.95),
    ("licensed|released|distributed|published|available under (the) (terms) (of) (the)", 2, 0.9),
    ("", 1, 0.6),
)


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int
    weight: float
    base: bool = False


def signature(words: str) -> tuple[bytes, re.Pattern]:
    """The longest word that any match holds, and a bytes pattern of the words with any gaps between them."""
    out, longest = "", ""
    for word in re.findall(r"\([^)]*\)|\S+", words):
        inner = _GAP.join(word.strip("()").split())
        if word == "...":
            out += r"[\x00-\xff]{0,2000}?"
        elif word[0] == "#":
            out += f"{_GAP}(?:(?:version|v)(?:{_GAP})?)?{word[1:]}"
        elif word[0] == "(":
            out += f"(?:{_GAP}(?:{inner}))?"
        elif "|" in word:
            out += (_GAP if out else f"(?<!{_IN})") + f"(?:{inner})"
        else:
            # the pattern starts with plain letters, which are quick to find; only then it looks back
            out += _GAP + inner if out else f"{inner}(?<!{_IN}{inner})"
            longest = max(longest, word, key=len)
    return longest.encode(), re.compile(f"{out}(?!{_IN})".encode("latin-1"))


def rules() -> list[Rule]:
    """All rules; earlier ones win among equals."""
    out = [Rule(label, *signature(phrase), 1, 0.6, True) for phrase, label in BASE.items()]
    out += [Rule(label, *signature(body), 2, 0.9) for label, bodies in BODIES.items() for body in bodies]
    for before, priority, weight in CONTEXTS:
        for label, names in LICENSES.items():
            out += [Rule(label, *signature(f"{before} {name}".strip()), priority, weight) for name in names]
    return out


@dataclass(frozen=True)
class Detection:
    start: int
    end: int
    rule: Rule


def resolve(found: list[Detection]) -> list[Detection]:
    """Detections without those within another of the same or a higher priority; base ones always stay."""
    order = sorted(found, key=lambda d: (-d.rule.priority, d.start - d.end))
    spans = sorted((d.start, -d.end, k) for k, d in enumerate(order) if not d.rule.base)
    covered = set()
    for priority in {d.rule.priority for d in order}:
        reach = -1  # the furthest end of all that start no later
        for _, end, k in spans:
            if order[k].rule.priority >= priority:
                if order[k].rule.priority == priority and -end <= reach:
                    covered.add(k)
                reach = max(reach, -end)
    return [d for k, d in enumerate(order) if k not in covered]


def declared(text: bytes) -> list[Detection]:
    """The known identifiers in lines that declare a license."""
    out = []
    for line in DECLARED.finditer(text):
        for m in IDENTIFIER.finditer(text, *line.span(1)):
            label = IDENTIFIERS.get(LATER.sub("", m[0].decode()))
            if label:
                out.append(Detection(*m.span(), Rule(label, b"license", DECLARED, 3, 0.95)))
    return out


def _holders(data: bytes, offsets: np.ndarray, keyword: bytes) -> list[int]:
    """Numbers of the texts that hold ``keyword``."""
    out, at = [], data.find(keyword)
    while at >= 0:
        text = int(np.searchsorted(offsets, at, "right")) - 1
        if at + len(keyword) <= offsets[text + 1]:
            out.append(text)
            at = data.find(keyword, int(offsets[text + 1]))
        else:
            at = data.find(keyword, at + 1)
    return out


def _scan(text: str):
    by_keyword: dict[bytes, list[Rule]] = defaultdict(list)
    for rule in rules():
        by_keyword[rule.keyword].append(rule)

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = text_bytes(batch.column(text))
        data = FOLD[data]
        starts, _, first = find_words(data, offsets, WORD_BYTES)
        content, due = data.tobytes(), defaultdict(list)
        for keyword, own in by_keyword.items():
            for k in _holders(content, offsets, keyword):
                due[k] += own
        declaring = set(_holders(content, offsets, b"license"))
        for k in declaring:
            due[k] += []
        n = batch.num_rows
        n_base, first_word, last_word = [0] * n, [None] * n, [None] * n
        base_labels, labels, score = [""] * n, [""] * n, [0.0] * n
        for k, own in due.items():
            begin = int(offsets[k])
            one = content[begin:offsets[k + 1]]
            found = [Detection(*m.span(), rule) for rule in own for m in rule.pattern.finditer(one)]
            if k in declaring:
                found += declared(one)
            base = [d for d in found if d.rule.base]
            if base:
                places = np.searchsorted(starts, [begin + d.start for d in base]) - first[k]
                n_base[k], first_word[k], last_word[k] = len(base), int(places.min()), int(places.max())
                base_labels[k] = ",".join(sorted({d.rule.label for d in base}))
            if found:
                kept = resolve(found)
                labels[k] = ",".join(sorted({d.rule.label for d in kept}))
                weight = {d.rule.label: d.rule.weight for d in reversed(kept)}
                score[k] = 1 - float(np.prod([1 - w for w in weight.values()]))
        return [pa.array(np.diff(first), pa.int64()), pa.array(n_base, pa.int64()), pa.array(first_word, pa.int64()),
                pa.array(last_word, pa.int64()), pa.array(base_labels, pa.string()), pa.array(labels, pa.string()),
                pa.array(score, pa.float64())]

    return columns


def scan_licenses(docs: DataFrame, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the licenses that each whole text names.

    n_words: words of the text; n_base: places of the phrases in ``BASE``; first_word and last_word: the numbers of the
    words where the first and the last of them start, from 0, or null; base_labels: their labels; labels: those and the
    labels of all detections that overlaps leave; both sorted, joined by commas, empty if there are none; score: how
    surely the text names a license, 0 to 1. A null text counts as empty. Columns of these names are replaced.
    """
    schema = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
              "score double")
    return add_columns(docs, schema, lambda: _scan(text), text, drop)
