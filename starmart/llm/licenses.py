"""Licence notices recognised by their sentences and the order these come in.

Each sentence of a text is normalised and looked up among known licence
sentences, or read as a notice that names one or more licences; the identifiers found, in text order, are matched against rules. All of it
is one projection of DataFrame functions, so no row leaves its partition.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Identifier of each known sentence: lower case, words parted by single spaces.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction including "
    "without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies "
    "of the software and to permit persons to whom the software is furnished to do so subject to the "
    "following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the software": "mit-condition",
    "licensed under the apache license version 2 0 the license": "apache-2.0-grant",
    "you may not use this file except in compliance with the license": "apache-2.0-condition",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is "
    "hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-text",
    "permission to use copy modify and distribute this software for any purpose with or without fee is "
    "hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-text",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is "
    "hereby granted": "0bsd-text",
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the "
    "following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement": "bsd-advertising",
    "altered source versions must be plainly marked as such and must not be misrepresented as being the "
    "original software": "zlib-marked",
    "this notice may not be removed or altered from any source distribution": "zlib-notice",
    "this is free and unencumbered software released into the public domain": "unlicense-text",
    "apache license version 2 0 january 2004 http www apache org licenses": "apache-2.0-text",
    "apache license version 2 0 january 2004": "apache-2.0-text",
    "gnu general public license version 2 june 1991": "gpl-2.0-text",
    "gnu general public license version 3 29 june 2007": "gpl-3.0-text",
    "the gnu general public license is a free copyleft license for software and other kinds of works": "gpl-3.0-text",
    "gnu library general public license version 2 june 1991": "lgpl-2.0-text",
    "gnu lesser general public license version 2 1 february 1999": "lgpl-2.1-text",
    "gnu lesser general public license version 3 29 june 2007": "lgpl-3.0-text",
    "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 "
    "of the gnu general public license supplemented by the additional permissions listed below": "lgpl-3.0-text",
    "gnu affero general public license version 3 19 november 2007": "agpl-3.0-text",
    "the gnu affero general public license is a free copyleft license for software and other kinds of works "
    "specifically designed to ensure cooperation with the community in the case of network server software": "agpl-3.0-text",
    "mozilla public license version 2 0": "mpl-2.0-text",
    "cc0 1 0 universal": "cc0-1.0-text",
    "boost software license version 1 0 august 17th 2003": "bsl-1.0-text",
    "eclipse public license v 2 0": "epl-2.0-text",
}

# Known sentences that hold a name or come in several forms.
PATTERNS = {
    "may (?:not )?be used to endorse or promote products derived from this software without specific prior "
    "written permission$": "bsd-names",
    "^this software is provided by .* as is and any express or implied warranties": "bsd-disclaimer",
    "^to the extent possible under law .* waived all copyright and related or neighbou?ring rights to ": "cc0-1.0-notice",
    "^either version 2 of the license|^version 2 of the license|^version 2$": "version-2",
    "^either version 2 1 of the license|^version 2 1 of the license|^version 2 1$": "version-2.1",
    "^either version 3 of the license|^version 3 of the license|^version 3$": "version-3",
}

# What a notice calls each licence.
_V = "(?: licen[sc]e)?(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?v?"
_GNU = "(?:gnu )?"
NAMES = {
    "Apache": f"apache(?: software)?(?!{_V}[12])",
    "MIT": "(?:mit|expat)(?! 0)",
    "Apache-2.0": f"(?:apache(?: software)?|asl){_V}2(?: 0)?",
    "BSD-2-Clause": "(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd|freebsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|(?:3|three) clause bsd|(?:new|revised|modified|new or revised) bsd)",
    "BSD": "bsd(?! [234] clause)(?! zero)",
    "0BSD": "(?:0bsd|zero clause bsd|bsd zero clause)",
    "ISC": "isc",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
    "BSL-1.0": f"(?:boost software|bsl){_V}1 0",
    "EPL-1.0": f"(?:eclipse public|epl){_V}1 0",
    "EPL-2.0": f"(?:eclipse public|epl){_V}2 0",
    "MPL-1.1": f"(?:mozilla public|mpl){_V}1 1",
    "MPL-2.0": f"(?:mozilla public|mpl){_V}2(?: 0)?",
    "GPL-2.0": f"{_GNU}(?:general public|gpl){_V}2(?: 0)?",
    "GPL-3.0": f"{_GNU}(?:general public|gpl){_V}3(?: 0)?",
    "GPL": f"{_GNU}(?:general public licen[sc]e|gpl)(?!{_V}[23])",
    "LGPL-2.0": f"{_GNU}(?:(?:library|lesser) general public|lgpl){_V}2(?: 0)?(?! 1)",
    "LGPL-2.1": f"{_GNU}(?:lesser general public|lgpl){_V}2 1",
    "LGPL-3.0": f"{_GNU}(?:lesser general public|lgpl){_V}3(?: 0)?",
    "LGPL": f"{_GNU}(?:lesser general public licen[sc]e|lgpl)(?!{_V}[23])",
    "AGPL-3.0": f"{_GNU}(?:affero general public|agpl){_V}3(?: 0)?",
    "CC0-1.0": "(?:creative commons )?(?:cc0|cc zero|zero)(?: v?1 0)?",
}
for _code, _words in {
    "BY": "attribution",
    "BY-SA": "attribution share ?alike",
    "BY-ND": "attribution no ?deriv(?:ative)?s?",
    "BY-NC": "attribution non ?commercial",
    "BY-NC-SA": "attribution non ?commercial share ?alike",
    "BY-NC-ND": "attribution non ?commercial no ?deriv(?:ative)?s?",
}.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        _name = f"(?:(?:cc|creative commons) {_code.lower().replace('-', ' ')}|(?:creative commons|cc) {_words})"
        NAMES[f"CC-{_code}-{_version}"] = f"{_name}(?: licen[sc]e)?(?: version)? v?{_version.replace('.', ' ')}"

# Every known sentence and notice holds one of these; all other texts and sentences are passed over quickly.
HINTS = (
    "licen", "under", "version", "copyright", "permission", "redistribut", "advertising", "altered", "domain", "cc0",
    "endorse", "warrant", "waived", "subject",
)
# A sentence that places something under a licence, one that denies it, and what stands before a licence's name.
NOTICE = (
    "^(?:spdx licen[sc]e identifier|licen[sc]e) |"
    "^(?:(?:\\S+ ){1,12}?(?:is|are|be) |copyright (?:\\S+ ){1,12}?)?"
    "(?:(?:free software|and|also|dual|freely|hereby|made|you can|you may) ){0,4}"
    "(?:licen[sc]ed|released|distributed|published|available|provided|offered|shared|covered|governed|subject|"
    "used?|redistributed?|modify|modified|granted) (?:\\S+ ){0,10}?(?:under|by|to) "
)
DENIAL = "(?:^| )(?:not|never|no longer|unless|if) (?:\\S+ ){0,12}?(?:under|by|to) | instead(?: |$)"
BEFORE_NAME = (
    "(?:^licen[sc]e|identifier|under|(?:governed|covered) by|subject to|or|and)"
    "(?: (?:either|both|of|the|a|an|terms|conditions|and|permissive|standard|open|source|licen[sc]es?)){0,8} "
)

# Licence of each rule and the sentences that must follow one another.
RULES = [
    *((name, [f"{name.lower()}-notice"]) for name in NAMES),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-2.0-grant"]),
    ("ISC", ["isc-text"]),
    ("0BSD", ["0bsd-text"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-disclaimer"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising"]),
    ("Zlib", ["zlib-marked", "zlib-notice"]),
    ("Unlicense", ["unlicense-text"]),
    ("GPL-2.0", ["gpl-notice", "version-2"]),
    ("GPL-3.0", ["gpl-notice", "version-3"]),
    ("LGPL-2.1", ["lgpl-notice", "version-2.1"]),
    ("LGPL-3.0", ["lgpl-notice", "version-3"]),
    *(
        (name, [f"{name.lower()}-text"])
        for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "MPL-2.0", "CC0-1.0", "BSL-1.0", "EPL-2.0")
    ),
]
FAMILIES = ["Apache", "BSD", "GPL", "LGPL"]  # named only where no version of them is


def _hinted(text):
    return functools.reduce(operator.or_, [F.contains(text, F.lit(h)) for h in HINTS])


def _sentence_ids(text, ends: str):
    """Identifiers of the known sentences of a lower-case text, in order; ``ends`` matches what ends a sentence."""
    marked = F.regexp_replace(F.regexp_replace(text, ends, "\u0001"), "[^\\p{L}\\p{N}\u0001]+", " ")
    numbered = "^[0-9a-e] (?=redis|all |neither |the name)"
    sentences = F.transform(F.filter(F.split(marked, "\u0001"), _hinted), lambda s: F.regexp_replace(F.trim(s), numbered, ""))
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    none = F.array().cast("array<string>")

    def ids(s):
        names = F.array(*[F.when(s.rlike(f"{BEFORE_NAME}{name}(?: |$)"), F.lit(f"{n.lower()}-notice")) for n, name in NAMES.items()])
        others = F.array(*[F.when(s.rlike(pattern), F.lit(i)) for pattern, i in PATTERNS.items()])
        notice = F.when(s.rlike(NOTICE) & ~s.rlike(DENIAL), names).otherwise(none)
        exact = F.try_element_at(known, s)
        return F.when(exact.isNotNull(), F.array(exact)).otherwise(F.array_compact(F.concat(others, notice)))

    return F.when(_hinted(text), F.flatten(F.transform(sentences, ids))).otherwise(none)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, sentence_ids (in text order) and licenses (sorted, distinct).

    Sentences end at punctuation before white space. They are read twice, with line
    breaks as ends, for notices on a line of their own, and as spaces, for wrapped
    texts. sentence_ids are those of the reading that finds more, the first on
    a tie. A licence named without its version is given by its family, such as GPL.
    Null, empty and unlicensed texts get empty lists. Every input row,
    repeated ones too, gives one row; other columns are ignored.
    """
    docs = docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    # "v. 2.0" and "License: MIT" belong together.
    mark = "(?<! v)[.!?;](?=\\s|$)|(?<!licen[sc]e|identifier):(?=\\s|$)"
    by_line, wrapped = f"{mark}|\\n", f"{mark}|\\n[\\s*#/]*\\n"
    read = docs.select("doc_id", _sentence_ids(F.col("text"), by_line).alias("a"), _sentence_ids(F.col("text"), wrapped).alias("b"))

    def follows(ids: str, rule: list[str]):
        return F.contains(F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" ")), F.lit(f" {' '.join(rule)} "))

    found = F.array_compact(F.array(*[F.when(follows("a", rule) | follows("b", rule), F.lit(name)) for name, rule in RULES]))
    ids = F.when(F.size("b") > F.size("a"), F.col("b")).otherwise(F.col("a"))
    read = read.select("doc_id", ids.alias("sentence_ids"), found.alias("found"))
    versions = {f: F.array(*[F.lit(name) for name in {name: 0 for name, _ in RULES} if name.startswith(f"{f}-")]) for f in FAMILIES}
    surplus = F.array(*[F.when(F.arrays_overlap("found", names), F.lit(f)) for f, names in versions.items()])
    return read.select("doc_id", "sentence_ids", F.array_sort(F.array_except("found", surplus)).alias("licenses"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
