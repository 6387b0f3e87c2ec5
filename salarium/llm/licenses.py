"""Licences of texts, recognised sentence by sentence.

Each sentence is normalised (lower case, only letters and digits, single spaces) and
looked up among known licence sentences, which gives the text a sequence of
sentence identifiers. Licence rules are such sequences: a rule applies where its
identifiers follow each other, whatever other sentences stand between. A longer rule
names a licence given in full, a short one a mere reference to it.

Only Spark expressions are used, and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.tables import corpus_table, let

#: Names by which texts refer to a licence, normalised.
NAMES = {
    "MIT": ("mit license", "mit licence", "mit", "expat license"),
    "BSD-2-Clause": ("bsd 2 clause license", "2 clause bsd license", "simplified bsd license", "bsd 2 clause"),
    "BSD-3-Clause": ("bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license", "bsd 3 clause"),
    "ISC": ("isc license", "isc"),
    "Apache-2.0": ("apache license version 2 0", "apache license 2 0", "apache 2 0 license", "apache 2 0", "apache license v2 0"),
    "MPL-2.0": ("mozilla public license version 2 0", "mozilla public license 2 0", "mpl 2 0"),
    "Unlicense": ("unlicense",),
    "CC0-1.0": ("cc0 1 0", "cc0 1 0 universal", "cc0", "creative commons zero v1 0 universal"),
}
#: Licences of the GNU family: name in full, short name, version.
GNU = {
    "GPL-2.0": ("gnu general public license", "gpl", "2"),
    "GPL-3.0": ("gnu general public license", "gpl", "3"),
    "LGPL-2.1": ("gnu lesser general public license", "lgpl", "2 1"),
    "LGPL-3.0": ("gnu lesser general public license", "lgpl", "3"),
    "AGPL-3.0": ("gnu affero general public license", "agpl", "3"),
}
#: Creative Commons licences: their elements in full.
CREATIVE_COMMONS = {
    "BY": "attribution",
    "BY-SA": "attribution sharealike",
    "BY-NC": "attribution noncommercial",
    "BY-ND": "attribution noderivatives",
    "BY-NC-SA": "attribution noncommercial sharealike",
    "BY-NC-ND": "attribution noncommercial noderivatives",
}

#: Sentences of the licences' own texts and standard notices, normalised, by identifier.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the "
    "following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorsement": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission",
    "apache-notice": "you may not use this file except in compliance with the license",
    "apache-definition": "license shall mean the terms and conditions for use reproduction and distribution as defined by "
    "sections 1 through 9 of this document",
    "apache-contribution": "unless you explicitly state otherwise any contribution intentionally submitted for inclusion in the "
    "work by you to the licensor shall be under the terms and conditions of this license without any additional terms or "
    "conditions",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v",
    "mpl-definition": "means each individual or legal entity that creates contributes to the creation of or owns covered software",
    "gnu-verbatim": "everyone is permitted to copy and distribute verbatim copies of this license document but changing it is "
    "not allowed",
    "gpl-2-preamble": "the licenses for most software are designed to take away your freedom to share and change it",
    "gpl-2-purpose": "by contrast the gnu general public license is intended to guarantee your freedom to share and change free "
    "software to make sure the software is free for all its users",
    "lgpl-2-purpose": "by contrast the gnu general public licenses are intended to guarantee your freedom to share and change "
    "free software to make sure the software is free for all its users",
    "gpl-3-preamble": "the gnu general public license is a free copyleft license for software and other kinds of works",
    "agpl-3-preamble": "the gnu affero general public license is a free copyleft license for software and other kinds of works "
    "specifically designed to ensure cooperation with the community in the case of network server software",
    "lgpl-3-supplement": "this version of the gnu lesser general public license incorporates the terms and conditions of version "
    "3 of the gnu general public license supplemented by the additional permissions listed below",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "either-version-2": "either version 2 of the license or at your option any later version",
    "either-version-2.1": "either version 2 1 of the license or at your option any later version",
    "either-version-3": "either version 3 of the license or at your option any later version",
}

#: Licence, whether it is given in full, and the identifiers that follow each other.
#: An identifier with ``!`` must not come next.
RULES = [
    ("MIT", True, ("mit-grant", "mit-notice")),
    ("ISC", True, ("isc-grant",)),
    ("BSD-3-Clause", True, ("bsd-grant", "bsd-endorsement")),
    ("BSD-2-Clause", True, ("bsd-grant", "bsd-source", "bsd-binary", "!bsd-endorsement")),
    ("Apache-2.0", True, ("apache-definition", "apache-contribution")),
    ("Apache-2.0", False, ("apache-notice",)),
    ("MPL-2.0", True, ("mpl-definition", "mpl-notice")),
    ("MPL-2.0", False, ("mpl-notice",)),
    ("GPL-2.0", True, ("gnu-verbatim", "gpl-2-preamble", "gpl-2-purpose")),
    ("LGPL-2.1", True, ("gnu-verbatim", "gpl-2-preamble", "lgpl-2-purpose")),
    ("GPL-3.0", True, ("gnu-verbatim", "gpl-3-preamble")),
    ("AGPL-3.0", True, ("gnu-verbatim", "agpl-3-preamble")),
    ("LGPL-3.0", True, ("gnu-verbatim", "lgpl-3-supplement")),
    ("Unlicense", True, ("unlicense-grant",)),
    ("GPL-2.0", False, ("terms-gpl", "either-version-2")),
    ("GPL-3.0", False, ("terms-gpl", "either-version-3")),
    ("LGPL-2.1", False, ("terms-lgpl", "either-version-2.1")),
    ("LGPL-3.0", False, ("terms-lgpl", "either-version-3")),
    ("AGPL-3.0", False, ("terms-agpl", "either-version-3")),
]

#: A sentence spread over more lines than this isn't put together again.
SENTENCE_LINES = 12
# A sentence ends at a blank line, or after a full stop, colon or semicolon.
_SENTENCE_END = r"\n[^\p{L}\p{N}\n]*\n|(?<=[.:;])\s+"
# "This project is licensed under the terms of the" and its like.
_REFERENCE = (
    r"^(?:(?:this|the|all|our|these) (?:[\p{L}\p{N}]+ ){1,4}(?:is|are) )?(?:made )?"
    r"(?:licensed|licenced|released|distributed|available|published|provided)(?: to you)? under "
    r"(?:the |an? )?(?:terms (?:and conditions )?of )?(?:the |an? )?"
)
#: Every known sentence holds one of these.
_HINT = r"(?i)licen|permi|redistribut|unencumbered|creative commons|version [23]|under (the )?(terms|mit|isc|apache|[al]?gpl|mpl|bsd|cc)"


def known_sentences() -> dict[str, str]:
    """Every known sentence with its identifier; references start with ``under``, tags with ``spdx``."""
    known = {sentence: name for name, sentence in SENTENCES.items()}
    names = {name: list(texts) for name, texts in NAMES.items()}
    for name, (full, short, version) in GNU.items():
        spoken = [f"{version} 0", version] if " " not in version else [version]
        names[name] = [f"{n} {v}{x}" for n in (full, short) for x in spoken for v in ("version ", "v", "")]
        names[name] += [f"{n} {x} {end}" for n in (short,) for x in spoken for end in ("only", "or later")]
        terms = f"you can redistribute it and or modify it under the terms of the {full} as published by the free software foundation"
        known[terms] = f"terms-{short}"
        later = f"either version {version} of the license or at your option any later version"
        known[f"{terms} {later}"] = f"refers-{name}"
    for kind, elements in CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            v, short = version.replace(".", " "), kind.lower().replace("-", " ")
            full = f"creative commons {elements} {v}"
            name = f"CC-{kind}-{version}"
            names[name] = [f"cc {short} {v}", f"cc {short} {v} license", full, f"{full} license"]
            names[name] += [f"{full} {where} license" for where in ("international", "unported")]
            accepted = "by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this"
            known[f"{accepted} {full} international public license public license"] = f"text-{name}"
    for name, texts in names.items():
        for text in texts:
            known[f"under {text}"] = known[f"under {text} the license"] = f"refers-{name}"
            known[f"spdx license identifier {text}"] = f"refers-{name}"
    return known


def sentence_identifiers(text: Column) -> Column:
    """The identifiers of the known licence sentences of a text, by position.

    A sentence may fill a line, or start at a line and run over others to its full
    stop; at each line the longer reading is tried first.
    """
    known = F.create_map(*[F.lit(x) for pair in known_sentences().items() for x in pair])

    def looked_up(sentence: Column) -> Column:
        plain = F.trim(F.regexp_replace(F.lower(sentence), "[^\\p{L}\\p{N}]+", " "))
        plain = F.regexp_replace(plain, _REFERENCE, "under ")
        plain = F.regexp_replace(
            plain, "^neither the name of .{1,100} nor the names of (its|his|her|their|any|the) ",
            "neither the name of the copyright holder nor the names of its ",
        )
        plain = F.regexp_replace(plain, "^(?:contributor (?=means each )|this program is free software (?=you can ))", "")
        return F.try_element_at(known, plain)

    def of_lines(lines: Column) -> Column:
        def at(line: Column, i: Column) -> Column:
            left = F.size(lines) - i
            rest = F.array_join(F.slice(lines, i + 1, F.lit(SENTENCE_LINES)), " ")
            return F.coalesce(F.when((left > 1) & (left <= SENTENCE_LINES), looked_up(rest)), looked_up(line))

        return F.transform(lines, at)

    # The colon of a tag ends no sentence.
    text = F.regexp_replace(text, r"SPDX-License-Identifier:\s*", "\nSPDX-License-Identifier ")
    sentences = F.split(text, _SENTENCE_END, -1)
    found = F.flatten(F.transform(sentences, lambda s: let(F.split(s, "\n", -1), of_lines)))
    return F.filter(found, lambda x: x.isNotNull())


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``license_sentences`` (identifiers in order), ``licenses`` and ``full_licenses`` (names, sorted).

    `licenses` holds every licence a text refers to or contains, `full_licenses` those
    whose own text it contains. All are empty for null and empty texts. Columns with
    these names are replaced.
    """
    none = F.array().cast("array<string>")
    found = F.when(F.col(text).rlike(_HINT), sentence_identifiers(F.col(text))).otherwise(none)
    docs = docs.withColumn("license_sentences", found)
    sequence = F.concat(F.lit(" "), F.array_join("license_sentences", " "), F.lit(" "))

    def pattern(steps: tuple) -> str:
        wanted = " (?:.* )?".join(s for s in steps if s[0] != "!")
        return f" {wanted} " + "".join(f"(?!{s[1:]} )" for s in steps if s[0] == "!")

    def names(rules: list[tuple], prefixes: str) -> Column:
        hits = F.array_compact(F.array(*[F.when(sequence.rlike(pattern(steps)), name) for name, _, steps in rules]))
        named = F.filter("license_sentences", lambda s: s.rlike(f"^({prefixes})-"))
        named = F.transform(named, lambda s: F.regexp_replace(s, "^[a-z]+-", ""))
        return F.array_sort(F.array_distinct(F.concat(hits, named)))

    return docs.withColumns(
        {"licenses": names(RULES, "refers|text"), "full_licenses": names([r for r in RULES if r[1]], "text")}
    )


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: how many licence sentences it has, and the licences they make up."""
    docs = find_licenses(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.size("license_sentences").cast("long").alias("n_sentences"),
        F.array_join("licenses", ",").alias("licenses"),
        F.array_join("full_licenses", ",").alias("full_licenses"),
    )
