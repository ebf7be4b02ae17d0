"""Find licence wording in texts and name the licences.

Texts are read as words (letters, digits and non-ASCII characters, A-Z
lower-cased) and every rule is a regular expression over the words with single
spaces between them.  Rules are ordered: a rule's place is its priority.  Rules
sit behind keywords, so a text without any keyword costs one word split.  Of the
places found, one that lies inside a longer one, or in an equally long one of a
better rule, is suppressed; the rest give the text's labels.

Base phrases are counted separately at every place, and their labels always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.words import text_bytes

#: Everything that separates words becomes a space; A-Z becomes a-z.
FOLD = bytes(b if b >= 128 or chr(b).isdigit() or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
             for b in range(256))

VERSION = r"(?: v| version)?"
LATER = r"(?: or (?:any )?later(?: version)?| or newer)?"
GRANT = r"(?:licen[sc]ed|released|distributed|available|provided|published|offered) under (?:the )?(?:terms of (?:the )?)?"

#: Wording of whole notices and clauses: label, confidence and pattern, best rule first.
NOTICES = [
    ("mit", 1.0, r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", 1.0, r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd-3-clause", 1.0, r"redistribution and use in source and binary forms .{0,900}?neither the name"),
    ("bsd-2-clause", 1.0, r"redistribution and use in source and binary forms with or without modification"),
    ("apache-2.0", 1.0, r"you may not use this file except in compliance with the license"),
    ("unlicense", 1.0, r"this is free and unencumbered software released into the public domain"),
    ("zlib", 1.0, r"this software is provided as is without any express or implied warranty in no event will the authors"),
    ("boost", 1.0, r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("mpl-2.0", 1.0, r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("gpl", 1.0, r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", 1.0, r"you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl", 1.0, r"you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("wtfpl", 1.0, r"everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it"),
    ("cc0-1.0", 1.0, r"to the extent possible under law .{0,120}?waived all copyright and related"),
    ("ofl-1.1", 1.0, r"this font software is licensed under the sil open font license"),
    ("proprietary", 0.9, r"this (?:software|document|material) is (?:the )?(?:confidential and )?proprietary"),
    ("proprietary", 0.9, r"may not be (?:reproduced|copied|distributed|republished) .{0,80}?without (?:the )?(?:prior |express |written )+(?:consent|permission)"),
]

#: Names of licences: label and pattern.  Each also counts, more surely, after words that grant it.
NAMES = [
    ("agpl-3.0", r"(?:gnu )?affero general public license" + VERSION + " 3|agpl" + VERSION + " 3|agplv3"),
    ("agpl", r"(?:gnu )?affero general public license|agpl"),
    ("lgpl-2.1", r"(?:gnu )?(?:lesser|library) general public license" + VERSION + " 2 1|lgpl" + VERSION + " 2 1|lgplv2 1"),
    ("lgpl-3.0", r"(?:gnu )?lesser general public license" + VERSION + " 3|lgpl" + VERSION + " 3|lgplv3"),
    ("lgpl", r"(?:gnu )?(?:lesser|library) general public license|lgpl"),
    ("gpl-2.0", r"(?:gnu )?general public license" + VERSION + " 2|gpl" + VERSION + " 2|gplv2"),
    ("gpl-3.0", r"(?:gnu )?general public license" + VERSION + " 3|gpl" + VERSION + " 3|gplv3"),
    ("gpl", r"gnu general public license|gnu gpl|gpl license"),
    ("gfdl", r"(?:gnu )?free documentation license|gfdl"),
    ("apache-1.1", r"apache(?: software)? license" + VERSION + " 1 1|apache 1 1"),
    ("apache-2.0", r"apache(?: software)? license" + VERSION + " 2(?: 0)?|apache 2 0"),
    ("apache", r"apache software license|asl 2 0"),
    ("mit-0", r"mit no attribution"),
    ("mit", r"(?:the )?mit licen[cs]e|expat license|x11 license"),
    ("bsd-4-clause", r"(?:original|4 clause|four clause) bsd(?: license)?|bsd 4 clause"),
    ("bsd-3-clause", r"(?:new|modified|revised|3 clause|three clause) bsd(?: license)?|bsd 3 clause"),
    ("bsd-2-clause", r"(?:simplified|freebsd|2 clause|two clause) bsd(?: license)?|bsd 2 clause"),
    ("0bsd", r"zero clause bsd|0bsd"),
    ("bsd", r"bsd licen[cs]e|bsd style license"),
    ("isc", r"isc license"),
    ("mpl-1.1", r"mozilla public license" + VERSION + " 1 1|mpl 1 1"),
    ("mpl-2.0", r"mozilla public license" + VERSION + " 2(?: 0)?|mpl 2 0"),
    ("mpl", r"mozilla public license"),
    ("epl-1.0", r"eclipse public license" + VERSION + " 1(?: 0)?|epl 1 0"),
    ("epl-2.0", r"eclipse public license" + VERSION + " 2(?: 0)?|epl 2 0"),
    ("epl", r"eclipse public license"),
    ("edl", r"eclipse distribution license"),
    ("cddl", r"common development and distribution license|cddl"),
    ("cpl", r"common public license"),
    ("eupl", r"european union public licen[cs]e|eupl"),
    ("cecill", r"cecill(?: [abc])?(?: license)?"),
    ("artistic-2.0", r"artistic license" + VERSION + " 2(?: 0)?"),
    ("artistic", r"artistic license|perl artistic"),
    ("psf", r"python software foundation license|psf license"),
    ("php", r"php license"),
    ("ruby", r"ruby license"),
    ("boost", r"boost software license|bsl 1 0"),
    ("busl", r"business source license|busl 1 1"),
    ("sspl", r"server side public license|sspl"),
    ("elastic", r"elastic license"),
    ("commons-clause", r"commons clause(?: license)?"),
    ("polyform", r"polyform (?:noncommercial|shield|strict|small business)(?: license)?"),
    ("zlib", r"zlib(?: libpng)? license"),
    ("libpng", r"libpng license"),
    ("openssl", r"openssl license"),
    ("curl", r"curl license"),
    ("ncsa", r"university of illinois ncsa(?: open source)? license|ncsa open source license"),
    ("postgresql", r"postgresql license"),
    ("unlicense", r"the unlicense"),
    ("wtfpl", r"do what the \S+ you want to public license|wtfpl"),
    ("beerware", r"beer ?ware license"),
    ("ofl-1.1", r"sil open font license|open font license|ofl 1 1"),
    ("ms-pl", r"microsoft public license"),
    ("ms-rl", r"microsoft reciprocal license"),
    ("ecl-2.0", r"educational community license"),
    ("osl-3.0", r"open software license"),
    ("afl-3.0", r"academic free license"),
    ("upl-1.0", r"universal permissive license"),
    ("blueoak", r"blue oak model license"),
    ("odbl", r"open database license|odbl"),
    ("odc-by", r"open data commons attribution license|odc by"),
    ("pddl", r"public domain dedication and licen[cs]e|pddl"),
    ("cdla-permissive", r"community data license agreement permissive|cdla permissive"),
    ("cdla-sharing", r"community data license agreement sharing|cdla sharing"),
    ("ogl-uk", r"open government licen[cs]e"),
    ("etalab", r"(?:licence ouverte|etalab)(?: open license)?"),
    ("openrail", r"(?:creativeml )?open ?rail(?: m| s)?(?: license)?"),
    ("llama-community", r"llama(?: \d)* community license"),
    ("public-domain", r"(?:dedicated to|released into|in) the public domain|public domain mark"),
    ("all-rights-reserved", r"all rights reserved|tous droits reserves|alle rechte vorbehalten|todos los derechos reservados"),
]

#: Elements of Creative Commons licences in their usual order: code, words.
CC_PARTS = [("by", r"(?:by|attribution)"), ("nc", r"(?:nc|non ?commercial)"),
            ("nd", r"(?:nd|no ?deriv(?:ative)?s?(?: works)?)"), ("sa", r"(?:sa|share ?alike)")]
CC_KINDS = ["by nc nd", "by nc sa", "by nc", "by nd", "by sa", "by"]
CC_VERSIONS = ["1 0", "2 0", "2 5", "3 0", "4 0", ""]

KEYWORDS = [b"licen", b"gpl", b"rights reserved", b"tous droits", b"alle rechte", b"los derechos", b"public domain",
            b"copyright", b"creative commons", b"cc by", b"cc attribution", b"cc0", b"cc zero", b"redistribut",
            b"permission", b"unencumbered", b"proprietary", b"bsd ", b"apache ", b"mozilla", b"mpl 1 1", b"mpl 2 0",
            b"epl 1 0", b"epl 2 0", b"ofl 1 1", b"odbl", b"odc by", b"pddl", b"cdla", b"wtfpl", b"open rail",
            b"openrail", b"sspl", b"eupl", b"cddl", b"cecill", b"gfdl", b"etalab", b"asl 2 0", b"bsl 1 0", b"busl",
            b"perl artistic", b"commons clause", b"polyform", b"waived", b"without any express", b"mit no attribution",
            b"may not be"]
#: A copyright sign and year, which no fixed keyword covers.
SIGNED = re.compile(rb" c \d{4} all ")


def rules() -> list[tuple[str, float, str]]:
    """All rules, best first: label, confidence, pattern."""
    words = dict(CC_PARTS)
    found = list(NOTICES)
    for kind in CC_KINDS:
        parts = " ".join(words[p] for p in kind.split())
        for version in CC_VERSIONS:
            name = f"cc-{kind.replace(' ', '-')}" + (f"-{version.replace(' ', '.')}" if version else "")
            tail = f" {version}" if version else ""
            found.append((name, 0.95, rf"(?:cc|creative commons) {parts}(?: international| unported| generic| license)*{tail}"))
    found.append(("cc0-1.0", 0.95, r"cc0(?: 1 0)?|cc zero|creative commons zero"))
    found += [(label, 0.95, GRANT + f"(?:{name}){LATER}") for label, name in NAMES]
    found += [(label, 0.7, f"(?:{name}){LATER}") for label, name in NAMES]
    found += [("unknown", 0.6, GRANT + r"(?:\S+ ){0,6}?licen[cs]e"), ("unknown", 0.4, r"licen[cs]e agreement|copyright \d{4}|c \d{4} all")]
    return found


class Scanner:
    """Finds licences in one text after another.  ``base`` maps phrases to their labels."""

    def __init__(self, base: dict[str, str]) -> None:
        self.base = [(f" {p} ".encode(), p.count(" ") + 1, label) for p, label in base.items()]
        self.rules = [(label, sure, re.compile(f" (?:{p})(?= )".encode())) for label, sure, p in rules()]

    def scan(self, text: bytes) -> tuple:
        """(n_words, n_base, first_word, last_word, base_labels, labels, score)."""
        words = text.translate(FOLD).split()
        line = b" ".join([b"", *words, b""])
        places, base = [], set()
        for phrase, _, label in self.base:
            at = line.find(phrase)
            while at >= 0:
                places.append(at)
                base.add(label)
                at = line.find(phrase, at + 1)
        starts = [line.count(b" ", 0, at) for at in (min(places), max(places))] if places else [None, None]
        found = []
        if any(k in line for k in KEYWORDS) or SIGNED.search(line):
            for rank, (label, sure, pattern) in enumerate(self.rules):
                found += [(m.start(), m.end(), rank, label, sure) for m in pattern.finditer(line)]
        kept, reach = [], -1
        for start, end, rank, label, sure in sorted(found, key=lambda f: (f[0], -f[1], f[2])):
            if end > reach:
                kept.append((label, sure))
                reach = end
        doubt = 1.0
        for sure in [s for _, s in kept] + [0.7] * len(base):
            doubt *= 1 - sure
        return (len(words), len(places), *starts, ",".join(sorted(base)),
                ",".join(sorted(base | {label for label, _ in kept})), 1 - doubt)


SCHEMA = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
          "labels string, score double")


def scan_licenses(docs: DataFrame, base: dict[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_base (places of base phrases), first_word and
    last_word (smallest and largest word position where one starts, from 0), base_labels,
    labels and score, the confidence between 0 and 1 that the text names a licence.

    NULL counts as the empty text, which has no words, no labels and score 0.
    """
    scanner = Scanner(base)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        types = [pa.string() if " string" in part else pa.float64() if " double" in part else pa.int64()
                 for part in SCHEMA.split(", ")]
        for batch in batches:
            rows = [scanner.scan(t) for t in text_bytes(batch.column("text"))]
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, types))], ["id", *names])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, {SCHEMA}").withColumnRenamed("id", id_col)
