"""Licences in documents, recognised sentence by sentence.

Known licence sentences have identifiers. A text's sentences are looked
up by their normalised words, whatever their line breaks, case and
punctuation. Licence rules are sequences of identifiers; rules are tried
in order, so the full text of a licence wins over one of its sentences.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentences of common licence texts and notices, by identifier. A * stands for a name of 1 to NAME_WORDS words.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorse": "Neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-use": "you may not use this file except in compliance with the License",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "lgpl-2-free": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "epl-notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "epl-v-notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "public-domain": "This is free and unencumbered software released into the public domain",
}

# Names under which notices of one sentence grant a licence.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3", "GPL-3.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2", "GPL-2.0"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPLv3"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0"],
    "ISC": ["ISC License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0 Universal License"],
}

# Creative Commons licences: parts of their short and long names, and their versions with what long names add.
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
NAMES |= {f"CC-{short}-{version}": [f"CC {short} {version}", f"Creative Commons {long} {version} License", f"Creative Commons {long} {version} {kind} License"]
          for short, long in CREATIVE_COMMONS.items() for version, kind in VERSIONS.items()}

GRANTS = ["", "this work is", "this project is", "this software is", "this file is", "this code is", "this text is"]
VERBS = ["licensed", "released", "distributed", "available", "published"]

# Sequences of sentence identifiers that make up a licence; the first that fits counts.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-notice", "apache-use"]),
    ("MIT", ["mit-grant"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-notice"]),
    ("GPL-3.0", ["gpl-free"]),
    ("GPL-2.0", ["gpl-2-free"]),
    ("LGPL-2.1", ["lgpl-2-free"]),
    ("LGPL-3.0", ["lgpl-free"]),
    ("AGPL-3.0", ["agpl-free"]),
    ("EPL-2.0", ["epl-notice"]),
    ("EPL-2.0", ["epl-v-notice"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("Unlicense", ["public-domain"]),
    *((name, [f"notice-{name}"]) for name in NAMES),
]

# Every known sentence has one of these; texts without any are skipped.
KEYWORDS = ("licens", "permi", "redistribut", "warrant", "released", "distributed", "available", "published", "endorse", "copyright")
NAME_WORDS = 12  # in place of a * in a sentence, at most
_TOKEN = re.compile(r"[^\W_]+|[.!?:;](?=\s|$)|\n")
_WORD = re.compile(r"[^\W_]+|\*")


def known_sentences() -> dict[tuple, str]:
    """Identifier of every known sentence, by its normalised words."""
    found = {tuple(_WORD.findall(text.lower())): key for key, text in SENTENCES.items()}
    for name, spelled in NAMES.items():
        for version in ("", "-only", "-or-later"):
            found[tuple(_WORD.findall(f"spdx-license-identifier: {name}{version}".lower()))] = f"notice-{name}"
        for text in spelled:
            for start in GRANTS:
                for verb in VERBS:
                    for the in ("", "the", "a"):
                        found[tuple(_WORD.findall(f"{start} {verb} under {the} {text}".lower()))] = f"notice-{name}"
    return found


def _by_start(known: dict[tuple, str]) -> dict[tuple, list]:
    by = defaultdict(list)
    for words, key in known.items():
        by[words[:2]].append((words, key))
    return {k: sorted(v, key=lambda x: -len(x[0])) for k, v in by.items()}


def _matched(known: tuple, words: list[str], i: int) -> int:
    """Number of words from ``i`` on that make up a known sentence; 0 if they don't."""
    if "*" not in known:
        return len(known) if tuple(words[i:i + len(known)]) == known else 0
    k = known.index("*")
    head, tail = known[:k], known[k + 1:]
    if tuple(words[i:i + k]) == head:
        for after in range(i + k + 1, i + k + NAME_WORDS + 1):
            if tuple(words[after:after + len(tail)]) == tail:
                return after + len(tail) - i
    return 0


def recognise(text: str, by_start: dict[tuple, list]) -> list[tuple[str, int, int]]:
    """Known sentences of a text in order: (identifier, first character, end)."""
    words, spans, starts, stops, fresh = [], [], [], set(), True
    for m in _TOKEN.finditer(text):
        if m[0][0].isalnum():
            if fresh:
                starts.append(len(words))
            words.append(m[0].lower())
            spans.append(m.span())
            fresh = False
        else:
            stops.add(len(words))
            fresh = True
    stops.add(len(words))
    found, at = [], 0
    for i in starts:
        if i < at:
            continue
        for known, key in by_start.get(tuple(words[i:i + 2]), ()):
            n = _matched(known, words, i)
            at = i + n
            # a sentence ends where the text has an end, or where another clause follows a long one
            if n and (at in stops or len(known) > 12):
                found.append((key, spans[i][0], spans[at - 1][1]))
                break
        else:
            at = i
    return found


def match_rules(sentences: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Licences that the recognised sentences make up: (licence, first character, end)."""
    found, at, keys = [], 0, [s[0] for s in sentences]
    while at < len(keys):
        for name, rule in RULES:
            if keys[at:at + len(rule)] == rule:
                found.append((name, sentences[at][1], sentences[at + len(rule) - 1][2]))
                at += len(rule)
                break
        else:
            at += 1
    return found


def licenses(text: Column) -> Column:
    """Licences in whole texts: an array of ``license``, ``start`` and ``end`` (characters).

    Known are the licences of ``RULES``, by their texts, notices and
    lines with a single SPDX identifier; others aren't reported. Whole texts
    are read, however long. Texts without a licence, NULL and empty ones have an empty array.
    """
    by_start = _by_start(known_sentences())

    @F.pandas_udf("array<struct<license:string,start:int,end:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            lower = (text or "").lower()
            hits = match_rules(recognise(text, by_start)) if any(k in lower for k in KEYWORDS) else []
            out.append([dict(zip(("license", "start", "end"), x, strict=True)) for x in hits])
        return pd.Series(out, dtype=object)

    return scan.asNondeterministic()(text)  # so that a later filter doesn't run it twice
