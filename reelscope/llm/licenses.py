"""Licence notices, found by the digest of their canonical text.

A licence text is written in many ways: other cases and punctuation, a copyright
line of its own, "licence" for "license". All of them have the same canonical
form, and so the same digest. Whole texts, their paragraphs and their lines are
looked up among the digests of known licences in one hash join.

The full texts of common licences are in the folder ``license_texts``.

Only built-in column functions are used, so all of it runs inside the JVM.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.session import written

# Notices by which a work names its licence: lines or paragraphs.
KNOWN_NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    # The first line of the usual header in source files, wherever its other lines break.
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at"""),
    ("Apache-2.0", """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the
        NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this
        file to you under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at"""),
    *[("MPL-2.0", f"""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at {scheme}://mozilla.org/MPL/2.0/.""") for scheme in ("http", "https")],
    *[(f"{short}-{version}", f"""This {work} is free software{sign} you can redistribute it and/or modify it under the terms of the GNU
        {name} Public License as published by the Free Software Foundation{sign} either version {version.removesuffix(".0")} of the
        License, or (at your option) any later version.""")
      for short, name, version in [("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3.0")]
      for work in ("program", "library", "file") for sign in (":", ";")],
    # Paragraphs that tell a full text inside a longer one. The two BSD licences begin alike.
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met:"""),
    ("BSD-3-Clause", """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission."""),
]

# Headings over full texts. They name the licence by themselves, too.
TITLES = {
    "Apache-2.0": [f"Apache License\nVersion 2.0, January 2004\n{scheme}://www.apache.org/licenses/" for scheme in ("http", "https")],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License'],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License\nVersion 2, June 1991"],
    "GPL-3.0": ["GNU General Public License\nVersion 3, 29 June 2007"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "LGPL-2.1": ["GNU Lesser General Public License\nVersion 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License\nVersion 3, 29 June 2007"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Mozilla Public License, version 2.0"],
}
# Texts that begin with a grant of their own, which tells them inside a longer text.
_OWN_GRANT = ("ISC", "MIT")
_LAST_TERM = "END OF TERMS AND CONDITIONS"

# Equivalent spellings: what is replaced, and by what, after lower-casing and
# with single spaces between words.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "organisation": "organization",
    "authorised": "authorized",
    "favour": "favor",
    "programme": "program",
    "v": "version",
    "owner": "holder",
}

# Lines that name a holder. Terms can break before "copyright notice" or begin with (c).
_COPYRIGHT = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\b(?! +(?:notices?|holders?|owners?|licen[sc]es?|laws?|statements?|interests?|and|or)\b)"
    r"|\(c\)(?! +you must\b)|©|all rights reserved)[^\n]*$"
)
_ITEM_NUMBER = r"(?m)^[^\p{L}\p{N}\n]*[0-9]{1,2}[.)](?=[ \t])"
# Where licences name the holder in their terms, and what stands for any name there.
_HOLDERS = {
    r"neither the names? of .{1,200}? nor the names of (?:its|the|any) contributors": "neither the name of the holder nor the names of its contributors",
    r"this software is provided by .{1,200}? as is and any express": "this software is provided by the holder as is and any express",
    r"in no event shall .{1,200}? be liable for any direct": "in no event shall the holder be liable for any direct",
}


def canonical_lines(text: Column) -> Column:
    """The lines of a text in lower case, letters and digits only, in one spelling.

    Copyright lines become empty, and numbers of list items are left out. Words are
    parted by single spaces.
    """
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), _COPYRIGHT, ""), _ITEM_NUMBER, "")
    # Two spaces between words, so that each word has a space on either side of its own.
    plain = F.replace(F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", "  "), F.lit("\n"), F.lit(" \n "))
    plain = F.concat(F.lit(" "), plain, F.lit(" "))
    for written, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {written} "), F.lit(f" {usual} "))
    return F.transform(F.split(F.regexp_replace(plain, " +", " "), "\n"), lambda line: F.trim(line))


def canonical(lines: Column) -> Column:
    """The canonical text that canonical lines make up together."""
    return _any_holder(F.array_join(F.array_remove(lines, ""), " "))


def _any_holder(plain: Column) -> Column:
    for named, usual in _HOLDERS.items():
        plain = F.regexp_replace(plain, named, usual)
    return plain


def paragraphs(lines: Column) -> Column:
    """The canonical texts of all blocks of two or more canonical lines between empty ones."""
    blocks = F.split(F.array_join(lines, "\n"), r"\n{2,}")
    several = F.filter(blocks, lambda block: F.trim(block, F.lit("\n")).contains("\n"))
    return F.transform(several, lambda block: _any_holder(F.trim(F.translate(block, "\n", " "))))


def full_texts() -> list[tuple[str, str]]:
    """Common licences in full, with and without a heading and what follows their terms; and what tells them in longer texts."""
    found = []
    for license, titles in TITLES.items():
        text = files("reelscope.llm").joinpath("license_texts", f"{license}.txt").read_text("utf-8")
        terms, end, _ = text.partition(_LAST_TERM)
        for form in {text, terms + end, terms}:
            found += [(license, form), *[(license, f"{title}\n\n{form}") for title in titles]]
        found += [(license, title) for title in titles]
        if license in _OWN_GRANT:
            found.append((license, text.split("\n\n")[0]))
    return found


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``license`` and ``text`` of the given licence texts; by default, of all notices and full texts known here."""
    return spark.createDataFrame(KNOWN_NOTICES + full_texts() if texts is None else texts, "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``licenses`` (sorted, distinct) and ``whole_text_license``.

    A licence counts where its canonical text equals that of the whole document
    or of one of its paragraphs or lines. ``known`` has ``license`` and ``text``; if two
    licences share a canonical text, the smaller name is reported. Documents
    without a match, and null texts, have an empty list and a null. Every row of
    ``docs`` is returned once, repeated rows too.

    Findings belong to a text's digest, not to a row: copies are looked up alike,
    and only digests travel between tasks, never texts.
    """
    digests = written(  # of known size, so that a short list is broadcast and no line of the corpus moves
        known.select(F.sha2(canonical(canonical_lines(F.col("text"))), 256).alias("_digest"), F.col("license").alias("_license"))
        .groupBy("_digest").agg(F.min("_license").alias("_license")), "license_digests")
    docs = docs.drop("licenses", "whole_text_license").withColumn("_text_digest", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    found = (
        docs.select("_text_digest", canonical_lines(F.col(text)).alias("_lines"))
        .select("_text_digest", F.posexplode(F.concat(F.array(canonical(F.col("_lines"))), "_lines", paragraphs(F.col("_lines")))).alias("_unit", "_part"))
        .filter(F.col("_part") != "")
        .withColumn("_digest", F.sha2("_part", 256))
        .join(digests, "_digest")
        .groupBy("_text_digest")
        .agg(
            F.sort_array(F.collect_set("_license")).alias("licenses"),
            F.min(F.when(F.col("_unit") == 0, F.col("_license"))).alias("whole_text_license"),
        )
    )
    return (
        docs.join(found, "_text_digest", "left")
        .withColumn("licenses", F.coalesce("licenses", F.array().cast("array<string>")))
        .drop("_text_digest")
    )
