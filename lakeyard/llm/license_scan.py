"""License statements in texts, found by ordered signature rules.

Each license has name patterns (spelled out and short), a keyword for each and a
set of phrasings around the name, its SPDX identifiers, and sentences of its own
text; together they give some hundreds of signatures. Most texts fail one quick
test and are done. The others are matched only against signatures whose keyword
they hold. Of overlapping finds, one that lies within another gives way to it;
of finds with equal bounds, the signature listed first stays.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeyard.llm.columns import bound

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Label, keyword, name pattern. The keyword (lower case) is a part without spaces
# that every match of the name holds, however its words are set apart.
EDITION = r"(?:\s+[1-4]\.[05])?(?:\s+(?:International|Unported|Generic))?"
ATTRIBUTION = r"Creative\s+Commons\s+Attribution"
LICENSES = (
    ("agpl", "affero", r"(?:GNU\s+)?Affero\s+General\s+Public"),
    ("agpl", "agpl", r"(?:GNU\s+)?AGPL"),
    ("lgpl", "lesser", r"(?:GNU\s+)?Lesser\s+General\s+Public"),
    ("lgpl", "library", r"(?:GNU\s+)?Library\s+General\s+Public"),
    ("lgpl", "lgpl", r"(?:GNU\s+)?LGPL"),
    ("gpl", "general", r"(?:GNU\s+)?General\s+Public"),
    ("gpl", "gpl", r"(?:GNU\s+)?GPL"),
    ("apache", "apache", r"Apache"),
    ("mit", "mit", r"MIT"),
    ("bsd", "bsd", r"(?:[0234][- ]clause\s+)?BSD(?:[ -][0-4][ -]Clause)?"),
    ("bsd", "0bsd", r"0BSD"),
    ("mpl", "mozilla", r"Mozilla\s+Public"),
    ("mpl", "mpl", r"MPL"),
    ("epl", "eclipse", r"Eclipse\s+Public"),
    ("epl", "epl", r"EPL"),
    ("eupl", "european", r"European\s+Union\s+Public"),
    ("eupl", "eupl", r"EUPL"),
    ("cddl", "development", r"Common\s+Development\s+and\s+Distribution"),
    ("cddl", "cddl", r"CDDL"),
    ("isc", "isc", r"ISC"),
    ("zlib", "zlib", r"zlib"),
    ("boost", "boost", r"Boost(?:\s+Software)?"),
    ("boost", "bsl-1", r"BSL-1\.0"),
    ("artistic", "artistic", r"Artistic"),
    ("ofl", "font", r"(?:SIL\s+)?Open\s+Font"),
    ("ofl", "ofl", r"(?:SIL\s+)?OFL"),
    ("odbl", "database", r"Open\s+Database"),
    ("odbl", "odbl", r"ODbL"),
    ("cc0", "cc0", r"CC0"),
    ("cc-by-nc-nd", "by-nc-nd", r"CC[ -]BY-NC-ND"),
    ("cc-by-nc-sa", "by-nc-sa", r"CC[ -]BY-NC-SA"),
    ("cc-by-nc", "by-nc", r"CC[ -]BY-NC"),
    ("cc-by-nd", "by-nd", r"CC[ -]BY-ND"),
    ("cc-by-sa", "by-sa", r"CC[ -]BY-SA"),
    ("cc-by", "by", r"CC[ -]BY"),
    ("cc-by-nc-nd", "noncommercial", ATTRIBUTION + r"[\s-]+NonCommercial[\s-]+NoDeriv(?:ative)?s" + EDITION),
    ("cc-by-nc-sa", "noncommercial", ATTRIBUTION + r"[\s-]+NonCommercial[\s-]+ShareAlike" + EDITION),
    ("cc-by-nc", "noncommercial", ATTRIBUTION + r"[\s-]+NonCommercial" + EDITION),
    ("cc-by-nd", "noderiv", ATTRIBUTION + r"[\s-]+NoDeriv(?:ative)?s" + EDITION),
    ("cc-by-sa", "sharealike", ATTRIBUTION + r"[\s-]+ShareAlike" + EDITION),
    ("cc-by", "commons", ATTRIBUTION + EDITION),
)
# Phrasings around a name, the most telling first.
PHRASINGS = (
    r"SPDX-License-Identifier:\s*\(?{name}[\w.+-]*",
    r"{name}(?<=SPDX-License-Identifier:[^\n]{{1,200}})[\w.+-]*",  # further ones of "A OR B"
    r"licen[cs]e[\"']?\s*[:=]\s*[\"']?{name}{end}",
    r"licen[cs]ed\s+under\s+(?:the\s+|an?\s+)?{name}{end}",
    r"released\s+under\s+(?:the\s+|an?\s+)?{name}{end}",
    r"distributed\s+under\s+(?:the\s+|an?\s+)?{name}{end}",
    r"available\s+under\s+(?:the\s+|an?\s+)?{name}{end}",
    r"under\s+the\s+terms\s+of\s+(?:the\s+|an?\s+)?{name}{end}",
    r"subject\s+to\s+(?:the\s+|an?\s+)?{name}{end}",
    r"covered\s+by\s+(?:the\s+|an?\s+)?{name}{end}",
    r"{name}{version}(?:\s+|-)licen[cs]e{version}",
)
VERSION = r"(?:(?:,?\s+|-)?(?:version\s+|v\.?\s*)?[0-9]+(?:\.[0-9]+)*(?:-only|-or-later|\+)?)?"
ENDING = VERSION + r"(?:\s+licen[cs]e)?" + VERSION + r"(?!-?\w)"
# SPDX identifiers that name a license wherever they stand.
IDENTIFIERS = (
    ("agpl", "agpl-", r"AGPL-[13]\.0"), ("lgpl", "lgpl-", r"LGPL-(?:2\.[01]|3\.0)"), ("gpl", "gpl-", r"GPL-[123]\.0"),
    ("apache", "apache-", r"Apache-(?:1\.[01]|2\.0)"), ("bsd", "bsd-", r"BSD-[1-4]-Clause"),
    ("mpl", "mpl-", r"MPL-(?:1\.[01]|2\.0)"), ("epl", "epl-", r"EPL-[12]\.0"), ("eupl", "eupl-", r"EUPL-1\.[012]"),
    ("cddl", "cddl-", r"CDDL-1\.[01]"), ("boost", "bsl-", r"BSL-1\.0"), ("artistic", "artistic-", r"Artistic-[12]\.0"),
    ("ofl", "ofl-", r"OFL-1\.[01]"), ("odbl", "odbl-", r"ODbL-1\.0"), ("cc0", "cc0-", r"CC0-1\.0"),
    *((f"cc-{kind}", f"cc-{kind}-", rf"CC-{kind}-[1-4]\.[05]") for kind in
      ("by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by")),
)
# Sentences of the license texts themselves, and addresses of the texts.
SENTENCES = (
    ("boost", "hereby", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy"),
    ("mit", "hereby", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("bsd", "redistribution", "Redistribution and use in source and binary forms"),
    ("isc", "and/or", "Permission to use, copy, modify, and/or distribute this software for any purpose"),
    ("isc", "permission", "Permission to use, copy, modify, and distribute this software for any purpose"),
    ("zlib", "as-is", "This software is provided 'as-is', without any express or implied warranty"),
    ("apache", "compliance", "you may not use this file except in compliance with the License"),
    ("gpl", "copyleft", "is a free, copyleft license for software and other kinds of works"),
    ("mpl", "incompatible", "This Source Code Form is \"Incompatible With Secondary Licenses\""),
    ("epl", "accompanying", "The accompanying program is provided under the terms of this Eclipse Public License"),
    ("artistic", "package", "state the conditions under which a Package may be copied"),
    ("ofl", "collaborative", "stimulate worldwide development of collaborative font projects"),
    ("cc0", "jurisdictions", "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright"),
    ("cc0", "publicdomain/zero", "creativecommons.org/publicdomain/zero"),
    ("apache", "apache.org/licenses", "apache.org/licenses/LICENSE"),
    *((f"cc-{kind}", f"licenses/{kind}/", f"creativecommons.org/licenses/{kind}/") for kind in
      ("by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by")),
)
SIGNATURES = (
    *((label, keyword, r"(?i)\b" + phrasing.format(name=name, end=ENDING, version=VERSION))
      for phrasing in PHRASINGS for label, keyword, name in LICENSES),
    *((label, keyword, rf"(?i)(?<![\w-]){name}(?:-only|-or-later|\+)?(?!-?\w)") for label, keyword, name in IDENTIFIERS),
    *((label, keyword, r"(?i)\b" + r"\s+".join(map(re.escape, sentence.split()))) for label, keyword, sentence in SENTENCES),
)
# Holds for every text that a signature matches.
ANY_STATEMENT = (r"(?i)licen[cs]e|(?:released|distributed|available|terms\s+of|subject\s+to|covered\s+by)\s|"
                 + "|".join(sorted({re.escape(keyword) for _, keyword, _ in SENTENCES} | {name for _, _, name in IDENTIFIERS})))

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DETECTIONS = "array<struct<start: int, end: int, rule: int, label: string>>"


def _matches(text: Column, pattern: Column, rule: Column, label: Column) -> Column:
    """All finds of one signature: the texts between them tell where they lie."""
    gaps = F.split(text, pattern, -1)
    found = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(DETECTIONS).alias("finds"))
    return F.aggregate(
        F.filter(found, lambda f: f["found"].isNotNull()), start,
        lambda done, f: bound(done["at"] + F.char_length(f["gap"]), lambda begin: F.struct(
            (begin + F.char_length(f["found"])).alias("at"),
            F.array_append(done["finds"], F.struct(
                begin.alias("start"), (begin + F.char_length(f["found"])).alias("end"),
                rule.alias("rule"), label.alias("label"))).alias("finds"))),
        lambda done: done["finds"])


def _outermost(finds: Column) -> Column:
    """Drop finds that lie within another. In order of start, and of length from
    the longest, a find lies within an earlier one if that one ends no sooner."""
    ordered = F.sort_array(F.transform(finds, lambda f: F.struct(
        f["start"].alias("start"), (-f["end"]).alias("minus_end"), f["rule"].alias("rule"), f["label"].alias("label"))))
    start = F.struct(F.lit(0).alias("reach"), F.array().cast(DETECTIONS).alias("kept"))
    return F.aggregate(
        ordered, start,
        lambda done, f: F.when(-f["minus_end"] <= done["reach"], done).otherwise(F.struct(
            (-f["minus_end"]).alias("reach"),
            F.array_append(done["kept"], F.struct(
                f["start"].alias("start"), (-f["minus_end"]).alias("end"),
                f["rule"].alias("rule"), f["label"].alias("label"))).alias("kept"))),
        lambda done: done["kept"])


def license_statements(text: Column) -> Column:
    """License statements of a text as an array of (start, end, rule, label):
    code points with an exclusive end, and the signature's index. Null and empty
    texts have none."""
    rules = F.array(*(F.struct(F.lit(i).alias("rule"), F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
                               F.lit(pattern).alias("pattern")) for i, (label, keyword, pattern) in enumerate(SIGNATURES)))
    finds = bound(F.lower(text), lambda lowered: F.flatten(F.transform(
        F.filter(rules, lambda r: F.contains(lowered, r["keyword"])),
        lambda r: _matches(text, r["pattern"], r["rule"], r["label"]))))
    return F.when(text.rlike(ANY_STATEMENT), _outermost(finds)).otherwise(F.array().cast(DETECTIONS))


def license_phrases(text: Column) -> Column:
    """Places (label, word) where "mit license", "apache license" or "general
    public license" stand as consecutive words, with the first word's index."""
    words = F.array_remove(F.split(F.translate(text, UPPER, LOWER), SEPARATORS), "")

    def place(all_words: Column) -> Column:
        def before(i: Column, n: int) -> Column:
            return F.get(all_words, i - n)

        return F.filter(F.transform(all_words, lambda w, i: F.when(w == "license", F.when(
            before(i, 1).isin("mit", "apache"), F.struct(before(i, 1).alias("label"), (i - 1).alias("word"))).when(
            (before(i, 1) == "public") & (before(i, 2) == "general"),
            F.struct(F.lit("gpl").alias("label"), (i - 2).alias("word"))))), lambda p: p.isNotNull())

    return F.when(text.rlike("(?i)license"), bound(words, place)).otherwise(
        F.array().cast("array<struct<label: string, word: int>>"))


def _listed(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and statements of every document.

    ``score`` is the share of the text's characters that license statements take."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    scanned = docs.select(
        "doc_id", F.size(F.array_remove(F.split(text, SEPARATORS), "")).cast("long").alias("n_words"),
        license_phrases(text).alias("phrases"), license_statements(text).alias("statements"),
        F.char_length(text).alias("length"))
    taken = F.aggregate("statements", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    return scanned.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").cast("long").alias("first_word"),
        F.array_max("phrases.word").cast("long").alias("last_word"),
        _listed(F.col("phrases.label")).alias("base_labels"),
        _listed(F.concat("phrases.label", "statements.label")).alias("labels"),
        F.least(F.lit(1.0), taken / F.greatest("length", F.lit(1))).alias("score"))
