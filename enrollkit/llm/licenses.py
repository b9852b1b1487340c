"""License notices in documents, found by MinHash and confirmed on word runs.

Runs of words that occur in no license template cannot add to a match, so they are left
out first. The rest is gathered in overlapping windows of text. Templates of each length
have windows of their own, which hold a notice of that length with room for added words
but not so much else that the notice is a small part of them. Windows and templates that
agree in one of many MinHash values are compared exactly: a notice is found where a window
holds enough of the template's word runs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit.llm.staging import staged

SHINGLE_WORDS = 5
#: Share of a template's word runs that a window must hold.
LEAST_SHARE = 0.75
#: Windows overlap by half; each half is so many times as long as the notices sought in it.
ROOM = 2
#: Bands of one MinHash value each are so many that a notice is missed at most this often.
MISSED = 1e-9

#: Usual notices by SPDX identifier.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3",
        "either version 3 of the License, or (at your option) any later version",
    ],
    "GPL-2.0": ["either version 2 of the License, or (at your option) any later version"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}


def notice_templates(spark: SparkSession) -> DataFrame:
    """The usual notices as ``(license_id, text)``."""
    return spark.createDataFrame([(x, text) for x, texts in NOTICES.items() for text in texts], "license_id string, text string")


def _shingles(words: str) -> Column:
    """Hashes of all runs of five words; fewer words are one run."""
    last = F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1))
    return F.transform(F.sequence(F.lit(0), last - 1), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))


def _with_words(df: DataFrame) -> DataFrame:
    """Runs of ASCII letters and digits, in lower case."""
    return df.withColumn("words", F.split(F.trim(F.regexp_replace(F.lower("text"), "[^0-9a-z]+", " ")), " ")).where("words[0] != ''")


def _bands(shingles: Column, n: int) -> Column:
    """The least of the differently hashed ``shingles``, once per band."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda band: F.array_min(F.transform(shingles, lambda shingle: F.xxhash64(shingle, band))),
    )


def _bands_needed(known: DataFrame, least_share: float) -> int:
    """Bands for the notice that is the smallest part of a window full of other notices."""
    n = F.size("needed")
    held = F.greatest(F.ceil(n * least_share), F.lit(1))
    likeness = known.agg(F.min(held / (2 * ROOM * F.col("n_runs") + n - held))).first()[0]
    return math.ceil(math.log(MISSED) / math.log(1 - likeness)) if likeness else 1


def license_notices(documents: DataFrame, templates: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``(doc_id, license_id, first_word, share)``: each license found in each document.

    ``templates (license_id, text)`` are notices of bounded number and length. ``share`` is
    the largest share of word runs of one of the license's templates found within one window of
    ``documents (doc_id, text)``, and ``first_word`` is where such a run first occurs.

    Null and empty texts and templates match nothing. Rows with the same ``doc_id``, or
    without one, count as one document; other columns are ignored.
    """
    known = _with_words(templates.select("license_id", "text").where("license_id is not null").distinct())
    known = known.select("license_id", _shingles("words").alias("runs"))
    known = known.select("license_id", F.size("runs").alias("n_runs"), F.array_distinct("runs").alias("needed"))
    known = staged(known, "license_templates")
    n_bands = _bands_needed(known, least_share)
    banded = known.select("license_id", "n_runs", "needed", F.posexplode(_bands(F.col("needed"), n_bands)).alias("band", "value"))

    hits = _with_words(documents.select("doc_id", "text"))
    hits = hits.select("doc_id", F.posexplode(_shingles("words")).alias("at", "shingle"))
    hits = hits.join(known.select("n_runs", F.explode("needed").alias("shingle")).distinct(), "shingle")
    block = F.floor(F.col("at") / (ROOM * F.col("n_runs")))
    windows = (
        hits.select("doc_id", "n_runs", "at", "shingle", F.explode(F.array(block - 1, block)).alias("window"))
        .groupBy("doc_id", "n_runs", "window", "shingle")
        .agg(F.min("at").alias("at"))
        .groupBy("doc_id", "n_runs", "window")
        .agg(F.collect_list(F.struct("shingle", "at")).alias("held"))
    )
    bands = F.posexplode(_bands(F.col("held.shingle"), n_bands)).alias("band", "value")
    pairs = windows.select("doc_id", "n_runs", "window", "held", bands).join(banded, ["n_runs", "band", "value"])
    pairs = pairs.select("doc_id", "held", "license_id", "needed").distinct()
    matching = F.filter("held", lambda x: F.array_contains("needed", x["shingle"]))
    return (
        pairs.withColumn("matching", matching)
        .withColumn("share", F.size("matching") / F.size("needed"))
        .where(F.col("share") >= least_share)
        .groupBy("doc_id", "license_id")
        .agg(F.min(F.array_min(F.transform("matching", lambda x: x["at"]))).alias("first_word"), F.max("share").alias("share"))
    )
