"""Licence notices in texts: MinHash retrieval of templates, verified by shingle containment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwatch.llm.common import written

SHINGLE = 5
WINDOW = 4
BANDS = 24
CONTAINED = 0.8
SMALL_TEMPLATES = 100

# Customary notices by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License v2"),
    ("GPL-2.0", "GNU General Public License as published by the Free Software Foundation; "
                "either version 2 of the License"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License v3"),
    ("GPL-3.0", "GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License"),
    ("LGPL-2.0", "GNU Library General Public License"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", "GNU Lesser General Public License v2.1"),
    ("LGPL-2.1", "GNU Lesser General Public License as published by the Free Software Foundation; "
                 "either version 2.1 of the License"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "GNU Lesser General Public License v3"),
    ("LGPL-3.0", "GNU Lesser General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License"),
    ("AGPL-3.0", "GNU Affero General Public License"),
    # The opening words of both BSD licences, then what only one of them has.
    ("LicenseRef-BSD", "Redistribution and use in source and binary forms, with or without modification, "
                       "are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "provided with the distribution. THIS SOFTWARE IS PROVIDED"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from "
                     "this software"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]
# Notices of these differ from each other in a single word, so all of their shingles must be there.
WHOLE = ("GPL-", "LGPL-", "AGPL-")


def notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, *row) for i, row in enumerate(NOTICES)], "notice int, licence string, text string")


def words() -> Column:
    return F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(length: int) -> Column:
    """Hashes of every ``length`` consecutive words of ``text``; none if it has fewer."""
    def hashes(words):
        count = F.size(words) - (length - 1)
        return F.when(count > 0, F.transform(
            F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)])))

    return F.coalesce(_once(words(), hashes), F.array().cast("array<bigint>"))


def _once(value: Column, function) -> Column:
    """``function(value)`` with ``value`` bound to a variable, so it is computed once per row."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def band_values(df: DataFrame, *columns: str) -> DataFrame:
    """One row per window and band: ``columns`` and ``band``, the smallest hash under that band's mask.

    Windows of four shingles follow each other without a gap, so every shingle of
    eight neighbouring words is in one. With one row per band, a window that shares
    a quarter of its shingles with a template meets it with probability 1 - 0.75^24,
    or 99.9%.
    """
    masks = [int.from_bytes((0x9E3779B97F4A7C15 * (k + 1) % 2**64).to_bytes(8, "big"), "big", signed=True)
             for k in range(BANDS)]
    windows = _once(F.col("shingles"), lambda s: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(s), F.lit(1)), F.lit(WINDOW)), lambda start: F.slice(s, start, WINDOW)))
    windows = (df.select(*columns, F.explode(windows).alias("w")).where(F.size("w") > 0)
               .select(*columns, *[F.get("w", F.lit(k)).alias(f"h{k}") for k in range(WINDOW)]))
    lowest = [F.least(*[F.col(f"h{k}").bitwiseXOR(F.lit(mask)) for k in range(WINDOW)]) for mask in masks]
    return windows.select(*columns, F.explode(F.array(*[F.xxhash64(F.lit(k), low) for k, low in enumerate(lowest)]))
                          .alias("band"))


def find_licences(df: DataFrame, templates: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, notice, licence, containment`` for every notice of which a text holds 80% of the shingles.

    ``templates`` holds ``notice, licence, text``. One of fewer than five words is a
    single shingle of its own length. Notices of GNU licences (``WHOLE``) need all
    their shingles. Null and empty texts match nothing.
    """
    known = templates.withColumn("size", F.size(words())).select(
        "notice", "licence", "size",
        F.coalesce(*[F.when(F.col("size") == n, shingles(n)) for n in range(1, SHINGLE)], shingles(SHINGLE))
        .alias("wanted"))
    is_short = F.col("size").between(1, SHINGLE - 1)
    lengths = sorted(row[0] for row in known.where(is_short).select("size").distinct().collect())
    short = F.concat(F.array().cast("array<bigint>"), *map(shingles, lengths))
    source = df.select(F.col(key).alias("_id"), F.col(text).alias("text"))
    texts = source.select("_id", shingles(SHINGLE).alias("shingles"))
    shorts = source.select("_id", short.alias("shingles"))
    verified = source.select("_id", F.concat(shingles(SHINGLE), short).alias("shingles"))
    bands = (band_values(known.where(~is_short).withColumnRenamed("wanted", "shingles"), "notice").distinct()
             .union(known.where(is_short).select("notice", F.explode("wanted"))))
    if templates.count() <= SMALL_TEMPLATES:
        # Then neither the texts' bands nor shingles that no template has need a shuffle.
        bands = F.broadcast(bands)

        def only(df, wanted):
            hashes = [row[0] for row in wanted.select(F.explode("wanted")).distinct().collect()]
            return df.withColumn("shingles", F.array_intersect(
                "shingles", F.array(*map(F.lit, hashes)).cast("array<bigint>")))

        shorts, verified = only(shorts, known.where(is_short)), only(verified, known)
    met = band_values(texts, "_id")
    if lengths:
        met = met.union(shorts.select("_id", F.explode("shingles")))
    met = written(met.join(bands, "band").select("_id", "notice").distinct(), "licence-candidates")
    shared = F.size(F.array_intersect("wanted", "shingles")) / F.size(F.array_distinct("wanted"))
    least = F.when(F.regexp_like("licence", F.lit(f"^({'|'.join(WHOLE)})")), 1.0).otherwise(CONTAINED)
    pairs = met.join(known, "notice").withColumnRenamed("_id", "_met")
    return (verified.join(pairs, F.col("_id").eqNullSafe(F.col("_met")))
            .withColumn("containment", shared).where(F.col("containment") >= least)
            .select(F.col("_id").alias(key), "notice", "licence", "containment"))
