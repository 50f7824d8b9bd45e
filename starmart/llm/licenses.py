"""Recognising licence notices in whole texts.

A text is split into paragraphs at blank lines. Wrapped lines are joined and
comment marks dropped, so that a file header reads as one sentence. A sparse
logistic regression over words and word pairs classifies stretches of each
paragraph into a licence family or the unknown class. It learns from the notices
below, set into text of the corpus, and from stretches of every other text. How
sure it must be is calibrated on stretches that it has not learned from. A
prediction counts if the stretch also holds most word pairs of one of the
family's notices, and no other family's notice fits better.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.documents import row_key, text_of
from starmart.operators.materialize import materialize

# Customary notices of each licence family.
NOTICES = {
    "Apache": ["Licensed under the Apache License, Version 2.0", "Licensed under Apache 2.0", "Apache License 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["MIT License", "SPDX-License-Identifier: MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "BSD": ["BSD License", "SPDX-License-Identifier: BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "ISC": ["ISC License", "SPDX-License-Identifier: ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "GPL": ["GNU General Public License", "Licensed under GPL version 3", "SPDX-License-Identifier: GPL-3.0-only", "under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": ["GNU Lesser General Public License", "Licensed under LGPL version 3", "SPDX-License-Identifier: LGPL-3.0-only", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "MPL": ["Mozilla Public License", "SPDX-License-Identifier: MPL-2.0"],
    "CC": ["Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0", "Licensed under CC BY-NC 4.0", "Creative Commons Attribution 4.0 International License"],
}
# How notices commonly begin.
OPENINGS = ["", "Licensed under the ", "Released under the ", "This file is available under the "]
# Ordinary sentences that speak of licences, for corpora that hold none.
ORDINARY = ["He lost his driving license last year", "The licensed dealer sold a new version", "She works as a licensed nurse at the general hospital", "The public license office is free of charge"]
UNKNOWN = "unknown"
FAMILIES = [UNKNOWN, *NOTICES]
# Words in a stretch, and from one stretch to the next: one of them holds most of any notice.
STRETCH, STEP = 20, 10
#: How many stretches of other text each notice is set into for learning, at least.
SETTINGS = 16
# Stretches that one task learns from.
TASK_STRETCHES = 50_000
# Every notice above holds one of these words, so text without them needs no classifying.
KEY_WORDS = ["license", "licensed", "permission", "redistribution"]
COMMENT_MARKS = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|;+|--+|%+)[ \t]*"


class LicenseModel(NamedTuple):
    classifier: PipelineModel
    least_chance: float
    stretches: int  # of the corpus, learned from or held out


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?=\s|$)"), lambda w: w != "")


def _pairs(notice: str) -> list[str]:
    words = [w for w in re.split(r"[^\w.]+|\.(?=\s|$)", notice.lower()) if w]
    return sorted({" ".join(p) for p in zip(words, words[1:])})


def _stretches(docs: DataFrame, text: str, *keep: Column) -> DataFrame:
    """(``keep``, row, place, words): overlapping stretches of all paragraphs that hold a key word."""
    holds = lambda low: reduce(or_, [F.contains(low, F.lit(w)) for w in KEY_WORDS])
    texts = docs.select(*keep, F.monotonically_increasing_id().alias("row"), text_of(docs, text).alias("body")).where(holds(F.lower("body")))
    plain = F.regexp_replace(F.regexp_replace("body", r"\r\n?", "\n"), COMMENT_MARKS, "")
    names = [c for c in texts.columns if c != "body"]
    paragraphs = texts.select(*names, F.posexplode(F.split(plain, r"\n[ \t]*\n\s*")).alias("place", "paragraph")).where(holds(F.lower("paragraph")))
    words = paragraphs.select(*names, "place", _words(F.col("paragraph")).alias("_all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("_all") - (STRETCH - STEP), F.lit(1)), F.lit(STEP))
    cut = words.select(*names, "place", F.explode(F.transform(starts, lambda s: F.slice("_all", s, STRETCH))).alias("words"))
    return cut.where(F.arrays_overlap("words", F.array(*map(F.lit, KEY_WORDS))) & (F.size("words") > 1))


def _match(family: str) -> Column:
    """The share of word pairs of the family's closest notice that ``pairs`` holds."""
    held = [F.size(F.array_intersect(F.array(*map(F.lit, _pairs(n))), "pairs")) / len(_pairs(n)) for n in NOTICES[family]]
    return F.greatest(F.lit(0.0), *held)


def learn_licenses(docs: DataFrame, features: int = 1 << 12, mistaken: float = 0.001, text: str = "text") -> LicenseModel:
    """Learn from the notices and from all texts of the corpus: every stretch that
    holds a key word and one from anywhere in each text, unless it has a notice or a part of
    one. Half of these are held out. ``least_chance`` is set so that the share ``mistaken`` of
    them would pass as a notice, within 0.05 and 0.9."""
    spark = docs.sparkSession
    body = docs.select(F.xxhash64(text_of(docs, text)).alias("order"), _words(text_of(docs, text)).alias("_all")).where(F.size("_all") > 1)
    start = F.pmod(F.col("order"), F.greatest(F.size("_all"), F.lit(1))).cast("int") + 1
    anywhere = body.select("order", F.slice("_all", start, STRETCH).alias("words"))
    speaking = _stretches(docs, text).select(F.xxhash64("words").alias("order"), "words")
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    plain = pairs.transform(anywhere.unionAll(speaking)).where(F.greatest(*[_match(f) for f in NOTICES]) < 0.3)
    unknown = materialize(plain.select("order", "words"))
    total = unknown.count()
    held_out = F.pmod(F.xxhash64("order"), F.lit(2)) == 1
    learned = unknown.where(~held_out)

    said = [(float(FAMILIES.index(f)), o + n) for f, notices in NOTICES.items() for n in notices for o in OPENINGS] + [(0.0, s) for s in ORDINARY]
    notices = spark.range(1).select(F.posexplode(F.array(*[F.struct(F.lit(f).alias("family"), F.lit(t).alias("notice")) for f, t in said])).alias("number", "said"))
    notices = notices.select("number", "said.family", _words(F.col("said.notice")).alias("notice"))
    # Each notice alone and within other text. Every stretch takes some notices, so that each notice is set into enough of them.
    each = min(len(said), -(-2 * SETTINGS * len(said) // max(total, 1)))
    taken = learned.select("order", "words", F.explode(F.sequence(F.lit(0), F.lit(each - 1))).alias("_turn"))
    taken = taken.withColumn("number", F.pmod(F.col("order") % len(said) + F.col("_turn"), F.lit(len(said))).cast("int"))
    cut = F.pmod(F.xxhash64("order", "_turn"), F.lit(STRETCH)).cast("int")
    rest = F.slice("words", cut + 1, F.greatest(F.size("words") - cut - 4, F.lit(0)))
    within = taken.join(F.broadcast(notices), "number").select("family", F.concat(F.slice("words", F.lit(1), cut), "notice", rest).alias("words"))
    both = notices.select("family", F.col("notice").alias("words")).unionAll(within).unionAll(learned.select(F.lit(0.0), "words"))
    sizes = both.groupBy("family").agg((F.lit(1.0) / F.count(F.lit(1))).alias("weight"))
    classifier = Pipeline(stages=[
        pairs,
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=features, binary=True),
        HashingTF(inputCol="pairs", outputCol="pair_counts", numFeatures=features, binary=True),
        VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
        LogisticRegression(labelCol="family", featuresCol="features", weightCol="weight", regParam=1e-4, maxIter=50),
    ]).fit(materialize(both.join(F.broadcast(sizes), "family").repartition(max(4, total // TASK_STRETCHES))))
    chance = F.array_max(F.slice(vector_to_array(F.col("probability")), 2, len(NOTICES)))
    # Equal chances are counted first, so that the percentile of any number of stretches is read from a short list.
    chances = classifier.transform(unknown.where(held_out)).groupBy(F.round(chance, 4).alias("chance")).agg(F.count(F.lit(1)).alias("n"))
    passed = chances.agg(F.percentile("chance", F.lit(1 - mistaken), F.col("n"))).first()[0]
    return LicenseModel(classifier, min(max(passed or 0.0, 0.05), 0.9), total)


def find_licenses(docs: DataFrame, model: LicenseModel, least_match: float = 0.7, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (key, text_hash, place, family, chance, match, notice) per licence
    family named in a paragraph. ``place`` numbers the paragraphs of a text from
    0. ``match`` is the share of the word pairs of the family's closest notice
    that were found; one of its ``KEY_WORDS`` must be among them. ``notice``
    has the words around it. NULL and empty texts have none; repeated rows are
    reported each."""
    stretches = _stretches(docs, text, *row_key(docs, key, text))
    matches = F.array(*[_match(f) for f in NOTICES])
    known = F.slice(vector_to_array(F.col("probability")), 2, len(NOTICES))
    found = (
        model.classifier.transform(stretches)
        .select("key", "text_hash", "row", "place", "words", known.alias("_chances"), F.array_max(known).alias("chance"), matches.alias("_matches"), F.array_max(matches).alias("_best"))
        .withColumn("_likeliest", F.array_position("_chances", F.col("chance")).cast("int"))
        .withColumn("family", F.element_at(F.array(*map(F.lit, NOTICES)), F.col("_likeliest")))
        .withColumn("match", F.element_at("_matches", F.col("_likeliest")))
        .where((F.col("chance") >= model.least_chance) & (F.col("match") >= least_match) & (F.col("match") == F.col("_best")))
    )
    best = F.max_by(F.struct("chance", "match", F.array_join("words", " ").alias("notice")), F.struct("match", "chance"))
    return found.groupBy("row", "key", "text_hash", "place", "family").agg(best.alias("_b")).select("key", "text_hash", "place", "family", "_b.*")
