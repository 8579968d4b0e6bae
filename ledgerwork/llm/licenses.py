"""Licence notices in documents: word windows that hold most of a template, judged by a trained classifier.

A paragraph goes on over line breaks up to a line without words. Windows that
start at each of its words are compared with the notices below, and those with
most of a notice's words in their order are cut down to these. A multinomial logistic
regression over hashed word n-grams then tells their family. It learns from
the notices, plain and padded, and from pieces of other paragraphs as the
class "unknown". How sure it must be is calibrated on pieces it has not seen.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.settings import checkpointed

# Usual short notices of common licence families.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License.",
               "SPDX-License-Identifier: Apache-2.0"],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files",
            "SPDX-License-Identifier: MIT"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License",
            "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["This work is licensed under the GNU Lesser General Public License, version 3.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License",
             "SPDX-License-Identifier: LGPL-3.0-or-later"],
    "agpl": ["This work is licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Affero General Public License",
             "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
            "Licensed under the ISC License.", "SPDX-License-Identifier: ISC"],
    "zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software",
             "Licensed under the zlib License.", "SPDX-License-Identifier: Zlib"],
    "epl": ["This program and the accompanying materials are made available under the terms of the Eclipse Public "
            "License 2.0", "SPDX-License-Identifier: EPL-2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "SPDX-License-Identifier: MPL-2.0"],
    "cc": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.",
           "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "public": ["This is free and unencumbered software released into the public domain.",
               "This work is dedicated to the public domain.",
               "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
               "to this work", "SPDX-License-Identifier: CC0-1.0"],
    "reserved": ["All rights reserved.", "Proprietary and confidential.",
                 "Unauthorized copying of this file, via any medium, is strictly prohibited.",
                 "No part of this publication may be reproduced, distributed, or transmitted in any form or by any "
                 "means without the prior written permission of the publisher"],
}
# Words that rule a family out: its notices are part of those of others.
RULED_OUT = {"gpl": ["lesser", "lgpl", "affero", "agpl"]}
UNKNOWN = 0.0
FEATURES = 1 << 14
# Pieces of corpus paragraphs that train the class "unknown", and as many that calibrate it.
SAMPLE = 2000
# Words in such a piece, about those of a long notice.
PIECE = 24
# Share of a notice's words that must occur in a window, of its neighbouring words
# that must follow each other there with one word between at most, and of the
# words that no other family has.
LEAST_OVERLAP = 0.8
LEAST_IN_ORDER = 0.7
LEAST_TELLING = 0.5
# A window has twice the words of the notice and these, which leaves room for insertions.
MORE_WORDS = 10


def word_list(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def grams(words: Column) -> Column:
    """The words and their neighbouring pairs."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.filter(pairs, lambda p: p.contains(" ")))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def paragraphs(docs: DataFrame, text_col: str) -> DataFrame:
    """The words of each paragraph: lines joined up to one without words."""
    parts = F.split(text_col, r"\n(?=[^\p{L}\p{N}\n]*\n)")
    return docs.select(F.explode(parts).alias("text")).select(word_list(F.col("text")).alias("words")).where(
        F.size("words") > 0)


def templates(spark: SparkSession) -> DataFrame:
    """(family, label, words) of each notice; labels count from 1."""
    rows = [(family, float(k), notice) for k, family in enumerate(NOTICES, 1) for notice in NOTICES[family]]
    return (spark.createDataFrame(rows, "family string, label double, text string")
            .select("family", "label", F.array_distinct(word_list(F.col("text"))).alias("distinct"),
                    word_list(F.col("text")).alias("words")))


def _vectors(rows: DataFrame) -> DataFrame:
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    return hashing.transform(rows.withColumn("grams", grams(F.col("words"))))


def fit(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE) -> tuple[LogisticRegressionModel, float]:
    """The classifier, and the probability above which its families count.

    ``sample`` bounds the pieces of corpus paragraphs used on each side. Paragraphs that hold most
    of a notice's words give no examples of "unknown". The needed probability exceeds that which any
    held-out unknown piece reaches, and is one half at least.
    """
    notices = templates(docs.sparkSession)
    rate = min(1.0, 2.0 * sample / max(1, docs.count()))
    few = docs.where(F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < int(rate * 1_000_000))
    pieces = F.transform(F.sequence(F.lit(1), F.size("words"), F.lit(PIECE)), lambda k: F.slice("words", k, PIECE))
    unknown = (paragraphs(few, text_col)
               .select(F.explode(F.when(F.size(_possible(F.col("words"))) == 0, pieces)).alias("words"))
               .withColumn("pick", F.xxhash64("words")).dropDuplicates(["pick"]).orderBy("pick").limit(2 * sample)
               .select(F.lit(UNKNOWN).alias("label"), "words",
                       (F.pmod("pick", F.lit(2)) == 0).alias("held")).transform(checkpointed))
    around = [[], *(r["more"] for r in unknown.where(~F.col("held")).limit(20)
                    .select(F.slice("words", 1, 6).alias("more")).collect())]
    known = notices.select("label", F.explode(F.array(*(
        F.concat(F.array(*map(F.lit, more)).cast("array<string>"), "words") for more in around))).alias("words"))
    # A few thousand short rows: one partition spares the fit's many passes their overhead.
    examples = (known.unionByName(unknown.where(~F.col("held")).select("label", "words"))
                .coalesce(1).transform(_vectors).select("label", "features").transform(checkpointed))
    model = LogisticRegression(maxIter=40, regParam=1e-3, family="multinomial").fit(examples)
    most = (model.transform(_vectors(unknown.where("held")))
            .agg(F.max(1 - vector_to_array("probability")[0])).first()[0])
    return model, min(0.99, max(0.5, most or 0.0))


def _notices() -> Column:
    """(label, width of its windows, distinct words, pairs of neighbours, telling words, words that rule it out) of each."""
    words = [(k, family, re.findall(r"[^\W_]+", notice.lower()))
             for k, family in enumerate(NOTICES, 1) for notice in NOTICES[family]]
    used = {k: {w for j, _, own in words if j == k for w in own} for k, _, _ in words}

    def texts(values: Iterable[str]) -> Column:
        return F.array(*map(F.lit, dict.fromkeys(values))).cast("array<string>")

    return F.array(*(F.struct(
        F.lit(float(k)).alias("label"), F.lit(2 * len(own) + MORE_WORDS).alias("width"), texts(own).alias("own"),
        texts(map(" ".join, zip(own, own[1:]))).alias("pairs"),
        texts(w for w in own if not any(w in used[j] for j in used if j != k)).alias("telling"),
        texts(RULED_OUT.get(family, [])).alias("ruled_out")) for k, family, own in words))


def _shared(a: Column, b: Column, share: float) -> Column:
    return F.size(F.array_intersect(a, b)) >= share * F.size(a)


def _possible(words: Column) -> Column:
    """The notices of which most words are among ``words``, wherever they stand."""
    known = F.array(*map(F.lit, sorted({w for own in NOTICES.values() for n in own for w in re.findall(r"[^\W_]+", n.lower())})))
    return bound(F.array_intersect(known, words), lambda here: F.filter(
        _notices(), lambda n: _shared(n["own"], here, LEAST_OVERLAP) & _shared(n["telling"], here, LEAST_TELLING)))


def _follows(window: Column, notice: Column) -> Column:
    """Whether the window has the notice's telling words, most of its words in order, and none that rule it out."""
    def pairs(apart: int) -> Column:
        return F.transform(F.slice(window, apart + 1, F.size(window)), lambda w, k: F.concat_ws(" ", F.get(window, k), w))

    return (_shared(notice["telling"], window, LEAST_TELLING) & ~F.arrays_overlap(notice["ruled_out"], window)
            & _shared(notice["pairs"], F.concat(pairs(1), pairs(2)), LEAST_IN_ORDER))


def _spans(words: Column, notice: Column) -> Column:
    """(start, end, shared, overlap) of the notice's words in each window that holds most of them.

    A window starts at each word of the notice, and ends before an empty word. The end is where
    the last of the shared words has occurred.
    """
    own = notice["own"]

    def shared(window: Column, start: Column) -> Column:
        return bound(F.array_intersect(own, window), lambda both: F.when(
            (F.size(both) >= LEAST_OVERLAP * F.size(own)) & _follows(window, notice), F.struct(
                start.alias("start"),
                (start + F.array_max(F.transform(both, lambda w: F.array_position(window, w))).cast("int")).alias("end"),
                F.size(both).alias("shared"), (F.size(both) / F.size(own)).alias("overlap"))))

    def at(word: Column, start: Column) -> Column:
        window = bound(F.slice(words, start + 1, notice["width"]), lambda w: F.when(
            F.array_contains(w, ""), F.slice(w, 1, F.array_position(w, "").cast("int") - 1)).otherwise(w))
        return F.when(F.array_contains(own, word), bound(window, lambda w: shared(w, start)))

    return F.filter(F.transform(words, at), lambda s: s.isNotNull())


def _apart(spans: Column) -> Column:
    """Of spans that overlap, the one with the most shared words, then the shortest, then the first."""
    def add(kept: Column, span: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        better = (span["shared"] > last["shared"]) | (
            (span["shared"] == last["shared"]) & (span["end"] - span["start"] < last["end"] - last["start"]))
        return (F.when((F.size(kept) == 0) | (span["start"] >= last["end"]), F.concat(kept, F.array(span)))
                .when(better, F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(span))).otherwise(kept))

    none = F.array().cast("array<struct<start:int,end:int,shared:int,overlap:double>>")
    return F.aggregate(F.array_sort(spans), none, add)


def candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, line, label, overlap, words) of each place with most words of a family's notice; lines count from 0."""
    families = bound(_possible(word_list(F.col(text_col))), lambda found: F.transform(
        F.array_distinct(F.transform(found, lambda n: n["label"])),
        lambda label: F.struct(label.alias("label"), F.filter(found, lambda n: n["label"] == label).alias("notices"))))
    # A line without words gives one empty word, which no window crosses.
    placed = F.flatten(F.transform(F.split("text", "\n"), lambda line, k: bound(word_list(line), lambda words: F.transform(
        F.when(F.size(words) == 0, F.array(F.lit(""))).otherwise(words),
        lambda w: F.struct(w.alias("word"), k.alias("line"))))))
    spans = bound(placed, lambda all_words: bound(F.transform(all_words, lambda w: w["word"]), lambda words: F.transform(
        _apart(F.flatten(F.transform(F.col("family.notices"), lambda n: _spans(words, n)))),
        lambda s: F.struct(F.get(all_words, s["start"])["line"].alias("line"), s["overlap"].alias("overlap"),
                           F.slice(words, s["start"] + 1, s["end"] - s["start"]).alias("words")))))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.explode(families).alias("family"))
            .select("id", F.col("family.label").alias("label"), F.explode(spans).alias("span"))
            .select("id", "label", "span.*"))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> DataFrame:
    """One row per licence notice found: id, line where it starts (from 0), family, probability, overlap.

    Null and empty texts have none; repeated rows are answered once each; other columns are ignored.
    """
    model, needed = fit(docs, text_col, sample)
    family = reduce(lambda w, k: w.when(F.col("prediction") == k[0], F.lit(k[1])), enumerate(NOTICES, 1), F)
    return (model.transform(_vectors(candidates(docs, id_col, text_col)))
            .where(F.col("prediction") == F.col("label"))
            .withColumn("probability", 1 - vector_to_array("probability")[0])
            .where(F.col("probability") > needed)
            .select(F.col("id").alias(id_col), "line", family.alias("family"), "probability", "overlap"))
