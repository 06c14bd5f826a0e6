"""Recognising licence statements in documents with a trained classifier."""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.sources.tables import read_table

NONE, UNKNOWN = "none", "unknown"

# Common wordings of notices by licence family; "unknown" are terms of no family,
# "none" sentences that use the same words without granting anything.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "This project is released under the Apache 2.0 license.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This file is distributed under the GPL v2 or later.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This text is available under the Creative Commons Attribution-ShareAlike License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC0": [
        "Released under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "This is free and unencumbered software released into the public domain.",
    ],
    UNKNOWN: [
        "All rights reserved. No part of this publication may be reproduced without written permission of the publisher.",
        "By installing the product you accept the terms of this end user license agreement.",
        "This software is licensed under the terms of the attached commercial license.",
        "Licensed under the terms of the vendor license, version 5.",
    ],
    NONE: [
        "You need a driving license to rent a car in this city.",
        "The general public was free to enter the building under the terms agreed with the city.",
        "The version of the story that was released in May differs from the copy in the library.",
        "The council granted permission to build the bridge, subject to the terms of the plan.",
        "He worked on the software and the documentation for a year.",
        "It is on the top of the hill, and in the middle of this town to be seen from the road.",
        "To the north of the river, or in the use of the land, and of any of the other parts, it may be or not be so.",
        "The end of the day is the time for the rest, with the sun on or by the sea, and at the house of a friend.",
        "That is to say, with or without the help of the people in this and in all the other towns, as is usual.",
        "The work of the commission is published in the following report.",
    ],
}
# Share of a template's word pairs that confirms a prediction.
CONFIRMED = 0.6
# A paragraph is a statement when "none" is less probable than this.
DOUBT = 0.2


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small fixed table that lives in the query plan."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def paragraphs(text: Column) -> Column:
    """Paragraphs end at a blank line, or at a line break behind a sentence."""
    return F.split(text, r"(?<=[.:;!?])[ \t\r]*\n|\n[ \t\r]*\n")


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _word_pairs(words: Column) -> Column:
    """A hash of each two neighbouring words, once."""
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b)))


def train_classifier(spark: SparkSession) -> DataFrame:
    """Fit a multinomial logistic regression over word pairs of the templates.

    The training rows are the templates, each whole and cut to its first and last
    parts.  Rows left out of a first fit set one temperature that calibrates the
    probabilities.  The result is a table of one row a word pair: ``pair``,
    ``weights`` by family, and ``templates`` (family and share of the template);
    the row without a pair holds the intercepts.  Its size is fixed by the
    templates: fewer than a thousand rows.
    """
    families = list(TEMPLATES)
    rows = []
    for label, texts in enumerate(TEMPLATES.values()):
        for number, text in enumerate(texts):
            words, step = text.split(), max(3, len(text.split()) // 4)
            cuts = {" ".join(w) for n in range(step, len(words), step) for w in (words[:n], words[n:]) if len(w) > 2}
            rows += [{"label": label, "template": f"{label}-{number}", "text": t, "whole": t == text} for t in [text, *sorted(cuts)]]
    labelled = _table(spark, rows, "label:double,template:string,text:string,whole:boolean").withColumn("words", _words(F.col("text"))).withColumn("pairs", _word_pairs(F.col("words")))
    counted = CountVectorizer(inputCol="names", outputCol="features", binary=True).fit(named := labelled.withColumn("names", F.col("pairs").cast("array<string>")).coalesce(1))
    data = counted.transform(named).withColumn("held", F.pmod(F.xxhash64("text"), F.lit(5)) == 0).cache()
    learner = LogisticRegression(maxIter=40, regParam=0.002, family="multinomial", standardization=False)

    def logits(model, some: list) -> np.ndarray:
        weights = model.coefficientMatrix.toArray()
        return np.array([weights[:, r.features.indices].sum(axis=1) for r in some]) + model.interceptVector.toArray()

    trial, held = learner.fit(data.where("not held")), data.where("held").select("label", "features").collect()
    found, right = logits(trial, held), np.array([int(r.label) for r in held])

    def loss(temperature: float) -> float:
        z = found / temperature
        z -= z.max(axis=1)[:, None]
        return float((np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), right]).mean())

    temperature = min(np.geomspace(0.5, 5, 30), key=loss)
    model = learner.fit(data)
    weights = model.coefficientMatrix.toArray() / temperature
    template_pairs: dict[int, list[dict]] = {}
    for row in data.where("whole").select("label", "template", "pairs").collect():
        for pair in row.pairs:
            template_pairs.setdefault(pair, []).append({"family": families[int(row.label)], "template": row.template, "share": 1 / len(row.pairs)})
    data.unpersist()
    table = [{"pair": int(p), "weights": weights[:, i].round(6).tolist(), "templates": template_pairs.get(int(p), [])} for i, p in enumerate(counted.vocabulary)]
    intercepts = (model.interceptVector.toArray() / temperature).round(6).tolist()
    return _table(spark, [*table, {"pair": None, "weights": intercepts, "templates": []}], "pair:bigint,weights:array<double>,templates:array<struct<family:string,template:string,share:double>>")


def licence_statements(docs: DataFrame, model: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence statements of all documents, one row each.

    Every paragraph of every text is scored by the word pairs it shares with
    ``model``; one that shares none says nothing about a licence.  A paragraph
    that is most likely a licence, with little doubt, gets a row: the id column, ``paragraph``
    (its number), ``licence``, ``probability`` and ``template_share``, the largest
    share of a template of that family found in it.  Below ``CONFIRMED`` the
    licence becomes ``unknown``, as do terms that belong to no family.

    Null and empty texts have no statements.  Rows that repeat an id are read
    together: a paragraph that they have in common by number counts once.
    """
    families = list(TEMPLATES)
    none = families.index(NONE)
    intercepts = model.where("pair is null").first().weights
    pieces = docs.select(F.col(id_col).alias("doc"), F.posexplode(paragraphs(F.col(text_col))).alias("paragraph", "text"))
    pairs = pieces.select("doc", "paragraph", _words(F.col("text")).alias("words")).select("doc", "paragraph", F.explode(_word_pairs(F.col("words"))).alias("pair"))
    hits = pairs.join(F.broadcast(model), "pair").distinct()  # the model's size is fixed
    scored = hits.groupBy("doc", "paragraph").agg(
        F.array(*[F.sum(F.col("weights")[i]) + intercepts[i] for i in range(len(families))]).alias("scores"), F.flatten(F.collect_list("templates")).alias("seen"))
    best = F.array_max("scores")
    judged = scored.select(
        "doc", "paragraph", "seen", F.element_at(F.array(*map(F.lit, families)), F.array_position("scores", best).cast("int")).alias("family"),
        (1 / F.aggregate("scores", F.lit(0.0), lambda total, x: total + F.exp(x - F.array_max("scores")))).alias("probability"),
        F.aggregate("scores", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("scores")[none])).alias("against_none"),
    ).where((F.col("family") != NONE) & (F.col("against_none") > 1 / DOUBT))
    own = judged.select("doc", "paragraph", "family", "probability", F.explode(F.filter("seen", lambda s: s["family"] == F.col("family"))).alias("s"))
    return (
        own.groupBy("doc", "paragraph", "family", "probability", "s.template").agg(F.sum("s.share").alias("share"))
        .groupBy("doc", "paragraph", "family", "probability").agg(F.max("share").alias("template_share"))
        .select(F.col("doc").alias(id_col), "paragraph", F.when(F.col("template_share") >= CONFIRMED, F.col("family")).otherwise(UNKNOWN).alias("licence"), "probability", "template_share")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states; an empty list for most."""
    docs = read_table(spark, data_dir, "documents")
    stated = licence_statements(docs, train_classifier(spark)).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("licence")).alias("licences"), F.max("probability").alias("probability"), F.count("*").alias("n_statements"))
    return docs.select("doc_id").join(stated, "doc_id", "left").select(
        "doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), "probability", F.coalesce("n_statements", F.lit(0)).alias("n_statements"))
