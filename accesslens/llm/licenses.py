"""Find licence notices in documents, paragraph by paragraph.

A sparse logistic regression over words and word pairs assigns each paragraph to
a licence family or to none.  It learns from the notices below, with words left
out at random, and from ordinary paragraphs of the corpus.  How sure it is gets
calibrated on examples kept out of training, so that an unknown text is called
unknown.  A prediction counts as confirmed if the paragraph also has most of the
words of one of the family's notices.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.tables import KEY, texts
from accesslens.session import new_run_dir, store

UNKNOWN = "none"
#: Usual notices of each licence family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "Use of this source code is governed by a BSD-style license.", "Released under the BSD 3-Clause License."],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "cc-by-nc": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                 "Licensed under CC BY-NC 4.0."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License."],
    "mit": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "reserved": ["All rights reserved.", "Copyright. All rights reserved. No part may be reproduced without permission."],
}
FAMILIES = [UNKNOWN, *NOTICES]
#: Part of a notice's words that a paragraph must have to confirm it.
LIKENESS = 0.6


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def notices(spark: SparkSession) -> DataFrame:
    rows = [(FAMILIES.index(family), text) for family, known in NOTICES.items() for text in known]
    return spark.createDataFrame(rows, "label int, text string").select(F.col("label").cast("double"), words(F.col("text")).alias("words"))


def paragraphs(docs: DataFrame) -> DataFrame:
    """Every line with a word, as ``doc_id``, ``digest``, ``paragraph`` (its place, from 0) and ``words``."""
    lines = texts(docs).select(*KEY, F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    return lines.select(*KEY, "paragraph", words(F.col("line")).alias("words"))


def likeness(found: Column, label: Column) -> Column:
    """The greatest part of a notice's words, over the notices of family ``label``, that ``found`` has."""
    every = F.array(*[F.struct(F.lit(float(FAMILIES.index(family))).alias("label"), words(F.lit(text)).alias("words"))
                      for family, known in NOTICES.items() for text in known])
    return F.coalesce(F.array_max(F.transform(
        F.filter(every, lambda n: n["label"] == label),
        lambda n: F.size(F.array_intersect(n["words"], found)) / F.size(F.array_distinct(n["words"])))), F.lit(0.0))


def train(docs: DataFrame, sample_docs: int = 200, sample_paragraphs: int = 2000, variants: int = 40) -> PipelineModel:
    """Fit on the notices and on at most ``sample_paragraphs`` lines of ``sample_docs`` documents picked by a hash."""
    spark = docs.sparkSession
    known = notices(spark).withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(variants)))).select(
        "label", F.filter("words", lambda w: F.pmod(F.xxhash64(w, F.col("k")), F.lit(8)) > 0).alias("words"),
        F.xxhash64("words", "k").alias("draw"))
    picked = texts(docs).orderBy(F.xxhash64(*KEY), *KEY).limit(sample_docs)
    lines = paragraphs(picked).select("words", F.xxhash64("words", "paragraph").alias("draw")).orderBy("draw").limit(sample_paragraphs)
    best = F.array_max(F.array(*[likeness(F.col("words"), F.lit(float(i))) for i in range(1, len(FAMILIES))]))
    others = lines.filter(best < LIKENESS).select(F.lit(0.0).alias("label"), "words", "draw")
    rows = store(known.union(others), new_run_dir(spark, "licences"), "training")
    model = Pipeline(stages=[
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(numFeatures=1 << 13, binary=True, inputCol="words", outputCol="word_counts"),
        HashingTF(numFeatures=1 << 13, binary=True, inputCol="pairs", outputCol="pair_counts"),
        VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=1e-3, elasticNetParam=1.0, maxIter=30,
                           rawPredictionCol="scores", probabilityCol="chances", predictionCol="predicted"),
    ]).fit(rows.filter(F.pmod("draw", F.lit(4)) > 0))
    held_out = _doubt(model.transform(rows.filter(F.pmod("draw", F.lit(4)) == 0))).select(
        "doubt", (F.col("label") > 0).cast("double").alias("label"))
    calibration = Pipeline(stages=[
        VectorAssembler(inputCols=["doubt"], outputCol="margin"),
        LogisticRegression(featuresCol="margin", regParam=1e-3, maxIter=30, rawPredictionCol="margins",
                           probabilityCol="licensed", predictionCol="is_licence")]).fit(held_out)
    return PipelineModel([*model.stages, calibration])


def _doubt(scored: DataFrame) -> DataFrame:
    """Adds ``family``, the likeliest one, and ``doubt``: how far the score of no licence lies above its score."""
    scores = vector_to_array("scores")
    known = F.slice(scores, 2, len(FAMILIES) - 1)
    return (scored.withColumn("family", F.array_position(known, F.array_max(known)).cast("double"))
            .withColumn("doubt", F.get(scores, F.lit(0)) - F.array_max(known)))


def scan(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """Licence notices: ``doc_id``, ``digest``, ``paragraph``, ``family``, ``probability``, ``likeness`` and ``confirmed``.

    Paragraphs that are likelier no notice give no row.
    """
    *classify, calibrate = model.stages
    judged = calibrate.transform(_doubt(PipelineModel(classify).transform(paragraphs(docs))))
    found = judged.select(*KEY, "paragraph", "words", "family", vector_to_array("licensed")[1].alias("probability")).filter(
        "probability >= 0.5")
    near = found.withColumn("likeness", likeness(F.col("words"), F.col("family")))
    return near.select(*KEY, "paragraph", F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("family").cast("int") + 1).alias("family"),
                       "probability", "likeness", (F.col("likeness") >= LIKENESS).alias("confirmed"))


def by_document(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """Every row of ``docs`` as ``doc_id``, ``digest`` and ``notices``, an empty list where there is none.

    Rows that share a ``doc_id``, or have none, each get the notices of their own text.
    """
    found = scan(docs, model).groupBy(*KEY).agg(F.sort_array(F.collect_set(
        F.struct("paragraph", "family", "probability", "likeness", "confirmed"))).alias("notices"))
    none = F.array().cast(found.schema["notices"].dataType)
    return texts(docs).select(*KEY).join(found, KEY, "left").select(*KEY, F.coalesce("notices", none).alias("notices"))
