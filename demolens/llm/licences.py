"""Licence notices in texts: a trained classifier of paragraphs, confirmed by templates.

Paragraphs are classified by their word pairs and triples into licence families or none. The
classifier learns from cut-out parts of known notices, from notices of other licences and from
ordinary paragraphs of the corpus. Only pairs and triples that notices hold count, so a notice
is found however long its paragraph is. A prediction counts only if it is likelier than none and
surer than for notices of licences the classifier never saw, and if the paragraph shares enough
with a notice of that family. Paragraphs that can't share enough are not classified.

Everything runs as DataFrame and Spark ML operations.
"""

from __future__ import annotations

import math
import re

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Customary short notices of each licence family.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
    ],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License, version 2.1 or later."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "public domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    ],
    "all rights reserved": ["Copyright. All rights reserved.", "All rights reserved. No part may be reproduced without permission."],
}
#: The names in those notices, whose places other licences take in theirs.
NAMES = r"(?i)(Apache|MIT|BSD|GNU General Public|GNU Lesser General Public|Mozilla Public) License|CC BY(-\w+)?|Creative Commons Attribution(-\w+)?"
#: Licences outside the families. Every third is kept from learning, to find out how sure is sure enough.
OTHERS = [
    "GNU Affero General Public License", "Eclipse Public License", "Academic Free License",
    "Artistic License", "Boost Software License", "Common Development and Distribution License",
    "European Union Public License", "ISC License", "Microsoft Public License",
    "SIL Open Font License", "zlib License", "Python Software Foundation License",
    "Open Database License", "CC BY-ND", "Solderpad Hardware License",
    "CC BY-NC-SA", "CC BY-NC-ND", "PostgreSQL License",
    "Creative Commons Attribution-NoDerivatives", "Creative Commons Attribution-NonCommercial-ShareAlike", "Open Software License",
    "GNU Free Documentation License", "Business Source License", "Server Side Public License",
    "Educational Community License", "Elastic License", "CERN Open Hardware Licence",
    "Open Government Licence", "Universal Permissive License", "Q Public License",
]
#: Sentences that speak of licences, rights and permission without being notices.
TALK = [
    "You need a licence to fish in this lake.", "Her driving license was issued in March.", "They were given permission to build a second floor.",
    "The software license costs forty dollars a year.", "He sold the copyright of the song to his publisher.", "Dogs are not permitted in the park without a lead.",
    "Read the license before you install the program.", "The painting has been in the public domain for years.", "The pub lost its licence after the fire.",
    "All rights to the film were sold to a studio in Rome.", "No part of the house was left standing.", "The court ruled that the copyright had expired.",
]
NONE = "none"
LINE_WEIGHT = 0.002  # of an ordinary line, next to a notice
BETWEEN = r"[^\p{L}\p{N}]+"  # what separates words


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), BETWEEN), lambda w: w != "")


def _grams(text: Column) -> Column:
    """The different pairs and triples of a paragraph's words, between marks for its ends."""
    words = _words(text)
    words = F.concat(F.array(F.lit("^")), words, F.array(F.lit("$")))

    def cut(words: Column, n: int) -> Column:
        last = F.greatest(F.size(words) - n + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice(words, i, n), " "))

    # One array element, so that the words are found once and not for every pair.
    return F.array_distinct(F.transform(F.array(words), lambda w: F.concat(cut(w, 2), cut(w, 3)))[0])


def _notices(docs: DataFrame) -> DataFrame:
    rows = [(family, text) for family, own in NOTICES.items() for text in own]
    return docs.sparkSession.createDataFrame(rows, "family string, text string")


def _paragraphs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode(F.split("text", r"\n")).alias("paragraph", "text"))


def _parts(notices: DataFrame) -> DataFrame:
    """Notices and their parts of four words and more, so that cut ones are recognised too.

    The parts of all notices made from one ``frame`` weigh as much as one notice of a family.
    """
    starts = notices.withColumn("words", F.split("text", " ")).select("family", "frame", "words", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - 3, F.lit(1)))).alias("start"))
    parts = starts.select("family", "frame", F.explode(F.expr("transform(sequence(least(4, size(words)), size(words)), n -> array_join(slice(words, start, n), ' '))")).alias("text"))
    parts = parts.distinct().withColumn("weight", 1 / F.count("*").over(Window.partitionBy("family", "frame")))
    return parts.groupBy("family", "text").agg(F.sum("weight").alias("weight"))


def _other_notices(docs: DataFrame) -> DataFrame:
    """Notices of licences outside the families, and talk of licences; ``held`` ones are not learnt from."""
    frames = sorted({text for own in NOTICES.values() for text in own if re.search(NAMES, text)})
    rows = [(NONE, re.sub(NAMES, name, text), text, i % 3 == 2) for i, name in enumerate(OTHERS) for text in frames]
    rows += [(NONE, text, text, i % 3 == 2) for i, text in enumerate(TALK)]
    return docs.sparkSession.createDataFrame(rows, "family string, text string, frame string, held boolean")


def _likeness(templates: str) -> Column:
    """Grams shared with the closest template, as a share of the shorter one's."""
    return F.array_max(F.transform(templates, lambda t: F.size(F.array_intersect("grams", t)) / F.least(F.size("grams"), F.size(t))))


def _may_be_like(text: Column, notices: DataFrame, least: float) -> Column:
    """Whether a paragraph has words enough to reach the likeness ``least``; false only if it can't.

    Each different word that one side lacks costs the other a pair and a triple of its own, but for
    the last one's triple. So of n pairs and triples, ((1 - least) * n + 1) / 2 words may be lacking.
    """
    lacking = lambda grams: ((1 - least) * grams + 1) / 2
    rows = notices.select(F.array_distinct(_words(F.col("text"))).alias("words"), F.size(_grams(F.col("text"))).alias("grams")).collect()
    array = lambda words: F.array(*map(F.lit, sorted(words)))
    every = array({"", *(w for r in rows for w in r.words)})  # splitting leaves empty words at the ends
    once = lambda value, use: F.transform(F.array(value), use)[0]  # computes a value once for all its uses

    def enough(size: Column, own: Column, shared: Column) -> Column:
        found = F.size(own) - F.size(shared) <= lacking(2 * size + 1)
        for r in rows:
            need = math.ceil(len(r.words) - lacking(r.grams))
            found = found | ((F.size(shared) >= need) & (F.size(F.array_intersect(shared, array(r.words))) >= need))
        return found

    return once(
        F.split(F.lower(text), BETWEEN),
        lambda words: once(F.array_distinct(words), lambda own: once(F.array_intersect(own, every), lambda shared: enough(F.size(words), own, shared))),
    )


def find_licences(
    docs: DataFrame, least_likeness: float = 0.6, ordinary: int = 1000, false_alarms: float = 0.001
) -> DataFrame:
    """Paragraphs of whole texts that are licence notices.

    ``docs`` needs ``doc_id`` and ``text``; paragraphs are lines. Returns a row per notice:
    ``doc_id``, ``paragraph`` (line number from 0), ``family``, ``chance`` (0 to 1), ``likeness``
    (word pairs and triples shared with the closest notice of the family, as a share of the
    shorter one's; amid a longer paragraph the notice's ends don't count) and ``text``. Null and empty texts have none. Every row of ``docs`` is scanned, so repeated
    rows repeat their notices.

    Learns from the notices, from those of other licences and from the lines of up to ``ordinary``
    documents, those whose ids have the smallest hashes. A family must be likelier than none, and
    likelier than for all but a share of ``false_alarms`` of the notices kept from learning that
    come closest to it.
    """
    docs = docs.select("doc_id", "text")
    notices = _notices(docs)
    grams = _grams(F.col("text"))
    inner = F.filter(grams, lambda x: ~x.rlike(r"^\^|\$$"))  # as they are amid a longer paragraph
    templates = notices.groupBy("family").agg(F.flatten(F.collect_list(F.array(grams, inner))).alias("templates"))
    others = _other_notices(docs)
    told = _parts(notices.withColumn("frame", F.col("text")).unionByName(others.where("not held").drop("held")))
    told = told.select("family", _grams(F.col("text")).alias("grams"), "weight")
    may_be_like = _may_be_like(F.col("text"), notices, least_likeness)
    few = docs.select("doc_id").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(ordinary)
    lines = _paragraphs(docs.join(F.broadcast(few), "doc_id")).select("text").where(~may_be_like).distinct()
    lines = lines.select(F.lit(NONE), _grams(F.col("text")), F.lit(LINE_WEIGHT))
    known = told.unionAll(lines).coalesce(1).persist()
    try:
        model = Pipeline(
            stages=[
                StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc"),
                CountVectorizer(inputCol="grams", outputCol="features", binary=True).fit(told),
                LogisticRegression(family="multinomial", elasticNetParam=0.5, regParam=0.0001, maxIter=60, standardization=False, weightCol="weight"),
            ]
        ).fit(known)
    finally:
        known.unpersist()
    families = F.array(*map(F.lit, model.stages[0].labels))
    none = model.stages[0].labels.index(NONE)

    def classified(rows: DataFrame) -> DataFrame:
        """``rows`` with ``grams``, the likeliest ``family``, its ``chance`` and that of ``none``."""
        rows = model.stages[2].transform(model.stages[1].transform(rows.withColumn("grams", _grams(F.col("text")))))
        rows = rows.withColumn("chances", vector_to_array("probability")).withColumn("none", F.col("chances")[none])
        rows = rows.withColumn("chances", F.transform("chances", lambda p, i: F.when(i == none, 0.0).otherwise(p)))
        rows = rows.withColumn("chance", F.array_max("chances"))
        return rows.withColumn("family", families[(F.array_position("chances", F.col("chance")) - 1).cast("int")])

    unknown = classified(others.where("held").select("text"))
    bounds = unknown.groupBy("family").agg(F.percentile("chance", F.lit(1 - false_alarms)).alias("least"))
    templates = templates.join(bounds, "family", "left")
    about = _paragraphs(docs).where(may_be_like)
    scored = classified(about).where(F.col("chance") > F.col("none"))
    return (
        scored.join(F.broadcast(templates), "family")  # one row for each family
        .where(F.col("chance") > F.coalesce("least", F.lit(0.0)))
        .withColumn("likeness", _likeness("templates"))
        .where(F.col("likeness") >= least_likeness)
        .select("doc_id", "paragraph", "family", "chance", "likeness", "text")
    )
