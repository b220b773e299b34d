"""Finding license texts in documents by diagonal voting.

License texts are cut into all runs of ``GRAM`` consecutive words, and so are
the documents.  A join finds the places where a run of a document is a run of a
license text.  A hit at word i of the document and word j of the license text
votes for diagonal i - j: a passage that copies the license text puts all its
votes on one diagonal, and one with a few words added or left out puts them on
neighbouring ones.  So neighbouring diagonals are merged, and the span that
their hits cover is verified by the share of the license text, and of the span,
that the hits account for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefuse.llm.arrow_text import pieces, plain_words, run_starts, word_numbers
from tablefuse.sources.workspace import ensure_checkpoint_dir

GRAM = 3
#: Diagonals may lie so far apart to be merged, for license texts of at least LONG_WORDS words.
SLACK, LONG_WORDS = 2, 12
#: Runs of words of all license texts together that are copied to every task; more are joined by a shuffle.
COPIED_RUNS = 1_000_000
#: Different words that the license texts may have: so many runs of three have a number of their own.
_WORDS = 2**21 - 2


@dataclass(frozen=True)
class License:
    label: str
    text: str
    exact: bool = False  # a phrase that only counts word for word, and then by itself
    least_share: float = 0.8  # of the text that a passage must have; 1 where a single word tells licenses apart


#: Phrases that name a license by themselves.
PHRASES = (
    License("mit", "under the MIT license", exact=True),
    License("apache-2", "Apache License, Version 2", exact=True),
    License("cc-by-nc", "CC BY-NC", exact=True),
)
#: The notices that these licenses ask to put into a work, and common short forms.
NOTICES = (
    License("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions"),
    License("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
            "compliance with the License. You may obtain a copy of the License at"),
    License("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    License("gpl-3", "licensed under the GNU General Public License, version 3", least_share=1),
    License("gpl-2", "licensed under the GNU General Public License, version 2", least_share=1),
    License("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    License("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    License("cc-by", "licensed under CC BY 4.0", least_share=1),
    License("cc-by-sa", "licensed under CC BY-SA 4.0", least_share=1),
)


def _gram_numbers(numbers: np.ndarray, starts: np.ndarray, base: int) -> np.ndarray:
    """One number for the words at each start; different words give different numbers."""
    out = np.zeros(len(starts), np.int64)
    for i in range(GRAM):
        out = out * base + numbers[starts + i]
    return out


def scanned(docs: DataFrame, licenses: tuple[License, ...] = PHRASES + NOTICES, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """A row for every row of ``docs``: (``id_col``, n_words, spans, exact_labels, labels, score).

    ``spans`` has a struct (label, exact, first_word, last_word, share) for each
    license text found.  Exact phrases are found wherever their words stand
    consecutively, others where ``share`` reaches their ``least_share``.
    ``labels`` and ``exact_labels`` are distinct and sorted, joined by commas.
    ``score`` is the highest share of any license text, found or not.  Words
    are runs of letters and digits, in lower case; null texts have none.
    Repeated rows and null ids stay.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = [plain_words(x.text.encode()) for x in licenses]
    if min(map(len, texts), default=GRAM) < GRAM:
        raise ValueError(f"license texts have at least {GRAM} words each")
    vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for words in texts for w in words), 1)}
    if len(vocabulary) > _WORDS:
        raise ValueError(f"license texts have at most {_WORDS} different words")
    base = len(vocabulary) + 1
    grams = [(int(g), n, at, x.label, x.exact, 1.0 if x.exact else float(x.least_share), len(words) - GRAM + 1, SLACK if len(words) >= LONG_WORDS and not x.exact else 0)
             for n, (x, words) in enumerate(zip(licenses, texts, strict=True))
             for at, g in enumerate(_gram_numbers(np.array([vocabulary[w] for w in words]), np.arange(len(words) - GRAM + 1), base))]
    wanted = spark.createDataFrame(grams, "gram bigint, license int, place int, label string, exact boolean, least double, grams int, slack int")

    if len(grams) <= COPIED_RUNS:
        wanted = F.broadcast(wanted)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All runs of words of each text; those with a word of no license text can't join, and are left out here."""
        for batch in batches:
            for part, some in pieces(batch, "text"):
                numbers, counts = word_numbers(some, vocabulary)
                starts = run_starts(counts, GRAM)
                starts = starts[np.logical_and.reduce([numbers[starts + i] > 0 for i in range(GRAM)])]
                begins = np.cumsum(counts) - counts
                owner = np.searchsorted(np.cumsum(counts), starts, side="right")
                ends = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(some)))].astype(np.int32)
                found = pa.StructArray.from_arrays([pa.array(starts - begins[owner]), pa.array(_gram_numbers(numbers, starts, base))], ["at", "gram"])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts), pa.ListArray.from_arrays(pa.array(ends), found)], ["id", "n_words", "runs"])

    runs = T.ArrayType(T.StructType([T.StructField("at", T.LongType()), T.StructField("gram", T.LongType())]))
    texts_runs = (rows.mapInArrow(run, T.StructType([rows.schema["id"], T.StructField("n_words", T.LongType()), T.StructField("runs", runs)]))
                  .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    hits = texts_runs.select("row", F.inline("runs")).join(wanted, "gram").withColumn("diagonal", F.col("at") - F.col("place"))
    about = ["label", "exact", "least", "grams", "slack"]
    diagonals = hits.groupBy("row", "license", "diagonal").agg(
        F.collect_list("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last"), *(F.first(c).alias(c) for c in about))
    along = Window.partitionBy("row", "license").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.col("slack")
    merged = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("band", F.sum("apart").over(along))
              .groupBy("row", "license", "band").agg(
                  F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("hits"), F.min("first").alias("first"), F.max("last").alias("last"),
                  *(F.first(c).alias(c) for c in about)))
    span = F.struct("label", "exact", F.col("first").alias("first_word"), (F.col("last") + GRAM - 1).alias("last_word"),
                    (F.col("hits") / F.greatest("grams", F.col("last") - F.col("first") + 1)).alias("share"))
    found = merged.select("row", "least", span.alias("span")).groupBy("row").agg(
        F.max("span.share").alias("score"),
        F.array_sort(F.collect_list(F.when(F.col("span.share") >= F.col("least"), F.col("span")))).alias("spans"))

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    none = F.array().cast(found.schema["spans"].dataType)
    return (texts_runs.select("row", "id", "n_words").join(found, "row", "left").withColumn("spans", F.coalesce("spans", none))
            .select(F.col("id").alias(id_col), "n_words", "spans", labels(F.filter("spans", lambda s: s["exact"])).alias("exact_labels"),
                    labels(F.col("spans")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))
