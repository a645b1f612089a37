"""Find licence notices in documents by diagonal voting.

Every run of three words in a document is hashed and joined with the positions
of equal runs in a small set of notices. A hit at document word p and notice
word q votes for the diagonal p - q, the place where the notice would begin.
A full set of votes on one diagonal is a verbatim copy. Votes on neighbouring
diagonals come from copies with words added or left out; they are merged and
verified: by the share of the notice that they cover, and by the words that tell
its licence from others, which must all be there.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.plans.inputs import load

#: Phrases that settle a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Short forms in which notices usually stand. They count word for word only, as one word tells them from others.
SHORT_FORMS = {
    "the mit license": "mit",
    "mit license copyright": "mit",
    "spdx license identifier mit": "mit",
    "apache license 2 0": "apache-2",
    "apache 2 0 license": "apache-2",
    "spdx license identifier apache 2 0": "apache-2",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license v3": "gpl-3",
    "gnu gpl version 3": "gpl-3",
    "gnu gpl v3": "gpl-3",
    "under the gplv3": "gpl-3",
    "spdx license identifier gpl 3 0": "gpl-3",
    "under the gpl": "gpl",
    "under the gnu gpl": "gpl",
    "under the bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "2 clause bsd": "bsd",
    "3 clause bsd": "bsd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "all rights reserved": "all-rights-reserved",
}
#: Notices that may be quoted with changes, but not in the words that name the licence or tell it from similar ones.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": ("mit", "associated documentation files"),
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the "
    "license": ("apache-2", "apache license version 2"),
    "licensed under the gnu general public license version 3": ("gpl-3", "gnu general public license version 3"),
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license": ("gpl", "the gnu general public license"),
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
    "public license": ("lgpl", "gnu lesser general public license"),
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general "
    "public license": ("agpl", "gnu affero general public license"),
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": ("bsd", "source and binary forms"),
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": ("isc", "with or without fee"),
    "this source code form is subject to the terms of the mozilla public license v 2 0": (
        "mpl-2", "mozilla public license v 2"),
    "licensed under a creative commons attribution noncommercial": (
        "cc-by-nc", "creative commons attribution noncommercial"),
    "all rights reserved no part of this publication may be reproduced": ("all-rights-reserved", "all rights reserved"),
}
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RUN = 3


def _templates(spark: SparkSession) -> DataFrame:
    """One row for each run of words in a phrase, short form or notice; a few hundred rows whatever the documents.

    ``needed`` has the places of the runs that a changed notice must keep.
    """
    texts = [(text, label, text, True, True) for text, label in PHRASES.items()]
    texts += [(text, label, text, False, True) for text, label in SHORT_FORMS.items()]
    texts += [(text, label, deciding, False, False) for text, (label, deciding) in NOTICES.items()]
    rows = []
    for number, (text, label, deciding, phrase, verbatim) in enumerate(texts):
        words, runs = text.split(), len(text.split()) - RUN + 1
        first = len(text[:text.index(deciding)].split())
        needed = list(range(first, first + len(deciding.split()) - RUN + 1))
        rows += [(number, label, phrase, verbatim, runs, needed, place, words[place:place + RUN]) for place in range(runs)]
    table = spark.createDataFrame(rows, "template int, label string, phrase boolean, verbatim boolean, runs int, "
                                        "needed array<int>, place int, words array<string>")
    return table.select("template", "label", "phrase", "verbatim", "runs", "needed", "place",
                        F.xxhash64(*[F.get("words", F.lit(i)) for i in range(RUN)]).alias("run"))


def license_notices(documents: DataFrame, covered: float = 0.6, drift: int = 3) -> DataFrame:
    """Licences named in each text: base places of phrases, labels and a score.

    Documents need ``doc_id`` and ``text``. Returns a row for each distinct pair of
    them: ``doc_id``, ``text_hash``, ``n_words``, ``n_base``, ``first_word``,
    ``last_word``, ``base_labels``, ``labels`` and ``score``, the best covered share of
    a notice. A notice counts from a share of ``covered`` on, if it has the words that
    name its licence, with its diagonals at most ``drift`` words apart, a short form only in full. Null and empty texts have no words and no labels.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(
        F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), F.array().cast("array<string>")).alias("words"))
    runs = words.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), F.posexplode_outer(
        F.transform("words", lambda word, at: F.xxhash64(word, F.get("words", at + 1), F.get("words", at + 2)))
    ).alias("at", "run"))
    # One row of each document stays without a hit, to carry its word count.
    hits = (runs.join(F.broadcast(_templates(documents.sparkSession)), "run", "left")
            .filter(F.col("template").isNotNull() | F.coalesce("at", F.lit(0)).isin(0)))
    document = ["doc_id", "text_hash", "n_words"]
    template = ["template", "label", "phrase", "verbatim", "runs", "needed"]
    diagonals = (hits.withColumn("begin", F.col("at") - F.col("place"))
                 .groupBy(*document, *template, "begin")
                 .agg(F.collect_set("place").alias("places")))

    along = Window.partitionBy(*document, "template").orderBy("begin")
    apart = F.coalesce(F.col("begin") - F.lag("begin").over(along) > drift, F.lit(True)) | F.col("verbatim")
    merged = (diagonals.withColumn("copy", F.sum(apart.cast("int")).over(along))
              .groupBy(*document, *template, "copy")
              .agg(F.min("begin").alias("begin"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
              .withColumn("share", F.size("places") / F.col("runs")))
    base = F.col("phrase") & (F.col("share") == 1)
    found = F.when(F.col("verbatim"), F.col("share") == 1).otherwise(
        (F.col("share") >= covered) & (F.size(F.array_except("needed", "places")) == 0))

    def labels(which: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")

    return merged.groupBy(*document).agg(
        F.count_if(F.coalesce(base, F.lit(False))).alias("n_base"),
        F.min(F.when(base, F.col("begin"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("begin"))).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, with the words where known phrases begin."""
    return license_notices(load(spark, data_dir, "documents")).drop("text_hash")
