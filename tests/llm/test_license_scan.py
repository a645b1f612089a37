import re

from made_up import LOWER, ODD, documents

from churnlake.llm.license_scan import PHRASES, license_notices

TEXTS = [
    "Licensed under the Apache License, Version 2.0.", "Use it under the MIT license (under the mit license).",
    "CC BY-NC 4.0; cc by nc", "under the mit licenses", "under the the mit license under", "a b",
    "This work is licensed under the GNU General Public License, version 3.",
    "Permission is hereby kindly granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files", "The general public has a license to travel under version 3 of the plan.",
]


def base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_places_of_phrases(spark):
    texts = [*ODD, *TEXTS]
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
             for r in license_notices(documents(spark, texts)).collect()}
    assert found == {i: base(text) for i, text in enumerate(texts)}


def test_changed_notices_count_and_other_texts_do_not(spark):
    found = {r.doc_id: (r.labels, r.score) for r in license_notices(documents(spark, TEXTS)).collect()}
    assert found[6][0] == "gpl-3"
    assert found[7][0] == "mit" and 0.6 <= found[7][1] < 1
    assert found[8] == ("", 0.0)


def test_short_forms_count_word_for_word(spark):
    short = {
        "All rights reserved.": "all-rights-reserved", "All the rights are reserved.": "",
        "The MIT License (MIT)": "mit", "Apache License 2.0": "apache-2", "BSD 3-Clause License": "bsd",
        "GNU General Public License, version 3": "gpl-3", "GNU General Public License, version 2": "",
        "Released under the GPL.": "gpl", "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc",
        "Creative Commons Attribution 4.0": "", "SPDX-License-Identifier: MIT": "mit",
    }
    found = {r.doc_id: (r.labels, r.n_base) for r in license_notices(documents(spark, list(short))).collect()}
    assert found == {i: (label, 0) for i, label in enumerate(short.values())}


def test_notices_of_similar_licences_are_told_apart(spark):
    changed = "This program is free software: you may redistribute it and/or modify it under the terms of the GNU {}"
    texts = {
        "Licensed under a Creative Commons Attribution 4.0 International License": "",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "Licensed under the GNU General Public License version 2": "",
        "Licensed under the GNU Lesser General Public License version 3": "",
        changed.format("General Public License"): "gpl", changed.format("Lesser General Public License"): "lgpl",
        changed.format("Affero General Public License"): "agpl",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted": "isc",
        "Permission is hereby granted, at no cost and free of charge, to any person obtaining a copy of this software and "
        "associated documentation files": "mit",
        "Licensed under the Apache License, Version 2.0; you may never use this file except in compliance with the "
        "License": "apache-2",
        "Licensed under the Apache License, Version 1.1; you may not use this file except in compliance with the License": "",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
    }
    found = {r.doc_id: r.labels for r in license_notices(documents(spark, list(texts))).collect()}
    assert found == dict(enumerate(texts.values()))


def test_empty_table(spark):
    assert license_notices(documents(spark, [])).count() == 0
