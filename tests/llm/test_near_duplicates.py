import random
import re

import pytest
from made_up import LOWER, ODD, documents, sentence

from churnlake.llm.near_duplicates import (_joined_prefixes, _rare_shingles, _remaining_pairs, near_duplicates,
                                           without_near_duplicates)


def brute_force(texts, size, percent):
    """Set sizes and smallest reachable ids, from all pairs."""
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b]:
                shared = len(sets[a] & sets[b])
                if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def edited(text, edits, seed):
    draw = random.Random(seed)
    words = text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_all_pairs(spark):
    texts = list(ODD)
    for group in range(12):
        base = sentence(group + 10, 100)
        texts += [base, base.upper()] + [edited(base, n % 6, n) for n in range(8)]
    # A chain: each text is close to the next, the ends are far apart.
    chain = [sentence(99, 200)]
    for step in range(6):
        chain.append(edited(chain[-1], 3, step))
    texts += chain[::-1]
    found = {r.id: (r.n_shingles, r.component_id)
             for r in near_duplicates(documents(spark, texts), words_per_shingle=4).collect()}
    assert found == brute_force(list(enumerate(texts)), 4, 80)


@pytest.mark.parametrize("pages", [60, 240])
def test_pages_of_one_template_meet_only_if_similar(spark, pages):
    """Pages share 84 of 100 shingles, so any two are 72 % similar; three pairs of pages are closer."""
    own = {page: range(1000 * (page + 1), 1000 * (page + 1) + 16) for page in range(pages)}
    for page in (1, 3, 5):
        own[page] = [*own[page - 1]][:12] + [*own[page]][:4]
    sets = spark.createDataFrame([(page, [*range(84), *own[page]]) for page in range(pages)], "id long, shingles array<long>")
    members = sets.selectExpr("id", "id AS component")
    assert sorted(map(tuple, _remaining_pairs(members, sets, 80).collect())) == [(0, 1), (2, 3), (4, 5)]
    assert _joined_prefixes(_rare_shingles(members, sets, 80), 80).count() <= pages


def test_repeated_and_missing_ids(spark):
    text = sentence(5)
    df = documents(spark, [(1, text, "a"), (1, text, "a"), (2, text, None), (None, text, "a"), (7, None, "a")])
    assert sorted((r.id or 0, r.component_id or 0) for r in near_duplicates(df).collect()) == [
        (0, 0), (1, 1), (1, 1), (2, 1), (7, 7)]
    kept = without_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 1, 7]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_nothing_to_compare(spark, texts):
    assert near_duplicates(documents(spark, texts)).count() == len(texts)
