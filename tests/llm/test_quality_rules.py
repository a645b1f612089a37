import re
from collections import Counter

from made_up import ODD, documents, sentence

from churnlake.llm.quality_rules import good_documents, quality_verdicts

TEXTS = ["a b c a b c a b c", "x y z q x y z", "a a a a", "a a a", "line one\nline one\n\n\nline one\nother",
         "** # $ % & | < > **", "é ü 漢字 \U0001F600", "a b c d b c d e a b"]


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(runs)
    covered = {j for i, run in enumerate(runs) if count[run] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_measures_match_plain_counts(spark):
    texts = [*ODD, *TEXTS, sentence(3, 3000, 20)]
    rows = quality_verdicts(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {
        i: measures(text) for i, text in enumerate(texts)}
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_hosts_are_judged_by_all_their_documents(spark):
    noisy, clean = sentence(1, 60).replace(" ", " # ", 8), sentence(2, 60)
    texts = ([(i, noisy, "bad") for i in range(40)] + [(99, clean, "bad")]
             + [(100 + i, clean, "good") for i in range(40)] + [(200, noisy, "good"), (201, noisy, None)])
    df = documents(spark, texts)
    kept = good_documents(df)
    assert kept.columns == df.columns
    # One failure doesn't condemn a host, and a clean document stays whatever its host.
    assert {r.doc_id for r in kept.collect()} >= {99, 200, *range(100, 140)}
    assert not {r.doc_id for r in kept.collect()} & set(range(40))


def test_clear_junk_goes_whatever_its_host(spark):
    clean = sentence(2, 60)
    half_symbols, slight = sentence(1, 60).replace(" ", " # "), sentence(1, 60).replace(" ", " # ", 8)
    lines = "\n".join(["the same line again"] * 6 + [sentence(i, 8) for i in range(200)])
    # Two hosts where one document in six is too short, as on usual hosts, and one with hardly a failure.
    texts = [(i, clean if i % 6 else "short", f"usual{i % 2}") for i in range(120)]
    texts += [(200 + i, clean, "good") for i in range(40)]
    texts += [(300, half_symbols, "usual0"), (301, half_symbols, "good"), (302, slight, "usual0"),
              (303, lines, "usual1"), (304, " ".join("abcdefghij" * 8), "usual1")]
    kept = {r.doc_id for r in good_documents(documents(spark, texts)).collect()}
    assert not kept & {300, 301, 304}
    assert kept >= {302, 303, *range(200, 240)}


def test_repeated_rows_and_empty_table(spark):
    df = documents(spark, [(1, sentence(1), "a"), (1, sentence(1), "a"), (None, None, None)])
    assert quality_verdicts(df).count() == 3
    assert sorted(r.doc_id for r in good_documents(df).collect()) == [1, 1]
    assert quality_verdicts(documents(spark, [])).count() == 0
