import re

from made_up import LOWER, ODD, documents, sentence

from churnlake.llm.decontamination import contaminated_words, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        run = words_of(item_text)
        size = min(window, len(run))
        runs = {tuple(run[i:i + size]) for i in range(len(run) - size + 1)} if size else set()
        for i in range(len(words)):
            if tuple(words[i:i + size]) in runs:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_marks_every_shared_run(spark):
    items = [(i, sentence(i, 40)) for i in range(8)] + [
        (8, "Only three words"), (9, None), (10, ""), (11, sentence(0, 40)), (12, "a a a a a a a a a a a a"),
        (13, "one"), (10**12, sentence(3, 25))]
    runs = [sentence(i, 40).split() for i in range(8)]
    texts = [*ODD, sentence(50), " ".join(["before", *runs[0], "after"]), " ".join(runs[1][5:15]),
             " ".join(runs[1][5:14]), " ".join(runs[2][:12] + runs[2][6:20]), "with ONLY, three words! here",
             "a " * 500, "; ".join(runs[4]).upper(), " ".join(runs[5] * 3)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids)
             for r in contaminated_words(documents(spark, texts), benchmark).collect()}
    assert found == {i: brute_force(text, items) for i, text in enumerate(texts)}


def test_clean_documents_stay(spark):
    passage = sentence(3, 30)
    df = documents(spark, [(1, passage, "a"), (2, sentence(4), "a"), (None, passage, "a"), (None, None, "a"),
                           (2, sentence(4), "a")])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = without_contaminated(df, benchmark)
    assert kept.columns == df.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 2]


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in contaminated_words(documents(spark, ["some text"]), nothing).collect()] == [0]
    assert contaminated_words(documents(spark, []), nothing).count() == 0
