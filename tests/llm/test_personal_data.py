import re

from made_up import ODD, documents

from churnlake.llm.personal_data import ALWAYS, find_personal_data, luhn, mod_97, personal_spans

# All addresses and numbers here are made up for the tests.
TEXTS = [
    "write to ann.lee@mail.example.com, or @x.y or a@b or a@b.c@d.e and @b.c@d.ef now",
    "10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8 0001.2.3.4 12.34.56",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112 and 4111111111111111 1 5",
    "call +1 (415) 555-2671 or +12 or +49 30 1234567 890 - or ++1 2345678",
    "my iban is DE89 3704 0044 0532 0130 00 and GB82WEST12345698765432, not DE00370400440532013000",
    "ssn 078-05-1120 but order 078-05-1120-9",
]


def base(text):
    """The four base kinds by plain patterns."""
    text = text or ""

    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, passes) in kinds.items()
            for m in re.finditer(pattern, text) if passes(m)]


def test_base_spans_match_plain_patterns(spark):
    texts = [*(t for t in ODD if len(t or "") < 10**5), *TEXTS, "é" * 50 + TEXTS[0]]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind in ALWAYS]
             for r in find_personal_data(documents(spark, texts)).collect()}
    assert found == {i: base(text) for i, text in enumerate(texts)}


def test_checksums_and_context_decide():
    assert [TEXTS[4][s.start:s.end] for s in personal_spans(TEXTS[4]) if s.kind == "iban"] == [
        "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"]
    assert [s.start for s in personal_spans(TEXTS[5])] == [4]
    assert personal_spans("part 078-05-1120") == []
    assert mod_97("GB82WEST12345698765432") and not mod_97("GB83WEST12345698765432")


def test_long_texts_take_linear_time():
    assert personal_spans("1" * 300_000 + "a" * 300_000 + "1.." * 100_000 + "a@" * 100_000) == []


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
