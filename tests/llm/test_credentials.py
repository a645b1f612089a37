import random
import re

from made_up import ODD, documents, sentence

from churnlake.llm.automata import FormatAutomaton
from churnlake.llm.credentials import KINDS, find_secrets, shape

# All credentials here are drawn at random for the tests.
DRAW = random.Random(7)
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


def access():
    return "AKIA" + "".join(DRAW.choices(LETTERS, k=16))


def hexadecimal(size):
    return "".join(DRAW.choices("0123456789abcdef", k=size))


def base(text):
    kinds = {
        "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                              re.I | re.A), lambda m: len(m[2]) >= 12),
        "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
        "hex": (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 16),
    }
    spans = [(m.start(), kind, m.end()) for kind, (pattern, passes) in kinds.items()
             for m in pattern.finditer(text or "") if passes(m)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def test_base_spans_match_plain_patterns(spark):
    texts = [*ODD, f'Token = "{hexadecimal(40)}"', f"x {access()} y AKIA123", f"API_KEY:{access()} apikey= short",
             "ſecret=abcdefghijklmnop", f"password=password={hexadecimal(18)}"]
    found = {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans if s.kind in KINDS]
             for r in find_secrets(documents(spark, texts)).collect()}
    assert found == {i: base(text) for i, text in enumerate(texts)}


def test_formats_are_told_from_ordinary_strings(spark):
    texts = [f"{sentence(i, 20)} {access()} {sentence(i, 5)}" for i in range(60)]
    unseen = "ASIA" + access()[4:]
    texts += [f"see {unseen} here", "see internationalisation-2024-05-06 here", "thehouseonthehill and the_old_mill_house"]
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "format"]
             for r in find_secrets(documents(spark, texts)).collect()}
    assert found[60] == [unseen]
    assert not any(found[i] for i in found if i != 60)


def test_values_are_scored_without_their_names(spark):
    # Made up for the test, as all credentials here.
    mixed = "".join(DRAW.choices(LETTERS + LETTERS.lower(), k=18)) + "a1b/C2d+E3f4G5h6iJ7k"
    unseen = "ASIA" + access()[4:]
    texts = [f"{sentence(i, 20)} {access()}" for i in range(60)]
    texts += [f"AWS_SECRET_ACCESS_KEY={mixed}", f"https://example.org/?access_key={mixed}==&page=2", f"ID={unseen}",
              "access_key=created-2024-05-06-by-hand", f"sort={mixed}", f"aws_secret_access_key: '{mixed}'"]
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans]
             for r in find_secrets(documents(spark, texts)).collect() if r.doc_id >= 60}
    assert found == {60: [("named", mixed)], 61: [("named", mixed + "==")], 62: [("format", unseen)], 63: [], 64: [],
                     65: [("named", mixed)]}


def test_automaton_generalises_to_held_out_strings():
    seen, unseen = ([shape(access()) for _ in range(300)] for _ in range(2))
    automaton = FormatAutomaton(seen)
    scores = [automaton.score(s) for s in unseen]
    assert sum(s > -2 for s in scores) >= 0.95 * len(scores)
    assert automaton.score(shape("internationalisation")) == float("-inf")


def test_empty_table(spark):
    assert find_secrets(documents(spark, [])).count() == 0
