"""Find credentials in texts: known patterns first, then strings whose format looks like a credential's.

Strings that the patterns find are labelled examples. For each kind an automaton
is learned from a bounded sample of them, and every other long mixed string of
the corpus is scored by how likely its format is under these automata. In
``NAME=value`` the value is scored without its name; where the name tells of a
secret, as in environment files and URL queries, a mixed value is one whatever
its format.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.automata import FormatAutomaton
from churnlake.llm.personal_data import span_list, spans_of
from churnlake.llm.stored import stored
from churnlake.plans.inputs import load

#: Kinds found by pattern, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex")
LEARNED = "format"
#: Kind of mixed values whose name tells of a secret.
NAMED = "named"
#: Examples of each kind that an automaton is learned from.
SAMPLE = 400

_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                     re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: May follow "=", and has it only as padding at its end.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++=*+(?![A-Za-z0-9+/_@-])")
_SHORTEST = 16
_NAME = re.compile(r"(?:secret|passw(?:or)?d|token|credential|signature|(?:access|account|api|auth|encryption|master|"
                   r"private|signing|storage)[_-]?key)[A-Za-z0-9_-]*[\"']?\x20*[:=]\x20*[\"']?\Z", re.I | re.A)
#: Characters before a value in which its name is looked for.
_NAME_REACH = 80


def shape(value: str) -> str:
    """The value with each character replaced by its class: digit 0, hexadecimal letter f, other letter a, upper A."""
    return "".join("0" if "0" <= c <= "9" else "f" if "a" <= c <= "f" else "a" if "a" <= c <= "z"
                   else "A" if "A" <= c <= "Z" else c for c in value)


def known_secrets(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Kind, place and credential of each pattern match, kind by kind."""
    for match in _ASSIGN.finditer(text):
        if len(match[2]) >= 12:
            yield "assign", *match.span(), match[2]
    for match in _ACCESS.finditer(text):
        if len(match[0]) >= 18:
            yield "access", *match.span(), match[0]
    for match in _HEX.finditer(text):
        yield "hex", *match.span(), match[0]


def _mixed(value: str) -> bool:
    """Whether a string has digits and letters in turn, as words, numbers and separators don't."""
    return len(re.findall(r"[0-9]+|[A-Za-z]+", value)) >= 4 and any(c.isdigit() for c in value)


def _other_secrets(text: str, taken: set[int]) -> Iterator[tuple[str, int, int, str]]:
    """Long strings outside the ``taken`` places that their name or format may tell to be secrets."""
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        if end - start < _SHORTEST or not taken.isdisjoint(range(start, end)):
            continue
        # Dates and numbered words have their digits between separators, secrets among letters.
        if (re.search(r"[A-Za-z][0-9]+[A-Za-z]|[0-9][A-Za-z]+[0-9]", match[0])
                and _NAME.search(text[max(0, start - _NAME_REACH):start])):
            yield NAMED, start, end, match[0]
        elif _mixed(match[0]):
            yield LEARNED, start, end, match[0]


_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                             ("value", pa.string())]))
_FOUND_SQL = "array<struct<kind:string,start:int,end:int,value:string>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Known secrets, and the other strings that a format may tell to be secrets."""
    order = {kind: place for place, kind in enumerate((*KINDS, NAMED, LEARNED))}
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            spans = list(known_secrets(text))
            taken = {place for _, start, end, _ in spans for place in range(start, end)}
            spans += _other_secrets(text, taken)
            spans.sort(key=lambda span: (span[1], order[span[0]]))
            rows.append([dict(zip(("kind", "start", "end", "value"), span, strict=True)) for span in spans])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, _FOUND)], ["doc_id", "found"])


def learn_formats(examples: DataFrame, sample: int = SAMPLE) -> list[tuple[FormatAutomaton, float]]:
    """An automaton and its lowest accepted score for each ``kind`` of ``value``.

    Learned from the ``sample`` distinct values of each kind with the smallest hashes,
    whatever the corpus's size. Scores down to the lowest of 95 % of them count.
    """
    formats = []
    for kind in KINDS:
        values = [row[0] for row in examples.filter(F.col("kind") == kind).select("value").distinct()
                  .orderBy(F.xxhash64("value"), "value").limit(sample).collect()]
        shapes = [shape(value) for value in values]
        if shapes:
            automaton = FormatAutomaton(shapes)
            scores = sorted(map(automaton.score, shapes))
            formats.append((automaton, scores[len(scores) // 20]))
    return formats


def find_secrets(documents: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, in code points) of each document, a row for each input row.

    Spans go by start. Those of kind ``named`` were found by the name before them, those
    of kind ``format`` by their format alone. Null and empty texts have none, and a corpus
    without examples has no spans of kind ``format``.
    """
    spark = documents.sparkSession
    found = stored(spark, documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan, f"doc_id long, found {_FOUND_SQL}"), "secret_candidates")
    formats = learn_formats(found.select(F.explode("found").alias("one")).select("one.kind", "one.value"), sample)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[span for span in spans if span["kind"] != LEARNED or any(
                automaton.score(shape(span["value"])) >= lowest for automaton, lowest in formats)]
                for spans in batch.column("found").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, _FOUND)], ["doc_id", "spans"])

    return found.mapInArrow(judge, f"doc_id long, spans {_FOUND_SQL}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of credentials in every document; the credentials themselves are left out."""
    found = find_secrets(load(spark, data_dir, "documents"))
    known = F.filter("spans", lambda span: span["kind"].isin(*KINDS))
    counts = [spans_of("spans", kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(known), 256).alias("base_sha256"),
                        span_list("spans").alias("spans"))
