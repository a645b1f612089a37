"""Find personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.plans.inputs import load

#: Kinds in the order in which spans are listed. The first four are always reported, the others
#: need a valid checksum or a telling word nearby.
KINDS = ("email", "ip", "card", "phone", "iban", "short_card", "national_id")
ALWAYS = KINDS[:4]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

_NEARBY = 40
#: Words that make a kind more likely when they stand shortly before the span.
_CONTEXT = {kind: re.compile(rf"(?i)\b(?:{words})\b") for kind, words in {
    "email": "e-?mail|mail|contact|write to", "ip": "ip|address|host|server", "card": "card|visa|mastercard|credit",
    "phone": "phone|tel|call|mobile|fax", "iban": "iban|account|bank", "short_card": "card|amex|diners|credit",
    "national_id": "ssn|social security|national id"}.items()}


@dataclass(frozen=True)
class Span:
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is right for a payment card number."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether the two check digits of an international bank account number are right."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(character, 36)) for character in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(character for character in text if "0" <= character <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from their @ sign, so that a long run of letters is looked at once."""
    free = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            yield start, match.end()
            free = match.end()


def _proposed(text: str) -> Iterator[tuple[str, int, int, float]]:
    """Kind, place and first score of every span that passes its own checks."""
    if "@" in text:
        yield from (("email", *place, 0.7) for place in _emails(text))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            yield "ip", *match.span(), 0.6
    for match in _DIGIT_RUN.finditer(text):
        digits = _digits(match[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield ("card", *match.span(), 0.8) if len(digits) >= 16 else ("short_card", *match.span(), 0.4)
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 8 <= len(_digits(match[0])) <= 15:
                yield "phone", *match.span(), 0.6
    for match in _IBAN.finditer(text):
        if mod_97(match[0].replace(" ", "")):
            yield "iban", *match.span(), 0.8
    for match in _NATIONAL_ID.finditer(text):
        yield "national_id", *match.span(), 0.4


def personal_spans(text: str | None, threshold: float = 0.5) -> list[Span]:
    """Spans of personal data by kind and start, in code points. Null and empty texts have none."""
    spans = []
    for kind, start, end, score in _proposed(text or ""):
        if _CONTEXT[kind].search(text, max(0, start - _NEARBY), start):
            score += 0.2
        if kind in ALWAYS or score >= threshold:
            spans.append(Span(kind, start, end, round(score, 2)))
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                             ("score", pa.float64())]))


def find_personal_data(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, score) of each document, a row for each input row."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[vars(span) for span in personal_spans(text.as_py(), threshold)] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _SPANS)], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind:string,start:int,end:int,score:double>>")


def span_list(spans: Column | str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])),
                        ",")


def spans_of(spans: str, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = find_personal_data(load(spark, data_dir, "documents"))
    always = F.filter("spans", lambda span: span["kind"].isin(*ALWAYS))
    counts = [spans_of("spans", kind).alias(f"n_{kind}") for kind in ALWAYS]
    return found.select("doc_id", *counts, F.sha2(span_list(always), 256).alias("base_sha256"),
                        span_list("spans").alias("spans"))
