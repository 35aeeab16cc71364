"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned as is, and again after deobfuscation. Spans from the second scan are mapped
back, so all offsets refer to the original text. Documents are processed independently, so no
shuffle is needed.
"""

import re
import string
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from creditloom.llm.corpus import text_or_empty
from creditloom.llm.deobfuscation import OBFUSCATION_HINT_PATTERN, normalise

PII_KINDS = ("email", "ip", "card", "phone")

_SPANS_TYPE = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "disguised": pa.bool_(),
}

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_TLD_PATTERN = re.compile(r"\.[A-Za-z]{2,}\Z")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add the detected PII ``spans`` and a ``masked_text`` column to the documents.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive) and ``disguised``, which
    is true if it was found only after normalising homoglyphs, invisible characters, spelled-out
    digits or "at" and "dot". Spans are ordered by start, then as in ``PII_KINDS``; spans of
    different kinds may overlap. Card numbers have 14 to 19 digits and pass the Luhn check; phone
    numbers have a leading plus and 10 to 15 digits.

    Every row is processed independently, including duplicates and rows with a null id. Null and
    empty texts have no spans and are left unchanged; run time is linear in text length. The two new
    columns overwrite any of the same name.
    """

    @arrow_udf(_SPANS_TYPE)
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        hints = pc.match_substring_regex(
            pc.ascii_lower(texts), OBFUSCATION_HINT_PATTERN
        ).to_pylist()
        spans = [
            _find_all_spans(text.as_py(), hint) for text, hint in zip(texts, hints)
        ]
        return pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS)))

    docs_with_spans = docs.withColumn("spans", find_spans_udf(text_or_empty()))
    return docs_with_spans.withColumn(
        "masked_text", _mask_column(col("text"), col("spans"))
    )


def _mask_column(texts: Column, spans: Column) -> Column:
    @arrow_udf("string")
    def mask_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [_mask_text(t.as_py(), s.as_py()) for t, s in zip(texts, spans)],
            pa.string(),
        )

    return mask_udf(texts.cast("string"), spans)


def _mask_text(text: str | None, spans: list[dict]) -> str | None:
    """Replace each span with a ``[KIND]`` placeholder; overlapping spans merge into the first."""
    if not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _find_all_spans(
    text: str, may_be_obfuscated: bool
) -> list[tuple[str, int, int, bool]]:
    raw_matches = _detect_pii(text)
    spans = {(kind, *span, False) for kind in PII_KINDS for span in raw_matches[kind]}
    if may_be_obfuscated and (normalised := normalise(text)).text != text:
        for kind, matches in _detect_pii(normalised.text).items():
            for start, end in matches:
                if kind == "email" and not _TLD_PATTERN.search(
                    normalised.text, start, end
                ):
                    continue
                span = normalised.source_span(start, end)
                if not _is_span_contained(span, raw_matches[kind]):
                    spans.add((kind, *span, True))
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2]))


def _is_span_contained(span: Span, sorted_spans: list[Span]) -> bool:
    index = bisect_right(sorted_spans, span[0], key=lambda other: other[0])
    return index > 0 and sorted_spans[index - 1][1] >= span[1]


def _detect_pii(text: str) -> dict[str, list[Span]]:
    """Return the leftmost non-overlapping matches per kind, dropping those that fail validation."""
    return {
        "email": list(_find_emails(text)),
        "ip": [
            match.span()
            for match in _IP_PATTERN.finditer(text)
            if _is_valid_ip(match[0])
        ],
        "card": [
            match.span()
            for match in _CARD_PATTERN.finditer(text)
            if _is_valid_card_number(match[0])
        ],
        "phone": [
            m.span()
            for m in _PHONE_PATTERN.finditer(text)
            if 10 <= len(_extract_digits(m[0])) <= 15
        ],
    }


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning outwards from each "@".

    Matching left to right would take quadratic time on a long word.
    """
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_valid_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0
