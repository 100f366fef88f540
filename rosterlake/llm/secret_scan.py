"""Finding and redacting credentials in documents.

Three patterns find what looks like a secret by itself. Assignment-aware lexing adds the literals
that end up under a sensitive name, whatever they look like and however they get there.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.assignments import sensitive_literals
from rosterlake.llm.workers import map_texts

# Per kind: a pattern whose last group is the secret, and the least length of that group.
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEXED_KIND = "literal"
MIN_SCORE = 0.5
MASK = "[REDACTED]"

Span = tuple[str, int, int, float]

_SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
_SPAN = pa.struct(
    {"kind": "string", "start": "int32", "end": "int32", "score": "double"}
)
# Every finding contains a match of this, which one pass of Arrow's DFA rules out for most prose.
_ANY_SIGN = r"[:=]|<[-/]|\S\(|--|#define|ENV|AKIA|[0-9a-f]{24}"


def find_secrets(
    docs: DataFrame, min_score: float = MIN_SCORE, whole_matches: bool = False
) -> DataFrame:
    """Each row's ``doc_id`` and the ``spans`` of the secrets in its whole text.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``score``,
    which is 1 for a pattern. Spans are sorted by start, then by kind as :data:`PATTERNS` lists
    them. Kinds may overlap, but lexing does not repeat a span that a pattern found.

    A span covers just the secret. With ``whole_matches`` it covers all that its pattern matched,
    which for an assignment starts at the name.

    A null or empty text has no spans. Repeated rows are each scanned, no rows give no rows, and
    other columns are ignored.
    """

    def spans(texts: pa.Array) -> pa.Array:
        return pa.array(_scan_all(texts, min_score, whole_matches), pa.list_(_SPAN))

    return docs.select(
        "doc_id", map_texts(docs.sparkSession, spans, _SPANS).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = MASK,
    min_score: float = MIN_SCORE,
    length_column: str | None = None,
) -> DataFrame:
    """The same rows and columns, with ``mask`` for each stretch of ``text`` that spans cover.

    If the rows have a ``length_column``, it gets the new number of code points. A row without
    secrets stays exactly as it is, nulls included.
    """

    def redact_all(texts: pa.Array) -> pa.Array:
        found = zip(texts, _scan_all(texts, min_score))
        changed = [
            _masked(text.as_py(), spans, mask) if spans else None
            for text, spans in found
        ]
        return pa.array(changed, pa.string())

    changed = map_texts(docs.sparkSession, redact_all, "string")
    replacements = {"text": F.coalesce(changed, "text")}
    if length_column in docs.columns:
        replacements[length_column] = F.coalesce(F.length(changed), length_column)
    return docs.withColumns(replacements)


def scan(
    text: str, min_score: float = MIN_SCORE, whole_matches: bool = False
) -> list[Span]:
    """The spans of one text, as :func:`find_secrets` describes them."""
    spans, known = [], set()
    for kind, match in _pattern_matches(text):
        secret = match.span(match.lastindex)
        known.add(secret)
        spans.append((kind, *(match.span() if whole_matches else secret), 1.0))
    lexed = sensitive_literals(text, min_score)
    spans += [(LEXED_KIND, *span) for span in lexed if span[:2] not in known]
    return sorted(spans, key=lambda span: span[1])


def _scan_all(
    texts: pa.Array, min_score: float, whole_matches: bool = False
) -> list[list[Span]]:
    has_sign = pc.match_substring_regex(texts, _ANY_SIGN).to_pylist()
    return [
        scan(text.as_py(), min_score, whole_matches) if sign else []
        for text, sign in zip(texts, has_sign)
    ]


def _pattern_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[match.lastindex]) >= min_length:
                yield kind, match


def _masked(text: str, spans: list[Span], mask: str) -> str:
    parts, done = [], 0
    for _, start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join(parts) + text[done:]
