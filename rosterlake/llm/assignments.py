"""Detect hardcoded secrets: literals assigned to sensitive names, directly or through constants.

The lexer recognizes assignment syntax common to programming and configuration languages::

    password = "..."      "apiKey": "..."      export DB_PASS=...      <secret>...</secret>
    pwd: str = first + '...'      auth => "${TOKEN}"      ENV['KEY'] := b"..."
    #define PWD "..."      define('DB_PASS', '...')      setPassword("...")      --password ...
    <add key="token" value="..."/>      postgres://user:...@host      private_key: |

It resets at each assignment, so an unmatched quote in the surrounding prose cannot break parsing.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Confidence that a name ending in one of these words holds a secret.
NAME_WEIGHTS = {
    1.0: "password passwd passphrase pwd pw secret".split(),
    0.9: "pass token credential credentials creds apikey accesskey secretkey privatekey".split(),
    0.7: "auth authorization bearer jwt".split(),
}
# Qualifiers that mark a "key" as sensitive, and suffixes that are ignored when scoring a name.
KEY_QUALIFIERS = (
    "api access account app auth client encryption master private secret signing ssh"
)
NEUTRAL_SUFFIXES = "value val str string text plain b64 base hex prod dev old new"
MIN_LENGTH = 6

_ASSIGNMENT = re.compile(
    r"""(?<!\w)
    (?: (?:define|(?:get|put|set)(?:env|default|Property)?|option|config)
        \( [ \t]*+ ["'] (?P<argument>[\w.-]++) ["'] [ \t]*+ , \s*+
      | (?:set|with) (?P<setter>[A-Z_]\w*+) \(
      | (?<=:) // [^\s/:@"']*+ : (?P<login>[^\s/@"']++) @
      | (?<![.-])
        (?: (?i:name|key) ["']? [ \t]*+ [:=] [ \t]*+ ["']? (?P<setting>[\w.-]++) ["']? ,? \s*+
            ["']? (?i:value) ["']? [ \t]*+ [:=]
          | (?:\#define[ \t]++|ENV[ \t]++|--) (?P<directive>\w[\w-]*+) (?=[ \t]++[^\s:=-])
          | (?P<name>[\w.-]++)
            (?: > (?P<element>[^<>\n]++) </
              | ["']? (?:\[\d*+)? \]? [ \t]*+
                (?: :?[ \t]*+ (?:\w++\[)? &? (?:[sS]tr|[sS]tring|bytes|Final) [\]?]? [ \t]*+(?==) )?
                (?: := | => | <-(?=\ ) | \+?=(?![=~]) | :(?=[ \t"']) )
            )
        )
    )""",
    re.VERBOSE,
)
_TARGET_GROUPS = ("name", "setting", "directive", "argument", "setter")
# A YAML block scalar: its header, and the following lines that share an indentation prefix.
_BLOCK_START = re.compile(r"[ \t]++[|>][+-]?[ \t]*+\r?\n(?=( ++))")
_BLOCK = re.compile(r"( ++)([^\r\n]*+(?:[\r\n]++\1[^\r\n]*+)*+)")
# A string in one of four quote styles, or an unquoted token that stops at the next assignment.
_TERM = re.compile(
    r"""[ \t(]*+ (?: (?:Bearer|Basic)\ (?=\S{12}|\$) )?
    (?: [bfruBFRU@]{0,2}
        (?: "{3}(?P<long>(?:[^"]|"(?!""))*+)"{3} | "(?P<double>(?:[^"\\\n]|\\.)*+)"
          | '(?P<single>(?:[^'\\\n]|\\.)*+)' | `(?P<tick>[^`\n]*+)` )
      | (?P<bare>(?: \$\{[\w.]++\} | (?!(?<![\w.-])[\w.-]++[:+]?=[^=\s]) [^\s"'`,;&<>()\[\]{}] )++)
        (?![(\[])
    )""",
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*(?:\+|\|\||\.\.?(?=[ \t]+["'$]))\s*|[ \t]+(?=["'])"""
)
_STATEMENT_END = re.compile(r"[ \t]*(?:$|[\r\n;#<)}]|//)")
_NAME = re.compile(r"[$*]?([A-Za-z_][\w.]*)")
_INTERPOLATION = re.compile(r"\$?\{([A-Za-z_][\w.]*)\}|\$([A-Za-z_]\w*)")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|b64|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"change_?me|example|placeholder|redacted|required|optional|undefined|string|password|secret"
    r"|your[-_ ].*|[x*.-]+|[<\[{%].*[>\]}%]|\$\{.*\}|\$[A-Z_]+",
    re.IGNORECASE,
)


class Literal(NamedTuple):
    """The span of a literal value in the text.

    A bare literal is unquoted. When used as a call argument, it can only be a variable name.
    """

    start: int
    end: int
    is_bare: bool = False
    is_argument: bool = False


@dataclass(eq=False)
class Binding:
    """A name bound to a concatenation of literals and other bindings."""

    name: str
    terms: "list[Literal | Binding]"


def find_sensitive_literals(
    text: str, min_score: float
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(start, end, score)`` for each literal used by a binding scoring at least ``min_score``.

    The score is the name's weight multiplied by the likelihood that the full value is a secret.
    """
    bindings = list(_lex(text))
    _resolve_references(text, bindings)
    value_stats = _fold_bindings(text, bindings)
    scored_bindings = [
        (name_weight(b.name) * _secret_likelihood(*value_stats[b]), b) for b in bindings
    ]
    visited = set()
    for score, binding in sorted(scored_bindings, key=lambda pair: -pair[0]):
        stack = [binding] if score >= min_score else []
        while stack:
            if (term := stack.pop()) not in visited:
                visited.add(term)
                if isinstance(term, Binding):
                    stack += term.terms
                elif _is_concrete(text, term):
                    yield term.start, term.end, score


def name_weight(name: str) -> float:
    """Score a name from 0 to 1 by its last word: ``db_password`` matches, ``password_file`` doesn't."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    while len(words) > 1 and words[-1] in NEUTRAL_SUFFIXES.split():
        words.pop()
    *_, qualifier, last_word = "", "", *words
    if last_word == "key" and qualifier in KEY_QUALIFIERS.split():
        last_word = "apikey"
    for weight, suffixes in NAME_WEIGHTS.items():
        if any(
            last_word == suffix or (len(suffix) > 4 and last_word.endswith(suffix))
            for suffix in suffixes
        ):
            return weight
    return 0.0


def _lex(text: str) -> Iterator[Binding]:
    position = 0
    while assignment := _ASSIGNMENT.search(text, position):
        position = assignment.end()
        # A URL password is the only value identified by position rather than by name.
        name = next(filter(None, assignment.group(*_TARGET_GROUPS)), "url password")
        if (kind := assignment.lastgroup) in ("element", "login"):
            terms = [Literal(*assignment.span(kind))]
            position = assignment.start(kind)
        elif block := _parse_secret_block(text, name, assignment):
            terms, position = [block], block.end
        else:
            terms = list(
                _parse_value(text, position, is_argument=kind in ("argument", "setter"))
            )
        # Rescan single-term values, which may contain nested assignments (e.g. connection strings).
        if len(terms) > 1:
            position = terms[-1].end
        if terms:
            yield Binding(name, terms)


def _parse_secret_block(text: str, name: str, assignment: re.Match) -> Literal | None:
    """Parse a YAML block scalar under a sensitive name. Other blocks are scanned as regular text."""
    header = _BLOCK_START.match(text, assignment.end())
    if header is None or not name_weight(name):
        return None
    key_indent = assignment.start() - text.rfind("\n", 0, assignment.start()) - 1
    if len(header[1]) <= key_indent:
        return None
    block = Literal(*_BLOCK.match(text, header.end()).span(2))
    return block if _is_concrete(text, block) else None


def _parse_value(text: str, position: int, is_argument: bool) -> Iterator[Literal]:
    while term := _TERM.match(text, position):
        yield Literal(*term.span(term.lastgroup), term.lastgroup == "bare", is_argument)
        if (concat_operator := _CONCAT_OPERATOR.match(text, term.end())) is None:
            return
        position = concat_operator.end()


def _resolve_references(text: str, bindings: list[Binding]) -> None:
    """Resolve each reference to its latest preceding binding, or else the first one after it."""
    scope = {_unqualified_name(binding.name): binding for binding in reversed(bindings)}
    for binding in bindings:
        binding.terms = [
            part for term in binding.terms for part in _resolve_term(text, term, scope)
        ]
        scope[_unqualified_name(binding.name)] = binding


def _resolve_term(
    text: str, term: Literal, scope: dict[str, Binding]
) -> Iterator[Literal | Binding]:
    if term.is_bare:
        name_matches = [
            _NAME.fullmatch(part) for part in text[term.start : term.end].split("+")
        ]
        if all(
            match and _unqualified_name(match[1]) in scope for match in name_matches
        ):
            yield from (scope[_unqualified_name(match[1])] for match in name_matches)
            return
    start = term.start
    for reference in _INTERPOLATION.finditer(text, term.start, term.end):
        if binding := scope.get(_unqualified_name(reference[1] or reference[2])):
            yield from (Literal(start, reference.start()), binding)
            start = reference.end()
    yield term._replace(start=start)


def _unqualified_name(name: str) -> str:
    return name.rpartition(".")[2]


def _is_concrete(text: str, literal: Literal) -> bool:
    """Return whether the literal is a real value, not a placeholder, unresolved variable or prose."""
    value = text[literal.start : literal.end]
    if not value or _PLACEHOLDER.fullmatch(value):
        return False
    if not literal.is_bare:
        return True
    if literal.is_argument:
        return False
    if value.isalpha():
        return _STATEMENT_END.match(text, literal.end) is not None
    return not re.sub("[_.]", "", value).isalpha()


def _fold_bindings(
    text: str, bindings: list[Binding]
) -> dict[Binding, tuple[float, set[str]]]:
    """Return each binding's value length and character set, which stay compact at any nesting depth."""
    value_stats = {}
    visited = set()
    stack = bindings[::-1]
    while stack:
        binding = stack[-1]
        if binding not in visited:
            visited.add(binding)
            stack += [
                t for t in binding.terms if isinstance(t, Binding) and t not in visited
            ]
        elif stack.pop() not in value_stats:
            term_stats = [_fold_term(text, term, value_stats) for term in binding.terms]
            value_stats[binding] = sum(n for n, _ in term_stats), set().union(
                *(chars for _, chars in term_stats)
            )
    return value_stats


def _fold_term(
    text: str, term: Literal | Binding, value_stats: dict
) -> tuple[float, set[str]]:
    if isinstance(term, Literal) and _is_concrete(text, term):
        return float(term.end - term.start), set(text[term.start : term.end])
    return value_stats.get(term, (0.0, set()))


def _secret_likelihood(length: float, characters: set[str]) -> float:
    """Score a value from 0.6 up to 1 at 80 bits of estimated entropy, or 0 if too short or uniform."""
    if length < MIN_LENGTH or len(characters) < 2:
        return 0.0
    return 0.6 + 0.4 * min(1.0, length * math.log2(len(characters)) / 80)
