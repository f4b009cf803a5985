"""Lex source code and configuration into assignments, and find the literals that flow into sensitive names.

One grammar covers the syntax shared by most languages and formats: ``name = value``, ``name: value``, ``:=``,
``=>`` and ``+=``, quoted and subscripted keys, type annotations, ``#define``, setter calls, XML elements and
attributes, and passwords in URLs. Assignments inside comments and strings are also matched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log2
from typing import NamedTuple

# Words in a variable or key name that indicate a secret value, mapped to confidence scores.
SENSITIVE_WORDS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "apikey": 1.0,
    "pwd": 0.9,
    "token": 0.9,
    "credential": 0.9,
    "credentials": 0.9,
    "pass": 0.8,
    "authorization": 0.8,
    "auth": 0.7,
    "bearer": 0.7,
    "salt": 0.6,
}
# Words that indicate a secret when followed by "key".
KEY_QUALIFIERS = frozenset(
    "access account api app client encryption license master private session signing ssh".split()
)
# Name suffixes that indicate metadata about a secret rather than the secret itself.
METADATA_WORDS = frozenset(
    "count dir endpoint env expiry field file format header hint id label length limit message method mode name path "
    "pattern policy prefix prompt provider regex size timeout ttl type uri url user username".split()
)

_STRONG_ENTROPY_BITS = 40
_MIN_SECRET_LENGTH = 4
# Score multiplier applied for each signal that a literal is prose, a path or a variable. At a threshold of 0.5, a
# clearly sensitive name outweighs one such penalty, but not two.
_LOW_CONFIDENCE_FACTOR = 0.7
_NAME = r"[^\W\d][\w.-]*+"
_ASSIGNMENT_TARGET = re.compile(
    rf"""
      ://[^\s:/@]*+:(?P<url_password>[^\s/@]++)@
    | \b(?:name|key)=["'](?P<setting>{_NAME})["']\s++value=
    | \(\s*+["'](?P<argument>{_NAME})["'],[ ]*+
    | \#define[ \t]++(?P<macro>{_NAME})[ \t]++
    | <(?P<element>{_NAME})>(?=[^\s<]++</(?P=element)>)
    | (?<![\w.-])[.-]*+(?P<variable>{_NAME})["']?\[?\]?
      (?:(?::[ ]?[&\w.\[\]<>]++|[ ]string)(?=[ ]=))?
      [ \t]*+(?::=|\+=|=>|=(?!=)|:(?![:/]))[ \t]*+
    """,
    re.VERBOSE,
)
_OPERAND = re.compile(
    rf"""
      (?:\(\s*+)?[bfruBFRU@$]{{0,2}}(?<!\\)
      (?: (?P<fence>\"\"\"|'''|`)(?P<block>(?s:.*?))(?P=fence)
        | (?P<quote>["'])(?P<line>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote) )
    | (?:[|>][+-]?\s++)?(?P<pem>-----BEGIN[ ][A-Z0-9 ]++-----(?:[^-]++|-(?!----))*+-----END[ ][A-Z0-9 ]++-----)
    | \$(?:[{{(](?P<braced>{_NAME})[}})]|(?P<plain>[^\W\d]\w*+))
    | (?P<bare>[^\s"'`,;&=<>()\[\]{{}}]++=*+)(?![(\[])
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\.\.?|\|\|)\s*+|[ \t]*+(?:\\\n\s*+)?(?=["'])|(?=\$)"""
)
_INTERPOLATION = re.compile(rf"[$#]?\{{({_NAME})\}}|\$([^\W\d]\w*+)")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_IDENTIFIER = re.compile(r"[^\W\d]++(?:[.-][^\W\d]++)*+\W?")
_PLACEHOLDER = re.compile(
    r"(?i)change.?me|example|placeholder|redacted|dummy|^your|^(?:none|null|nil|true|false|todo)$|^[<%{$].*[>%}]$"
)
_MESSAGE = re.compile(
    r"\s*+(?=[A-Z][a-z]++\b).*?"
    r"\b(?i:please|enter|confirm|forgot|invalid|incorrect|wrong|missing|required|must|failed)\b"
)
_SYSTEM_PATH = re.compile(
    r"/(?:Users|app|dev|etc|home|mnt|opt|root|run|srv|tmp|usr|var)/"
)
_WORDS_TO_LINE_END = re.compile(r"[^\W_]++(?: [\w!?-]++)++(?=[ \t\r]*+(?:\n|\Z))")


class Finding(NamedTuple):
    """A detected literal, with its code point offsets and the most sensitive name that it flows into."""

    start: int
    end: int
    name: str
    score: float


@dataclass(eq=False)
class _Value:
    """A data-flow node: a literal with its ``span``, or an assignment with the ``parts`` it concatenates.

    An unquoted ``word`` is treated as a literal only if no variable of that name is assigned in the text.
    """

    name: str = ""
    span: tuple[int, int] | None = None
    parts: list[_Value | str] = field(default_factory=list)
    length: float = 0.0
    alphabet: frozenset[str] = frozenset()
    score: float = 0.0
    trust: float = 1.0
    word: str = ""


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how strongly a name, in any casing style, indicates a secret."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in METADATA_WORDS or "public" in words:
        return 0.0
    is_secret_key = any(
        word == "key" and prev_word in KEY_QUALIFIERS
        for prev_word, word in zip(words, words[1:])
    )
    return max(
        float(is_secret_key), *(SENSITIVE_WORDS.get(word, 0.0) for word in words)
    )


def _parse_literal(text: str, start: int, end: int) -> _Value:
    """Parse a literal. Placeholders contribute no entropy; text resembling prose or a path gets lower confidence."""
    content = text[start:end]
    if _PLACEHOLDER.search(content):
        return _Value()
    penalties = 0
    if content.count(" ") > 1:
        penalties = 1 + bool(_MESSAGE.match(content))
    elif content.startswith("/"):
        penalties = 1 + bool(_SYSTEM_PATH.match(content))
    return _Value(
        span=(start, end),
        length=len(content),
        alphabet=frozenset(content),
        trust=_LOW_CONFIDENCE_FACTOR**penalties,
    )


def _parse_unquoted_words(text: str, start: int, end: int, target: re.Match) -> _Value:
    """Parse unquoted words: a literal in a config file, but a variable (often with a dot or underscore) in code."""
    name = target[target.lastgroup]
    at_line_start = text[target.start() - 1 : target.start()] in ("", "\n")
    is_setting = target[0].endswith("=") and (at_line_start or name.isupper())
    if (is_setting or target[0].rstrip().endswith(":")) and (
        phrase := _WORDS_TO_LINE_END.match(text, start)
    ):
        end = phrase.end()
    value = _parse_literal(text, start, end)
    word = text[start:end]
    looks_like_code = not is_setting and (
        "_" in word or "." in word or word.lower() in name.lower()
    )
    value.word, value.trust = word, min(
        value.trust, _LOW_CONFIDENCE_FACTOR ** (1 + looks_like_code)
    )
    return value


def _parse_string_parts(
    text: str, start: int, end: int, symbols: dict[str, _Value]
) -> Iterator[_Value | str]:
    for interpolation in _INTERPOLATION.finditer(text, start, end):
        if interpolation[1] or interpolation[2] in symbols:
            yield _parse_literal(text, start, interpolation.start())
            yield symbols.get(
                interpolation[interpolation.lastindex],
                interpolation[interpolation.lastindex],
            )
            start = interpolation.end()
    yield _parse_literal(text, start, end)


def _parse_expression(
    text: str, target: re.Match, symbols: dict[str, _Value]
) -> tuple[list[_Value | str], int]:
    """Return the concatenated operands after a target (unresolved names as strings) and the offset to resume lexing."""
    parts = []
    pos = target.end()
    resume_pos = target.end()
    while operand := _OPERAND.match(text, pos):
        if operand["fence"] or operand["quote"]:
            parts += _parse_string_parts(
                text, *operand.span("block" if operand["fence"] else "line"), symbols
            )
        elif operand["pem"]:
            parts.append(_parse_literal(text, *operand.span("pem")))
            resume_pos = operand.end()
        elif name := operand["braced"] or operand["plain"]:
            parts.append(symbols.get(name, name))
        elif all(name in symbols for name in filter(None, operand["bare"].split("+"))):
            parts += map(symbols.get, filter(None, operand["bare"].split("+")))
        elif _IDENTIFIER.fullmatch(operand["bare"]):
            parts.append(_parse_unquoted_words(text, *operand.span(), target))
        elif "://" in operand["bare"]:
            return parts, max(resume_pos, text.rfind("://", pos, operand.end()))
        else:
            parts.append(_parse_literal(text, *operand.span()))
            resume_pos = operand.end()
        if not (concat_op := _CONCAT_OPERATOR.match(text, operand.end())):
            break
        pos = resume_pos = concat_op.end()
    return parts, resume_pos


def _parse_assignments(text: str) -> list[_Value]:
    """Parse all assignments and return them in dependency order.

    A name resolves to its most recent preceding assignment, falling back to its first later constant assignment.
    """
    symbols = {}
    constants = {}
    assignments = []
    literal_only = []
    derived = []
    pos = 0
    while target := _ASSIGNMENT_TARGET.search(text, pos):
        if target["url_password"]:
            literal_only.append(
                _Value(
                    "password",
                    parts=[_parse_literal(text, *target.span("url_password"))],
                )
            )
            pos = target.end()
            continue
        name = target[target.lastgroup]
        parts, pos = _parse_expression(text, target, symbols)
        if target[0].rstrip().endswith("+=") and name in symbols:
            parts.insert(0, symbols[name])
        symbols[name] = _Value(name, parts=parts)
        assignments.append(symbols[name])
    for value in assignments:
        value.parts = [
            part.word if isinstance(part, _Value) and part.word in symbols else part
            for part in value.parts
        ]
        if any(isinstance(part, str) or part.name for part in value.parts):
            derived.append(value)
        else:
            literal_only.append(value)
            constants.setdefault(value.name, value)
    for assignment in derived:
        assignment.parts = [
            constants.get(part, _Value()) if isinstance(part, str) else part
            for part in assignment.parts
        ]
    return literal_only + derived


def find_assigned_secrets(text: str, threshold: float) -> list[Finding]:
    """Return the literals that score at least ``threshold``, sorted by position.

    A forward pass folds constants, tracking length and alphabet, to estimate each assigned value's strength (entropy).
    A backward pass then propagates the score, based on that strength and the name's sensitivity, to every literal that
    contributed to the value, with a penalty for low-confidence literals.
    """
    assignments = _parse_assignments(text)
    for value in assignments:
        value.length = min(
            sum(part.length for part in value.parts), _STRONG_ENTROPY_BITS
        )
        value.alphabet = frozenset().union(*(part.alphabet for part in value.parts))
        strength = min(
            value.length * log2(len(value.alphabet) or 1) / _STRONG_ENTROPY_BITS, 1.0
        )
        value.trust = max(
            (part.trust for part in value.parts if part.length >= _MIN_SECRET_LENGTH),
            default=1.0,
        )
        if strength and value.length >= _MIN_SECRET_LENGTH:
            value.score = (
                score_name_sensitivity(value.name) * strength**0.5 * value.trust
            )
    findings = {}
    for value in reversed(assignments):
        for part in value.parts:
            if (score := value.score * min(part.trust / value.trust, 1.0)) > part.score:
                part.score, part.name = score, value.name
            if part.span and part.length and part.score >= threshold:
                findings[part.span] = Finding(*part.span, part.name, part.score)
    return sorted(findings.values())
