"""Extract constant assignments from source code or configuration and score them as potential secrets.

A single lexer handles the common syntax of Python, JavaScript, Go, shell, JSON, YAML, TOML, INI, XML,
HTTP headers, Dockerfiles and C macros. Input need not be well-formed, so snippets in prose also work.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_ASSIGNMENT_TARGET = re.compile(
    r"""
      (?:\#define|\bENV)[ \t]+(\w+)[ \t]+
    | <([\w.-]+)>
    | (?<![\w.-])([\w.-]+)["']?\]?                  # name, "name" or table["name"]
      (?::[ \t]*[\w&.\[\]]+(?=[ \t]+=[ \t]))?       # a declared type
      [ \t]*(?::=|=>|=(?!=)|:(?![:/]))[ \t]*
    """,
    re.VERBOSE | re.ASCII,
)
_QUOTED = re.compile(
    r"""[bfru]{0,2}(?:("{3}|'{3})((?s:.*?))\1|(["'`])((?:\\.|(?!\3)[^\\\n])*)\3)"""
)
_VARIABLE = re.compile(
    r"""(?:\$\{|\$)?([A-Za-z_][\w.]*)\}?(?![^\s+,;)$"'<])""", re.ASCII
)
_INTERPOLATION = re.compile(r"\$?\{{1,2} ?([\w.]+) ?\}{1,2}|\$([A-Z_]+\b)", re.ASCII)
_UNQUOTED = re.compile(r"""[^\s"'`,;:=&$()<>\[\]{}]+=*""")
_CONCATENATION = re.compile(r"""[ \t]*\+\s*|[ \t]+\.\.?[ \t]+|[ \t]+(?=["'])|(?=\$)""")
_OPEN_PAREN = re.compile(r"\(\s*")
_CONCATENATION_IN_BRACKETS = re.compile(r"""\s*\+\s*|\s+(?=[bfru]{0,2}["'])""")
_BLOCK_START = re.compile(r"[|>][+-]?[ \t]*\r?\n( +)(?=\S)")
_AUTH_SCHEME = re.compile(r"(?:(?:Basic|Bearer|Token) +)?")
# Separator between the key and value in `name: pwd, value: ...` or `<add key="pwd" value="..."/>`.
_PAIR_SEPARATOR = re.compile(r"""["']?(?:</\w+>)?[\s,]*["']?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Confidence that an identifier containing one of these words or bigrams is assigned a secret.
_SENSITIVE_NAME_WEIGHTS = {
    **dict.fromkeys(
        ["password", "passwd", "passphrase", "secret", "apikey", "api key"], 1.0
    ),
    **dict.fromkeys(
        ["access key", "private key", "signing key", "encryption key", "account key"],
        1.0,
    ),
    **dict.fromkeys(["pwd", "token", "credential", "credentials"], 0.9),
    **dict.fromkeys(["pass", "auth", "authorization", "bearer"], 0.7),
}
# Identifiers ending in one of these words hold metadata about a secret, not the secret itself.
_METADATA_NAME_PARTS = "count env expiry field file hint id label length name path prompt type uri url".split()
_PLACEHOLDER = re.compile(
    r"(?i)<.*>$|%\(?\w*\)?s$|(?:your[_ -]|change[_-]?me|example|placeholder|\[?redacted)\D*$"
)


@dataclass(eq=False)
class Constant:
    """An assigned value, described by its literal spans, referenced constants and distinct characters."""

    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[Constant] = field(default_factory=list)
    characters: set[str] = field(default_factory=set)
    is_quoted: bool = False

    def add_literal(self, content: str, span: tuple[int, int]) -> None:
        """Append a literal to this value, skipping empty strings and placeholders."""
        if content and not _PLACEHOLDER.match(content):
            self.literals.append(span)
            self.characters.update(content)

    def add_source(self, source: Constant) -> None:
        """Append a referenced constant to this value."""
        self.sources.append(source)
        self.characters |= source.characters
        self.is_quoted |= source.is_quoted


def parse_assignments(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield (name, value) for each assignment. Variable references resolve to their most recent value."""
    if not any(marker in text for marker in ("=", ":", "</", "#define", "ENV")):
        return
    symbols: dict[str, Constant] = {}
    key_span = None
    for target in _ASSIGNMENT_TARGET.finditer(text):
        name = target[target.lastindex]
        if (
            key_span
            and name.lower() == "value"
            and _PAIR_SEPARATOR.fullmatch(text, key_span[1], target.start())
        ):
            name = text[key_span[0] : key_span[1]]
        value = symbols[name] = _read_yaml_block(text, target) or _read_value(
            text, target.end(), symbols
        )
        key_span = (
            value.literals[0]
            if value.literals and name.lower() in ("key", "name")
            else None
        )
        yield name, value


def secret_score(name: str, value: Constant) -> float:
    """Return a score from 0 to 1: the name's sensitivity times how unlike natural language the value is."""
    parts = [part.lower() for part in _NAME_PART.findall(name)]
    if not parts or parts[-1] in _METADATA_NAME_PARTS:
        return 0.0
    sensitivity = max(
        _SENSITIVE_NAME_WEIGHTS.get(term, 0.0)
        for term in [*parts, *map(" ".join, zip(parts, parts[1:]))]
    )
    if any(character.isdigit() for character in value.characters):
        value_weight = 1.0
    else:
        value_weight = (
            0.7
            if value.is_quoted
            and (" " not in value.characters or "passphrase" in parts)
            else 0.3
        )
    return sensitivity * value_weight * min(1.0, len(value.characters) / 8)


def _read_yaml_block(text: str, target: re.Match) -> Constant | None:
    """Parse a YAML block scalar (the lines indented further than their key). Return None if absent."""
    header = _BLOCK_START.match(text, target.end())
    if not header or len(header[1]) < target.start() - text.rfind(
        "\n", 0, target.start()
    ):
        return None
    block = re.compile(rf"[^\r\n]*(?:[\r\n]+ {{{len(header[1])}}}[^\r\n]*)*").match(
        text, header.end()
    )
    value = Constant(is_quoted=True)
    value.add_literal(block[0], block.span())
    return value


def _read_value(text: str, position: int, symbols: dict[str, Constant]) -> Constant:
    """Parse concatenated literals and variable references, stopping at the first non-constant term."""
    value, concat_pattern = Constant(), _CONCATENATION
    if open_paren := _OPEN_PAREN.match(text, position):
        position = open_paren.end()
        concat_pattern = _CONCATENATION_IN_BRACKETS
    position = _AUTH_SCHEME.match(text, position).end()
    while True:
        if term := _QUOTED.match(text, position):
            start, end = term.span(term.lastindex)
            start = _AUTH_SCHEME.match(text, start, end).end()
            value.is_quoted = True
            for interpolation in _INTERPOLATION.finditer(text, start, end):
                value.add_source(
                    symbols.get(interpolation[interpolation.lastindex], Constant())
                )
            value.add_literal(_INTERPOLATION.sub("", text[start:end]), (start, end))
        elif (term := _VARIABLE.match(text, position)) and term[1] in symbols:
            value.add_source(symbols[term[1]])
        else:
            term = None if open_paren else _UNQUOTED.match(text, position)
            if (
                term
                and not value.characters
                and not text.startswith(("(", "["), term.end())
            ):
                value.add_literal(term[0], term.span())
            return value
        if not (concat_match := concat_pattern.match(text, term.end())):
            return value
        position = concat_match.end()
