"""A small template language for chat formats, compiled to Python closures.

Templates hold text, `{{ value }}`, `{% for x in values %}`, `{% if %}` with
`{% elif %}` and `{% else %}`, and `{% generation %}` around what a model
should learn to write. Values are names, strings, numbers, `x.key`, `x["key"]`,
`and or not in == != + ~`, parentheses and `value | filter`. A template can
read the mappings it is given and nothing else: there are no calls and no
access to Python attributes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

Render = Callable[[dict], Iterable[tuple[str, bool]]]
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%-?(.*?)-?%\}", re.S)
_TOKEN = re.compile(r"""\s*(?:(\d+)|("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|([A-Za-z_]\w*)|(==|!=|[-+~|.()\[\]]))""")
_QUOTED = {"n": "\n", "t": "\t", "r": "\r"}


class TemplateError(ValueError):
    """The template does not follow the language, or reads a value that is not there."""


def escape(text: str) -> str:
    """Break every control string `<|...` in `text`, so that none can pass for a mark of the template."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that `escape` was given."""
    return _ESCAPED.sub(r"<\1|", text)


def escape_line(text: str) -> str:
    """`escape` for text that must stay on one line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    """The text that `escape_line` was given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "escape_line": escape_line, "trim": str.strip, "upper": str.upper, "lower": str.lower}


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Operation:
    kind: str
    parts: tuple


@dataclass(frozen=True)
class Loop:
    name: str
    values: Any
    body: tuple


@dataclass(frozen=True)
class Choice:
    test: Any
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def _key(mapping: Any, key: Any) -> Any:
    if not isinstance(mapping, Mapping) or key not in mapping:
        raise TemplateError(f"there is no {key!r}")
    return mapping[key]


_OPERATIONS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "in": lambda a, b: a in b, "+": lambda a, b: a + b,
    "~": lambda a, b: f"{a}{b}", "not": lambda a: not a, "and": lambda a, b: a and b, "or": lambda a, b: a or b, "key": _key}


def _operation(kind: str, *parts: Any) -> Any:
    """The operation, or its result where all parts are constant."""
    run = FILTERS.get(kind[1:]) if kind[0] == "|" else _OPERATIONS[kind]
    if run is None:
        raise TemplateError(f"unknown filter {kind[1:]}")
    if all(isinstance(p, Constant) for p in parts):
        return Constant(run(*(p.value for p in parts)))
    return Operation(kind, parts)


class _Expression:
    """Parser of one expression, weakest operators first."""

    LEVELS = (("or",), ("and",), ("==", "!=", "in"), ("+", "~"))

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.strip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(found)
            at = found.end()
        self.at = 0

    def peek(self) -> str:
        return self.tokens[self.at][0].strip() if self.at < len(self.tokens) else ""

    def take(self, wanted: str | None = None) -> re.Match:
        if self.at >= len(self.tokens) or (wanted and self.peek() != wanted):
            raise TemplateError(f"expected {wanted or 'a value'}, found {self.peek() or 'the end'}")
        self.at += 1
        return self.tokens[self.at - 1]

    def whole(self) -> Any:
        value = self.level(0)
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.peek()}")
        return value

    def level(self, k: int) -> Any:
        if k == len(self.LEVELS):
            return self.value()
        left = self.level(k + 1)
        while self.peek() in self.LEVELS[k]:
            left = _operation(self.take()[0].strip(), left, self.level(k + 1))
        return left

    def value(self) -> Any:
        if self.peek() == "not":
            self.take()
            return _operation("not", self.level(2))
        if self.peek() == "(":
            self.take()
            value = self.level(0)
            self.take(")")
        else:
            number, text, name, other = self.take().groups()
            if other:
                raise TemplateError(f"unexpected {other}")
            if text:
                value = Constant(re.sub(r"\\(.)", lambda m: _QUOTED.get(m[1], m[1]), text[1:-1], flags=re.S))
            else:
                value = Name(name) if name else Constant(int(number))
        while self.peek() in (".", "[", "|"):
            mark = self.take()[0].strip()
            if mark == "[":
                value = _operation("key", value, self.level(0))
                self.take("]")
            else:
                name = self.take()[3]
                if not name:
                    raise TemplateError(f"expected a name after {mark}")
                value = _operation(f"|{name}", value) if mark == "|" else _operation("key", value, Constant(name))
        return value


def parse(source: str) -> tuple:
    """The template's syntax tree, with constant parts worked out and neighbouring text joined."""
    parts: list[tuple[str, str]] = []
    at = 0
    for found in _TAG.finditer(source):
        parts += [("text", source[at:found.start()]), ("value", found[1]) if found[1] is not None else ("tag", found[2].strip())]
        at = found.end()
    parts.append(("text", source[at:]))
    steps = iter(parts)

    def body(*ends: str) -> tuple[tuple, str]:
        nodes: list = []

        def add(*new: Any) -> None:
            for node in new:
                if isinstance(node, Constant):
                    before = nodes.pop().value if nodes and isinstance(nodes[-1], Constant) else ""
                    node = Constant(f"{before}{node.value}")
                    if not node.value:
                        continue
                nodes.append(node)

        for kind, content in steps:
            if kind == "text":
                add(Constant(content))
            elif kind == "value":
                add(_Expression(content).whole())
            else:
                word, _, rest = content.partition(" ")
                if word in ends:
                    return tuple(nodes), content
                if word == "for":
                    found = re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.*)", rest, re.S)
                    if not found:
                        raise TemplateError(f"cannot read for {rest!r}")
                    add(Loop(found[1], _Expression(found[2]).whole(), body("endfor")[0]))
                elif word == "if":
                    add(*choice(rest))
                elif word == "generation":
                    add(Generation(body("endgeneration")[0]))
                else:
                    raise TemplateError(f"unexpected tag {content!r}")
        if ends:
            raise TemplateError(f"{' or '.join(ends)} is missing")
        return tuple(nodes), ""

    def choice(test: str) -> tuple:
        condition = _Expression(test).whole()
        then, end = body("elif", "else", "endif")
        otherwise = choice(end[4:]) if end.startswith("elif") else body("endif")[0] if end == "else" else ()
        if isinstance(condition, Constant):
            return then if condition.value else otherwise
        return (Choice(condition, then, otherwise),)

    return body()[0]


def _value(node: Any) -> Callable[[dict], Any]:
    """A closure that works out an expression from the names in force."""
    if isinstance(node, Constant):
        return lambda names, value=node.value: value
    if isinstance(node, Name):
        return lambda names, name=node.name: _key(names, name)
    parts = [_value(p) for p in node.parts]
    if node.kind == "and":
        return lambda names: parts[0](names) and parts[1](names)
    if node.kind == "or":
        return lambda names: parts[0](names) or parts[1](names)
    run = FILTERS[node.kind[1:]] if node.kind[0] == "|" else _OPERATIONS[node.kind]
    if len(parts) == 1:
        return lambda names, one=parts[0]: run(one(names))
    return lambda names, one=parts[0], two=parts[1]: run(one(names), two(names))


def _closure(nodes: tuple, generated: bool = False) -> Render:
    """A closure that yields the nodes' text, piece by piece."""
    steps: list[Render] = []
    for node in nodes:
        if isinstance(node, Constant):
            steps.append(lambda names, piece=(node.value, generated): (piece,))
        elif isinstance(node, Loop):
            def loop(names, name=node.name, values=_value(node.values), inner=_closure(node.body, generated)):
                for value in values(names):
                    yield from inner({**names, name: value})
            steps.append(loop)
        elif isinstance(node, Choice):
            def choose(names, test=_value(node.test), then=_closure(node.then, generated),
                       otherwise=_closure(node.otherwise, generated)):
                return then(names) if test(names) else otherwise(names)
            steps.append(choose)
        elif isinstance(node, Generation):
            steps.append(_closure(node.body, True))
        else:
            steps.append(lambda names, value=_value(node): ((str(value(names)), generated),))

    def run(names: dict) -> Iterator[tuple[str, bool]]:
        for step in steps:
            yield from step(names)

    return run


def compile_template(source: str) -> Callable[[Iterable[Mapping]], Iterator[tuple[str, bool]]]:
    """A function that renders `messages` to pieces (text, generated).

    `generated` is true for text between generation marks. Messages are read
    as they are needed, so a conversation of any length can pass through.
    """
    run = _closure(parse(source))
    return lambda messages: run({"messages": messages})
