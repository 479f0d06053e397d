"""Compiler for a small, sandboxed template language for chat formats.

Templates hold text, ``{{ value }}`` outputs and the tags ``{% for m in messages %}``,
``{% if %}`` / ``{% elif %}`` / ``{% else %}`` and ``{% generation %}``, each with its ``end`` tag.
Expressions know names, fields (``m.role``), text, numbers, ``+``, ``==``, ``!=``, ``not``,
``and``, ``or``, parentheses and the filters handed to the compiler. There are no calls, no
Python attributes and no way to reach anything but the values given.

A template becomes a syntax tree, constant parts are folded, and the tree becomes closures. They
yield pieces of output one by one, with a flag for those inside ``generation``: a conversation of
any length is rendered as its messages arrive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

_TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKENS = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[+().|]))""", re.S)
_ESCAPES = {"n": "\n", "t": "\t"}

Piece = tuple[str, bool]


class TemplateError(ValueError):
    """A template that does not follow the language."""


class _Expression:
    """Recursive-descent parser; nodes are tuples (kind, parts...)."""

    def __init__(self, text: str, filters: dict[str, Callable[[str], str]]):
        self.filters = filters
        self.tokens, at, text = [], 0, text.rstrip()
        while at < len(text):
            m = _TOKENS.match(text, at)
            if not m:
                raise TemplateError(f"unexpected text: {text[at:]!r}")
            self.tokens.append((("text", "number", "name", "sign")[m.lastindex - 1], m[m.lastindex]))
            at = m.end()
        self.tokens.append(("end", ""))
        self.at = 0

    def take(self, *words: str) -> str | None:
        kind, word = self.tokens[self.at]
        if kind in ("name", "sign") and word in words:
            self.at += 1
            return word
        return None

    def parse(self):
        node = self.either()
        if self.tokens[self.at][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return node

    def either(self):
        node = self.both()
        while self.take("or"):
            node = _fold("or", node, self.both())
        return node

    def both(self):
        node = self.inverse()
        while self.take("and"):
            node = _fold("and", node, self.inverse())
        return node

    def inverse(self):
        return _fold("not", self.inverse()) if self.take("not") else self.compared()

    def compared(self):
        node = self.added()
        while sign := self.take("==", "!="):
            node = _fold(sign, node, self.added())
        return node

    def added(self):
        node = self.filtered()
        while self.take("+"):
            node = _fold("+", node, self.filtered())
        return node

    def filtered(self):
        node = self.value()
        while self.take("|"):
            kind, name = self.tokens[self.at]
            if kind != "name" or name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            self.at += 1
            node = _fold("filter", node, ("constant", self.filters[name]))
        return node

    def value(self):
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
            return node
        kind, word = self.tokens[self.at]
        self.at += 1
        if kind == "text":
            return "constant", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), word[1:-1], flags=re.S)
        if kind == "number":
            return "constant", int(word)
        if kind != "name":
            raise TemplateError(f"a value is missing before {word!r}")
        node = ("name", word)
        while self.take("."):
            kind, word = self.tokens[self.at]
            if kind != "name":
                raise TemplateError("a field name is missing")
            self.at += 1
            node = ("field", node, word)
        return node


def _text(value) -> str:
    return "" if value is None else str(value)


_WORK = {
    "or": lambda a, b: a or b,
    "and": lambda a, b: a and b,
    "not": lambda a: not a,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: _text(a) + _text(b) if isinstance(a, str) or isinstance(b, str) else a + b,
    "filter": lambda a, f: f(_text(a)),
}


def _fold(kind: str, *parts):
    """The node, or its value when all parts are constant."""
    if all(p[0] == "constant" for p in parts):
        return "constant", _WORK[kind](*(p[1] for p in parts))
    return kind, *parts


def _evaluator(node) -> Callable[[dict], object]:
    kind, *parts = node
    if kind == "constant":
        return lambda scope, value=parts[0]: value
    if kind == "name":
        return lambda scope, name=parts[0]: scope.get(name)
    if kind == "field":
        inner, name = _evaluator(parts[0]), parts[1]
        # Only fields of given mappings: attributes of Python objects stay out of reach.
        return lambda scope: v.get(name) if isinstance(v := inner(scope), dict) else None
    work, inner = _WORK[kind], [_evaluator(p) for p in parts]
    if len(inner) == 1:
        return lambda scope, a=inner[0]: work(a(scope))
    return lambda scope, a=inner[0], b=inner[1]: work(a(scope), b(scope))


def _parse_block(parts: list[str], filters: dict, ends: tuple[str, ...]) -> tuple[list, str]:
    """Nodes up to one of the tags ``ends``, and that tag."""
    nodes: list = []

    def put(text: str) -> None:
        if nodes and nodes[-1][0] == "text":
            text = nodes.pop()[1] + text
        if text:
            nodes.append(("text", text))

    while parts:
        part = parts.pop(0)
        if part.startswith("{{"):
            node = _Expression(part[2:-2], filters).parse()
            if node[0] == "constant":
                put(_text(node[1]))
            else:
                nodes.append(("output", node))
        elif not part.startswith("{%"):
            put(part)
        else:
            tag = part[2:-2].strip()
            word = tag.split(None, 1)[0] if tag else ""
            if word in ends:
                return nodes, tag
            if word == "for":
                m = re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", tag, re.S)
                if not m:
                    raise TemplateError(f"malformed tag: {tag}")
                body, _ = _parse_block(parts, filters, ("endfor",))
                nodes.append(("for", m[1], _Expression(m[2], filters).parse(), body))
            elif word == "generation":
                nodes.append(("generation", _parse_block(parts, filters, ("endgeneration",))[0]))
            elif word == "if":
                choices = []
                while word != "endif":
                    test = ("constant", True) if word == "else" else _Expression(tag[len(word):], filters).parse()
                    body, tag = _parse_block(parts, filters, ("endif",) if word == "else" else ("elif", "else", "endif"))
                    word = tag.split(None, 1)[0]
                    if test != ("constant", False):
                        choices.append((test, body))
                nodes.append(("if", choices))
            else:
                raise TemplateError(f"unknown tag: {tag}")
    if ends:
        raise TemplateError(f"missing {ends[-1]}")
    return nodes, ""


def _renderer(nodes: list) -> Callable[[dict, bool], Iterator[Piece]]:
    steps = []
    for kind, *parts in nodes:
        if kind == "text":
            steps.append(lambda scope, mask, text=parts[0]: iter(((text, mask),)))
        elif kind == "output":
            steps.append(lambda scope, mask, value=_evaluator(parts[0]): iter(((_text(value(scope)), mask),)))
        elif kind == "generation":
            steps.append(lambda scope, mask, body=_renderer(parts[0]): body(scope, True))
        elif kind == "if":
            def choose(scope, mask, choices=[(_evaluator(t), _renderer(b)) for t, b in parts[0]]):
                return next((body(scope, mask) for test, body in choices if test(scope)), iter(()))
            steps.append(choose)
        else:
            def repeat(scope, mask, name=parts[0], values=_evaluator(parts[1]), body=_renderer(parts[2])):
                for index, value in enumerate(values(scope) or ()):
                    yield from body(scope | {name: value, "loop": {"first": index == 0, "index": index}}, mask)
            steps.append(repeat)

    def render(scope: dict, mask: bool) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope, mask)

    return render


def compile_template(
    source: str, filters: dict[str, Callable[[str], str]] | None = None
) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function from messages to pieces (text, whether the model generates it)."""
    nodes, _ = _parse_block([p for p in _TAGS.split(source) if p], filters or {}, ())
    render = _renderer(nodes)
    return lambda messages, **values: render({"messages": messages, **values}, False)
