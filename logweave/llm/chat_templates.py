"""Formatting conversations with templates that are compiled to Python closures.

The template language has ``{{ value }}``, ``{% for x in xs %}``, ``{% if %}`` with ``{% elif %}`` and
``{% else %}``, and ``{% generation %}`` around what a model is trained to write. Values are strings
in quotes, names, ``x.key``, ``+``, ``==``, ``!=``, ``not``, ``and``, ``or``, parentheses and
``x | filter``. Nothing else can be reached from a template: no attributes, calls or imports.

A template is parsed into a tree, constant parts are evaluated once, and each node becomes a closure
that yields pieces of output. Messages are read one at a time, so a conversation of any length can be
formatted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

Scope = dict[str, object]
Piece = tuple[str, bool]
Value = Callable[[Scope], object]
Render = Callable[[Scope, bool], Iterator[Piece]]

FILTERS: dict[str, Callable[[str], str]] = {
    "trim": str.strip,
    # Texts and names can hold the marks of a template; these make sure that none is left as it is.
    "escape": lambda text: re.sub(r"[\\<]", r"\\\g<0>", text),
    "escape_line": lambda text: re.sub(r"[\\<]", r"\\\g<0>", text).replace("\n", r"\n"),
}

_TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKEN = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|(==|!=|[+|.()])|([A-Za-z_]\w*))""")


def unescape(text: str) -> str:
    """Undoes ``escape`` and ``escape_line``."""
    return re.sub(r"\\(.)", lambda pair: "\n" if pair[1] == "n" else pair[1], text, flags=re.S)


class TemplateError(ValueError):
    """The template is not well formed."""


class _Expression:
    """Parses an expression into nested tuples; a constant is ``("constant", value)``."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.rstrip()
        while at < len(source):
            token = _TOKEN.match(source, at)
            if not token:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(token[0].strip())
            at = token.end()
        self.tree = self._either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")

    def _next(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in wanted else None

    def _chain(self, operand: Callable[[], tuple], *operators: str) -> tuple:
        tree = operand()
        while operator := self._next(*operators):
            tree = (operator, tree, operand())
        return tree

    def _either(self) -> tuple:
        return self._chain(self._both, "or")

    def _both(self) -> tuple:
        return self._chain(self._negated, "and")

    def _negated(self) -> tuple:
        return ("not", self._negated()) if self._next("not") else self._chain(self._sum, "==", "!=")

    def _sum(self) -> tuple:
        return self._chain(self._filtered, "+")

    def _filtered(self) -> tuple:
        tree = self._single()
        while operator := self._next(".", "|"):
            name = self._name()
            if operator == "|" and name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            tree = (operator, tree, ("constant", name))
        return tree

    def _single(self) -> tuple:
        if self._next("("):
            tree = self._either()
            if not self._next(")"):
                raise TemplateError("a parenthesis is not closed")
            return tree
        if self.tokens and self.tokens[0][0] in "\"'":
            return "constant", self.tokens.pop(0)[1:-1]
        return "name", self._name()

    def _name(self) -> str:
        if not self.tokens or not self.tokens[0].isidentifier():
            raise TemplateError("a name is missing")
        return self.tokens.pop(0)


_OPERATIONS: dict[str, Callable[..., object]] = {
    "not": lambda a: not a,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: f"{a}{b}",
    ".": lambda a, key: a[key],
    "|": lambda a, name: FILTERS[name](str(a)),
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
}


def _fold(tree: tuple) -> tuple:
    """Replaces operations on constants by their results."""
    kind, *operands = tree
    if kind in ("constant", "name"):
        return tree
    operands = [_fold(operand) for operand in operands]
    if all(operand[0] == "constant" for operand in operands):
        return "constant", _OPERATIONS[kind](*(operand[1] for operand in operands))
    return kind, *operands


def _value(tree: tuple) -> Value:
    kind, *operands = tree
    if kind == "constant":
        return lambda scope: operands[0]
    if kind == "name":
        return lambda scope: scope[operands[0]]
    operation, values = _OPERATIONS[kind], [_value(operand) for operand in operands]
    return lambda scope: operation(*(value(scope) for value in values))


class _Parser:
    """Parses a template into lists of nodes."""

    def __init__(self, source: str):
        self.parts = [part for part in _TAGS.split(source) if part]
        self.nodes, end = self._nodes(())
        assert end == ""

    def _nodes(self, ends: tuple[str, ...]) -> tuple[list[tuple], str]:
        """Nodes up to a tag whose first word is in ``ends``, and that tag."""
        nodes: list[tuple] = []
        while self.parts:
            part = self.parts.pop(0)
            if part.startswith("{{"):
                nodes.append(("value", _fold(_Expression(part[2:-2]).tree)))
            elif part.startswith("{%"):
                tag = part[2:-2].strip()
                word, _, rest = tag.partition(" ")
                if word in ends:
                    return nodes, tag
                nodes.append(self._block(word, rest))
            else:
                nodes.append(("value", ("constant", part)))
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return nodes, ""

    def _block(self, word: str, rest: str) -> tuple:
        if word == "generation":
            return "generation", self._nodes(("endgeneration",))[0]
        if word == "for":
            name, found, items = rest.partition(" in ")
            if not found or not name.strip().isidentifier():
                raise TemplateError(f"cannot read for {rest!r}")
            return "for", name.strip(), _fold(_Expression(items).tree), self._nodes(("endfor",))[0]
        if word == "if":
            choices, tag = [], f"elif {rest}"
            while tag.startswith("elif"):
                condition = _fold(_Expression(tag[4:]).tree)
                nodes, tag = self._nodes(("elif", "else", "endif"))
                choices.append((condition, nodes))
            if tag == "else":
                choices.append((("constant", True), self._nodes(("endif",))[0]))
            return "if", choices
        raise TemplateError(f"unknown tag {word!r}")


def _render(nodes: list[tuple]) -> Render:
    """One closure for a list of nodes; neighbouring constants become one piece."""
    steps: list[Render] = []
    constant = ""
    for node in [*nodes, None]:
        if node and node[0] == "value" and node[1][0] == "constant":
            constant += str(node[1][1])
            continue
        if constant:
            steps.append(lambda scope, trained, text=constant: iter([(text, trained)]))
            constant = ""
        if node:
            steps.append(_RENDERERS[node[0]](*node[1:]))

    def run(scope: Scope, trained: bool) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope, trained)

    return run


def _render_value(tree: tuple) -> Render:
    value = _value(tree)
    return lambda scope, trained: iter([(str(value(scope)), trained)])


def _render_generation(nodes: list[tuple]) -> Render:
    inside = _render(nodes)
    return lambda scope, trained: inside(scope, True)


def _render_for(name: str, tree: tuple, nodes: list[tuple]) -> Render:
    items, inside = _value(tree), _render(nodes)

    def run(scope: Scope, trained: bool) -> Iterator[Piece]:
        for item in items(scope):
            yield from inside({**scope, name: item}, trained)

    return run


def _render_if(choices: list[tuple[tuple, list[tuple]]]) -> Render:
    possible = [choice for choice in choices if choice[0][0] != "constant" or choice[0][1]]
    compiled = [(_value(condition), _render(nodes)) for condition, nodes in possible]

    def run(scope: Scope, trained: bool) -> Iterator[Piece]:
        for condition, inside in compiled:
            if condition(scope):
                yield from inside(scope, trained)
                return

    return run


_RENDERERS: dict[str, Callable[..., Render]] = {
    "value": _render_value, "generation": _render_generation, "for": _render_for, "if": _render_if}


def compile_template(source: str) -> Callable[[Iterable[dict[str, str]]], Iterator[Piece]]:
    """Compiles a template to a function from messages to pieces of text.

    Each piece comes with whether it lies within ``{% generation %}``. Messages are taken one at a
    time. Raises ``TemplateError`` if the template is not well formed.
    """
    run = _render(_Parser(source).nodes)
    return lambda messages: run({"messages": messages}, False)
