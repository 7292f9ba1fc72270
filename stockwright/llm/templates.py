"""A small, sandboxed template language for rendering conversations.

``{{ expression }}`` writes a value; ``{% for m in messages %}``, ``{% if %}``,
``{% elif %}``, ``{% else %}`` and ``{% generation %}`` open blocks that
``{% endfor %}``, ``{% endif %}`` and ``{% endgeneration %}`` close.  What a
generation block writes is marked as text to learn from.  Expressions have
strings, whole numbers, names, fields of a message or of ``loop``, ``==``,
``!=``, ``+``, ``not``, ``and``, ``or``, brackets and filters (``value | name``).
There are no calls and no attributes of Python objects, so a template can only
read the values that it is given.

A template is parsed into a tree, constant parts of which are computed once,
and the tree is turned into nested Python functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

Env = dict[str, Any]
Filters = Mapping[str, Callable[[Any], Any]]

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)"""
                    r"""|(==|!=|[+|.()]))""", re.S)
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template is not well-formed, or asks for something that it may not have."""


@dataclass
class Output:
    """What has been written, and the character spans to learn from."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


@dataclass(frozen=True)
class Const:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Field:
    of: Any
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or a filter on its arguments."""

    name: str
    args: tuple


@dataclass(frozen=True)
class Write:
    value: Any


@dataclass(frozen=True)
class For:
    name: str
    items: Any
    body: tuple


@dataclass(frozen=True)
class If:
    test: Any
    then: tuple
    other: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


OPERATORS: Filters = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b,
    "not": lambda a: not a,
}


class _Expression:
    """A recursive-descent parser of one expression."""

    def __init__(self, text: str) -> None:
        self.tokens: list[tuple[str, str]] = []
        at, text = 0, text.rstrip()
        while at < len(text):
            found = _TOKEN.match(text, at)
            if not found:
                raise TemplateError(f"unexpected text in a tag: {text[at:]!r}")
            kind = ("string", "number", "name", "sign")[found.lastindex - 1]
            self.tokens.append((kind, found[found.lastindex]))
            at = found.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        """The next token if it is one of these signs or words."""
        if self.at < len(self.tokens):
            kind, text = self.tokens[self.at]
            if kind != "string" and text in wanted:
                self.at += 1
                return text
        return None

    def name(self) -> str:
        if self.at < len(self.tokens) and self.tokens[self.at][0] == "name":
            self.at += 1
            return self.tokens[self.at - 1][1]
        raise TemplateError("a name is missing")

    def end(self, node: Any) -> Any:
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return node

    def choice(self) -> Any:
        node = self.both()
        while self.take("or"):
            node = Apply("or", (node, self.both()))
        return node

    def both(self) -> Any:
        node = self.negated()
        while self.take("and"):
            node = Apply("and", (node, self.negated()))
        return node

    def negated(self) -> Any:
        return Apply("not", (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Any:
        node = self.sum()
        while sign := self.take("==", "!="):
            node = Apply(sign, (node, self.sum()))
        return node

    def sum(self) -> Any:
        node = self.filtered()
        while self.take("+"):
            node = Apply("+", (node, self.filtered()))
        return node

    def filtered(self) -> Any:
        node = self.value()
        while self.take("|"):
            node = Apply(f"|{self.name()}", (node,))
        return node

    def value(self) -> Any:
        if self.take("("):
            node = self.choice()
            if not self.take(")"):
                raise TemplateError("a bracket is not closed")
        elif self.at == len(self.tokens):
            raise TemplateError("a value is missing")
        else:
            kind, text = self.tokens[self.at]
            self.at += 1
            if kind == "string":
                node = Const(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1],
                                    flags=re.S))
            elif kind == "number":
                node = Const(int(text))
            elif kind == "name":
                node = Name(text)
            else:
                raise TemplateError(f"unexpected {text!r}")
        while self.take("."):
            node = Field(node, self.name())
        return node


def parse(template: str) -> tuple:
    """The template's syntax tree."""
    pieces: list[tuple[str, str]] = []
    at = 0
    for tag in _TAG.finditer(template):
        pieces += [("text", template[at:tag.start()]),
                   ("value", tag[1]) if tag[1] is not None else ("block", tag[2])]
        at = tag.end()
    pieces.append(("text", template[at:]))
    pieces.reverse()

    def body(*ends: str) -> tuple[tuple, _Expression | None, str]:
        nodes: list[Any] = []
        while pieces:
            kind, text = pieces.pop()
            if kind == "text":
                if text:
                    nodes.append(Write(Const(text)))
                continue
            tag = _Expression(text)
            if kind == "value":
                nodes.append(Write(tag.end(tag.choice())))
            elif end := tag.take(*ends):
                return tuple(nodes), tag, end
            elif tag.take("for"):
                name = tag.name()
                if not tag.take("in"):
                    raise TemplateError("a loop needs 'in'")
                items = tag.end(tag.choice())
                nodes.append(For(name, items, body("endfor")[0]))
            elif tag.take("if"):
                nodes.append(condition(tag))
            elif tag.take("generation"):
                nodes.append(Generation(body("endgeneration")[0]))
            else:
                raise TemplateError(f"unknown or misplaced block: {text.strip()!r}")
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return tuple(nodes), None, ""

    def condition(tag: _Expression) -> If:
        test = tag.end(tag.choice())
        then, after, end = body("elif", "else", "endif")
        if end == "elif":
            return If(test, then, (condition(after),))
        return If(test, then, body("endif")[0] if end == "else" else ())

    return body()[0]


def fold(node: Any, functions: Filters) -> Any:
    """Compute constant parts, drop branches never taken and join neighbouring text."""
    match node:
        case Apply(name, args):
            args = tuple(fold(a, functions) for a in args)
            if all(isinstance(a, Const) for a in args):
                if name in ("and", "or"):
                    a, b = args
                    return b if bool(a.value) == (name == "and") else a
                return Const(function_of(name, functions)(*(a.value for a in args)))
            return Apply(name, args)
        case Field(of, name):
            return Field(fold(of, functions), name)
        case Write(value):
            value = fold(value, functions)
            return Write(Const(str(value.value))) if isinstance(value, Const) else Write(value)
        case For(name, items, body):
            return For(name, fold(items, functions), fold_body(body, functions))
        case Generation(body):
            return Generation(fold_body(body, functions))
        case If(test, then, other):
            return If(fold(test, functions), fold_body(then, functions), fold_body(other, functions))
    return node


def fold_body(body: tuple, functions: Filters) -> tuple:
    out: list[Any] = []
    for node in (fold(n, functions) for n in body):
        chosen = ((node.then if node.test.value else node.other)
                  if isinstance(node, If) and isinstance(node.test, Const) else (node,))
        for n in chosen:
            if (out and isinstance(n, Write) and isinstance(n.value, Const)
                    and isinstance(out[-1], Write) and isinstance(out[-1].value, Const)):
                out[-1] = Write(Const(out[-1].value.value + n.value.value))
            else:
                out.append(n)
    return tuple(out)


def function_of(name: str, functions: Filters) -> Callable:
    if name in OPERATORS:
        return OPERATORS[name]
    if name[1:] not in functions:
        raise TemplateError(f"unknown filter: {name[1:]}")
    return functions[name[1:]]


def generate(node: Any, functions: Filters) -> Callable:
    """A function of the values for an expression; of values and output for a statement."""
    def sequence(body: tuple) -> Callable[[Env, Output], None]:
        steps = [generate(n, functions) for n in body]

        def run(env: Env, out: Output) -> None:
            for step in steps:
                step(env, out)
        return run

    match node:
        case Const(value):
            return lambda env: value
        case Name(name):
            def read(env: Env) -> Any:
                if name not in env:
                    raise TemplateError(f"unknown name: {name}")
                return env[name]
            return read
        case Field(of, name):
            inner = generate(of, functions)

            def pick(env: Env) -> Any:
                value = inner(env)
                if not isinstance(value, Mapping) or name not in value:
                    raise TemplateError(f"unknown field: {name}")
                return value[name]
            return pick
        case Apply("and", (left, right)):
            a, b = generate(left, functions), generate(right, functions)
            return lambda env: a(env) and b(env)
        case Apply("or", (left, right)):
            a, b = generate(left, functions), generate(right, functions)
            return lambda env: a(env) or b(env)
        case Apply(name, args):
            function, inner = function_of(name, functions), [generate(a, functions) for a in args]
            return lambda env: function(*(a(env) for a in inner))
        case Write(Const(value)):
            return lambda env, out: out.write(value)
        case Write(value):
            inner = generate(value, functions)
            return lambda env, out: out.write(str(inner(env)))
        case For(name, items, body):
            inner, run = generate(items, functions), sequence(body)

            def loop(env: Env, out: Output) -> None:
                values = inner(env)
                for i, value in enumerate(values):
                    place = {"index": i + 1, "first": i == 0, "last": i + 1 == len(values)}
                    run(env | {name: value, "loop": place}, out)
            return loop
        case If(test, then, other):
            inner, yes, no = generate(test, functions), sequence(then), sequence(other)
            return lambda env, out: yes(env, out) if inner(env) else no(env, out)
        case Generation(body):
            run = sequence(body)

            def mark(env: Env, out: Output) -> None:
                start = out.length
                run(env, out)
                out.spans.append((start, out.length))
            return mark
    raise TemplateError(f"unknown node: {node!r}")


def compile_template(template: str, filters: Filters) -> Callable[..., tuple[str, list]]:
    """A function that takes the template's values and returns the text and its marked spans."""
    steps = [generate(n, filters) for n in fold_body(parse(template), filters)]

    def render(**values: Any) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        for step in steps:
            step(values, out)
        return "".join(out.parts), out.spans
    return render
