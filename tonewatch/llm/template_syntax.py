"""Syntax tree and parser for chat templates, which are written in a subset of Jinja.

    {{ value }}   {# comment #}   {% set name = value %}   {% generation %} {% endgeneration %}
    {% for name in values %} {% endfor %}   {% if test %} {% elif test %} {% else %} {% endif %}

A minus sign just inside a tag delimiter strips the adjacent whitespace; all other text is preserved.
Values are strings, integers, lists, ``true``, ``false``, ``none`` and names. Expressions support
``a.b``, ``a[b]``, ``a[b:c]``, ``a | filter(b)``, ``a is [not] test``, ``+ - % ~``, comparisons,
``[not] in``, ``not``, ``and``, ``or`` and ``a if b else c``.
"""

import ast
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or rejects a conversation."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """A named operator, filter or test applied to operands."""

    operation: str
    operands: tuple["Expression", ...]


Expression = Constant | Name | Apply


@dataclass(frozen=True)
class Output:
    value: Expression


@dataclass(frozen=True)
class Assignment:
    name: str
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    body: "Block"
    otherwise: "Block"


@dataclass(frozen=True)
class For:
    name: str
    values: Expression
    body: "Block"


@dataclass(frozen=True)
class Generation:
    """Text that the model is trained to produce."""

    body: "Block"


Statement = Output | Assignment | If | For | Generation
Block = tuple[Statement, ...]

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_PATTERN = re.compile(
    rf"""\{{(?:(?P<kind>[{{%])-?(?P<code>(?:{_STRING_PATTERN}|[^'"])*?)-?[}}%]|#.*?#)\}}""",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)
_LITERALS = {"true": True, "false": False, "none": None}
# Operators from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("+", "-"),
    ("~",),
    ("%",),
)


def parse(source: str) -> Block:
    """Parse a template into a block of statements."""
    return _block(_split_template(source))[0]


class _TagParser:
    """Recursive-descent parser for the tokens of a single tag."""

    def __init__(self, kind: str, code: str):
        self.is_output, self._code = kind == "{", code
        self._tokens = deque(_TOKEN_PATTERN.findall(code))

    def accept(self, *expected: str) -> str | None:
        return (
            self._tokens.popleft()
            if self._tokens and self._tokens[0] in expected
            else None
        )

    def expect(self, expected: str) -> None:
        if not self.accept(expected):
            raise self.error(f"expected {expected!r}")

    def name(self) -> str:
        if not (self._tokens and self._tokens[0].isidentifier()):
            raise self.error("expected a name")
        return self._tokens.popleft()

    def end(self) -> None:
        if self._tokens:
            raise self.error(f"unexpected {self._tokens[0]!r}")

    def last_expression(self) -> Expression:
        value = self._expression()
        self.end()
        return value

    def error(self, message: str) -> TemplateError:
        return TemplateError(f"{message} in {self._code.strip()!r}")

    def _expression(self) -> Expression:
        value = self._operation(0)
        if not self.accept("if"):
            return value
        test = self._operation(0)
        else_value = self._expression() if self.accept("else") else Constant(None)
        return Apply("if", (test, value, else_value))

    def _operation(self, level: int) -> Expression:
        if level == len(_PRECEDENCE_LEVELS):
            return self._operand()
        if _PRECEDENCE_LEVELS[level] == ("not",):
            negated = self.accept("not")
            value = self._operation(level if negated else level + 1)
            return Apply("not", (value,)) if negated else value
        value = self._operation(level + 1)
        while operator := self.accept(*_PRECEDENCE_LEVELS[level]):
            if operator == "not":
                self.expect("in")
                operator = "not in"
            value = Apply(operator, (value, self._operation(level + 1)))
        return value

    def _operand(self) -> Expression:
        value = self._primary()
        while suffix := self.accept(".", "[", "|", "is"):
            if suffix == ".":
                value = Apply("[]", (value, Constant(self.name())))
            elif suffix == "[":
                value = self._subscript(value)
            elif suffix == "|":
                name = self.name()
                arguments = self._until(")") if self.accept("(") else ()
                value = Apply(f"| {name}", (value, *arguments))
            else:
                negated = self.accept("not")
                value = Apply(f"is {self.name()}", (value,))
                value = Apply("not", (value,)) if negated else value
        return value

    def _subscript(self, value: Expression) -> Expression:
        start = stop = Constant(None)
        if not self.accept(":"):
            start = self._expression()
            if self.accept("]"):
                return Apply("[]", (value, start))
            self.expect(":")
        if not self.accept("]"):
            stop = self._expression()
            self.expect("]")
        return Apply("[:]", (value, start, stop))

    def _primary(self) -> Expression:
        if self.accept("("):
            value = self._expression()
            self.expect(")")
            return value
        if self.accept("["):
            return Apply("list", self._until("]"))
        if self.accept("-"):
            return Apply("-", (Constant(0), self._primary()))
        if self._tokens and re.fullmatch(
            rf"{_STRING_PATTERN}|0|[1-9][0-9]*", self._tokens[0], re.DOTALL
        ):
            return Constant(
                ast.literal_eval(self._tokens.popleft().replace("\n", r"\n"))
            )
        name = self.name()
        if self.accept("("):
            return Apply(f"{name}()", self._until(")"))
        return (
            Constant(_LITERALS[name.lower()])
            if name.lower() in _LITERALS
            else Name(name)
        )

    def _until(self, closing_token: str) -> tuple[Expression, ...]:
        values = []
        while not self.accept(closing_token):
            if values:
                self.expect(",")
            values.append(self._expression())
        return tuple(values)


def _split_template(source: str) -> Iterator[str | _TagParser]:
    """Yield the template's literal text and tags in order, skipping comments."""
    position, strip_leading = 0, False
    for match in [*_TAG_PATTERN.finditer(source), None]:
        text = source[position : match.start() if match else None]
        if unclosed_tag := re.search(r"\{[{%#]", text):
            raise TemplateError(f"{unclosed_tag[0]!r} is never closed")
        text = text.lstrip() if strip_leading else text
        yield text.rstrip() if match and match[0][2] == "-" else text
        if match:
            position = match.end()
            strip_leading = match[0][-3] == "-"
            if match["kind"]:
                yield _TagParser(match["kind"], match["code"])


def _block(
    segments: Iterator[str | _TagParser], *terminators: str
) -> tuple[Block, str | None, _TagParser | None]:
    """Parse statements up to a tag that starts with one of ``terminators``.

    Return the statements, the matched terminator and its tag.
    """
    statements = []
    for segment in segments:
        if isinstance(segment, str):
            statements.append(Output(Constant(segment)))
        elif segment.is_output:
            statements.append(Output(segment.last_expression()))
        elif terminator := segment.accept(*terminators):
            if terminator != "elif":
                segment.end()
            return tuple(statements), terminator, segment
        else:
            statements.append(_statement(segment.name(), segment, segments))
    if terminators:
        raise TemplateError(f"{terminators[-1]!r} is missing")
    return tuple(statements), None, None


def _statement(
    keyword: str, tag: _TagParser, segments: Iterator[str | _TagParser]
) -> Statement:
    if keyword == "set":
        name = tag.name()
        tag.expect("=")
        return Assignment(name, tag.last_expression())
    if keyword == "for":
        name = tag.name()
        tag.expect("in")
        return For(name, tag.last_expression(), _block(segments, "endfor")[0])
    if keyword == "generation":
        tag.end()
        return Generation(_block(segments, "endgeneration")[0])
    if keyword != "if":
        raise tag.error(f"unexpected {keyword!r}")
    test = tag.last_expression()
    body, terminator, tag = _block(segments, "elif", "else", "endif")
    if terminator == "elif":
        return If(test, body, (_statement("if", tag, segments),))
    return If(test, body, _block(segments, "endif")[0] if terminator == "else" else ())
