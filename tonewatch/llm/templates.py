"""Compile a chat template: fold its constants, then compile the syntax tree to Python closures.

Templates are sandboxed by construction. They only see plain values, dot access is a key lookup
rather than an attribute lookup, and only the operations listed here can be called. Nothing is ever
passed to ``eval``.
"""

import json
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, is_dataclass

from tonewatch.llm.template_syntax import (
    Apply,
    Assignment,
    Block,
    Constant,
    Expression,
    For,
    Generation,
    If,
    Name,
    Output,
    Statement,
    TemplateError,
    parse,
)

_MESSAGES = Name("messages")
_EVALUATION_ERRORS = (TypeError, ZeroDivisionError)


@dataclass
class Rendering:
    """Rendered text, with the ``[start, end)`` code point offsets of its generation blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


_Scope = dict[str, object]
_Evaluator = Callable[[_Scope], object]
_Executor = Callable[[_Scope, Rendering], None]


class Template:
    """A compiled template, with optional compile-time ``constants`` and custom ``filters``.

    ``tree`` is the constant-folded syntax tree. ``renders_in_parts`` is true if ``messages`` is
    only used in one top-level loop, so any slice of a conversation can be rendered independently.
    """

    def __init__(
        self,
        source: str,
        constants: Mapping[str, object] | None = None,
        filters: Mapping[str, Callable] | None = None,
    ):
        parsed = parse(source)
        assigned = {
            node.name for node in _walk(parsed) if isinstance(node, Assignment | For)
        }
        self._globals = dict(constants or {})
        foldable = self._globals.keys() - assigned - {"messages", "loop"}
        filter_ops = {
            f"| {name}": function for name, function in (filters or {}).items()
        }
        compiler = _Compiler(
            {name: self._globals[name] for name in foldable}, _OPERATIONS | filter_ops
        )
        self.tree = compiler.fold_block(parsed)

        loops = [
            index
            for index, node in enumerate(self.tree)
            if isinstance(node, For) and node.values == _MESSAGES
        ]
        n_uses = sum(node == _MESSAGES for node in _walk(self.tree))
        self.renders_in_parts = len(loops) == n_uses == 1
        start, end = (
            (loops[0], loops[0] + 1) if self.renders_in_parts else (0, len(self.tree))
        )
        sections = self.tree[:start], self.tree[start:end], self.tree[end:]
        self._opening, self._turns, self._closing = map(compiler.block, sections)

    def render(
        self, messages: Sequence[Mapping], n_before: int = 0, n_after: int = 0
    ) -> Rendering:
        """Render a conversation, or a slice with ``n_before`` and ``n_after`` messages omitted."""
        if (n_before or n_after) and not self.renders_in_parts:
            raise TemplateError("this template needs the whole conversation")
        scope = {**self._globals, "messages": _ListSlice(messages, n_before, n_after)}
        rendering = Rendering()
        try:
            self._opening(scope, Rendering() if n_before else rendering)
            self._turns(scope, rendering)
            if not n_after:
                self._closing(scope, rendering)
        except _EVALUATION_ERRORS as error:
            raise TemplateError(str(error)) from error
        return rendering


class _ListSlice(list):
    """A contiguous slice of a list that tracks its offset and the full list's length."""

    def __init__(self, items: Sequence, n_before: int = 0, n_after: int = 0):
        super().__init__(items)
        self.n_before, self.total = n_before, n_before + len(self) + n_after


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    try:
        return container[key]
    except (LookupError, TypeError):
        return None


def _raise_template_error(reason: object) -> None:
    raise TemplateError(_text(reason))


_OPERATIONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: _text(left) + _text(right),
    "not": operator.not_,
    "in": lambda value, container: value in container,
    "not in": lambda value, container: value not in container,
    "[]": _get_item,
    "[:]": lambda values, start, stop: values[start:stop],
    "list": lambda *values: list(values),
    "is defined": lambda value: value is not None,
    "is none": lambda value: value is None,
    "is string": lambda value: isinstance(value, str),
    "| capitalize": lambda value: _text(value).capitalize(),
    "| default": lambda value, fallback="": fallback if value is None else value,
    "| join": lambda values, separator="": _text(separator).join(map(_text, values)),
    "| length": len,
    "| lower": lambda value: _text(value).lower(),
    "| replace": lambda value, old, new: _text(value).replace(old, new),
    "| tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "| trim": lambda value: _text(value).strip(),
    "| upper": lambda value: _text(value).upper(),
    "raise_exception()": _raise_template_error,
}
# Index of the result operand when the first operand is (falsy, truthy). The rest are not evaluated.
_SHORT_CIRCUITS = {"if": (2, 1), "and": (0, 1), "or": (1, 0)}


def _walk(node: object) -> Iterator[object]:
    """Yield a node or block and all of its descendants."""
    yield node
    if isinstance(node, tuple) or is_dataclass(node) and not isinstance(node, Constant):
        for child in node if isinstance(node, tuple) else vars(node).values():
            yield from _walk(child)


@dataclass(frozen=True)
class _Compiler:
    constants: Mapping[str, object]
    operations: Mapping[str, Callable]

    def fold_block(self, block: Block) -> Block:
        """Fold constants in a block, removing dead branches and merging adjacent constant output."""
        folded = []
        for statement in (new for old in block for new in self._fold_statement(old)):
            match folded[-1:], statement:
                case [Output(Constant(previous))], Output(Constant(value)):
                    folded[-1] = Output(Constant(_text(previous) + _text(value)))
                case _, Output(Constant("" | None)):
                    pass
                case _:
                    folded.append(statement)
        return tuple(folded)

    def _fold_statement(self, statement: Statement) -> Block:
        match statement:
            case Output(value):
                return (Output(self._fold(value)),)
            case Assignment(name, value):
                return (Assignment(name, self._fold(value)),)
            case For(name, values, body):
                return (For(name, self._fold(values), self.fold_block(body)),)
            case Generation(body):
                return (Generation(self.fold_block(body)),)
            case If(test, body, otherwise):
                test, body, otherwise = self._fold(test), *map(
                    self.fold_block, (body, otherwise)
                )
                if isinstance(test, Constant):
                    return body if test.value else otherwise
                return (If(test, body, otherwise),)

    def _fold(self, node: Expression) -> Expression:
        if isinstance(node, Name) and node.name in self.constants:
            return Constant(self.constants[node.name])
        if not isinstance(node, Apply):
            return node
        operation = node.operation
        operands = tuple(map(self._fold, node.operands))
        is_constant = [isinstance(operand, Constant) for operand in operands]
        if operation in _SHORT_CIRCUITS:
            if is_constant[0]:
                return operands[_SHORT_CIRCUITS[operation][bool(operands[0].value)]]
        elif operation not in self.operations:
            raise TemplateError(f"there is no {operation!r}")
        elif all(is_constant):
            # Defer errors to render time, since this expression may never be evaluated.
            with suppress(TemplateError, *_EVALUATION_ERRORS):
                return Constant(
                    self.operations[operation](*(operand.value for operand in operands))
                )
        return Apply(operation, operands)

    def block(self, block: Block) -> _Executor:
        """Compile a folded block into a closure that executes its statements."""
        steps = [self._statement(statement) for statement in block]

        def execute(scope: _Scope, rendering: Rendering) -> None:
            for step in steps:
                step(scope, rendering)

        return execute

    def _statement(self, statement: Statement) -> _Executor:
        match statement:
            case Output(value):
                return _compile_output(self._expression(value))
            case Assignment(name, value):
                evaluate = self._expression(value)
                return lambda scope, _: scope.update({name: evaluate(scope)})
            case For(name, values, body):
                return _compile_loop(name, self._expression(values), self.block(body))
            case Generation(body):
                return _compile_generation(self.block(body))
            case If(test, body, otherwise):
                condition = self._expression(test)
                if_true = self.block(body)
                if_false = self.block(otherwise)
                return lambda scope, rendering: (
                    if_true if condition(scope) else if_false
                )(scope, rendering)

    def _expression(self, node: Expression) -> _Evaluator:
        match node:
            case Constant(value):
                return lambda _: value
            case Name(name):
                return lambda scope: scope.get(name)
        operands = [self._expression(operand) for operand in node.operands]
        if indices := _SHORT_CIRCUITS.get(node.operation):

            def short_circuit(scope: _Scope) -> object:
                first = operands[0](scope)
                return (
                    operands[index](scope) if (index := indices[bool(first)]) else first
                )

            return short_circuit
        function = self.operations[node.operation]
        return lambda scope: function(*[operand(scope) for operand in operands])


def _compile_output(evaluate: _Evaluator) -> _Executor:
    def write(scope: _Scope, rendering: Rendering) -> None:
        rendering.pieces.append(_text(evaluate(scope)))
        rendering.length += len(rendering.pieces[-1])

    return write


def _compile_generation(body: _Executor) -> _Executor:
    def record_span(scope: _Scope, rendering: Rendering) -> None:
        start = rendering.length
        n_previous_spans = len(rendering.generated)
        body(scope, rendering)
        # The outer span replaces any spans from nested generation blocks.
        rendering.generated[n_previous_spans:] = [(start, rendering.length)]

    return record_span


def _compile_loop(name: str, evaluate: _Evaluator, body: _Executor) -> _Executor:
    def execute_loop(scope: _Scope, rendering: Rendering) -> None:
        values = evaluate(scope)
        items = values if isinstance(values, _ListSlice) else _ListSlice(values or ())
        for index, value in enumerate(items, items.n_before):
            loop_context = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index == items.total - 1,
                "length": items.total,
            }
            body({**scope, name: value, "loop": loop_context}, rendering)

    return execute_loop
