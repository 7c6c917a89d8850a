"""Chat template compiler: apply constant folding, then compile each AST node to a Python closure."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence

from tillmart.llm.template_syntax import Node, TemplateError, parse


def _as_text(value: object) -> str:
    return "" if value is None else str(value)


def _look_up(container: object, key: object) -> object:
    """Return a dict value or list item, else ``None``. Python attributes are never exposed."""
    if isinstance(container, dict):
        return container.get(key)
    is_valid_index = isinstance(container, tuple) and key in range(len(container))
    return container[key] if is_valid_index else None


# Allowlist of the operators and filters available to templates.
_OPERATIONS: dict[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: _as_text(left) + _as_text(right),
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "[]": _look_up,
    "list": lambda *items: items,
    "|trim": lambda value: _as_text(value).strip(),
    "|upper": lambda value: _as_text(value).upper(),
    "|lower": lambda value: _as_text(value).lower(),
    "|capitalize": lambda value: _as_text(value).capitalize(),
    "|length": len,
}


class RenderBuffer:
    """Accumulates rendered text and the character spans enclosed by generation markers."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Closure = Callable[[dict, RenderBuffer], object]


class Template:
    """A compiled template that references ``messages`` only in a single top-level loop.

    Variables set inside a loop are scoped to one iteration. Together these rules allow any slice
    of a conversation to be rendered independently, so long conversations can be split into chunks.
    """

    def __init__(
        self, source: str, constants: Mapping[str, object] | None = None
    ) -> None:
        self.tree = fold_constants(parse(source), dict(constants or {}))
        statements = self.tree.children
        iterables = [
            node.children[0] if node.kind == "for" else None for node in statements
        ]
        if iterables.count(Node("name", "messages")) != 1:
            raise TemplateError(
                "a template needs exactly one top-level loop over messages"
            )
        loop_index = iterables.index(Node("name", "messages"))
        defined_names = set()
        self._head = _compile_node(
            Node("block", None, statements[:loop_index]), defined_names
        )
        self._turns = _compile_loop(statements[loop_index], defined_names)
        self._tail = _compile_node(
            Node("block", None, statements[loop_index + 1 :]), defined_names
        )

    def render(
        self, messages: Sequence[dict], offset: int = 0, total: int | None = None
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and generation spans for a slice of a conversation.

        ``messages`` starts at index ``offset`` in a conversation of ``total`` messages.
        """
        total = len(messages) if total is None else total
        scope, output = {}, RenderBuffer()
        self._head(scope, RenderBuffer() if offset else output)
        self._turns(scope, output, messages, offset, total)
        if offset + len(messages) == total:
            self._tail(scope, output)
        return "".join(output.parts), output.spans


def fold_constants(node: Node, constants: dict[str, object]) -> Node:
    """Evaluate subtrees that depend only on ``constants``, which assignments update in place."""
    if node.kind == "name":
        return (
            Node("constant", constants[node.value]) if node.value in constants else node
        )
    if node.kind == "block":
        return _flatten_block(
            [fold_constants(child, constants) for child in node.children]
        )
    if node.kind == "if":
        return _fold_conditional(node, constants)
    if node.kind == "for":
        unshadowed = {
            name: value
            for name, value in constants.items()
            if name not in (node.value, "loop")
        }
        items, body = node.children
        return node._replace(
            children=(
                fold_constants(items, constants),
                fold_constants(body, unshadowed),
            )
        )
    node = node._replace(
        children=tuple(fold_constants(child, constants) for child in node.children)
    )
    is_constant = [child.kind == "constant" for child in node.children]
    values = [child.value for child in node.children]
    if node.kind == "set":
        constants.pop(node.value, None)
        if is_constant[0]:
            constants[node.value] = values[0]
    elif node.kind == "output" and is_constant[0]:
        return Node("text", _as_text(values[0]))
    elif node.kind in ("and", "or") and is_constant[0]:
        return node.children[bool(values[0]) == (node.kind == "and")]
    elif node.kind == "apply" and all(is_constant):
        try:
            return Node("constant", _get_operation(node.value)(*values))
        except (TypeError, ArithmeticError) as error:
            raise TemplateError(f"cannot apply {node.value} to {values}") from error
    return node


def _fold_conditional(node: Node, constants: dict[str, object]) -> Node:
    """Fold an ``if`` node. If its condition is dynamic, keep only constants both branches share."""
    condition, then, otherwise = node.children
    condition = fold_constants(condition, constants)
    if condition.kind == "constant":
        return fold_constants(then if condition.value else otherwise, constants)
    else_constants = dict(constants)
    folded = node._replace(
        children=(
            condition,
            fold_constants(then, constants),
            fold_constants(otherwise, else_constants),
        )
    )
    for name in [
        name
        for name in constants
        if name not in else_constants or else_constants[name] is not constants[name]
    ]:
        del constants[name]
    return folded


def _flatten_block(statements: list[Node]) -> Node:
    merged: list[Node] = []
    for statement in statements:
        for node in statement.children if statement.kind == "block" else [statement]:
            if node.kind == "text" and merged and merged[-1].kind == "text":
                merged[-1] = Node("text", merged[-1].value + node.value)
            elif node != Node("text", ""):
                merged.append(node)
    return Node("block", None, tuple(merged))


def _get_operation(name: str) -> Callable:
    if name not in _OPERATIONS:
        raise TemplateError(f"there is no filter {name}")
    return _OPERATIONS[name]


def _compile_node(node: Node, defined_names: set[str]) -> Closure:
    """Compile a node to a ``(scope, out)`` closure. ``defined_names`` tracks variables in scope."""
    kind, value = node.kind, node.value
    if kind == "for":
        get_items = _compile_node(node.children[0], defined_names)
        loop = _compile_loop(node, defined_names)
        return lambda scope, out: loop(
            scope, out, items := get_items(scope, out), 0, len(items)
        )
    match kind, [_compile_node(child, defined_names) for child in node.children]:
        case "constant", []:
            return lambda scope, out: value
        case "name", [] if value in defined_names:
            return lambda scope, out: scope.get(value)
        case "text", []:
            return lambda scope, out: out.write(value)
        case "output", [expression]:
            return lambda scope, out: out.write(_as_text(expression(scope, out)))
        case "set", [expression]:
            defined_names.add(value)
            return lambda scope, out: scope.update({value: expression(scope, out)})
        case "if", [condition, then, otherwise]:
            return lambda scope, out: (then if condition(scope, out) else otherwise)(
                scope, out
            )
        case "and", [left, right]:
            return lambda scope, out: left(scope, out) and right(scope, out)
        case "or", [left, right]:
            return lambda scope, out: left(scope, out) or right(scope, out)
        case "apply", operands:
            operation = _get_operation(value)
            return lambda scope, out: operation(
                *[operand(scope, out) for operand in operands]
            )
        case "block", statements:
            return _compile_sequence(statements)
        case "generation", [body]:
            return _compile_generation_marker(body)
    raise TemplateError(f"{value} is not defined here")


def _compile_sequence(statements: list[Closure]) -> Closure:
    def run(scope: dict, out: RenderBuffer) -> None:
        for statement in statements:
            statement(scope, out)

    return run


def _compile_generation_marker(body: Closure) -> Closure:
    """Wrap ``body`` to record its output as one generation span, replacing any nested spans."""

    def run(scope: dict, out: RenderBuffer) -> None:
        start = out.length
        num_prior_spans = len(out.spans)
        body(scope, out)
        out.spans[num_prior_spans:] = [(start, out.length)]

    return run


def _compile_loop(node: Node, defined_names: set[str]) -> Callable:
    body = _compile_node(node.children[1], defined_names | {node.value, "loop"})

    def run(
        scope: dict, out: RenderBuffer, items: Sequence, offset: int, total: int
    ) -> None:
        for i, item in enumerate(items, offset):
            loop = dict(
                index0=i, index=i + 1, first=i == 0, last=i == total - 1, length=total
            )
            body({**scope, node.value: item, "loop": loop}, out)

    return run
