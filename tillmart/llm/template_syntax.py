"""Parser for the chat template language, a small sandboxed subset of Jinja.

    {{ expression }}   {# comment #}   {% set name = expression %}
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% for item in expression %} ... {% endfor %}
    {% generation %} text that the model is trained to generate {% endgeneration %}

Expressions support strings, integers, lists, ``true``, ``false``, ``none``, variables, ``a.b``,
``a[b]``, ``a | filter``, ``+ - % ~``, comparisons, ``in``, ``not``, ``and``, ``or`` and
``a if b else c``. A ``-`` inside a tag delimiter strips the adjacent whitespace. There are no
function calls, and ``a.b`` is always a key lookup, so a template can only access its input data.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Iterator
from typing import NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature that the sandbox does not support."""


class Node(NamedTuple):
    """An AST node with a kind, an optional name or value, and child nodes."""

    kind: str
    value: object = None
    children: tuple[Node, ...] = ()


_TAG_OPEN = re.compile(r"\{([{%#])(-?)")
_TOKEN = re.compile(
    r"""\s*(?: (?P<close> -[}%]\}\s* | [}%]\} )
             | (?P<literal> "(?:\\.|[^"\\\n])*" | '(?:\\.|[^'\\\n])*' | 0 | [1-9][0-9]* )
             | (?P<name> [A-Za-z][A-Za-z0-9_]* )
             | (?P<sign> [=!<>]= | [-+%~|.,=<>()\[\]] ) )""",
    re.VERBOSE,
)
_COMMENT_END = re.compile(r"-#\}\s*|#\}")
_KEYWORD_VALUES = {"true": True, "false": False, "none": None}

# Binary operators from lowest to highest precedence. The empty level is for unary ``not``.
_PRECEDENCE_LEVELS = [
    ops.split() for ops in ("or", "and", "", "== != < <= > >= in", "+ -", "~", "%")
]


def parse(source: str) -> Node:
    """Parse a template into an AST."""
    return _Parser(source).block()[0]


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    pos = 0
    while tag_open := _TAG_OPEN.search(source, pos):
        text = source[pos : tag_open.start()]
        yield "text", text.rstrip() if tag_open[2] else text
        pos = tag_open.end()
        if tag_open[1] == "#":
            if not (comment_end := _COMMENT_END.search(source, pos)):
                raise TemplateError("a comment is not closed")
            pos = comment_end.end()
            continue
        yield "sign", "{" + tag_open[1]
        while (token := _TOKEN.match(source, pos)) and token.lastgroup != "close":
            yield token.lastgroup, token[token.lastgroup]
            pos = token.end()
        if not token:
            raise TemplateError(f"cannot read the tag at character {tag_open.start()}")
        yield "sign", token["close"].strip().lstrip("-")
        pos = token.end()
    yield "text", source[pos:]
    yield "end", "the end of the template"


class _Parser:
    """Recursive descent parser for template tokens."""

    def __init__(self, source: str) -> None:
        self._ahead = list(_tokenize(source))[::-1]

    def block(self, *end_tags: str) -> tuple[Node, str | None]:
        """Parse statements up to one of ``end_tags``. Return the block and the matched tag name."""
        nodes, end_tag = [], None
        while not end_tag and self._ahead[-1][0] != "end":
            if self._accept("{{"):
                nodes.append(Node("output", None, (self._expression_until("}}"),)))
            elif not self._accept("{%"):
                nodes.append(Node("text", self._take("text")))
            elif not (end_tag := self._accept(*end_tags)):
                nodes.append(self._statement())
        if end_tags and not end_tag:
            raise TemplateError(f"{end_tags[-1]} is missing")
        return Node("block", None, tuple(nodes)), end_tag

    def _statement(self) -> Node:
        keyword = self._expect("if", "for", "set", "generation")
        if keyword == "if":
            return self._branches()
        if keyword == "generation":
            self._expect("%}")
            return Node("generation", None, (self._body("endgeneration"),))
        name = self._take("name")
        self._expect("=" if keyword == "set" else "in")
        value = self._expression_until("%}")
        return Node(
            keyword,
            name,
            (value,) if keyword == "set" else (value, self._body("endfor")),
        )

    def _branches(self) -> Node:
        condition = self._expression_until("%}")
        then, end_tag = self.block("elif", "else", "endif")
        if end_tag == "elif":
            return Node("if", None, (condition, then, self._branches()))
        self._expect("%}")
        otherwise = self._body("endif") if end_tag == "else" else Node("block")
        return Node("if", None, (condition, then, otherwise))

    def _body(self, end_tag: str) -> Node:
        body, _ = self.block(end_tag)
        self._expect("%}")
        return body

    def _expression_until(self, terminator: str) -> Node:
        node = self._expression()
        self._expect(terminator)
        return node

    def _expression(self) -> Node:
        node = self._binary(0)
        if self._accept("if"):
            return Node(
                "if", None, (self._expression_until("else"), node, self._expression())
            )
        return node

    def _binary(self, level: int) -> Node:
        if level == len(_PRECEDENCE_LEVELS):
            return self._with_suffixes(self._atom())
        if not _PRECEDENCE_LEVELS[level] and self._accept("not"):
            return Node("apply", "not", (self._binary(level),))
        node = self._binary(level + 1)
        if "in" in _PRECEDENCE_LEVELS[level] and self._accept("not"):
            membership_test = Node(
                "apply", self._expect("in"), (node, self._binary(level + 1))
            )
            return Node("apply", "not", (membership_test,))
        while op := self._accept(*_PRECEDENCE_LEVELS[level]):
            kind = op if op in ("and", "or") else "apply"
            node = Node(kind, op, (node, self._binary(level + 1)))
        return node

    def _with_suffixes(self, node: Node) -> Node:
        while op := self._accept(".", "[", "|"):
            if op == "|":
                node = Node("apply", f"|{self._take('name')}", (node,))
            elif op == ".":
                node = Node("apply", "[]", (node, Node("constant", self._take("name"))))
            else:
                node = Node("apply", "[]", (node, self._expression_until("]")))
        return node

    def _atom(self) -> Node:
        if self._accept("("):
            return self._expression_until(")")
        if self._accept("["):
            items = [self._expression()]
            while self._expect(",", "]") == ",":
                items.append(self._expression())
            return Node("apply", "list", tuple(items))
        if keyword := self._accept(*_KEYWORD_VALUES):
            return Node("constant", _KEYWORD_VALUES[keyword])
        if self._ahead[-1][0] == "literal":
            return Node("constant", ast.literal_eval(self._take("literal")))
        return Node("name", self._take("name"))

    def _accept(self, *expected: str) -> str | None:
        kind, text = self._ahead[-1]
        return (
            self._ahead.pop()[1]
            if kind in ("sign", "name") and text in expected
            else None
        )

    def _expect(self, *expected: str) -> str:
        if token := self._accept(*expected):
            return token
        raise TemplateError(
            f"expected {' or '.join(expected)}, found {self._ahead[-1][1]}"
        )

    def _take(self, kind: str) -> str:
        if self._ahead[-1][0] != kind:
            raise TemplateError(f"expected a {kind}, found {self._ahead[-1][1]}")
        return self._ahead.pop()[1]
