"""A chat template compiler: parses source into a constant-folded AST and compiles it to closures.

The syntax resembles Jinja::

    {{ expression }}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}     exactly once, at the top level
    {% generation %} ... {% endgeneration %}            marks the text that the loss is computed on

A ``-`` just inside a tag delimiter strips the adjacent whitespace. Expressions use Python syntax,
limited to literals, constants, :data:`TURN_FIELDS`, comparisons, ``and``, ``or``, ``not``, ``+``,
``%``, ``x if c else y`` and the functions ``trim``, ``upper`` and ``lower``. Nothing else compiles
and nothing is passed to ``eval``, so a template cannot access Python objects or run indefinitely.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

TURN_FIELDS = (
    "message.role",
    "message.content",
    "loop.index0",
    "loop.first",
    "loop.last",
)

type Turn = Mapping[str, object]
type Renderer = Callable[[Turn, RenderBuffer], None]
# Literal text is an ``ast.Constant``.
type Node = ast.expr | BlockNode

_TAG_PATTERN = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_FUNCTIONS = {"trim": str.strip, "upper": str.upper, "lower": str.lower}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Mod: lambda a, b: operator.index(a) % b,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda a, b: a in b,
    ast.NotIn: lambda a, b: a not in b,
    ast.And: lambda *values: next((x for x in values if not x), values[-1]),
    ast.Or: lambda *values: next((x for x in values if x), values[-1]),
}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses unsupported syntax."""


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the code point spans of its generation blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


@dataclass(frozen=True)
class BlockNode:
    """An ``if``, ``for`` or ``generation`` block and its child nodes."""

    kind: str
    body: list[Node]
    test: ast.expr | None = None
    otherwise: list[Node] = field(default_factory=list)


@dataclass(frozen=True)
class CompiledTemplate:
    """Renderers for the text before the message loop, a single turn, and the text after the loop."""

    opening: Renderer
    turn: Renderer
    closing: Renderer


def compile_template(source: str, **constants: str | int | bool) -> CompiledTemplate:
    nodes = parse(source, constants)
    loop_indices = [
        i
        for i, node in enumerate(nodes)
        if isinstance(node, BlockNode) and node.kind == "for"
    ]
    if len(loop_indices) != 1:
        raise TemplateError(
            "a template needs exactly one loop over messages, at the top level"
        )
    return CompiledTemplate(
        opening=_compile_renderer(nodes[: loop_indices[0]], fields=()),
        turn=_compile_renderer(nodes[loop_indices[0]].body, TURN_FIELDS),
        closing=_compile_renderer(nodes[loop_indices[0] + 1 :], fields=()),
    )


def parse(source: str, constants: Mapping[str, object]) -> list[Node]:
    """Parse a template into an AST, folding constants, pruning dead branches and merging text."""
    tokens = _tokenize(source)

    def parse_expression(text: str) -> ast.expr:
        try:
            return _ConstantFolder(constants).visit(
                ast.parse(f"({text})", mode="eval").body
            )
        except (SyntaxError, TypeError, ZeroDivisionError) as error:
            raise TemplateError(f"cannot compile {text!r}: {error}") from error

    def parse_until(*end_tags: str) -> tuple[list[Node], str, str]:
        nodes = []
        for keyword, rest in tokens:
            match keyword:
                case _ if keyword in end_tags:
                    return _merge_text_nodes(nodes), keyword, rest
                case "<text>":
                    nodes.append(ast.Constant(rest))
                case "<output>":
                    nodes.append(parse_expression(rest))
                case "if":
                    nodes += parse_if(parse_expression(rest))
                case "for" if rest.split() == ["message", "in", "messages"]:
                    nodes.append(BlockNode(keyword, parse_until("endfor")[0]))
                case "generation":
                    nodes.append(BlockNode(keyword, parse_until("endgeneration")[0]))
                case _:
                    break
        raise TemplateError(f"expected {' or '.join(end_tags)}, not {keyword} {rest}")

    def parse_if(test: ast.expr) -> list[Node]:
        body, end_tag, rest = parse_until("elif", "else", "endif")
        else_body = []
        if end_tag != "endif":
            else_body = (
                parse_if(parse_expression(rest))
                if end_tag == "elif"
                else parse_until("endif")[0]
            )
        if isinstance(test, ast.Constant):
            return body if test.value else else_body
        return [BlockNode("if", body, test, else_body)]

    return parse_until("<end>")[0]


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    parts = ["", *_TAG_PATTERN.split(source), ""]
    for previous_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if "{{" in text or "{%" in text:
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        yield "<text>", text.rstrip() if tag[2:3] == "-" else text
        tag_content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "<output>", tag_content
        elif tag:
            yield re.fullmatch(r"(\w*)\s*(.*)", tag_content, re.DOTALL).groups()
    yield "<end>", ""


def _merge_text_nodes(nodes: list[Node]) -> list[Node]:
    merged = []
    for node in nodes:
        if not isinstance(node, ast.Constant):
            merged.append(node)
        elif merged and isinstance(merged[-1], ast.Constant):
            merged[-1] = ast.Constant(f"{merged[-1].value}{node.value}")
        elif node.value != "":
            merged.append(node)
    return merged


def _resolve_operation(node: ast.expr) -> tuple[Callable, list[ast.expr]]:
    """Return an expression's function and operands. This is the allowlist of operations."""
    match node:
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in _OPERATORS
        ):
            return _OPERATORS[type(op)], [left, right]
        case ast.BoolOp(op, values):
            return _OPERATORS[type(op)], values
        case ast.UnaryOp(ast.Not(), value):
            return operator.not_, [value]
        case ast.IfExp(test, if_true, if_false):
            return lambda condition, a, b: a if condition else b, [
                test,
                if_true,
                if_false,
            ]
        case ast.Call(ast.Name(name), [value], []) if name in _FUNCTIONS:
            return _FUNCTIONS[name], [value]
        case ast.Tuple(values) | ast.List(values):
            return lambda *items: items, values
    raise TemplateError(f"{ast.unparse(node)} is not allowed here")


@dataclass
class _ConstantFolder(ast.NodeTransformer):
    """Folds constant expressions and flattens each turn field access into a single dotted name."""

    constants: Mapping[str, object]

    def visit(self, node: ast.AST) -> ast.AST:
        match node:
            case ast.Name(name) if name in self.constants:
                return ast.Constant(self.constants[name])
            case ast.Attribute(ast.Name(base), attr) | ast.Subscript(
                ast.Name(base), ast.Constant(attr)
            ):
                return ast.Name(f"{base}.{attr}")
            case ast.expr() if not isinstance(node, ast.Name | ast.Constant):
                function, operands = _resolve_operation(self.generic_visit(node))
                if all(isinstance(operand, ast.Constant) for operand in operands):
                    return ast.Constant(
                        function(*(operand.value for operand in operands))
                    )
        return node


def _compile_evaluator(
    node: ast.expr, fields: tuple[str, ...]
) -> Callable[[Turn], object]:
    match node:
        case ast.Constant(value):
            return lambda turn: value
        case ast.Name(name) if name in fields:
            return operator.itemgetter(name)
    function, operands = _resolve_operation(node)
    evaluators = [_compile_evaluator(operand, fields) for operand in operands]
    return lambda turn: function(*[evaluate(turn) for evaluate in evaluators])


def _compile_renderer(
    nodes: list[Node], fields: tuple[str, ...], is_generated: bool = False
) -> Renderer:
    def compile_node(node: Node) -> Renderer:
        if not isinstance(node, BlockNode):
            evaluate = _compile_evaluator(node, fields)
            return lambda turn, output: output.write(str(evaluate(turn)))
        if node.kind == "if":
            condition = _compile_evaluator(node.test, fields)
            render_if, render_else = (
                _compile_renderer(x, fields, is_generated)
                for x in (node.body, node.otherwise)
            )
            return lambda turn, output: (render_if if condition(turn) else render_else)(
                turn, output
            )
        if node.kind == "for" or is_generated:
            raise TemplateError(f"a {node.kind} block cannot be nested")
        render_body = _compile_renderer(node.body, fields, is_generated=True)

        def render_generation(turn: Turn, output: RenderBuffer) -> None:
            start = output.length
            render_body(turn, output)
            output.generated.append((start, output.length))

        return render_generation

    renderers = [compile_node(node) for node in nodes]

    def render(turn: Turn, output: RenderBuffer) -> None:
        for renderer in renderers:
            renderer(turn, output)

    return render
