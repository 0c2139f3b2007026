"""Chat formatting with a small, sandboxed template language.

A template is parsed into a syntax tree, constant parts are folded, and the
tree is turned into nested Python functions.  Rendering yields the text and
the places of what the model is to learn, marked by ``generation`` blocks.

    {{ expression }}                       inserts a value
    {% for name in expression %} ... {% endfor %}
    {% if expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}

Expressions are names, fields (``turn.text``), strings, ``==``, ``!=``, ``~``
(joins strings) and the filters ``|escape``, ``|trim`` and ``|upper``.
Templates reach nothing but the values given to them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings that steer the model; inside turns they are escaped.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = (
    "{% for turn in turns %}{% if turn.role == 'assistant' %}"
    "<s>{% generation %}{{ turn.text|escape }}{% endgeneration %}</s>"
    "{% else %}[INST]{{ turn.role|escape }}<s>{{ turn.text|escape }}[/INST]{% endif %}{% endfor %}"
)

_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKENS = re.compile(r"\s*(?:'([^']*)'|([A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*)|(==|!=|~|\|))")


class TemplateError(ValueError):
    """A template that cannot be parsed."""


class Node(NamedTuple):
    """A part of the syntax tree: its kind and what belongs to it."""

    kind: str
    parts: tuple[Any, ...]


class Rendered(NamedTuple):
    """Formatted text and the (start, end) places, in code points, of its generated parts."""

    text: str
    generated: list[tuple[int, int]]


class _Output:
    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.generated: list[tuple[int, int]] = []

    def add(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def _parse_expression(source: str) -> Node:
    tokens, at = [], 0
    while source[at:].strip():
        found = _TOKENS.match(source, at)
        if not found:
            raise TemplateError(f"cannot read {source[at:].strip()!r}")
        tokens.append(found)
        at = found.end()

    def value() -> Node:
        if not tokens or tokens[0][3]:
            raise TemplateError(f"a value is missing in {source.strip()!r}")
        token = tokens.pop(0)
        node = Node("constant", (token[1],)) if token[1] is not None else Node("name", tuple(token[2].split(".")))
        while tokens and tokens[0][3] == "|":
            tokens.pop(0)
            name = tokens.pop(0)[2] if tokens else None
            if name not in ("escape", "trim", "upper"):
                raise TemplateError(f"unknown filter {name!r}")
            node = Node("filter", (name, node))
        return node

    def joined() -> Node:
        node = value()
        while tokens and tokens[0][3] == "~":
            tokens.pop(0)
            node = Node("join", (node, value()))
        return node

    node = joined()
    if tokens and tokens[0][3] in ("==", "!="):
        node = Node(tokens.pop(0)[3], (node, joined()))
    if tokens:
        raise TemplateError(f"{source.strip()!r} has parts left over")
    return node


def parse(source: str) -> Node:
    """Syntax tree of a template."""
    root: list[Node] = []
    blocks: list[tuple[str, Any, list[list[Node]]]] = [("", None, [root])]
    at = 0
    for tag in _TAGS.finditer(source):
        body = blocks[-1][2][-1]
        body.append(Node("constant", (source[at:tag.start()],)))
        at = tag.end()
        if tag[1] is not None:
            body.append(Node("value", (_parse_expression(tag[1]),)))
            continue
        word, _, rest = tag[2].strip().partition(" ")
        if word == "for":
            name, _, over = rest.partition(" in ")
            if not name.strip().isidentifier():
                raise TemplateError(f"cannot read {tag[0]!r}")
            blocks.append(("for", (name.strip(), _parse_expression(over)), [[]]))
        elif word == "if":
            blocks.append(("if", (_parse_expression(rest),), [[]]))
        elif word == "generation":
            blocks.append(("generation", (), [[]]))
        elif word == "else" and blocks[-1][0] == "if" and len(blocks[-1][2]) == 1:
            blocks[-1][2].append([])
        elif word == f"end{blocks[-1][0]}" and len(blocks) > 1:
            kind, head, bodies = blocks.pop()
            blocks[-1][2][-1].append(Node(kind, (*head, *[Node("block", tuple(b)) for b in bodies])))
        else:
            raise TemplateError(f"{tag[0]!r} does not belong here")
    if len(blocks) > 1:
        raise TemplateError(f"{blocks[-1][0]!r} is not closed")
    root.append(Node("constant", (source[at:],)))
    return Node("block", tuple(root))


def escape(text: str, controls: tuple[str, ...] = CONTROLS) -> str:
    r"""Break control strings in a text: ``\.`` goes after their first character, and ``\`` is doubled."""
    found = re.compile("|".join(f"(?={re.escape(c)})" for c in controls) or "(?!)")
    starts = {m.start() for m in found.finditer(text)}
    return "".join(("\\\\" if c == "\\" else c) + ("\\." if i in starts else "") for i, c in enumerate(text)) if (
        starts or "\\" in text) else text


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\([\\.])", lambda m: "\\" if m[1] == "\\" else "", text)


class Template:
    """A compiled template; ``render`` takes the values that it may use."""

    def __init__(self, source: str = TEMPLATE, controls: tuple[str, ...] = CONTROLS) -> None:
        self._filters: dict[str, Callable[[str], str]] = {
            "escape": lambda text: escape(text, controls), "trim": str.strip, "upper": str.upper}
        self.tree = self.fold(parse(source))
        self._write = self._writer(self.tree)

    def fold(self, node: Node) -> Node:
        """The same tree with constant expressions worked out, dead branches cut and constant texts merged."""
        if node.kind in ("constant", "name"):
            return node
        parts = tuple(self.fold(p) if isinstance(p, Node) else p for p in node.parts)
        node = Node(node.kind, parts)
        if node.kind in ("filter", "join", "==", "!=") and all(p.kind == "constant" for p in parts if isinstance(p, Node)):
            return Node("constant", (self._reader(node)({}),))
        if node.kind == "value" and parts[0].kind == "constant":
            return Node("constant", (_text(parts[0].parts[0]),))
        if node.kind == "if" and parts[0].kind == "constant":
            return parts[1] if parts[0].parts[0] else parts[2] if len(parts) > 2 else Node("block", ())
        if node.kind == "block":
            merged: list[Node] = []
            for part in (p for q in parts for p in (q.parts if q.kind == "block" else (q,))):
                if part.kind == "constant" and merged and merged[-1].kind == "constant":
                    merged[-1] = Node("constant", (merged[-1].parts[0] + part.parts[0],))
                elif part != Node("constant", ("",)):
                    merged.append(part)
            return Node("block", tuple(merged))
        return node

    def _reader(self, node: Node) -> Callable[[dict], Any]:
        """Function that works out an expression."""
        if node.kind == "constant":
            return lambda values: node.parts[0]
        if node.kind == "name":
            first, *fields = node.parts

            def look_up(values: dict) -> Any:
                found = values.get(first)
                for field in fields:
                    found = found.get(field) if isinstance(found, dict) else None
                return found

            return look_up
        if node.kind == "filter":
            apply, inner = self._filters[node.parts[0]], self._reader(node.parts[1])
            return lambda values: apply(_text(inner(values)))
        left, right = map(self._reader, node.parts)
        return {
            "join": lambda values: _text(left(values)) + _text(right(values)),
            "==": lambda values: left(values) == right(values),
            "!=": lambda values: left(values) != right(values),
        }[node.kind]

    def _writer(self, node: Node) -> Callable[[dict, _Output], None]:
        """Function that renders a part of the template."""
        if node.kind == "constant":
            return lambda values, out: out.add(node.parts[0])
        if node.kind == "value":
            read = self._reader(node.parts[0])
            return lambda values, out: out.add(_text(read(values)))
        if node.kind == "block":
            writers = [self._writer(p) for p in node.parts]

            def write_all(values: dict, out: _Output) -> None:
                for write in writers:
                    write(values, out)

            return write_all
        if node.kind == "for":
            name, over, body = node.parts[0], self._reader(node.parts[1]), self._writer(node.parts[2])

            def repeat(values: dict, out: _Output) -> None:
                for item in over(values) or ():
                    body({**values, name: item}, out)

            return repeat
        if node.kind == "if":
            test, then = self._reader(node.parts[0]), self._writer(node.parts[1])
            other = self._writer(node.parts[2]) if len(node.parts) > 2 else lambda values, out: None
            return lambda values, out: (then if test(values) else other)(values, out)
        body = self._writer(node.parts[0])

        def mark(values: dict, out: _Output) -> None:
            start = out.length
            body(values, out)
            out.generated.append((start, out.length))

        return mark

    def render(self, **values: Any) -> Rendered:
        """Text and generated places for the given values; missing and null ones are empty."""
        out = _Output()
        self._write(values, out)
        return Rendered("".join(out.pieces), out.generated)


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of the turns in a text that ``TEMPLATE`` has formatted."""
    found = re.finditer(r"\[INST\](.*?)<s>(.*?)\[/INST\]|<s>(.*?)</s>", formatted, re.DOTALL)
    return [("assistant", unescape(m[3])) if m[3] is not None else (unescape(m[1]), unescape(m[2])) for m in found]


def format_conversations(conversations: DataFrame, source: str = TEMPLATE, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """(conv_id, formatted, generated) with a row for each conversation.

    Turns are ordered by ``turn`` (null first), then role and text; repeated
    rows are repeated turns, and null roles and texts are empty.
    ``generated`` holds the (start, end) places, in code points, of what the
    model is to learn.  Rows without a ``conv_id`` form one conversation.
    """
    template = Template(source, controls)

    @F.udf("formatted string, generated array<struct<start long, end long>>")
    def render(turns):
        return template.render(turns=[{"role": t["role"] or "", "text": t["text"] or ""} for t in turns])

    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return turns.select("conv_id", render("turns").alias("chat")).select("conv_id", "chat.*")
