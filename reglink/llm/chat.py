"""Conversations formatted by compiled chat templates, with a mask of generated text.

A template is text with ``{{ expression }}`` and the blocks ``for``, ``if``/``elif``/``else``
and ``generation``. It is parsed into a syntax tree, constant parts are folded, and the rest
becomes Python closures. Expressions can read names and fields, compare, join, test and apply
the listed filters. They cannot call anything or reach Python attributes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks each turn. Texts and roles are escaped, so they cannot hold a mark of their own.
TURNS = (
    "{% for turn in turns %}<|turn {{ turn.role | escape }}|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|end|>\n{% endfor %}"
)


def escape(text: str) -> str:
    """Text in which no control string begins or ends; ``unescape`` gives it back."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|").replace("|>", "|\\>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}

Scope = dict[str, Any]
Value = Callable[[Scope], Any]
#: Yields pieces of text and whether each was generated.
Body = Callable[[Scope, bool], Iterator[tuple[str, bool]]]

_PARTS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKENS = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[().+|]))")
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """A template that is not well formed."""


class _Expression:
    """Recursive descent over one expression; nodes are tuples headed by their kind."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.strip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"unexpected {source[at:at + 10]!r}")
            self.tokens.append((found.lastindex, found[found.lastindex]))
            at = found.end()
        self.tokens.append((0, ""))

    def take(self, *texts: str) -> str:
        kind, text = self.tokens[0]
        if kind in (3, 4) and text in texts:
            self.tokens.pop(0)
            return text
        return ""

    def whole(self) -> tuple:
        tree = self.either()
        if self.tokens[0][0]:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return tree

    def either(self) -> tuple:
        tree = self.both()
        while self.take("or"):
            tree = ("or", tree, self.both())
        return tree

    def both(self) -> tuple:
        tree = self.negated()
        while self.take("and"):
            tree = ("and", tree, self.negated())
        return tree

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        tree = self.joined()
        sign = self.take("==", "!=")
        return (sign, tree, self.joined()) if sign else tree

    def joined(self) -> tuple:
        tree = self.filtered()
        while self.take("+"):
            tree = ("+", tree, self.filtered())
        return tree

    def filtered(self) -> tuple:
        tree = self.single()
        while True:
            if self.take("|"):
                kind, name = self.tokens.pop(0)
                if kind != 3 or name not in FILTERS:
                    raise TemplateError(f"no filter {name!r}")
                tree = ("filter", name, tree)
            elif self.take("."):
                kind, name = self.tokens.pop(0)
                if kind != 3:
                    raise TemplateError("a field name must follow a dot")
                tree = ("field", name, tree)
            else:
                return tree

    def single(self) -> tuple:
        kind, text = self.tokens.pop(0)
        if kind == 1:
            return ("constant", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S))
        if kind == 2:
            return ("constant", int(text))
        if kind == 3:
            return ("name", text)
        if text == "(":
            tree = self.either()
            if self.take(")"):
                return tree
        raise TemplateError(f"unexpected {text!r}")


_BINARY = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: text_of(a) + text_of(b),
    "and": lambda a, b: a and b, "or": lambda a, b: a or b,
}


def text_of(value: Any) -> str:
    return "" if value is None else str(value)


def fold(tree: tuple) -> tuple:
    """The tree with every part computed that depends on constants only."""
    kind, *parts = tree
    if kind in ("constant", "name"):
        return tree
    parts = [fold(p) if isinstance(p, tuple) else p for p in parts]
    tree = (kind, *parts)
    if kind != "field" and all(p[0] == "constant" for p in parts if isinstance(p, tuple)):
        return ("constant", value_of(tree)({}))
    return tree


def value_of(tree: tuple) -> Value:
    """The closure that computes an expression. Unknown names and fields are null."""
    kind, *parts = tree
    if kind == "constant":
        return lambda scope: parts[0]
    if kind == "name":
        return lambda scope: scope.get(parts[0])
    if kind == "not":
        inner = value_of(parts[0])
        return lambda scope: not inner(scope)
    if kind == "filter":
        change, inner = FILTERS[parts[0]], value_of(parts[1])
        return lambda scope: change(text_of(inner(scope)))
    if kind == "field":
        name, inner = parts[0], value_of(parts[1])
        return lambda scope: found.get(name) if isinstance(found := inner(scope), dict) else None
    join, left, right = _BINARY[kind], value_of(parts[0]), value_of(parts[1])
    return lambda scope: join(left(scope), right(scope))


def _text(value: Value) -> Body:
    def body(scope: Scope, generated: bool) -> Iterator[tuple[str, bool]]:
        yield text_of(value(scope)), generated
    return body


def _loop(name: str, items: Value, inner: Body) -> Body:
    def body(scope: Scope, generated: bool) -> Iterator[tuple[str, bool]]:
        found = items(scope) or []
        for i, item in enumerate(found):
            place = {"index": i + 1, "first": i == 0, "last": i == len(found) - 1}
            yield from inner({**scope, name: item, "loop": place}, generated)
    return body


def _choice(cases: list[tuple[Value, Body]]) -> Body:
    def body(scope: Scope, generated: bool) -> Iterator[tuple[str, bool]]:
        for test, inner in cases:
            if test(scope):
                yield from inner(scope, generated)
                return
    return body


def _sequence(bodies: list[Body]) -> Body:
    def body(scope: Scope, generated: bool) -> Iterator[tuple[str, bool]]:
        for inner in bodies:
            yield from inner(scope, generated)
    return body


def compile_template(source: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of keyword values that gives the text and the ranges that were generated."""
    parts, at = [], 0
    for found in _PARTS.finditer(source):
        parts.append(("text", source[at : found.start()]))
        parts.append(("value", found[1]) if found[1] is not None else ("block", found[2].strip()))
        at = found.end()
    parts.append(("text", source[at:]))
    parts.reverse()

    def parse(*closing: str) -> tuple[Body, str]:
        bodies: list[Body] = []
        constant = ""

        def settle() -> None:
            nonlocal constant
            if constant:
                bodies.append(_text(value_of(("constant", constant))))
            constant = ""

        while parts:
            kind, text = parts.pop()
            if kind == "text":
                constant += text
                continue
            if kind == "value":
                tree = fold(_Expression(text).whole())
                if tree[0] == "constant":
                    constant += text_of(tree[1])
                else:
                    settle()
                    bodies.append(_text(value_of(tree)))
                continue
            settle()
            word = text.split(None, 1)[0] if text else ""
            if word in closing:
                return _sequence(bodies), text
            if word == "for" and (loop := re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", text, re.S)):
                bodies.append(_loop(loop[1], value_of(fold(_Expression(loop[2]).whole())), parse("endfor")[0]))
            elif word == "if":
                cases, test = [], text[2:]
                while True:
                    inner, end = parse("elif", "else", "endif")
                    cases.append((value_of(fold(_Expression(test).whole())), inner))
                    if not end.startswith("elif"):
                        break
                    test = end[4:]
                if end == "else":
                    cases.append((lambda scope: True, parse("endif")[0]))
                bodies.append(_choice(cases))
            elif word == "generation":
                inner = parse("endgeneration")[0]
                bodies.append(lambda scope, generated, inner=inner: inner(scope, True))
            else:
                raise TemplateError(f"unexpected block {text!r}")
        if closing:
            raise TemplateError(f"{closing[-1]} is missing")
        settle()
        return _sequence(bodies), ""

    body = parse()[0]

    def render(**values: Any) -> tuple[str, list[tuple[int, int]]]:
        out, ranges, at = [], [], 0
        for text, generated in body(values, False):
            if generated and text:
                ranges.append((at, at + len(text)))
            out.append(text)
            at += len(text)
        return "".join(out), ranges

    return render


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_ranges``.

    ``turns`` has ``conv_id, turn, role, text``. Turns are taken in order of ``turn``; ties and
    repeated rows follow each other by role and text. Null roles and texts are empty. Turns
    without a ``conv_id`` form one conversation. The ranges count characters of ``formatted``
    and hold what the template marks as generated.
    """
    compile_template(template)
    ordered = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for found in _conversations(batches):
            rows = [(conv, *render(turns=said)) for conv, said in found]
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], pa.int64()),
                pa.array([r[1] for r in rows], pa.string()),
                pa.array([[{"begin": a, "end": b} for a, b in r[2]] for r in rows], pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))),
            ], names=["conv_id", "formatted", "loss_ranges"])

    return ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        write, "conv_id bigint, formatted string, loss_ranges array<struct<begin:int,end:int>>"
    )


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int | None, list[dict]]]]:
    """Whole conversations of sorted turns, some thousand turns at a time."""
    done: list[tuple[int | None, list[dict]]] = []
    for batch in batches:
        convs, _, roles, texts = (c.to_pylist() for c in batch.columns)
        for conv, role, text in zip(convs, roles, texts, strict=True):
            if not done or done[-1][0] != conv:
                done.append((conv, []))
            done[-1][1].append({"role": role, "text": text})
        if len(done) > 1:
            yield done[:-1]
            done = done[-1:]
    if done:
        yield done


_TURN = re.compile(r"<\|turn (.*?)\|>(.*?)<\|end\|>\n", re.S)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What the turn marks and loss ranges of ``format_conversations`` say, unescaped again.

    Adds ``turns`` (role and text of each) and ``loss_text`` (all text under the loss ranges).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ranges = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            turns = [[{"role": unescape(r), "text": unescape(t)} for r, t in _TURN.findall(x)] for x in texts]
            loss = ["".join(unescape(x[r["begin"] : r["end"]]) for r in own) for x, own in zip(texts, ranges, strict=True)]
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), pa.array(loss, pa.string()),
            ], names=["conv_id", "formatted", "loss_ranges", "turns", "loss_text"])

    return formatted.select("conv_id", "formatted", "loss_ranges").mapInArrow(
        read,
        "conv_id bigint, formatted string, loss_ranges array<struct<begin:int,end:int>>, "
        "turns array<struct<role:string,text:string>>, loss_text string",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and loss text, read back from its formatted text."""
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read_conversations(format_conversations(turns)).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
