"""Conversations formatted by compiled templates, with the generated parts marked for training."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns between control strings; only what the assistant says is generated.
CHAT_TEMPLATE = """\
{% for message in messages %}<|im_start|>{{ message.role | line }}
{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}\
{% else %}{{ message.text | escape }}{% endif %}<|im_end|>
{% endfor %}"""
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings: each ``<|`` gets a backslash inside, and one more where it has some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def line(text: str) -> str:
    """``text`` escaped onto one line."""
    return escape(text).replace("%", "%25").replace("\n", "%0A")


def unline(text: str) -> str:
    """Undoes ``line``."""
    return unescape(text.replace("%0A", "\n").replace("%25", "%"))


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "line": line, "trim": str.strip, "upper": str.upper, "lower": str.lower}

# ---- syntax tree -------------------------------------------------------------------------------


@dataclass(frozen=True)
class Const:
    value: Any


@dataclass(frozen=True)
class Name:
    path: tuple[str, ...]


@dataclass(frozen=True)
class Apply:
    """An operator or a filter with its operands."""

    op: str
    args: tuple


@dataclass(frozen=True)
class Show:
    value: Any


@dataclass(frozen=True)
class Choice:
    test: Any
    then: tuple
    other: tuple


@dataclass(frozen=True)
class Loop:
    name: str
    items: Any
    body: tuple


@dataclass(frozen=True)
class Generated:
    body: tuple


OPERATORS: dict[str, Callable[..., Any]] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b,
    "not": lambda a: not a,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
}
LEVELS = (("or",), ("and",), ("==", "!="), ("+",))
PARTS = re.compile(r"\{%(.*?)%\}|\{\{(.*?)\}\}", re.DOTALL)
WORDS = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|(\d+)|([A-Za-z_]\w*(?:\.[A-Za-z]\w*)*)|(==|!=|[+|()]))""")


class TemplateError(ValueError):
    """A template uses something outside the language."""


class Parser:
    """Recursive descent over a template: text, ``{{ value }}``, ``for``, ``if``/``elif``/``else`` and ``generation``.

    Values are strings, numbers, dotted names, comparisons, ``and``/``or``/``not``,
    ``+`` and filters.  There are no calls and no access to Python objects.
    """

    def __init__(self, source: str):
        self.parts: list[tuple[str, str]] = []
        at = 0
        for m in PARTS.finditer(source):
            self.parts += [("text", source[at : m.start()]), ("tag", m[1].strip()) if m[1] is not None else ("show", m[2])]
            at = m.end()
        self.parts.append(("text", source[at:]))
        self.at = 0

    def body(self, *ends: str) -> tuple[tuple, str]:
        """Nodes up to a tag that starts with one of ``ends``, and that tag."""
        nodes: list = []
        while self.at < len(self.parts):
            kind, content = self.parts[self.at]
            self.at += 1
            if kind == "text":
                nodes.append(Show(Const(content)))
            elif kind == "show":
                nodes.append(Show(self.value(content)))
            elif content.split(" ")[0] in ends:
                return tuple(nodes), content
            else:
                nodes.append(self.tag(content))
        if ends:
            raise TemplateError(f"{' or '.join(ends)} is missing")
        return tuple(nodes), ""

    def tag(self, content: str) -> Any:
        word, _, rest = content.partition(" ")
        if word == "if":
            then, end = self.body("elif", "else", "endif")
            if end.startswith("elif"):
                return Choice(self.value(rest), then, (self.tag(end[2:]),))
            return Choice(self.value(rest), then, self.body("endif")[0] if end == "else" else ())
        if word == "for" and (m := re.fullmatch(r"([A-Za-z]\w*) in (.+)", rest)):
            return Loop(m[1], self.value(m[2]), self.body("endfor")[0])
        if content == "generation":
            return Generated(self.body("endgeneration")[0])
        raise TemplateError(f"unknown tag: {content}")

    def value(self, source: str) -> Any:
        words, at = [], 0
        while source[at:].strip():
            if not (m := WORDS.match(source, at)):
                raise TemplateError(f"not a value: {source.strip()}")
            words.append(m)
            at = m.end()
        node, rest = self.level(words, 0)
        if rest:
            raise TemplateError(f"not a value: {source.strip()}")
        return node

    def level(self, words: list, depth: int) -> tuple[Any, list]:
        if depth == len(LEVELS):
            return self.filtered(words)
        node, words = self.level(words, depth + 1)
        while words and (op := words[0][3] or words[0][4]) in LEVELS[depth]:
            right, words = self.level(words[1:], depth + 1)
            node = Apply(op, (node, right))
        return node, words

    def filtered(self, words: list) -> tuple[Any, list]:
        node, words = self.atom(words)
        while len(words) > 1 and words[0][4] == "|":
            if words[1][3] not in FILTERS:
                raise TemplateError(f"unknown filter: {words[1][0].strip()}")
            node, words = Apply(words[1][3], (node,)), words[2:]
        return node, words

    def atom(self, words: list) -> tuple[Any, list]:
        if not words:
            raise TemplateError("a value is missing")
        text, number, name, sign = words[0].groups()
        if text is not None:
            return Const(text[1:-1]), words[1:]
        if number is not None:
            return Const(int(number)), words[1:]
        if name == "not":
            node, words = self.level(words[1:], 2)
            return Apply("not", (node,)), words
        if name is not None:
            return Name(tuple(name.split("."))), words[1:]
        if sign == "(":
            node, words = self.level(words[1:], 0)
            if words and words[0][4] == ")":
                return node, words[1:]
        raise TemplateError(f"not a value: {words[0][0].strip()}")


# ---- folding and compiling ---------------------------------------------------------------------


def fold(node: Any) -> Any:
    """``node`` with constant values computed."""
    if isinstance(node, Apply):
        args = tuple(map(fold, node.args))
        if all(isinstance(a, Const) for a in args):
            return Const((OPERATORS.get(node.op) or FILTERS[node.op])(*(a.value for a in args)))
        return Apply(node.op, args)
    return node


def fold_body(body: tuple) -> tuple:
    """``body`` with constants folded, decided choices replaced by their branch and neighbouring text joined."""
    out: list = []
    for node in body:
        if isinstance(node, Choice):
            test = fold(node.test)
            then, other = fold_body(node.then), fold_body(node.other)
            new = (then if test.value else other) if isinstance(test, Const) else (Choice(test, then, other),)
        elif isinstance(node, Loop):
            new = (Loop(node.name, fold(node.items), fold_body(node.body)),)
        elif isinstance(node, Generated):
            new = (Generated(fold_body(node.body)),)
        else:
            new = (Show(fold(node.value)),)
        for x in new:
            if isinstance(x, Show) and isinstance(x.value, Const):
                if x.value.value == "":
                    continue
                if out and isinstance(out[-1], Show) and isinstance(out[-1].value, Const):
                    x = Show(Const(str(out.pop().value.value) + str(x.value.value)))
            out.append(x)
    return tuple(out)


@dataclass
class Rendered:
    """Formatted text and the code-point spans of its generated parts."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def put(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.parts)


def value_closure(node: Any) -> Callable[[dict], Any]:
    """A Python function of the variables for a value."""
    if isinstance(node, Const):
        return lambda env, x=node.value: x
    if isinstance(node, Name):

        def look(env: dict, path: tuple[str, ...] = node.path) -> Any:
            for key in path:
                env = env.get(key, "") if isinstance(env, dict) else ""
            return env

        return look
    args = [value_closure(a) for a in node.args]
    run = OPERATORS.get(node.op) or FILTERS[node.op]
    if len(args) == 1:
        return lambda env, a=args[0]: run(a(env))
    return lambda env, a=args[0], b=args[1]: run(a(env), b(env))


def body_closure(body: tuple) -> Callable[[dict, Rendered], None]:
    """A Python function that renders ``body``."""
    steps = [_step(node) for node in body]

    def run(env: dict, out: Rendered) -> None:
        for step in steps:
            step(env, out)

    return run


def _step(node: Any) -> Callable[[dict, Rendered], None]:
    if isinstance(node, Show):
        value = value_closure(node.value)
        return lambda env, out: out.put(str(value(env)))
    if isinstance(node, Choice):
        test, then, other = value_closure(node.test), body_closure(node.then), body_closure(node.other)
        return lambda env, out: (then if test(env) else other)(env, out)
    body = body_closure(node.body)
    if isinstance(node, Loop):
        items = value_closure(node.items)

        def loop(env: dict, out: Rendered) -> None:
            for item in items(env) or ():
                body(env | {node.name: item}, out)

        return loop

    def generated(env: dict, out: Rendered) -> None:
        start = out.length
        body(env, out)
        out.spans.append((start, out.length))

    return generated


def compile_template(source: str) -> Callable[[list[dict]], Rendered]:
    """A function that renders a list of messages (``role`` and ``text``) by a template."""
    run = body_closure(fold_body(Parser(source).body()[0]))

    def render(messages: list[dict]) -> Rendered:
        run({"messages": messages}, out := Rendered())
        return out

    return render


# ---- tables of conversations -------------------------------------------------------------------


def formatted_conversations(rows: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """``(conv_id, formatted, spans)``: one row per conversation of ``rows (conv_id, turn, role, text)``.

    Turns stand in order of ``turn``; equal turns by role, then text; repeated
    rows are repeated turns.  Null roles and texts are empty.  ``spans`` lists
    the generated parts as ``(start, end)`` code points of ``formatted``.
    Conversations are brought together by a sort and rendered as a stream, so a
    task holds one of them at a time.
    """
    compile_template(template)  # a faulty template fails here, not on the executors

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        turns = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        done: list[tuple] = []
        size = 0
        for conv, own in groupby(turns, key=lambda row: row[0]):
            result = render([{"role": role or "", "text": text or ""} for _, role, text in own])
            done.append((conv, result.text, [{"start": a, "end": b} for a, b in result.spans]))
            size += result.length
            if size > 1_000_000:
                yield _batch(done)
                done, size = [], 0
        if done:
            yield _batch(done)

    ordered = (
        rows.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )
    return ordered.mapInArrow(run, "conv_id long, formatted string, spans array<struct<start: int, end: int>>")


def _batch(done: list[tuple]) -> pa.RecordBatch:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    types = {"conv_id": pa.int64(), "formatted": pa.string(), "spans": pa.list_(span)}
    columns = [pa.array(c, t) for c, t in zip(zip(*done, strict=True), types.values(), strict=True)]
    return pa.RecordBatch.from_arrays(columns, list(types))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a formatted conversation says, read back from its text and spans alone.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text
    and line feed of each turn), ``loss_chars`` and ``loss_sha256`` (all
    generated text, unescaped) and ``formatted_chars``.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(text: str) -> str:
        return sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for conv, text, spans in zip(*(c.to_pylist() for c in b.columns), strict=True):
                turns = [(unline(role), unescape(said)) for role, said in TURN.findall(text)]
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                said = "".join(f"{role}\n{x}\n" for role, x in turns)
                rows.append((conv, len(turns), digest(said), len(loss), digest(loss), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return formatted.select("conv_id", "formatted", "spans").mapInArrow(run, schema)
