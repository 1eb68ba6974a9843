"""Chat records of mixed layouts as formatted training text with a loss mask.

Records arrive as JSON in whatever layout their source uses: a prompt with its
response, an instruction with an input, or lists of messages under several
names.  The set of a record's nested field paths identifies its layout; a hash
of it, the fingerprint, selects a declarative mapping to canonical turns of role
and text.  Records with an unknown fingerprint are set aside with their paths,
so that a mapping can be added.

The template encloses every turn in control strings.  Where a role or text
spells a control string itself, a backslash is put behind its first character
(one more, if there are some), which reading back removes.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import map_rows

START, BREAK, END = "<|start|>", "<|text|>", "<|end|>"
#: Strings that tokenizers and other templates treat as control strings; escaped in texts like the template's own.
CONTROLS = (START, BREAK, END, "<s>", "</s>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "[INST]", "[/INST]")

_TAILS = {first: "|".join(re.escape(c[1:]) for c in CONTROLS if c[0] == first) for first in sorted({c[0] for c in CONTROLS})}
_CONTROL = "|".join(rf"{re.escape(first)}(?=\\*(?:{tails}))" for first, tails in _TAILS.items())
_ESCAPED = re.compile(_CONTROL.replace(r"(?=\\*", r"\\(?=\\*"))
_CONTROL = re.compile(_CONTROL)

Turn = tuple[str, str]


@dataclass(frozen=True)
class Layout:
    """How to read the turns of records with exactly these field paths.

    Either ``each`` names a list of messages whose fields ``role`` and ``text``
    are read, or ``fields`` lists the role and path of every turn; several
    paths of one turn are joined by a blank line, without those that are empty.
    """

    paths: tuple[str, ...]
    each: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def turns(self, record: dict) -> list[Turn]:
        if self.each:
            names = dict(self.roles)
            return [(names.get(role := m.get(self.role) or "", role), m.get(self.text) or "") for m in record[self.each]]
        return [(role, "\n\n".join(record[p] for p in paths if record.get(p))) for role, paths in self.fields]


LAYOUTS = (
    Layout(("messages", "messages[]", "messages[].content", "messages[].role"), "messages", "role", "content"),
    Layout(("conversations", "conversations[]", "conversations[].from", "conversations[].value"),
           "conversations", "from", "value", roles=(("human", "user"), ("gpt", "assistant"))),
    Layout(("prompt", "response"), fields=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(("prompt", "response", "system"),
           fields=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(("instruction", "output"), fields=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(("input", "instruction", "output"),
           fields=(("user", ("instruction", "input")), ("assistant", ("output",)))),
)


def field_paths(value, at: str = "") -> set[str]:
    """All nested field paths of a JSON value; ``[]`` stands for any place of a list."""
    found = {at} if at else set()
    if isinstance(value, dict):
        for key, inner in value.items():
            found |= field_paths(inner, f"{at}.{key}" if at else key)
    elif isinstance(value, list):
        for inner in value:
            found |= field_paths(inner, f"{at}[]")
    return found


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0], text)


def format_turns(turns: list[Turn]) -> tuple[str, list[dict[str, int]]]:
    """The formatted text, and where (in code points) the assistant's texts lie in it."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{BREAK}", escape(text)
        at += len(head)
        if role == "assistant":
            loss.append({"begin": at, "end": at + len(body)})
        at += len(body) + len(END)
        parts += [head, body, END]
    return "".join(parts), loss


def parse_turns(formatted: str) -> list[Turn]:
    """The turns of a formatted text."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, _, text = turn.partition(BREAK)
        turns.append((unescape(role), unescape(text.removesuffix(END))))
    return turns


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``conv_id, fingerprint, formatted, loss, problem`` of every row of ``conv_id, record``.

    ``record`` is a JSON object.  ``loss`` lists the stretches to learn from.
    ``problem`` is null, or says why there is no formatted text: the record is
    null or no JSON object, its field paths are unknown, or a turn is not text.
    """
    known = {fingerprint(layout.paths): layout for layout in layouts}

    def convert(record: str | None) -> tuple:
        try:
            value = json.loads(record or "")
        except ValueError:
            return None, None, None, "not JSON"
        if not isinstance(value, dict):
            return None, None, None, "not an object"
        paths = field_paths(value)
        mark = fingerprint(paths)
        if mark not in known:
            return mark, None, None, "unknown layout: " + " ".join(sorted(paths))
        try:
            return mark, *format_turns(known[mark].turns(value)), None
        except (TypeError, AttributeError):
            return mark, None, None, "a turn is not text"

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        columns = zip(*map(convert, batch.column("record").to_pylist()))
        arrays = [pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.string(), span, pa.string()])]
        return pa.RecordBatch.from_arrays([batch.column("conv_id"), *arrays],
                                          ["conv_id", "fingerprint", "formatted", "loss", "problem"])

    return map_rows(records.selectExpr("cast(conv_id as long) conv_id", "cast(record as string) record"), "record",
                    "conv_id long, fingerprint string, formatted string, "
                    "loss array<struct<begin: long, end: long>>, problem string", run)


def digests(formatted: DataFrame) -> DataFrame:
    """Sizes and SHA-256 sums of the turns and the learned text, as read back from formatted chats.

    ``turns_sha256`` covers role and text of each turn, each with a line break
    behind it; ``loss_chars`` and ``loss_sha256`` the unescaped text under the mask.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist()):
            turns = parse_turns(text)
            learned = "".join(unescape(text[s["begin"]:s["end"]]) for s in loss)
            rows.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        long, string = pa.int64(), pa.string()
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [long, string, long, string, long])]
        return pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns],
                                          ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return map_rows(formatted.where(F.col("formatted").isNotNull()).select("conv_id", "formatted", "loss"), "formatted",
                    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                    "formatted_chars long", run)


def message_records(turns: DataFrame) -> DataFrame:
    """One record per conversation from rows of ``conv_id, turn, role, text``.

    Turns are ordered by number, then role and text; repeated rows stay, and a
    null role or text is empty.  A conversation is one row, so it must fit into a
    task's memory, as its formatted text does.
    """
    def message(m):
        return F.struct(F.coalesce(m["role"], F.lit("")).alias("role"), F.coalesce(m["text"], F.lit("")).alias("content"))

    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("m"))
            .select("conv_id", F.to_json(F.struct(F.transform("m", message).alias("messages"))).alias("record")))
