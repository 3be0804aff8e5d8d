"""Chat records of any known layout, brought to one training format.

Records name their prompts, instructions and messages differently. The set of
nested field paths of a record is hashed; the hash selects a declarative
mapping from fields to turns. Turns are then written between marks, with
everything in them that looks like a mark escaped, and the spans of the
assistant's texts are kept as the loss mask. A record's formatted text can be
read back exactly.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import re
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.storage import extended

Turn = tuple[str, str]


class Fields(NamedTuple):
    """A record whose fields each hold what one role says; any of them may be absent.

    ``turns`` lists role and fields in the order spoken. Several fields of one
    role are joined by an empty line.
    """

    turns: tuple[tuple[str, tuple[str, ...]], ...]

    def path_sets(self) -> Iterator[list[str]]:
        paths = [p for _, fields in self.turns for p in fields]
        for n in range(1, len(paths) + 1):
            yield from map(list, itertools.combinations(paths, n))

    def read(self, record: Any) -> list[Turn]:
        said = [(role, [t for t in (_text(_field(record, f)) for f in fields if _has(record, f))]) for role, fields in self.turns]
        return [(role, "\n\n".join(t for t in texts if t)) for role, texts in said if texts]


class Messages(NamedTuple):
    """A record with a list of messages at path ``at`` ("" if the record is a message itself)."""

    at: str
    role: str
    text: str
    #: Other names of roles.
    names: tuple[tuple[str, str], ...] = ()

    def path_sets(self) -> Iterator[list[str]]:
        prefix = f"{self.at}[]." if self.at else ""
        yield [prefix + self.role, prefix + self.text]

    def read(self, record: Any) -> list[Turn]:
        names = dict(self.names)
        messages = _field(record, self.at) if self.at else [record]
        turns = [(_text(_field(m, self.role)), _text(_field(m, self.text))) for m in messages]
        return [(names.get(role, role), text) for role, text in turns]


SHARED_NAMES = (("human", "user"), ("gpt", "assistant"))

LAYOUTS: tuple[Fields | Messages, ...] = (
    Messages("messages", "role", "content"),
    Messages("conversations", "from", "value", SHARED_NAMES),
    Messages("", "role", "content"),
    Messages("", "role", "text"),
    Fields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Fields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",)))),
    Fields((("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
    Fields((("user", ("question",)), ("assistant", ("answer",)))),
)


def _has(record: Any, path: str) -> bool:
    for name in path.split("."):
        if not isinstance(record, dict) or name not in record:
            return False
        record = record[name]
    return True


def _field(record: Any, path: str) -> Any:
    for name in path.split("."):
        record = record[name]
    return record


def _text(value: Any) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def field_paths(value: Any, path: str = "") -> set[str]:
    """Paths of all fields that hold no further fields, as in ``messages[].role``."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def layouts_by_fingerprint(layouts: Iterable[Fields | Messages]) -> dict[str, Fields | Messages]:
    """The first layout for each set of fields that one of them can hold."""
    found: dict[str, Fields | Messages] = {}
    for layout in layouts:
        for paths in layout.path_sets():
            found.setdefault(fingerprint(paths), layout)
    return found


# ------------------------------------------------------------------ template

TURN, TEXT, END = "<|turn|>", "<|text|>", "</s>"
#: Marks of this and other templates that no text may hold as they are.
MARKS = (TURN, TEXT, END, "<s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_RESTS = "|".join(re.escape(rest) for rest in sorted({m[1:] for m in MARKS}))
_MARK = re.compile(rf"([<\[])(?=\\*(?:{_RESTS}))")
_ESCAPED = re.compile(rf"([<\[])\\(?=\\*(?:{_RESTS}))")
_TURN = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash after the first character of every mark, and one more where there are some."""
    return _MARK.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def write_turns(turns: list[Turn]) -> tuple[str, list[dict]]:
    """The formatted text, and the spans of it that the assistant says."""
    pieces, loss, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + TEXT, escape(text)
        if role == "assistant" and body:
            loss.append({"start": at + len(head), "stop": at + len(head) + len(body)})
        pieces += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(pieces), loss


def read_turns(formatted: str) -> list[Turn]:
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


# ---------------------------------------------------------------- operators


def format_chats(records: DataFrame, column: str = "record", layouts: Iterable[Fields | Messages] = LAYOUTS) -> DataFrame:
    """Format every chat record, a JSON text in ``column``.

    Adds ``layout`` (the fingerprint of the record's fields), ``formatted``
    (its turns between marks) and ``loss`` (start and stop of each text of the
    assistant in it, in code points). A record without a known layout, null,
    empty or broken ones included, keeps its row with null in the last two.
    Long conversations may come as several records; their formatted texts are
    then joined in order. Columns of the input that have these names are
    replaced.
    """
    added = {"layout": "string", "formatted": "string", "loss": "array<struct<start:long,stop:long>>"}
    kept = records.drop(*added) if column not in added else records.drop(*[c for c in added if c != column])
    known = layouts_by_fingerprint(layouts)

    def one(record: str | None) -> tuple[str | None, str | None, list[dict] | None]:
        try:
            value = json.loads(record or "")
        except (ValueError, RecursionError):
            return None, None, None
        found = fingerprint(field_paths(value))
        return (found, *write_turns(known[found].read(value))) if found in known else (found, None, None)

    return _mapped(kept, [column], added, one)


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read formatted records back: adds ``turns`` (role and text), and ``loss_text``, what the loss mask covers.

    Both come from ``formatted`` and ``loss`` alone. Null stays null.
    """

    def one(text: str | None, loss: list[dict] | None) -> tuple[list[dict] | None, str | None]:
        if text is None:
            return None, None
        turns = [{"role": role, "text": said} for role, said in read_turns(text)]
        return turns, "".join(unescape(text[span["start"] : span["stop"]]) for span in loss or [])

    return _mapped(formatted.drop("turns", "loss_text"), ["formatted", "loss"], {"turns": "array<struct<role:string,text:string>>", "loss_text": "string"}, one)


def _mapped(df: DataFrame, inputs: list[str], added: dict[str, str], function) -> DataFrame:
    """``df`` with ``added`` columns, which ``function`` makes of a row's ``inputs``."""
    types = to_arrow_schema(StructType.fromDDL(", ".join(f"{k} {v}" for k, v in added.items()))).types
    places = [df.columns.index(c) for c in inputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = zip(*map(function, *[batch.column(i).to_pylist() for i in places]))
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, made, types)], names=[*batch.schema.names, *added])

    return df.mapInArrow(run, extended(df, **added))
