"""Brings chat records of various layouts into one turn format and writes them in a chat template.

A record is a JSON object. The paths of its nested fields are hashed to a fingerprint, which selects
a declarative mapping: which fields hold turns, and who speaks in them. Fields that no layout knows
do not count. The template marks each turn; strings in a text that a tokenizer would take for
control marks get a backslash, which reading takes away again.
"""

from __future__ import annotations

import hashlib
import itertools
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, StructType

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
# Control marks of common templates: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
CONTROL_REST = r"(?=\||/?s>|/?INST\]|/?SYS>>)"
TRAINED_ROLE = "assistant"


@dataclass(frozen=True)
class Messages:
    """A list of objects, each a turn."""

    field: str
    role: str
    text: str

    def fields(self) -> list[set[str]]:
        return [{f"{self.field}[].{self.role}", f"{self.field}[].{self.text}"}, {f"{self.field}[]"}]

    def turns(self, record: dict) -> Iterator[tuple[str, str]]:
        for message in record[self.field]:
            role = as_text(message.get(self.role))
            yield ROLE_NAMES.get(role, role), as_text(message.get(self.text))


@dataclass(frozen=True)
class Turn:
    """One turn of a fixed role; `more` may add to its text, and an optional turn may be missing."""

    role: str
    field: str
    more: str | None = None
    optional: bool = False

    def fields(self) -> list[set[str]]:
        return [{self.field}] + [{self.field, self.more}] * bool(self.more) + [set()] * self.optional

    def turns(self, record: dict) -> Iterator[tuple[str, str]]:
        if self.field in record:
            parts = [as_text(record[self.field])] + [as_text(record.get(self.more))] * bool(self.more)
            yield self.role, "\n\n".join(parts if all(parts) else filter(None, parts))


SYSTEM = Turn("system", "system", optional=True)
LAYOUTS = {
    "messages": [Messages("messages", "role", "content")],
    "from-value": [SYSTEM, Messages("conversations", "from", "value")],
    "instruction": [SYSTEM, Turn("user", "instruction", "input"), Turn("assistant", "output")],
    "prompt-completion": [SYSTEM, Turn("user", "prompt"), Turn("assistant", "completion")],
    "prompt-response": [SYSTEM, Turn("user", "prompt"), Turn("assistant", "response")],
    "message-prompt": [Messages("prompt", "role", "content"), Messages("completion", "role", "content")],
    "question-answer": [SYSTEM, Turn("user", "question", "context"), Turn("assistant", "answer")],
}
ROLE_NAMES = {"human": "user", "gpt": "assistant"}


def as_text(value) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def field_paths(value, path: str = "") -> set[str]:
    """The paths of all fields without fields of their own; [] stands for the entries of a list."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value)) or {f"{path}[]"}
    return {path}


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


def _mappings() -> tuple[set[str], dict[str, str]]:
    """All fields that layouts know, and the layout of each fingerprint."""
    forms = [(name, set().union(*chosen)) for name, parts in LAYOUTS.items() for chosen in itertools.product(*(p.fields() for p in parts))]
    return set().union(*(fields for _, fields in forms)), {fingerprint(fields): name for name, fields in reversed(forms)}


KNOWN_FIELDS, LAYOUT_OF = _mappings()


def read_record(record: str | None) -> tuple[str | None, list[dict] | None]:
    """The layout and the turns of a record; nothing if it is no JSON object or fits no layout."""
    try:
        parsed = json.loads(record or "null")
    except ValueError:
        return None, None
    layout = LAYOUT_OF.get(fingerprint(field_paths(parsed) & KNOWN_FIELDS)) if isinstance(parsed, dict) else None
    if layout is None:
        return None, None
    return layout, [{"role": role, "text": text} for part in LAYOUTS[layout] for role, text in part.turns(parsed)]


_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_TURN_LIST = ArrayType(StructType().add("role", "string").add("text", "string"))


def canonical_turns(records: DataFrame) -> DataFrame:
    """The rows with `layout` and `turns` (role and text) in place of the JSON column `record`.

    Both are null where the record is null, damaged or of no known layout. Null texts and roles are
    empty; an empty list of messages gives no turns. Existing columns of these names are replaced.
    """
    records = records.drop("layout", "turns")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layouts, turns = zip(*map(read_record, batch.column("record").to_pylist())) if len(batch) else ((), ())
            rest = batch.drop_columns(["record"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(layouts, pa.string()), pa.array(turns, _TURNS)],
                                             [*rest.schema.names, "layout", "turns"])

    schema = records.drop("record").schema.add("layout", "string").add("turns", _TURN_LIST)
    return records.mapInArrow(read, schema)


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL_REST}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL_REST}", "$1$2")


def with_segments(records: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """The records with `segments` (text, loss) in place of `turns`.

    Joined, the texts are the formatted conversation; `loss` marks what a model is trained on, the
    texts of `trained_role`. Roles are written URL-encoded, so any role can be read back.
    """
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def marked(turn: Column) -> Column:
        return F.array(segment(F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n")), F.lit(False)),
                       segment(escaped(turn["text"]), turn["role"] == trained_role), segment(F.lit(TURN_END), F.lit(False)))
    return canonical_turns(records).withColumn("segments", F.flatten(F.transform("turns", marked))).drop("turns")


def formatted_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def trained_text(segments: Column) -> Column:
    """All text that carries loss, as it was before formatting, with nothing in between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def turns_of(formatted: Column) -> Column:
    """The turns (role, text) read back from a formatted conversation."""
    pieces = F.split(formatted, TURN_START.replace("|", r"\|"))

    def read(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        begin = F.length(role) + 2
        text = F.substring(piece, begin, F.length(piece) - begin + 1 - len(TURN_END))
        return F.struct(F.url_decode(role).alias("role"), unescaped(text).alias("text"))
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), read)
