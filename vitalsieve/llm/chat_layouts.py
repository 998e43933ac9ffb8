"""Convert prompt, instruction and message records with mixed layouts into canonical turns.

A record's fingerprint is a hash of all its nested field paths. When a task first sees a
fingerprint, it selects the first layout whose required fields are among those paths. Layouts only
declare where the turns are and are compiled into Spark expressions that do the conversion. No rows
are shuffled, regardless of fingerprint cardinality or skew.
"""

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    isnotnull,
    lit,
    nullif,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from vitalsieve.llm.batches import sanitize_text, text_udf
from vitalsieve.llm.rows import pack_rows, unpack_rows

_LAYOUT_MATCH_TYPE = pa.struct([("fingerprint", pa.string()), ("layout", pa.string())])


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role. A non-empty ``context`` is appended after a blank line."""

    role: str
    text: str
    context: str | None = None
    optional: bool = False

    def required_paths(self) -> set[str]:
        """Return the field paths a record must have for this turn."""
        return set() if self.optional else {self.text}

    def turns(self, record: Column) -> Column:
        """Return an array of this turn, or an empty array if it is optional and has no text."""
        text = _get_text(record, self.text)
        if self.context:
            text = concat_ws(
                "\n\n", text, nullif(_get_text(record, self.context), lit(""))
            )
        turns = array(_turn_struct(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class TurnList:
    """A list of messages. Roles are mapped through ``aliases``; unmapped roles are unchanged.

    If ``parts`` is set, it names a list in each message whose ``text`` fields are concatenated.
    """

    path: str
    role: str
    text: str
    parts: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        """Return the field paths a record must have for this list."""
        text_path = f"{self.parts}[].{self.text}" if self.parts else self.text
        return {f"{self.path}[].{self.role}", f"{self.path}[].{text_path}"}

    def turns(self, record: Column) -> Column:
        """Return an array with one turn per message."""
        return transform(_get_array(record, self.path), self._message)

    def _message(self, message: Column) -> Column:
        role = raw_role = _get_text(message, self.role)
        for alias, canonical in self.aliases.items():
            role = when(raw_role == alias, canonical).otherwise(role)
        if not self.parts:
            return _turn_struct(role, _get_text(message, self.text))
        texts = transform(
            _get_array(message, self.parts), lambda part: _get_text(part, self.text)
        )
        is_list = try_variant_get(
            message, f"$.{self.parts}", "array<variant>"
        ).isNotNull()
        text = when(is_list, array_join(texts, "")).otherwise(
            _get_text(message, self.parts)
        )
        return _turn_struct(role, text)


@dataclass(frozen=True)
class Exchanges:
    """A list whose items each hold several turns, such as a question and its answer."""

    path: str
    each: Sequence[Turn]

    def required_paths(self) -> set[str]:
        """Return the field paths a record must have for this list."""
        return {
            f"{self.path}[].{path}"
            for turn in self.each
            for path in turn.required_paths()
        }

    def turns(self, record: Column) -> Column:
        """Return a flattened array of the turns from all items."""
        items = _get_array(record, self.path)
        return flatten(transform(items, lambda item: _extract_turns(self.each, item)))


Layout = Sequence[Turn | TurnList | Exchanges]

_SYSTEM_TURN = Turn("system", "system", optional=True)
# Alternative names that datasets use for the user and assistant roles.
_ROLE_ALIASES = {
    "bot": "assistant",
    "gpt": "assistant",
    "human": "user",
    "model": "assistant",
}

LAYOUTS: Mapping[str, Layout] = {
    "message_parts": [
        _SYSTEM_TURN,
        TurnList("messages", "role", "text", parts="content"),
    ],
    "messages": [_SYSTEM_TURN, TurnList("messages", "role", "content")],
    "speakers": [
        _SYSTEM_TURN,
        TurnList("conversations", "from", "value", aliases=_ROLE_ALIASES),
    ],
    "contents": [
        _SYSTEM_TURN,
        TurnList("contents", "role", "text", parts="parts", aliases=_ROLE_ALIASES),
    ],
    "dialogue": [
        _SYSTEM_TURN,
        Exchanges(
            "dialogue.rounds", [Turn("user", "question"), Turn("assistant", "answer")]
        ),
    ],
    "instruction": [
        _SYSTEM_TURN,
        Turn("user", "instruction", "input"),
        Turn("assistant", "output"),
    ],
    "context": [
        _SYSTEM_TURN,
        Turn("user", "instruction", "context"),
        Turn("assistant", "response"),
    ],
    "prompt": [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "completion")],
    "question": [_SYSTEM_TURN, Turn("user", "question"), Turn("assistant", "answer")],
}


def normalise_turns(
    records: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON in ``record`` and add or replace ``fingerprint``, ``layout`` and ``turns``.

    Each turn has a ``role`` and a ``text``, with nulls converted to empty strings. The first
    matching layout is used. Unmatched records are kept with a null layout and turns; records that
    are null or invalid JSON also get a null fingerprint.
    """
    required_paths = {
        name: set().union(*(rule.required_paths() for rule in layout))
        for name, layout in layouts.items()
    }
    layout_match = text_udf(
        partial(_detect_layouts, required_paths), _LAYOUT_MATCH_TYPE
    )(sanitize_text("record"))
    packed_df = pack_rows(records, shape=layout_match, parsed=try_parse_json("record"))

    layout_name = when(isnotnull("parsed"), col("shape.layout"))
    turns = when(lit(False), array(_turn_struct(lit(""), lit(""))))
    for name, layout in layouts.items():
        turns = turns.when(layout_name == name, _extract_turns(layout, col("parsed")))
    return unpack_rows(
        packed_df,
        {"fingerprint": "shape.fingerprint", "layout": layout_name, "turns": turns},
    )


def _extract_turns(layout: Layout, record: Column) -> Column:
    return concat(*(rule.turns(record) for rule in layout))


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _get_text(record: Column, path: str) -> Column:
    return coalesce(try_variant_get(record, f"$.{path}", "string"), lit(""))


def _get_array(record: Column, path: str) -> Column:
    return coalesce(try_variant_get(record, f"$.{path}", "array<variant>"), array())


def _detect_layouts(needs: Mapping[str, set[str]], records: pa.Array) -> pa.Array:
    layout_cache, matches = {}, []
    for record in records.to_pylist():
        try:
            paths = _field_paths(json.loads(record))
        except (ValueError, RecursionError):
            matches.append((None, None))
            continue
        fingerprint = hashlib.sha256(json.dumps(sorted(paths)).encode()).hexdigest()
        if fingerprint not in layout_cache:
            layout_cache[fingerprint] = next(
                (name for name in needs if needs[name] <= paths), None
            )
        matches.append((fingerprint, layout_cache[fingerprint]))
    return pa.array(matches, _LAYOUT_MATCH_TYPE)


def _field_paths(record: object) -> set[str]:
    """Return the distinct paths of all scalar values, such as ``messages[].role``."""
    paths, stack = set(), [("", record)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
        else:
            paths.add(path.removeprefix("."))
    return paths
