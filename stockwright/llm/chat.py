"""Chat formatting: conversations as training text with the parts to learn from marked.

Turns are rendered by a compiled template (see ``templates``).  Its control
strings all start with ``<|``; inside a turn that start is written with a
backslash between its characters, so a user cannot forge a turn, and reading
back removes exactly what was added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.arrow_text import whole_groups
from stockwright.llm.templates import compile_template

START, END = "<|im_start|>", "<|im_end|>"

TEMPLATE = (
    "{% for m in messages %}" + START + "{{ m.role | line }}\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | text }}{% endgeneration %}"
    "{% else %}{{ m.text | text }}{% endif %}" + END + "\n{% endfor %}")

_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.S)


def escape(text: str) -> str:
    """Put one more backslash into ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """As ``escape``, for a value that has to stay on one line."""
    return escape(text.replace("%", "%25").replace("\n", "%0A"))


def unescape_line(text: str) -> str:
    return unescape(text).replace("%0A", "\n").replace("%25", "%")


FILTERS = {"text": escape, "line": escape_line, "trim": str.strip}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    return [(unescape_line(r), unescape(t)) for r, t in _TURN.findall(formatted)]


def read_marked(formatted: str, spans: list[tuple[int, int]]) -> list[str]:
    """The texts to learn from, as they were before rendering."""
    return [unescape(formatted[a:b]) for a, b in spans]


def format_conversations(df: DataFrame, conversation: str, turn: str, role: str, text: str,
                         template: str = TEMPLATE) -> DataFrame:
    """Render each conversation's turns in order.

    Returns the conversation column, ``n_turns``, ``formatted`` and
    ``loss_spans``: start and end, in characters, of each text to learn from.
    Null roles and texts are empty; rows without a conversation form one of
    their own; turns with equal numbers, and null ones before all others, go by
    role and text.  Repeated rows are repeated turns.  Other columns are ignored
    and an empty table gives an empty result.  A task holds one conversation at
    a time, besides the batches that it reads.
    """
    compile_template(template, FILTERS)  # a faulty template fails here, not in a task
    rows = (df.select(F.col(conversation).alias("_key"), F.col(turn).alias("_turn"),
                      F.coalesce(F.col(role).cast("string"), F.lit("")).alias("_role"),
                      F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
            .repartition("_key").sortWithinPartitions("_key", "_turn", "_role", "_text"))

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, FILTERS)
        for table in whole_groups(batches, "_key"):
            keys, roles, texts = (table[c].to_pylist() for c in ("_key", "_role", "_text"))
            starts = [i for i, k in enumerate(keys) if i == 0 or k != keys[i - 1]]
            for first, last in zip(starts, [*starts[1:], len(keys)]):
                messages = [{"role": r, "text": t} for r, t in zip(roles[first:last], texts[first:last])]
                formatted, spans = render(messages=messages)
                yield pa.RecordBatch.from_arrays(
                    [table["_key"].slice(first, 1).combine_chunks(), pa.array([last - first], pa.int64()),
                     pa.array([formatted]),
                     pa.array([[{"start": a, "end": b} for a, b in spans]], _SPANS)],
                    names=["_key", "n_turns", "formatted", "loss_spans"])

    kind = rows.schema["_key"].dataType.simpleString()
    return rows.mapInArrow(
        rendered, f"_key {kind}, n_turns long, formatted string, "
                  "loss_spans array<struct<start:int,end:int>>").withColumnRenamed("_key", conversation)


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
