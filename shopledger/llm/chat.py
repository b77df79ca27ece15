"""Conversations written out in a chat format, with the parts that a model should learn."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shopledger.llm.chat_template import compile_template, unescape, unescape_line

TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | escape_line }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")
START, END = "<|im_start|>", "<|im_end|>\n"
PART_CHARACTERS = 100_000


def _rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(n).to_pylist() for n in names))


def formatted(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Each conversation in the template's format: (conv_id, part, text, learned).

    `turns` has conv_id, turn, role and text; other columns are ignored. A
    long conversation has several parts of some 100,000 characters, which
    follow each other; `learned` holds the (start, end) ranges of a part's
    text that lie between generation marks, never cut inside a message. Turns
    are put in order of turn, then role, then text, nulls first, and repeated
    rows stay. Null roles and texts are empty; rows with a null conv_id are
    one conversation. An empty table gives an empty result.

    A conversation's turns stream through one task in order, a batch at a
    time, so its length does not matter for memory.
    """
    id_type = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(id_type)), ("part", pa.int32()), ("text", pa.string()),
                        ("learned", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        render = compile_template(template)
        for conv, rows in groupby(_rows(batches, "conv_id", "role", "text"), key=lambda r: r[0]):
            new_message = False

            def messages() -> Iterator[dict]:
                nonlocal new_message
                for _, role, text in rows:
                    new_message = True
                    yield {"role": role or "", "text": text or ""}

            part, pieces, learned, size = 0, [], [], 0
            for text, generated in render(messages()):
                if new_message and size > PART_CHARACTERS:
                    yield {"conv_id": conv, "part": part, "text": "".join(pieces), "learned": learned}
                    part, pieces, learned, size = part + 1, [], [], 0
                new_message = False
                if generated and text:
                    learned.append({"start": size, "end": size + len(text)})
                pieces.append(text)
                size += len(text)
            yield {"conv_id": conv, "part": part, "text": "".join(pieces), "learned": learned}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(parts(batches), 50):
            yield pa.RecordBatch.from_pylist(some, schema)

    ordered = (turns.select("conv_id", "turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(
        write, f"conv_id {id_type.simpleString()}, part int, text string, learned array<struct<start: int, end: int>>")


def digests(parts: DataFrame) -> DataFrame:
    """What the default format says when read back, per conversation.

    Takes the result of `formatted` and returns conv_id, n_turns,
    turns_sha256 (of role, line feed, text, line feed for each turn),
    loss_chars and loss_sha256 (of all learned text, unescaped) and
    formatted_chars. It reads the parts in the order that `formatted` left.
    """
    id_type = parts.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(id_type)), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv, rows in groupby(_rows(batches, "conv_id", "text", "learned"), key=lambda r: r[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for _, text, learned in rows:
                chars += len(text)
                for turn in text.split(END)[:-1]:
                    role, _, said = turn.removeprefix(START).partition("\n")
                    turns.update(f"{unescape_line(role)}\n{unescape(said)}\n".encode())
                    n_turns += 1
                for span in learned:
                    said = unescape(text[span["start"]:span["end"]])
                    loss.update(said.encode())
                    loss_chars += len(said)
            yield {"conv_id": conv, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                   "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(summaries(batches), 1000):
            yield pa.RecordBatch.from_pylist(some, schema)

    return parts.mapInArrow(read, f"conv_id {id_type.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long")
