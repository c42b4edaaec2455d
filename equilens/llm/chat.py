"""Chat turns as training text, with reversible escapes and a loss mask.

A turn's content is an ordered list of typed parts.  One handler per part type
turns it into text: words stay words, while an image, a recording or a document
becomes a placeholder, a reference to its file and the number of tokens that it
takes up in the model's input.

Edge cases: a null text or role is empty; an unknown part type is an error; an
empty part list gives an empty turn; turns with equal numbers are ordered by
role and text, null numbers come first; repeated rows are turns of their own; rows without a conversation
id form one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
# Strings that chat templates use as marks; none may survive inside a text.
CONTROL = r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"
# In an escaped text every backslash is followed by one of these.
BREAK, BACKSLASH, NEWLINE = "\\-", "\\.", "\\n"

PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
# An image takes a token per patch of so many pixels each way.
PATCH = 28
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 512


def _mark_backslashes(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit(BACKSLASH))


def _break_up(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, "$0\\\\-")


def escape(text: Column) -> Column:
    """Break up control strings; every text can be restored by ``unescape``."""
    return _break_up(_mark_backslashes(text))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(BREAK), F.lit("")), F.lit(BACKSLASH), F.lit("\\"))


def _patches(side: Column) -> Column:
    return F.ceil(F.greatest(F.coalesce(side, F.lit(0)), F.lit(1)) / PATCH)


# Tokens that a part of each type takes up beside the text.
EXPANDED = {
    "image": lambda p: _patches(p.width) * _patches(p.height),
    "audio": lambda p: F.ceil(F.coalesce(p.seconds, F.lit(0.0)) * TOKENS_PER_SECOND),
    "document": lambda p: F.coalesce(p.pages, F.lit(1)) * TOKENS_PER_PAGE,
}


def visit_parts(parts: Column) -> tuple[Column, Column]:
    """The flattened text of a turn and its attachments in order of appearance.

    Control strings are broken up after the parts are joined, as one could span
    two texts.  Until then a placeholder stands as a backslash and its type, which
    no text can hold.
    """

    def text(part: Column) -> Column:
        shown = F.when(F.coalesce(part.type, F.lit("text")) == "text", _mark_backslashes(part.text))
        for kind in EXPANDED:
            shown = shown.when(part.type == kind, F.lit(f"\\{kind};"))
        return shown.otherwise(F.raise_error(F.concat(F.lit("unknown content part: "), part.type)))

    def attachment(part: Column) -> Column:
        tokens = F.lit(None).cast("long")
        for kind, expanded in EXPANDED.items():
            tokens = F.when(part.type == kind, expanded(part).cast("long")).otherwise(tokens)
        return F.struct(part.type.alias("type"), part.uri.alias("uri"), tokens.alias("tokens"))

    parts = F.coalesce(parts, F.array().cast(f"array<{PART}>"))
    attached = F.filter(parts, lambda p: p.type.isin(list(EXPANDED)))
    content = _break_up(F.array_join(F.transform(parts, text), ""))
    for kind in EXPANDED:
        content = F.replace(content, F.lit(f"\\{kind};"), F.lit(f"<|{kind}|>"))
    return content, F.transform(attached, attachment)


def typed_parts(text: Column) -> Column:
    """A plain text as a list of one content part."""
    part = F.from_json(F.lit('{"type": "text"}'), PART.removeprefix("struct<").removesuffix(">").replace(":", " "))
    return F.array(part.withField("text", text))


def format_turns(turns: DataFrame) -> DataFrame:
    """Format ``conv_id, turn, role, parts``, one row per turn.

    A conversation's training text is its rows' ``formatted`` in order.  The
    span ``loss_start, loss_length`` (in characters of ``formatted``) is what
    the model learns to write: the content of the assistant's turns.
    """
    content, attachments = visit_parts(F.col("parts"))
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(NEWLINE))
    shaped = turns.select("conv_id", "turn", "role", role.alias("_role"), content.alias("_content"), attachments.alias("attachments"))
    learned = F.coalesce(F.col("role") == "assistant", F.lit(False))
    return shaped.select(
        "conv_id",
        "turn",
        F.concat(F.lit(TURN), "_role", F.lit("\n"), "_content", F.lit(END)).alias("formatted"),
        (F.length("_role") + len(TURN) + 1).alias("loss_start"),
        F.when(learned, F.length("_content")).otherwise(0).alias("loss_length"),
        "attachments",
    )


def parse_turns(formatted: DataFrame) -> DataFrame:
    """Read roles, texts and the learned texts back from ``format_turns``."""
    head = F.substring_index("formatted", "\n", 1)
    role = F.substring(head, F.lit(len(TURN) + 1), F.length(head))
    body = F.length("formatted") - F.length(head) - 1 - len(END)
    return formatted.select(
        "conv_id",
        "turn",
        unescape(F.replace(role, F.lit(NEWLINE), F.lit("\n"))).alias("role"),
        unescape(F.substring("formatted", F.length(head) + 2, body)).alias("text"),
        unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length"))).alias("learned"),
        F.length("formatted").alias("chars"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format text conversations and fingerprint what the output holds.

    Takes ``conv_id, turn, role, text``.  Each conversation is hashed turn by
    turn as a sorted stream, so even a very long one takes no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        done: list[tuple] = []
        state = None

        def close() -> None:
            if state:
                done.append((state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]))

        def rows() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in batches:
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != state[0]:
                    close()
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[1] += 1
                state[2].update(f"{row['role']}\n{row['text']}\n".encode())
                state[3] += len(row["learned"])
                state[4].update(row["learned"].encode())
                state[5] += row["chars"]
            yield rows()
            done = []
        close()
        yield rows()

    formatted = format_turns(turns.select("conv_id", "turn", "role", typed_parts(F.col("text")).alias("parts")))
    ordered = parse_turns(formatted).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
