r"""Chat formatting that survives a grammar round trip.

A conversation is rendered turn by turn as ``### role:\ntext\n</turn>\n``. A deterministic parser
reads the rendered text back; where it does not recover a turn exactly, the turn's control
strings are escaped with a backslash until it does. Most texts need no escape. The parser takes
one backslash off every control string that has any, so the escape is reversible whatever the
text says. Roles escape a backslash, colon or line break the same way.

Turns are ordered by number (null first), equal numbers by role and text; repeated rows are
turns of their own. A null role or text reads as empty. The loss mask covers the texts of
``assistant`` turns: half-open spans of code points in the rendered text.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

TRAINED_ROLE = "assistant"

_CONTROL = r"### |</turn>"
_UNESCAPED = re.compile(rf"(?=(?<!\\)\\*(?:{_CONTROL}))")
_ESCAPED = re.compile(rf"\\(\\*(?:{_CONTROL}))")
_BARE = re.compile(rf"(?<!\\)(?:{_CONTROL})")
_TURN = re.compile(r"### ((?:[^\\:\n]|\\.)*):\n(.*?)\n</turn>\n", re.DOTALL)

SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
CHAT = StructType([StructField("formatted", StringType()), StructField("loss", ArrayType(SPAN))])
DIGEST = StructType([
    StructField("n_turns", LongType()), StructField("turns_sha256", StringType()),
    StructField("loss_chars", LongType()), StructField("loss_sha256", StringType()),
    StructField("formatted_chars", LongType())])


def escape(text: str) -> str:
    """One more backslash before every control string."""
    return _UNESCAPED.sub(r"\\", text)


def unescape(text: str) -> str:
    """One backslash less before every control string that has any."""
    return _ESCAPED.sub(r"\1", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Recover (role, text) of every turn of a rendered conversation."""
    turns, at = [], 0
    while (found := _TURN.match(formatted, at)) and not _BARE.search(found[2]):
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], found[1])
        turns.append((role, unescape(found[2])))
        at = found.end()
    if at < len(formatted):
        raise ValueError(f"no turn at character {at}")
    return turns


def _recovers(rendered: str, turn: tuple[str, str]) -> bool:
    try:
        return parse(rendered) == [turn]
    except ValueError:
        return False


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Rendered conversation and the spans of its trained texts."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        name = role.replace("\\", "\\\\").replace(":", "\\:").replace("\n", "\\n")
        head, body = f"### {name}:\n", text
        while not _recovers(f"{head}{body}\n</turn>\n", (role, text)):
            if body != text:
                raise ValueError("an escaped turn cannot be read back")
            body = escape(text)
        if role == TRAINED_ROLE:
            spans.append((size + len(head), size + len(head) + len(body)))
        parts.append(f"{head}{body}\n</turn>\n")
        size += len(parts[-1])
    return "".join(parts), spans


def digest(formatted: str, loss: list[tuple[int, int]]) -> tuple[int, str, int, str, int]:
    """Counts and hashes of what a reader finds in a rendered conversation."""
    turns = parse(formatted)
    said = "".join(f"{role}\n{text}\n" for role, text in turns)
    trained = "".join(unescape(formatted[start:end]) for start, end in loss)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return len(turns), sha(said), len(trained), sha(trained), len(formatted)


@F.pandas_udf(CHAT)
def _render(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
    done = [render(list(zip(r, t, strict=True))) for r, t in zip(roles, texts, strict=True)]
    return pd.DataFrame({"formatted": [text for text, _ in done],
                         "loss": [[{"start": a, "end": b} for a, b in spans] for _, spans in done]})


@F.pandas_udf(DIGEST)
def _digest(chats: pd.DataFrame) -> pd.DataFrame:
    found = [digest(text, [(s["start"], s["end"]) for s in spans])
             for text, spans in zip(chats["formatted"], chats["loss"], strict=True)]
    return pd.DataFrame(found, columns=DIGEST.names)


def format_chats(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, chat (formatted text and loss spans)."""
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return turns.select("conv_id", _render("turns.role", "turns.text").alias("chat"))


def chat_digest(chat: str) -> Column:
    """Column of what reading a chat column back finds: see ``digest``."""
    return _digest(F.col(chat))
