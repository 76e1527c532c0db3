"""Chat turns with typed content parts as one marked-up training text.

A turn's content is a list of parts: text, image, audio or document. Each kind
has its own rule, which says what stands in the text and how many tokens the
part will take once a model expands it. Attachments leave an ordered placeholder
in the text and an entry in the turn's list of references. Control strings
inside texts are escaped, so only the template's own marks are marks, and the
texts can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"
PARTS = (
    "array<struct<kind: string, text: string, reference: string, "
    "width: int, height: int, seconds: double, pages: int>>"
)
#: Strings that some chat template gives a meaning, after their first character.
_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: str | Column) -> Column:
    """Put one more backslash behind the first character of each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)" + _CONTROL, r"\1\2\3", text)


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("|"), F.lit("\\p"))


def _unescape_role(role: str) -> str:
    return role.replace("\\p", "|").replace("\\b", "\\")


def _image_tokens(part: Column) -> Column:
    """One token for each started square of 28 pixels."""
    return F.ceil(part["width"] / 28) * F.ceil(part["height"] / 28)


def _audio_tokens(part: Column) -> Column:
    return F.ceil(part["seconds"] * 25)


def _document_tokens(part: Column) -> Column:
    return part["pages"] * 256


#: What an attachment of each kind expands to.
ATTACHMENTS: dict[str, Callable[[Column], Column]] = {
    "image": _image_tokens,
    "audio": _audio_tokens,
    "document": _document_tokens,
}


def _visit(part: Column, text: Callable[[Column], Column], attachment: Callable[[str, Column], Column]) -> Column:
    """The result of the rule for the part's kind; an unknown kind is read as text."""
    out = text(part)
    for kind in ATTACHMENTS:
        out = F.when(part["kind"] == kind, attachment(kind, part)).otherwise(out)
    return out


def format_turns(turns: DataFrame) -> DataFrame:
    """Format ``turns(conv_id, turn, role, parts)``, one row per turn.

    A conversation's text is its ``formatted`` values in order of turn.
    ``loss_start`` and ``loss_end`` bound the characters of ``formatted`` that a
    model learns from: what an assistant wrote. ``attachments`` lists kind,
    reference and expanded tokens in order. A null role, text or list of parts
    counts as empty, an attachment of unknown size as one token.
    """
    parts = F.coalesce(F.col("parts").cast(PARTS), F.array().cast(PARTS))
    body = F.array_join(
        F.transform(
            parts,
            lambda part: _visit(
                part, lambda p: escape(F.coalesce(p["text"], F.lit(""))), lambda kind, p: F.lit(f"<|{kind}|>")
            ),
        ),
        "",
    )
    attachments = F.transform(
        F.filter(parts, lambda part: part["kind"].isin(*ATTACHMENTS)),
        lambda part: F.struct(
            part["kind"].alias("kind"),
            part["reference"].alias("reference"),
            F.coalesce(
                _visit(part, lambda p: F.lit(0), lambda kind, p: ATTACHMENTS[kind](p).cast("long")), F.lit(1)
            ).alias("tokens"),
        ),
    )
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit("<|"), _escape_role(role), F.lit("|>\n"))
    learnt = role == "assistant"
    return turns.select(
        "conv_id",
        "turn",
        F.concat(head, body, F.lit(END)).alias("formatted"),
        F.when(learnt, F.length(head)).alias("loss_start"),
        F.when(learnt, F.length(head) + F.length(body)).alias("loss_end"),
        attachments.alias("attachments"),
    )


def text_parts(text: str | Column) -> Column:
    """A content list of one text part."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *(F.lit(None).alias(n) for n in ("reference", "width", "height", "seconds", "pages"))))


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Read conversations back turn by turn; only sums and digests are held."""
    conv_id, state = None, None

    def result() -> pd.DataFrame:
        turns, read, length, learnt, total = state
        return pd.DataFrame(
            {
                "conv_id": [conv_id],
                "n_turns": [turns],
                "turns_sha256": [read.hexdigest()],
                "loss_chars": [length],
                "loss_sha256": [learnt.hexdigest()],
                "formatted_chars": [total],
            }
        )

    for batch in batches:
        rows = zip(batch["conv_id"], batch["formatted"], batch["loss_start"], batch["loss_end"])
        for conversation, formatted, start, end in rows:
            if state is None or conversation != conv_id:
                if state is not None:
                    yield result()
                conv_id, state = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, _, rest = formatted.removeprefix("<|").partition("|>\n")
            text = unescape(rest.removesuffix(END))
            state[0] += 1
            state[1].update(f"{_unescape_role(role)}\n{text}\n".encode())
            if end == end and end is not None:
                learnt = unescape(formatted[int(start) : int(end)])
                state[2] += len(learnt)
                state[3].update(learnt.encode())
            state[4] += len(formatted)
    if state is not None:
        yield result()


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations(conv_id, turn, role, text)`` and read the result back.

    Returns for each conversation n_turns, a digest of its roles and texts, the
    length and digest of the text to learn from, and the formatted length.
    Turns of equal number are ordered by role and text. A conversation streams
    through a task, so its length doesn't matter.
    """
    turns = conversations.select("conv_id", "turn", "role", text_parts("text").alias("parts"))
    return (
        format_turns(turns)
        .drop("attachments")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "formatted")
        .mapInPandas(
            _digest,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
