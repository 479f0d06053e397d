"""Formatting of conversations for training, with a mask over what the model has to generate."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.llm.templates import Piece, compile_template

# Strings that chat formats use to mark turns. Inside a text they must not read as marks.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TURNS = (
    "{% for m in messages %}<|im_start|>{{ m.role | escape | line }}\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)

_STARTS = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    """Break control strings by a backslash after their first character, reversibly."""
    return _STARTS.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


def line(text: str) -> str:
    """``text`` on one line, reversibly."""
    return text.replace("%", "%25").replace("\n", "%0A")


def unline(text: str) -> str:
    return text.replace("%0A", "\n").replace("%25", "%")


def _numbered(pieces: Iterable[Piece]) -> Iterator[tuple[int, str, bool]]:
    """Pieces with the number of their turn; control strings stand in constant pieces only."""
    number = 0
    for text, mask in pieces:
        number += text.startswith("<|im_start|>")
        yield number, text, mask


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """Conversations as formatted text, a row per turn, ready to be joined in order.

    ``turns`` needs conv_id, turn, role and text. Each conversation is ordered by turn (NULL
    first), equal turns by role and text; repeated rows stay. NULL roles and texts count as
    empty. Returns conv_id, position (from 0), formatted text and its ``loss`` part (NULL if the
    model does not generate it). A conversation is a stream: of a very long one, a task holds one
    batch at a time. ``template`` must write each turn as TURNS does, between its two marks.
    """

    def render(batches):
        def rows():
            for batch in batches:
                yield from zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")))

        def full(found):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names)

        names, kinds = ["conv_id", "position", "formatted", "loss"], [pa.int64(), pa.int64(), pa.string(), pa.string()]
        write = compile_template(template, {"escape": escape, "line": line})
        found, size = [], 0
        for conv_id, own in groupby(rows(), key=lambda r: r[0]):
            pieces = write({"role": role or "", "text": text or ""} for _, role, text in own)
            for position, (_, turn) in enumerate(groupby(_numbered(pieces), key=lambda p: p[0])):
                turn = list(turn)
                formatted = "".join(text for _, text, _ in turn)
                masked = [text for _, text, mask in turn if mask]
                found.append((conv_id, position, formatted, "".join(masked) if masked else None))
                size += len(formatted)
                if size > 8_000_000 or len(found) >= 10_000:
                    yield full(found)
                    found, size = [], 0
        if found:
            yield full(found)

    ordered = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return ordered.mapInArrow(render, "conv_id long, position long, formatted string, loss string")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of conversations, read back from the output of ``format_conversations``.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break per turn),
    loss_chars and loss_sha256 (of all text under the mask) and formatted_chars.
    """

    def digest(batches):
        def rows():
            for batch in batches:
                yield from zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss")))

        found = []
        for conv_id, own in groupby(rows(), key=lambda r: r[0]):
            turns, losses, n, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, formatted, loss in own:
                role, text = formatted.removeprefix("<|im_start|>").removesuffix("<|im_end|>\n").split("\n", 1)
                turns.update(f"{unescape(unline(role))}\n{unescape(text)}\n".encode())
                loss = unescape(loss or "")
                losses.update(loss.encode())
                n, loss_chars, chars = n + 1, loss_chars + len(loss), chars + len(formatted)
            found.append((conv_id, n, turns.hexdigest(), loss_chars, losses.hexdigest(), chars))
        if found:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], [
                "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    # A conversation's rows leave format_conversations together and in order; no shuffle lies between.
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
