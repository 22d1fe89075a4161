"""Chat transcripts as training text, with a loss mask and typed content.

A turn's content is a list of typed parts.  A visitor flattens them in order:
text stays, and an image, audio clip or document becomes a placeholder whose
reference and expanded number of tokens are recorded.

A turn is formatted as ``<s>role\\n[INST]content[/INST]</s>``, an assistant's
as ``<s>role\\ncontent</s>``, and only an assistant's content counts for the
loss.  Where a text itself holds a control string, a backslash after the first
character disarms it; reading takes one backslash away again.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawlayer.llm.keys import shuffle_partitions

PART = "type string, text string, ref string, width int, height int, seconds double, pages int"
TURN = ("conv_id long, turn long, segment string, loss_from int, loss_to int, "
        "attachments array<struct<type string, ref string, tokens int, at int>>")
CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|IMAGE\]|AUDIO\]|DOCUMENT\])")
DISARMED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\]|IMAGE\]|AUDIO\]|DOCUMENT\])")
SEGMENT = re.compile(r"<s>([^\n]*)\n(?:\[INST\](.*)\[/INST\]|(.*))</s>", re.DOTALL)

PATCH, AUDIO_TOKENS_A_SECOND, TOKENS_A_PAGE = 28, 25, 800


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return DISARMED.sub(r"\1\2\3", text)


class Flatten:
    """Visits the parts of one turn; collects its text and its attachments."""

    def __init__(self):
        self.text: list[str] = []
        self.open: list[str] = []  # neighbouring texts, which are escaped as one
        self.length = 0
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        visit = getattr(self, f"visit_{part['type']}", None)
        if visit is None:
            raise ValueError(f"unknown content type: {part['type']}")
        visit(part)

    def visit_text(self, part: dict) -> None:
        self.open.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part[side] or 0) / PATCH) for side in ("width", "height"))
        self._attach("image", part, max(across * down, 1))

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, max(math.ceil((part["seconds"] or 0) * AUDIO_TOKENS_A_SECOND), 1))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, max((part["pages"] or 0) * TOKENS_A_PAGE, 1))

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self.close()
        self.attachments.append({"type": kind, "ref": part["ref"], "tokens": tokens, "at": self.length})
        self._add(f"[{kind.upper()}]")

    def close(self) -> None:
        self._add(escape("".join(self.open)))
        self.open = []

    def _add(self, text: str) -> None:
        self.text.append(text)
        self.length += len(text)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            flat = Flatten()
            for part in row["parts"] or ():
                flat.visit(part)
            flat.close()
            role = (row["role"] or "").replace("\\", "\\\\").replace("\n", "\\n")
            spoken = role == "assistant"
            head = f"<s>{role}\n" + "[INST]" * (not spoken)
            body = "".join(flat.text)
            for attachment in flat.attachments:
                attachment["at"] += len(head)
            rows.append({"conv_id": row["conv_id"], "turn": row["turn"],
                         "segment": head + body + "[/INST]" * (not spoken) + "</s>",
                         "loss_from": len(head), "loss_to": len(head) + len(body) * spoken,
                         "attachments": flat.attachments})
        attachment = pa.struct([("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int32()), ("at", pa.int32())])
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("conv_id", pa.int64()), ("turn", pa.int64()), ("segment", pa.string()), ("loss_from", pa.int32()),
            ("loss_to", pa.int32()), ("attachments", pa.list_(attachment))]))


def format_chat(turns: DataFrame) -> DataFrame:
    """Each turn as a segment of its conversation's training text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of
    content parts; or ``text`` instead of ``parts``.  A conversation's text is
    its segments in the order of ``turn``.  The loss covers characters
    ``loss_from`` to ``loss_to`` of a segment; an attachment's placeholder
    stands ``at`` a character of it.

    Null texts, roles and part lists are empty; other columns are ignored.
    """
    if "parts" in turns.columns:
        parts = F.col("parts")
    else:
        parts = F.array(F.struct(F.lit("text").alias("type"), F.col("text").cast("string").alias("text"),
                                 *(F.lit(None).cast(kind).alias(name) for name, kind in
                                   (p.strip().split(" ") for p in PART.split(",")[2:]))))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                        parts.alias("parts")).mapInArrow(_format, TURN)


def parse_segment(segment: str) -> tuple[str, str]:
    """The role and the text of a formatted turn, as they were given."""
    role, asked, said = SEGMENT.fullmatch(segment).groups()
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
    return role, unescape(said if asked is None else asked)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; only running digests are held, so a conversation may be of any length."""
    now, state = None, None

    def row() -> pa.RecordBatch:
        turns, said, n, loss, chars = state
        return pa.RecordBatch.from_arrays(
            [pa.array([now[0]], pa.int64()), pa.array([n]), pa.array([turns.hexdigest()]), pa.array([loss]),
             pa.array([said.hexdigest()]), pa.array([chars])],
            ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    for batch in batches:
        for conv, segment, first, last in zip(*(batch.column(c).to_pylist() for c in
                                                ("conv_id", "segment", "loss_from", "loss_to"))):
            if now != (conv,):
                if now:
                    yield row()
                now, state = (conv,), [hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
            role, text = parse_segment(segment)
            said = unescape(segment[first:last])
            state[0].update(f"{role}\n{text}\n".encode())
            state[1].update(said.encode())
            state[2] += 1
            state[3] += len(said)
            state[4] += len(segment)
    if now:
        yield row()


def summarize_chat(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest their turns and the text under the loss.

    Turns with the same number follow each other by their text; a missing
    number comes first.  Turns without a ``conv_id`` form one conversation.
    """
    return (formatted.select("conv_id", "turn", "segment", "loss_from", "loss_to")
            .repartition(shuffle_partitions(formatted), "conv_id").sortWithinPartitions("conv_id", "turn", "segment")
            .mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long"))
