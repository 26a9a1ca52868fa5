"""Chat formatting: typed message parts to marked-up training text, and back.

Each turn becomes one segment: a role header, the flattened content and an end mark.
Control strings inside texts are escaped, so the segments can always be read back. A turn
is formatted on its own, which keeps very long conversations spread over the cluster.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns of one content part; which are read depends on ``type``.
PARTS = "array<struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"
SEGMENTS = ("conv_id long, turn long, formatted string, loss_start long, loss_length long, tokens long, "
            "attachments array<struct<place: int, type: string, ref: string, tokens: long>>")

#: Strings with a meaning in the format, and the escape character itself.
_CONTROL = r"\\|###|</turn>|<\|"
_ESCAPE, _UNESCAPE = re.compile(f"({_CONTROL})"), re.compile(rf"\\({_CONTROL}|:|\n)")
_SEGMENT = re.compile(rf"### ((?:[^\\:]|\\.)*+): ((?:[^\\<]++|\\(?:{_CONTROL})|<(?!/turn>))*+)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


@dataclass(frozen=True)
class TokenRates:
    """Tokens that a model spends on an attachment in place of its placeholder."""

    image_patch: int = 28
    audio_per_second: float = 25.0
    document_page: int = 1024


@dataclass
class Flattener:
    """Visits the parts of one turn in order and collects text, attachments and their tokens."""

    rates: TokenRates
    out: list[str] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        """Unknown types are read as text, so no content is lost."""
        getattr(self, f"visit_{part['type']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self.text.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        patches = [math.ceil((part[side] or 0) / self.rates.image_patch) for side in ("width", "height")]
        self._attach(part, patches[0] * patches[1])

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.rates.audio_per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.rates.document_page)

    def end_text(self) -> None:
        """Escape neighbouring texts as one, since a control string may be spread over them."""
        self.out.append(escape("".join(self.text)))
        self.text.clear()

    def _attach(self, part: dict, tokens: int) -> None:
        place = len(self.attachments)
        self.end_text()
        self.out.append(f"<|{part['type']} {place}|>")
        self.attachments.append({"place": place, "type": part["type"], "ref": part["ref"], "tokens": tokens})


def format_turns(turns: DataFrame, rates: TokenRates = TokenRates(), learn_from: str = "assistant") -> DataFrame:
    """Format every turn; the segments of a conversation in order of ``turn`` are its training text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and either ``parts`` (see ``PARTS``) or a plain
    ``text``. Null texts, parts and roles read as empty. Returns ``conv_id``, ``turn``,
    ``formatted``, the range of it that counts for the loss (the content of ``learn_from``
    turns), the ``attachments`` in order of their placeholders and the tokens they expand to.
    """
    if "parts" not in turns.columns:
        part = F.struct(F.lit("text").alias("type"), F.col("text").cast("string").alias("text"), *(
            F.lit(None).cast(kind).alias(name) for name, kind in (
                ("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))))
        turns = turns.withColumn("parts", F.array(part))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role",
                        F.col("parts").cast(PARTS).alias("parts"))
    schema = pa.schema([
        ("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int64()),
        ("loss_length", pa.int64()), ("tokens", pa.int64()), ("attachments", pa.list_(pa.struct([
            ("place", pa.int32()), ("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                visitor = Flattener(rates)
                for part in row["parts"] or ():
                    if part is not None:
                        visitor.visit(part)
                visitor.end_text()
                content = "".join(visitor.out)
                header = "### " + re.sub(r"([\\:\n])", r"\\\1", row["role"] or "") + ": "
                out.append({
                    "conv_id": row["conv_id"], "turn": row["turn"], "formatted": f"{header}{content}</turn>\n",
                    "loss_start": len(header), "loss_length": len(content) if row["role"] == learn_from else 0,
                    "tokens": sum(a["tokens"] for a in visitor.attachments), "attachments": visitor.attachments})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return rows.mapInArrow(run, SEGMENTS)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content of a formatted turn; placeholders of attachments stay in the content."""
    match = _SEGMENT.fullmatch(formatted)
    if match is None:
        raise ValueError("not a formatted turn")
    return re.sub(r"\\(.)", r"\1", match[1], flags=re.DOTALL), unescape(match[2])


def digest_conversations(segments: DataFrame) -> DataFrame:
    """Read formatted turns back and summarise each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed for
    every turn), ``loss_chars`` and ``loss_sha256`` (of the unescaped text under the loss
    ranges) and ``formatted_chars``. Turns are hashed as they stream by in order, so a
    conversation is never held in memory. Turns with equal numbers are ordered by content.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def finished():
            turns, loss, counts = state
            return pa.RecordBatch.from_pylist([{
                "conv_id": current[0], "n_turns": counts[0], "turns_sha256": turns.hexdigest(), "loss_chars": counts[1],
                "loss_sha256": loss.hexdigest(), "formatted_chars": counts[2]}], schema=schema)

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current != (row["conv_id"],):
                    if current is not None:
                        done.append(finished())
                    current, state = (row["conv_id"],), (hashlib.sha256(), hashlib.sha256(), [0, 0, 0])
                role, text = read_turn(row["formatted"])
                learned = unescape(row["formatted"][row["loss_start"]:row["loss_start"] + row["loss_length"]])
                state[0].update(f"{role}\n{text}\n".encode())
                state[1].update(learned.encode())
                for i, n in enumerate((1, len(learned), len(row["formatted"]))):
                    state[2][i] += n
            yield from pa.Table.from_batches(done, schema=schema).combine_chunks().to_batches()
        if current is not None:
            yield finished()

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    ordered = segments.select("conv_id", "turn", "formatted", "loss_start", "loss_length").repartition(
        "conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                   "formatted_chars long")
