"""Chat conversations as training text, from a declarative template.

A finite-state machine over roles says which turn may follow which. Every turn
becomes text segments with a flag that tells whether the loss counts there.
Control strings inside a turn's text are escaped so that they cannot be taken
for the template's own, and reading the text back restores them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``open`` role line break text ``close`` for each turn; ``follows`` maps a role to those that may come before."""

    open: str = "<|turn|>"
    close: str = "<|end|>"
    # Control strings of common chat formats. Each begins with < or [ and holds neither further on.
    controls: tuple[str, ...] = ("<|turn|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]")
    loss_roles: tuple[str, ...] = ("assistant",)
    start: str = ""
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("",),
            "user": ("", "system", "assistant"),
            "assistant": ("user",),
        }
    )

    def escape(self, text: Column) -> Column:
        """One backslash more between a control string's first character and the rest, however many are there."""
        for control in self.controls:
            first, rest = re.escape(control[0]), re.escape(control[1:])
            text = F.regexp_replace(text, f"({first})(\\\\*)({rest})", r"$1\\$2$3")
        return text

    def unescape(self, text: str) -> str:
        """One backslash less at the same places."""
        for control in self.controls:
            first, rest = re.escape(control[0]), re.escape(control[1:])
            text = re.sub(f"({first})\\\\(\\\\*)({rest})", r"\1\2\3", text)
        return text


def format_turns(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``turns`` with ``in_order`` and ``segments``, an array of (``text``, ``loss``).

    Rows have ``conv_id``, ``turn``, ``role`` and ``text``. ``in_order`` is
    false for a turn whose role may not follow the role before it. A null
    text or role counts as empty; line breaks in a role become spaces. Rows
    with the same ``turn`` are taken in the order of role and text.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    before = F.lag(role).over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    state = F.coalesce(before, F.lit(template.start))
    allowed = F.lit(False)
    for name, earlier in template.follows.items():
        allowed = F.when(role == name, state.isin(*earlier)).otherwise(allowed)

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    never = F.lit(False)
    return turns.withColumns(
        {
            "in_order": allowed,
            "segments": F.array(
                segment(F.concat(F.lit(template.open), template.escape(role), F.lit("\n")), never),
                segment(template.escape(F.coalesce("text", F.lit(""))), role.isin(*template.loss_roles)),
                segment(F.lit(template.close), never),
            ),
        }
    )


SUMMARY = (
    "conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, valid boolean"
)


def summarise(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation, read back from the segments of :func:`format_turns`.

    Turn count, digests of all turns and of the text under the loss mask,
    lengths in code points, and whether all turns were in order. Turns stream
    through in sorted order, so a conversation may be longer than memory.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A turn ends at the first closing string, as for any reader that sees the text alone.
        frame = re.compile(f"{re.escape(template.open)}([^\n]*)\n(.*?){re.escape(template.close)}", re.DOTALL)
        current, done = None, []

        def close() -> None:
            key, n, turns_hash, chars, loss_hash, length, valid = current
            done.append((key, n, turns_hash.hexdigest(), chars, loss_hash.hexdigest(), length, valid))

        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("conv_id", "in_order", "segments")]
            for key, in_order, segments in zip(*columns):
                if current is None or current[0] != key:
                    if current is not None:
                        close()
                    current = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                written = "".join(s["text"] for s in segments)
                role, text = map(template.unescape, frame.match(written).groups())
                learned = "".join(template.unescape(s["text"]) for s in segments if s["loss"])
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += len(written)
                current[6] &= in_order
            if done:
                yield _rows(done, batch.schema.field("conv_id").type)
                done.clear()
        if current is not None:
            close()
            yield _rows(done, batch.schema.field("conv_id").type)

    def _rows(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        kinds = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        names = [part.split()[0] for part in SUMMARY.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    in_order = (
        formatted.select("conv_id", "turn", "role", "text", "in_order", "segments")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "in_order", "segments")
    )
    return in_order.mapInArrow(read, SUMMARY.format(kind=formatted.schema["conv_id"].dataType.simpleString()))
