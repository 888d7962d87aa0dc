"""Format conversations for training, with role markers, loss masks and turn order validation.

A template defines a finite-state machine whose state is the previous turn's role. Each transition
depends only on the preceding turn, so a conversation of any length can be split across tasks.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    isnull,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_replace,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ticktally.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    get_parent_indices,
    find_run_offsets,
)
from ticktally.llm.frames import limit_arrow_batch_size, sanitized_text
from ticktally.operators.ordered import Lead, Lag, RunningSum, ordered_scan
from ticktally.sources.storage import materialize

# The state before the first turn.
START = None

ESCAPE_CHAR = "\\"

# The segments of a turn, in order. Only the first turn has an opening.
SEGMENT_PARTS = ("opening", "prefix", "text", "suffix")

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "in_order": pa.bool_(),
        "complete": pa.bool_(),
    }
)
_DIGEST_BATCH_ROWS = 4096


@dataclass(frozen=True)
class RoleFormat:
    """A role's prefix and suffix, and whether its text and suffix are included in the loss mask."""

    prefix: str
    suffix: str
    loss: bool = False
    suffix_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Per-role turn formatting and the allowed transitions between roles."""

    roles: Mapping[str, RoleFormat]
    # Maps each state to the roles allowed next. A role's name is also the resulting state.
    transitions: Mapping[str | None, Sequence[str]]
    final_states: Sequence[str]
    # Control strings reserved for the template. They are escaped when they appear in turn text.
    controls: Sequence[str]
    opening: str = ""
    # Fallback markers for unknown roles: before the role name, after it, and after the text.
    stranger: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "\n")

    def __post_init__(self):
        if any(
            len(control) < 2 or ESCAPE_CHAR in control for control in self._reserved
        ):
            raise ValueError(
                "a control string needs two or more characters, and no backslash"
            )
        if len({fmt.prefix for fmt in self.roles.values()}) < len(self.roles):
            raise ValueError("every role needs a prefix of its own")

    @property
    def _reserved(self) -> list[str]:
        return [*self.controls, *self.stranger[:2]]

    def escape(self, text: Column) -> Column:
        """Put a backslash after each backslash, and after each control string's first character."""
        patterns = [
            rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)" for control in self._reserved
        ]
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from ``state`` to ``role`` is allowed."""
        cases = [
            when(state.eqNullSafe(from_state), role.isin(*next_roles))
            for from_state, next_roles in self.transitions.items()
        ]
        return coalesce(*cases, lit(False))

    def segments(self, role: Column, text: Column, is_first: Column) -> Column:
        """Build a (``part``, ``text``, ``loss``) struct for each of a turn's ``SEGMENT_PARTS``."""

        def get_role_field(field: str, default: Column | str | bool) -> Column:
            cases = [
                when(role == name, getattr(fmt, field))
                for name, fmt in self.roles.items()
            ]
            return coalesce(*cases, lit(default))

        role_open, role_close, default_suffix = map(lit, self.stranger)
        texts = (
            when(is_first, self.opening),
            get_role_field("prefix", concat(role_open, self.escape(role), role_close)),
            self.escape(text),
            get_role_field("suffix", default_suffix),
        )
        mask = (
            False,
            False,
            get_role_field("loss", False),
            get_role_field("suffix_loss", False),
        )
        return array(
            *(
                struct(
                    lit(part).alias("part"), text.alias("text"), lit(loss).alias("loss")
                )
                for part, text, loss in zip(SEGMENT_PARTS, texts, mask)
            )
        )

    def role_of(self, prefix: Column) -> Column:
        """Parse the role name from a formatted prefix."""
        n_open, n_close = map(len, self.stranger[:2])
        parsed = self.unescape(
            substring(prefix, n_open + 1, length(prefix) - n_open - n_close)
        )
        cases = [when(prefix == fmt.prefix, name) for name, fmt in self.roles.items()]
        return coalesce(*cases, parsed)


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleFormat("<<SYS>>\n", "\n<</SYS>>\n"),
        "user": RoleFormat("[INST] ", " [/INST]"),
        "assistant": RoleFormat("[REPLY] ", "</s>", loss=True),
        "tool": RoleFormat("[TOOL] ", " [/TOOL]"),
    },
    transitions={
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("tool", "assistant"),
    },
    final_states=("assistant",),
    controls="<s> </s> <<SYS>> <</SYS>> [INST] [/INST] [REPLY] [TOOL] [/TOOL]".split(),
    opening="<s>",
)


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Explode rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per segment.

    Concatenating ``text`` in ``segment`` order gives the formatted conversation. Each segment has
    a ``part`` and a ``loss`` flag, plus its turn's zero-based ``position``, whether the transition
    was ``allowed``, and whether the conversation ``may_end`` there. The final segment has
    ``is_last`` set. Out-of-order turns are flagged but still formatted, and the state machine
    continues from their role.

    A null text or role is treated as empty, and null turn numbers sort last. Ties are broken by
    role and then by text hash; duplicate rows become repeated turns. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored.
    """
    cleaned_df = turns.select(
        col("conv_id").cast("long"),
        isnull("turn").alias("unnumbered"),
        "turn",
        make_valid_utf8(coalesce("role", lit(""))).alias("role"),
        sanitized_text(),
    ).withColumn("tie", xxhash64("text"))
    order_by = ["unnumbered", "turn", "role", "tie"]
    lag_lead = {"state": Lag("role"), "next_role": Lead("role")}
    scanned_df = ordered_scan(
        cleaned_df, ["conv_id"], order_by, **lag_lead, count=RunningSum(lit(1))
    )
    role, position = col("role"), col("count") - 1
    segments_df = scanned_df.select(
        "conv_id",
        position.alias("position"),
        template.allows(col("state"), role).alias("allowed"),
        role.isin(*template.final_states).alias("may_end"),
        "next_role",
        posexplode(template.segments(role, col("text"), position == 0)),
    )
    segment_idx = (col("position") * (len(SEGMENT_PARTS) - 1) + col("pos")).alias(
        "segment"
    )
    is_last = (isnull("next_role") & (col("pos") == len(SEGMENT_PARTS) - 1)).alias(
        "is_last"
    )
    return segments_df.where("col.text is not null").select(
        "conv_id", segment_idx, "col.*", "position", "allowed", "may_end", is_last
    )


def digest_conversations(
    segments: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Decode formatted segments and compute a digest of each conversation to audit the output.

    ``turns_sha256`` covers each turn's role and text, both followed by a line feed. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under the loss mask. A conversation is ``in_order``
    if all its turns were allowed, and ``complete`` if it ends in a final state.

    Segments may arrive in any order. A conversation that is contiguous and sorted within a single
    batch, as nearly all are after ``format_turns``, is digested map-side. Only the rest are
    shuffled. Partial SHA-256 hashes cannot be merged, so each conversation streams through a single
    task, batch by batch.
    """
    limit_arrow_batch_size(segments.sparkSession)
    text = col("text")
    decoded = when(col("part") == "prefix", template.role_of(text))
    decoded = decoded.when(col("part") == "text", template.unescape(text))
    decoded_df = segments.select(
        *"conv_id segment is_last loss allowed may_end".split(),
        (col("part") == "prefix").alias("opens_turn"),
        col("part").isin("prefix", "text").alias("is_spoken"),
        length(text).alias("chars"),
        decoded.otherwise(text).alias("decoded"),
    )
    digest_schema = from_arrow_schema(_DIGEST_SCHEMA)
    schema = (
        StructType()
        .add("digest", digest_schema)
        .add("stray", decoded_df.schema.toNullable())
    )
    map_side_df = materialize(
        decoded_df.mapInArrow(_digest_complete_conversations, schema)
    )
    shuffled_digests_df = (
        map_side_df.where("stray is not null")
        .select("stray.*")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(_digest_sorted_segments, digest_schema)
    )
    return (
        map_side_df.where("digest is not null")
        .select("digest.*")
        .union(shuffled_digests_df)
    )


def _digest_complete_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Digest sorted conversations fully contained in a batch; emit other segments as ``stray``."""
    for batch in batches:
        offsets = _find_conversation_offsets(batch)
        conv_idx = get_parent_indices(offsets)
        is_in_order = (
            batch["segment"].to_numpy() == np.arange(len(batch)) - offsets[conv_idx]
        )
        has_last = np.asarray(batch["is_last"])[offsets[1:] - 1]
        is_complete = (np.logical_and.reduceat(is_in_order, offsets[:-1]) & has_last)[
            conv_idx
        ]
        remaining = batch.filter(~is_complete).to_struct_array()
        null_digests = pa.nulls(len(remaining), pa.struct(_DIGEST_SCHEMA))
        yield pa.record_batch({"digest": null_digests, "stray": remaining})
        for digests in _digest_sorted_segments([batch.filter(is_complete)]):
            null_segments = pa.nulls(len(digests), remaining.type)
            yield pa.record_batch(
                {"digest": digests.to_struct_array(), "stray": null_segments}
            )


def _digest_sorted_segments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield digests for conversations whose segments are contiguous and sorted."""
    chunks = (chunk for batch in batches for chunk in _iter_conversation_chunks(batch))
    digests = (
        (key, *_digest_chunks(group)) for key, group in groupby(chunks, itemgetter(0))
    )
    while rows := list(islice(digests, _DIGEST_BATCH_ROWS)):
        yield pa.record_batch(list(map(list, zip(*rows))), _DIGEST_SCHEMA)


def _find_conversation_offsets(batch: pa.RecordBatch) -> np.ndarray:
    conv_ids = batch["conv_id"]
    return find_run_offsets(
        conv_ids.fill_null(0).to_numpy(), np.asarray(conv_ids.is_null())
    )


def _iter_conversation_chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Return (id, turn bytes, loss bytes, counts, ``may_end``) for each conversation in a batch."""
    offsets = _find_conversation_offsets(batch)
    decoded = batch["decoded"]

    def sum_by_conversation(values) -> np.ndarray:
        return np.diff(lengths_to_offsets(np.asarray(values))[offsets])

    def concat_by_conversation(mask_col: str, terminator: str) -> Iterator[np.ndarray]:
        data, byte_offsets = from_binary(
            pc.binary_join_element_wise(decoded.filter(batch[mask_col]), "", terminator)
        )
        chunk_offsets = byte_offsets[
            lengths_to_offsets(np.asarray(batch[mask_col]))[offsets]
        ]
        return (data[start:end] for start, end in pairwise(chunk_offsets.tolist()))

    loss_chars = pc.if_else(batch["loss"], pc.utf8_length(decoded), 0)
    metrics = (
        batch["opens_turn"],
        loss_chars,
        batch["chars"],
        pc.invert(batch["allowed"]),
    )
    return zip(
        batch["conv_id"].take(offsets[:-1]).to_pylist(),
        concat_by_conversation("is_spoken", "\n"),
        concat_by_conversation("loss", ""),
        np.stack([sum_by_conversation(values) for values in metrics], axis=1),
        batch["may_end"].take(offsets[1:] - 1).to_pylist(),
    )


def _digest_chunks(chunks: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = 0
    for _, turn_bytes, loss_bytes, counts, may_end in chunks:
        turns_hash.update(turn_bytes)
        loss_hash.update(loss_bytes)
        totals = totals + counts
    n_turns, loss_chars, formatted_chars, n_disallowed = totals.tolist()
    digest_fields = turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
    return n_turns, *digest_fields, formatted_chars, n_disallowed == 0, may_end
