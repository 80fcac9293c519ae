"""Format conversations into training texts with a loss mask, using only native Spark expressions.

With the default template, two user turns followed by an assistant turn are formatted as::

    <|start|>user<|message|>Hello<|next|>Anyone there?<|end|><|start|>assistant<|message|>Yes.<|end|>
"""

from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.frames import evaluate_once, lookup_join, with_group_position
from tillcast.runtime import materialize

_NEIGHBOUR_OFFSETS = {"role_before": 1, "role_after": -1}
_BLOCKS_TYPE = "array<struct<role string, texts array<string>>>"
_CURSOR_TYPE = "struct<at bigint, spans array<struct<start bigint, length bigint>>>"


def _escape_regex(text: str) -> str:
    """Return a regex that matches ``text`` literally. ``text`` must not contain a backslash."""
    return rf"\Q{text}\E"


@dataclass(frozen=True)
class ChatTemplate:
    r"""The control strings that delimit turns, and the rules for escaping them.

    A control string inside a text or role is escaped by inserting a backslash after its first character, as in
    ``<\/s>``, even if it already has backslashes there. Unescaping removes one backslash. Other text is unchanged.

    Attributes:
        turn_start: Precedes the role.
        role_end: Separates the role from the text.
        joiner: Separates consecutive turns of the same role, which are merged under one header.
        turn_end: Follows the last text under a header.
        reserved: Additional strings that a tokenizer may interpret as control tokens.
        trained_roles: The roles whose texts are included in the loss mask.
    """

    turn_start: str = "<|start|>"
    role_end: str = "<|message|>"
    joiner: str = "<|next|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "A control string is an opening character and then others, without a backslash."
            )
        if any(
            control.startswith(other)
            for control, other in permutations(self.controls, 2)
        ):
            raise ValueError("No control string may begin with another.")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that need escaping."""
        return (
            self.turn_start,
            self.role_end,
            self.joiner,
            self.turn_end,
            *self.reserved,
        )

    def _opening(self, backslash_pattern: str) -> str:
        """Build a regex that captures a control string's first character when ``backslash_pattern`` follows it."""
        suffixes: dict[str, list[str]] = {}
        for control in self.controls:
            suffixes.setdefault(_escape_regex(control[0]), []).append(
                _escape_regex(control[1:])
            )
        return (
            "("
            + "|".join(
                f"{first}(?={backslash_pattern}(?:{'|'.join(rest)}))"
                for first, rest in suffixes.items()
            )
            + ")"
        )

    def escape(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        return F.regexp_replace(text, self._opening(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return F.regexp_replace(text, self._opening(r"\\++") + r"\\", "$1")

    def heading(self, role: Column) -> Column:
        """Build the header that precedes the first text of a role."""
        return F.concat(F.lit(self.turn_start), self.escape(role), F.lit(self.role_end))

    def parse(self, formatted: Column, open_role: Column | None = None) -> Column:
        """Parse a formatted text into its original, unmerged turns: an array of ``role`` and ``text`` structs.

        Pass ``open_role`` to parse a segment that continues under the previous segment's last header.
        """
        if open_role is not None:
            with_header = F.concat(
                self.heading(open_role),
                F.substr(formatted, F.lit(len(self.joiner) + 1)),
            )
            formatted = F.coalesce(with_header, formatted)

        def split(text: Column, control: str) -> Column:
            return F.split(text, _escape_regex(control), -1)

        def parse_block(block: Column) -> Column:
            escaped_role = F.substr(
                F.substring_index(block, self.role_end, 1),
                F.lit(len(self.turn_start) + 1),
            )
            role = self.unescape(escaped_role).alias("role")
            texts = split(F.substring_index(block, self.role_end, -1), self.joiner)
            return F.transform(
                texts, lambda text: F.struct(role, self.unescape(text).alias("text"))
            )

        return F.flatten(
            F.transform(
                F.array_remove(split(formatted, self.turn_end), ""), parse_block
            )
        )

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the texts covered by the loss mask."""
        return F.transform(
            loss_spans,
            lambda span: self.unescape(
                formatted.substr(span["start"] + 1, span["length"])
            ),
        )


def _assign_segments(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add ``segment`` and ``segments``. Only conversations longer than ``max_turns`` need row numbering.

    Each turn next to a segment boundary also emits a row into the adjacent segment that carries only its role, as
    ``role_before`` or ``role_after``.
    """
    null_role = F.lit(None).cast("string")
    defaults = {
        "segments": F.lit(1).cast("long"),
        "segment": F.lit(0).cast("long"),
    } | dict.fromkeys(_NEIGHBOUR_OFFSETS, null_role)
    segment_counts = turns.groupBy("conv_id").agg(
        F.ceil(F.count("*") / max_turns).alias("segments")
    )
    long_chats = materialize(segment_counts.filter(F.col("segments") > 1))
    if long_chats.count() == 0:
        return turns.withColumns(defaults)
    numbered = with_group_position(
        lookup_join(turns, long_chats, ["conv_id"], "inner"),
        ["conv_id"],
        [F.col("said")],
        "at",
    )
    position = F.col("at")
    segmented = numbered.withColumn("segment", F.floor(position / max_turns)).drop("at")
    for name, offset in _NEIGHBOUR_OFFSETS.items():
        segment = F.floor((position + offset) / max_turns)
        boundary_turns = numbered.filter(
            (segment != F.floor(position / max_turns))
            & segment.between(0, F.col("segments") - 1)
        )
        boundary_roles = boundary_turns.select(
            "conv_id",
            "segments",
            segment.alias("segment"),
            F.col("said.role").alias(name),
        )
        segmented = segmented.unionByName(boundary_roles, allowMissingColumns=True)
    return (
        lookup_join(turns, long_chats, ["conv_id"], "left_anti")
        .withColumns(defaults)
        .unionByName(segmented)
    )


def _merge_roles(turns: Column, template: ChatTemplate) -> Column:
    """Merge consecutive same-role entries of the sorted ``turns`` into blocks of ``role`` and escaped ``texts``."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        text = F.array(template.escape(turn["text"]))
        is_same_role = last_block["role"].eqNullSafe(turn["role"])
        texts = F.when(is_same_role, F.concat(last_block["texts"], text)).otherwise(
            text
        )
        completed_blocks = F.slice(blocks, 1, F.size(blocks) - is_same_role.cast("int"))
        return F.concat(
            completed_blocks,
            F.array(F.struct(turn["role"].alias("role"), texts.alias("texts"))),
        )

    return F.aggregate(turns, F.array().cast(_BLOCKS_TYPE), append_turn)


def _apply_template(blocks: Column, template: ChatTemplate) -> Column:
    """Return each ``text`` with its template prefix (``before``), suffix (``after``) and ``trained`` flag."""

    def format_block(block: Column, block_index: Column) -> Column:
        continues_previous = (block_index == 0) & (
            block["role"] == F.col("role_before")
        )
        continues_in_next = (block_index == F.size(blocks) - 1) & (
            block["role"] == F.col("role_after")
        )
        prefix = F.when(continues_previous, template.joiner).otherwise(
            template.heading(block["role"])
        )
        suffix = F.when(continues_in_next, "").otherwise(template.turn_end)
        return F.transform(
            block["texts"],
            lambda text, index: F.struct(
                F.when(index == 0, prefix).otherwise(template.joiner).alias("before"),
                text.alias("text"),
                F.when(index == F.size(block["texts"]) - 1, suffix)
                .otherwise("")
                .alias("after"),
                block["role"].isin(*template.trained_roles).alias("trained"),
            ),
        )

    return F.flatten(F.transform(blocks, format_block))


def _loss_spans(parts: Column) -> Column:
    def advance(cursor: Column, part: Column) -> Column:
        start = cursor["at"] + F.length(part["before"])
        length = F.length(part["text"]).cast("long")
        with_span = F.concat(
            cursor["spans"],
            F.array(F.struct(start.alias("start"), length.alias("length"))),
        )
        spans = F.when(part["trained"], with_span).otherwise(cursor["spans"])
        return F.struct(
            (start + length + F.length(part["after"])).alias("at"), spans.alias("spans")
        )

    return F.aggregate(
        parts,
        F.struct(F.lit(0), F.array()).cast(_CURSOR_TYPE),
        advance,
        lambda cursor: cursor["spans"],
    )


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), max_turns: int = 1024
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one text per conversation.

    Turns are sorted by ``turn``, nulls last, with ties broken by role and text. All rows are kept, including
    duplicates. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Empty input returns no rows. To bound the group size per task, a conversation longer than ``max_turns`` is split
    into segments, which concatenate in order to exactly the unsplit text. A task holds a few copies of a segment's
    texts in memory, so lower ``max_turns`` if turns are very long.

    Returns:
        ``conv_id``, the zero-based ``segment``, the conversation's number of ``segments``, the ``formatted`` text,
        and ``loss_spans``: the zero-based ``start`` and the ``length`` of each trained text, in code points. If a
        segment continues under the previous segment's last header, ``open_role`` holds that role.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turn_structs = turns.select(
        "conv_id",
        F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text).alias(
            "said"
        ),
    )
    group_keys = ["conv_id", "segment", "segments"]
    agg_exprs = F.sort_array(F.collect_list("said")).alias("turns"), *[
        F.max(name).alias(name) for name in _NEIGHBOUR_OFFSETS
    ]
    chats = (
        _assign_segments(turn_structs, max_turns).groupBy(group_keys).agg(*agg_exprs)
    )
    chats = evaluate_once(chats, blocks=_merge_roles(F.col("turns"), template))
    chats = evaluate_once(chats, marked=_apply_template(F.col("blocks"), template))
    formatted = F.array_join(
        F.transform(
            "marked", lambda part: F.concat(part.before, part.text, part.after)
        ),
        "",
    )
    open_role = F.when(
        F.col("blocks")[0]["role"] == F.col("role_before"), F.col("role_before")
    ).alias("open_role")
    return chats.select(
        *group_keys,
        formatted.alias("formatted"),
        _loss_spans(F.col("marked")).alias("loss_spans"),
        open_role,
    )


def audit_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parse the output of ``format_chats`` and compute checksums for reconciling it with the source rows.

    SHA-256 digests cannot be merged, so unlike in formatting, a single task holds all segments of a conversation.

    Returns:
        Per conversation: ``n_turns``, ``turns_sha256`` over the newline-terminated roles and texts, the
        ``loss_chars`` and ``loss_sha256`` of the trained texts, and ``formatted_chars``.
    """
    parsed = chats.withColumn(
        "turns", template.parse(F.col("formatted"), F.col("open_role"))
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    segments = parsed.select(
        "conv_id",
        "segment",
        "segments",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("lines"),
        F.array_join(
            template.trained_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

    def concat_segments(name: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("segment", name)))[name], ""
        ).alias(name)

    long_chats = segments.filter("segments > 1").groupBy("conv_id")
    reassembled = long_chats.agg(
        F.sum("n_turns"),
        concat_segments("lines"),
        concat_segments("trained"),
        F.sum("formatted_chars"),
    )
    conversations = (
        segments.filter("segments = 1").drop("segment", "segments").union(reassembled)
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
