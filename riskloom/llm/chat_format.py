"""Render conversations as training text with a loss mask, using only DataFrame expressions.

The turns of a conversation are collected and sorted, consecutive turns with the same role are merged into one
message, and the messages are concatenated with the template's delimiters. The format is lossless: merged turns are
separated by a dedicated delimiter, and control strings inside a text are escaped with a backslash so that content
cannot be mistaken for a delimiter. Texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    lag,
    lead,
    length,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from riskloom.functions.columns import alias_columns
from riskloom.llm.conversations import (
    CHUNK_KEYS,
    TURNS_PER_CHUNK,
    collect_sorted_chunks,
    assign_turn_chunks,
)
from riskloom.llm.corpus import let
from riskloom.operators.skew import filter_by_keys
from riskloom.runtime import materialize

_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, start_byte: bigint, end_byte: bigint>>"
)
_INSTRUCTION_DELIMITERS = {
    "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format.

    ``roles`` maps each known role to its opening and closing delimiters. Any other role is written by name, and
    ``other_role`` holds the delimiters before the name, between name and message, and after the message. ``joiner``
    separates merged turns within a message. ``reserved`` strings are escaped even though the template never emits them.

    Control strings must not be able to overlap. Strings of the form ``<this>`` or ``[THIS]`` always satisfy this.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=_INSTRUCTION_DELIMITERS.copy
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    joiner: str = "[MORE]"
    reserved: tuple[str, ...] = ("<unk>",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            is_prefix = any(
                other != control and other.startswith(control)
                for other in self.controls
            )
            if (
                len(control) < 2
                or "\\" in control
                or first_chars.intersection(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"The control string {control!r} could overlap another or an escape."
                )
        non_closing = [self.begin, self.joiner, *self.openings, *self.other_role[:2]]
        if len(set(non_closing) - set(self.closings)) < len(non_closing):
            raise ValueError("Only closing marks may be used more than once.")

    @property
    def openings(self) -> list[str]:
        return [opening for opening, _ in self.roles.values()]

    @property
    def closings(self) -> list[str]:
        return [*(closing for _, closing in self.roles.values()), self.other_role[2]]

    @property
    def controls(self) -> list[str]:
        return [
            self.begin,
            self.joiner,
            *self.openings,
            *self.closings,
            *self.other_role,
            *self.reserved,
        ]

    def escape(self, text: Column) -> Column:
        """Double every backslash and insert one after the first character of every control string."""
        return regexp_replace(
            text, rf"(?s)(?={_build_alternation_regex(self.controls)}|\\).", r"$0\\"
        )

    def opening(self, role: Column) -> Column:
        fallback = concat(
            lit(self.other_role[0]), self.escape(role), lit(self.other_role[1])
        )
        return coalesce(
            *(
                when(role == name, delimiters[0])
                for name, delimiters in self.roles.items()
            ),
            fallback,
        )

    def closing(self, role: Column) -> Column:
        known_closings = (
            when(role == name, delimiters[1]) for name, delimiters in self.roles.items()
        )
        return coalesce(*known_closings, lit(self.other_role[2]))


INSTRUCTION_TEMPLATE = ChatTemplate()
CHAT_MARKUP_TEMPLATE = ChatTemplate(
    "<|startoftext|>",
    {},
    ("<|im_start|>", "<|im_sep|>", "<|im_end|>"),
    "<|im_more|>",
    ("<|endoftext|>",),
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    stretch_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Return one row per conversation, with ``conv_id``, ``text`` and ``loss_spans``.

    The spans cover the text of the ``loss_roles``, excluding delimiters. Each has ``start`` and ``end`` in code points
    and ``start_byte`` and ``end_byte`` in UTF-8 bytes, with exclusive ends. An empty text counts as a turn but has no
    span. Texts are never truncated, and empty input produces an empty result. See ``conversations`` for the handling
    of nulls, ties and duplicate rows.

    The few conversations that span multiple chunks of ``stretch_turns`` turn numbers are formatted chunk by chunk
    across tasks and then concatenated. Use ``format_chat_chunks`` if a conversation is too large for a single row.
    """
    chunked_turns = assign_turn_chunks(turns, stretch_turns)
    conv_flags = chunked_turns.groupBy("conv_id").agg(
        (F.min("stretch") < F.max("stretch")).alias("is_long")
    )
    long_ids = materialize(conv_flags.where("is_long").select("conv_id"))
    short_turns, maybe_long_turns = (
        filter_by_keys(chunked_turns, col("conv_id"), long_ids, how)
        for how in ("left_anti", "left_semi")
    )
    single_chunk_cols = {
        "piece_no": lit(0),
        "role_before": lit(None),
        "role_after": lit(None),
    }
    short_chats = _render_chunks(
        collect_sorted_chunks(short_turns).withColumns(single_chunk_cols),
        template,
        loss_roles,
    ).drop("piece_no")
    return short_chats.union(
        _concat_chunks(
            format_chat_chunks(maybe_long_turns, template, loss_roles, stretch_turns)
        )
    )


def format_chat_chunks(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    stretch_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Like ``format_chats``, but return one row per chunk, so a full conversation is never collected in one task.

    Concatenating the texts in ``piece_no`` order gives the full text. Span offsets are relative to their chunk.
    """
    chunked_turns = assign_turn_chunks(turns, stretch_turns)
    return _render_chunks(
        collect_sorted_chunks(chunked_turns).join(
            _get_adjacent_roles(chunked_turns).hint("merge"), CHUNK_KEYS
        ),
        template,
        loss_roles,
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Parse a complete formatted conversation into the ``role`` and ``text`` of each turn, splitting merged turns."""
    name_prefix, name_suffix, _ = template.other_role
    header_regex = rf"(?s)\A(?:{_build_alternation_regex([*template.openings, name_prefix])}.*?{_build_alternation_regex([name_suffix])})"

    def parse_message(message: Column) -> Column:
        role_name = substr(
            substring_index(message, name_suffix, 1), lit(len(name_prefix) + 1)
        )
        known_roles = (
            when(message.startswith(delimiters[0]), role)
            for role, delimiters in template.roles.items()
        )
        texts = split(
            regexp_replace(message, header_regex, ""),
            _build_alternation_regex([template.joiner]),
        )
        return let(
            coalesce(*known_roles, unescape(role_name)),
            lambda role: transform(
                texts,
                lambda part: struct(role.alias("role"), unescape(part).alias("text")),
            ),
        )

    messages = split(
        substr(text, lit(len(template.begin) + 1)),
        _build_alternation_regex(template.closings),
    )
    return flatten(transform(array_remove(messages, ""), parse_message))


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""

    def slice_spans(text_bytes: Column) -> Column:
        return transform(
            spans,
            lambda span: substr(
                text_bytes, span.start_byte + 1, span.end_byte - span.start_byte
            ).cast("string"),
        )

    return unescape(array_join(let(text.cast("binary"), slice_spans), ""))


def unescape(text: Column) -> Column:
    """Reverse ``ChatTemplate.escape``."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _build_alternation_regex(strings: Iterable[str]) -> str:
    return "|".join(rf"\Q{string}\E" for string in dict.fromkeys(strings))


def _get_adjacent_roles(chunked_turns: DataFrame) -> DataFrame:
    """Return each chunk's index in its conversation and the roles just before and after it, without reading any text."""
    turn_role = struct("turn", "role")
    boundaries = chunked_turns.groupBy(*CHUNK_KEYS).agg(
        F.min(turn_role).alias("first"), F.max(turn_role).alias("last")
    )
    window = Window.partitionBy("conv_id").orderBy("stretch")
    return boundaries.select(
        *CHUNK_KEYS,
        (row_number().over(window) - 1).alias("piece_no"),
        lag("last.role").over(window).alias("role_before"),
        lead("first.role").over(window).alias("role_after"),
    )


def _render_chunks(
    chunks: DataFrame, template: ChatTemplate, loss_roles: Sequence[str]
) -> DataFrame:
    def concat_fragments(fragments: Column) -> Column:
        text = array_join(
            transform(
                fragments,
                lambda fragment: concat(fragment.lead, fragment.text, fragment.tail),
            ),
            "",
        )
        return array(
            struct(
                text.alias("text"), _compute_loss_spans(fragments).alias("loss_spans")
            )
        )

    fragments = let(
        _merge_consecutive_turns(col("turns")),
        lambda messages: _build_fragments(messages, template, loss_roles),
    )
    return chunks.select(
        "conv_id", "piece_no", inline(let(fragments, concat_fragments))
    )


def _concat_chunks(chunks: DataFrame) -> DataFrame:
    window = Window.partitionBy("conv_id").orderBy("piece_no")
    sizes = {"chars_before": length("text"), "bytes_before": octet_length("text")}
    with_offsets = chunks.withColumns(
        {name: F.sum(size).over(window) - size for name, size in sizes.items()}
    )

    def shift_span(span: Column) -> Column:
        char_offset = col("chars_before")
        byte_offset = col("bytes_before")
        return struct(
            span.start + char_offset,
            span.end + char_offset,
            span.start_byte + byte_offset,
            span.end_byte + byte_offset,
        )

    chunk = struct(
        "piece_no",
        "text",
        transform("loss_spans", shift_span).cast(_SPANS_TYPE).alias("loss_spans"),
    )
    grouped = with_offsets.groupBy("conv_id").agg(
        sort_array(collect_list(chunk)).alias("pieces")
    )
    return grouped.select(
        "conv_id", array_join("pieces.text", ""), flatten("pieces.loss_spans")
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, with one ``role`` and its ``texts`` per run of same-role turns."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = get(messages, F.size(messages) - 1)
        is_same_role = last.role == turn.role
        preceding = when(
            is_same_role, F.slice(messages, 1, F.size(messages) - 1)
        ).otherwise(messages)
        texts = when(is_same_role, concat(last.texts, array(turn.text))).otherwise(
            array(turn.text)
        )
        return concat(
            preceding, array(struct(turn.role.alias("role"), texts.alias("texts")))
        )

    return aggregate(turns, array().cast(_MESSAGES_TYPE), append_turn)


def _build_fragments(
    messages: Column, template: ChatTemplate, loss_roles: Sequence[str]
) -> Column:
    """Return each escaped ``text`` with its ``lead`` and ``tail`` delimiters. A message may span multiple chunks."""

    def build_message_fragments(message: Column, message_index: Column) -> Column:
        continues_previous = (message_index == 0) & message.role.eqNullSafe(
            col("role_before")
        )
        continues_in_next = (
            message_index == F.size(messages) - 1
        ) & message.role.eqNullSafe(col("role_after"))
        begin = when(
            (message_index == 0) & (col("piece_no") == 0), template.begin
        ).otherwise("")

        def build_fragment(text: Column, text_index: Column) -> Column:
            is_first = (text_index == 0) & ~continues_previous
            is_last = (text_index == F.size(message.texts) - 1) & ~continues_in_next
            fields = {
                "lead": when(
                    is_first, concat(begin, template.opening(message.role))
                ).otherwise(template.joiner),
                "text": template.escape(text),
                "tail": when(is_last, template.closing(message.role)).otherwise(""),
                "learned": message.role.isin(*loss_roles),
            }
            return struct(*alias_columns(fields))

        return transform(message.texts, build_fragment)

    return flatten(transform(messages, build_message_fragments))


def _compute_loss_spans(fragments: Column) -> Column:
    acc_type = f"struct<chars: bigint, octets: bigint, spans: {_SPANS_TYPE}>"

    def accumulate_spans(acc: Column, fragment: Column) -> Column:
        start = acc.chars + length(fragment.lead)
        start_byte = acc.octets + octet_length(fragment.lead)
        end = start + length(fragment.text)
        end_byte = start_byte + octet_length(fragment.text)
        extended_spans = concat(
            acc.spans, array(struct(start, end, start_byte, end_byte)).cast(_SPANS_TYPE)
        )
        spans = when(
            fragment.learned & (fragment.text != ""), extended_spans
        ).otherwise(acc.spans)
        return struct(
            end + length(fragment.tail), end_byte + octet_length(fragment.tail), spans
        ).cast(acc_type)

    return aggregate(
        fragments, struct(lit(0), lit(0), array()).cast(acc_type), accumulate_spans
    ).spans
