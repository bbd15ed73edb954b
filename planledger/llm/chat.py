"""Render conversations with typed content parts as training text, and parse that text back.

The chat template renders a turn as ``<s>[ROLE]role[/ROLE]content</s>``, with parts separated by
newlines. Attachments become placeholders such as ``<|image_1|>``, numbered across the conversation.
Control tokens in a text or role are escaped by inserting a backslash after their first character.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.llm.text import let, null_to_empty, total
from planledger.operators.ordered import with_window_columns, sum_preceding

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
TURNS_PER_SEGMENT = 256

TURN_START = "<s>[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "</s>"
_MARKER_TOKEN_COUNT = 4

# Control tokens of this and other common chat templates, without their first character.
_ANGLE_SUFFIX_PATTERN = r"/?s>|/?SYS>>|\|\w+\|>"
_BRACKET_SUFFIX_PATTERN = r"/?(?:ROLE|INST)\]"
_CONTROL_START_PATTERN = (
    rf"<(?=\\*+(?:{_ANGLE_SUFFIX_PATTERN}))|\[(?=\\*+(?:{_BRACKET_SUFFIX_PATTERN}))"
)


def escape(text: Column) -> Column:
    """Escape every control token. Already escaped tokens get an additional backslash."""
    return F.regexp_replace(text, _CONTROL_START_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    """Unescape control tokens. Exact inverse of :func:`escape`."""
    return F.regexp_replace(text, rf"({_CONTROL_START_PATTERN})\\", "$1")


def part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted :data:`PART_FIELDS` are null."""
    fields = {"type": F.lit(part_type), **fields}
    return F.struct(
        *(
            fields.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


@dataclass(frozen=True)
class PartVisitor:
    """Defines the rendered output and expanded token count for each type of content part.

    Subclass for models that count tokens differently. Missing sizes default to the minimum.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 170
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Return a part's attachment ``kind`` (null for text), ``text``, ``uri`` and ``tokens``."""
        return (
            F.when(part.type == "image", self.visit_image(part))
            .when(part.type == "audio", self.visit_audio(part))
            .when(part.type == "document", self.visit_document(part))
            .when((part.type == "text") | part.uri.isNull(), self.visit_text(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Escape text and estimate one token per word and per other non-whitespace character."""
        text = null_to_empty(part.text)
        n_tokens = F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|\S"))
        return self._flat(None, part, n_tokens).withField("text", escape(text))

    def visit_image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            self._units(dim / self.tile_pixels) for dim in (part.width, part.height)
        )
        return self._flat("image", part, tiles_x * tiles_y * self.tokens_per_tile)

    def visit_audio(self, part: Column) -> Column:
        return self._flat(
            "audio", part, self._units(part.seconds * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self._flat(
            "document", part, self._units(part.pages) * self.tokens_per_page
        )

    def visit_unknown(self, part: Column) -> Column:
        """Treat an attachment of unrecognized type as a single-token ``file``."""
        return self._flat("file", part, F.lit(1))

    @staticmethod
    def _units(amount: Column) -> Column:
        return F.greatest(F.ceil(amount), F.lit(1))

    @staticmethod
    def _flat(kind: str | None, part: Column, n_tokens: Column) -> Column:
        return F.struct(
            F.lit(kind).cast("string").alias("kind"),
            F.lit("").alias("text"),
            part.uri.alias("uri"),
            n_tokens.cast("bigint").alias("tokens"),
        )


def format_conversations(
    turns_df: DataFrame,
    parts: Column | str | None = None,
    visitor: PartVisitor = PartVisitor(),
    target_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``parts`` or ``text``.

    Returns one row per ``segment`` of at most ``turns_per_segment`` turns, so no row is too large
    for a task. Each row has ``text``, ``attachments``, ``expanded_tokens`` and the ``loss_spans``
    (zero-based start and length, in code points) that cover the content from ``target_role``.

    Every input row is a turn, including duplicates. Null turn numbers sort last, and ties are
    broken by role and content. A null role, text or parts array is treated as empty, and rows with
    a null ``conv_id`` form a single conversation.
    """
    parts = F.array(part("text", text=F.col("text"))) if parts is None else parts
    flat_parts = F.coalesce(F.transform(parts, lambda p: visitor.visit(p)), F.array())
    normalized_df = turns_df.select(
        "conv_id", "turn", null_to_empty("role").alias("role"), flat_parts.alias("flat")
    )
    indexed_df = with_window_columns(
        normalized_df,
        ["conv_id"],
        [F.isnull("turn"), "turn", "role", "flat"],
        sized_by=turns_df,
        place=sum_preceding(F.lit(1)),
        attached=sum_preceding(F.size(F.array_compact("flat.kind"))),
    )
    rendered_df = indexed_df.withColumn(
        "flat", _fill_placeholders(F.col("flat"), F.col("attached"))
    )
    turn = F.struct(
        "place",
        F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END)).alias(
            "head"
        ),
        F.array_join("flat.text", "\n").alias("content"),
        (F.col("role") == target_role).alias("trained"),
        F.transform(
            F.filter("flat", lambda p: p.kind.isNotNull()), _build_attachment_reference
        ).alias("refs"),
        (total(F.col("flat.tokens")) + _MARKER_TOKEN_COUNT).alias("tokens"),
    )
    segment = F.expr(f"place DIV {turns_per_segment}").alias("segment")
    segments_df = rendered_df.groupBy("conv_id", segment).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    rendered_turns = F.transform(
        "turns", lambda t: F.concat(t.head, t.content, F.lit(TURN_END))
    )
    return segments_df.select(
        "conv_id",
        "segment",
        F.array_join(rendered_turns, "").alias("text"),
        _compute_loss_spans(F.col("turns")).alias("loss_spans"),
        F.flatten("turns.refs").alias("attachments"),
        total(F.col("turns.tokens")).alias("expanded_tokens"),
    )


def parse_turns(text: Column | str) -> Column:
    """Parse formatted text into an array of turns with unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, ROLE_END, 1), F.lit(len(TURN_START) + 1)
        )
        content = F.substring_index(turn, ROLE_END, -1)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_span_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the substring of formatted text covered by each loss span."""
    return F.transform(
        loss_spans, lambda span: unescape(text.substr(span.start + 1, span.length))
    )


def _fill_placeholders(flat: Column, attachment_offset: Column) -> Column:
    attachment_indices = F.array_compact(
        F.transform(flat, lambda p, i: F.when(p.kind.isNotNull(), i))
    )

    def render_parts(indices: Column) -> Column:
        def render_part(flat_part: Column, index: Column) -> Column:
            attachment_number = attachment_offset + F.array_position(indices, index)
            placeholder = F.format_string(
                "<|%s_%d|>", flat_part.kind, attachment_number
            )
            return F.when(flat_part.kind.isNull(), flat_part).otherwise(
                flat_part.withField("text", placeholder)
            )

        return F.transform(flat, render_part)

    return let(attachment_indices, render_parts)


def _build_attachment_reference(flat: Column) -> Column:
    metadata_fields = (flat[name].alias(name) for name in ("kind", "uri", "tokens"))
    return F.struct(flat.text.alias("placeholder"), *metadata_fields)


def _compute_loss_spans(turns: Column) -> Column:
    def accumulate(acc: Column, turn: Column) -> Column:
        start = acc.end + F.length(turn.head)
        length = F.length(turn.content)
        span = F.struct(start.alias("start"), length.alias("length"))
        updated_spans = F.array_append(acc.spans, span)
        return F.struct(
            (start + length + len(TURN_END)).alias("end"),
            F.when(turn.trained, updated_spans).otherwise(acc.spans).alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    return F.aggregate(
        turns, F.struct(F.lit(0).alias("end"), empty_spans.alias("spans")), accumulate
    ).spans
