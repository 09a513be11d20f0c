"""Format conversations of typed content parts as training text with a loss mask.

Each turn is rendered as `<turn>role<content>parts</turn>` plus a newline, with newlines between its
parts. Image, audio and document parts become placeholders. Control tokens that appear in the text
are escaped with a backslash after the `<`, so input text cannot inject a turn or a placeholder.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    floor,
    greatest,
    isnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from quaymark.llm.columns import null_to_empty, word_count
from quaymark.operators.sequences import Sequences, sum_before

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
TURN_START = "<turn>"
CONTENT_START = "<content>"
TURN_END = "</turn>\n"
CONTROL_TOKEN_NAMES = "/?turn|content|image|audio|document"


def content_part(kind: str, **fields: object) -> Column:
    """Build a text, image, audio or document part from PART_FIELDS columns or literals."""
    if unknown := set(fields) - set(PART_FIELDS):
        raise ValueError(f"a part has no {sorted(unknown)}")
    values = {**fields, "type": kind}
    return struct(
        *[
            lit(values.get(name)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        ]
    )


def escape(text: Column) -> Column:
    """Escape the control tokens in `text`, including any that already look escaped."""
    return regexp_replace(text, rf"<(?=\\*+(?:{CONTROL_TOKEN_NAMES})>)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return regexp_replace(text, rf"<\\(?=\\*+(?:{CONTROL_TOKEN_NAMES})>)", "<")


class PartVisitor(ABC):
    """Builds a column expression over a content part, with one method per part type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on part type. An unknown type is a document if it has a `uri`, else text."""
        kind = lower(null_to_empty(part["type"]))
        is_document = (kind == "document") | (
            (kind != "text") & part["uri"].isNotNull()
        )
        return (
            when(kind == "image", self.image(part))
            .when(kind == "audio", self.audio(part))
            .when(is_document, self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Converts a part to its text or placeholder, along with its token count in the model.

    An attachment with a missing or invalid size counts as one token. Text length is measured in
    words unless a tokenizer is supplied through `count_tokens`.
    """

    pixels_per_patch: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    count_tokens: Callable[[Column], Column] = word_count

    def text(self, part: Column) -> Column:
        text = escape(null_to_empty(part["text"]))
        return _make_piece("text", text, self.count_tokens(text))

    def image(self, part: Column) -> Column:
        n_cols, n_rows = (
            ceil(part[dim] / self.pixels_per_patch) for dim in ("width", "height")
        )
        return self._attachment("image", part, when(n_cols > 0, n_cols * n_rows))

    def audio(self, part: Column) -> Column:
        frames = (part["seconds"] * self.tokens_per_second).try_cast("decimal(15,3)")
        return self._attachment("audio", part, ceil(frames))

    def document(self, part: Column) -> Column:
        tokens = part["pages"].cast("bigint") * self.tokens_per_page
        return self._attachment("document", part, tokens)

    @staticmethod
    def _attachment(kind: str, part: Column, tokens: Column) -> Column:
        return _make_piece(
            kind, lit(f"<{kind}>"), greatest(tokens, lit(1)), part["uri"]
        )


def format_conversations(
    turns: DataFrame,
    parts: str | Column = "parts",
    flattener: PartFlattener = PartFlattener(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = 1_024,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and an array of content `parts` as training text.

    Returns `conv_id`, `segment`, `n_turns`, `text`, `n_tokens`, the `loss_spans` (start, length)
    that cover the text of `trained_roles`, and the `attachments` (start, type, uri, tokens) in
    placeholder order. Offsets are zero-based and measured in code points. Conversations are split
    into segments of up to `turns_per_segment` turns, one row each, which can be formatted in
    separate tasks.

    Turns are ordered by `turn` (nulls last), then by role and content. Duplicate rows are kept as
    separate turns. A null role, text or parts array is treated as empty, and rows with a null
    `conv_id` form one conversation. Other columns are ignored. Empty input produces no rows.
    """
    role = null_to_empty("role")
    flattened = turns.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        _turn_pieces(role, parts, flattener).alias("pieces"),
        spark_partition_id().alias("task"),
    )
    # Break ties by partition ID so that even duplicate rows can be split across chunks.
    order_cols = ["unnumbered", "turn", "role", "pieces", "task"]
    conversations = Sequences.of(flattened, ["conv_id"], order_cols, keep_ties=True)
    ranked = conversations.scan(rank=sum_before(lit(1))).rows
    pieces = ranked.select(
        "conv_id",
        floor(col("rank") / turns_per_segment).alias("segment"),
        "rank",
        "role",
        posexplode("pieces").alias("index", "piece"),
    ).select("*", "piece.*")

    length = F.length("text").cast("bigint")
    window = Window.partitionBy("conv_id", "segment").orderBy("rank", "index")
    spans = pieces.withColumns(
        {"length": length, "start": F.sum(length).over(window) - length}
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct("start", *fields))))

    is_non_empty = col("length") > 0
    in_loss_mask = (col("type") == "text") & col("role").isin(*trained_roles)
    is_attachment = ~col("type").isin("text", "template")
    return spans.groupBy("conv_id", "segment").agg(
        count_if(col("index") == 0).alias("n_turns"),
        array_join(collect_sorted(is_non_empty, "text")["text"], "").alias("text"),
        F.sum("tokens").alias("n_tokens"),
        collect_sorted(in_loss_mask & is_non_empty, "length").alias("loss_spans"),
        collect_sorted(is_attachment, "type", "uri", "tokens").alias("attachments"),
    )


def parse_turns(text: str | Column) -> Column:
    """Parse formatted text into an array of turns, each with an unescaped `role` and `text`."""
    turn_pattern = lit(f"(?s){TURN_START}(.*?){CONTENT_START}(.*?){TURN_END}")
    return zip_with(
        regexp_extract_all(text, turn_pattern, 1),
        regexp_extract_all(text, turn_pattern, 2),
        lambda role, body: struct(
            unescape(role).alias("role"), unescape(body).alias("text")
        ),
    )


def extract_loss_texts(text: Column, loss_spans: str | Column) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(text, span["start"] + 1, span["length"])),
    )


def _turn_pieces(role: Column, parts: str | Column, flattener: PartFlattener) -> Column:
    header = concat(lit(TURN_START), escape(role), lit(CONTENT_START))

    def with_separator(part: Column, index: Column) -> Column:
        separator = array_repeat(
            _make_piece("template", lit("\n"), lit(1)), least(index, lit(1))
        )
        return array_append(separator, flattener.visit(part))

    return concat(
        array(_make_piece("template", header, flattener.count_tokens(role) + 2)),
        coalesce(flatten(transform(parts, with_separator)), array()),
        array(_make_piece("template", lit(TURN_END), lit(1))),
    )


def _make_piece(
    kind: str, text: Column, tokens: Column, uri: Column | None = None
) -> Column:
    return struct(
        lit(kind).alias("type"),
        text.alias("text"),
        tokens.cast("bigint").alias("tokens"),
        lit(uri).cast("string").alias("uri"),
    )
