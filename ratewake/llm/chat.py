"""Format conversations for training, with a loss mask over the assistant's messages."""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    left,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from ratewake.llm.chat_templates import (
    TAGGED_TEMPLATE,
    ChatTemplate,
    Message,
    parse_tagged,
    render_turns,
    unescape,
)
from ratewake.llm.rows import with_duplicate_index, text_or_empty, with_struct_fields
from ratewake.operators.frames import named
from ratewake.operators.lookup import Lookup
from ratewake.operators.ordered import number_rows

SEGMENT_TURNS = 128
CONTEXT_TURNS = 8

_FORMATTED_SCHEMA = """
    formatted string,
    turns array<struct<role string, in_loss boolean, start long, end long, text_start long, text_end long>>,
    rewritten_at long
"""
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGESTS_PER_BATCH = 1000

# Break ties between turns on a text prefix of this length and then on a hash, to keep sort keys short.
_TIE_CHARS = 64


def _split_into_segments(
    turns: DataFrame, segment_turns: int, context_turns: int
) -> DataFrame:
    """Return ``(conv_id, segment, segments, context, messages)``; the first ``context`` messages are prior turns."""
    text = col("text")
    sort_key = struct(
        col("turn").isNull(),
        "turn",
        "role",
        left(text, lit(_TIE_CHARS)),
        xxhash64(text),
    )

    def collect_messages(position: Column) -> Column:
        sorted_messages = sort_array(
            collect_list(struct(position.alias("position"), "role", "text"))
        )
        return transform(
            sorted_messages, lambda message: message.dropFields("position")
        ).alias("messages")

    long_conv_ids = Lookup.of(
        turns.groupBy("conv_id")
        .count()
        .where(col("count") > segment_turns)
        .select("conv_id")
    )
    short_conv_turns = long_conv_ids.join(
        turns, "conv_id", "left_anti", spread_by=sort_key, match_nulls=True
    )
    single_segment = short_conv_turns.groupBy("conv_id").agg(collect_messages(sort_key))
    single_segment = single_segment.withColumns(
        {"segment": lit(0).cast("long"), "segments": lit(1).cast("long")}
    )
    context_size = when(col("segment") > 0, context_turns).otherwise(0)
    if not long_conv_ids.count:
        return single_segment.withColumn("context", context_size)

    long_conv_turns = long_conv_ids.join(
        turns, "conv_id", "left_semi", spread_by=sort_key, match_nulls=True
    )
    indexed_turns = with_duplicate_index(
        long_conv_turns, "repeat", ["conv_id", "turn"]
    ).withColumn("order", sort_key)
    numbered, _ = number_rows(indexed_turns, ["conv_id", "order", "repeat"], "number")
    conv_aggs = F.min("number").alias("first"), ceil(count("*") / segment_turns).alias(
        "segments"
    )
    position = col("number") - col("first")
    segment_ids = sequence(
        floor(position / segment_turns),
        floor((position + context_turns) / segment_turns),
    )
    multi_segment = (
        Lookup.of(numbered.groupBy("conv_id").agg(*conv_aggs))
        .join(numbered, "conv_id", spread_by="number", match_nulls=True)
        .withColumn("segment", explode(segment_ids))
        .where(col("segment") < col("segments"))
        .groupBy("conv_id", "segment", "segments")
        .agg(collect_messages(position))
    )
    return single_segment.unionByName(multi_segment).withColumn("context", context_size)


def format_conversations(
    df: DataFrame,
    template: ChatTemplate = TAGGED_TEMPLATE,
    *,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    loss_roles: Collection[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
    context_turns: int = CONTEXT_TURNS,
) -> DataFrame:
    """Render turn-level rows into ``(conv_id, segment, segments, formatted, turns, rewritten_at)``.

    ``turns`` holds the span of each turn and of its escaped text, as code point offsets into ``formatted``. The text
    spans marked ``in_loss`` form the loss mask. ``rewritten_at`` is null unless the template rewrites history; see
    :func:`ratewake.llm.chat_templates.render_turns`.

    A conversation longer than ``segment_turns`` turns is split into segments that are rendered in parallel; its full
    text is their concatenation. The template then sees only the ``context_turns`` turns before each segment, so the
    result matches an unsegmented rendering if the template looks no further back and does not rewrite history.

    Null roles and texts become empty strings. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are kept as repeated turns. Rows with a null key form one conversation. Other columns
    are ignored.
    """
    if not 0 < context_turns <= segment_turns:
        raise ValueError("context_turns must be positive and at most segment_turns")
    schema = DataType.fromDDL(_FORMATTED_SCHEMA)
    arrow_type = to_arrow_type(schema)
    loss_role_set = frozenset(loss_roles)

    def format_segment(records: list[dict], context_size: int) -> tuple:
        messages = [Message(**record) for record in records]
        result = render_turns(template, messages, context_size)
        roles = (message.role for message in messages[context_size:])
        turn_spans = [
            (name, name in loss_role_set, *span)
            for name, span in zip(roles, result.spans)
        ]
        return result.text, turn_spans, result.rewritten_at

    @arrow_udf(schema)
    def render(messages: pa.Array, context_sizes: pa.Array) -> pa.Array:
        return pa.array(
            [
                format_segment(segment.as_py(), n.as_py())
                for segment, n in zip(messages, context_sizes)
            ],
            arrow_type,
        )

    turns = df.select(named(key), named(turn), text_or_empty(role), text_or_empty(text))
    segments = _split_into_segments(
        turns.toDF("conv_id", "turn", "role", "text"), segment_turns, context_turns
    )
    return with_struct_fields(segments, render("messages", "context")).select(
        "conv_id", "segment", "segments", *schema.names
    )


def _digest_conversation(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for segment in segments:
        formatted = segment["formatted"]
        messages = parse_tagged(formatted)
        loss_parts = (
            formatted[turn["text_start"] : turn["text_end"]]
            for turn in segment["turns"]
            if turn["in_loss"]
        )
        loss_text = "".join(map(unescape, loss_parts))
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in messages).encode()
        )
        loss_hash.update(loss_text.encode())
        counts["n_turns"] += len(messages)
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(formatted)
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Compute counts and digests of each conversation's text and loss mask. Requires the default template.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline; ``loss_sha256`` hashes the unescaped
    text in the loss mask. Matching the input's digests proves that formatting was lossless. SHA-256 is sequential,
    so a long conversation's segments stream through a single task, one at a time; no other text is shuffled.
    """
    schema = StructType().add("conv_id", formatted.schema["conv_id"].dataType)
    schema = StructType([*schema, *DataType.fromDDL(_DIGEST_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            segment.as_py() for batch in batches for segment in batch.to_struct_array()
        )
        digests = (
            {"conv_id": conv_id} | _digest_conversation(group)
            for conv_id, group in groupby(segments, itemgetter("conv_id"))
        )
        for digest_batch in batched(digests, _DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(digest_batch), arrow_schema)

    is_single_segment = col("segments") == 1
    multi_segment = (
        formatted.where(~is_single_segment)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return (
        formatted.where(is_single_segment)
        .mapInArrow(hash_partition, schema)
        .unionByName(multi_segment.mapInArrow(hash_partition, schema))
    )
