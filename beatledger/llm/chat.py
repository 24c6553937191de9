"""Format conversations of typed content parts as training text with loss masks and attachments."""

import hashlib
from collections.abc import Collection, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatledger.llm.batches import map_partition_rows
from beatledger.llm.chat_template import (
    MediaTokenCosts,
    PartVisitor,
    parse_turns,
    unescape,
)
from beatledger.llm.documents import sanitize_utf8
from beatledger.llm.vocabulary import GENERAL_RANKS_FILE, TokenCounter, read_ranks
from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

_TURN_SCHEMA = """conv_id long, turn long, role string, learned boolean, text string,
    content_start long, content_end long,
    attachments array<struct<kind: string, uri: string, n_tokens: long, offset: long>>,
    n_tokens long"""
_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long,
    loss_sha256 string, formatted_chars long"""


def text_parts(text: str | Column = "text") -> Column:
    """Wrap a plain text column in a single-element ``parts`` array."""
    return F.array(
        F.struct(F.lit("text").alias("kind"), sanitize_utf8(text).alias("text"))
    )


def _concat_turns(turns: DataFrame) -> DataFrame:
    """Concatenate each segment's turns in order and make their offsets segment-relative."""
    turn_window = Window.partitionBy("conv_id", "segment").orderBy(
        "turn", "role", "content", "attachments"
    )
    turn_end = F.sum(F.length("text")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    content = F.left("text", F.col("content_end").cast("int"))
    with_shift = turns.withColumn("content", content).withColumn(
        "shift", turn_end - F.length("text")
    )
    shift = F.col("shift")
    span = F.struct(
        *(
            (F.col(f"content_{bound}") + shift).alias(bound)
            for bound in ("start", "end")
        )
    )
    shifted_attachments = F.transform(
        "attachments", lambda x: x.withField("offset", x.offset + shift)
    )
    turn = F.struct(
        shift,
        "text",
        F.when(F.col("learned"), span).alias("span"),
        shifted_attachments.alias("attachments"),
    )
    segments = with_shift.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.count("*").alias("n_turns"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return segments.select(
        "conv_id",
        "segment",
        F.array_join("turns.text", "").alias("text"),
        F.array_compact("turns.span").alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
        "n_turns",
        "n_tokens",
    )


def format_conversations(
    turns: DataFrame,
    *,
    loss_roles: Collection[str] = ("assistant",),
    costs: MediaTokenCosts = MediaTokenCosts(),
    ranks_file: str = GENERAL_RANKS_FILE,
    segment_turns: int = 1_024,
) -> DataFrame:
    """Apply the chat template to conversations and compute their loss masks and token counts.

    Returns ``conv_id, segment, text, loss_spans, attachments, n_turns, n_tokens``.

    ``turns`` has ``conv_id, turn, role`` and ``parts``, an array of structs with a ``kind`` and
    its required fields: ``text`` for text, ``uri, width, height`` for an image, ``uri, seconds``
    for audio and ``uri, pages`` for a document. ``loss_spans`` are the code point ranges of
    content from ``loss_roles``, ``attachments`` are in placeholder order, and ``n_tokens``
    counts each placeholder at its expanded size.

    Each conversation produces one row per range of ``segment_turns`` turn numbers, which
    distributes very large conversations across tasks. Turns with a null number come last, in a
    null segment. Ties are ordered by role and content, and duplicate rows are kept. Null roles,
    parts and texts are treated as empty, long texts are not truncated, and null ids form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    ranks = turns.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def format_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        visitor = PartVisitor(TokenCounter(ranks.value), costs)
        for conv_id, turn, role, parts in rows:
            include_in_loss = role in loss_roles
            yield conv_id, turn, role, include_in_loss, *visitor.format_turn(
                role, parts or (), include_in_loss
            )

    input_turns = turns.select("conv_id", "turn", sanitize_utf8("role"), "parts")
    segment = F.expr(f"turn div {segment_turns:d}")
    return _concat_turns(
        map_partition_rows(input_turns, format_partition, _TURN_SCHEMA).withColumn(
            "segment", segment
        )
    )


def _compute_digests(segments: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conversation in groupby(segments, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = n_chars = 0
        for _, text, loss_spans in conversation:
            for role, content in parse_turns(text):
                turns_hash.update(f"{role}\n{content}\n".encode())
                n_turns += 1
            loss_text = "".join(
                unescape(text[span["start"] : span["end"]]) for span in loss_spans
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            n_chars += len(text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums to verify content and loss masks.

    Returns one row per ``conv_id``. ``n_turns`` and ``turns_sha256`` cover each parsed role and
    content, both newline-terminated. ``loss_chars`` and ``loss_sha256`` cover the unescaped text
    in the loss spans, and ``formatted_chars`` is the total formatted length. Hashing is
    sequential, so a conversation's segments are streamed in order through a single task.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("segment")
    )
    segments = ordered.select("conv_id", "text", "loss_spans")
    return map_partition_rows(segments, _compute_digests, _DIGEST_SCHEMA)
