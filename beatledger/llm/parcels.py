"""Shuffle billions of small integer records by packing many into each Spark row.

A Spark row takes several times the bytes of a shingle or a suffix, so all records that one
block sends to one receiver are packed into a single row, called a message. On a large cluster,
messages shrink towards one record each, and the cost approaches but never exceeds a plain shuffle.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from beatledger.llm.arrays import pack_arrays, run_offsets, unpack_arrays
from beatledger.llm.batches import get_string_buffers
from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

MESSAGE_SCHEMA = "receiver long, sender long, payload binary"

_ARROW_SCHEMA = pa.schema(
    [("receiver", pa.int64()), ("sender", pa.int64()), ("payload", pa.binary())]
)

FieldWidths = Sequence[int]


def byte_width(max_value: int) -> int:
    """Return the number of bytes needed to store an integer from 0 to ``max_value``."""
    return max(1, (max_value.bit_length() + 7) // 8)


def encode_messages(
    sender: int,
    receivers: np.ndarray,
    columns: Sequence[np.ndarray],
    widths: FieldWidths,
) -> pa.RecordBatch:
    """Encode one message per receiver, keeping record order and truncating fields to ``widths``."""
    sort_keys = receivers.astype(np.min_scalar_type(receivers.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    fields = [
        np.ascontiguousarray(c, "<i8").view(np.uint8).reshape(-1, 8) for c in columns
    ]
    records = np.hstack(
        [field[:, :width] for field, width in zip(fields, widths, strict=True)]
    )
    bounds = run_offsets(sort_keys[order])
    offsets = pa.py_buffer((bounds * sum(widths)).astype(np.int32))
    data = pa.py_buffer(records.take(order, axis=0).ravel())
    payloads = pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, data]
    )
    senders = np.full(len(payloads), sender)
    return pa.record_batch(
        [receivers[order[bounds[:-1]]], senders, payloads], schema=_ARROW_SCHEMA
    )


def _decode_messages(messages: pa.Table, widths: FieldWidths) -> list[np.ndarray]:
    """Decode messages into an array of per-record senders followed by one array per field."""
    offsets, data = get_string_buffers(messages["payload"].combine_chunks())
    byte_columns = iter(data.reshape(-1, sum(widths)).T)
    columns = [
        np.repeat(messages["sender"].to_numpy(), np.diff(offsets) // sum(widths))
    ]
    for width in widths:
        field = np.zeros((len(columns[0]), 8), np.uint8)
        for byte_index in range(width):
            field[:, byte_index] = next(byte_columns)
        columns.append(field.view("<i8").ravel())
    return columns


def _apply_by_receiver(
    messages: DataFrame, handler: Callable[[int, pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    def process_group(group: pa.Table) -> pa.Table:
        receiver = group["receiver"][0].as_py()
        return pa.Table.from_batches([handler(receiver, group.sort_by("sender"))])

    return messages.groupBy("receiver").applyInArrow(process_group, schema)


def shuffle_messages(
    messages: DataFrame,
    widths: FieldWidths,
    handler: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle the messages and call ``handler(receiver, senders, *columns)`` for each receiver."""
    return _apply_by_receiver(
        messages,
        lambda receiver, group: handler(receiver, *_decode_messages(group, widths)),
        schema,
    )


def encode_requests(
    sender: int,
    receivers: np.ndarray,
    columns: Sequence[np.ndarray],
    widths: FieldWidths,
    context: Sequence[np.ndarray],
) -> pa.RecordBatch:
    """Encode requests for ``exchange_requests``. They must be in ascending receiver order.

    A block requests each distinct key once, so hot keys do not overload a receiver. ``context``
    holds the state the sender needs to apply the responses and is returned to it unchanged.
    """
    context_message = pa.record_batch(
        [[~sender], [sender], [pack_arrays(*context)]], schema=_ARROW_SCHEMA
    )
    return pa.concat_batches(
        [context_message, encode_messages(sender, receivers, columns, widths)]
    )


def exchange_requests(
    requests: DataFrame,
    widths: FieldWidths,
    on_request: Callable[..., np.ndarray],
    response_width: int,
    on_response: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Route requests to their receivers and responses back to their senders in two shuffles.

    ``on_request(receiver, *columns)`` gets requests sorted by sender and returns an integer for each.
    ``on_response(sender, responses, *context)`` gets the responses in request order.
    """

    def process_requests(receiver: int, messages: pa.Table) -> pa.RecordBatch:
        if receiver < 0:
            context = messages["payload"].combine_chunks()
            return pa.record_batch(
                [[~receiver], [receiver], context], schema=_ARROW_SCHEMA
            )
        senders, *columns = _decode_messages(messages, widths)
        return encode_messages(
            receiver, senders, [on_request(receiver, *columns)], [response_width]
        )

    def process_responses(sender: int, messages: pa.Table) -> pa.RecordBatch:
        _, responses = _decode_messages(messages[1:], [response_width])
        return on_response(
            sender, responses, *unpack_arrays(messages["payload"][0].as_py())
        )

    return _apply_by_receiver(
        _apply_by_receiver(requests, process_requests, MESSAGE_SCHEMA),
        process_responses,
        schema,
    )
