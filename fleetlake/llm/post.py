"""Shuffle keys from text blocks to their shards, and responses back, as rows of packed messages.

Keys are 63-bit hashes and a *shard* is a hash range, so no single key can skew a shard. A *message*
is the data from one sender to one receiver. A sender's sorted keys split into one message per
shard, and the responses, ordered by shard, align with those keys again.

A large corpus has so many blocks and shards that a message holds only a key or two. Messages are
then batched into payloads and regrouped over a few hops, as in a tree aggregation. That keeps
payloads large, and their number proportional to the corpus size.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from fleetlake.llm.parcels import pack, unpack
from fleetlake.llm.workers import to_list_array, offsets_of

MAIL = "receiver long, parcel binary"

# Maximum number of payloads that one sender or relay emits.
MAX_FAN_OUT = 512

# One value or list of values per key. A list is received as two columns: lengths and values.
Values = np.ndarray | pa.ListArray


class MessageBatch(NamedTuple):
    """Messages stored as concatenated ``columns``, with per-message ``lengths`` for each column."""

    senders: np.ndarray
    receivers: np.ndarray
    lengths: np.ndarray
    columns: list[np.ndarray]

    @classmethod
    def opened(cls, received: pa.Table, num_columns: int = 0) -> Self:
        """Deserialize ``MAIL`` rows, sorted by sender. No rows give ``num_columns`` empty columns."""
        payloads = [unpack(payload.as_py()) for payload in received["parcel"]]
        payloads.sort(key=lambda columns: columns[0][0])
        payloads = payloads or [[np.empty(0, np.int64)] * (1 + num_columns)]
        num_columns = len(payloads[0]) - 1
        headers = np.hstack(
            [columns.pop(0).reshape(2 + num_columns, -1) for columns in payloads]
        )
        merged = [
            np.concatenate([columns.pop(0) for columns in payloads])
            for _ in range(num_columns)
        ]
        return cls(headers[0], headers[1], headers[2:], merged).sorted_by(headers[0])

    @classmethod
    def written(
        cls,
        senders: np.ndarray,
        receivers: np.ndarray,
        key_counts: np.ndarray,
        *values: Values
    ) -> Self:
        """Build a batch in which message ``i`` holds the values of the next ``key_counts[i]`` keys."""
        parts = []
        for column in values:
            if isinstance(column, pa.ListArray):
                value_counts = np.diff(
                    column.offsets.to_numpy()[offsets_of(key_counts)]
                )
                parts.append((key_counts, column.value_lengths().to_numpy()))
                parts.append((value_counts, column.flatten().to_numpy()))
            else:
                parts.append((key_counts, column))
        lengths, columns = zip(*parts)
        return cls(senders, receivers, np.array(lengths), list(columns))

    def sorted_by(self, sort_keys: np.ndarray) -> Self:
        if (sort_keys[1:] >= sort_keys[:-1]).all():
            return self
        order = np.argsort(sort_keys, kind="stable")
        columns = [
            to_list_array(column, lengths).take(order).flatten().to_numpy()
            for column, lengths in zip(self.columns, self.lengths)
        ]
        return MessageBatch(
            self.senders[order], self.receivers[order], self.lengths[:, order], columns
        )

    def bundled(self, next_hops: np.ndarray) -> pa.RecordBatch:
        """Serialize the messages into ``MAIL`` rows, one per distinct next hop."""
        messages, (next_hops, counts) = self.sorted_by(next_hops), np.unique(
            next_hops, return_counts=True
        )
        headers = np.vstack([messages.senders, messages.receivers, messages.lengths])
        with_offsets = list(zip(messages.columns, map(offsets_of, messages.lengths)))
        payloads = [
            pack(
                headers[:, start:end].ravel(),
                *(
                    column[offsets[start] : offsets[end]]
                    for column, offsets in with_offsets
                )
            )
            for start, end in pairwise(offsets_of(counts))
        ]
        return pa.record_batch(
            {"receiver": next_hops, "parcel": pa.array(payloads, pa.binary())}
        )


@dataclass(frozen=True)
class ShardRouter:
    """Routes messages to and from a fixed number of ``shards``."""

    shards: int
    hops: int
    fan_out: int

    @classmethod
    def serving(cls, num_shards: int, num_senders: int = 0) -> Self:
        num_endpoints = max(num_shards, num_senders, 2)
        hops = math.ceil(math.log(num_endpoints, MAX_FAN_OUT))
        return cls(num_shards, hops, math.ceil(num_endpoints ** (1 / hops)))

    def owners(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard of each key."""
        return (keys >> 32) * self.shards >> 31

    def send(
        self, sender: int, receivers: np.ndarray, *values: Values
    ) -> pa.RecordBatch:
        """Send each value to the receiver at the same index. ``receivers`` must be ascending."""
        starts = np.flatnonzero(np.diff(receivers, prepend=-1))
        senders = np.full(len(starts), sender)
        key_counts = np.diff(starts, append=len(receivers))
        return self._dispatch(
            MessageBatch.written(senders, receivers[starts], key_counts, *values)
        )

    def scatter(self, sender: int, keys: np.ndarray, *values: Values) -> pa.RecordBatch:
        """Send each key and its values to the key's shard. ``keys`` must be ascending."""
        return self.send(sender, self.owners(keys), keys, *values)

    def reply(self, requests: MessageBatch, *responses: Values) -> pa.RecordBatch:
        """Send each sender its slice of ``responses``, which align with the first request column."""
        return self._dispatch(
            MessageBatch.written(
                requests.receivers, requests.senders, requests.lengths[0], *responses
            )
        )

    def relayed(self, messages_df: DataFrame) -> DataFrame:
        """Route messages through the intermediate hops, so ``receiver`` is the final destination."""

        def relay_hop(df: DataFrame, hop: int) -> DataFrame:
            return df.groupBy("receiver").applyInArrow(
                lambda received: pa.table(
                    self._dispatch(MessageBatch.opened(received), hop)
                ),
                MAIL,
            )

        return reduce(relay_hop, range(2, self.hops + 1), messages_df)

    def delivered(self, messages_df: DataFrame) -> GroupedData:
        return self.relayed(messages_df).groupBy("receiver")

    def _dispatch(self, messages: MessageBatch, hop: int = 1) -> pa.RecordBatch:
        """Batch messages by next hop. Each later relay serves more senders and fewer receivers."""
        if hop == self.hops:
            return messages.bundled(messages.receivers)
        num_sender_buckets = self.fan_out ** (self.hops - hop)
        receiver_buckets = _fibonacci_hash(messages.receivers) % self.fan_out**hop
        return messages.bundled(
            receiver_buckets * num_sender_buckets
            + _fibonacci_hash(messages.senders) % num_sender_buckets
        )


def _fibonacci_hash(ids: np.ndarray) -> np.ndarray:
    """Apply Fibonacci hashing, which distributes regularly spaced ids evenly."""
    folded = (ids ^ ids >> 24).astype(np.uint64)
    return (folded * np.uint64(0x9E3779B97F4A7C15) >> 32).astype(np.int64)
