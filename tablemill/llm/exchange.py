"""Shuffle many small records efficiently as batched messages between numbered corpus shards and buckets.

With one Spark row per word or per few bytes, row overhead would exceed the text itself. Instead, a *message* packs
all records for one sender and receiver into arrays, and messages are shuffled in compressed *blocks* (``crates``) of
one row each. With very many receivers, a message holds only a record or two. Blocks are then routed through relays,
each serving the square root of the number of senders and receivers, which keeps blocks large in both shuffle stages.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablemill.functions.columns import to_column, total
from tablemill.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, run_starts
from tablemill.llm.texts import to_binary_array, to_byte_buffer
from tablemill.sources.files import to_struct_type

SHARD_BYTES = 4 * 2**20
MAX_DIRECT_RECEIVERS = 4096

_MAX_ID = 2**63 - 1


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Assign each 64-bit hash to a bucket using its high 32 bits. Sorted hashes produce sorted bucket ids."""
    return (hashes >> 32) * np.uint64(buckets) >> 32


class MessageSchema:
    """Schema of a message, defined by the NumPy dtype of each of its arrays."""

    def __init__(self, **dtypes: type):
        self.types = dtypes
        self.schema = ", ".join(
            ["receiver int", "sender int", *(f"{name} binary" for name in dtypes)]
        )

    def pack(
        self, sender: int, receivers: np.ndarray, **arrays: np.ndarray | tuple
    ) -> pa.Table:
        """Pack records into one message row per receiver. Records must be sorted by receiver.

        Each array either has one element per record or is a tuple of flattened values and per-record lengths.
        """
        bounds = np.append(run_starts(receivers), len(receivers))
        count = len(bounds) - 1
        columns = {
            "receiver": receivers[bounds[:-1]].astype(np.int32),
            "sender": np.full(count, sender, np.int32),
        }
        for name, dtype in self.types.items():
            array = arrays.get(name, (np.empty(0), np.zeros(len(receivers), int)))
            values, offsets = (
                (array[0], sizes_to_offsets(array[1])[bounds])
                if isinstance(array, tuple)
                else (array, bounds)
            )
            columns[name] = to_binary_array(values.astype(dtype, copy=False), offsets)
        return pa.table(columns)

    def read(self, messages: pa.Table, name: str) -> np.ndarray:
        """Return the named array concatenated across all messages."""
        return to_byte_buffer(messages[name])[0].view(self.types[name])

    def offsets(self, messages: pa.Table, name: str) -> np.ndarray:
        """Return each message's offset into the concatenated array."""
        return to_byte_buffer(messages[name])[1] // np.dtype(self.types[name]).itemsize

    def senders(self, messages: pa.Table, name: str) -> np.ndarray:
        """Return the sender of each element in the concatenated array."""
        return messages["sender"].to_numpy()[
            offsets_to_segment_ids(self.offsets(messages, name))
        ]

    @property
    def crate_schema(self) -> str:
        return ", ".join(
            ["address int", *(f"{name} binary" for name in ("labels", *self.types))]
        )

    def seal(self, messages: pa.Table, addresses: np.ndarray) -> pa.Table:
        """Compress messages into one block per address. ``labels`` stores their receivers, senders and array sizes."""
        messages, addresses = messages.take(
            np.argsort(addresses, kind="stable")
        ), np.sort(addresses)
        bounds = np.append(run_starts(addresses), len(addresses))
        arrays = [to_byte_buffer(messages[name]) for name in self.types]
        headers = np.column_stack(
            [
                messages["receiver"],
                messages["sender"],
                *(np.diff(offsets) for _, offsets in arrays),
            ]
        )
        payloads = [
            to_binary_array(headers.astype(np.int32).ravel(), bounds * headers.shape[1])
        ]
        payloads += [to_binary_array(data, offsets[bounds]) for data, offsets in arrays]
        compress = zstandard.ZstdCompressor(level=1).compress
        columns = [
            pa.array(
                [raw and compress(raw) for raw in payload.to_pylist()], pa.binary()
            )
            for payload in payloads
        ]
        return pa.table(
            [addresses[bounds[:-1]].astype(np.int32), *columns],
            ["address", "labels", *self.types],
        )

    def unseal(self, blocks: pa.Table) -> pa.Table:
        decompress = zstandard.ZstdDecompressor().decompress

        def read_column(name: str) -> np.ndarray:
            return np.frombuffer(
                b"".join(map(decompress, filter(None, blocks[name].to_pylist()))),
                np.uint8,
            )

        receiver, sender, *sizes = (
            read_column("labels").view(np.int32).reshape(-1, 2 + len(self.types)).T
        )
        arrays = {
            name: to_binary_array(read_column(name), sizes_to_offsets(size))
            for name, size in zip(self.types, sizes)
        }
        return pa.table({"receiver": receiver, "sender": sender, **arrays})


class MessageBatch(NamedTuple):
    """Compressed blocks of messages that share a schema, keyed by receiver."""

    kind: MessageSchema
    crates: DataFrame


def _sort_documents(documents: pa.Table) -> pa.Table:
    return documents.sort_by([("id", "ascending"), ("text", "ascending")])


class ShardedCorpus:
    """A corpus hash-partitioned into ``count`` shards of about ``shard_bytes``, reusing one shuffle across passes.

    A shard's rows (``id`` and binary ``text``) and their order are deterministic across passes and retries, so an
    offset into a shard's texts is a stable reference. Null ids sort last.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_col: str,
        text_col: str,
        shard_bytes: int = SHARD_BYTES,
    ):
        self._carried = {
            f"carried_{i}": name
            for i, name in enumerate(docs.columns)
            if name != text_col
        }
        rows = docs.select(
            F.coalesce(to_column(id_col).cast("long"), F.lit(_MAX_ID)).alias("id"),
            F.coalesce(to_column(text_col).cast("binary"), F.lit(b"")).alias("text"),
            *(to_column(name).alias(alias) for alias, name in self._carried.items()),
        )
        total_bytes = rows.agg(total(F.octet_length("text").cast("long") + 64)).first()[
            0
        ]
        self.count = max(
            math.ceil(total_bytes / shard_bytes),
            2 * docs.sparkSession.sparkContext.defaultParallelism,
        )
        self._rows = rows.withColumn(
            "shard", F.pmod(F.xxhash64("id", "text"), F.lit(self.count)).cast("int")
        )

    def send(
        self, func: Callable[[int, pa.Table], pa.Table], schema: MessageSchema
    ) -> MessageBatch:
        """Apply ``func(shard, documents)`` to each shard and send the resulting messages."""
        return self._post(
            self._rows.groupBy("shard"),
            lambda shard, rows: func(shard, _sort_documents(rows)),
            schema,
        )

    def answer(
        self,
        batch: MessageBatch,
        func: Callable[[int, pa.Table], pa.Table],
        schema: MessageSchema,
    ) -> MessageBatch:
        """Apply ``func(bucket, incoming_messages)`` to each bucket and send the resulting messages."""
        unpack = batch.kind.unseal
        return self._post(
            batch.crates.groupBy("address"),
            lambda bucket, blocks: func(bucket, unpack(blocks)),
            schema,
        )

    def reply(
        self,
        batch: MessageBatch,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: MessageSchema,
    ) -> MessageBatch:
        """Apply ``func(shard, documents, incoming_messages)`` to each shard and send the resulting messages."""
        unpack = batch.kind.unseal
        cogrouped = self._rows.groupBy("shard").cogroup(batch.crates.groupBy("address"))
        return self._post(
            cogrouped,
            lambda shard, rows, blocks: func(
                shard, _sort_documents(rows), unpack(blocks)
            ),
            schema,
        )

    def finish(
        self,
        batch: MessageBatch,
        func: Callable[[pa.Table, pa.Table], Sequence],
        schema: str,
    ) -> DataFrame:
        """Return the corpus with the columns from ``func`` replacing the text column and any same-named columns."""
        new_schema = to_struct_type(schema)
        unpack = batch.kind.unseal
        passthrough = {
            alias: name
            for alias, name in self._carried.items()
            if name.lower() not in new_schema.names
        }
        fields = to_arrow_schema(new_schema)

        def add_columns(rows: pa.Table, blocks: pa.Table) -> pa.Table:
            documents = _sort_documents(rows)
            columns = [
                pa.array(column, field.type)
                for column, field in zip(func(documents, unpack(blocks)), fields)
            ]
            return pa.table(
                [*documents.select(list(passthrough)).columns, *columns],
                [*passthrough, *new_schema.names],
            )

        output_schema = StructType(
            [*(self._rows.schema[alias] for alias in passthrough), *new_schema]
        )
        cogrouped = self._rows.groupBy("shard").cogroup(batch.crates.groupBy("address"))
        return cogrouped.applyInArrow(add_columns, output_schema).toDF(
            *passthrough.values(), *new_schema.names
        )

    def _post(
        self,
        groups: GroupedData | PandasCogroupedOps,
        func: Callable[..., pa.Table],
        schema: MessageSchema,
    ) -> MessageBatch:
        fanout = (
            math.isqrt(self.count) + 1 if self.count > MAX_DIRECT_RECEIVERS else None
        )

        def build_blocks(key: tuple, *tables: pa.Table) -> pa.Table:
            messages = func(key[0].as_py(), *tables)
            receiver = messages["receiver"].to_numpy()
            sender = messages["sender"].to_numpy()
            return schema.seal(
                messages,
                receiver // fanout * fanout + sender // fanout if fanout else receiver,
            )

        def relay(blocks: pa.Table) -> pa.Table:
            messages = schema.unseal(blocks)
            return schema.seal(messages, messages["receiver"].to_numpy())

        # Spark uses the number of named parameters to decide whether to pass the grouping key.
        if isinstance(groups, GroupedData):
            blocks = groups.applyInArrow(
                lambda key, table: build_blocks(key, table), schema.crate_schema
            )
        else:
            blocks = groups.applyInArrow(
                lambda key, left, right: build_blocks(key, left, right),
                schema.crate_schema,
            )
        return MessageBatch(
            schema,
            (
                blocks.groupBy("address").applyInArrow(relay, schema.crate_schema)
                if fanout
                else blocks
            ),
        )
