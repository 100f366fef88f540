"""Best-fit packing of tokenised documents into training sequences.

Documents are split only when they exceed the sequence length. The pieces are then packed in
descending order of length, each into the open sequence with the least free space that fits it
(Ding et al., "Fewer truncations improve language modeling", 2024).
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlake.functions.sql import aliased_columns
from rosterlake.llm.tokenizing import TOKEN_ID
from rosterlake.llm.workers import prepare_workers

SEQUENCE_TOKENS = 4096
DOCUMENTS_PER_SHARD = 50_000

_SEQUENCE_BITS = 32


def split_into_pieces(
    tokenized: DataFrame, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Append ``end_id`` to each row's ``token_ids`` and split them into pieces that fit a sequence.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and
    ``token_ids``. Only a document's last piece can be shorter than ``capacity``. Null or empty
    ``token_ids`` produce a single piece containing only ``end_id``.
    """
    id_bytes = TOKEN_ID.itemsize
    end_hex = np.array(end_id, TOKEN_ID).tobytes().hex()
    terminated = tokenized.selectExpr(
        "doc_id", f"concat(coalesce(token_ids, X''), X'{end_hex}') AS ids"
    )
    starts_expr = f"sequence(0L, length(ids) DIV {id_bytes} - 1, {capacity}L)"
    return terminated.selectExpr(
        "*", f"posexplode({starts_expr}) AS (piece, start)"
    ).selectExpr(
        "doc_id",
        "piece",
        "start",
        f"least(length(ids) DIV {id_bytes} - start, {capacity}L) AS length",
        f"substring(ids, int(start * {id_bytes} + 1), {capacity * id_bytes}) AS token_ids",
    )


def pack_pieces(
    pieces: DataFrame,
    document_count: int,
    capacity: int = SEQUENCE_TOKENS,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` using best-fit decreasing bin packing.

    Pieces are hash-partitioned on ``doc_id``, ``piece`` and ``length`` into shards that are packed
    independently. Each shard therefore follows the corpus's length distribution and adds about one
    partially filled sequence. ``document_count`` only sets the number of shards, so an estimate is
    enough. Tasks stream their rows and keep only the open sequences as state.

    Duplicate rows are packed separately, ties in length are broken by id, and empty input produces
    empty output. Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns
    are replaced. A ``length`` that is null or outside ``[1, capacity]`` raises an error.
    """
    prepare_workers(pieces.sparkSession)
    num_shards = max(1, math.ceil(document_count / documents_per_shard))
    sharded = pieces.drop("sequence_id", "offset").selectExpr(
        f"pmod(xxhash64(doc_id, piece, length), {num_shards}) AS shard",
        "struct(*) AS item",
    )
    output_schema = (
        StructType([sharded.schema["item"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        sharded.repartition("shard")
        .sortWithinPartitions(
            "shard", F.desc("item.length"), "item.doc_id", "item.piece"
        )
        .mapInArrow(partial(_assign_placements, capacity=capacity), output_schema)
        .select("item.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and its ``pieces`` for attention masking.

    A sequence has at most as many pieces as tokens, so the size of each group is bounded.
    """
    sorted_parts_expr = (
        "sort_array(collect_list(struct(offset, length, doc_id, token_ids)))"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(*aliased_columns(parts=sorted_parts_expr))
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (ids, part) -> concat(ids, part.token_ids)) AS token_ids",
            "transform(parts, part -> struct(part.doc_id, part.offset, part.length)) AS pieces",
        )
    )


class OpenSequences:
    """Partially filled sequences, indexed by free space in a max segment tree.

    Leaf ``r`` stores ``r`` if any sequence has exactly that much free space, and 0 otherwise. Each
    internal node stores the maximum of its children. Lookups and updates take ``log2(capacity)``
    steps.
    """

    def __init__(self, capacity: int, first_id: int = 0):
        self._capacity = capacity
        self._next_id = first_id
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the best-fit sequence or a new one. Return ``(sequence_id, offset)``."""
        if not length or not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit {self._capacity}"
            )
        if self._most_room[1] >= length:
            free_space = self._tightest_room(length)
            sequence_id = self._with_room[free_space].pop()
            self._refresh(free_space)
        else:
            sequence_id = self._next_id
            free_space = self._capacity
            self._next_id += 1
        if free_space > length:
            self._with_room[free_space - length].append(sequence_id)
            self._refresh(free_space - length)
        return sequence_id, self._capacity - free_space

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_free = free_space if self._with_room[free_space] else 0
        while node and self._most_room[node] != max_free:
            self._most_room[node] = max_free
            node, max_free = node // 2, max(max_free, self._most_room[node ^ 1])


def _assign_placements(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    current_shard = sequences = None
    for batch in batches:
        placements = np.empty((2, len(batch)), np.int64)
        lengths = batch["item"].field("length").to_pylist()
        for row, (shard, length) in enumerate(zip(batch["shard"].to_pylist(), lengths)):
            if shard != current_shard:
                current_shard = shard
                sequences = OpenSequences(capacity, shard << _SEQUENCE_BITS)
            placements[:, row] = sequences.place(length)
        yield pa.record_batch(
            [batch["item"], *placements], ["item", "sequence_id", "offset"]
        )
