"""Best-fit packing of tokenized documents into training sequences, planned on a histogram of lengths.

Pieces of equal length are interchangeable, so best-fit decreasing can run on their counts. Regardless of
corpus size, the histogram has at most ``capacity`` rows and the plan's size bound depends only on ``capacity``.
Each piece is then assigned to a planned slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
)

from starloom.llm.subwords import SharedTokenizer, append_end_token
from starloom.llm.words import (
    as_binary,
    rechunk_batches,
    sizes_to_offsets,
    positions_within,
)
from starloom.operators.ordered import sliced_window, sum_before
from starloom.storage.sinks import read_stored
from starloom.storage.workspace import new_temp_path

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_CHUNK_BYTES = 1 << 20


class Run(NamedTuple):
    """The placement of ``count`` pieces of equal ``length``, with ranks starting at ``first_rank``.

    They fill consecutive sequences from ``first_sequence``, ``per_sequence`` pieces each, starting at ``offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


def split_into_pieces(
    documents: DataFrame,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``), append ``end_id``, and split only those longer than ``capacity``.

    Each output row has the ``doc_id``, the ``piece`` number, its ``start`` in the document, its ``length``,
    and its token ``ids`` as little-endian unsigned 32-bit integers.

    A null or empty text produces one piece containing only the end token, and long texts are never
    truncated. Every row counts as a document, including duplicates and rows with a null id. Extra columns
    are ignored, and empty input produces no pieces.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "text", _CHUNK_BYTES):
            token_ids, offsets = append_end_token(
                *tokenizer.encode(chunk["text"]), end_id
            )
            token_counts = np.diff(offsets)
            piece_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(chunk)), piece_counts)
            piece_indices = positions_within(piece_counts)
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * capacity, capacity
            )
            key_columns = {
                "doc_id": chunk["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
            }
            packed = as_binary(token_ids, sizes_to_offsets(lengths))
            yield pa.record_batch(
                {
                    **key_columns,
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": packed,
                }
            )

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_split, _PIECES_SCHEMA
    )


def assign_to_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add the ``sequence_id`` and ``offset`` of each piece (``doc_id``, ``piece``, ``length``).

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned in ``doc_id``
    and ``piece`` order, and each duplicate row gets its own slot. Existing ``sequence_id`` and ``offset``
    columns are replaced. Other columns, such as the token ids, pass through and stay on disk while the
    slots are computed.
    """
    spark = pieces.sparkSession
    staging_path = new_temp_path(pieces.sparkSession, "pieces")
    key_columns = ["length", "doc_id", "piece"]
    rows = pieces.drop("sequence_id", "offset").select(
        *key_columns, struct("*").alias("row")
    )
    with_row_ids = rows.withColumn("number", monotonically_increasing_id())
    with_row_ids.write.parquet(staging_path, compression="zstd")
    staged = read_stored(spark, staging_path, with_row_ids.schema)

    runs = plan_runs(
        dict(staged.groupBy("length").count().limit(capacity + 1).collect()), capacity
    )
    columns = np.array(runs, np.int64).reshape(-1, len(Run._fields)).T
    # Safe to broadcast: the plan's size is bounded in terms of the capacity; see ``plan_runs``.
    plan = broadcast(spark.createDataFrame(pa.table(dict(zip(Run._fields, columns)))))
    ranked = sliced_window(
        staged.drop("row"), key_columns[:1], key_columns[1:], rank=sum_before(lit(1))
    )
    with_runs = ranked.join(plan, "length").withColumn(
        "turn", col("rank") - col("first_rank")
    )
    slots = with_runs.where("turn >= 0 AND turn < count").selectExpr(
        "number",
        "first_sequence + turn DIV per_sequence AS sequence_id",
        "offset + turn % per_sequence * length AS offset",
    )
    return staged.join(slots, "number").select("row.*", "sequence_id", "offset")


def pack_documents(
    documents: DataFrame, capacity: int = 2048, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack ``documents`` and return the assigned pieces with their token ``ids`` and checksum (``ids_crc32``)."""
    pieces = split_into_pieces(documents, capacity, tokenizer_path)
    return assign_to_sequences(pieces.withColumn("ids_crc32", crc32("ids")), capacity)


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence: ``sequence_id``, concatenated ``ids`` and ``parts`` metadata."""
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("parts")
    sequences = assigned_pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("parts"),
    )


def plan_runs(histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Run best-fit decreasing over ``{length: count}``, operating on ranges of identically filled sequences.

    Each length adds at most three ranges, and a sequence holds fewer than ``sqrt(2 * capacity)`` distinct lengths.
    This gives at most ``3 * capacity * sqrt(2 * capacity)`` runs; in practice there are a few per length.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    runs: list[Run] = []
    # (free space, first sequence, number of sequences), sorted ascending.
    ranges: list[tuple[int, int, int]] = []
    num_sequences = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit_index = bisect_left(ranges, (length,))
            is_new = best_fit_index == len(ranges)
            free_space, first_id, available = (
                (capacity, num_sequences, count)
                if is_new
                else ranges.pop(best_fit_index)
            )
            # Adding a piece makes a sequence an even tighter fit, so it remains the best fit while pieces still fit.
            per_sequence = min(free_space // length, count - rank)
            used = min(available, (count - rank) // per_sequence)
            runs.append(
                Run(
                    length,
                    rank,
                    used * per_sequence,
                    first_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += used * per_sequence
            insort(ranges, (free_space - per_sequence * length, first_id, used))
            if is_new:
                num_sequences += used
            elif used < available:
                insort(ranges, (free_space, first_id + used, available - used))
    return runs
