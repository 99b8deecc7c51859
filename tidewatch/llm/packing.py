"""Packing documents into fixed-length token sequences by cutting-stock column generation.

A document of many tokens fills whole sequences first.  What is left of each
document, less than a sequence, is packed by a linear program: its columns are
patterns (how many remainders of each length class share a sequence), found
one at a time by a knapsack over the program's prices.  Patterns are used a
whole number of times, and the documents of each length class take their slots
in the order of their rank.  The few documents that rounding leaves over are
laid end to end and cut at the sequence borders.

Defined results: a null or empty text is its end token alone; repeated rows are
packed one by one; an empty table gives no pieces.  Only the id and text
columns are read, so other columns of any name do no harm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidewatch.llm.common import saved
from tidewatch.llm.tokens import encoder

#: Remainders are packed by length in steps of this many tokens, which bounds the linear program.
LENGTH_STEP = 16
#: A sequence that holds nothing but one document is numbered apart from the packed ones, by partition.
WHOLE_SEQUENCE_BITS = 40
#: Bytes of token ids after which a task hands on its rows; a batch of texts may have many times as many.
BYTES_AT_ONCE = 4 << 20
#: Texts of a batch that become Python strings together.
ROWS_AT_ONCE = 256


def token_ids(ids: bytes) -> bytes:
    """The ids themselves, as little-endian unsigned 32-bit integers."""
    return ids


def cutting_patterns(demand: np.ndarray, capacity: int, slack: float = 1e-3) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, for ``demand[u]`` remainders of ``u`` units and sequences of ``capacity`` units.

    Solves the linear program until no pattern can lower the number of sequences by more than the share ``slack``,
    then rounds every use down.  A pattern is an array of counts by length in units.
    """
    sizes = np.flatnonzero(demand)
    if not len(sizes):
        return []
    repeats = capacity // sizes
    columns = np.diag(repeats.astype(float))
    inverse = np.diag(1.0 / repeats)
    use = demand[sizes] / repeats
    while True:
        prices = inverse.sum(axis=0)
        pattern, value = _best_pattern(sizes, prices, capacity)
        if value <= 1 + slack:
            break
        step = inverse @ pattern
        ratios = np.full(len(sizes), np.inf)
        np.divide(use, step, out=ratios, where=step > 1e-9)
        leaving = int(np.argmin(ratios))
        use = np.maximum(use - ratios[leaving] * step, 0)
        use[leaving] = ratios[leaving]
        columns[:, leaving] = pattern
        pivot = inverse[leaving] / step[leaving]
        inverse -= np.outer(step, pivot)
        inverse[leaving] = pivot
    found = []
    for column, times in zip(columns.T, np.floor(use + 1e-6).astype(int), strict=True):
        if times:
            counts = np.zeros(len(demand), int)
            counts[sizes] = np.rint(column).astype(int)
            found.append((counts, int(times)))
    return found


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The pattern worth most at these prices: an unbounded knapsack, solved for every capacity in turn."""
    best = np.zeros(capacity + 1)
    chosen = np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fitting[room]:
            values = best[room - sizes[:n]] + prices[:n]
            top = int(values.argmax())
            if values[top] > best[room] + 1e-12:
                best[room], chosen[room] = values[top], top
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= sizes[chosen[room]]
    return pattern, float(best[capacity])


def encoded_rows(
    batches: Iterator[pd.DataFrame], names: list[str], tokenizer_path: str, sequence_tokens: int, end: bytes, keep: Callable[[bytes], object]
) -> Iterator[pd.DataFrame]:
    """A row (``names``) for each key, text and part of ``batches``: whole sequences, the rest and their numbers in the task."""
    of, size_bytes = encoder(tokenizer_path), 4 * sequence_tokens
    in_class, blocks_before = [0] * (sequence_tokens // LENGTH_STEP + 2), 0
    rows, held = [], 0
    for batch in batches:
        for key, text, part in batch.itertuples(index=False, name=None):
            ids = of.encode(text or "") + end
            whole = len(ids) // size_bytes
            blocks = [keep(ids[i * size_bytes : (i + 1) * size_bytes]) for i in range(whole)]
            rest = ids[whole * size_bytes :]
            size_class = -(-(len(rest) // 4) // LENGTH_STEP)
            rows.append((key, part, blocks_before, blocks, keep(rest) if rest else None, len(ids) // 4, size_class, in_class[size_class]))
            in_class[size_class] += 1
            blocks_before += whole
            held += len(ids)
            if held >= BYTES_AT_ONCE:
                yield pd.DataFrame(rows, columns=names)
                rows, held = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=names)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_tokens: int = 2048,
    end_id: int = 1,
    keep: Callable[[bytes], object] = token_ids,
    keep_type: T.DataType = T.BinaryType(),
) -> DataFrame:
    """Pieces of all documents with their place in the sequences.

    Columns: the id column, ``start`` (the document's tokens before the
    piece), ``length``, ``content`` (``keep`` applied to the piece's ids,
    little-endian unsigned 32-bit: the ids themselves unless told otherwise),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    """
    end = np.array([end_id], "<u4").tobytes()
    # The Arrow batches of a task arrive in order, so running counts number its documents.
    encoded_type = T.StructType(
        [
            docs.select(id_column).schema[0],
            T.StructField("part", T.LongType()),
            T.StructField("first_block", T.LongType()),
            T.StructField("blocks", T.ArrayType(keep_type)),
            T.StructField("rest", keep_type),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("size_class", T.IntegerType()),
            T.StructField("row_in_class", T.LongType()),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        few = (batch.slice(i, ROWS_AT_ONCE).to_pandas() for batch in batches for i in range(0, batch.num_rows, ROWS_AT_ONCE))
        for frame in encoded_rows(few, encoded_type.names, tokenizer_path, sequence_tokens, end, keep):
            yield pa.RecordBatch.from_pandas(frame, schema=to_arrow_schema(encoded_type), preserve_index=False)

    texts = docs.select(F.col(id_column), F.col(text_column).alias("text"), F.spark_partition_id().cast("long").alias("part"))
    encoded = saved(texts.mapInArrow(encode, encoded_type))
    remainder = (F.col("doc_tokens") % sequence_tokens).alias("length")

    in_parts = saved(encoded.filter("size_class > 0").groupBy("size_class", "part").count())
    demand = np.zeros(sequence_tokens // LENGTH_STEP + 1, int)
    for row in in_parts.groupBy("size_class").agg(F.sum("count").alias("n")).collect():  # one row for each length class
        demand[row.size_class] = row.n
    slots, sequences = _slots(cutting_patterns(demand, sequence_tokens // LENGTH_STEP))

    earlier = Window.partitionBy("size_class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = in_parts.select("size_class", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("rows_before"))
    rests = (
        encoded.select(id_column, "part", "doc_tokens", "size_class", "row_in_class", F.col("rest").alias("content"), remainder)
        .join(F.broadcast(starts), ["size_class", "part"])  # at most one row for each length class and input partition
        .withColumn("rank", F.col("rows_before") + F.col("row_in_class"))
    )
    # At most one row for each length class and pattern, whatever the input's size.
    slot_table = docs.sparkSession.createDataFrame(
        slots, "size_class int, first_rank long, end_rank long, per_sequence long, first_sequence long"
    )
    fits = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    placed = (
        rests.withColumnRenamed("size_class", "of_class")
        .join(F.broadcast(slot_table), (F.col("of_class") == F.col("size_class")) & fits, "left")
        .select(
            id_column,
            (F.col("doc_tokens") - F.col("length")).alias("start"),
            "length",
            "content",
            "doc_tokens",
            (F.col("first_sequence") + F.expr("(rank - first_rank) div per_sequence")).alias("sequence_id"),
            "of_class",
            "rank",
        )
    )
    together = Window.partitionBy("sequence_id").orderBy(F.desc("of_class"), "rank")
    before = F.coalesce(F.sum("length").over(together.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    columns = [id_column, "start", "length", "content", "doc_tokens", "sequence_id", "offset"]
    packed = placed.filter("sequence_id is not null").withColumn("offset", before).select(columns)
    whole = encoded.select(id_column, "part", "first_block", "doc_tokens", F.posexplode("blocks").alias("block", "content")).select(
        id_column,
        (F.col("block").cast("long") * sequence_tokens).alias("start"),
        F.lit(sequence_tokens).cast("long").alias("length"),
        "content",
        "doc_tokens",
        (F.shiftleft(F.col("part") + 1, WHOLE_SEQUENCE_BITS) + F.col("first_block") + F.col("block")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    left_over = _laid_end_to_end(saved(placed.filter("sequence_id is null")), sequences, sequence_tokens)
    cut = F.col("length") < F.col("rest_length")
    recut = _cut_again(texts.drop("part"), left_over.filter(cut), tokenizer_path, end, id_column, keep, keep_type)
    return whole.unionByName(packed).unionByName(left_over.filter(~cut).select(columns)).unionByName(recut.select(columns))


def _slots(patterns: list[tuple[np.ndarray, int]]) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """For each length class and pattern, which ranks go to which sequences; and the number of sequences."""
    taken: dict[int, int] = {}
    slots, sequences = [], 0
    for counts, times in patterns:
        for size_class in map(int, np.flatnonzero(counts)):
            first, each = taken.get(size_class, 0), int(counts[size_class])
            taken[size_class] = first + each * times
            slots.append((size_class, first, taken[size_class], each, sequences))
        sequences += times
    return slots, sequences


def _laid_end_to_end(rests: DataFrame, first_sequence: int, sequence_tokens: int) -> DataFrame:
    """Places the rows that rounding left over, less than one sequence for each length class, and cuts them at borders."""
    line = Window.orderBy(F.desc("of_class"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("at") + F.col("start_in_rest")
    first_length = F.least(F.col("length"), sequence_tokens - F.col("at") % sequence_tokens)
    pieces = F.filter(
        F.array(
            F.struct(F.lit(0).cast("long").alias("start_in_rest"), first_length.alias("length")),
            F.struct(first_length.alias("start_in_rest"), (F.col("length") - first_length).alias("length")),
        ),
        lambda piece: piece["length"] > 0,
    )
    return (
        rests.withColumn("at", F.coalesce(F.sum("length").over(line), F.lit(0)))
        .withColumn("piece", F.explode(pieces))
        .withColumnRenamed("length", "rest_length")
        .withColumn("rest_start", F.col("start"))
        .select("*", "piece.*")
        .withColumn("sequence_id", first_sequence + F.floor(at / sequence_tokens))
        .withColumn("offset", at % sequence_tokens)
        .withColumn("start", F.col("start") + F.col("start_in_rest"))
        .drop("piece")
    )


def _cut_again(
    texts: DataFrame, pieces: DataFrame, tokenizer_path: str, end: bytes, id_column: str, keep: Callable, keep_type: T.DataType
) -> DataFrame:
    """Contents of the pieces that a sequence border cut, of which there are at most two for each sequence left over."""
    same: Column = F.col("cut_id").eqNullSafe(F.col(id_column))
    wanted = pieces.groupBy(F.col(id_column).alias("cut_id"), "doc_tokens", F.col("content").alias("rest"), "rest_start").agg(
        F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("cuts")
    )
    output = T.StructType(
        [
            texts.schema[id_column],
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("content", keep_type),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of = encoder(tokenizer_path)
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                ids = of.encode(row.text or "") + end
                # Rows may share an id; the right one has the same length and the same remainder.
                if len(ids) == 4 * row.doc_tokens and keep(ids[4 * row.rest_start :]) == row.rest:
                    for piece in row.cuts:
                        content = keep(ids[4 * piece["start"] : 4 * (piece["start"] + piece["length"])])
                        rows.append((row.cut_key, piece["start"], piece["length"], content, row.doc_tokens, piece["sequence_id"], piece["offset"]))
            yield pd.DataFrame(rows, columns=output.names)

    # Copies of one row would each give all the pieces of all copies.
    return (
        texts.join(F.broadcast(wanted), same)
        .select(F.col("cut_id").alias("cut_key"), "text", "doc_tokens", "rest", "rest_start", "cuts")
        .mapInPandas(cut, output)
        .dropDuplicates(["sequence_id", "offset"])
    )
