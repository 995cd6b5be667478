"""Pack documents into training sequences by bin completion."""

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostwatch.session import run_folder
from hostwatch.sources.tables import read_table

END_TOKEN = 2
# How byte-level vocabularies split a text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes that stand for themselves in such a vocabulary; the others are written as the characters from 256 on.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]


class _Encoder:
    """Token ids of texts as little-endian 32-bit bytes.

    The vocabulary is also given to tiktoken, which finds the same ids in a
    quarter of the time. It knows no added tokens, so texts that hold the
    string of one go to the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        others = (b for b in range(256) if b not in _PLAIN)
        byte = {chr(b): b for b in _PLAIN} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in token): i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token not in self.added}
        self.quick = tiktoken.Encoding(os.path.basename(tokenizer_file), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.quick.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()


def _cutter(tokenizer_file: str, capacity: int):
    end = np.array([END_TOKEN], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, chunk, seen = _Encoder(tokenizer_file), TaskContext.get().partitionId(), {}
        for batch in batches:
            owners, rows = [], []
            for i, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = (total - start - 1) % capacity + 1 if piece == 0 else capacity
                    rank = seen[length] = seen.get(length, -1) + 1
                    owners.append(i)
                    rows.append((piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), chunk, rank))
                    start += length
                    piece += 1
            columns = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                                             ["id", "piece", "start", "length", "ids_crc32", "chunk", "rank"])

    return cut


def _filling(room: int, lengths: list[int], left: dict[int, int]) -> list[int]:
    """The fullest filling of ``room``, by branch and bound over ``lengths`` in falling order.

    The first branch takes the largest length that fits, again and again:
    the best-fit filling, which is the first incumbent. ``sums[i]`` has a bit
    for each total that lengths from i on can reach; a branch ends where that
    bound on its waste is no better than the incumbent, and the search ends
    at the least waste possible. Among equally full fillings the first has
    the largest pieces and dominates the others.
    """
    sums = [1] * (len(lengths) + 1)
    for i in range(len(lengths) - 1, -1, -1):
        bits, copies, step = sums[i + 1], min(left[lengths[i]], room // lengths[i]), 1
        while copies:
            bits |= bits << (lengths[i] * min(step, copies))
            copies -= min(step, copies)
            step *= 2
        sums[i] = bits & ((2 << room) - 1)
    best, waste, least = [], room, room + 1 - sums[0].bit_length()
    stack = [(0, room, 0, ())]
    while stack and waste > least:
        at, space, used, chosen = stack.pop()
        if space < waste:
            best, waste = list(chosen), space
        if at == len(lengths) or space + 1 - (sums[at] & ((2 << space) - 1)).bit_length() >= waste:
            continue
        n = lengths[at]
        stack.append((at + 1, space, 0, chosen))
        if used < left[n] and n <= space:
            stack.append((at, space - n, used + 1, (*chosen, n)))
    return best


def best_fit_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """The best-fit packing, largest pieces first, as shapes and how often each is used."""
    by_room = {}
    for n in sorted((n for n, c in counts.items() if c), reverse=True):
        count = counts[n]
        while count:
            room = min((r for r in by_room if r >= n), default=capacity)
            times, shape = by_room[room].pop() if room in by_room else (count, [])
            if room in by_room and not by_room[room]:
                del by_room[room]
            # Once a piece is in, its sequence is the best fit for the next ones.
            copies = min(room // n, count)
            used = min(times, count // copies)
            if shape and used < times:
                by_room.setdefault(room, []).append((times - used, shape))
            by_room.setdefault(room - copies * n, []).append((used, shape + [n] * copies))
            count -= used * copies
    return [group for groups in by_room.values() for group in groups]


def complete_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Shapes of sequences that hold all pieces: how often each is used, and its lengths.

    ``counts`` has the number of pieces of each length. The largest length
    left is completed by the fullest filling, and that shape is used as
    often as pieces last; so the work depends on ``capacity`` and not on
    the number of pieces. The best-fit packing is returned if it needs fewer
    sequences.
    """
    left, shapes = {n: c for n, c in counts.items() if c}, []
    while left:
        largest = max(left)
        left[largest] -= 1
        room = capacity - largest
        shape = [largest, *_filling(room, sorted((n for n in left if left[n] and n <= room), reverse=True), left)]
        left[largest] += 1
        times = min(left[n] // shape.count(n) for n in shape)
        for n in shape:
            left[n] -= times
        left = {n: c for n, c in left.items() if c}
        shapes.append((times, shape))
    return min(shapes, best_fit_bins(counts, capacity), key=lambda packing: sum(times for times, _ in packing))


def _placer(shapes: list[tuple[int, list[int]]]):
    """Give the r-th piece of a length its place: each use of a length in a shape takes a run of ranks."""
    taken, slots, first = {}, [], 0
    for times, shape in shapes:
        offset = 0
        for n in shape:
            slots.append((n, taken.get(n, 0), first, offset))
            taken[n] = taken.get(n, 0) + times
            offset += n
        first += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4).T
    keys = (table[0] << 48) + table[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(table[2][at] + rank - table[1][at]), pa.array(table[3][at])],
                                             [*batch.schema.names[:5], "sequence_id", "offset"])

    return place


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens, in as few as it can.

    A document is the ids of its text and an end token; null counts as
    empty. Only longer ones are cut, into pieces of ``capacity`` tokens with
    the shorter rest first. Returns one row per piece: ``id``, ``piece``,
    ``start`` (its document's tokens before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Equal rows are packed each for itself.

    Only the number of pieces of each length reaches the driver, at most
    ``capacity`` rows. ``tokenizer_file`` holds a byte-level vocabulary whose
    ids follow the order of its merges, and lies at the same path on every
    executor.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "pieces")
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long"
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .mapInArrow(_cutter(tokenizer_file, capacity), f"{schema}, chunk long, rank long").write.parquet(folder))
    pieces = spark.read.parquet(folder)
    sums = pieces.groupBy("chunk", "length").count()
    counts = {r["length"]: r["n"] for r in sums.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("chunk", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["chunk", "length"]).select("id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("base")).alias("rank"))
    return ranked.mapInArrow(_placer(complete_bins(counts, capacity)), f"{schema}, sequence_id long, offset long")


def document_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``documents`` packed into sequences of 1024 tokens."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, tables_dir, "documents"), tokenizer_file).withColumnRenamed("id", "doc_id")
