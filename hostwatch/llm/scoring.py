"""Score texts with a hidden Markov language model trained on the corpus.

The latent states are first learnt from symbols: frequent words have one
each, the others share one by their last two bytes. A last pass then sums,
for every word of the training texts, how often each state emits it. These
counts lie in a table that grows with the corpus, and are joined to the texts
that hold the words.
"""

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch.session import run_folder
from hostwatch.sources.tables import read_table

# Symbols of single words and of word endings; what was learnt of so many words travels to every task, the rest is joined.
OWN_SYMBOLS, ENDINGS, LOCAL_WORDS = 4096, 1024, 1 << 17
SYMBOLS = OWN_SYMBOLS + ENDINGS
STATES, ROUNDS = 6, 6
# How many more uses of a word its ending counts for.
ENDING_WEIGHT = 0.5
# Training texts are cut into stretches of this many words; scored texts never are.
STRETCH = 512
_TASK_WORDS = 400_000
# The states' shares of a word's uses travel packed, several to a long, as most of what is shuffled are such shares. Their
# fourth roots are rounded, which keeps very small shares apart: they decide what a word costs in a text of another kind.
_SHARE_BITS, _SHARES = 21, 3
_WHOLE = (1 << _SHARE_BITS) - 1
# The end of a text is a word of its own, which no text can hold.
_END = b""


class Model(NamedTuple):
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # symbol or word by state


def _ending(word: bytes) -> int:
    return OWN_SYMBOLS + zlib.crc32(word[-2:]) % ENDINGS


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones and so on: the high ones are mostly zero and compress well."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _pack(shares: np.ndarray) -> list[np.ndarray]:
    """Shares between 0 and 1, a row for each word, as columns of longs."""
    whole = np.rint(np.sqrt(np.sqrt(shares)) * _WHOLE).astype(np.int64)
    return [sum(whole[:, k] << _SHARE_BITS * i for i, k in enumerate(range(first, min(first + _SHARES, whole.shape[1]))))
            for first in range(0, whole.shape[1], _SHARES)]


def _unpack(packed: list[np.ndarray], states: int) -> np.ndarray:
    return np.stack([((packed[k // _SHARES] >> _SHARE_BITS * (k % _SHARES) & _WHOLE) / _WHOLE) ** 4 for k in range(states)], axis=1)


def _packed_names(states: int) -> list[str]:
    return [f"shares{i}" for i in range(-(-states // _SHARES))]


def _share(k: int):
    """The share of state ``k``, from the packed columns."""
    return F.pow(F.shiftright(f"shares{k // _SHARES}", _SHARE_BITS * (k % _SHARES)).bitwiseAND(F.lit(_WHOLE)) / _WHOLE, F.lit(4))


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts = Counter()
    for batch in batches:
        for text in pc.fill_null(batch.column(0), ""):
            counts.update(text.as_py().encode().lower().split())
            counts[_END] += 1
            if len(counts) > _TASK_WORDS:
                yield rows(counts)
                counts = Counter()
    yield rows(counts)


def _number_writer(words: list[bytes]):
    """Turn texts into word numbers; a text's words that aren't in ``words`` are listed, with their endings, and numbered after these."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {word: i for i, word in enumerate(words)}
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            out = []
            for text in pc.fill_null(batch.column(2), ""):
                split = [*text.as_py().encode().lower().split(), _END]
                numbers = np.fromiter(map(places.get, split, repeat(-1)), np.int32, len(split))
                missing, rare = np.flatnonzero(numbers < 0), {}
                numbers[missing] = [len(words) + rare.setdefault(split[i], len(rare)) for i in missing.tolist()]
                out.append((row, _planes(numbers), np.array([_ending(word) for word in rare], "<i2").tobytes(), list(rare)))
                row += 1
            kinds = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.binary())]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out) if out else [()] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["id", "held_out", "row", "numbers", "endings", "rare"])

    return write


def _in_steps(sequences: list[np.ndarray]) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Lay sequences side by side: their order, how many go on at each step, and all symbols step by step."""
    lengths = np.array([len(s) for s in sequences])
    order = np.argsort(-lengths, kind="stable")
    flat = np.concatenate([sequences[i] for i in order])
    lengths = lengths[order]
    step = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    active = np.bincount(step)
    laid = np.empty_like(flat)
    laid[(np.cumsum(active) - active)[step] + np.repeat(np.arange(len(lengths)), lengths)] = flat
    return order, active.tolist(), laid


def _forward(model: Model, active: list[int], emitted: np.ndarray) -> np.ndarray:
    """The scaled forward recursion: ``emitted`` becomes each step's state probabilities; returns the scales."""
    scales, before = np.empty(len(emitted)), None
    at = 0
    for n in active:
        now = emitted[at:at + n]
        now *= model.start if before is None else before[:n] @ model.moves
        total = now.sum(axis=1)
        now /= total[:, None]
        scales[at:at + n] = total
        before, at = now, at + n
    return scales


def log_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """The exact natural-log probability of each whole symbol sequence."""
    order, active, symbols = _in_steps(sequences)
    logs = np.log(_forward(model, active, model.emits[symbols]))
    result, at = np.zeros(len(sequences)), 0
    for n in active:
        result[:n] += logs[at:at + n]
        at += n
    back = np.empty_like(result)
    back[order] = result
    return back


def expected_counts(model: Model, sequences: list[np.ndarray], words: list[np.ndarray] | None = None, n_words: int = 0) -> np.ndarray:
    """Baum-Welch counts by state: a row for each symbol, then for moves from each state, then for starts.

    With ``words``, numbers below ``n_words`` in the shape of ``sequences``, rows are for these instead of symbols.
    """
    _, active, symbols = _in_steps(sequences)
    emitted = model.emits[symbols]
    ahead = emitted.copy()
    states = emitted
    scales = _forward(model, active, states)
    ahead /= scales[:, None]
    ends = np.cumsum(active)
    back = np.ones_like(states)
    moves = np.zeros_like(model.moves)
    for t in range(len(active) - 2, -1, -1):
        n, at, following = active[t + 1], ends[t] - active[t], ends[t]
        onward = ahead[following:following + n] * back[following:following + n]
        back[at:at + n] = onward @ model.moves.T
        moves += states[at:at + n].T @ onward
    shares = states * back
    kinds, n = (symbols, len(model.emits)) if words is None else (_in_steps(words)[2], n_words)
    counts = [np.bincount(kinds, weights=shares[:, k], minlength=n) for k in range(len(model.start))]
    return np.concatenate([np.stack(counts, axis=1), moves * model.moves, shares[:active[0]].sum(axis=0)[None]])


def _stretches(sequence: np.ndarray) -> list[np.ndarray]:
    return [sequence[a:a + STRETCH] for a in range(0, len(sequence), STRETCH)]


def _groups(batches: Iterator[pa.RecordBatch], local: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray, np.ndarray]]:
    """Cut batches, whose first columns are ``numbers`` and ``endings``, into groups of whole texts of bounded size.

    Comes with the texts' word numbers, where listed words are counted on over the group, where each text's listed
    words begin, and the symbols of all of them.
    """
    for batch in batches:
        first, held, texts, endings, begins = 0, 0, [], [], [0]
        for i, (raw, listed) in enumerate(zip(batch.column(0), batch.column(1))):
            text = _from_planes(raw.as_py())
            texts.append(np.where(text < local, text, text + begins[-1]))
            endings.append(np.frombuffer(listed.as_py(), "<i2"))
            begins.append(begins[-1] + len(endings[-1]))
            held += len(text)
            if held >= _TASK_WORDS or i == len(batch) - 1:
                yield batch.slice(first, i + 1 - first), texts, np.array(begins[:-1]), np.concatenate(endings)
                first, held, texts, endings, begins = i + 1, 0, [], [], [0]


def _train(texts: DataFrame, symbols: np.ndarray, totals: np.ndarray, states: int, rounds: int) -> Model:
    """Baum-Welch over all stretches; each round's counts are summed over the partitions. ``symbols`` are those of the words every task knows."""
    draw = np.random.default_rng(7)
    share = (totals + 0.5) / (totals + 0.5).sum()
    emits = share[:, None] * np.exp(draw.normal(0, 1, (SYMBOLS, states)))
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emits / emits.sum(axis=0))
    names = [f"s{k}" for k in range(states)]

    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((SYMBOLS + states + 1, states))
            for _, numbers, _, listed in _groups(batches, len(symbols)):
                kinds = np.concatenate([symbols, listed])
                counts += expected_counts(model, [part for text in numbers for part in _stretches(kinds[text])])
            used = np.flatnonzero(counts.sum(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(counts[used, k]) for k in range(states)]], ["cell", *names])

        summed = (texts.mapInArrow(expect, "cell long, " + ", ".join(f"{n} double" for n in names))
                  .groupBy("cell").agg(*[F.sum(n).alias(n) for n in names]).toPandas())
        counts = np.zeros((SYMBOLS + states + 1, states))
        counts[summed["cell"].to_numpy(np.int64)] = summed[names].to_numpy()
        emits = counts[:SYMBOLS] + 20 * share[:, None]
        moves, start = counts[SYMBOLS:-1] + 0.1, counts[-1] + 0.1
        model = Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    return model


def _word_counts(model: Model, words: list[bytes], symbols: np.ndarray):
    """How often every word is used in the texts and by which states, as rows to be summed.

    The words that every task knows come with their ``counts`` by state, all others with packed shares.
    """
    states = len(model.start)
    packed = _packed_names(states)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = len(words)
        uses, totals = np.zeros(local, np.int64), np.zeros((local, len(model.start)))
        for batch, numbers, _, listed in _groups(batches, local):
            kinds, n = np.concatenate([symbols, listed]), local + len(listed)
            counts = expected_counts(model, [part for text in numbers for part in _stretches(kinds[text])], [part for text in numbers for part in _stretches(text)], n)[:n]
            used = np.bincount(np.concatenate(numbers), minlength=n)
            uses += used[:local]
            totals += counts[:local]
            shares = _pack(counts[local:] / used[local:, None])
            yield pa.RecordBatch.from_arrays([batch.column(2).flatten(), pa.array(used[local:]), *map(pa.array, shares), pa.nulls(len(listed), pa.list_(pa.float32()))],
                                             ["word", "n", *packed, "counts"])
        seen = np.flatnonzero(uses)
        by_state = pa.ListArray.from_arrays(pa.array(np.arange(len(seen) + 1) * states, pa.int32()), pa.array(totals[seen].astype(np.float32).ravel()))
        yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in seen.tolist()], pa.binary()), pa.array(uses[seen]), *[pa.nulls(len(seen), pa.int64()) for _ in packed], by_state],
                                         ["word", "n", *packed, "counts"])

    return count


def _smoothed(shares: np.ndarray, uses: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """Which states words come from, by their own uses and what their ending tells; words never seen have only that."""
    return (uses[:, None] * shares + ENDING_WEIGHT * endings) / (uses[:, None] + ENDING_WEIGHT)


def _scorer(model: Model, counts: np.ndarray, scale: np.ndarray, endings: np.ndarray):
    """Score texts; ``model.emits`` and ``counts`` are for the words that every task knows."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local, states = len(counts), len(scale)
        for batch, numbers, begins, listed in _groups(batches, local):
            # Only listed words that were seen in training were found, in any order.
            found = pc.fill_null(pc.list_value_length(batch.column(2)), 0).to_numpy(zero_copy_only=False)
            place, n, *packed = [c.flatten().to_numpy(zero_copy_only=False) for c in batch.columns[2:-2]]
            place = place + np.repeat(begins, found)
            uses, shares = np.zeros(len(listed), np.int64), np.zeros((len(listed), states))
            uses[place], shares[place] = n, _unpack(packed, states)
            emits = _smoothed(shares, uses, endings[listed - OWN_SYMBOLS]) / scale
            flat, all_counts = np.concatenate(numbers), np.concatenate([counts, uses])
            chain = log_likelihoods(model._replace(emits=np.concatenate([model.emits, emits])), numbers) / np.log(10)
            starts = np.cumsum([0, *map(len, numbers[:-1])])
            drawn = np.add.reduceat(np.log10(all_counts + 0.5)[flat], starts)
            known = np.add.reduceat((all_counts > 0)[flat].astype(np.int64), starts)
            yield pa.RecordBatch.from_arrays([*batch.columns[-2:], pa.array([len(text) for text in numbers], pa.int64()), pa.array(known), pa.array(drawn), pa.array(drawn + chain)],
                                             ["id", "held_out", "n_tokens", "n_known", "log_counts", "score"])

    return apply


def _most_used(words: DataFrame) -> list[tuple[int, bytes]]:
    """Up to ``LOCAL_WORDS`` words by use, with their counts; equal counts are kept together beyond ``OWN_SYMBOLS`` words.

    The counts are looked at first: a sort with a limit would send the driver that many words from every partition.
    """
    # N words in all have fewer than sqrt(2 * N) different counts.
    kinds = sorted(((r["n"], r["kinds"]) for r in words.groupBy("n").agg(F.count("*").alias("kinds")).collect()), reverse=True)
    held, least = 0, None
    for n, more in kinds:
        if held + more > LOCAL_WORDS:
            break
        held, least = held + more, n
    found = [] if least is None else words.where(F.col("n") >= least).select("n", "word").collect()
    if held < OWN_SYMBOLS and held < sum(more for _, more in kinds):
        # Few partitions, since each sends as many words as are missing.
        found += words.where(F.col("n") == n).select("n", "word").coalesce(8).orderBy("word").limit(OWN_SYMBOLS - held).collect()
    return sorted(((r["n"], bytes(r["word"])) for r in found), key=lambda r: (-r[0], r[1]))


def score(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text", states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Train on the rows where the column ``held_out`` is false and score every row.

    Returns one row per input row: ``id``, ``held_out``, ``n_tokens`` (words
    and one end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (each word on its own) and ``score`` (the hidden Markov
    model), both log10 probabilities of the whole text. Null texts are
    empty. Words never seen in training have half a count. The last of the
    ``rounds`` is the one that counts every word by state.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    folder = run_folder(spark, "language-model")
    (texts.where("not held_out").select("text").mapInArrow(_tally, "word binary, n long")
     .groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")
    size = words.agg(F.count("*").alias("kinds"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens")).first()
    top = _most_used(words)
    top_words, top_counts = [word for _, word in top], np.array([n for n, _ in top], np.int64)

    ending = (F.crc32(F.substring("word", -2, 2)) % ENDINGS).cast("int")
    drawn = words.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(SYMBOLS)
    totals[OWN_SYMBOLS + drawn["ending"].to_numpy(np.int64)] = drawn["n"]
    for i, word in enumerate(top_words[:OWN_SYMBOLS]):
        totals[i] = top_counts[i]
        totals[_ending(word)] -= top_counts[i]

    (texts.mapInArrow(_number_writer(top_words), f"id {texts.schema['id'].dataType.simpleString()}, held_out boolean, row long, "
                      "numbers binary, endings binary, rare array<binary>").write.option("compression", "zstd").parquet(f"{folder}/numbers"))
    written = spark.read.parquet(f"{folder}/numbers")
    training = written.where("not held_out")
    top_endings = np.array([_ending(word) for word in top_words], np.int16)
    symbols = np.where(np.arange(len(top)) < OWN_SYMBOLS, np.arange(len(top)), top_endings).astype(np.int16)
    model = _train(training.select("numbers", "endings"), symbols, totals, states, rounds - 1)

    packed = _packed_names(states)
    uses = [F.coalesce(F.col("counts")[k], F.col("n") * _share(k)) for k in range(states)]
    # Rows are summed after the shuffle: sums by state take twice the room of packed shares, and tasks seldom share a rare word.
    summed = (training.select("numbers", "endings", "rare")
              .mapInArrow(_word_counts(model, top_words, symbols), "word binary, n long, " + ", ".join(f"{name} long" for name in packed) + ", counts array<float>")
              .repartition("word").groupBy("word").agg(F.sum("n").alias("n"), F.bool_or(F.col("counts").isNotNull()).alias("local"), *[F.sum(c).alias(f"s{k}") for k, c in enumerate(uses)]))
    whole = [F.shiftleft(F.rint(F.sqrt(F.sqrt(F.col(f"s{k}") / F.col("n"))) * _WHOLE).cast("long"), _SHARE_BITS * (k % _SHARES)) for k in range(states)]
    (summed.select("word", "n", *[sum(whole[i * _SHARES + 1:(i + 1) * _SHARES], whole[i * _SHARES]).alias(name) for i, name in enumerate(packed)],
                   F.when(F.col("local"), F.array(*[f"s{k}" for k in range(states)])).alias("counts"))
     .write.option("compression", "zstd").parquet(f"{folder}/states"))
    counted = spark.read.parquet(f"{folder}/states")

    # Which states a word comes from, as far as its ending tells. Frequent words say little about the others.
    common = int(top_counts[OWN_SYMBOLS - 1]) if len(top_counts) >= OWN_SYMBOLS else 1 << 62
    # A state emits each word by its share of the word's count and half a use.
    weight = (F.col("n") + 0.5) / (F.col("n") + ENDING_WEIGHT)
    by_ending = counted.groupBy(ending.alias("ending")).agg(
        *[F.sum(F.when(F.col("n") <= common, c).otherwise(0.0)) for c in uses], *[F.sum(weight * c) for c in uses], F.sum(weight * ENDING_WEIGHT)).toPandas()
    sums = np.zeros((ENDINGS, 2 * states + 1))
    sums[by_ending["ending"].to_numpy(np.int64)] = by_ending.iloc[:, 1:].to_numpy()
    endings = sums[:, :states]
    endings = endings + (endings.sum(axis=0) + 1) / (endings.sum() + states)
    endings /= endings.sum(axis=1, keepdims=True)
    # The unseen words of each ending have half a use too.
    scale = sums[:, states:-1].sum(axis=0) + sums[:, -1] @ endings + 0.5 * endings.sum(axis=0)
    # The same words as in ``top``, in the same order.
    known = sorted(counted.where("counts is not null").select("n", "word", "counts").collect(), key=lambda r: (-r["n"], bytes(r["word"])))
    known = np.array([r["counts"] for r in known], np.float64).reshape(-1, states) / top_counts[:, None]
    known = _smoothed(known, top_counts, endings[top_endings - OWN_SYMBOLS])

    # The lists of one row are in the same order.
    looked_up = (written.select("row", F.posexplode("rare").alias("place", "word")).join(counted.where("counts is null"), "word")
                 .groupBy("row").agg(*[F.collect_list(c).alias(c) for c in ["place", "n", *packed]]))
    scored = written.join(looked_up, "row", "left").select("numbers", "endings", "place", "n", *packed, "id", "held_out").mapInArrow(
        _scorer(model._replace(emits=known / scale), top_counts, scale, endings),
        f"id {texts.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, log_counts double, score double")
    each = float(np.log10(size["tokens"] + 0.5 * (size["kinds"] + 1)))
    return scored.select("id", "held_out", "n_tokens", "n_known", F.lit(size["tokens"]).cast("long").alias("train_tokens"),
                         (F.col("log_counts") - F.col("n_tokens") * each).alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score ``documents`` with a model of the four fifths that aren't held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return score(read_table(spark, tables_dir, "documents"), held_out).withColumnRenamed("id", "doc_id")
