"""Find credentials in texts: known forms, and strings that a tokenizer can't compress."""

import base64
import hashlib
import math
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch.sources.tables import read_table

# The known forms, in the order in which spans at one place are listed.
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

# Strings worth the token test: long and unbroken. Keys may hold separators, and may also stand between words that are joined by them.
MIN_CHARS = 20
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_PART = re.compile(r"[A-Za-z0-9]+")
# Digests and identifiers look random but protect nothing: hex strings, UUIDs, and dates or numbers joined with words.
_DIGEST = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-fA-F]{20,}"
_WORD = r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)"
_IDENTIFIER = re.compile(rf"{_DIGEST}|[0-9]+|{_WORD}(?:[-_/=+]+{_WORD})+")
_INNER_DIGEST = re.compile(rf"(?<![A-Za-z0-9])(?:{_DIGEST})(?![A-Za-z0-9])")
# Prose has 2.5 characters or more to a token here, random base64 about 1.4.
MAX_CHARS_PER_TOKEN = 1.9

# How the rank file's vocabulary splits text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_ranks(rank_file: str):
    """The tiktoken encoding of a rank file."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def _random_parts(run: str, barriers: list[tuple[int, int]], encoding) -> Iterator[tuple[int, int]]:
    """The stretches of neighbouring parts of ``run`` that compress worst, if they are long and random enough.

    Tokens never go over a separator, so those of a stretch are the sum of
    its parts'. Separators don't count, since paths and dates have many. A
    key's own first and last characters may be separators, so a stretch can
    be two characters shorter than a key.
    """
    groups = [[]]
    for m in _PART.finditer(run):
        if any(a < m.end() and m.start() < b for a, b in barriers):
            groups.append([])
        else:
            # How many more tokens than prose a part has, in characters.
            groups[-1].append((m.start(), m.end(), MAX_CHARS_PER_TOKEN * len(encoding.encode_ordinary(m[0])) - len(m[0])))
    while groups:
        parts = groups.pop()
        best, total, first, lowest = (0, 0, 0), 0, 0, (math.inf, 0)
        before = [0]
        for j, (_, end, score) in enumerate(parts):
            total += score
            before.append(total)
            while first <= j and end - parts[first][0] >= MIN_CHARS - 2:
                lowest = min(lowest, (before[first], first))
                first += 1
            best = max(best, (total - lowest[0], lowest[1], j + 1))
        score, i, j = best
        if score > 0:
            start, end = parts[i][0], parts[j - 1][1]
            if not _IDENTIFIER.fullmatch(run[start:end]):
                yield start, end
            groups += [parts[:i], parts[j:]]


def find_secrets(text: str, encoding) -> list[tuple[int, int, int]]:
    """Spans of secrets as (start, kind, end) in order; ``random`` ones don't overlap the known forms."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = list(spans)
    for m in _CANDIDATE.finditer(text):
        if _IDENTIFIER.fullmatch(m[0]):
            continue
        barriers = [(a - m.start(), b - m.start()) for a, _, b in known if a < m.end() and m.start() < b]
        if not barriers and len(m[0]) < MAX_CHARS_PER_TOKEN * len(encoding.encode_ordinary(m[0])):
            spans.append((m.start(), 3, m.end()))
        else:
            barriers += [d.span() for d in _INNER_DIGEST.finditer(m[0])]
            spans += [(m.start() + a, 3, m.start() + b) for a, b in _random_parts(m[0], barriers, encoding)]
    return sorted(spans)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scanner(rank_file: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_ranks(rank_file)
        for batch in batches:
            found = [find_secrets(text.as_py() or "", encoding) for text in batch.column(1)]
            counts = [pa.array([sum(kind == k for _, kind, _ in spans) for spans in found], pa.int64()) for k in range(3)]
            known = [hashlib.sha256(_listed([s for s in spans if s[1] < 3]).encode()).hexdigest() for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(known, pa.string()), pa.array(map(_listed, found), pa.string())],
                                             ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return scan


def secret_spans(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every text, one row per input row.

    ``n_assign``, ``n_access`` and ``n_hex`` count the known forms: values
    assigned to credential names, access key ids and long hex strings.
    ``base_sha256`` is a digest of their spans. ``spans`` lists all, as
    kind:start:end in code points, with the ``random`` strings that the
    token test adds. Null and empty texts have none. ``rank_file`` must lie
    at the same path on every executor.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _scanner(rank_file), f"id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(text: str, encoding, mark: str = "[secret]") -> str:
    """The text with each stretch of secrets replaced by ``mark``."""
    parts, at = [], 0
    for start, _, end in find_secrets(text, encoding):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """All rows and columns, with the secrets in ``text_col`` replaced. Null stays null."""
    place = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_ranks(rank_file)
        for batch in batches:
            texts = [None if text is None else redact(text, encoding) for text in batch.column(place).to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(clean, docs.schema)


def document_secrets(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Secrets in ``documents``."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return secret_spans(read_table(spark, tables_dir, "documents"), rank_file).withColumnRenamed("id", "doc_id")
