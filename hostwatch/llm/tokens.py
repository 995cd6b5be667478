"""Token counts of whole texts under a SentencePiece vocabulary."""

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostwatch.sources.tables import read_table

BATCH_BYTES = 1 << 20
PIECE_CHARS = 1 << 14
# No vocabulary piece reaches over the end of a word, so a text can be cut at a lone space between printable characters.
_CUT = re.compile(r"(?<=[!-~]) (?=[!-~])")


def split_text(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Cut a long text into pieces whose token counts add up to its own.

    The space at a cut is left out, since the model puts one before each
    piece. A stretch without a safe boundary stays whole.
    """
    pieces, start = [], 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        pieces.append(text[start:cut.start()])
        start = cut.end()
    return [*pieces, text[start:]]


def _counter(model_file: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            lengths = [0] * len(texts)
            pieces, owners, held = [], [], 0
            for i, text in enumerate(texts):
                for piece in split_text(text.as_py()):
                    pieces.append(piece)
                    owners.append(i)
                    held += len(piece)
                    if held >= BATCH_BYTES:
                        for owner, ids in zip(owners, model.encode(pieces, num_threads=1)):
                            lengths[owner] += len(ids)
                        pieces, owners, held = [], [], 0
            for owner, ids in zip(owners, model.encode(pieces, num_threads=1) if pieces else []):
                lengths[owner] += len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.cast(pc.binary_length(texts), pa.int64()), pa.array(lengths, pa.int64())], ["id", "n_bytes", "n_tokens"])

    return count


def token_counts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, without begin, end or padding tokens.

    Returns one row per input row: ``id``, ``n_bytes`` and ``n_tokens``. A
    null text counts as empty. Only lengths leave the Python workers.
    ``model_file`` must lie at the same path on every executor.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_counter(model_file), schema)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens of each document and whether it has more than ``limit``."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = token_counts(read_table(spark, tables_dir, "documents"), model_file)
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
