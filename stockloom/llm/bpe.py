"""Encode and decode documents with byte-pair encoding (BPE), in one pass without a shuffle.

Results match the ``tokenizers`` library with ``add_special_tokens=False``: a special token that
appears literally in the text is encoded as that token, and decoding preserves it.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.llm.common.batches import map_text_batches
from stockloom.llm.common.documents import select_texts
from stockloom.llm.kernels.byte_bpe import ByteBpe


def load_tokenizer(spark: SparkSession, path: str) -> ByteBpe:
    """Load a tokenizer from a JSON or ``.tiktoken`` file at a local path or storage URI."""
    parse = ByteBpe.from_ranks if path.endswith(".tiktoken") else ByteBpe.from_json
    if "://" in path:
        return parse(spark.read.text(path, wholetext=True).first()[0])
    with open(path, encoding="utf-8") as file:
        return parse(file.read())


def encode_documents(documents: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, even if its id is null or duplicated.

    Null and empty texts produce no tokens. Other columns are ignored.
    """

    def encode(batch: pa.RecordBatch) -> Iterator[list]:
        yield [batch["doc_id"], tokenizer.encode(batch["text"])]

    return map_text_batches(
        select_texts(documents), encode, "doc_id long, token_ids array<int>"
    )


def decode_documents(encoded: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` and return ``doc_id`` and ``text`` for every row.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. Other columns are ignored.
    """

    def decode(batch: pa.RecordBatch) -> Iterator[list]:
        yield [batch["doc_id"], tokenizer.decode(batch["token_ids"])]

    df = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "token_ids")
    return map_text_batches(df, decode, "doc_id long, text string", column="token_ids")


def encode_and_decode(documents: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Encode like :func:`encode_documents`, adding ``packed_ids`` and the ``decoded`` text.

    ``packed_ids`` holds the ids as little-endian uint32, the layout that training jobs memory-map.
    """

    def round_trip(batch: pa.RecordBatch) -> Iterator[list]:
        token_ids = tokenizer.encode(batch["text"])
        packed_ids = [
            ids.values.to_numpy().astype("<u4").tobytes() for ids in token_ids
        ]
        yield [batch["doc_id"], token_ids, packed_ids, tokenizer.decode(token_ids)]

    schema = "doc_id long, token_ids array<int>, packed_ids binary, decoded string"
    return map_text_batches(select_texts(documents), round_trip, schema)
