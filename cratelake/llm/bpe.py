"""BPE encoding and decoding of a corpus, without a shuffle.

Each function adds columns to its input, replacing columns of the same name, and processes rows
independently, including duplicates. Texts are never truncated, and null is treated as empty.
Special tokens are never added, but are recognised when they appear literally in the text. Only the
tokenizer file is broadcast, so executors do not need a local copy.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratelake.llm.batches import (
    to_binary_array,
    map_texts,
    broadcast_with_worker_cache,
    chunk_slices,
    to_struct_array,
)
from cratelake.llm.tokenizer import Tokenizer, read_definition


def encode(
    documents: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text and add a ``token_ids`` column."""
    get_tokenizer = broadcast_with_worker_cache(
        documents.sparkSession, Tokenizer, read_definition(tokenizer_file)
    )
    token_ids = map_texts(
        lambda texts: get_tokenizer().encode(texts), text_col, "array<int>"
    )
    return documents.withColumn("token_ids", token_ids)


def decode(df: DataFrame, tokenizer_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Decode each list of token IDs and add a ``decoded`` text column.

    Null and unknown IDs are skipped. A byte-level tokenizer restores the text, replacing invalid
    UTF-8 with U+FFFD. A tokenizer without a decoder joins its vocabulary strings with spaces.
    """
    get_tokenizer = broadcast_with_worker_cache(
        df.sparkSession, Tokenizer, read_definition(tokenizer_file)
    )

    def decode_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch.value_lengths().fill_null(0).to_numpy()):
                yield get_tokenizer().decode(batch[chunk])

    return df.withColumn("decoded", F.arrow_udf(decode_chunks, "string")(ids_col))


def round_trip(
    documents: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, adding ``n_tokens``, ``packed_ids`` and ``decoded`` columns.

    Token IDs are packed as little-endian 32-bit integers, the format training data loaders expect.
    """
    get_tokenizer = broadcast_with_worker_cache(
        documents.sparkSession, Tokenizer, read_definition(tokenizer_file)
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = get_tokenizer().encode(texts)
        packed = to_binary_array(
            token_ids.values.to_numpy().astype("<u4"), token_ids.offsets.to_numpy() * 4
        )
        return to_struct_array(
            packed_ids=packed, text=get_tokenizer().decode(token_ids)
        )

    result = map_texts(
        encode_and_decode, text_col, "struct<packed_ids: binary, text: string>"
    )
    return documents.withColumn("decoded", result).withColumns(
        {
            "n_tokens": (F.length("decoded.packed_ids") / 4).cast("long"),
            "packed_ids": F.col("decoded.packed_ids"),
            "decoded": F.col("decoded.text"),
        }
    )
