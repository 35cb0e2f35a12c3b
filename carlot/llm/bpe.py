"""Byte-level BPE encoding and decoding of whole texts with a local rank file.

The rank file is read once on the driver, where its size is checked, and shipped to
the executors, so only the driver needs the file.  Long texts are cut at places where
no match of the split pattern can cross, so a piece never grows beyond what the
tokenizer's regex engine handles and the ids equal those of the uncut text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_RANK_FILE_BYTES = 64 << 20
CHUNK_CHARS = 1 << 16
LONG_BLANK = 1 << 10

# No match of the split pattern holds a letter or digit followed by a space, so the
# place between them is always a border between matches.
_BORDER = regex.compile(r"(?<=[\p{L}\p{N}]) ")
# All but the last character of a run of white space before other text is one match.
_BLANKS = regex.compile(r"\p{White_Space}{%d,}" % LONG_BLANK)


def default_rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> bytes:
    """The content of a rank file, refused beyond 64 MiB, since every executor gets a copy."""
    if os.path.getsize(path) > MAX_RANK_FILE_BYTES:
        raise ValueError(f"rank file {path} is larger than {MAX_RANK_FILE_BYTES} bytes")
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once per Python worker."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "local", pat_str=SPLIT_PATTERN, special_tokens={},
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
    )


def text_chunks(text: str, chunk_chars: int = CHUNK_CHARS) -> Iterator[tuple[str, bool]]:
    """Cut a text between matches of the split pattern; the flag marks a chunk that is one match.

    A text without a safe place to cut stays whole.
    """
    start = 0
    for blank in _BLANKS.finditer(text) if len(text) > LONG_BLANK else ():
        stop = blank.end() if blank.end() == len(text) else blank.end() - 1
        yield from ((part, False) for part in _bordered(text[start : blank.start()], chunk_chars))
        yield text[blank.start() : stop], True
        start = stop
    yield from ((part, False) for part in _bordered(text[start:], chunk_chars))


def _bordered(text: str, chunk_chars: int) -> Iterator[str]:
    start = 0
    while len(text) - start > chunk_chars:
        border = _BORDER.search(text, start + chunk_chars)
        if border is None:
            break
        yield text[start : border.start()]
        start = border.start()
    if start < len(text):
        yield text[start:]


def encode(text: str, tokenizer: tiktoken.Encoding) -> list[int]:
    """Token ids of a whole text, without special tokens."""
    if len(text) <= LONG_BLANK:
        return tokenizer.encode_ordinary(text)
    ids: list[int] = []
    for chunk, single in text_chunks(text):
        ids += tokenizer._encode_single_piece(chunk) if single else tokenizer.encode_ordinary(chunk)
    return ids


def _texts(column: pa.Array) -> Iterator[str]:
    for value in column.cast(pa.binary()):
        yield value.as_buffer().to_pybytes().decode("utf-8", "replace") if value.is_valid else ""


def _shipped(spark: SparkSession, rank_file: str | None):
    return spark.sparkContext.broadcast(read_ranks(rank_file or default_rank_file()))


def with_token_ids(docs: DataFrame, text_col: str = "text", output: str = "token_ids", rank_file: str | None = None) -> DataFrame:
    """Add the token ids of every whole text as an array column.

    A null text counts as empty and gives an empty array.  A column named like the
    output is replaced; every other column and row stays as it is, repeats included.
    """
    ranks = _shipped(docs.sparkSession, rank_file)

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        tokenizer = encoding(ranks.value)
        return pa.array([np.array(encode(t, tokenizer), np.int32) for t in _texts(texts)], pa.list_(pa.int32()))

    return docs.withColumn(output, token_ids(text_col))


def with_decoded_bytes(docs: DataFrame, ids_col: str = "token_ids", output: str = "decoded", rank_file: str | None = None) -> DataFrame:
    """Add the raw bytes that an array of token ids stands for; null ids give null.

    The bytes are exact even where an id sequence ends inside a character.
    """
    ranks = _shipped(docs.sparkSession, rank_file)

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        tokenizer = encoding(ranks.value)
        return pa.array([None if row is None else tokenizer.decode_bytes(row) for row in ids.to_pylist()], pa.binary())

    return docs.withColumn(output, decoded(ids_col))


def token_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rank_file: str | None = None) -> DataFrame:
    """Encode and decode every whole text; return counts and digests instead of the ids.

    Columns: ``id_col``, ``n_tokens``, ``ids_sha256`` over the comma-joined decimal ids,
    ``decoded_sha256`` over the decoded bytes.  One row per input row; a null text counts as empty.
    Both steps run in one pass, so the ids never travel back to the JVM.
    """
    ranks = _shipped(docs.sparkSession, rank_file)

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        tokenizer = encoding(ranks.value)
        counts, ids_hashes, text_hashes = [], [], []
        for text in _texts(texts):
            ids = encode(text, tokenizer)
            counts.append(len(ids))
            ids_hashes.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
            text_hashes.append(hashlib.sha256(tokenizer.decode_bytes(ids)).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(ids_hashes, pa.string()), pa.array(text_hashes, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col), digests(text_col).alias("d")).select(id_col, "d.*")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, with the default rank file."""
    return token_digests(read_table(spark, data_dir, "documents"))
