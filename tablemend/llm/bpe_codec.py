"""Encoding and decoding whole corpora with an existing BPE vocabulary.

The vocabulary splits at white space before anything else, so a text's ids are those of its
words in turn. Every distinct word of the corpus is therefore encoded once, and its ids are
joined back at each position.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.llm.text_arrays import map_texts
from tablemend.llm.word_blocks import with_word_values


@lru_cache(maxsize=1)
def load_tokenizer(definition: str):
    """The tokenizer of a JSON definition, without truncation and padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _pieces(definition: str) -> list[str]:
    tokenizer = load_tokenizer(definition)
    return [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]


def id_type(definition: str) -> str:
    """The smallest kind of number that holds all ids of a vocabulary."""
    return "<u2" if load_tokenizer(definition).get_vocab_size() <= 1 << 16 else "<u4"


def encode_words(definition: str, words: list[bytes]) -> list[bytes]:
    """Each word's ids, as numbers of the vocabulary's ``id_type``."""
    tokenizer, kind, out = load_tokenizer(definition), id_type(definition), []
    for start in range(0, len(words), 5_000):
        part = [word.decode() for word in words[start:start + 5_000]]
        out += [np.array(x.ids, kind).tobytes()
                for x in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
    return out


def join_ids(definition: str, text: bytes, values: dict[bytes, bytes]) -> bytes:
    """A text's ids as little-endian unsigned 32-bit integers, from those of its words."""
    joined = b"".join(map(values.__getitem__, text.split()))
    return np.frombuffer(joined, id_type(definition)).astype("<u4").tobytes()


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every whole text: ``doc_id`` and ``ids`` for each row of ``docs``.

    ``docs`` has ``doc_id`` (integer) and ``text``; ``ids`` holds little-endian unsigned 32-bit
    integers, without special tokens around the text. Special tokens written out in a text are
    encoded as such. NULL and empty texts have no ids. Repeated rows and ids are each encoded,
    other columns are ignored, and an empty table gives an empty result. The vocabulary has to
    drop white space.
    """
    # The vocabulary has a fixed size of a few MB.
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def apply(texts: list[bytes], values: dict[bytes, bytes]) -> list:
        return [[join_ids(definition.value, text, values) for text in texts]]

    return with_word_values(docs, lambda words: encode_words(definition.value, words), apply, "ids binary")


def decode_documents(coded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded`` to rows with ``ids``: the piece of each id, joined by spaces.

    That is how a tokenizer without a decoding rule decodes. Each id is looked up in the
    vocabulary, which has a fixed size. NULL ids count as none.
    """
    definition = coded.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def decode(coded: list[bytes]) -> list:
        pieces = _pieces(definition.value)
        return [[" ".join(map(pieces.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in coded]]

    return map_texts(coded, coded.columns, decode, "decoded string", text="ids")


def encoded_digests(spark, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Number of ids and digests of ids and decoded text for every document of a folder."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = decode_documents(encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), path), path)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
