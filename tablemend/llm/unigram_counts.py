"""Token counts of whole texts under a unigram model of subword pieces.

A word's tokens are the pieces of its most likely segmentation. The best score up to a
position depends on the letters before it only, so words that begin alike share that work:
going through the distinct words in sorted order visits the nodes of their trie depth
first, and each node is scored once.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tablemend.llm.word_blocks import with_word_values

WORD_START = "▁"


def piece_scores(model_path: str) -> dict[str, float]:
    """Log-probabilities of a sentencepiece vocabulary's pieces, by their rank (Zipf's law).

    Pieces for single bytes are named like ``<0x0A>``.
    """
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_path)
    pieces = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    total = math.log(sum(1 / (i + 1) for i, _ in pieces))
    return {piece: -math.log(i + 1) - total for i, piece in pieces}


def count_pieces(words: Iterable[bytes], scores: Mapping[str, float]) -> list[int]:
    """The number of pieces of each word's best segmentation; ``words`` must be sorted.

    The word start counts as a letter in front of the word. A letter that no piece covers is
    spelled in bytes. Of equally good segmentations, the one with the longest last piece counts.
    """
    longest = max(map(len, scores), default=1)
    lowest = min(scores.values(), default=0.0)
    path = ""
    best, counts = [0.0], [0]  # for each node on the way to the current word
    out = []
    for word in words:
        text = WORD_START + word.decode("utf-8", "replace")
        shared = len(os.path.commonprefix((path, text)))
        del best[shared + 1:], counts[shared + 1:]
        for end in range(shared + 1, len(text) + 1):
            top, number = -math.inf, 0
            for start in range(max(0, end - longest), end):
                score = scores.get(text[start:end])
                if score is not None and best[start] + score > top:
                    top, number = best[start] + score, counts[start] + 1
            if number == 0:
                spelled = text[end - 1].encode("utf-8", "replace")
                top = best[end - 1] + sum(scores.get(f"<0x{b:02X}>", lowest) for b in spelled)
                number = counts[end - 1] + len(spelled)
            best.append(top)
            counts.append(number)
        path = text
        out.append(counts[-1])
    return out


def count_tokens(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row's whole text.

    Words are separated by white space, which costs no tokens. NULL and empty texts have
    none. Repeated rows and ids are each counted, other columns are ignored, and an empty
    table gives an empty result.
    """
    # The vocabulary has a fixed size of about one MB.
    shared = docs.sparkSession.sparkContext.broadcast(dict(scores))

    def resolve(words: list[bytes]) -> list[int]:
        return count_pieces(words, shared.value)

    def apply(texts: list[bytes], values: dict[bytes, int]) -> tuple[list, list]:
        words = [text.split() for text in texts]
        return [len(x) for x in words], [sum(map(values.__getitem__, x)) for x in words]

    return with_word_values(docs, resolve, apply, "n_words long, n_tokens long", prefix=4)


def document_token_counts(spark, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts for every document of a folder."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), piece_scores(path))
