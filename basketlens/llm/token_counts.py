"""Token counts of texts by a given tokenizer file, without keeping the tokens."""

from __future__ import annotations

import os
import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Characters of text that are encoded together.
_BATCH_CHARS = 1 << 20
#: Distinct pieces whose token counts a task remembers.
_MEMORY = 1 << 19

_PIECE = re.compile(r"\s*\S+|\s+")
#: Python takes these separators for white space, tokenizers don't.
_UNSAFE = re.compile("[\x1c-\x1f]")


def split_safely(text: str) -> list[str]:
    """Pieces whose token counts add up to the whole text's. A piece ends where
    white space follows another character: the rules of byte-level tokenizers
    never join the two into one token and look at nothing before a token."""
    return [text] if _UNSAFE.search(text) else _PIECE.findall(text)


def token_counter(spark: SparkSession, tokenizer_file: str):
    """A function from a text column to its number of tokens (long).

    ``tokenizer_file`` is a byte-level tokenizer in the JSON format of the
    tokenizers library, read once where the job is submitted. No special tokens
    are added; their strings inside a text are handled as by the library's
    default. Nothing is truncated or padded. NULL and empty texts have 0 tokens.
    Texts are cut at safe boundaries, gathered into batches of even size, and
    each distinct piece of a batch is encoded once.
    """
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    cache: list = []
    known: dict[str, int] = {}

    def count(texts: pa.Array) -> pa.Array:
        if not cache:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
            from tokenizers import Tokenizer

            cache.append(Tokenizer.from_str(definition.value))
            cache[0].no_truncation()
            cache[0].no_padding()
        counts: list[int] = []

        def encode(pieces: list[list[str]]) -> None:
            new = list({p for text in pieces for p in text if p not in known})
            known.update(zip(new, map(len, cache[0].encode_batch_fast(new, add_special_tokens=False))))
            counts.extend(sum(map(known.__getitem__, text)) for text in pieces)
            if len(known) > _MEMORY:
                known.clear()

        waiting, size = [], 0
        for value in texts:
            text = value.as_py() or ""
            waiting.append(split_safely(text))
            size += len(text)
            if size >= _BATCH_CHARS:
                encode(waiting)
                waiting, size = [], 0
        encode(waiting)
        return pa.array(counts, pa.int64())

    function = F.arrow_udf(count, "bigint")
    return lambda text: function(text if isinstance(text, Column) else F.col(text))
