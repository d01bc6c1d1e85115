"""Byte-level BPE encoding and decoding of whole documents, with the ranks of a .tiktoken file.

A pattern splits a text into short pieces, and each piece is encoded on its own. Long texts are split in overlapping
chunks, in parallel. Where two neighbouring chunks put a piece's start at the same place of their overlap, they agree
on all that follows, so there they are stitched together, and the pieces on both sides are encoded in parallel too.
Token ids are kept as little-endian unsigned 32-bit integers in a binary column, the usual form of training data.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window, functions as F

from funnelspark.llm.common import written

TOKEN_BYTES = 4
# Contractions, then words, numbers and signs with the blank before them, then blanks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)
# A piece that starts like this starts there wherever splitting began: none spans such a place.
SURE_START = regex.compile(r"(?<=\S)\P{L}")
LOOKAHEAD = 2  # characters after a start that the pattern may need to see


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_ranks(ranks_file: str) -> dict[bytes, int]:
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoder(ranks: dict[bytes, int], whole: int = 100_000) -> Callable[[str], bytes]:
    """A function that gives a text's ids, in bytes.

    Texts of up to `whole` characters are split by the ranks' own library. It fails on a million blanks in a row, so
    longer texts are split before.
    """
    import tiktoken

    @functools.cache
    def split_by(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding("texts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> bytes:
        if len(text) <= whole:
            return array("I", split_by(PATTERN).encode_ordinary(text)).tobytes()
        one_piece = split_by(r"(?s:.+)")
        return b"".join(array("I", one_piece.encode_ordinary(piece)).tobytes() for piece in SPLIT.findall(text))

    return encode


def chunks_of(text: str, size: int, overlap: int) -> list[str]:
    """Chunks that start every `size` characters and reach `overlap` characters into the next one."""
    return [text[at:at + size + overlap] for at in range(0, max(1, len(text) - overlap), size)]


def sure_starts(chunk: str, low: int, high: int) -> list[int]:
    """Starts of the chunk's pieces from `low` to below `high` that hold wherever splitting began."""
    starts, at = [], 0
    for piece in SPLIT.finditer(chunk):
        at = piece.start()
        if at >= high or at > len(chunk) - LOOKAHEAD:
            break
        if at >= low and SURE_START.match(chunk, at):
            starts.append(at)
    return starts


def stitched(chunks: DataFrame, size: int, overlap: int) -> DataFrame:
    """(key, run, text): the texts cut at pieces' starts, from their overlapping `chunks` (key, nth, chunk).

    Where two chunks agree on no start, as within one very long word, they stay together in one run.
    """
    @F.pandas_udf("head array<int>, tail array<int>")
    def starts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"head": [sure_starts(t, 1, overlap) for t in texts],
                             "tail": [[at - size for at in sure_starts(t, size + 1, size + overlap)] for t in texts]})

    split = written(chunks.withColumn("starts", starts("chunk")), "chunks")
    order = Window.partitionBy("key").orderBy("nth")
    seams = split.select("key", "nth", F.array_min(F.array_intersect(
        "starts.tail", F.lead("starts.head").over(order))).alias("end"), F.lead("nth").over(order).isNull().alias("last"))
    seams = seams.withColumn("start", F.lag("end").over(order)).withColumn("run", F.count("start").over(order))
    start = F.coalesce("start", F.lit(0))
    end = F.when(F.col("last"), F.length("chunk")).otherwise(size + F.coalesce("end", F.lit(0)))
    parts = split.join(seams, ["key", "nth"]).select("key", "run", F.struct(
        "nth", F.col("chunk").substr(start + 1, end - start).alias("text")).alias("part"))
    return parts.groupBy("key", "run").agg(F.array_join(F.array_sort(F.collect_list("part"))["text"], "").alias("text"))


def encode(docs: DataFrame, ranks_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
           chunk: int = 65_536, overlap: int = 1024) -> DataFrame:
    """(id, tokens) for every row: the token ids of its whole text, as the ranks' own library gives them.

    `chunk` and `overlap` are in characters; they change how the work is dealt, never the ids. A null or empty text
    has no tokens. Strings that name special tokens are ordinary text. Repeated rows each give a row; an empty table
    gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_file or default_ranks()))

    @F.pandas_udf("binary")
    def ids_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids = encoder(shared.value)
        for texts in (batch[at:at + 64] for batch in batches for at in range(0, len(batch), 64)):
            yield pd.Series([ids(text) for text in texts], dtype=object)

    @F.pandas_udf("array<string>")
    def chunks(texts: pd.Series) -> pd.Series:
        return pd.Series([chunks_of(text, chunk, overlap) for text in texts], dtype=object)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk + overlap
    short = rows.where(~is_long).select("id", ids_of("text").alias("tokens"))
    long = rows.where(is_long).withColumn("key", F.struct("id", F.sha2("text", 256).alias("text")))
    dealt = long.select("key", F.posexplode(chunks("text")).alias("nth", "chunk")).dropDuplicates(["key", "nth"])
    runs = stitched(dealt, chunk, overlap).select("key", "run", ids_of("text").alias("ids"))
    # Only texts can be joined in order, so the ids take the form of hexadecimal digits for that.
    whole = runs.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("run", F.hex("ids").alias("ids")))).alias("runs"))
    found = long.select("key").join(whole, "key").select("key.id", F.unhex(F.array_join("runs.ids", "")).alias("tokens"))
    return short.union(found)


def decode(tokens: Column, ranks_file: str | None = None) -> Column:
    """The bytes of a binary column of token ids, joined; null or no tokens give no bytes.

    Bytes, not text, since a token can end within a character.
    """
    ranks = load_ranks(ranks_file or default_ranks())
    texts = [b""] * (1 + max(ranks.values()))
    for token, rank in ranks.items():
        texts[rank] = token

    @F.pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in (batch[at:at + 64] for batch in batches for at in range(0, len(batch), 64)):
            yield pd.Series([b"".join(map(texts.__getitem__, np.frombuffer(own or b"", "<u4").tolist()))
                             for own in ids], dtype=object)

    return joined(tokens)
