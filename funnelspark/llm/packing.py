"""Packing of documents into training batches of equal-length rows with little padding.

Texts are encoded with the byte-level tokeniser and become sequences of at most `max_tokens` tokens. Dynamic
programming over the histogram of all lengths picks the bucket lengths to which sequences are padded, and each bucket is
cut into batches that fill a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from funnelspark.llm.byte_tokens import TOKEN_BYTES, encode
from funnelspark.llm.common import written


def optimal_buckets(lengths: dict[int, int], buckets: int) -> list[int]:
    """The `buckets` (or fewer) lengths to pad to that minimise padding over a histogram {length: count}."""
    size = np.array(sorted(lengths), np.float64)
    count = np.r_[0, np.cumsum([lengths[int(x)] for x in size])]
    total = np.r_[0, np.cumsum([lengths[int(x)] * x for x in size])]
    n = len(size)
    best, cut = np.r_[0, np.full(n, np.inf)], []
    for _ in range(min(buckets, n)):
        after, last = np.r_[0, np.full(n, np.inf)], np.zeros(n + 1, int)
        for end in range(1, n + 1):  # the bucket holds lengths start to end - 1 and pads to the longest
            cost = best[:end] + size[end - 1] * (count[end] - count[:end]) - (total[end] - total[:end])
            last[end] = int(np.argmin(cost))
            after[end] = cost[last[end]]
        best = after
        cut.append(last)
    ends, end = [], n
    for last in reversed(cut):
        if end:
            ends.append(int(size[end - 1]))
            end = last[end]
    return ends[::-1]


def pack(docs: DataFrame, max_tokens: int = 2048, buckets: int = 16, batch_tokens: int = 65_536,
         ranks_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, tokens, n_tokens, padded_to, batch): every token of every text, in one sequence each.

    `tokens` are ids as `byte_tokens.encode` gives them; all other columns of `docs` are dropped. Texts over `max_tokens`
    tokens, with or without blanks, are cut into pieces, numbered from 0, whose tokens joined are those of the text. A
    batch holds sequences of one bucket, as many as fit `batch_tokens` when padded. Buckets are dealt into shards of
    about 64 batches by a hash, so that no task orders a whole bucket; each shard may end in one smaller batch. The
    histogram has at most `max_tokens` rows. A null or empty text is one sequence of no tokens. Repeated rows are packed
    each time; an empty table gives an empty result.
    """
    rows = written(encode(docs, ranks_file, id_col, text_col).select(
        F.col("id").alias("doc_id"), (F.octet_length("tokens") / TOKEN_BYTES).cast("int").alias("all_tokens"), "tokens"),
        "tokens", compression="zstd")
    starts = F.sequence(F.lit(0), F.greatest(F.col("all_tokens") - 1, F.lit(0)), F.lit(max_tokens))
    length = F.least(F.col("all_tokens") - F.col("start"), F.lit(max_tokens))
    sequences = rows.select("doc_id", "tokens", "all_tokens", F.posexplode(starts).alias("piece", "start")).select(
        "doc_id", "piece", F.col("tokens").substr(F.col("start") * TOKEN_BYTES + 1, length * TOKEN_BYTES).alias("tokens"),
        length.alias("n_tokens"))
    lengths = rows.select("all_tokens", F.explode(starts).alias("start")).select(length.alias("length"))
    counts = {r["length"]: r["count"] for r in lengths.groupBy("length").count().collect()}
    ends = optimal_buckets(counts, buckets) or [max_tokens]
    fits = [max(1, batch_tokens // max(1, end)) for end in ends]
    held = [sum(n for length, n in counts.items() if low < length <= end) for low, end in zip([-1, *ends], ends)]
    shards = [1 + n // (64 * fit) for n, fit in zip(held, fits)]

    def of_bucket(values: list[int]) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("bucket"))

    dealt = sequences.withColumn("bucket", F.size(F.filter(
        F.array(*map(F.lit, ends)), lambda end: end < F.col("n_tokens"))))
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), of_bucket(shards)))
    order = Window.partitionBy("bucket", "shard").orderBy(F.xxhash64("piece", "doc_id"), "doc_id", "piece")
    number = F.floor((F.row_number().over(order) - 1) / of_bucket(fits))
    return dealt.select("doc_id", "piece", "tokens", "n_tokens", of_bucket(ends).alias("padded_to"),
                        F.concat_ws("-", of_bucket(ends), "shard", number).alias("batch"))
