"""SentencePiece encoding and decoding of whole documents with a BPE piece model.

Encoding starts from single characters and keeps joining the two neighbours whose union is the best-ranked piece. No
piece mixes letters with signs or reaches over a blank, so words are encoded on their own. The lattice of the
corpus's commonest words is built as tables: their substrings, joined to the pieces, grouped by word, and folded into
the final pieces by a higher-order aggregate. The result is a dictionary of bounded size that every task looks words
up in; rarer words are joined within the task by the same rule.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

SPACE = "▁"
# A word: blanks, then either letters or digits and signs. U+0080 to U+00BF and U+2000 to U+2BFF count as signs.
LETTERS = "A-Za-z\u00c0-\u1fff\u2c00-\U0010ffff"
WORD = f"{SPACE}*[{LETTERS}]+|{SPACE}*[^{LETTERS}{SPACE}]+|{SPACE}+"


@dataclass(frozen=True)
class Pieces:
    """`ids` has the ordinary pieces, `texts` the bytes of every id, `first_byte` the id of byte 0."""

    ids: dict[str, int]
    ranks: dict[str, int]
    texts: list[bytes]
    first_byte: int


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_pieces(model_file: str) -> Pieces:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    ids = {p: i for i, p in enumerate(names) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    if not all(re.fullmatch(WORD, p) for p in ids) or "<0x00>" not in names:
        raise ValueError("each piece must lie within a word, and bytes must have pieces")
    order = {score: rank for rank, score in enumerate(sorted({model.get_score(i) for i in ids.values()}, reverse=True))}
    texts = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode() if p in ids else b""
             for i, p in enumerate(names)]
    return Pieces(ids, {p: order[model.get_score(i)] for p, i in ids.items()}, texts, names.index("<0x00>"))


def join_word(word: str, pieces: Pieces) -> list[int]:
    """Ids of one word: characters without a piece become the ids of their bytes."""
    ids = []
    for part in join_parts(word, pieces.ranks):
        ids += [pieces.ids[part]] if part in pieces.ids else [pieces.first_byte + b for b in part.encode(
            "utf-8", "replace")]
    return ids


def join_parts(word: str, ranks: dict[str, int]) -> list[str]:
    """The word's final parts, with a heap of possible joins, which keeps very long words near linear time."""
    parts = list(word)
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    joins = [(ranks[a + b], i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
    heapify(joins)
    while joins:
        _, i, union = heappop(joins)
        j = after[i]
        if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != union:
            continue  # one of the two has been joined to another part meanwhile
        parts[i], parts[j], after[i] = union, None, after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        for left in (before[i], i):
            right = after[left] if left >= 0 else len(parts)
            if right < len(parts) and (union := parts[left] + parts[right]) in ranks:
                heappush(joins, (ranks[union], left, union))
    return [part for part in parts if part is not None]


class ManyWords:
    """Joins many short words at the same time, one join per word and step, by the same rule as `join_parts`.

    Pieces are numbered in the order of `pieces.ids`; the number after the last stands for "no piece".
    """

    LONGEST = 16

    def __init__(self, pieces: Pieces):
        number = {piece: i for i, piece in enumerate(pieces.ids)}
        self.none = len(number)
        self.ids = np.array([*pieces.ids.values(), -1], np.int32)
        self.ranks = np.array([*(pieces.ranks[p] for p in number), self.none], np.int32)
        self.of_character = np.full(0x110000, self.none, np.int32)
        for piece, i in number.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = i
        pairs = sorted((number[piece[:k]] * (self.none + 1) + number[piece[k:]], i) for piece, i in number.items()
                       for k in range(1, len(piece)) if piece[:k] in number and piece[k:] in number)
        self.pairs, self.unions = np.array([*pairs, (np.iinfo(np.int64).max, self.none)], np.int64).T.copy()

    def union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.int64) * (self.none + 1) + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.unions[at], self.none).astype(np.int32)

    def join(self, words: list[str]) -> dict[str, bytes]:
        """Ids, as 32-bit integers in bytes, of the words of at most LONGEST characters that all have pieces."""
        words = sorted((word for word in words if len(word) <= self.LONGEST), key=len)
        found = {}
        for at in range(0, len(words), 1024):  # words of like length together, so that rows are hardly padded
            found |= self._join_block(words[at:at + 1024])
        return found

    def _join_block(self, words: list[str]) -> dict[str, bytes]:
        codes = np.array(words, f"U{len(words[-1]) + 2}").view(np.uint32).reshape(len(words), -1)
        parts = self.of_character[codes]
        whole = (parts < self.none).sum(axis=1) == np.fromiter(map(len, words), int, len(words))
        parts, words = parts[whole], [word for word, own in zip(words, whole) if own]
        rows, now, column = np.arange(len(words)), parts, np.arange(parts.shape[1] - 1)
        unions = self.union(now[:, :-1], now[:, 1:])
        while len(rows):
            best = self.ranks[unions].argmin(axis=1)
            union = unions[np.arange(len(rows)), best]
            more = union < self.none
            parts[rows[~more]] = now[~more]
            rows, now, unions, best, union = (x[more] for x in (rows, now, unions, best, union))
            each = np.arange(len(rows))
            # The right one of the two parts goes, and all that follows moves up.
            follows = column > best[:, None]
            now[:, :-1] = np.where(follows, now[:, 1:], now[:, :-1])
            now[each, best] = union
            unions[:, :-1] = np.where(follows[:, :-1], unions[:, 1:], unions[:, :-1])
            unions[each, best] = self.union(union, now[each, best + 1])
            left = np.maximum(best - 1, 0)
            unions[each, left] = np.where(best > 0, self.union(now[each, left], union), unions[each, left])
        real = parts < self.none
        ids, ends = self.ids[parts[real]].tobytes(), 4 * np.cumsum(real.sum(axis=1))
        return {word: ids[start:end] for word, start, end in zip(words, [0, *ends[:-1].tolist()], ends.tolist())}


class WordIds(dict):
    """The ids of words as 32-bit integers in bytes; a word is joined when first asked for.

    Holds the common words and about `limit` words in all, so that a task's memory stays bounded.
    """

    def __init__(self, common: dict[str, bytes], pieces: Pieces, many: ManyWords, limit: int = 200_000):
        super().__init__(common)
        self.common, self.pieces, self.many, self.limit = common, pieces, many, limit

    def learn(self, words: Iterable[str]) -> None:
        """Join all new words among `words` at the same time."""
        if len(self) >= self.limit:
            self.clear()
            self.update(self.common)
        self.update(self.many.join([word for word in set(words) if word not in self]))

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = np.array(join_word(word, self.pieces), np.int32).tobytes()
        return ids


def words_of(text: Column) -> Column:
    """The words of a text as the model sees them: a blank before the first, every blank shown as its mark."""
    marked = F.concat(F.lit(SPACE), F.translate(text, " ", SPACE))
    return F.when(text != "", F.regexp_extract_all(marked, F.lit(WORD), F.lit(0)))


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """(word, ids) for a table of distinct words; -1 stands for a character that has no piece."""
    longest = max(map(len, pieces.ids))
    table = words.sparkSession.createDataFrame(pd.DataFrame(
        {"piece": list(pieces.ids), "id": list(pieces.ids.values()), "rank": [pieces.ranks[p] for p in pieces.ids]}))
    starts = words.select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("start"))
    spans = starts.select("word", "start", F.explode(F.sequence(
        F.lit(1), F.least(F.lit(longest), F.length("word") - F.col("start") + 1))).alias("size"))
    edges = (spans.withColumn("piece", F.col("word").substr(F.col("start"), F.col("size")))
             .join(F.broadcast(table), "piece")  # the model's pieces, a fixed table
             .groupBy("word").agg(F.sort_array(F.collect_list(F.struct(
                 "rank", "start", (F.col("start") + F.col("size")).alias("end"), "id"))).alias("edges")))

    def joins_two(cuts, edge):
        at = F.array_position(cuts, edge["start"]).cast("int")
        return (at > 0) & (F.get(cuts, at + 1) == edge["end"])

    def join_best(cuts, _):
        """Drop the cut inside the best-ranked edge that spans exactly two parts; none is left to drop at the end."""
        best = F.get(F.filter("edges", lambda e: joins_two(cuts, e)), F.lit(0))
        return F.coalesce(F.array_remove(cuts, F.get(cuts, F.array_position(cuts, best["start"]).cast("int"))), cuts)

    cuts = F.aggregate(F.sequence(F.lit(1), F.length("word")), F.sequence(F.lit(1), F.length("word") + 1), join_best)
    own = edges.select("word", "edges", cuts.alias("cuts"))
    ids = F.transform(F.slice("cuts", 1, F.size("cuts") - 1), lambda cut, i: F.coalesce(F.get(F.filter(
        "edges", lambda e: (e["start"] == cut) & (e["end"] == F.get("cuts", i + 1))), F.lit(0))["id"], F.lit(-1)))
    return own.select("word", ids.alias("ids"))


def common_word_ids(docs: DataFrame, pieces: Pieces, text_col: str, common_words: int) -> dict[str, bytes]:
    """Ids of at most `common_words` words of up to 40 characters, the commonest of all documents.

    As everywhere in this module's dictionaries, they are 32-bit integers in bytes.
    """
    counts = (docs.select(F.explode(words_of(F.col(text_col))).alias("word")).where(F.length("word") <= 40)
              .groupBy("word").count().orderBy(F.desc("count"), "word").limit(common_words))
    # The limit leaves all words in one task; their lattice is built in many.
    found = encode_words(counts.select("word").repartition(64, "word"), pieces).toPandas()
    return {word: np.array(ids, np.int32).tobytes() for word, ids in zip(found["word"], found["ids"]) if -1 not in ids}


def encode(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
           common_words: int = 20_000) -> DataFrame:
    """(id, ids) for every row: the token ids of its whole text, as the model's own library gives them.

    A null or empty text has no tokens. Characters without a piece become the tokens of their bytes. Repeated rows
    each give a row; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = load_pieces(model_file or default_model())
    common = common_word_ids(docs, pieces, text_col, common_words)
    shared = spark.sparkContext.broadcast((common, pieces, ManyWords(pieces)))

    @F.pandas_udf("array<int>")
    def ids_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordIds(*shared.value)

        for texts in (batch[at:at + 64] for batch in batches for at in range(0, len(batch), 64)):
            words = [re.findall(WORD, SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
            known.learn(chain.from_iterable(words))
            yield pd.Series([np.frombuffer(b"".join(map(known.__getitem__, own)), np.int32) for own in words],
                            dtype=object)

    return docs.select(F.col(id_col).alias("id"), ids_of(text_col).alias("ids"))


def decode(ids: Column, model_file: str | None = None) -> Column:
    """The text of a column of token ids, without its encoder's leading blank.

    It restores every encoded text, but for the mark U+2581, which becomes a blank. No ids, or null, give an empty
    text; bytes that are no UTF-8 become replacement characters.
    """
    # The bytes of every id in hexadecimal, folded into one constant array of the plan.
    texts = F.split(F.lit(" ".join(text.hex() for text in load_pieces(model_file or default_model()).texts)), " ")
    joined = F.unhex(F.array_join(F.transform(ids, lambda i: F.get(texts, i)), ""))
    return F.coalesce(F.substr(F.make_valid_utf8(joined.cast("string")), F.lit(2)), F.lit(""))
