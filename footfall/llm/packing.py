"""Packing of tokenised documents into sequences of a fixed length.

Best fit needs only the lengths, so the plan is made on a histogram (one count
per length, at most as many as a sequence has tokens), whatever the size of the
corpus.  The plan says, for each length, which ranks go to which sequences and
offsets; pieces then find their place by their rank among those of their length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.window import Window

from footfall.llm.storage import stored, table
from footfall.llm.words import text_bytes

SEQUENCE_TOKENS = 1024
# The id that ends each document.
END_ID = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
# How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as that pattern has it.
WHITE = r"[\s\x0b\x{85}\p{Z}]"


class WordEncoder:
    """Token ids of whole batches of texts.

    No token spans a single space between two words, so each distinct word of a batch
    is encoded once, all in one call.  A text with other white space beside a space is
    encoded as a whole.
    """

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self._opens_word = np.zeros(self._encoding.n_vocab, dtype=bool)
        self._opens_word[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True

    def _ids(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: text ``i`` has the ids from ``bounds[i]`` to ``bounds[i + 1]``.
        A null text has none."""
        texts = texts.fill_null("").cast(pa.large_string())
        split = pc.split_pattern(texts, " ")
        first = np.array(split.offsets[:-1]) - split.offsets[0].as_py()
        n_words = np.diff(np.append(first, len(split.flatten())))
        distinct = split.flatten().dictionary_encode()
        word, known = np.array(distinct.indices), distinct.dictionary
        # White space that a space stands beside makes one token with it.
        odd = np.array(pc.match_substring_regex(known, f"^$|^{WHITE}|{WHITE}$"))
        owner = np.repeat(np.arange(len(texts)), n_words)
        whole = np.bincount(owner, odd[word], minlength=len(texts)) > 0
        plain = np.flatnonzero(~odd)
        nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        spaced = pc.binary_join_element_wise(nothing, known.take(pa.array(plain)), space)
        ids = self._ids(text_bytes(spaced)[0].tobytes().decode())
        starts, lengths = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        cuts = np.flatnonzero(self._opens_word[ids])
        starts[plain], lengths[plain] = cuts, np.diff(np.append(cuts, len(ids)))
        starts, lengths = starts[word], lengths[word]
        lengths[whole[owner]] = 0
        # No space comes before a text's first word; a text encoded as a whole takes its place.
        opening = texts.filter(pa.array(whole)), split.flatten().take(pa.array(first[~whole]))
        alone = np.empty(len(texts), dtype=object)
        for which, own in zip((whole, ~whole), opening):
            for i, text in zip(np.flatnonzero(which), own.to_pylist()):
                alone[i] = self._ids(text)
        lengths[first] = list(map(len, alone))
        starts[first] = len(ids) + np.cumsum(np.append(0, lengths[first]))[:-1]
        ids = np.concatenate([ids, *alone])
        ends = np.cumsum(lengths)
        bounds = np.append(0, ends[first + n_words - 1]) if len(texts) else np.zeros(1, np.int64)
        at = np.repeat(starts - ends + lengths, lengths) + np.arange(bounds[-1])
        return ids[at].astype("<u4"), bounds


def token_pieces(docs: DataFrame, vocabulary_dir: str, with_ids: bool = False, id_col: str = "doc_id",
                 text_col: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``, with the little-endian
    ``ids`` if asked for: every document's tokens and the end id, cut into
    pieces of ``size`` from the end, so that only the first may be shorter.
    A null or empty text is the end id alone.  Repeated rows keep their rows."""
    end = END_ID.to_bytes(4, "little")
    kind = "struct<start:bigint,length:bigint,ids_crc32:bigint" + (",ids:binary>" if with_ids else ">")

    @arrow_udf(f"array<{kind}>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(vocabulary_dir)
        for texts in batches:
            starts, lengths, sums, ids, offsets = [], [], [], [], [0]
            all_ids, bounds = encoder.encode(texts)
            for first, last in zip(bounds.tolist(), bounds[1:].tolist()):
                tokens = all_ids[first:last].tobytes() + end
                n = len(tokens) // 4
                for a in range((n - 1) % size + 1 - size, n, size):
                    part = tokens[max(a, 0) * 4:(a + size) * 4]
                    starts.append(max(a, 0))
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(part)
                offsets.append(len(starts))
            columns = {"start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64()),
                       "ids_crc32": pa.array(sums, pa.int64())}
            if with_ids:
                columns["ids"] = pa.array(ids, pa.binary())
            flat = pa.StructArray.from_arrays(list(columns.values()), names=list(columns))
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)

    cut = docs.select(F.col(id_col).alias("doc_id"), pieces(F.col(text_col)).alias("pieces"))
    return cut.select("doc_id", F.posexplode("pieces").alias("piece", "p")).select("doc_id", "piece", "p.*")


def plan_best_fit(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over ``{length: number of pieces}``.

    Each row ``(length, rank, n, per, sequence, offset)`` places the ``n`` pieces
    of a length from ``rank`` on, ``per`` of them side by side in each sequence
    from ``sequence`` on, starting at ``offset``.  Sequences with equal room are
    kept as ranges, so the plan's size depends on ``size`` alone.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            free = min((r for r in room if r >= length), default=None)
            if free is None:
                free, per = size, size // length
                first, n = opened, -(-left // per)
                opened += n
            else:
                first, n = room[free].pop()
                if not room[free]:
                    del room[free]
                per = free // length
            placed = min(left, n * per)
            plan.append((length, rank, placed, per, first, size - free))
            full, rest = divmod(placed, per)
            used = full + (rest > 0)
            for a, b, room_left in ((first, full, free - per * length), (first + full, used - full, free - rest * length),
                                    (first + used, n - used, free)):
                if b and room_left:
                    room.setdefault(room_left, []).append((a, b))
            left, rank = left - placed, rank + placed
    return plan


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    Ranks come from counts per length and block of pieces, so a length that
    a third of all pieces share is ranked by many tasks.
    """
    spark = pieces.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    by_block = stored(keyed.groupBy("length", "block").count(), "piece-counts")
    counts = {r["length"]: r["n"] for r in by_block.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(
        pd.DataFrame(plan_best_fit(counts, size), columns=["of", "first", "n", "per", "sequence", "at"]),
        "of long, first long, n long, per long, sequence long, at long")
    before = F.sum("count").over(Window.partitionBy("length").orderBy("block")) - F.col("count")
    in_block = Window.partitionBy("length", "block").orderBy("doc_id", "piece")
    ranked = keyed.withColumn("in_block", F.row_number().over(in_block) - 1).join(
        by_block.select("length", "block", before.alias("before")), ["length", "block"]
    ).withColumn("rank", F.col("before") + F.col("in_block"))
    # One row per stretch of ranks: bounded by the sequence length, whatever the corpus.
    slot = F.col("rank") - F.col("first")
    placed = ranked.join(F.broadcast(plan), (F.col("of") == F.col("length")) & (slot >= 0) & (slot < F.col("n")))
    return placed.select(
        *pieces.columns,
        (F.col("sequence") + F.floor(slot / F.col("per"))).alias("sequence_id"),
        (F.col("at") + slot % F.col("per") * F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    docs = table(spark, data_dir, "documents")
    return pack(stored(token_pieces(docs, vocabulary_dir or os.environ["TOKENIZER_DIR"]), "pieces"))
