"""Spelling variants: words one letter away from a far more frequent one.

Near words share a half: if one letter was inserted, deleted or replaced in one half,
the other is as it was.  So words meet in groups of equal first or equal last halves,
and each group is searched through a bit-sliced index: for every position and letter,
the set of words that have it there, as bits.  A word is read letter by letter against
the sets of all others at once, which keeps one set of words without an error so far
and one with a single error, for which positions are shifted by one after a letter
that the other word lacks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import ascii_lower, in_parts, parts, stored
from footfall.operators.joins import join_dimension

LETTERS = "a-zÀ-ÿ"
LEAST_LETTERS = 6
LEAST_COUNT = 5
# A word is a variant of a near one that occurs at least so many times as often.
MORE_FREQUENT = 5
# Words of one group that one task compares, and letters that one task holds on average.
BLOCK_WORDS = 16_384
PART_LETTERS = 4_000_000
# Words in one index; their sets fit the processor's cache.
INDEX_WORDS = 512


def letter_runs(docs: DataFrame, least: int = LEAST_LETTERS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, word)`` for every run of letters in the texts, A-Z in lower case,
    that has at least ``least``.  Null texts have none."""
    runs = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word"))


def _bits(found: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    packed = np.packbits(found, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def one_letter_apart(index: np.ndarray, same: np.ndarray, longer: np.ndarray) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """``(is_longer, words, others)``: which rows of ``same`` differ from which of
    ``index`` in one letter, and which of ``longer`` have one letter more.

    Rows hold small letter numbers; those of ``longer`` have one column more.
    """
    width = index.shape[1]
    letters = np.arange(max(x.max(initial=0) for x in (index, same, longer)) + 1)[:, None]
    has = [_bits(letters == index[:, i]) for i in range(width)]
    everyone = _bits(np.ones((1, len(index)), dtype=bool))
    exact = np.repeat(everyone, len(same), axis=0)
    replaced = np.zeros_like(exact)
    for i in range(width):
        match = has[i][same[:, i]]
        replaced = (replaced & match) | (exact & ~match)
        exact &= match
    exact = np.repeat(everyone, len(longer), axis=0)
    inserted = np.zeros_like(exact)
    for i in range(width + 1):
        # After a letter too many, the next ones stand one position further left.
        inserted = (inserted & has[i - 1][longer[:, i]] if i else inserted) | exact
        if i < width:
            exact &= has[i][longer[:, i]]
    for is_longer, found in ((False, replaced), (True, inserted)):
        row, word = np.nonzero(found)
        hit, bit = np.nonzero(np.unpackbits(found[row, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        yield is_longer, row[hit], word[hit] * 64 + bit


def _near_words(rows: pa.Table) -> pa.Table:
    """For each word (word, n), by group, how many near ones it meets there, and the
    most frequent of them.

    A group (grp, i, j) holds the words of ``letters`` letters and those of one more
    that share their first half, or their last if ``by_end``.  Words with both in
    common count where they share the first.  In a group made of two blocks, only
    words of different blocks are compared.
    """
    words, n = rows["word"].to_pylist(), np.array(rows["n"])
    keys = np.stack([np.array(rows[k]) for k in ("letters", "grp", "i", "j")], axis=1)
    by_end, block = np.array(rows["by_end"]), np.array(rows["block"])
    order = np.lexsort(keys.T[::-1])
    group = np.zeros(len(order), dtype=np.int64)
    group[order[1:]] = np.cumsum((keys[order[1:]] != keys[order[:-1]]).any(axis=1))
    links = []
    for letters in np.unique(keys[:, 0]).tolist():
        mine = order[keys[order, 0] == letters]
        code = np.array([words[x] for x in mine], dtype=f"U{letters + 1}").view(np.uint32).reshape(len(mine), -1)
        code = np.unique(code, return_inverse=True)[1].reshape(code.shape)
        long = np.array([len(words[x]) for x in mine]) > letters
        short, code_of_short = mine[~long], code[~long, :letters]
        of_long, code_of_long = mine[long], code[long]
        for a in range(0, len(short), INDEX_WORDS):
            index = slice(a, a + INDEX_WORDS)
            span = group[short[index]][[0, -1]]
            near = [np.searchsorted(group[x], [span[0], span[1] + 1]) for x in (short, of_long)]
            for b in range(0, max(int(y - x) for x, y in near), INDEX_WORDS * 8):
                rows_a, rows_b = (slice(x + b, min(x + b + INDEX_WORDS * 8, y)) for x, y in near)
                for is_longer, one, other in one_letter_apart(
                        code_of_short[index], code_of_short[rows_a], code_of_long[rows_b]):
                    one = (of_long[rows_b] if is_longer else short[rows_a])[one]
                    other = short[index][other]
                    half = letters // 2
                    fits = (group[one] == group[other]) & (
                        (block[one] != block[other]) | (keys[one, 2] == keys[one, 3]))
                    one, other = one[fits], other[fits]
                    starts = np.array([words[x][:half] == words[y][:half] for x, y in zip(one, other)], dtype=bool)
                    one, other = one[starts != by_end[one]], other[starts != by_end[one]]
                    links.append((one, other))
                    if is_longer:
                        links.append((other, one))
    one, other = (np.concatenate(x) for x in zip(*links)) if links else (order[:0], order[:0])
    place = np.argsort(np.argsort(np.array(words, dtype=object)))
    best = np.lexsort([place[other], -n[other], one])
    one, other = one[best], other[best]
    first = np.flatnonzero(np.append(True, one[1:] != one[:-1]))[:len(one)]
    return pa.table({
        "word": pa.array([words[x] for x in one[first]], pa.string()), "n_near": np.diff(np.append(first, len(one))),
        "form": pa.array([words[x] for x in other[first]], pa.string()), "form_n": n[other[first]]})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, n_near, form, form_n)`` for the distinct words (word, n) that have
    near ones: how many, and the most frequent (of several, the first in code-point
    order)."""
    length = F.length("word")

    def shared(letters, by_end: bool):
        half = (letters / 2).cast("int")
        part = F.right("word", half) if by_end else F.left("word", half)
        return F.struct(letters.alias("letters"), F.lit(by_end).alias("by_end"),
                        F.xxhash64(letters, F.lit(by_end), part).alias("grp"))

    groups = F.array(*[shared(x, by_end) for x in (length, length - 1) for by_end in (False, True)])
    met = vocabulary.select("word", "n", F.inline(groups))
    large = met.groupBy(F.col("grp").alias("of")).agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("n_blocks")).filter("n_blocks > 1")
    block = F.pmod(F.xxhash64("word"), F.coalesce("n_blocks", F.lit(1)))
    # The words of a large group are dealt into blocks, and every two blocks meet.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("n_blocks", F.lit(1)) - 1))
    rows = join_dimension(met, stored(large, "large-groups"), F.col("grp") == F.col("of"), "left").withColumn(
        "block", block).withColumn("other", other).select(
        "word", "n", "letters", "by_end", "grp", "block",
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    n = parts(vocabulary.agg(F.sum(length)).first()[0] or 0, PART_LETTERS // 4)
    found = in_parts(rows, n, ["grp", "i", "j"], _near_words, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the links (word, form) from each word end.  Links must
    not lead in a circle.  Each round doubles how far every word has got."""
    ahead = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ahead.select(F.col("word").alias("at"), F.col("root").alias("next"))
        ahead = stored(ahead.join(further, F.col("root") == F.col("at"), "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if ahead.filter("moved").isEmpty():
            return ahead.drop("moved")


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      more_frequent: float = MORE_FREQUENT) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for the distinct values of ``word``
    that have at least ``least_letters`` letters and ``least_count`` rows.

    ``form`` is the near word (one letter inserted, deleted or replaced) that occurs
    most often, if at least ``more_frequent`` times as often as the word itself, else
    null.  ``root`` is where the forms lead in the end, the word itself if it has none.
    Of equally frequent near words, the first in code-point order is taken.
    """
    if more_frequent <= 1:
        raise ValueError("a form must be more frequent than its variant")
    vocabulary = stored(words.filter(F.length("word") >= max(least_letters, 1)).groupBy("word").agg(
        F.count("*").alias("n")).filter(F.col("n") >= least_count), "vocabulary")
    near = near_words(vocabulary).withColumnRenamed("word", "of")
    is_form = F.col("form_n") >= F.col("n") * more_frequent
    found = stored(vocabulary.join(near, F.col("word") == F.col("of"), "left").select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n")), "near-words")
    ends = roots(found.filter("form is not null")).withColumnRenamed("word", "of")
    return found.join(ends, F.col("word") == F.col("of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
