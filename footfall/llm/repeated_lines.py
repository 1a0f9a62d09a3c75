"""Lines that documents repeat, exactly or within a few edits.

A line cut into one more segment than edits are allowed keeps at least one
segment whole, near its old place.  So every line is listed under its own
segments, and looks for partners under the substrings of itself that could be a
segment of a line of its own or a slightly smaller length.  Lines that meet
there are verified by a bit-parallel edit distance that computes a narrow band
only.  Long lines may also differ by a few words.  Such lines share a long run of
words, and so the smallest hash of the short runs within it, under which they meet.

Lines linked that way are one class.  Neighbours in a class are alike, its ends may
not be: a line goes only if it is itself like an earlier one that stays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.storage import in_parts, parts, stored, table
from footfall.llm.words import NOT_SPACE, Prefixes, blocks, chained, mixed, text_bytes
from footfall.operators.graph import connected_components
from footfall.operators.joins import join_dimension

MAX_EDITS = 2
# A line may also differ by one word for each so many that it has.
WORDS_PER_EDIT = 32
# Lines that do share at least so many words in a row, hashed in runs of RUN_WORDS.
SHARED_WORDS = WORDS_PER_EDIT // 2
RUN_WORDS = 6
# Shorter lines are too often alike by chance; they all stay.
LEAST_CHARACTERS = 20
# Lines, and characters, that one comparison takes at most on average.
BLOCK_LINES = 2048
PART_CHARACTERS = 8_000_000
# A line is common if it makes up more than this part of all repeated ones.
COMMON_LINES = 100_000


def same_start(a: Sequence, b: Sequence) -> int:
    """How many items ``a`` and ``b`` begin with in common."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within_edits(a: Sequence, b: Sequence, limit: int) -> bool:
    """Whether at most ``limit`` insertions, deletions and replacements turn ``a``
    into ``b``, texts or lists of words.

    What both have at the start and end is skipped.  For the rest, each column of
    the distance table is two bit vectors, of steps up and down between cells,
    for the few rows around the diagonal that can matter.
    """
    start = same_start(a, b)
    a, b = a[start:], b[start:]
    end = same_start(a[::-1], b[::-1])
    a, b = a[:len(a) - end], b[:len(b) - end]
    if len(a) < len(b):
        a, b = b, a
    if len(a) <= limit or len(a) - len(b) > limit:
        return len(a) <= limit
    places: dict = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    width = 2 * limit + 2
    whole, lowest = (1 << width) - 1, 1 << (width - 1)
    up, down = whole & ~((1 << (width - limit - 1)) - 1), 0
    distance, last_row = limit, lowest >> 1
    for i, c in enumerate(b):
        match = (places.get(c, 0) << (width - 1 - limit) >> i) & whole
        diagonal = ((((match & up) + up) ^ up) | match | down) & whole
        right_up, right_down = (down | ~(diagonal | up)) & whole, diagonal & up
        if i < len(a) - limit:
            distance += not diagonal & lowest
            if distance > 2 * limit:
                return False
        else:
            distance += bool(right_up & last_row) - bool(right_down & last_row)
            last_row >>= 1
        up, down = (right_down | ~((diagonal >> 1) | right_up)) & whole, (diagonal >> 1) & right_up
    return distance <= limit


def segments(texts: pa.Array, edits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
    """``(first line, lines, tokens, own)`` for each segment of the lines
    (``own``) and for each substring that could be a segment of a line up to
    ``edits`` characters shorter.  A token stands for the characters, the
    segment's number and the length of the line it belongs to."""
    data, places = text_bytes(texts)
    for first, last in blocks(places):
        at = places[first:last + 1] - places[first]
        text = data[places[first]:places[last]]
        # Characters start at all bytes but those that continue one.
        starts = np.append(np.flatnonzero((text & 0xC0) != 0x80), len(text))
        line = np.searchsorted(starts, at)
        line, length = line[:-1], np.diff(line)
        known = Prefixes(text)
        for shorter in range(edits + 1):
            of = length - shorter
            size, longer = of // (edits + 1), of % (edits + 1)
            for i in range(edits + 1):
                # The last segments take the characters that are left over.
                begin = line + size * i + np.maximum(longer - (edits + 1 - i), 0)
                span = size + (longer >= edits + 1 - i)
                name = (of * (edits + 1) + i).astype(np.uint64)
                for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                    fits = np.flatnonzero((begin + shift >= line) & (begin + shift + span <= line + length) & (of > edits))
                    a = begin[fits] + shift
                    tokens = mixed(known.hashes(starts[a], starts[a + span[fits]]) + name[fits])
                    yield first, fits, tokens.view(np.int64), shorter == 0 and shift == 0


def line_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first line, bounds, hashes)`` of the words of the lines: line ``first +
    i`` has those from ``bounds[i]`` to ``bounds[i + 1]``."""
    data, places = text_bytes(texts)
    for first, last in blocks(places):
        at = places[first:last + 1] - places[first]
        text = data[places[first]:places[last]]
        inside = NOT_SPACE[text]
        # The characters that are words by themselves have three bytes, of which this is the first.
        alone = (text >= 0xE3) & (text <= 0xE9)
        new = np.zeros(len(text) + 1, dtype=bool)
        new[at] = True
        new[:-1] |= alone
        new[3:] |= alone[:-2]
        new[1:-1] |= inside[1:] != inside[:-1]
        edges = np.flatnonzero(new)
        word = np.flatnonzero(inside[edges[:-1]])
        starts = edges[word]
        yield first, np.searchsorted(starts, at), Prefixes(text).hashes(starts, edges[word + 1])


def passages(bounds: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(lines, tokens)``: the smallest hash of the runs of RUN_WORDS words in
    each SHARED_WORDS words in a row, for lines that may differ by words."""
    if len(hashes) < SHARED_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    runs = chained(hashes, RUN_WORDS)
    n = len(hashes) - SHARED_WORDS + 1
    least = runs[:n].copy()
    for i in range(1, SHARED_WORDS - RUN_WORDS + 1):
        np.minimum(least, runs[i:i + n], out=least)
    count = np.diff(bounds)
    line = np.repeat(np.arange(len(count)), count)
    fits = np.flatnonzero((line[:n] == line[SHARED_WORDS - 1:]) & (count[line[:n]] >= WORDS_PER_EDIT))
    line, least = line[fits], least[fits]
    new = np.append(True, (least[1:] != least[:-1]) | (line[1:] != line[:-1]))[:len(line)]
    return line[new], least[new]


def line_tokens(texts: pa.Array, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """``(lines, tokens, own)``: lines that are alike share a token that is one's
    own.  Lines of many words share a passage even if they differ by ``edits``
    characters, each in two words, so only the others are cut into segments."""
    few = np.ones(len(texts), dtype=bool)
    if edits:
        for first, bounds, hashes in line_words(texts):
            few[first:first + len(bounds) - 1] = np.diff(bounds) < SHARED_WORDS * (edits + 1) + 3 * edits
            lines, tokens = passages(bounds, hashes)
            yield first + lines, tokens.view(np.int64), True
    at = np.flatnonzero(few)
    for first, lines, tokens, own in segments(texts.filter(pa.array(few)), edits):
        yield at[first + lines], tokens, own


def _tokens(lines: DataFrame, edits: int) -> DataFrame:
    """``(token, line, own)`` for all tokens of the lines (line, text)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch["line"])
            for rows, tokens, own in line_tokens(batch["text"], edits):
                yield pa.record_batch({"token": pa.array(tokens), "line": pa.array(names[rows]),
                                       "own": pa.array(np.full(len(rows), own))})

    return lines.select("line", "text").mapInArrow(cut, "token long, line long, own boolean")


def _lines(docs: DataFrame, least: int) -> DataFrame:
    """``(doc_id, doc, at, line, text)`` for every line long enough."""
    cut = docs.select("doc_id", "doc", F.posexplode(F.split("text", "\n", -1)).alias("at", "text"))
    return cut.filter(F.length("text") >= least).withColumn("line", F.xxhash64("text"))


def letter_counts(texts: pa.Array) -> np.ndarray:
    """How often each text has characters of each of 32 kinds.  One edit changes
    a row by at most 2 in all, so rows that differ by more need no closer look.
    Counts may wrap in very long texts, which only makes rows look closer."""
    data, places = text_bytes(texts)
    counts = np.zeros((len(texts), 32), dtype=np.int16)
    for first, last in blocks(places):
        at = places[first:last + 1] - places[first]
        text = data[places[first]:places[last]]
        starts = np.flatnonzero((text & 0xC0) != 0x80)
        kind = text[starts].astype(np.int64)
        long = np.flatnonzero(kind >= 0xC0)
        kind[long] += text[starts[long] + 1]
        owner = np.repeat(np.arange(last - first), np.diff(np.searchsorted(starts, at)))
        counts[first:last] = np.bincount(owner * 32 + kind % 32, minlength=32 * (last - first)).astype(np.int16).reshape(-1, 32)
    return counts


class Likeness:
    """Tells which of some lines are alike: within ``edits`` characters, or within
    one word for each WORDS_PER_EDIT of the shorter line."""

    def __init__(self, texts: pa.Array, edits: int):
        self.texts, self.edits = texts, edits
        self.letters = letter_counts(texts)
        self.may_differ = np.zeros(len(texts), dtype=np.int64)
        self.kinds = np.zeros((len(texts), 32), dtype=np.int16)
        self.words: dict[int, np.ndarray] = {}
        for first, bounds, hashes in line_words(texts) if edits else ():
            n = np.diff(bounds)
            self.may_differ[first:first + len(n)] = n // WORDS_PER_EDIT
            kind = np.repeat(np.arange(len(n)), n) * 32 + (hashes % np.uint64(32)).astype(np.int64)
            self.kinds[first:first + len(n)] = np.bincount(kind, minlength=32 * len(n)).astype(np.int16).reshape(-1, 32)
            for i in np.flatnonzero(n >= WORDS_PER_EDIT).tolist():
                self.words[first + i] = hashes[bounds[i]:bounds[i + 1]]

    def possible(self, a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
        """Whether the counts of letters or words let lines ``a`` and ``b`` be alike."""
        by_letters = np.abs(self.letters[a] - self.letters[b]).sum(axis=1) <= 2 * self.edits
        words = np.minimum(self.may_differ[a], self.may_differ[b])
        return by_letters | (words > 0) & (np.abs(self.kinds[a] - self.kinds[b]).sum(axis=1) <= 2 * words)

    def alike(self, a: int, b: int) -> bool:
        a, b = int(a), int(b)
        words = int(min(self.may_differ[a], self.may_differ[b]))
        return within_edits(self.texts[a].as_py(), self.texts[b].as_py(), self.edits) or bool(
            words and within_edits(self.words[a].tolist(), self.words[b].tolist(), words))


def _similar(rows: pa.Table, edits: int) -> pa.Table:
    """Links between lines that meet under a token, one per line at most."""
    names, seen, node = np.unique(np.array(rows["line"]), return_index=True, return_inverse=True)
    likeness = Likeness(rows["text"].take(pa.array(seen)).combine_chunks(), edits)
    order = np.lexsort([np.array(rows[k]) for k in ("token", "i", "j")])
    keys = np.stack([np.array(rows[k])[order] for k in ("token", "i", "j")], axis=1)
    new = np.append(np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))), len(order))
    run_end = np.repeat(new[1:], np.diff(new))
    node = node[order]
    group, left = np.arange(len(names)), np.arange(len(order))

    def first(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for apart in range(1, int(np.diff(new).max())):
        left = left[left + apart < run_end[left]]
        while (group != group[group]).any():
            group[:] = group[group]
        pairs = left[group[node[left]] != group[node[left + apart]]]
        for x in pairs[likeness.possible(node[pairs], node[pairs + apart])].tolist():
            a, b = first(int(node[x])), first(int(node[x + apart]))
            if a != b and likeness.alike(node[x], node[x + apart]):
                group[max(a, b)] = min(a, b)
    ends = np.array([first(i) for i in range(len(names))])
    apart = ends != np.arange(len(names))
    return pa.table({"a": pa.array(names[apart]), "b": pa.array(names[ends[apart]])})


def line_classes(lines: DataFrame, edits: int) -> DataFrame:
    """``(line, class)`` for the lines (line, text) that are like another,
    directly or through others."""
    tokens = _tokens(lines, edits)
    shared = stored(
        tokens.groupBy("token").agg(F.min("line").alias("a"), F.max("line").alias("b"), F.max("own").alias("any_own"))
        .filter("a != b and any_own").select(F.col("token").alias("shared")),
        "shared-segments",
    )
    met = stored(
        join_dimension(tokens, shared, F.col("token") == F.col("shared")).select("token", "line").distinct(),
        "line-meetings",
    )
    wanted = met.select(F.col("line").alias("wanted")).distinct()
    texts = join_dimension(lines, wanted, F.col("line") == F.col("wanted")).groupBy("line").agg(
        F.first("text").alias("text"))
    # Lines that share a passage share many tokens; of tokens with the same lines, one will do.
    same = [F.bit_xor(F.xxhash64("line", F.lit(i))).alias(f"lines_{i}") for i in range(2)]
    sizes = met.groupBy("token").agg(F.count("*").alias("n"), *same).groupBy("n", "lines_0", "lines_1").agg(
        F.min("token").alias("token")).select("token", F.ceil(F.col("n") / BLOCK_LINES).alias("n_blocks"))
    # A crowded token's lines are dealt into blocks, and every two blocks meet.
    block = F.pmod(F.xxhash64("line"), F.col("n_blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
    rows = stored(
        met.join(sizes, "token").join(texts, "line").withColumn("block", block).withColumn("other", other).select(
            "token", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "line", "text"),
        "line-candidates",
    )
    n = parts(rows.agg(F.sum(F.length("text"))).first()[0] or 0, PART_CHARACTERS)
    links = in_parts(rows, n, ["token", "i", "j"], lambda t: _similar(t, edits), "a long, b long")
    return connected_components(links, "a", "b").select(
        F.col("vertex").alias("line"), F.col("component").alias("class"))


def _repeats(rows: pa.Table, edits: int) -> pa.Table:
    """The lines (line, text, doc_id, doc, at) that are like an earlier one that
    stays.  Lines that stay are listed under their tokens, so a line is compared
    only with those that share one."""
    rows = rows.take(pc.sort_indices(
        rows, sort_keys=[(k, "ascending") for k in ("doc_id", "doc", "at")], null_placement="at_start"))
    column = rows["text"].combine_chunks()
    likeness = Likeness(column, edits)
    owner, token = (np.concatenate(x) for x in zip(*((lines, t) for lines, t, _ in line_tokens(column, edits))))
    order = np.argsort(owner, kind="stable")
    token, bounds = token[order], np.searchsorted(owner[order], np.arange(len(column) + 1))
    staying: dict[int, list[int]] = {}
    gone = np.zeros(len(column), dtype=bool)
    for i in range(len(column)):
        own = set(token[bounds[i]:bounds[i + 1]].tolist())
        met = np.array(sorted({j for t in own for j in staying.get(t, ())}), dtype=np.int64)
        gone[i] = any(likeness.alike(i, j) for j in met[likeness.possible(met, i)].tolist())
        for t in () if gone[i] else own:
            staying.setdefault(t, []).append(i)
    return pa.table({"gone": rows["line"].filter(pa.array(gone))})


def _with_firsts(places: DataFrame, firsts: DataFrame) -> DataFrame:
    """``places`` of the lines in ``firsts`` (line, first, n, gone).  The most common
    lines, of which there can be COMMON_LINES at most, are sent to all places, so that
    no task gets all places of one."""
    common = F.col("n") > (firsts.agg(F.sum("n")).first()[0] or 0) / COMMON_LINES
    found = places.join(F.broadcast(firsts.filter(common)), "line")
    rare = firsts.filter(~common)
    return found.unionByName(places.join(rare, "line"))


def repeated_places(docs: DataFrame, edits: int = MAX_EDITS, least: int = LEAST_CHARACTERS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc, gone)``: the places, from 0, of the lines that ``without_repeated_lines`` takes
    out of a document, for those that lose any.  ``doc`` is the hash of its id and text."""
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    plain = docs.select(F.col(id_col).alias("doc_id"), key.alias("doc"), F.col(text_col).alias("text"))
    lines = _lines(plain, least)
    classes = stored(line_classes(lines.select("line", "text"), edits), "line-classes")
    places = stored(lines.select("doc_id", "doc", "at", "line"), "line-places")
    place = F.struct("doc_id", "doc", "at")
    alike = join_dimension(lines, classes.withColumnRenamed("line", "of"), F.col("line") == F.col("of")).groupBy(
        "class", "line").agg(F.first("text").alias("text"), F.min(place).alias("first"))
    alike = stored(alike.select("class", "line", "text", "first.*"), "lines-alike")
    n = parts(alike.agg(F.sum(F.length("text"))).first()[0] or 0, PART_CHARACTERS)
    gone = in_parts(alike, n, ["class"], lambda t: _repeats(t, edits), "gone long")
    firsts = stored(places.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n")).join(
        gone, F.col("line") == F.col("gone"), "left").filter("n > 1 or gone is not null"), "line-firsts")
    again = _with_firsts(places, firsts).filter(F.col("gone").isNotNull() | (place != F.col("first")))
    return stored(again.groupBy("doc").agg(F.collect_set("at").alias("gone")), "lines-removed")


def without_places(docs: DataFrame, places: DataFrame, into: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``into``: ``(text, n_lines, n_removed)``, the text without the
    lines at ``places``, as ``repeated_places`` gives them."""
    removed = places.select(F.col("doc").alias("__of"), F.col("gone").alias("__gone"))
    text = F.split(F.col(text_col), "\n", -1)
    left = F.when(F.col("__gone").isNull(), F.col(text_col)).otherwise(F.array_join(
        F.filter(text, lambda line, at: ~F.array_contains("__gone", at)), "\n"))
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    return docs.withColumn("__key", key).join(removed, F.col("__key") == F.col("__of"), "left").withColumn(
        into,
        F.struct(left.alias("text"), F.coalesce(F.size(text), F.lit(0)).alias("n_lines"),
                 F.coalesce(F.size("__gone"), F.lit(0)).alias("n_removed")),
    ).drop("__key", "__of", "__gone")


def without_repeated_lines(docs: DataFrame, into: str, edits: int = MAX_EDITS, least: int = LEAST_CHARACTERS,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``into``: ``(text, n_lines, n_removed)``.

    In order of document id (null first) and place, a line of at least ``least``
    characters goes if it equals an earlier line, or is within ``edits`` edits of
    one that stays, or differs from it by at most one word for each 32 words of the
    shorter line.  With no ``edits``, only equal lines go.  Null texts stay null, with no lines.  Rows that agree in id
    and text are one document: they keep the same lines.
    """
    places = repeated_places(docs, edits, least, id_col, text_col)
    return without_places(docs, places, into, id_col, text_col)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs, "new").select("doc_id", "new.*")
