import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm.repeated_lines import letter_counts, line_tokens, within_edits, without_repeated_lines

SHORT = st.text("ab", max_size=9)


@given(SHORT, SHORT, st.integers(0, 4))
def test_distance_equals_the_full_table(a, b, limit):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    assert within_edits(a, b, limit) == (row[-1] <= limit)
    x, y = letter_counts(pa.array([a, b], pa.string()))
    assert abs(x - y).sum() <= 2 * row[-1]


LINE = "This line is long enough to be judged: {} of {}."


def cleaned(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, line string")
    found = without_repeated_lines(docs, "new", **options).select("doc_id", "line", "new.*").collect()
    return sorted(((r["doc_id"], r["text"], r["n_removed"]) for r in found), key=repr)


def test_later_lines_go(spark):
    rows = [
        (1, LINE.format(1, 9) + "\nshort\n" + LINE.format(1, 9)),
        (2, "own words that nobody else has\n" + LINE.format(2, 9) + "\nshort"),
        (3, LINE.format("one", "nine")),
        (4, LINE.format(2, 8) + "\n"),
        (5, ""), (6, None), (7, "\n\n"),
    ]
    assert cleaned(spark, rows) == [
        (1, LINE.format(1, 9) + "\nshort", 1), (2, "own words that nobody else has\nshort", 1),
        (3, LINE.format("one", "nine"), 0), (4, "", 1), (5, "", 0), (6, None, 0), (7, "\n\n", 0),
    ]
    assert cleaned(spark, rows, edits=0)[1:4] == [rows[1] + (0,), rows[2] + (0,), rows[3] + (0,)]


def test_every_place_and_length_of_an_edit_is_found(spark):
    line = "abcdefghijklmnopqrstuvwxyz"
    variants = {line[:i] + c + line[i + k:] for i in range(26) for k in (0, 1, 2) for c in ("", "-", "--")}
    rows = [(0, line)] + [(i, v) for i, v in enumerate(sorted(variants - {line}), 1)]
    assert [t for _, t, _ in cleaned(spark, rows) if t] == [line]


def test_a_chain_of_small_steps_keeps_lines_that_differ(spark):
    names = ["aaaaaa", "aaaabb", "aabbbb", "bbbbbb", "bbbbcc", "bbcccc"]
    rows = [(i, f"The sensor in this hall is called {name}.") for i, name in enumerate(names)]
    assert [i for i, text, _ in cleaned(spark, rows) if text] == [0, 2, 4]
    counters = "\n".join(f"reading number {i:04} of this long table" for i in range(1000))
    kept = cleaned(spark, [(1, counters)])[0][1].split("\n")
    assert len(kept) >= 10 and not any(within_edits(a, b, 2) for a in kept for b in kept if a != b)
    assert all(any(within_edits(a, b, 2) for b in kept) for a in counters.split("\n"))


def test_long_lines_may_differ_by_words(spark):
    words = [f"word{i * i}" for i in range(64)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:30] + ["extraordinarily"] + words[30:])),
        (3, " ".join(words[:20] + ["replacement"] + words[21:41] + ["another"] + words[42:])),
        (4, " ".join(words[:10] + ["three"] + words[11:30] + ["other"] + words[31:50] + ["words"] + words[51:])),
        (5, " ".join(words[:20])), (6, " ".join(words[:19] + ["different"])),
        (7, "".join(chr(0x4E00 + i) for i in range(40))), (8, "".join(chr(0x4E00 + i) for i in range(40) if i != 15)),
        (9, "".join(chr(0x4E00 + i + 99 * (i == 20)) for i in range(40))),
    ]
    assert [i for i, text, _ in cleaned(spark, rows) if text] == [1, 4, 5, 6, 7]
    assert all(text for _, text, _ in cleaned(spark, rows, edits=0))


@given(st.integers(32, 140), st.data())
def test_lines_that_differ_by_words_or_letters_share_a_token(n, data):
    words = [f"w{i}" for i in range(n)]
    other, letters = list(words), " ".join(words)
    for _ in range(n // 32):
        i = data.draw(st.integers(0, len(other) - 1))
        other[i:i + data.draw(st.integers(0, 1))] = data.draw(st.sampled_from([[], ["new"]]))
    for _ in range(2):
        i = data.draw(st.integers(0, len(letters) - 1))
        letters = letters[:i] + data.draw(st.sampled_from(["", " ", "x"])) + letters[i + 1:]
    lines = [" ".join(words), " ".join(other), letters]
    tokens = [set(), set(), set()]
    for rows, found, _ in line_tokens(pa.array(lines), 2):
        for row, token in zip(rows.tolist(), found.tolist()):
            tokens[row].add(token)
    assert tokens[0] & tokens[2] and (len(other) < 32 or tokens[0] & tokens[1])


def test_rows_sharing_an_id(spark):
    a, b = "the first text of this id", "another text of the same id"
    assert cleaned(spark, [(1, a), (1, a), (1, b), (None, b)]) == [(1, "", 1), (1, a, 0), (1, a, 0), (None, b, 0)]
    assert cleaned(spark, []) == []
