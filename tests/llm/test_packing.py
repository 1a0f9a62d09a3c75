import os
import random
import zlib

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from footfall.llm.packing import WordEncoder, pack, plan_best_fit, token_pieces

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_vocabulary = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no vocabularies")

TEXTS = [
    "", None, "one", " two  spaces ", "tab\t next\n\nline ", "l'été 😀 don't  12 345", "a   b", "x" * 3000,
    "word " * 4000, " odd space  ", "a <|endoftext|> b", "trailing\n", "one two\nthree four",
    "no-break\u00a0 space", "a \u2003b", " ", "  ", "\n", "a ", "a\u0085 b", "x\x1c y", "tab\t",
]


@needs_vocabulary
def test_ids_equal_the_tokenizer():
    known = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encoder = WordEncoder(FOLDER)
    for texts in (TEXTS * 2, TEXTS[3:9], *[[t] for t in TEXTS], []):
        ids, bounds = encoder.encode(pa.array([None, "not seen", *texts], pa.string())[2:])
        assert len(bounds) == len(texts) + 1 and bounds[-1] == len(ids)
        for text, a, b in zip(texts, bounds, bounds[1:]):
            assert list(ids[a:b]) == known.encode(text or "", add_special_tokens=False).ids, text


@needs_vocabulary
def test_pieces_cover_documents_and_sequences(spark):
    encoder = WordEncoder(FOLDER)
    rows = [(i, t, 1) for i, t in enumerate(TEXTS * 3)] + [(None, "null id", 1), (0, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    placed = pack(token_pieces(docs, FOLDER, with_ids=True)).toPandas()
    for i, text in enumerate(TEXTS[1:], 1):
        mine = placed[placed.doc_id == i].sort_values("piece")
        whole = b"".join(mine.ids)
        assert whole == encoder.encode(pa.array([text], pa.string()))[0].tobytes() + (2).to_bytes(4, "little")
        assert list(mine.start) == [0, *mine.length.cumsum()[:-1]] and set(mine.length[1:]) <= {1024}
        assert [zlib.crc32(x) for x in mine.ids] == list(mine.ids_crc32)
    assert len(placed[placed.doc_id.isna()]) == 1 and len(placed[placed.doc_id == 0]) == 2
    for _, seq in placed.sort_values("offset").groupby("sequence_id"):
        assert list(seq.offset) == [0, *seq.length.cumsum()[:-1]] and seq.length.sum() <= 1024
    assert pack(token_pieces(docs.limit(0), FOLDER)).count() == 0


def best_fit(lengths, size):
    """Sequences that best fit, longest first, needs piece by piece."""
    room = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= n]
        if fits:
            room.remove(min(fits))
            room.append(min(fits) - n)
        else:
            room.append(size - n)
    return len(room)


@pytest.mark.parametrize("seed", range(5))
def test_plan_is_as_good_as_piece_by_piece(seed):
    pick = random.Random(seed)
    lengths = [min(50, int(pick.paretovariate(1))) for _ in range(2000)]
    plan = plan_best_fit({n: lengths.count(n) for n in set(lengths)}, 50)
    assert sum(n for _, _, n, _, _, _ in plan) == len(lengths) and len(plan) < 500
    taken = {}
    for length, _, n, per, sequence, offset in plan:
        for k in range(n):
            at = offset + k % per * length
            taken.setdefault(sequence + k // per, []).append((at, at + length))
    assert len(taken) <= best_fit(lengths, 50)
    for spans in taken.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:])) and spans[-1][1] <= 50
