"""Aligned tokens against a plain comparison of byte ranges, with the public libraries' own encoders."""

import os
import weakref
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from gridstar.llm import alignment

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

TEXTS = [
    "The unbelievable truth, 12345 times over!", "naïve café — 你好 \U0001f600\n\n  tabs\tand   spaces ", None, "", " ", "a", "<|endoftext|> is plain text here </s>",
    "the mark ▁ of the model itself", "The unbelievable truth", "x" * 3000, "   odd white space\x00", "antidisestablishmentarianism " * 50, "a",
]


def brute_force(texts):
    byte_level, pieces = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    byte_level.encode_special_tokens = True
    spelled = alignment.byte_tokenizer(BYTES)[1]
    rows, counts = [], Counter()
    for text in texts:
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        b_bytes = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in ((i, pieces.id_to_piece(i)) for i in b)]
        if text and b"".join(b_bytes) != b" " + text.encode():
            a = b = b_bytes = []

        def spans(ids, sizes):
            ends = [sum(sizes[: i + 1]) for i in range(len(ids))]
            return [(i, e - s, e) for i, s, e in zip(ids, sizes, ends, strict=True)]

        a, b = spans(a, [len(spelled[i]) for i in a]), spans(b, [len(x) for x in b_bytes])
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        cuts = [0, *sorted({e for *_, e in a} & {e for *_, e in b})]
        groups = [
            ",".join(str(i) for i, s, e in a if low <= s and e <= high) + "|" + ",".join(str(i) for i, s, e in b if low <= s and e <= high)
            for low, high in zip(cuts, cuts[1:])
        ]
        rows.append((len(a), len(b), len(groups), len(links), ";".join(groups), links))
        counts.update(links)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [(*r[:-1], sum(counts[link] == most[link[1]] for link in r[-1]), sum(counts[link] for link in r[-1])) for r in rows]


@pytest.mark.parametrize("known_pairs", [alignment.KNOWN_PAIRS, 5, 0])
def test_groups_and_counts_equal_brute_force(spark, known_pairs):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row int, a_ids string")
    tokens = alignment.encode_twice(docs.repartition(3), BYTES, PIECES)
    groups = alignment.token_groups(tokens, BYTES, PIECES)
    found = groups.join(alignment.link_strengths(tokens, BYTES, PIECES, known_pairs), "row").drop("row")
    assert sorted(map(tuple, found.collect())) == [(i, *r) for i, r in enumerate(brute_force(TEXTS))]


def test_empty_table(spark):
    tokens = alignment.encode_twice(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES)
    assert alignment.token_groups(tokens, BYTES, PIECES).collect() == []
    assert alignment.link_strengths(tokens, BYTES, PIECES).collect() == []


def test_long_texts_are_aligned_few_at_a_time():
    ids = pa.array([[0] * 9_000] * 30 + [[0] * 70_000, []], pa.list_(pa.int32()))
    batch = pa.record_batch({"a_ids": ids, "b_ids": ids})
    found = [(len(part), len(a) + len(b)) for part, a, b, *_ in alignment._slices(iter([batch]), [b"x"], [b"x"])]
    assert sum(rows for rows, _ in found) == 32 and sum(tokens for _, tokens in found) == 680_000
    assert all(tokens <= 100_000 or rows <= 2 for rows, tokens in found)


def test_a_batch_is_released_before_the_next_is_read():
    ids = np.arange(3, dtype="<u2").tobytes()
    held = []

    def batches():
        for _ in range(3):
            batch = pa.record_batch({"row": [1, 2], "doc_id": [1, None], "a_ids": pa.array([ids, b""]), "b_ids": pa.array([b"", ids])})
            held.append(weakref.ref(batch))
            yield batch
            del batch
            assert held[-1]() is None

    found = [part.to_pylist() for part in alignment._unpacked(batches(), [b"x"] * 3, [b"x"] * 3)]
    assert found == [[{"row": 1, "doc_id": 1, "a_ids": [0, 1, 2], "b_ids": []}, {"row": 2, "doc_id": None, "a_ids": [], "b_ids": [0, 1, 2]}]] * 3
