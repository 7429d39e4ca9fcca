import os
import random
import zlib
from array import array
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from souk.llm.packing import Encoder, pack_documents, pack_histogram

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE)


def test_ids_equal_the_tokenizers(tokenizer):
    rng = random.Random(4)
    parts = ["a", "The", "é", "'s", " ", "  ", "\n", "\t", "12", "!", " ", "日本", "<|endoftext|>", "don't"]
    encode = Encoder(FILE)
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert encode(text) == array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes(), text


def test_histogram_is_packed_whole():
    rng = random.Random(6)
    histogram = {n: rng.randint(1, 500) for n in rng.sample(range(1, 2049), 700)}
    placed = defaultdict(int)
    patterns = pack_histogram(histogram)
    for pattern, count in patterns:
        assert sum(pattern) <= 2048
        for length in pattern:
            placed[length] += count
    assert placed == histogram
    tokens = sum(n * c for n, c in histogram.items())
    assert tokens / (2048 * sum(c for _, c in patterns)) > 0.97


def test_every_id_lies_in_one_place(documents, tokenizer):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(["one", "two", "drei", "\nx"], k=rng.choice([3, 50, 50, 900, 5000])))) for i in range(60)]
    rows += [(100, None), (101, ""), (None, "no id"), (102, "twice"), (102, "twice")]
    out = pack_documents(documents(rows, length=F.lit(5), rank=F.lit(None)), FILE).collect()
    want = defaultdict(int)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            want[doc_id, start, len(piece), zlib.crc32(array("I", piece).tobytes()), len(ids)] += 1
    got = defaultdict(int)
    sequences = defaultdict(list)
    for r in out:
        got[r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens] += 1
        sequences[r.sequence_id].append((r.offset, r.length))
    assert got == want
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_empty_table(documents):
    assert pack_documents(documents([]), FILE).count() == 0
