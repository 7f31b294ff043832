"""Token files: exact round trips of the grammar, and ids against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from moodcast.llm.token_files import WordTokenizer, compress, expand, read_tokens, write_tokens


@pytest.mark.parametrize(("n", "kinds"), [(0, 5), (1, 1), (50, 1), (5000, 3), (20000, 300)])
def test_grammar_round_trip_and_ranges(n, kinds):
    pick = np.random.default_rng(n)
    ids = pick.integers(0, kinds, n)
    packed = compress(ids)
    assert (expand(*packed) == ids).all()
    for _ in range(20):
        start, end = sorted(pick.integers(0, n + 1, 2))
        assert (expand(*packed, start, end) == ids[start:end]).all()


def test_files_hold_what_the_library_encodes(spark, scratch_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pick = random.Random(2)
    signs = "aAbBéÉ 's.,!?Σσßİ́ \x1c\xa0_1²漢\n\t-<|endoftext|>"
    texts = ["".join(pick.choice(signs) for _ in range(pick.randrange(60))) for _ in range(2000)]
    texts += ["don't we'll <|endoftext|>", "", None, "word " * 20000]
    rows = [(i * 7919 % 10007, t) for i, t in enumerate(texts)] + [(5, "same"), (5, "same"), (None, "no key")]
    write_tokens(spark.createDataFrame(rows, "key long, text string"), "key", "text", file, 2, f"{scratch_dir}/t")
    library, start, want = Tokenizer.from_file(file), 0, []
    for key, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((key, start, ids))
        start += len(ids)
    got = sorted(((r["key"], r["start"], r["ids"]) for r in read_tokens(spark, f"{scratch_dir}/t").collect()), key=lambda r: r[1])
    assert got == want
    packed = read_tokens(spark, f"{scratch_dir}/t", packed=True).collect()
    assert sorted((r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in packed) == [(start, ids) for _, start, ids in want]


def test_plain_words_skip_patterns_and_normalizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    seen = []
    encode = tokenizer._encode
    tokenizer._encode = lambda library, texts: (seen.extend(texts if library is tokenizer.tokenizer else []), encode(library, texts))[1]
    text = "größe, déjà vu (the) word's Ärger ÷ ªº"
    assert tokenizer.encode([text.encode()], 2)[0].tolist() == [*tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, 2]
    assert not {"größe", "déjà", "vu"} & {word for line in seen for word in line.split()}


def test_no_documents(spark, scratch_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(spark.createDataFrame([], "key long, text string"), "key", "text", file, 2, f"{scratch_dir}/t")
    assert read_tokens(spark, f"{scratch_dir}/t").count() == 0
