"""Byte-pair ids and decoded texts against the tokenizers library, on random text."""

import os
import random

import pytest
from tokenizers import Tokenizer

from moodcast.llm.byte_pairs import with_decoded_pairs, with_pair_ids


@pytest.fixture(scope="module")
def model_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_equals_the_library(spark, model_file):
    pick = random.Random(1)
    signs = "ab e\n\t'slmdretv 　\x00\x1c\x85é漢字🙂the ing on  '.,0123́�İΣςßǅ<|>endoftext"
    texts = ["".join(pick.choice(signs) for _ in range(pick.randrange(300))) for _ in range(500)]
    texts += ["", " ", None, "a" * 5000, "the" * 3000, "x<|endoftext|>y <|ENDOFTEXT|><|startoftext|><|startoftext|>", "\0 a\0 é\0", "twice", "twice"]
    df = spark.createDataFrame(list(enumerate(texts)), "ids_ long, text string")
    library = Tokenizer.from_file(model_file)
    rows = with_decoded_pairs(with_pair_ids(df, "text", model_file), "ids", model_file).collect()
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r["ids_"]: r["ids"] for r in rows} == want
    assert {r["ids_"]: r["decoded"] for r in rows} == {i: library.decode(x, skip_special_tokens=False) for i, x in want.items()}
    assert with_pair_ids(df.limit(0), "text", model_file).count() == 0
