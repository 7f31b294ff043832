"""Piece ids and decoded texts against the sentencepiece library, on random text."""

import gc
import os
import random

import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

from moodcast.llm.pieces import with_decoded_pieces, with_piece_ids


@pytest.fixture(scope="module")
def model_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_equals_the_library(spark, model_file):
    pick = random.Random(1)
    signs = "ab e\n\t▁ 　\x00é漢字🙂the ing on  '.,0123́�"
    texts = ["".join(pick.choice(signs) for _ in range(pick.randrange(300))) for _ in range(500)]
    texts += ["", " ", "  ", None, "a" * 5000, "the" * 3000, "▁▁a", " leading", "</s> <unk> <0x41>", "twice", "twice"]
    df = spark.createDataFrame(list(enumerate(texts)), "ids_ long, text string")
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = with_decoded_pieces(with_piece_ids(df, "text", model_file), "ids", model_file).collect()
    want = {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert {r["ids_"]: r["ids"] for r in rows} == want
    assert {r["ids_"]: r["decoded"] for r in rows} == {i: library.decode(x) for i, x in want.items()}
    assert with_piece_ids(df.limit(0), "text", model_file).count() == 0


def test_workers_keep_no_model_after_a_task(spark, model_file):
    rows = with_decoded_pieces(with_piece_ids(spark.range(200).selectExpr("concat('word ', id) AS text"), "text", model_file), "ids", model_file)
    assert rows.where("decoded = text").count() == 200

    @F.pandas_udf("long")
    def held(column: pd.Series) -> pd.Series:
        gc.collect()
        return column * 0 + sum(type(x).__name__ == "PieceModel" for x in gc.get_objects())

    assert spark.range(0, 16, 1, 16).select(held("id").alias("n")).agg(F.sum("n")).first()[0] == 0
