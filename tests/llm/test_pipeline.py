"""The corpus pipeline on the small tables: every stage's decisions show in the result."""

import os
import re

import pytest

from moodcast.llm.decontamination import words_of

pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_take_effect(spark, data_root, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    data = f"{data_root}/{folder}"
    before = spark.read.parquet(f"{data}/documents.parquet")
    after = pipeline.run(spark, data)
    assert after.columns == [*before.columns, "ids"]
    rows = after.collect()
    assert before.count() * 0.7 < len(rows) < before.count()
    assert len({r["text"] for r in rows}) == len(rows)
    windows = set()
    for item in spark.read.parquet(f"{data}/benchmark.parquet").collect():
        words = words_of(item["text"])
        windows |= {tuple(words[i:i + 10]) for i in range(len(words) - 9)}
    for row in rows:
        words = words_of(row["text"])
        assert not any(tuple(words[i:i + 10]) in windows for i in range(len(words) - 9))
        assert not re.search("[0-9a-f]{24}", row["text"]) and len(row["ids"]) > 0
