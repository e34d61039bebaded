"""The whole way from documents to packed sequences, on rows that the test makes up."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from tidemark.session import work_root


def test_each_stage_takes_out_its_rows_and_leaves_no_tables(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(500)]
    clean = [" ".join(rng.choices(words, k=60)) for _ in range(6)]
    item = " ".join(rng.choices(words, k=30))
    rows = [*enumerate(clean), (10, clean[0] + " more"), (11, clean[1] + f" {item}"), (12, "too short"), (13, None),
            (14, " ".join(rng.choices(words, k=40)) + " write to made.up@mail.example"), (0, clean[0])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def folders() -> set[str]:
        root = f"{work_root(spark)}/tidemark"
        return set(os.listdir(root)) if os.path.isdir(root) else set()

    before = folders()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in packed.collect()) == [*range(6), 14]
    (left,) = folders() - before
    assert left.startswith("pipeline-packing")
