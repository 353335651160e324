"""Encoder error isolation, table publishing and compaction."""

import os

import numpy as np
import pytest

from feedmatch.operators.embedding import embed_text
from feedmatch.plans import ingest, silver
from feedmatch.session import materialize, new_output_dir, remove_output_dir


def picky_encoder():
    """Test encoder: fails on any text containing "boom", else constant
    vectors. Defined in a function so it travels to workers by value."""

    class PickyEncoder:
        def cache_key(self):
            return "picky"

        def load(self):
            return self

        def encode(self, texts):
            if any("boom" in t for t in texts):
                raise ValueError("cannot encode")
            return np.ones((len(texts), 4), dtype=np.float32)

    return PickyEncoder()


def missing_model():
    class MissingModel:
        def cache_key(self):
            return "missing"

        def load(self):
            raise FileNotFoundError("no model files")

    return MissingModel()


def test_one_bad_text_marks_only_its_row(spark):
    df = spark.createDataFrame([(1, "fine"), (2, "boom here"), (3, None), (4, "also fine")], "id int, t string")
    rows = {r.id: r for r in embed_text(df, "t", encoder=picky_encoder(), error_col="embed_error").collect()}
    assert rows[1].embedding == [1.0] * 4 and rows[1].embed_error is None
    assert rows[2].embedding is None and "cannot encode" in rows[2].embed_error
    assert rows[3].embedding is None and rows[3].embed_error is None
    assert rows[4].embedding == [1.0] * 4


def test_missing_model_fails_at_once(spark):
    df = spark.createDataFrame([(1, "x")], "id int, t string")
    with pytest.raises(Exception, match="no model files"):
        embed_text(df, "t", encoder=missing_model(), error_col="embed_error").collect()


def test_compaction_keeps_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    compacted = silver.edit_silver_compact(spark, folder, target_files=3)
    files = {f for f in compacted.inputFiles()}
    assert 1 <= len(files) <= 3
    original = silver.edit_silver_build(spark, folder, namespace="compact_test")
    assert sorted(map(repr, compacted.collect())) == sorted(map(repr, original.collect()))
    bronze = ingest.edit_bronze_compact(spark, folder, target_files=2)
    assert len(bronze.inputFiles()) <= 2
    assert bronze.count() == spark.read.parquet(f"{folder}/wiki_edits.parquet").count()
    assert all(os.path.basename(f).endswith(".parquet") for f in files)


def test_only_folders_of_this_run_are_removed(spark, scratch):
    path = new_output_dir(spark, "passing")
    assert materialize(spark.range(3), "passing", path).count() == 3
    remove_output_dir(spark, path)
    for other in (path, scratch, f"{path}/.."):
        with pytest.raises(ValueError):
            remove_output_dir(spark, other)
    assert os.path.isdir(scratch) and not os.path.exists(path.removeprefix("file:"))
