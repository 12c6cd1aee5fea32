"""Inputs on which rows, bytes or ids could go missing unnoticed.  All texts are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline
from enrichflow.llm import language_id, repeats, token_matrices
from enrichflow.sources.tables import read_table


def test_repeats_of_one_id_on_two_texts(spark):
    passage = "this passage of made-up words stands in two of the texts and is long enough to be found"
    lines = [(1, "start one " + passage + " and its own end"), (2, "quite another beginning, " + passage + ", then more"),
             (2, "an unrelated text under the same id " * 3), (2, "an unrelated text under the same id " * 3), (3, "third: " + passage[5:])]
    got = repeats.remove_repeats(spark.createDataFrame(lines, "doc_id long, text string").repartition(3)).collect()
    shared = len(passage) + 1  # with the blank before it
    removed = sorted((r.doc_id, r.n_bytes, r.n_removed) for r in got)
    sizes = [len(text) for _, text in lines]
    assert removed == sorted([(1, sizes[0], 0), (2, sizes[1], shared), (2, sizes[2], 0), (2, sizes[3], 0), (3, sizes[4], shared - 5)])


def test_ids_beyond_two_bytes_survive(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"a": 5, "b": 65_536, "c": 70_000}, unk_token="a"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "wide.json"))
    df = spark.createDataFrame([(1, "a b c b")], "doc_id long, text string")
    row = token_matrices.token_matrix(df, str(tmp_path / "wide.json"), capacity=8, end_id=0).first()
    assert np.frombuffer(row.ids, "<u4").tolist() == [5, 65_536, 70_000, 65_536, 0, 0, 0, 0]
    assert np.frombuffer(row.positions, "<u4").tolist() == [0, 1, 2, 3, 4, 0, 0, 0]


def test_a_corpus_without_labels_is_kept_whole(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert language_id.keep_identified(docs, language_id.fit_languages(docs)).count() == 2


@pytest.mark.parametrize("kind", ["labelled", "unlabelled", "empty"])
def test_whole_pipeline(spark, sf0001, tmp_path, kind):
    docs = read_table(spark, sf0001, "documents")
    if kind == "unlabelled":
        docs = docs.selectExpr("doc_id", "text", "cast(null as string) lang", "source", "n_chars")
    docs.where(f"{kind != 'empty'}").write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in pieces}
    assert len(kept) > 0.5 * docs.count() if kind != "empty" else not pieces
    filled = {}
    for row in pieces:
        filled[row.sequence_id] = filled.get(row.sequence_id, 0) + row.length
    assert all(total <= 1024 for total in filled.values())
