"""Test the corpus pipeline on injected cases for each stage, edge-case rows and an empty corpus."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import CONFLICTING_COLUMNS, LONG_TEXT, documents, generate_text

# A fictional insult used as test data.
TOXIC_WORD = "grobnik"
PASSAGE = generate_text(60, seed=900)
ITEM = generate_text(30, seed=901)


def write_corpus(spark, corpus_dir, rows, labels, items) -> str:
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_expected_content_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    toxic_ids = set(range(0, 120, 4))
    texts = {
        n: generate_text(40, n)
        + f" {TOXIC_WORD} {generate_text(3, n + 500)}" * 3 * (n in toxic_ids)
        for n in range(120)
    }
    texts |= {
        200: texts[1] + " more",
        201: f"{PASSAGE}\n{generate_text(70, 201)}",
        202: f"{generate_text(70, 202)}:{PASSAGE}",
    }
    texts |= {
        203: f"{generate_text(70, 203)} {ITEM}",
        204: None,
        205: "",
        206: LONG_TEXT[1000:],
        None: generate_text(20, 207),
    }
    rows = [*texts.items(), (2, texts[2])]
    corpus_dir = write_corpus(
        spark,
        tmp_path / "corpus",
        rows,
        [(n, int(n in toxic_ids)) for n in range(120)],
        [(1, ITEM)],
    )
    tokenized_rows = corpus_pipeline.run(
        spark, corpus_dir, str(tmp_path / "out")
    ).collect()

    stage_dfs = [
        spark.read.parquet(str(stage_dir))
        for stage_dir in sorted((tmp_path / "out").glob("[1-4]-*"))
    ]
    assert all(
        df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "n_chars"]
        for df in stage_dfs
    )
    rows_by_stage = [df.collect() for df in stage_dfs]
    clean_ids = set(texts) - toxic_ids
    assert [{row.doc_id for row in stage_rows} for stage_rows in rows_by_stage] == [
        clean_ids,
        clean_ids - {200},
        clean_ids - {200},
        clean_ids - {200, 203},
    ]
    assert {
        row.doc_id: row.text
        for row in rows_by_stage[3]
        if row.text != texts[row.doc_id]
    } == {202: f"{generate_text(70, 202)}:"}
    assert all(
        tuple(row[2:-1]) == CONFLICTING_COLUMNS
        and (row.n_chars or 0) == len(row.text or "")
        for row in rows_by_stage[3]
    )
    assert len(tokenized_rows) == len(clean_ids) - 2 and {
        row.doc_id for row in tokenized_rows if not row.token_ids
    } == {204, 205}

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out")).count() == len(
        tokenized_rows
    )


def test_reusing_output_directory_for_different_corpus_raises(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, corpus: docs)]
    )
    first_corpus, second_corpus = (
        write_corpus(spark, tmp_path / name, [(1, name)], [], [])
        for name in ("first", "second")
    )
    for equivalent_path in (first_corpus, f"{first_corpus}/"):
        assert (
            corpus_pipeline.run(spark, equivalent_path, str(tmp_path / "out"))
            .first()
            .text
            == "first"
        )
    with pytest.raises(ValueError, match="other choices"):
        corpus_pipeline.run(spark, second_corpus, str(tmp_path / "out"))


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
