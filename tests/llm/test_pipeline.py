"""Tests for the pipeline on a synthetic corpus and the training jobs on the sample tables."""

import random

import pytest
from pyspark.sql.functions import avg, expr

import corpus_pipeline
from reelmart.llm import jobs
from reelmart.llm.assembly.mixing import mix_documents
from reelmart.llm.tables import read_table
from reelmart.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_text,
    table,
    with_conflicting_columns,
)


def write_corpus(spark, data_dir, rows, labels):
    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_removes_exactly_the_expected_rows(spark, target, library_ids):
    rng = random.Random(6)
    rows = []
    for doc_id in range(300):
        lang = ("north", "south")[doc_id % 2]
        # A made-up insult marks every tenth document as toxic.
        text = generate_text(rng, 150, lang) + " grobnik" * 4 * (doc_id % 10 == 0)
        rows.append((doc_id, text, lang, "small" if doc_id < 30 else "large"))
    no_letter_rows = [
        (400, None, None, None),
        (401, "", "north", "small"),
        (402, "12 34", None, "small"),
    ]
    duplicates = [(500, rows[1][1] + "\n", None, None), (501, *rows[2][1:]), rows[3]]
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(200)]
    write_corpus(spark, target, rows + no_letter_rows + duplicates, labels)

    docs = input_df = read_table(spark, target, "documents")
    ids_by_stage, stage_outputs = [], {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage_outputs[name] = materialize(stage(spark, docs, target), name)
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    clean_ids = [doc_id for doc_id in range(300) if doc_id % 10]
    assert ids_by_stage[0] == sorted([*clean_ids, 3, 400, 401, 402, 500, 501])
    assert ids_by_stage[1] == sorted([*clean_ids, 3, 500, 501])
    assert ids_by_stage[2] == clean_ids
    assert (
        set(clean_ids[:27]) < set(ids_by_stage[3]) < set(clean_ids)
        and len(ids_by_stage[3]) > 200
    )
    token_counts = dict(docs.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(library_ids(rows[doc_id][1])) for doc_id in ids_by_stage[3]
    }
    mixture_order = [
        row.doc_id
        for row in mix_documents(stage_outputs["simhash_near_dedup"]).collect()
    ]
    *leading_doc_ids, _ = [
        row.doc_id for row in docs.where("offset = 0").orderBy("sequence_id").collect()
    ]
    assert leading_doc_ids == sorted(leading_doc_ids, key=mixture_order.index)


def test_empty_corpus_returns_no_rows(spark, target):
    write_corpus(spark, target, [], [])
    assert corpus_pipeline.run(spark, target).collect() == []


@pytest.mark.parametrize(
    ("job", "truth", "correct", "share"),
    [
        (jobs.toxicity_scores, "labels", "predicted = toxic", 0.95),
        (jobs.document_languages, "documents", "lang_pred = lang", 0.98),
        (jobs.language_model_scores, "documents", "score > base_score", 0.9),
    ],
)
def test_models_meet_accuracy_threshold_on_held_out_samples(
    spark, samples, job, truth, correct, share
):
    data_dir = str(samples / "sf0.01")
    result_df = (
        job(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, truth), "doc_id")
    )
    assert result_df.agg(avg(expr(correct).cast("int"))).first()[0] >= share
