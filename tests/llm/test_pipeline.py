import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from orderlake.llm.queries import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edited, generate_text


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def with_char_counts(df):
    return df.withColumn("n_chars", length("text").cast("long"))


def test_drops_low_quality_toxic_and_duplicate_documents_and_packs_clean_ones(
    spark, folder
):
    packed_ids = {
        doc_id
        for (doc_id,) in corpus_pipeline.run(spark, folder).select("doc_id").collect()
    }
    labelled = (
        read_table(spark, folder, "documents")
        .join(read_table(spark, folder, "labels"), "doc_id", "left")
        .toPandas()
    )
    labelled["kept"] = labelled.doc_id.isin(packed_ids)
    assert (
        labelled.kept[labelled.quality == 0].mean() < 0.05
        and labelled.kept[labelled.toxic == 1].mean() < 0.05
    )
    assert labelled.kept[(labelled.quality == 1) & (labelled.toxic == 0)].mean() > 0.8
    assert labelled.text[labelled.kept].is_unique


def test_keeps_one_unchanged_document_per_near_duplicate_cluster(spark, folder):
    text = generate_text(1, 200)
    docs_df = documents(
        spark,
        [
            (5, text),
            (3, edited(text, 1, 2)),
            (4, text),
            (7, generate_text(2, 9)),
            (8, None),
            (8, None),
        ],
    )
    docs_df = docs_df.select(sorted(docs_df.columns))
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, docs_df, folder)
    assert (
        deduped_df.orderBy("doc_id").collect()
        == docs_df.where("doc_id IN (3, 7, 8)").distinct().orderBy("doc_id").collect()
    )


def test_removes_repeated_passages_and_updates_char_counts(spark, folder):
    passage = generate_text(3, 60)
    docs_df = with_char_counts(
        documents(spark, enumerate([f"é{passage}é", f"ĩ{passage}è", passage, "", None]))
    )
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, folder)
    expected_df = with_char_counts(
        documents(spark, {0: f"é{passage}é", 1: "ĩè", 3: "", 4: None})
    )
    assert deduped_df.dtypes == docs_df.dtypes and sorted(
        deduped_df.collect()
    ) == sorted(expected_df.collect())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_cases_and_empty_input(
    spark, small_snapshot, name, stage
):
    docs_df = with_char_counts(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, "no id")])
    )
    result_df = stage(spark, docs_df, small_snapshot)
    assert {row.doc_id for row in result_df.collect()} <= {
        None,
        *range(len(EDGE_CASE_TEXTS)),
    }
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), small_snapshot).collect() == []
