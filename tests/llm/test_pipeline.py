"""Tests that run the corpus pipeline stages in sequence on documents crafted to trigger each stage."""

from random import Random

import pytest

import corpus_pipeline
from lotstar.llm.queries import read_corpus_table
from lotstar.sources.scratch import materialize
from tests.llm.corpus import create_documents_df, generate_edge_case_rows, generate_text
from tests.support import collect_sorted_tuples


def test_each_stage_removes_targeted_content_and_preserves_columns(
    spark, sample_folder
):
    rng = Random(1)
    clean_text, other_text, passage, line = (
        generate_text(rng, num_words) for num_words in (4000, 80, 60, 9)
    )
    input_texts = {
        1: f"{clean_text}\n{line}\n{passage}",
        2: "BUY!! NOW!! " * 50,
        3: f"{other_text}\n{line}!",
        4: clean_text.replace(" ", "  "),
        5: f"<{'-' * 9}{passage}> {generate_text(rng, 80)}",
    }
    docs_df = create_documents_df(
        spark, [*input_texts.items(), *generate_edge_case_rows(rng)]
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, sample_folder))
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.filter(
            "n_chars != length(text) OR score != 's' OR row != 'r'"
        ).isEmpty()
        stage_outputs.append(
            dict(
                collect_sorted_tuples(
                    result_df.filter("doc_id BETWEEN 1 AND 5").select("doc_id", "text")
                )
            )
        )
        docs_df = result_df
    assert [list(texts) for texts in stage_outputs] == [
        [1, 3, 4, 5],
        [1, 3, 4, 5],
        [1, 3, 5],
        [1, 3, 5],
    ]
    assert (stage_outputs[0][3], stage_outputs[1][3], stage_outputs[2][5]) == (
        input_texts[3],
        other_text,
        input_texts[5],
    )
    assert stage_outputs[3] == {
        1: input_texts[1],
        3: other_text,
        5: input_texts[5].replace(passage, ""),
    }
    packed_df = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs_df, sample_folder)
    assert collect_sorted_tuples(
        packed_df.filter("start = 0").select("doc_id")
    ) == collect_sorted_tuples(docs_df.select("doc_id"))


@pytest.mark.parametrize("is_empty", [False, True])
def test_end_to_end_run_packs_most_documents_without_duplicates(
    spark, small_folder, tmp_path, is_empty
):
    for table_name in ("documents", "labels"):
        source_df = read_corpus_table(spark, small_folder, table_name)
        source_df.filter(f"NOT {is_empty}").write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    docs_df = read_corpus_table(spark, str(tmp_path))
    packed_df = docs_df.join(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "left_semi"
    )
    assert (
        0.7 * docs_df.count()
        <= packed_df.count()
        == packed_df.select("text").distinct().count()
    )
