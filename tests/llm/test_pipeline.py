"""Tests for the corpus pipeline, using a corpus with one injected case per stage."""

import pyarrow as pa

import corpus_pipeline
from cardfolio.llm.steps import store
from tests.llm.support import (
    write_documents,
    apply_random_edits,
    generate_text,
    write_table,
)
from tests.support import collect_sorted_rows


def write_inputs(spark, source_dir, doc_rows, label_rows, benchmark_rows):
    write_table(
        spark,
        source_dir,
        "labels",
        label_rows,
        pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32())]),
    )
    write_table(
        spark,
        source_dir,
        "benchmark",
        benchmark_rows,
        pa.schema([("item_id", pa.int64()), ("text", pa.string())]),
    )
    return write_documents(spark, source_dir, doc_rows)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    question = generate_text("question", 12)
    footer = generate_text("footer", 30)
    clean_docs = {n: generate_text(n, 120) for n in range(200)} | {
        200: generate_text(200, 20_000),
        201: None,
        202: "",
        None: "no id",
    }
    # The insult is synthetic test data.
    toxic_docs = {n: f"{generate_text(n, 50)} turniphead" for n in range(300, 340)}
    injected_docs = {
        400: f"{generate_text(400, 50)}\n{footer}",
        401: f"{generate_text(401, 50)}\n{footer}!",
        402: clean_docs[1],
        403: apply_random_edits(clean_docs[2], 0, 1).replace(" ", "\n", 60),
        404: f"{generate_text(404, 50)} {question}",
    }
    texts = [*(clean_docs | toxic_docs | injected_docs).items(), (3, clean_docs[3])]
    rows = [
        (doc_id, text, ["en", "de", None][len(text or "") % 3], "web")
        for doc_id, text in texts
    ]
    labels = [(n, 0) for n in range(150)] + [(n, 1) for n in range(300, 330)]
    docs_df = write_inputs(spark, tmp_path, rows, labels, [(1, question)])

    dropped_ids, stage_outputs = {}, {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = store(stage(spark, docs_df, str(tmp_path)))
        assert result_df.dtypes == docs_df.dtypes
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                docs_df.select("doc_id").exceptAll(result_df.select("doc_id"))
            )
        ]
        docs_df = stage_outputs[name] = result_df

    assert 60 < len(dropped_ids.pop("mixing")) < 140
    assert dropped_ids == {
        "toxicity": list(toxic_docs),
        "line_dedup": [402],
        "near_dedup": [3, 403],
        "decontamination": [404],
    }
    trimmed_df = stage_outputs["decontamination"].filter("doc_id = 401")
    assert collect_sorted_rows(trimmed_df, "text", "n_chars") == [
        (generate_text(401, 50), len(generate_text(401, 50)))
    ]


def test_empty_inputs_return_empty_corpus(spark, tmp_path):
    docs_df = write_inputs(spark, tmp_path, [], [], [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns == docs_df.columns
