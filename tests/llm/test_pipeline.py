"""End-to-end tests for the corpus pipeline. The credential used here is fake."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from shelftally.session import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, collect_by_id, prose
from tests.support import make_df, collect_sorted_rows


def write_input_tables(spark, input_dir, rows, benchmark_items):
    docs = make_df(spark, rows, DOCUMENT_SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{input_dir}/documents.parquet")
    benchmark = make_df(
        spark, list(enumerate(benchmark_items)), "item_id long, text string"
    )
    benchmark.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    item = prose("item", 30)
    rows = [(i, prose(i), "en", "web") for i in range(10)] + [
        (10, None),
        (11, "### ".join(prose(11).split())),
        (12, prose(3).replace("\n", " ")),
        (4, prose(4), "en", "web"),
        (13, f"{prose(13)} {item}"),
        (14, f"{prose(14)} password: hunter22"),
        (15, prose(15, 3000)),
    ]
    input_dir = write_input_tables(spark, tmp_path, rows, [item])
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            materialize(stage(spark, outputs[-1] if outputs else docs, input_dir))
        )
    ids_by_stage = [
        [doc_id for (doc_id,) in collect_sorted_rows(output, "doc_id")]
        for output in outputs
    ]

    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    assert ids_by_stage[0] == sorted([*range(10), 4, 12, 13, 14, 15])
    assert ids_by_stage[1] == [*range(10), 13, 14, 15]
    assert (
        ids_by_stage[2]
        == ids_by_stage[3]
        == sorted(set(ids_by_stage[4]))
        == [*range(10), 14, 15]
    )
    redacted = collect_by_id(outputs[3])[14]
    assert redacted["text"] == f"{prose(14)} password: [SECRET]"
    assert redacted["n_chars"] == len(redacted["text"])
    assert ids_by_stage[4].count(15) > 1
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, input_dir)
    ) == collect_sorted_rows(outputs[-1])


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [])
    ).isEmpty()


def test_interrupted_build_resumes_and_persists_stage_outputs(
    spark, tmp_path, monkeypatch, capsys
):
    def raise_interrupted(*_):
        raise InterruptedError

    rows = [(1, f"{prose(1)} password: hunter22", "en", "web"), (2, None)]
    input_dir = write_input_tables(spark, tmp_path / "in", rows, [])
    output_dir = str(tmp_path / "out")
    original_stages = corpus_pipeline.STAGES
    failing_stages = [(name, raise_interrupted) for name, _ in original_stages]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", original_stages[:2] + failing_stages[2:]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.build(spark, input_dir, output_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", failing_stages[:2] + original_stages[2:]
    )
    tables = corpus_pipeline.build(spark, input_dir, output_dir)
    assert collect_sorted_rows(tables["secret_scans"].read(), "text") == [
        (f"{prose(1)} password: [SECRET]",)
    ]
    assert collect_sorted_rows(tables["packing"].read(), "doc_id") == [(1,)]

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main(["--input", input_dir, "--output", output_dir])
    stdout_rows = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert stdout_rows == [
        [name, "1", table.location()] for name, table in tables.items()
    ]
    with pytest.raises(ValueError, match="new output folder"):
        corpus_pipeline.build(spark, str(tmp_path / "other"), output_dir)

    tables["benchmark_decontamination"].drop()
    with pytest.raises(InterruptedError):
        corpus_pipeline.build(spark, input_dir, output_dir)
    assert [table.exists() for table in tables.values()] == [
        True,
        True,
        False,
        False,
        False,
    ]
