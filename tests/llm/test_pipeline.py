import random
from unittest.mock import Mock

import pytest

import corpus_pipeline
from patientflow.llm.tables import SCHEMAS
from patientflow.operators.rows import create_local_df
from patientflow.sinks.folder import Folder
from tests.llm.support import generate_text
from tests.support import SimulatedCrash, collect_sorted_rows


def write_corpus(spark, corpus_dir, **rows_by_table):
    for table in ("documents", "labels", "benchmark"):
        create_local_df(
            spark, rows_by_table.get(table, []), SCHEMAS[table]
        ).write.parquet(f"{corpus_dir}/{table}.parquet")
    return str(corpus_dir)


def test_applies_every_stage_and_resumes_after_crash(
    spark, tmp_path, target, monkeypatch
):
    # The insult, benchmark item and email address are synthetic.
    rng = random.Random(0)
    texts = {n: generate_text(rng, 60) + " you grobnik" * (n < 20) for n in range(100)}
    benchmark_text = generate_text(rng, 20)
    texts |= {
        100: texts[50],
        101: f"{generate_text(rng, 500)} {benchmark_text}",
        102: "ask ann@post.example",
        103: None,
        104: "",
    }
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (n, texts[n], None, ("a", "b", None)[n % 3], None) for n in [*texts, 60]
        ],
        labels=[(n, None, int(n < 20)) for n in range(5, 90)],
        benchmark=[(1, benchmark_text)],
    )
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*stages[:2], (stages[2][0], Mock(side_effect=SimulatedCrash))],
    )
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, corpus_dir, target=target)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            *((name, Mock(side_effect=SimulatedCrash)) for name, _ in stages[:2]),
            *stages[2:],
        ],
    )
    mix_df = corpus_pipeline.run(spark, corpus_dir, target=target)

    stage_dfs = [
        spark.read.parquet(Folder(spark, target).read_record(name)["folder"])
        for name, _ in stages[:-1]
    ]
    assert {df.schema for df in stage_dfs} == {
        spark.read.parquet(f"{corpus_dir}/documents.parquet").schema
    }
    ids_by_stage = [
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")] for df in stage_dfs
    ]
    assert ids_by_stage[0] == sorted([*range(20, 105), 60])
    assert ids_by_stage[1] == [*range(20, 100), 101, 102, 103]
    assert ids_by_stage[2] == ids_by_stage[3] == [*range(20, 100), 102, 103]
    redacted_texts = dict(collect_sorted_rows(stage_dfs[3], "doc_id", "text"))
    assert {n: text for n, text in redacted_texts.items() if text != texts[n]} == {
        102: "ask <EMAIL>"
    }
    counts_by_source = dict(
        collect_sorted_rows(mix_df.filter("doc_id < 100").groupBy("source").count())
    )
    assert counts_by_source == pytest.approx({"a": 50, "b": 20, None: 10}, abs=1)
    with pytest.raises(ValueError, match="another target"):
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path / "other"), target=target
        )


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
