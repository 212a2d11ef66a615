"""Five-stage pipeline that turns a raw corpus into a training data mix.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py hdfs:///corpus hdfs:///cleaned

Each stage reads the previous stage's output. An interrupted run resumes after its last completed stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from patientflow.llm.decontamination import drop_contaminated
from patientflow.llm.mixing import mix_sources
from patientflow.llm.personal_data import redact_documents, train_tagger
from patientflow.llm.personal_data_examples import generate_synthetic_examples
from patientflow.llm.queries import SOURCE_WEIGHTS, train_toxicity_without_holdout
from patientflow.llm.simhash import drop_near_duplicates
from patientflow.llm.tables import CorpusPath, read_corpus_table, read_documents
from patientflow.llm.toxicity import drop_toxic
from patientflow.sinks.folder import Folder
from patientflow.spark_session import build_session
from patientflow.workspace import make_unique_path, resolve_target_folder


def without_toxic(
    spark: SparkSession, docs: DataFrame, corpus: CorpusPath
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus labels. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_without_holdout(spark, docs, corpus))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus: CorpusPath
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each cluster. All texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, most_bits=3)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, corpus: CorpusPath
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, corpus, "benchmark"))


def without_personal_data(
    spark: SparkSession, docs: DataFrame, corpus: CorpusPath
) -> DataFrame:
    """Redact PII and secrets with placeholders. No rows are dropped, and null texts remain null."""
    return redact_documents(docs, train_tagger(generate_synthetic_examples(spark)))


def mixed(spark: SparkSession, docs: DataFrame, corpus: CorpusPath) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight."""
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("personal_data", without_personal_data),
    ("mixing", mixed),
]


def run(
    spark: SparkSession, sf_dir: CorpusPath, *, target: str | None = None
) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir`` and return the training mix.

    Each stage writes Parquet to a new folder under ``target``, then records that path in ``<stage>.json``.
    """
    output = Folder(spark, resolve_target_folder(spark, target))
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not output.has_record(name):
            stage_path = make_unique_path(output.path, name)
            stage(spark, docs, sf_dir).write.parquet(stage_path)
            output.add_record(name, {"corpus": str(sf_dir), "folder": stage_path})
        stage_record = output.read_record(name)
        if stage_record["corpus"] != str(sf_dir):
            raise ValueError(
                f"{output.path} holds a run over {stage_record['corpus']}; give another target."
            )
        docs = spark.read.parquet(stage_record["folder"])
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Clean a corpus and mix its sources.")
    parser.add_argument(
        "corpus", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("target", help="the folder for the output of the stages")
    chosen = parser.parse_args()
    run(build_session(), chosen.corpus, target=chosen.target)
