"""Corpus schemas and readers. A corpus is a folder with one Parquet file or directory ``<table>.parquet`` per table."""

from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

from patientflow.sinks.folder import Folder

CorpusPath = str | PathLike

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus_table(spark: SparkSession, corpus: CorpusPath, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(_location(corpus, table))


def read_documents(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Read the documents table. A single file is repartitioned across cores, since one task would read all of it."""
    documents = read_corpus_table(spark, corpus, "documents")
    if Folder(spark, _location(corpus, "documents")).exists():
        return documents
    return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def _location(corpus: CorpusPath, table: str) -> str:
    return f"{fspath(corpus).rstrip('/')}/{table}.parquet"
