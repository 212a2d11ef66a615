import random

import pytest

from patientflow.llm.queries import toxicity_scores
from patientflow.llm.toxicity import drop_toxic, train_toxicity
from patientflow.operators.rows import create_local_df
from tests.llm.support import make_documents, generate_text, run_sql
from tests.support import evaluate_column_function, collect_sorted_rows

# Synthetic insults for testing.
INSULTS = ("grobnik", "snarfwit", "dulk")
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_comment(rng, toxic):
    return " ".join(
        f"{generate_text(rng, rng.randint(5, 60))} {rng.choice(INSULTS) * toxic}"
        for _ in range(3)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs_df = make_documents(
        spark,
        [
            *((n, generate_comment(rng, n % 5 == 0)) for n in range(300)),
            (300, None),
            (None, "no id"),
        ],
    )
    labels = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        (0, 0),
        (1, 0),
        (2, None),
        (300, 0),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity(docs_df, create_local_df(spark, labels, LABEL_SCHEMA))


def test_toxic_dictionary_starts_with_discriminative_words(model):
    assert sorted(model.dictionaries.toxic.decode().split()[:3]) == sorted(INSULTS)


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(1)
    scores = evaluate_column_function(
        spark, model.score, [generate_comment(rng, n % 2).title() for n in range(200)]
    )
    assert sum((score >= 0.7) == n % 2 for n, score in enumerate(scores)) >= 195


def test_handles_edge_case_rows_and_toxicity_at_end_of_long_text(spark, model):
    filler = generate_text(random.Random(2), 50_000)
    docs_df = make_documents(
        spark,
        [
            (1, None),
            (2, ""),
            (2, ""),
            (3, filler),
            (4, filler + " grobnik!" * 2_000),
            (None, "x" * 99_999),
        ],
    )
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert collect_sorted_rows(non_toxic_df, "doc_id") == [
        (1,),
        (2,),
        (2,),
        (3,),
        (None,),
    ]


def test_handles_toxic_majority_class(spark):
    rng = random.Random(3)
    docs_df = make_documents(
        spark, [(n, generate_comment(rng, n % 3 > 0)) for n in range(150)]
    )
    model = train_toxicity(
        docs_df,
        create_local_df(spark, [(n, int(n % 3 > 0)) for n in range(150)], LABEL_SCHEMA),
    )
    scores = evaluate_column_function(
        spark, model.score, [generate_comment(rng, n % 2) for n in range(100)]
    )
    assert sum((score >= 0.7) == n % 2 for n, score in enumerate(scores)) >= 97


def test_scores_are_neutral_without_labels(spark):
    model = train_toxicity(
        make_documents(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert evaluate_column_function(spark, model.score, ["grobnik", None]) == [0.5, 0.5]
    assert drop_toxic(make_documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample_tables):
    labels = dict(run_sql(sample_tables, "SELECT doc_id, toxic FROM labels"))
    scored_rows = toxicity_scores(spark, sample_tables).collect()
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    assert outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.02 * len(outcomes)
