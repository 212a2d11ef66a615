"""Lead stage transitions, reconstructed from repeated CRM crawls."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientflow.leads.responses import (
    has_known_stage,
    read_responses,
    extract_observations,
)
from patientflow.operators.joins import filter_not_null
from patientflow.operators.rows import create_local_df
from patientflow.operators.runs import collapse_runs
from patientflow.sources.crm import STAGES
from patientflow.sources.tables import Source
from patientflow.workspace import materialize

WON_STAGE, LOST_STAGE = 23, 24


def build_stage_intervals(responses: DataFrame) -> DataFrame:
    """Collapse each lead's consecutive observations in the same stage into one row."""
    observations = materialize(
        extract_observations(responses).drop("entry_no").distinct()
    )
    return collapse_runs(
        observations, ["lead_id"], ["fetched_at", "request_id"], "stage_id"
    ).select(
        "lead_id",
        F.col("run_no").alias("stay_no"),
        "stage_id",
        F.col("first_at").alias("first_seen"),
        F.col("last_at").alias("last_seen"),
        F.col("length").alias("sightings"),
        F.col("next_value").alias("next_stage_id"),
        F.col("next_at").alias("left_by"),
    )


def lead_stage_history(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct each lead's stage history with timestamps. Re-entering a stage starts a new interval."""
    return build_stage_intervals(read_responses(spark, source))


def lead_stage_win_chance(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate from observed transitions the probability that a lead in each stage is won before it is lost.

    Spark aggregates all histories into a 24 by 24 transition matrix, which is solved as an absorbing Markov chain.
    """
    intervals = build_stage_intervals(
        read_responses(spark, source).filter(has_known_stage())
    )
    transition_counts = np.zeros((STAGES.stop, STAGES.stop), dtype=np.int64)
    counts_df = (
        filter_not_null(intervals, "next_stage_id")
        .groupBy("stage_id", "next_stage_id")
        .count()
    )
    for stage, next_stage, count in counts_df.collect():
        transition_counts[stage, next_stage] = count
    win_probs = _compute_win_probabilities(transition_counts)
    rows = [
        (stage, int(transition_counts[stage].sum()), float(win_probs[stage]))
        for stage in STAGES
    ]
    return create_local_df(
        spark, rows, "stage_id int, moves_out bigint, win_chance double"
    )


def _compute_win_probabilities(transition_counts: np.ndarray) -> np.ndarray:
    transition_probs = transition_counts / np.maximum(
        transition_counts.sum(axis=1, keepdims=True), 1
    )
    transition_probs[[WON_STAGE, LOST_STAGE]] = 0
    is_won = np.arange(len(transition_probs)) == WON_STAGE
    # Stages that cannot reach the won stage stay at 0. A closed cycle among them would make the system singular.
    can_win = is_won
    for _ in STAGES:
        can_win = can_win | (transition_probs @ can_win > 0)
    win_probs = np.zeros(len(transition_probs))
    win_probs[can_win] = np.linalg.solve(
        np.eye(can_win.sum()) - transition_probs[np.ix_(can_win, can_win)],
        is_won[can_win],
    )
    return win_probs.clip(0, 1)
