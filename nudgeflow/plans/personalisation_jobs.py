"""Personalisation jobs: Q-learning policies, profiles, cohorts, logs and nudges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import hash_uniform
from ..operators import log_policies, nudges
from ..operators import qlearning as ql
from ..operators.nudge_effect import nudge_effect
from ..operators.nudge_fatigue import nudge_fatigue
from ..operators.nudge_plans import plan_nudges
from ..operators.nudge_rewards import nudge_rewards
from ..session import new_run_dir
from ..sources import ingest, stores
from ..sources.tables import read_table
from .telemetry_jobs import user_summary, window_plan


def _settings(spark, root):
    return read_table(spark, root, "policy_settings")


def _transitions(spark, root):
    return read_table(spark, root, "policy_transitions")


# -- Q-learning -------------------------------------------------------------


def q_init_job(spark: SparkSession, root: str) -> DataFrame:
    return ql.q_init(_settings(spark, root))


def replayed_tables(spark: SparkSession, root: str) -> DataFrame:
    return ql.q_update(_transitions(spark, root), _settings(spark, root))


def q_update_job(spark: SparkSession, root: str) -> DataFrame:
    """Every policy's table after replaying its whole log; stored and read back.

    Logged steps outside their policy's range are stored beside the tables, in ``quarantine``.
    """
    run = new_run_dir(spark, "q_update")
    stores.write_parquet(ql.out_of_range_steps(_transitions(spark, root), _settings(spark, root)), f"{run}/quarantine")
    stores.save_q_tables(replayed_tables(spark, root), f"{run}/q_tables")
    return stores.load_q_tables(spark, f"{run}/q_tables")


def greedy_action_job(spark: SparkSession, root: str) -> DataFrame:
    return ql.greedy_action(replayed_tables(spark, root))


def epsilon_greedy_job(spark: SparkSession, root: str) -> DataFrame:
    """An epsilon-greedy action for every nudge request."""
    settings = _settings(spark, root)
    greedy = ql.greedy_action(ql.q_update(_transitions(spark, root), settings))
    return ql.epsilon_greedy(read_table(spark, root, "nudge_requests"), greedy, settings)


def policy_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Save the replayed tables, then load them over all-zero tables, replacing each whole."""
    path = f"{new_run_dir(spark, 'policy_store')}/q_tables"
    stores.save_q_tables(replayed_tables(spark, root), path)
    loaded = stores.load_q_tables(spark, path)
    return ql.replace_tables(ql.q_init(_settings(spark, root)), loaded)


def q_update_resume_job(spark: SparkSession, root: str) -> DataFrame:
    """Replay up to each policy's median step, store, reload, then replay the rest."""
    settings = _settings(spark, root)
    steps = _transitions(spark, root)
    cut = ql.replay_cut(ql.applied_steps(steps, settings))
    marked = steps.join(cut, "policy_id", "left")
    early = marked.where(F.col("seq") <= F.col("cut_seq")).drop("cut_seq")
    late = marked.where(F.col("cut_seq").isNull() | (F.col("seq") > F.col("cut_seq"))).drop("cut_seq")
    run = new_run_dir(spark, "q_update_resume")
    stores.save_q_tables(ql.q_update(early, settings), f"{run}/first")
    resumed = ql.q_update(late, settings, initial=stores.load_q_tables(spark, f"{run}/first"))
    stores.save_q_tables(resumed, f"{run}/resumed")
    return stores.load_q_tables(spark, f"{run}/resumed")


def _stored_steps(spark: SparkSession, root: str, job: str) -> DataFrame:
    """The steps that replays apply, stored once for the several reads that follow."""
    path = f"{new_run_dir(spark, job)}/steps"
    ql.applied_steps(_transitions(spark, root), _settings(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def policy_evaluation_job(spark: SparkSession, root: str) -> DataFrame:
    """Would a policy learned from earlier steps have picked better-rewarded actions later on?"""
    return ql.policy_evaluation(_stored_steps(spark, root, "policy_evaluation"), _settings(spark, root))


def policy_convergence_job(spark: SparkSession, root: str) -> DataFrame:
    """Which policies have settled, and which still change with every step?"""
    return ql.policy_convergence(_stored_steps(spark, root, "policy_convergence"), _settings(spark, root))


def learn_from_logs_job(spark: SparkSession, root: str) -> DataFrame:
    """What users' own logs teach: the value of every nudge type in every state, per user."""
    plan = window_plan(spark, root, "learn_from_logs")
    run, log = plan.materialize_to, interactions(spark, root)
    plan.spans().select("user_id", "end_ts", "label").write.parquet(f"{run}/windows")
    rewards = nudges.distinct_rewards(read_table(spark, root, "nudge_rewards"))
    stores.write_parquet(log_policies.logged_steps(spark.read.parquet(f"{run}/windows"), log, rewards), f"{run}/steps")
    steps = spark.read.parquet(f"{run}/steps")
    stores.save_q_tables(ql.q_update(steps, log_policies.policies_of(steps, log)), f"{run}/q_tables")
    return log_policies.named_values(stores.load_q_tables(spark, f"{run}/q_tables"), log, age_profile_job(spark, root))


# -- profiles, logs and cohorts ------------------------------------------


def current_profiles(spark: SparkSession, root: str) -> DataFrame:
    return nudges.merge_profiles(read_table(spark, root, "user_profiles"))


def merge_user_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Profile versions upserted, in two batches, into a current-profile table."""
    versions = read_table(spark, root, "user_profiles")
    run = new_run_dir(spark, "merge_user_profiles")
    # First batch: about half the versions; second batch: all of them, repeats included.
    half = versions.where(hash_uniform(11, "batch", F.col("user_id"), F.col("updated_at")) < 0.5)
    first, seen = nudges.upsert_profiles(None, half, None)
    stores.write_parquet(first, f"{run}/current_1")
    stores.write_parquet(seen, f"{run}/seen_1")
    second, seen2 = nudges.upsert_profiles(
        spark.read.parquet(f"{run}/current_1"), versions, spark.read.parquet(f"{run}/seen_1")
    )
    stores.write_parquet(second, f"{run}/current_2")
    return spark.read.parquet(f"{run}/current_2")


def age_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return nudges.age_profiles(current_profiles(spark, root))


def interactions(spark: SparkSession, root: str) -> DataFrame:
    return nudges.normalise_interactions(read_table(spark, root, "nudge_interactions"))


def ingest_interactions_job(spark: SparkSession, root: str) -> DataFrame:
    """The normalised, repeat-free interaction log, stored."""
    path = f"{new_run_dir(spark, 'ingest_interactions')}/interactions"
    log = read_table(spark, root, "nudge_interactions")
    return ingest.ingest_interactions(spark, log, path)


def ingest_rewards_job(spark: SparkSession, root: str) -> DataFrame:
    """The repeat-free reward log, stored."""
    path = f"{new_run_dir(spark, 'ingest_rewards')}/rewards"
    log = read_table(spark, root, "nudge_rewards")
    return ingest.ingest_rewards(spark, log, path)


def reward_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return nudges.reward_summary(nudges.distinct_rewards(read_table(spark, root, "nudge_rewards")))


def nudge_reward_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Which nudges earn rewards: rewards within a day of a nudge, per nudge type and user response."""
    return nudge_rewards(interactions(spark, root), nudges.distinct_rewards(read_table(spark, root, "nudge_rewards")))


def nudge_effect_job(spark: SparkSession, root: str) -> DataFrame:
    """Do nudges work? Flagged windows in the day before and after nudges, per nudge type and user response."""
    plan = window_plan(spark, root, "nudge_effect")
    path = f"{plan.materialize_to}/spans"
    plan.spans().write.parquet(path)
    return nudge_effect(interactions(spark, root), spark.read.parquet(path))


def nudge_fatigue_job(spark: SparkSession, root: str) -> DataFrame:
    """Do users tire of nudges? Acceptance by how many they had been shown in the day before."""
    return nudge_fatigue(interactions(spark, root))


def cohort_nudge_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return nudges.cohort_nudge_rates(interactions(spark, root), age_profile_job(spark, root))


def select_nudges_job(spark: SparkSession, root: str) -> DataFrame:
    return nudges.select_nudges(interactions(spark, root), age_profile_job(spark, root))


def plan_nudges_job(spark: SparkSession, root: str) -> DataFrame:
    """When, with which nudge and over which channel to reach each user who scrolls compulsively."""
    stretches = window_plan(spark, root, "plan_nudges").stretches()
    ranked = select_nudges_job(spark, root)
    return plan_nudges(stretches, current_profiles(spark, root), age_profile_job(spark, root), ranked)


def cohort_label_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of compulsive-looking windows per age cohort."""
    summary = user_summary(window_plan(spark, root, "cohort_label_rates").windows)
    return nudges.cohort_label_rates(summary, age_profile_job(spark, root))
