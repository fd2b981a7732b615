"""Tests for the shuffle volume of jobs that save and update the sales history."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pytest

from storecast import runtime
from storecast.models import family
from storecast.operators import cleaning, series
from storecast.operators.panel import build_daily_panel
from storecast.plans import preparation
from storecast.queries.chain import RetailChain
from storecast.sources.workspace import Workspace
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def chain(spark, planted):
    """Return the synthetic chain in a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return RetailChain(session, planted.folder)


def count_shuffled_rows(spark, job, *args) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job(*args).toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )


@pytest.mark.parametrize("bytes_per_task", [runtime.FILE_BYTES_PER_TASK, 2000])
def test_saving_features_shuffles_history_once(
    chain, tmp_path, monkeypatch, bytes_per_task
):
    monkeypatch.setattr(runtime, "FILE_BYTES_PER_TASK", bytes_per_task)
    raw_df = chain.read("store_days")
    workspace = Workspace(chain.spark, str(tmp_path))
    n_rows = count_shuffled_rows(
        chain.spark,
        preparation.save_features,
        raw_df,
        chain.read("store_meta"),
        workspace,
    )
    assert n_rows == pytest.approx(raw_df.count(), rel=0.2)


def test_caching_training_history_shuffles_it_once(chain):
    def cache_history():
        with chain.history() as history:
            return history.stores

    assert count_shuffled_rows(chain.spark, cache_history) == pytest.approx(
        chain.read("store_days").count(), rel=0.2
    )


def capture_training_panel(query, chain) -> tuple[list[str], pa.Table]:
    """Interrupt the query before training and return the training panel's input files and rows."""

    def interrupt(panel_df, *_):
        raise InterruptedError((panel_df.inputFiles(), panel_df.toArrow()))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        InterruptedError
    ) as exc_info:
        patch.setattr(family, "with_ready_flag", interrupt)
        query(chain.spark, chain.folder)
    return exc_info.value.args[0]


@pytest.mark.parametrize("limit", [0, 100, cleaning.BUSY_STORE_REPORTS])
def test_repartitioned_reports_give_same_panel_for_any_skew_threshold(
    awkward, monkeypatch, limit
):
    monkeypatch.setattr(cleaning, "BUSY_STORE_REPORTS", limit)
    repartitioned_df = cleaning.repartition_by_series(awkward.read("store_days"))
    assert_same_rows(
        build_daily_panel(cleaning.clean_reports(repartitioned_df)).toArrow(),
        awkward.panel().toArrow(),
    )
    assert limit or repartitioned_df.count() == awkward.reports().count()


@pytest.mark.parametrize("limit", [0, series.MAX_BITMAP_BYTES])
@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_bitmap_day_filter_matches_join(chain, monkeypatch, how, limit):
    monkeypatch.setattr(series, "MAX_BITMAP_BYTES", limit)
    columns = (
        "id",
        "nullif(pmod(id, 4), 3) as store_id",
        "date_from_unix_date(int(nullif(id div 4, 5))) as sale_date",
    )
    df = chain.spark.range(-800, 800).selectExpr(*columns)
    days_df = df.filter("id % 5 < 2 and store_id is distinct from 2")
    expected_df = df.join(days_df, ["store_id", "sale_date"], how).select(*df.columns)
    assert (
        series.filter_by_days(df, days_df.union(days_df), how).orderBy("id").collect()
        == expected_df.orderBy("id").collect()
    )
