"""Plan checks: no Python evaluation anywhere, and per-customer work never ordered in one
unpartitioned window."""

import contextlib
import io
import re

import pytest

from tillpoint.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")
# A window specification starts with its partition keys; an unpartitioned one starts with an
# ordering (ASC/DESC) or directly with its frame.
UNPARTITIONED_WINDOW = re.compile(
    r"windowspecdefinition\((specifiedwindowframe|[^,()]+ (ASC|DESC))")

JOBS = sorted(n[:-4] for n in dir(jobs) if n.endswith("_job") and n not in (
    "retail_etl_load_job",))
PER_CUSTOMER = ["customer_repeat_intervals", "customer_monthly_running_revenue",
                "customer_segment_history", "customer_rfm_scores", "cohort_retention",
                "customers_never_delivered", "first_vs_repeat_revenue", "dim_customers",
                "fact_transactions"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", [n for n in JOBS if n not in (
    "rating_prediction", "loyalty_prediction", "customer_kmeans_segments")])
def test_no_python_evaluation(spark, folder, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", PER_CUSTOMER)
def test_no_unpartitioned_window_over_customers(spark, folder, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, folder))
    assert not UNPARTITIONED_WINDOW.search(plan), plan


def test_star_build_windows_are_bounded(spark, folder):
    """Building geography, customers and the fact orders no rows in one window except the
    per-block size table of the dense numbering (one row per block of positions)."""
    from tillpoint.plans import star
    clean = jobs.clean_from_folder(spark, folder)
    geo = star.dim_geography(clean)
    log = star.dim_logistics(clean)
    prod = star.dim_products(clean)
    for df in (geo, star.dim_customers(clean), star.fact_transactions(clean, geo, log, prod)):
        plan = _plan(df)
        for line in plan.splitlines():
            if UNPARTITIONED_WINDOW.search(line) and "Window [" in line:
                assert "__block" in line or "__price_rank" in line or "AS __n#" in line, line
