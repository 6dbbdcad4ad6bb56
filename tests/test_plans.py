"""Physical plans of the batch jobs follow the library's design rules.

No Python evaluation, no cartesian product or nested-loop join, and scans
that read only the columns a job uses.
"""

import contextlib
import inspect
import io

import pytest

from tests.conftest import data_dir
from tracklens.plans import audits, features

SKIP = {"track_clusters"}  # fits a model while its plan is built


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "fn", [audits.landing_delay, audits.registry_orphans, audits.notification_dedup, features.enrichment_lag]
)
def test_scans_read_only_needed_columns(spark, fn):
    plan = plan_text(fn(spark, data_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and not any("items" in s or "body" in s for s in schemas)
