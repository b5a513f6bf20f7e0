import pytest

from obsflow import catalog
from obsflow.cli import QUERIES
from obsflow.plans.transform import transform
from obsflow.reports import REPORTS
from obsflow.sandbox import create_sandbox
from tests.support.compare import assert_same_rows, values

QUANTILE_COLUMNS = ("p05", "p50", "p95")
# The query with this name loads the feed first, so it reflects a different warehouse state.
RECONCILIATION = "layer_reconciliation"


@pytest.fixture(scope="module")
def stored(odd):
    warehouse = create_sandbox(odd.inputs, catalog.RAW, catalog.HISTORY)
    transform(warehouse)
    return warehouse


@pytest.mark.parametrize("dataset", ["odd"], indirect=True)
@pytest.mark.parametrize(
    "query", [QUERIES[name] for name in REPORTS if name != RECONCILIATION]
)
def test_report_on_stored_tables_matches_query_on_inputs(stored, dataset, query):
    report_df = REPORTS[query.__name__](stored, dataset.inputs)
    assert_same_rows(report_df, dataset.run(query), ignoring=QUANTILE_COLUMNS)


def test_freshly_built_layers_reconcile(stored, odd):
    reconciliation_df = REPORTS[RECONCILIATION](stored, odd.inputs)
    assert set(values(reconciliation_df, "lagging_layer")) == {None}
