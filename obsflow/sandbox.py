"""Temporary warehouses for running jobs on a directory of input tables without modifying it."""

from obsflow import catalog
from obsflow.sources.inputs import Inputs
from obsflow.sources.schemas import SCHEMAS
from obsflow.storage.spec import TableSpec
from obsflow.storage.warehouse import Warehouse

# The warehouse tables that can be seeded, mapped to the input tables that seed them.
SEED_TABLES = {catalog.RAW: "raw_observations", catalog.HISTORY: "city_stats_history"}


def create_sandbox(inputs: Inputs, *specs: TableSpec) -> Warehouse:
    """Create a scratch warehouse with the given tables seeded from the inputs."""
    warehouse = Warehouse.scratch(inputs.spark)
    for spec in specs:
        table_name = SEED_TABLES[spec]
        warehouse.open(spec).adopt(inputs.path(table_name), SCHEMAS[table_name])
    return warehouse
