"""Run the batch load, CDC consumer, CDC load and fraud rules against a shared warehouse.

Each table is written by exactly one stage, so stages can be rerun in any order. The fact table
contains both batch and streamed transactions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.dimensions import Dimensions
from tellerlake.fraud.rules import DEFAULT_RULES, Rule
from tellerlake.operators.lookup import sparse_lookup_join
from tellerlake.operators.rows import union_all
from tellerlake.operators.skew import materialize_if_large
from tellerlake.plans.batch_load import copy_source
from tellerlake.plans.change_load import apply_landed_events
from tellerlake.plans.fact import rebuild_fact
from tellerlake.plans.layers import build_models
from tellerlake.plans.transactions import unify_transactions
from tellerlake.schemas import TRANSACTION
from tellerlake.sources import Source
from tellerlake.streaming.loads import landing_stream
from tellerlake.warehouse import Warehouse, tables
from tellerlake.warehouse.table import Table

STAGES = ("copy", "land", "change", "detect")


def run_stages(
    warehouse: Warehouse,
    source: Source,
    open_stream: Callable[[], DataFrame],
    stages: Sequence[str] = STAGES,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> None:
    """Run the given stages in order. A stage with a missing input fails before writing.

    Args:
        open_stream: Returns the CDC message stream. Called only by the ``land`` stage.
    """
    stage_runners = {
        "copy": partial(copy_source, warehouse, source),
        "land": lambda: landing_stream(warehouse, open_stream()).catch_up(),
        "change": partial(rebuild_unified_fact, warehouse),
        "detect": partial(build_models, warehouse, ("cdm", "dm"), rules),
    }
    if unknown_stages := set(stages) - set(stage_runners):
        raise ValueError(f"No such stage: {', '.join(sorted(unknown_stages))}")
    for stage in stages:
        stage_runners[stage]()


def rebuild_unified_fact(warehouse: Warehouse) -> Table:
    """Apply landed CDC events, then rebuild the fact table from batch and streamed transactions."""
    warehouse.require(tables.RAW[TRANSACTION])
    dimensions = Dimensions.stored_in(warehouse)
    cdc_df = apply_landed_events(warehouse).read().select(*TRANSACTION.columns)
    unified_df = unify_transactions(warehouse[tables.RAW[TRANSACTION]].read(), cdc_df)
    return rebuild_fact(warehouse, unified_df, dimensions, streamed=True)


def fact_with_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the fact table with ``fraud_types``: alerts starting at each transaction, or null."""
    alerts = union_all(warehouse[layout].read() for layout in tables.ALERTS.values())
    fraud_types = F.array_join(F.sort_array(F.collect_set("fraud_type")), ",").alias(
        "fraud_types"
    )
    flagged_df = materialize_if_large(
        alerts.groupBy(F.col("fraud_txn_id").alias("txn_id")).agg(fraud_types)
    )
    return sparse_lookup_join(
        warehouse[tables.FACT].read(), flagged_df, "txn_id", spread_by="txn_id"
    )
