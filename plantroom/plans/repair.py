"""Merge repaired messages from an entity's quarantine into its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from plantroom.lake.layouts import BATCH_ID
from plantroom.operators.changes import SOURCE_ORDER, VERSION
from plantroom.operators.quality import get_valid_rows, get_rejected_rows
from plantroom.operators.repair import repair_messages
from plantroom.operators.rows import get_latest_per_key, union_all
from plantroom.plans.current import SilverTables
from plantroom.runtime.scratch import materialize

_POSITION_COLUMNS = ["msg_partition", "msg_offset"]


def repair_quarantine(tables: SilverTables) -> DataFrame:
    """Apply repairable messages and return each quarantined message with its ``outcome``.

    The outcome is ``applied``, ``superseded`` (by a newer change) or ``unrepaired`` (the entity's
    fields are null). The quarantine table is not modified, so the repair is idempotent.
    """
    if tables.rule is not SOURCE_ORDER:
        raise ValueError("only tables in source order keep the text of their rejects")
    quarantined_df = (
        tables.quarantine.read().drop(BATCH_ID).dropDuplicates(_POSITION_COLUMNS)
    )
    validated_df = materialize(repair_messages(quarantined_df, tables.entity))
    repaired_df = get_valid_rows(validated_df)
    key = tables.silver.key
    latest_df = materialize(get_latest_per_key(repaired_df, [key], [VERSION]))
    tables.apply_changes(latest_df)

    current_versions_df = tables.silver.versions_of(latest_df).withColumn(
        "outcome", lit("applied")
    )
    outcomes_df = repaired_df.join(current_versions_df, [key, VERSION], "left").fillna(
        {"outcome": "superseded"}
    )
    position_columns = (f"{VERSION}.{name}" for name in _POSITION_COLUMNS)
    return union_all(
        [
            outcomes_df.select(*position_columns, "outcome", *tables.entity.columns),
            get_rejected_rows(validated_df).select(
                *_POSITION_COLUMNS, lit("unrepaired").alias("outcome")
            ),
        ]
    )
