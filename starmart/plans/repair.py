"""Repairing a stored mart in one step that readers see as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.repair import KEYED_DIMENSIONS, judged_facts, merged_dimension
from starmart.plans.mart import MartStore

# Facts that repairs took out of the mart, with the reason as ``outcome``.
SET_ASIDE = "_set_aside"


def repair(store: MartStore) -> DataFrame:
    """Merge repeated dimension rows of ``store`` and take invalid and repeated facts out of it.

    Returns every fact as it was found, with merged ids and its outcome. The repaired tables become
    visible together, at the commit; until then, and if the repair stops, the mart stays as it was.
    Files that loaded before stay recorded, and ids are never used again.
    """
    load, attempt = store.begin()
    mart, tops = store.mart(), store.max_ids()
    judged = store.write("_judged_facts", load, attempt, judged_facts(mart))
    origins = store.facts_with_origin().where("source_file is not null").groupBy("fact_id").agg(
        F.min(F.struct("source_file", "line_no")).alias("line"))
    kept = judged.where("outcome = 'kept'").drop("outcome").join(origins, "fact_id", "left")
    store.write("fact_hiring", load, attempt, kept.select("*", "line.*").drop("line"))
    aside = judged.where("outcome != 'kept'")
    store.write(SET_ASIDE, load, attempt, aside)
    store.write("dim_date", load, attempt, mart["dim_date"])
    for name, key, label in KEYED_DIMENSIONS:
        store.write(name, load, attempt, merged_dimension(mart[name], key, label))
    ledger = store.file_ledger()
    if ledger is not None:
        store.write("_files", load, attempt, ledger)
    store.commit(load, attempt, "repair", judged.where(F.col("outcome") == "kept").count(), max_ids=tops)
    return judged
