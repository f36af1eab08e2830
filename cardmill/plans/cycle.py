"""The sync cycle over all shops: extract, append, move watermarks, compact, award tiers.

One cycle is one batch job for the whole chain. Its state - ledger, registry and
tiers - lives in versions committed together: a cycle reads the last committed
state, writes the new ledger (Parquet with a folder per shop), then the registry,
then the tiers, each to a fresh place, and commits the three at the end. A cycle
stopped after any write leaves the committed state untouched, so running it again with the same as_of starts
from the same inputs, takes over what was extracted and produces exactly the uninterrupted result; a complete
second run with the same as_of finds no new events and changes no balance.

Steps, for shops with status > 0 and an extractor (source type 1 or 2):

1. Never-snapshotted shops get a full extract of events up to as_of, which
   replaces all their ledger entries; other shops get a delta of events in
   (last_sync, as_of] when one is due, cheque sums truncated. New entries are
   stamped as_of.
2. Planned shops become ready; shops that wrote rows move last_sync to as_of,
   and full extracts also the snapshot time.
3. On that registry, shops due for compaction have their entries up to
   last_sync summed per card and stamped last_sync, which becomes both
   watermarks.
4. Tiers are awarded from the complete new ledger's balances. The cycle keeps a
   balance per card next to the ledger and moves it by the new entries and the
   entries that full extracts replaced, so it never re-aggregates the ledger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmill import rules
from cardmill.functions import as_ntz
from cardmill.operators.cheques import CHEQUE_ROWS_SQL
from cardmill.operators.compaction import compact_entries, compaction_targets
from cardmill.operators.extracts import (
    FULL,
    apply_extract_outcomes,
    counted_history,
    entries_from_history,
    extract_entries,
    extract_plan,
    planned_spend,
)
from cardmill.operators.ledger import card_balances, shop_card_balances
from cardmill.operators.receipts import RECEIPT_ROWS_SQL
from cardmill.operators.registry import apply_sync_outcomes, bounded_broadcast, for_shops, shops_in_play
from cardmill.operators.tiers import balance_periods, moved_balances, qualifying_balances, upsert_tiers
from cardmill.plans.maintenance import RunHalted
from cardmill.schemas import BALANCE, SYNC_OUTCOMES
from cardmill.session import new_run_dir
from cardmill.sources.registry import read_shops
from cardmill.sources.store import CommitLog, write_by_shop
from cardmill.sources.tables import read_cheque_tables, read_path, read_receipt_tables, read_table, table_path

AS_OF = rules.DEFAULT_AS_OF
STATE_TABLES = ("ledger", "shops", "tiers")
FAULT_STEPS = ("probe", "extract", "compaction")
BALANCES = T.StructType([T.StructField("card_id", T.StringType(), True),
                         T.StructField("balance", BALANCE, True)])


class SyncState:
    """Committed ledger, registry and tiers; the seed tables until the first commit.

    Each commit names a folder that holds them whole, so a reader needs nothing but Parquet.
    """

    def __init__(self, spark: SparkSession, root: str, seed_dir: str):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.extracts = CommitLog(spark, f"{root}/extracts")
        self.seed = {name: table_path(seed_dir, name) for name in STATE_TABLES}

    def current(self) -> dict[str, str]:
        folder = self.log.latest()[1]
        if folder is None:
            return dict(self.seed)
        return {name: f"{folder}/{name}" for name in (*STATE_TABLES, "balances", "outcomes")}

    def begin(self, as_of: datetime) -> str:
        return self.log.new_path(f"cycle-{as_of:%Y%m%dT%H%M%S}")

    def commit(self, as_of: datetime, folder: str) -> None:
        self.log.commit(f"cycle-{as_of:%Y%m%dT%H%M%S}", folder)

    def ledger(self, paths: dict[str, str] | None = None) -> DataFrame:
        return read_path(self.spark, (paths or self.current())["ledger"], "ledger")

    def shops(self, paths: dict[str, str] | None = None) -> DataFrame:
        return read_shops(self.spark, (paths or self.current())["shops"])

    def tiers(self, paths: dict[str, str] | None = None) -> DataFrame:
        return read_path(self.spark, (paths or self.current())["tiers"], "tiers")

    def outcomes(self, paths: dict[str, str] | None = None) -> DataFrame:
        """What the last committed cycle did or failed to do for each shop; none before it."""
        paths = paths or self.current()
        if "outcomes" not in paths:
            return self.spark.createDataFrame([], SYNC_OUTCOMES)
        return read_path(self.spark, paths["outcomes"], "sync_outcomes")

    def balances(self, paths: dict[str, str] | None = None) -> DataFrame:
        """Balance per card of the committed ledger; from the seed ledger before the first commit."""
        paths = paths or self.current()
        if "balances" not in paths:
            return card_balances(self.ledger(paths))
        return self.spark.read.schema(BALANCES).parquet(paths["balances"])


def run_sync_cycle(spark: SparkSession, state: SyncState, sources_dir: str, as_of: datetime,
                   halt_after: str | None = None, faults: DataFrame | None = None) -> str:
    """Run one cycle from the committed state and commit its result; returns its folder.

    `faults` (shop_id, step) names shops that cannot be reached ('probe') or whose extract
    or compaction fails; the others complete, and every shop's outcomes are logged.
    `halt_after` ('ledger', 'shops' or 'tiers') stops the run right after that
    write, before the commit, as a lost driver would.
    """
    # Registry-sized tables are small by construction; cached, their size checks and
    # broadcasts do not re-read their inputs.
    small: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        small.append(df.cache())
        return small[-1]

    try:
        return _run_cycle(spark, state, sources_dir, as_of, halt_after, faults, keep)
    finally:
        for df in small:
            df.unpersist()


def _logged(shop_ids: DataFrame, at: Column, event: str | Column) -> DataFrame:
    return shop_ids.select("shop_id", (F.lit(event) if isinstance(event, str) else event).alias("event"), at.alias("at"))


def _completed(in_play: DataFrame, plan: DataFrame, counts: DataFrame, targets: DataFrame, busy: DataFrame, as_of: datetime) -> DataFrame:
    """Outcomes of the extracts and compactions that a cycle completed, and of shops in play that were not busy."""
    wrote = F.when(F.coalesce("rows", F.lit(0)) == 0, "no_rows").when(F.col("step") == FULL, "full_written").otherwise("delta_written")
    return (_logged(plan.join(counts, "shop_id", "left"), as_ntz(as_of), wrote)
            .unionAll(_logged(targets, F.col("stamp"), "compacted"))
            .unionAll(_logged(in_play.join(busy, "shop_id", "left_anti"), as_ntz(as_of), "nothing_due")))


def _run_cycle(spark: SparkSession, state: SyncState, sources_dir: str, as_of: datetime, halt_after: str | None,
               faults: DataFrame | None, keep: Callable[[DataFrame], DataFrame]) -> str:
    paths = state.current()
    tiers = state.tiers(paths)
    shops = keep(state.shops(paths))
    ledger = state.ledger(paths)
    out = state.begin(as_of)
    written: dict[str, str] = {}

    def halt(step: str) -> None:
        if halt_after == step:
            raise RunHalted(step, written)

    def faulty(step: str) -> DataFrame:
        if faults is None:
            return shops.select("shop_id").limit(0)
        return keep(faults.filter(F.col("step") == step).select("shop_id").distinct())

    unreachable, extract_fails, compaction_fails = (faulty(step) for step in FAULT_STEPS)
    in_play = shops_in_play(shops).select("shop_id")

    # 1. The extracted entries are written once, as the registry, the balances and the
    #    ledger all need them.
    due = keep(extract_plan(shops, as_of).join(unreachable, "shop_id", "left_anti"))
    plan = keep(due.join(extract_fails, "shop_id", "left_anti"))
    #    A stopped cycle's extract serves its rerun, unless faults may have kept shops out of it.
    extract = f"{as_of:%Y%m%dT%H%M%S} after {paths['ledger']}"
    reusable = faults is None
    extracted_to = state.extracts.find(extract) if reusable else None
    if extracted_to is None:
        extracted_to = f"{out}/entries"
        extracted_entries = extract_entries(
            read_receipt_tables(spark, sources_dir), read_cheque_tables(spark, sources_dir),
            plan, as_of, closed="right", bound_full=True, truncate_deltas=True)
        extracted_entries.write.mode("errorifexists").parquet(extracted_to)
        if reusable:
            state.extracts.commit(extract, extracted_to, version=0)
    entries = read_path(spark, extracted_to, "ledger")
    counts = keep(entries.groupBy("shop_id").agg(F.count(F.lit(1)).alias("rows")))
    replaced = keep(plan.filter(F.col("step") == FULL).select("shop_id"))

    # Balances move by the new entries and by the old entries the full extracts replace.
    balances = moved_balances(state.balances(paths), entries, for_shops(ledger, replaced))

    # 2. Registry after the extracts; 3. compaction on that registry.
    extracted = keep(apply_extract_outcomes(shops, plan, counts, as_of))
    failed = due.join(extract_fails, "shop_id", "left_semi").select("shop_id")
    to_compact = keep(compaction_targets(extracted, as_of, offset_seconds=0)
                      .join(unreachable, "shop_id", "left_anti").join(failed, "shop_id", "left_anti"))
    targets = keep(to_compact.join(compaction_fails, "shop_id", "left_anti"))
    remaining = ledger.join(bounded_broadcast(replaced), "shop_id", "left_anti").select(*ledger.columns)
    new_ledger = compact_entries(remaining.unionByName(entries), targets)

    busy = due.select("shop_id").unionAll(to_compact.select("shop_id")).unionAll(unreachable)
    outcomes = keep(reduce(DataFrame.unionAll, (
        _logged(in_play.join(unreachable, "shop_id", "left_semi"), as_ntz(as_of), "unreachable"),
        _logged(failed.unionAll(to_compact.join(compaction_fails, "shop_id", "left_semi").select("shop_id")), as_ntz(as_of), "step_failed"),
        _completed(in_play, plan, counts, targets, busy, as_of))))

    written["ledger"] = f"{out}/ledger"
    write_by_shop(new_ledger, written["ledger"])
    balances.write.mode("errorifexists").parquet(f"{out}/balances")
    outcomes.coalesce(1).write.mode("errorifexists").parquet(f"{out}/outcomes")
    halt("ledger")
    written["shops"] = f"{out}/shops"
    apply_sync_outcomes(shops, outcomes).coalesce(1).write.mode("errorifexists").parquet(written["shops"])
    halt("shops")
    # 4. Tiers from the complete new ledger's balances, as written.
    written["tiers"] = f"{out}/tiers"
    awarded = qualifying_balances(spark.read.schema(BALANCES).parquet(f"{out}/balances"), as_of)
    upsert_tiers(tiers, awarded).write.mode("errorifexists").parquet(written["tiers"])
    halt("tiers")
    state.commit(as_of, out)
    return out


def run_sync_cycles(spark: SparkSession, state: SyncState, sources_dir: str, days: Sequence[datetime]) -> str:
    """Run a cycle for each of some ascending times and commit the state that the last one leaves; returns its folder.

    The cycles' decisions follow from the registry and from which shops have spend to extract, so
    they are taken one cycle after the other on registry-sized tables; each cycle's outcomes and
    registry are written. Ledger, balances and tiers are then moved by all cycles in one pass:

    * Every event falls into one extract at most, so one join finds the entries of all cycles.
    * Never-snapshotted shops are all due in the first cycle, which replaces their old entries.
    * A shop's high-water mark never falls, so its last compaction covers the ones before.
    * A card's tier carries the last cycle at which its balance qualified.
    """
    paths = state.current()
    ledger = state.ledger(paths)
    out = state.begin(days[-1])
    folders = [f"{out}/{day:%Y%m%dT%H%M%S}" for day in days[:-1]] + [out]
    shops = state.shops(paths).coalesce(1)
    counted_history(read_receipt_tables(spark, sources_dir), read_cheque_tables(spark, sources_dir), shops, days).write.parquet(f"{out}/history")
    history = spark.read.parquet(f"{out}/history")
    active = history.select("source_type", "shop_id", "at").distinct().coalesce(1).cache()

    # 1. to 3. What each cycle extracts and compacts, and the registry after it.
    plans = []
    for day, folder in zip(days, folders):
        plan = extract_plan(shops, day).withColumn("batch_ts", as_ntz(day))
        plans.append(plan)
        counts = planned_spend(active, plan).groupBy("shop_id").agg(F.count(F.lit(1)).alias("rows")).coalesce(1).cache()
        targets = compaction_targets(apply_extract_outcomes(shops, plan, counts, day), day, offset_seconds=0).coalesce(1).cache()
        busy = plan.select("shop_id").unionAll(targets.select("shop_id"))
        _completed(shops_in_play(shops), plan, counts, targets, busy, day).coalesce(1).write.parquet(f"{folder}/outcomes")
        outcomes = read_path(spark, f"{folder}/outcomes", "sync_outcomes").coalesce(1)
        apply_sync_outcomes(shops, outcomes).coalesce(1).write.parquet(f"{folder}/shops")
        counts.unpersist()
        targets.unpersist()
        shops = read_shops(spark, f"{folder}/shops", check_schema=False).coalesce(1)
    active.unpersist()

    planned = reduce(DataFrame.unionAll, plans).coalesce(1).cache()
    entries_from_history(history, planned).write.parquet(f"{out}/entries")
    entries = read_path(spark, f"{out}/entries", "ledger")
    replaced = planned.filter(F.col("step") == FULL).select("shop_id").distinct()
    compacted = (spark.read.schema(SYNC_OUTCOMES).parquet(*[f"{folder}/outcomes" for folder in folders])
                 .filter(F.col("event") == "compacted").groupBy("shop_id").agg(F.max("at").alias("high_water"))
                 .withColumn("stamp", F.col("high_water")))
    remaining = ledger.join(bounded_broadcast(replaced), "shop_id", "left_anti").select(*ledger.columns)
    write_by_shop(compact_entries(remaining.unionByName(entries), compacted), f"{out}/ledger")

    # 4. Tiers from every balance that a card had after a cycle.
    first = F.col("batch_ts") == as_ntz(days[0])
    opening = moved_balances(state.balances(paths), entries.filter(first), for_shops(ledger, replaced))
    balance_periods(opening, entries.filter(~first), days).write.parquet(f"{out}/balance_periods")
    planned.unpersist()
    periods = spark.read.parquet(f"{out}/balance_periods")
    periods.filter(F.col("until") == as_ntz(days[-1])).select("card_id", "balance").write.parquet(f"{out}/balances")
    awarded = (qualifying_balances(periods, F.col("until")).groupBy("card_id", "percent")
               .agg(F.max("updated_at").alias("updated_at")))
    upsert_tiers(state.tiers(paths), awarded).write.parquet(f"{out}/tiers")
    state.commit(days[-1], out)
    return out


def _one_cycle(spark: SparkSession, tables_dir: str, as_of: datetime, faults: DataFrame | None = None) -> SyncState:
    state = SyncState(spark, new_run_dir(spark, "sync"), tables_dir)
    run_sync_cycle(spark, state, tables_dir, as_of, faults=faults)
    return state


def sync_cycle_outcomes(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The outcome log of one sync cycle in which the shops in cycle_faults fail."""
    return _one_cycle(spark, tables_dir, as_of, read_table(spark, tables_dir, "cycle_faults")).outcomes()


def sync_cycle_ledger(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The ledger after one sync cycle over all shops."""
    return _one_cycle(spark, tables_dir, as_of).ledger()


def sync_cycle_shops(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The registry after one sync cycle over all shops."""
    return _one_cycle(spark, tables_dir, as_of).shops()


def sync_cycle_tiers(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The tiers after one sync cycle over all shops."""
    return _one_cycle(spark, tables_dir, as_of).tiers()


def sync_cycle_restart(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """A cycle stopped after each of its writes in turn, rerun each time with the same as_of
    on what was left, then completed and repeated once more; returns the final ledger."""
    state = SyncState(spark, new_run_dir(spark, "sync-restart"), tables_dir)
    for step in STATE_TABLES:
        try:
            run_sync_cycle(spark, state, tables_dir, as_of, halt_after=step)
        except RunHalted:
            pass
    run_sync_cycle(spark, state, tables_dir, as_of)
    run_sync_cycle(spark, state, tables_dir, as_of)
    return state.ledger()


REPLAY_START = datetime(2026, 6, 1)
REPLAY_END = datetime(2026, 7, 1)


def replay_cycles(spark: SparkSession, tables_dir: str, start: datetime = REPLAY_START,
                  end: datetime = REPLAY_END) -> DataFrame:
    """Backfill: one cycle per day for as_of from start to end inclusive; final balances per shop and card."""
    state = SyncState(spark, new_run_dir(spark, "replay"), tables_dir)
    run_sync_cycles(spark, state, tables_dir, [start + timedelta(days=day) for day in range((end - start).days + 1)])
    return shop_card_balances(state.ledger())


# The same results stated in SQL for DuckDB over the raw tables, one constant per result.
_CYCLE_SQL = """
WITH s AS (
  SELECT shop_id, host, port, db_name, compact_every_days, delta_every_hours, source_type, status,
         NULLIF(last_total_sync, TIMESTAMP '0001-01-01 00:00:00') AS snap,
         NULLIF(last_sync, TIMESTAMP '0001-01-01 00:00:00') AS hw
  FROM shops
), plan AS (
  SELECT shop_id, source_type, hw,
         CASE WHEN snap IS NULL THEN 'full'
              WHEN hw IS NULL OR date_diff('second', hw, TIMESTAMP '2026-07-01 00:00:00')
                   >= delta_every_hours * 3600 THEN 'delta' END AS step
  FROM s WHERE status > 0 AND source_type IN (1, 2)
), r AS ({receipt_rows}), c AS ({cheque_rows}),
e_r AS (
  SELECT r.shop_id, r.card_id, SUM(r.value) AS amount
  FROM r JOIN plan p ON p.shop_id = r.shop_id AND p.source_type = 1
  WHERE p.step IS NOT NULL AND r.closed_at <= TIMESTAMP '2026-07-01 00:00:00'
    AND (p.step = 'full' OR p.hw IS NULL OR r.closed_at > p.hw)
  GROUP BY r.shop_id, r.card_id
), e_c AS (
  SELECT c.shop_id, c.card_id, CASE WHEN p.step = 'delta' THEN CAST(TRUNC(SUM(c.value)) AS DECIMAL(28, 5))
                                   ELSE CAST(SUM(c.value) AS DECIMAL(28, 5)) END AS amount
  FROM c JOIN plan p ON p.shop_id = c.shop_id AND p.source_type = 2
  WHERE p.step IS NOT NULL AND c.operated_at <= TIMESTAMP '2026-07-01 00:00:00'
    AND (p.step = 'full' OR p.hw IS NULL OR c.operated_at > p.hw)
  GROUP BY c.shop_id, c.percent, c.card_id, p.step
), entries AS (
  SELECT card_id, CAST(amount AS DECIMAL(28, 5)) AS amount, shop_id, TIMESTAMP '2026-07-01 00:00:00' AS batch_ts
  FROM e_r
  UNION ALL
  SELECT card_id, CAST(amount AS DECIMAL(28, 5)), shop_id, TIMESTAMP '2026-07-01 00:00:00' FROM e_c
), counts AS (
  SELECT shop_id, COUNT(*) AS n FROM entries GROUP BY shop_id
), s1 AS (
  SELECT s.shop_id, s.host, s.port, s.db_name, s.compact_every_days, s.delta_every_hours, s.source_type,
         CASE WHEN p.step IS NOT NULL THEN 1 ELSE s.status END AS status,
         CASE WHEN p.step IS NOT NULL AND COALESCE(k.n, 0) > 0 THEN TIMESTAMP '2026-07-01 00:00:00'
              ELSE s.hw END AS hw,
         CASE WHEN p.step = 'full' AND COALESCE(k.n, 0) > 0 THEN TIMESTAMP '2026-07-01 00:00:00'
              ELSE s.snap END AS snap
  FROM s LEFT JOIN plan p ON p.shop_id = s.shop_id AND p.step IS NOT NULL
         LEFT JOIN counts k ON k.shop_id = s.shop_id
), t AS (
  SELECT shop_id, hw FROM s1
  WHERE status > 0 AND source_type IN (1, 2) AND snap IS NOT NULL AND hw IS NOT NULL
    AND date_diff('second', snap, TIMESTAMP '2026-07-01 00:00:00') >= compact_every_days * 86400
), l1 AS (
  SELECT card_id, amount, shop_id, batch_ts FROM ledger
  WHERE shop_id NOT IN (SELECT shop_id FROM plan WHERE step = 'full')
  UNION ALL SELECT card_id, amount, shop_id, batch_ts FROM entries
), l2 AS (
  SELECT l1.card_id, l1.amount, l1.shop_id, l1.batch_ts
  FROM l1 LEFT JOIN t ON t.shop_id = l1.shop_id WHERE t.shop_id IS NULL OR l1.batch_ts > t.hw
  UNION ALL
  SELECT l1.card_id, CAST(SUM(l1.amount) AS DECIMAL(28, 5)), l1.shop_id, t.hw
  FROM l1 JOIN t ON t.shop_id = l1.shop_id WHERE l1.batch_ts <= t.hw
  GROUP BY l1.shop_id, l1.card_id, t.hw
), s2 AS (
  SELECT s1.shop_id, s1.host, s1.port, s1.db_name,
         CASE WHEN t.shop_id IS NULL THEN s1.snap ELSE t.hw END AS last_total_sync,
         CASE WHEN t.shop_id IS NULL THEN s1.hw ELSE t.hw END AS last_sync,
         s1.compact_every_days, s1.delta_every_hours, s1.source_type,
         CASE WHEN t.shop_id IS NULL THEN s1.status ELSE 1 END AS status
  FROM s1 LEFT JOIN t ON t.shop_id = s1.shop_id
), q AS (
  SELECT card_id FROM l2 WHERE card_id IS NOT NULL GROUP BY card_id HAVING SUM(amount) > 9999999
), tiers2 AS (
  SELECT card_id, percent, updated_at FROM tiers WHERE card_id NOT IN (SELECT card_id FROM q)
  UNION ALL SELECT card_id, 5, TIMESTAMP '2026-07-01 00:00:00' FROM q
)
"""


def _cycle_sql(final: str) -> str:
    return _CYCLE_SQL.format(receipt_rows=RECEIPT_ROWS_SQL, cheque_rows=CHEQUE_ROWS_SQL) + final


SYNC_CYCLE_LEDGER_SQL = _cycle_sql("SELECT card_id, amount, shop_id, batch_ts FROM l2")
SYNC_CYCLE_SHOPS_SQL = _cycle_sql(
    "SELECT shop_id, host, port, db_name, last_total_sync, last_sync, compact_every_days, delta_every_hours, "
    "source_type, status FROM s2")
SYNC_CYCLE_TIERS_SQL = _cycle_sql("SELECT card_id, percent, updated_at FROM tiers2")
