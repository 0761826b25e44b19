"""Jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from perkflow import schemas as S
from perkflow.plans import billing, feeds, lookups, rewarding, source_audits

CASES = [
    ("redelivered_messages", feeds.redelivered_messages, feeds.REDELIVERED_MESSAGES_SQL),
    ("dedupe_landing_copies", feeds.dedupe_landing_copies, feeds.DEDUPE_LANDING_COPIES_SQL),
    ("replay_order", feeds.replay_order, feeds.REPLAY_ORDER_SQL),
    ("late_messages", feeds.late_messages, feeds.LATE_MESSAGES_SQL),
    ("stream_to_table", lookups.stream_to_table_batch, lookups.STREAM_TO_TABLE_SQL),
    ("latest_users", lookups.latest_users, lookups.LATEST_USERS_SQL),
    ("user_history", lookups.user_history, lookups.USER_HISTORY_SQL),
    ("latest_campaigns", lookups.latest_campaigns, lookups.LATEST_CAMPAIGNS_SQL),
    ("campaign_history", lookups.campaign_history, lookups.CAMPAIGN_HISTORY_SQL),
    ("campaign_validity", lookups.campaign_validity, lookups.CAMPAIGN_VALIDITY_SQL),
    ("decode_payment_changes", feeds.decode_payment_changes, feeds.DECODE_PAYMENT_CHANGES_SQL),
    ("patch_images", billing.patch_images, billing.PATCH_IMAGES_SQL),
    ("bill_status", billing.bill_status, billing.BILL_STATUS_SQL),
    ("rejected_fold_rows", billing.rejected_fold_rows, billing.REJECTED_FOLD_ROWS_SQL),
    ("merge_sources", billing.merge_sources, billing.MERGE_SOURCES_SQL),
    ("rekey_by_actor", billing.rekey_by_actor, billing.REKEY_BY_ACTOR_SQL),
    ("join_actors", rewarding.join_actors, rewarding.JOIN_ACTORS_SQL),
    ("rewards_batch", rewarding.rewards_batch, rewarding.REWARDS_BATCH_SQL),
    ("join_campaigns", rewarding.join_campaigns, rewarding.JOIN_CAMPAIGNS_SQL),
    ("bill_history", billing.bill_history, billing.BILL_HISTORY_SQL),
    ("bills", billing.bills, billing.BILLS_SQL),
    ("hot_bill_keys", billing.hot_bill_keys, billing.HOT_BILL_KEYS_SQL),
    ("hot_actor_keys", billing.hot_actor_keys, billing.HOT_ACTOR_KEYS_SQL),
    ("reopened_bills", billing.reopened_bills, billing.REOPENED_BILLS_SQL),
    ("duplicate_payment_entries", billing.duplicate_payment_entries, billing.DUPLICATE_PAYMENT_ENTRIES_SQL),
    ("null_bill_key_changes", billing.null_bill_key_changes, billing.NULL_BILL_KEY_CHANGES_SQL),
    ("after_image", lookups.after_image, lookups.AFTER_IMAGE_SQL),
    ("user_validity", lookups.user_validity, lookups.USER_VALIDITY_SQL),
    ("late_payment_events", billing.late_payment_events, billing.LATE_PAYMENT_EVENTS_SQL),
    ("join_campaigns_literal", rewarding.join_campaigns_literal, rewarding.JOIN_CAMPAIGNS_LITERAL_SQL),
    ("unjoined_bill_updates", rewarding.unjoined_bill_updates, rewarding.UNJOINED_BILL_UPDATES_SQL),
    ("unmatched_campaign_actions", rewarding.unmatched_campaign_actions, rewarding.UNMATCHED_CAMPAIGN_ACTIONS_SQL),
    ("rewards_per_campaign", rewarding.rewards_per_campaign, rewarding.REWARDS_PER_CAMPAIGN_SQL),
    ("stale_changes", lookups.stale_changes, lookups.STALE_CHANGES_SQL),
    ("version_ties", lookups.version_ties, lookups.VERSION_TIES_SQL),
    ("stage_counts", rewarding.stage_counts, rewarding.STAGE_COUNTS_SQL),
    ("payment_rewards", rewarding.payment_rewards, rewarding.PAYMENT_REWARDS_SQL),
    ("key_by", lookups.key_by, lookups.KEY_BY_SQL),
    ("lost_changes", source_audits.lost_changes, source_audits.LOST_CHANGES_SQL),
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "timestamp"):
        return round(v.timestamp(), 6)
    return v


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_job_equals_reference_sql(spark, data_root, name, job, sql, sf):
    import os

    base = f"{data_root}/{sf}" if sf != "odd" else os.path.join(os.path.dirname(data_root), "odd")
    if not os.path.isdir(base):
        base = f"{data_root}/odd"
    if not os.path.isdir(base):
        pytest.skip("no odd tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in S.ALL_FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    want = sorted(tuple(_norm(v) for v in r) for r in rel.fetchall())
    got = sorted(tuple(_norm(v) for v in r) for r in job(spark, base).select(*cols).collect())
    assert got == want
