"""Record layouts of the engine: field names, JSON names and Spark types.

Every record type is described once here, as an ordered list of
``(json_name, column_name, spark_type)``.  Decoders, encoders and the flat
output tables are all generated from these lists, so a field is added in one
place only.
"""

from __future__ import annotations

LONG = "bigint"
DOUBLE = "double"
STRING = "string"
BOOLEAN = "boolean"
INT = "int"

# Payment row of the payments table, as carried in change envelopes.
PAYMENT_FIELDS: list[tuple[str, str, str]] = [
    ("id", "id", LONG),
    ("billId", "bill_id", LONG),
    ("userId", "user_id", LONG),
    ("insertionTime", "insertion_time", LONG),
    ("receiverId", "receiver_id", LONG),
    ("amount", "amount", DOUBLE),
    ("taxAmount", "tax_amount", DOUBLE),
    ("type", "type", STRING),
    ("status", "status", STRING),
    ("amountCurrency", "amount_currency", STRING),
    ("taxAmountCurrency", "tax_amount_currency", STRING),
    ("isFirst", "is_first", BOOLEAN),
]

# User row of the users table.  ``inserted`` and ``isSpecial`` are primitives
# in the producer's model: a missing or null value reads as 0 / false.
USER_FIELDS: list[tuple[str, str, str]] = [
    ("id", "user_id", STRING),
    ("inserted", "inserted", LONG),
    ("isSpecial", "is_special", BOOLEAN),
    ("mail", "mail", STRING),
]
USER_DEFAULTS = {"inserted": 0, "isSpecial": False}

# Marketing campaign record (sent without an envelope).
CAMPAIGN_FIELDS: list[tuple[str, str, str]] = [
    ("id", "campaign_id", LONG),
    ("lastChangeTimeInstance", "version", LONG),
    ("from", "from_ts", LONG),
    ("to", "to_ts", LONG),
    ("type", "type", STRING),
    ("calculationBase", "calculation_base", STRING),
    ("calculationType", "calculation_type", STRING),
]

# Bill header; its payment list is PAYMENT_FIELDS.  Missing state and
# initiator read as 0.
BILL_FIELDS: list[tuple[str, str, str]] = [
    ("state", "state", INT),
    ("initiatorId", "initiator_id", LONG),
    ("type", "bill_type", STRING),
]
BILL_DEFAULTS = {"state": 0, "initiatorId": 0}

# Reward emitted by reward rules.
REWARD_FIELDS: list[tuple[str, str, str]] = [
    ("userId", "reward_user_id", STRING),
    ("userEmail", "reward_email", STRING),
    ("currency", "currency", STRING),
    ("amount", "amount", DOUBLE),
]

# Bill states.
STATE_NONE = 0  # no opening payment seen yet
STATE_OPEN = 2
STATE_COMPLETED = 3
COMPLETED_STATUS = "completed"  # the only status text that completes a bill


# Raw message layout shared by every feed.
FEED_DDL = (
    "seq bigint, key string, value string, topic_partition int, "
    "topic_offset bigint, msg_ts timestamp"
)

PAYMENT_FEEDS = ("payment_feed", "legacy_payment_feed")
USER_FEED = "user_feed"
CAMPAIGN_FEED = "campaign_feed"
REWARDABLE_FEED = "rewardable_feed"
ALL_FEEDS = PAYMENT_FEEDS + (USER_FEED, CAMPAIGN_FEED, REWARDABLE_FEED)
