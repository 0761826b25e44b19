"""Accounts linked by shared mails, against a plain union-find."""

from __future__ import annotations

from pyspark.sql import functions as F

from perkflow import schemas as S
from perkflow.plans import lookups

from . import model as M
from .conftest import raw_rows
from .feedkit import user, write_feeds


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_mail = {}
    for k, mail in pairs:
        find(k)
        if mail is not None:
            by_mail.setdefault(mail.strip().casefold(), []).append(k)
    for ks in by_mail.values():
        for k in ks[1:]:
            a, b = find(ks[0]), find(k)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for k in parent:
        groups.setdefault(find(k), []).append(k)
    return {k: (min(g), len(g)) for g in groups.values() if len(g) > 1 for k in g}


def test_chain_links_three_accounts(spark):
    # Made-up accounts: 1 and 2 share a mail, 2 and 3 share another, 4 stands alone.
    rows = [user(1, "1", 1, "A@x "), user(2, "2", 1, "a@x"), user(3, "2", 2, "b@x"), user(4, "3", 1, " B@X"),
            user(5, "4", 1, "c@x"), user(6, "5", 1, None), user(7, "6", 1, None)]
    base = write_feeds(spark, {"user_feed": rows})
    got = {r["user_key"]: (r["group"], r["size"]) for r in lookups.shared_mail_accounts(spark, base).collect()}
    assert got == {"1": ("1", 3), "2": ("1", 3), "3": ("1", 3)}


def test_mails_match_by_case_folding(spark):
    """Every letter that has case, alone and before another letter, folds together with the same letters as in Python."""
    texts = [c + end for c in map(chr, [*range(0xD800), *range(0xE000, 0xFFFF)]) if c.casefold() != c or c in "ıßς" for end in ("", "x")]
    texts += [t.casefold() for t in texts]
    rows = spark.createDataFrame([(t,) for t in texts], "mail string").select("mail", lookups.mail_identity(F.col("mail")).alias("id")).collect()
    pairs = {(r.mail.casefold(), r.id) for r in rows}
    assert len(pairs) == len({p for p, _ in pairs}) == len({i for _, i in pairs})


def test_matches_union_find(spark, data_root):
    base = f"{data_root}/sf0.1"
    users = M.user_changes(raw_rows(base, S.USER_FEED))
    want = _union_find([(M.key_text(u["after"]["id"]), u["after"]["mail"]) for u in users])
    got = {r["user_key"]: (r["group"], r["size"]) for r in lookups.shared_mail_accounts(spark, base).collect()}
    assert got == want
