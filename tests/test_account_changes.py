"""Account changes against a replay of one request after the other (all accounts are made up)."""

import random

from opsledger import schemas
from opsledger.plans.accounts import change_accounts


def _replay(accounts, requests):
    table, refused, void = {a[0]: a[1:] for a in accounts}, set(), set()
    for number, account, *values in requests:
        if account not in table:
            void.add(number)
        elif values[2] is None:
            del table[account]
        elif values[0] is not None and any(a != account and row[0] == values[0] for a, row in table.items()):
            refused.add(number)
        else:
            table[account] = tuple(values)
    return {(a, *row) for a, row in table.items()}, refused, void


def test_changes_equal_a_replay(spark):
    draw = random.Random(3)
    accounts = [(i, f"u{i}" if i % 5 else None, "#", "Admin") for i in range(12)]
    requests = [(n, draw.choice([None, *range(13)]), draw.choice([None, "U1", *(f"u{i}" for i in range(14))]), str(n),
                 draw.choice([None] + ["Admin"] * 12)) for n in range(150)]
    table, refused, void = change_accounts(
        spark.createDataFrame(accounts, schemas.ACCOUNTS),
        spark.createDataFrame(requests, "request_id long, id long, username string, password_hash string, role string"))
    want = _replay(accounts, requests)
    assert ({tuple(r) for r in table.collect()}, {r[0] for r in refused.collect()}, {r[0] for r in void.collect()}) == want
    assert want[0] and want[1] and want[2]
