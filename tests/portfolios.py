"""Builders for small test portfolios. All accounts, payments and corrupted values are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from daybook.sources.schemas import SCHEMAS

START = datetime(2022, 1, 1)
DAYS = 900


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), schema=to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def day_to_datetime(days: float) -> datetime:
    return START + timedelta(days=days)


def _to_optional_str(value) -> str | None:
    return None if value is None else str(value)


def make_account(
    account_id,
    registered=START,
    price=1000,
    down_payment=100,
    included_days=0,
    rate=10,
    **extra_fields,
) -> dict:
    return {
        "account_id": account_id,
        "registration_date": _to_optional_str(registered),
        "unlock_price": _to_optional_str(price),
        "down_payment": _to_optional_str(down_payment),
        "down_payment_days_included": _to_optional_str(included_days),
        "daily_rate": _to_optional_str(rate),
        **extra_fields,
    }


def make_payment(
    account_id,
    paid_at,
    amount,
    down_payment=False,
    payment_id=1,
    received=None,
    **extra_fields,
) -> dict:
    return {
        "payment_id": payment_id,
        "account_id": account_id,
        "down_payment": _to_optional_str(down_payment),
        "payment_effective_date": _to_optional_str(paid_at),
        "amount": _to_optional_str(amount),
        "received_at": received
        or (paid_at if isinstance(paid_at, datetime) else START),
        **extra_fields,
    }


def make_write_off(account_id, status, changed_at, received=START) -> dict:
    return {
        "account_id": account_id,
        "write_off_status": status,
        "changed_date": _to_optional_str(changed_at),
        "received_at": received,
    }


def make_amendment(
    amendment_id,
    account_id,
    changed_at,
    deleted=False,
    price=1000,
    rate=10,
    received=START,
) -> dict:
    terms = {
        "unlock_price": price,
        "down_payment": 100,
        "down_payment_days_included": 7,
        "daily_rate": rate,
    }
    return {
        "amendment_id": amendment_id,
        "account_id": account_id,
        "changed_at": changed_at,
        "is_deleted": deleted,
        "received_at": received,
        "registration_date": None if deleted else START,
        **{
            name: None if deleted or value is None else Decimal(value)
            for name, value in terms.items()
        },
    }


def generate_edge_case_tables(
    seed: int = 0, num_accounts: int = 160
) -> dict[str, list[dict]]:
    """Generate a portfolio with frequent edge cases: unusual terms, refunds, duplicates, ties and unexpected statuses."""
    rng = random.Random(seed)
    tables = {name: [] for name in SCHEMAS}
    for account_id in range(-5, num_accounts - 5):
        registration_day = (
            rng.choice([-400, -40, DAYS + 50])
            if rng.random() < 0.1
            else rng.randrange(DAYS - 100)
        )
        registered = day_to_datetime(registration_day + rng.choice([0, 0, 0.25, 0.999]))
        tables["raw_accounts"].append(
            _generate_edge_case_account(rng, account_id, registered)
        )
        tables["raw_payments"] += _generate_edge_case_payments(
            rng, account_id, registration_day, len(tables["raw_payments"])
        )
        if registration_day > DAYS // 3:
            if rng.random() < 0.5:
                tables["raw_write_offs"] += _generate_edge_case_write_offs(
                    rng, account_id, registration_day
                )
        elif account_id % 30:
            # Give most older accounts a final outcome; otherwise no sample would qualify for default rate estimation.
            tables["raw_write_offs"].append(
                make_write_off(
                    account_id, "DETACHED", day_to_datetime(registration_day + 500)
                )
            )
    tables["account_amendments"] = _generate_edge_case_amendments(rng, num_accounts)
    tables["repossessions"] = [
        {
            "repossession_id": repossession_id,
            "account_id": rng.randrange(num_accounts),
            "repossessed_at": _sample_with_edge_cases(
                rng, day_to_datetime(rng.randrange(DAYS)), None
            ),
            "unit_grade": rng.choice(["good", "worn", "scrap", "mint", None]),
            "resale_amount": _sample_with_edge_cases(
                rng, Decimal(rng.randrange(400)), None, Decimal(-5)
            ),
        }
        for repossession_id in range(num_accounts)
    ]
    tables["products"] = [
        {"product_id": 1, "category": "lamp", "cash_price": Decimal("800.00")},
        {"product_id": 2, "category": "Lamp ", "cash_price": Decimal("100.01")},
        {"product_id": 3, "category": None, "cash_price": Decimal("5000.00")},
        {"product_id": 4, "category": "unknown", "cash_price": None},
    ]
    markets = ["north", "north", "süd", None]
    tables["branches"] = [
        {"branch_id": branch_id, "market": market}
        for branch_id, market in enumerate(markets)
    ]
    return tables


def _sample_with_edge_cases(
    rng: random.Random, typical_value, *edge_cases, share: float = 0.15
):
    return rng.choice(edge_cases) if rng.random() < share else typical_value


def _format_timestamp_randomly(rng: random.Random, timestamp: datetime) -> str | None:
    format_variants = [
        str(timestamp),
        f" {timestamp} UTC  ",
        f"{timestamp.isoformat()}Z",
        f"{(timestamp + timedelta(hours=3)).isoformat()}+03:00",
        f"{timestamp - timedelta(hours=9, minutes=30)}-09:30",
    ]
    return _sample_with_edge_cases(
        rng,
        rng.choice(format_variants),
        None,
        "",
        "n/a",
        "2022-02-30",
        str(timestamp.date()),
        share=0.05,
    )


def _generate_edge_case_account(
    rng: random.Random, account_id: int, registered: datetime
) -> dict:
    return make_account(
        account_id,
        _format_timestamp_randomly(rng, registered),
        price=_sample_with_edge_cases(
            rng, rng.choice([600, 1100, 2100]), None, 0, 100, 50, "-20.5", "NaN"
        ),
        down_payment=_sample_with_edge_cases(rng, 100, None, 0, "-10"),
        included_days=_sample_with_edge_cases(
            rng, 7, None, 0, "2.5", -1, "-0.5", 400, "999999999999", share=0.3
        ),
        rate=_sample_with_edge_cases(
            rng, rng.choice([10, 10, "7.33"]), None, 0, -2, "0.01", 900
        ),
        product_id=_sample_with_edge_cases(rng, rng.randint(1, 3), 4, 99, None),
        branch_id=_sample_with_edge_cases(rng, rng.randrange(4), 99, None),
    )


def _generate_edge_case_payments(
    rng: random.Random, account_id: int, registration_day: int, first_payment_id: int
) -> list[dict]:
    rows = []
    day = max(registration_day - rng.choice([0, 0, 0, 1, 5]), 0)
    gap_days = rng.choice(
        [[1, 1, 2, 5], [5, 5, 10, 30, 31], [0, 3, 10, 10, 45, 200, 281]]
    )
    for payment_index in range(rng.choice([0, 1, 5, 20, 40, 60])):
        if day >= DAYS:
            break
        paid_at = day_to_datetime(day) + timedelta(
            seconds=rng.choice([0, 0, 300, 301, 40_000.5, 86_399.999999])
        )
        amount = rng.choice([10, 25, 50, 50, 100]) if payment_index else 100
        row = make_payment(
            _sample_with_edge_cases(rng, account_id, None, 10_000, share=0.03),
            _format_timestamp_randomly(rng, paid_at),
            _sample_with_edge_cases(
                rng, amount, None, 0, -50, -400, 700, "0.01", "1e3"
            ),
            down_payment=_sample_with_edge_cases(
                rng, payment_index == 0, None, "TRUE", " false ", "Y", share=0.05
            ),
            payment_id=first_payment_id + len(rows),
            received=day_to_datetime(
                day + _sample_with_edge_cases(rng, 1, -2, 4, 3.999, 40, 500)
            ),
            channel=rng.choice(["cash", "bank", "unknown", None]),
            memo=_sample_with_edge_cases(rng, None, "", 'a,"b"\\\nc'),
        )
        duplicate_overrides = [
            {},
            {"amount": "25"},
            {"received_at": day_to_datetime(DAYS)},
            {"payment_id": -row["payment_id"]},
        ]
        rows += [
            row,
            *(
                row | override
                for override in rng.sample(
                    duplicate_overrides, _sample_with_edge_cases(rng, 0, 1, 2)
                )
            ),
        ]
        day += rng.choice(gap_days)
    return rows


def _generate_edge_case_write_offs(
    rng: random.Random, account_id: int, registration_day: int
) -> list[dict]:
    statuses = [
        "DETACHED",
        "WRITTEN_OFF",
        "WRITTEN_OFF",
        None,
        None,
        "ENABLED",
        "UNLOCKED",
        "DISABLED",
        "detached",
        "",
    ]
    return [
        make_write_off(
            _sample_with_edge_cases(rng, account_id, None, 10_000, share=0.05),
            rng.choice(statuses),
            _format_timestamp_randomly(
                rng,
                day_to_datetime(
                    registration_day + rng.choice([-3, 0, 20, 20.5, 100, 230, 300])
                ),
            ),
            received=day_to_datetime(rng.randrange(DAYS)),
        )
        for _ in range(rng.randint(1, 4))
    ]


def _generate_edge_case_amendments(rng: random.Random, num_accounts: int) -> list[dict]:
    rows = [
        make_amendment(
            amendment_id,
            rng.choice(
                [3, rng.randrange(num_accounts + 10), rng.randrange(num_accounts // 4)]
            ),
            day_to_datetime(
                rng.randrange(-60, DAYS + 60, 45) + rng.choice([0, 0, 0.25, 0.5, 0.75])
            ),
            deleted=rng.random() < 0.2,
            price=rng.choice([1100, 1100, None]),
            rate=rng.choice([10, 10, 10, 4, 0, -1, None]),
            received=day_to_datetime(rng.randrange(DAYS)),
        )
        for amendment_id in range(3 * num_accounts)
    ]
    return rows + rng.sample(rows, num_accounts // 3)
