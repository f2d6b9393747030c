"""Builders for test input tables. All rows, including the corrupted ones, are synthetic."""

import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast import DEFAULT_AS_OF
from holdfast.sources.schemas import (
    CUSTOMERS,
    LABELS,
    LANDING,
    SCENARIOS,
    SCHEMAS,
    TICKETS,
    USAGE,
)

FIRST_BATCH_TIME = datetime(2024, 2, 1, 23, 30, tzinfo=timezone.utc)

ACCOUNTS = [f"cli_{n}" for n in range(1000, 1120)] + [
    "cli",
    "x_1",
    "cli_😀",
    "cli_\uffee",
    "",
]
UNKNOWN_ACCOUNT_IDS = [
    None,
    "cli_0",
    "CLI_1000",
    " cli_1000",
    "cli_1000 ",
    "cli-7",
    "cli\n",
]
PLANS = [
    "Basic",
    "Pro",
    "Enterprise",
    " basic",
    "BÁSICO",
    "Ba\u0301sico",
    "\u00a0Proo\t",
    "",
    None,
]
AMOUNTS = [
    *(
        "50",
        "150.0",
        "150.01",
        "200",
        "5000",
        "R$ 123,45",
        "R$ 99,9",
        " 75.5\u3000",
        "1e3",
        "+.5",
    ),
    *(
        "-20",
        "0",
        "R$ R$ 7",
        "R$ 1.234,50",
        "R$123,45",
        "R$\u00a0-12,5",
        "12.34,50",
        "r$ 5,00",
    ),
    *("1.0f", "0x1p3", "nan", "inf", "1e999", "\u0661\u0662", ""),
    *("Inválido", "inválido", "Inválido ", None),
]
FEATURES = [
    "a_financeiro",
    "A_FINANCEIRO",
    "conferir",
    "nfe",
    "nfe ",
    "b",
    "",
    "x/" * 500,
    None,
]
MINUTES = [1, 5, 15, 15, 40, 2000, 0, -3, 2**31 - 1, None]
TICKET_TYPES = [
    *(
        "Bug Crítico",
        "bug critico",
        "\tBug\u2003",
        "Bug Baixo",
        "bug  crítico",
        " Dúvida",
    ),
    *("duvida", "Solicitação Feature", "SOLICITAÇÃO", "😀", "\uffee", "", None),
]
PRIORITIES = [
    "Alta",
    "Alta",
    "Alta",
    "Média",
    "Baixa",
    "alta",
    "Alta ",
    "Não Definida",
    "",
    None,
]
EDGE_CASE_DATES = [
    None,
    None,
    date(1, 1, 1),
    date(1582, 10, 10),
    date(1970, 1, 1),
    date(2024, 2, 29),
]
EDGE_AGES = [-21, -20, -1, 0, 1, 10, 18, 29, 30, 31, 59, 60, 92, 364, 365, 393, 394]


def add_file(folder: str | Path, name: str, rows: Sequence[tuple]) -> None:
    """Append ``rows`` to the named table as a new Parquet file."""
    schema = to_arrow_schema(SCHEMAS[name])
    path = Path(folder) / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    part = len(list(path.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(records, schema), path / f"part-{part:03d}.parquet"
    )


def write_tables(folder: str | Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables, leaving those missing from ``tables`` empty."""
    for name in SCHEMAS:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def make_landing_record(
    record_id: int, batch_no: int, table: str | None, payload: dict | str | None
) -> tuple:
    """Build a landing record for a nightly batch, with arrival times ordered by record id."""
    payload_text = (
        json.dumps(payload, default=str) if isinstance(payload, dict) else payload
    )
    received_at = FIRST_BATCH_TIME + timedelta(days=batch_no - 1, seconds=7 * record_id)
    return record_id, batch_no, received_at, table, payload_text


def make_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table while respecting its key constraints.

    One hot account has a third of the logs and tickets, and dates cluster at period boundaries.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def random_date() -> date | None:
        age_days = choice([choice(EDGE_AGES), rng.randrange(400), rng.randrange(400)])
        return (
            choice(EDGE_CASE_DATES)
            if rng.random() < 0.1
            else DEFAULT_AS_OF - timedelta(days=age_days)
        )

    def random_account_id() -> str | None:
        if rng.random() < 0.1:
            return choice(UNKNOWN_ACCOUNT_IDS)
        return choice([ACCOUNTS[0], *rng.sample(ACCOUNTS, 2)])

    def make_customer(account_id: str) -> tuple:
        amount = choice([choice(AMOUNTS), f"{rng.uniform(40, 600):.2f}"])
        return (
            account_id,
            choice(["Acme", 'A "B"\nC', "", None]),
            choice(PLANS),
            amount,
            random_date(),
        )

    def make_label(account_id: str) -> tuple:
        return account_id, choice([0] * 8 + [1] * 5 + [2, -1, None])

    def make_usage_log(number: int) -> tuple:
        return (
            f"log_{number}",
            random_account_id(),
            random_date(),
            choice(FEATURES),
            choice(MINUTES),
        )

    def make_ticket(number: int) -> tuple:
        return (
            f"tic_{number}",
            random_account_id(),
            random_date(),
            choice(TICKET_TYPES),
            choice(PRIORITIES),
        )

    def make_ticket_variant(original: tuple) -> tuple:
        n_shared_fields = rng.randrange(1, 6)
        return original[:n_shared_fields] + make_ticket(0)[n_shared_fields:]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)
        return rng.sample(rows, len(rows))

    tickets = [make_ticket(n) for n in range(300)]
    tickets += [make_ticket_variant(choice(tickets)) for _ in range(150)]

    def random_landing_record(record_id: int) -> tuple:
        account_id = choice([*ACCOUNTS[:40], "cli_0", "cli_new"])
        row_by_table = {
            CUSTOMERS: make_customer(account_id),
            LABELS: make_label(account_id),
            USAGE: make_usage_log(rng.randrange(800)),
            TICKETS: choice(
                [
                    make_ticket(rng.randrange(300, 330)),
                    make_ticket_variant(choice(tickets)),
                ]
            ),
        }
        table = choice(list(row_by_table))
        columns = SCHEMAS[table].names
        payload = dict(
            rng.sample(
                list(zip(columns, row_by_table[table], strict=True)), len(columns)
            )
        )
        corrupted_variants = [
            (
                table,
                payload
                | {
                    choice(columns): choice(
                        [None, 1.0, True, [1], "2024-02-30", "7", 2**31]
                    )
                },
            ),
            (
                table,
                payload | {"extra": {"id_cliente": 5}, "ID_LOG": [None], "plano ": 1.5},
            ),
            (table, dict(list(payload.items())[1:])),
            (
                table,
                choice(
                    [
                        None,
                        "",
                        "[{}]",
                        "{",
                        '{"id_cliente": "a"} {}',
                        "{'a': 1}",
                        "null",
                    ]
                ),
            ),
            (choice([None, table.upper(), "other"]), payload),
        ]
        content = choice(corrupted_variants) if rng.random() < 0.4 else (table, payload)
        return make_landing_record(record_id, rng.randrange(1, 5), *content)

    def make_scenario(scenario_id: int) -> tuple:
        def random_input(dtype: str):
            edge_values = (
                [-0.5, math.nan, math.inf, -math.inf]
                if dtype == "double"
                else [-1, 2**40]
            )
            return (
                choice(edge_values)
                if rng.random() < 0.05
                else choice([None, 0, rng.randrange(200)])
            )

        inputs = (
            random_input(field.dataType.simpleString())
            for field in SCHEMAS[SCENARIOS][3:]
        )
        return (
            scenario_id,
            random_account_id(),
            choice([FIRST_BATCH_TIME, None]),
            *inputs,
        )

    hot_customer = (ACCOUNTS[0], "Giant", "Enterprise", "5000", date(2023, 1, 31))
    return {
        CUSTOMERS: [hot_customer, *map(make_customer, ACCOUNTS[1:])],
        LABELS: [*map(make_label, ACCOUNTS[:-10]), ("cli_0", 1)],
        USAGE: add_duplicates([make_usage_log(n) for n in range(600)]),
        TICKETS: add_duplicates(tickets),
        LANDING: add_duplicates([random_landing_record(n) for n in range(400)]),
        SCENARIOS: [make_scenario(n) for n in range(150)],
    }
