"""Small input tables covering many edge cases. All data, including the malformed messages, is synthetic."""

import random
from datetime import datetime, timedelta

from tests.support import write_tables
from tillwatch.features.names import ALL_FEATURES, FLAGS, RAW_INPUTS, SELECTED_INPUTS

# Daylight saving time starts in New York on the second day (02:00 jumps to 03:00).
START_TIME = datetime(2025, 3, 8)
POOLED, FLAT, SIMULTANEOUS, NO_AMOUNTS, ZEROS, LONER, MOVED_AWAY = range(
    2**33, 2**33 + 7
)
REGULAR_IDS = range(1, 13)
MALFORMED_PAYLOADS = [
    None,
    "",
    "1,2,3",
    "7,2025-03-12 10:00:00,1,1,5.00,1,1,",
    "7;2025-03-12 10:00:00;1;1;5.00;1;1",
    "9223372036854775808,2025-03-12 10:00:00,1,1,5.00,1,1",
    "７,2025-03-12 10:00:00,1,1,5.00,1,1",
    "+7,2025-03-12 10:00:00,1,1,5.00,1,1",
    "7,nonsense,1,,-5,1,1",
    "7,2025-02-30 10:00:00,1,1,5.00,1,1",
    "7,2025-03-12 24:00:00,1,1,5.00,1,1",
    "7,2025-03-12T10:00:00,1,1,5.00,1,1",
    "7,2025-03-12 10:00:00.1234567,1,1,5.00,1,1",
    "7,2025-03-12 10:00:00,1,1,5.00,1,1\n",
    "7,2025-03-12 10:00:00,1,1,-5.00,1,1",
    "7,2025-03-12 10:00:00,1,1,5.,1,1",
    "7,2025-03-12 10:00:00,1,1,1e3,1,1",
    "7,2025-03-12 10:00:00,1,1,99999999999999999999.5,1,1",
]


def write_edge_case_tables(output_dir, seed: int = 7) -> str:
    rng = random.Random(seed)
    ids = iter(rng.sample(range(2**32, 2**32 + 5000), 5000))

    def random_timestamp(start_day: float, end_day: float) -> datetime:
        """Return a timestamp, usually on a half-hour boundary so that ties and exact window-length gaps are common."""
        timestamp = START_TIME + timedelta(
            minutes=30 * rng.randrange(int(48 * start_day), int(48 * end_day))
        )
        return timestamp + timedelta(
            microseconds=rng.choice([0, 0, 0, 0, 1, -1, 59_999_999, 60_000_000])
        )

    def make_transaction(customer_id: int, timestamp: datetime) -> tuple:
        amount = rng.choice(
            [
                None,
                0.0,
                20.0,
                -3.5,
                48_000.01,
                *(rng.randrange(1, 30_000) / 100 for _ in range(12)),
            ]
        )
        amount = {FLAT: 0.1, NO_AMOUNTS: None, ZEROS: 0.0}.get(customer_id, amount)
        timestamp = (
            START_TIME + timedelta(days=3) if customer_id == SIMULTANEOUS else timestamp
        )
        seconds = rng.choice(
            [None, *[int((timestamp - START_TIME).total_seconds())] * 9]
        )
        terminal_id = rng.choice([None, 1, 1, 1, 2, 3, 4, 99])
        return (
            next(ids),
            timestamp,
            customer_id,
            terminal_id,
            amount,
            seconds,
            seconds and seconds // 86400,
        )

    def random_customer_id() -> int:
        return rng.choice(
            [POOLED] * 9
            + [FLAT, FLAT, SIMULTANEOUS, SIMULTANEOUS, NO_AMOUNTS, ZEROS, *REGULAR_IDS]
        )

    history = [
        make_transaction(random_customer_id(), random_timestamp(0, 4))
        for _ in range(500)
    ]
    history += [
        make_transaction(LONER, random_timestamp(0, 1)),
        make_transaction(MOVED_AWAY, random_timestamp(0, 1)),
    ]

    batch = [
        make_transaction(
            rng.choice(
                [random_customer_id(), random_customer_id(), rng.randrange(20, 40)]
            ),
            random_timestamp(3, 6),
        )
        for _ in range(150)
    ]
    batch += [
        history[0],
        (*history[1][:4], None, *history[1][5:]),
        (*history[-1][:2], 1, *history[-1][3:]),
    ]
    batch += rng.sample(batch, 20)

    payloads = list(MALFORMED_PAYLOADS)
    for _ in range(160):
        tx_id, timestamp, *rest = make_transaction(
            rng.choice(
                [random_customer_id(), random_customer_id(), rng.randrange(20, 30)]
            ),
            random_timestamp(3, 6),
        )
        fields = [tx_id, timestamp, *(abs(value or 0) for value in rest)]
        payloads.append(rng.choice([",", " , "]).join(map(str, fields)))
    payloads += [f"00{payload}" for payload in payloads[-15:]]
    payloads += [
        f"{history[2][0]},1999-12-31 23:59:59,{POOLED},1,20.00,0,0",
        f"8,2025-03-09 02:30:00,{POOLED},1,7,0,0",
    ]
    messages = [(next(ids), random_timestamp(1, 1.5), payload) for payload in payloads]

    def random_coordinates() -> tuple:
        return rng.choice([None, *[rng.uniform(0, 100)] * 6]), rng.uniform(0, 100)

    terminals = [
        (1, 10.0, 95.0),
        (2, 20.0, 5.0),
        (3, None, 5.0),
        (4, *random_coordinates()),
        (5, *random_coordinates()),
    ]
    customers = [
        (customer_id, *random_coordinates(), 1.0, None)
        for customer_id in (FLAT, *REGULAR_IDS[:10], 25, 77)
    ]
    customers.append((POOLED, 10.0, 95.0, None, 2.0))

    scores = []
    for run_id in (1, 2, 3, 4, 9):
        for i, row in enumerate([*history[:300], (404,)]):
            split = ("test", "train", "validation")[i % 3 if run_id != 4 else 0]
            fold = (
                rng.choice([None, 0, 1, 1, 2, 2, 3, 4])
                if split == "validation"
                else None
            )
            score = rng.choice(
                [None, 0.0, 0.3, 0.35, 0.4, 0.5, 1.0, rng.random(), rng.random() / 1e9]
            )
            scores.append((row[0], run_id, split, fold, score))
    scores += [*rng.sample(scores, 30), (history[0][0], 6, "validation", 0, 0.2)]
    runs = [
        (
            1,
            "boosted_a",
            "v1",
            "20250101_0900",
            ["tx_amount", "tx_amount", None, "Month"],
            "a.csv",
            "m1",
            0.5,
        ),
        (
            2,
            "boosted_a",
            "v3",
            "20250102_0900",
            list(SELECTED_INPUTS),
            'b "é".csv',
            "m2",
            0.3,
        ),
        (3, "boosted_a", "v3", "20250102_0900", ["month"], "", "m3", 0.35),
        (4, "forest", "v2", "20250102_0900", ["unknown"], "d.csv", "m4", 0.4),
        (5, "forest", "v2", "20250109_0900", [], "e.csv", "m5", 0.4),
    ]

    feature_groups = dict.fromkeys([*FLAGS, "tx_period_day", "no_such_column"], "flag")
    feature_groups |= {
        "distance_customer_terminal": "espacial",
        "x_customer_id": "espacial",
        "tx_amount_variation": "variação",
    }
    catalog = [
        (
            name,
            "",
            "float",
            "derivada",
            feature_groups.get(name, "temporal"),
            "ativa",
            name in SELECTED_INPUTS,
        )
        for name in dict.fromkeys(
            [*RAW_INPUTS, *ALL_FEATURES, *feature_groups, "TX_FRAUD"]
        )
        if name != "month_reference"
    ]
    labels = [0, *(rng.choice([None, 1, 0, 0, 0, 0]) for _ in history[1:])]
    label_times = [
        (rng.choice(history)[0], rng.choice([None, *[random_timestamp(-1, 5)] * 9]))
        for _ in range(900)
    ]
    return write_tables(
        output_dir,
        card_transactions=[(*row, label) for row, label in zip(history, labels)],
        new_transactions=batch,
        customer_profiles=customers,
        terminal_profiles=terminals + terminals[:3],
        gateway_messages=messages,
        label_times=[*label_times, *label_times[:20], (404, START_TIME)],
        model_scores=scores,
        model_runs=runs,
        feature_catalog=catalog,
    )
