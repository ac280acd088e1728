"""Small input tables covering edge cases. All data, including the corrupted files, is synthetic."""

from datetime import UTC, date, datetime, timedelta
from itertools import product
from math import inf, nan
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.defaults import CONTEXT_LENGTH, HORIZON, QUANTILE_LEVELS

SESSIONS = list(pd.bdate_range("2021-11-01", "2023-04-28").date)
BASE_TIMESTAMP = datetime(2023, 5, 1, 12, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_BAR_KEY_TYPES = {"ticker": pa.string(), "trade_date": pa.date32()}
_QUOTE_TYPES = {
    f"{name}_price": pa.float64() for name in ("open", "high", "low", "close")
} | {"volume": pa.int64()}
_HYPERPARAMETER_TYPES = {
    "hidden_size": "int32",
    "attention_heads": "int32",
    "dropout": "float64",
    "learning_rate": "float64",
}
_TABLE_TYPES = {
    "price_bars": {
        "bar_id": pa.int64(),
        **_BAR_KEY_TYPES,
        **_QUOTE_TYPES,
        "dividends": pa.float64(),
        "stock_splits": pa.float64(),
        "fetched_at": _TIMESTAMP_TYPE,
    },
    "bar_updates": {
        "update_id": pa.int64(),
        **_BAR_KEY_TYPES,
        **_QUOTE_TYPES,
        "issued_at": _TIMESTAMP_TYPE,
    },
    "bar_files": {
        "file_id": pa.int64(),
        "ticker": pa.string(),
        "landed_at": _TIMESTAMP_TYPE,
        "csv_text": pa.string(),
    },
    "securities": dict.fromkeys(("ticker", "company_name", "sector"), pa.string()),
    "watchlists": {
        "watchlist_id": pa.int64(),
        "slot": pa.int32(),
        "ticker": pa.string(),
    },
    "model_runs": {
        "run_id": pa.int64(),
        "watchlist_id": pa.int64(),
        "cutoff_date": pa.date32(),
        "started_at": _TIMESTAMP_TYPE,
        "hyperparams": pa.struct(_HYPERPARAMETER_TYPES),
    },
    "point_forecasts": {
        "run_id": pa.int64(),
        "ticker": pa.string(),
        "time_idx": pa.int64(),
        "date_text": pa.string(),
        **{f"pred_{horizon}": pa.float64() for horizon in range(HORIZON)},
    },
    "quantile_forecasts": {
        "run_id": pa.int64(),
        "epoch_no": pa.int32(),
        "ticker": pa.string(),
        "time_idx": pa.int64(),
        "horizon": pa.int32(),
        "quantile_prices": pa.list_(pa.float32()),
    },
    "model_checkpoints": {
        "epoch_no": pa.int32(),
        "horizon": pa.int32(),
        "quantile_level": pa.float64(),
        "intercept": pa.float64(),
        "lag_weights": pa.list_(pa.float64()),
    },
    "network_checkpoints": {
        "epoch_no": pa.int32(),
        "matrix_name": pa.string(),
        "row_no": pa.int32(),
        "weights": pa.list_(pa.float64()),
    },
    "ticker_embeddings": {
        "ticker": pa.string(),
        "epoch_no": pa.int32(),
        "embedding": pa.list_(pa.float64()),
    },
}

_INVALID_NUMBERS = (None, nan, inf, -inf, 0.0, -3.0)
_MALFORMED_DATES = (
    None,
    "",
    "2023-02-30 00:00:00-05:00",
    "2023-01-03",
    "2023-01-03T00:00:00-05:00",
    "2023-01-03 00:00:00Z",
    "2023-01-03 24:00:00-05:00",
    "2023-01-03 00:00:60-05:00",
    "2023-01-03 00:00:00-05:61",
    "2023-01-03 00:00:00+25:00",
    "2023-01-03 00:00:00-0500",
    "2023-01-03 00:00:00-05:00\t",
    "２０２３-01-03 00:00:00-05:00",
)
# Valid timestamps whose UTC dates are 0023-07-03, 0000-12-31 and 10000-01-01.
_EXTREME_DATES = (
    "0023-07-03 00:00:00-04:00",
    "0001-01-01 00:00:00+05:00",
    "9999-12-31 23:00:00-05:00",
)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write `rows` to a single Parquet file using the schema of the input table `table`."""
    schema = pa.schema(_TABLE_TYPES[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    for table, rows in tables.items():
        write_rows(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def make_clean_bars(closes: dict[str, dict[date, float]]) -> list[tuple]:
    """Build valid `price_bars` rows from the given closing prices."""
    bars = [
        (ticker, day, close)
        for ticker, series in closes.items()
        for day, close in series.items()
    ]
    return [
        (
            bar_id,
            ticker,
            day,
            close,
            close * 1.01,
            close * 0.99,
            close,
            100,
            0.0,
            0.0,
            BASE_TIMESTAMP,
        )
        for bar_id, (ticker, day, close) in enumerate(bars)
    ]


def random_walk(
    rng: np.random.Generator, days: list[date], start_price: float = 50.0
) -> dict[date, float]:
    return dict(
        zip(
            days,
            np.round(
                start_price * np.exp(np.cumsum(rng.normal(0, 0.015, len(days)))), 4
            ).tolist(),
        )
    )


def _make_closes(rng: np.random.Generator) -> dict[str, dict[date, float]]:
    full_closes = random_walk(rng, SESSIONS)
    paused_closes = random_walk(rng, SESSIONS)
    paused_closes |= dict.fromkeys(SESSIONS[100:170], paused_closes[SESSIONS[100]])
    return {
        "FULL": full_closes,
        "FULL-B": {day: 2 * close for day, close in full_closes.items()},
        "FLAT": dict.fromkeys(SESSIONS, 0.1),
        "PAUSED": paused_closes,
        "GAPPY": random_walk(
            rng,
            [day for day in SESSIONS if rng.random() < 0.8 and day != date(2023, 1, 3)],
        ),
        "PENNY": random_walk(rng, SESSIONS[1:], 0.04),
        "DEAR": random_walk(rng, SESSIONS[20:], 6000.0),
        "ENDED": random_walk(rng, SESSIONS[:90]),
        "LATE": random_walk(rng, SESSIONS[-60:]),
        "ONE": {SESSIONS[310]: 7.0},
        "SHORT": random_walk(rng, SESSIONS[-34:]),
        "JUST": random_walk(rng, SESSIONS[-35:]),
        ' q"x,\\y ': random_walk(rng, SESSIONS[70:]),
        "Ａ": random_walk(rng, SESSIONS[-50:]),
        "\U0001d400": random_walk(rng, SESSIONS[-45:]),
    }


def _corrupt_values(rng: np.random.Generator, values: list, rate: float) -> list:
    return [
        (
            _INVALID_NUMBERS[rng.integers(len(_INVALID_NUMBERS))]
            if rng.random() < rate
            else value
        )
        for value in values
    ]


def _make_quotes(
    rng: np.random.Generator, close: float, corruption_rate: float
) -> list:
    open_high_low = [
        round(close * rng.uniform(low, high), 4)
        for low, high in ((0.99, 1.01), (0.995, 1.02), (0.98, 1.005))
    ]
    volume = (None, -5, int(rng.integers(2**34)))[min(rng.integers(40), 2)]
    return [*_corrupt_values(rng, [*open_high_low, close], corruption_rate), volume]


def _shuffle_rows(rng: np.random.Generator, rows: list) -> list:
    return [rows[i] for i in rng.permutation(len(rows))]


def _make_price_bars(rng: np.random.Generator, closes: dict) -> list[tuple]:
    # Hot key: duplicate downloads of a single session account for a third of all rows.
    stale = [
        ("GAPPY", SESSIONS[320], *_make_quotes(rng, float(rng.integers(48, 51)), 0.1))
        for _ in range(1600)
    ]
    stale += [
        ("DEAR", day, *_make_quotes(rng, close + 1, 0.0))
        for day, close in list(closes["DEAR"].items())[::9]
    ]
    stale += [
        ("BROKEN", day, 1.0, 1.0, 1.0, nan, 1)
        for day in (*SESSIONS[:3], date(2023, 5, 1))
    ]
    current = [
        (
            ticker,
            day,
            *(
                [close] * 4 + [0]
                if ticker == "FLAT"
                else _make_quotes(rng, close, 0.01 * ("FULL" not in ticker))
            ),
        )
        for ticker, series in closes.items()
        for day, close in series.items()
    ]
    rows = enumerate(stale + _shuffle_rows(rng, current))
    return _shuffle_rows(
        rng,
        [
            (7 * i - 50, *row, None, 0.0, BASE_TIMESTAMP - timedelta(minutes=i % 997))
            for i, row in rows
        ],
    )


def _make_bar_updates(rng: np.random.Generator, closes: dict) -> list[tuple]:
    last_closes = {
        ticker: list(series.values())[-1]
        for ticker, series in closes.items()
        if ticker != "PAUSED"
    }
    new_days = pd.bdate_range("2023-05-01", periods=6).date
    updates = [
        (ticker, day, price)
        for (ticker, price), day in product(
            {**last_closes, "NEW": 9.0}.items(), new_days
        )
    ] * 2
    # Corrections to existing bars, a session missing from every download, and a bar that predates its ticker's first bar.
    updates += [
        ("FULL", SESSIONS[3], 50.0),
        ("GAPPY", date(2022, 10, 1), 50.0),
        ("LATE", SESSIONS[10], 40.0),
    ]
    rows = [
        (
            i,
            ticker,
            day,
            *_make_quotes(rng, price * rng.uniform(0.97, 1.03), 0.05),
            BASE_TIMESTAMP + timedelta(minutes=23 * i),
        )
        for i, (ticker, day, price) in enumerate(_shuffle_rows(rng, updates))
    ]
    return _shuffle_rows(rng, rows + rows[:10] + rows[:1] * 90)


def _make_bar_files() -> list[tuple]:
    day = "2023-01-03 00:00:00-05:00"
    numbers = (
        "1e2",
        "+.5",
        "5.",
        "-0",
        "1e999",
        "",
        " 7 ",
        "NaN",
        "inf",
        "0x10",
        "1d",
        "1_0",
        "٣",
        "\t1",
        ".",
        "1e",
    )
    volumes = (
        "12",
        "-3",
        "+4",
        "1.0",
        "1e3",
        "9223372036854775807",
        "9223372036854775808",
        "",
    )
    valid_csv = f"Date,Open,High,Low,Close,Volume,Dividends,Stock Splits\n{day},1,2,0.5,1.5,10,0,0\n"
    csv_texts = [
        *[valid_csv] * 8,
        valid_csv + valid_csv + f"{day},1,2",
        f"\ufeff CLOSE , date,Close,Étage,,étage\r\n\r\n3,{day},bad,x,,\r\n \r\n4,2023-07-03 23:30:00-04:00,,,,\r\n",
        "Date,Close,Open\n"
        + "\n".join(f"{day},{number},1\n{day},1,{number}" for number in numbers),
        "Date,Close,Volume\n" + "\n".join(f"{day},1,{volume}" for volume in volumes),
        "Date,Close\n"
        + "\n".join(f"{text},1" for text in _MALFORMED_DATES)
        + f"\n{day},1\r",
        f"Date,Open\n{day},1",
        f"\nDate,Close\n{day},1",
        f'Date,Close\n"{day}","1"\n2023-01-04 00:00:00+09:00,2',
        "Service unavailable",
        "\ufeff",
        "",
        None,
    ]
    return [
        (100 - i, "B" if i == 2 else "A", BASE_TIMESTAMP + timedelta(hours=i % 3), text)
        for i, text in enumerate(csv_texts)
    ]


def _make_point_forecasts(rng: np.random.Generator, closes: dict) -> list[tuple]:
    rows = []
    for run_id, ticker, day in product(
        range(1, 7), [*closes, "full"], SESSIONS[300::4] + SESSIONS[-3:]
    ):
        if rng.random() < 0.8:
            date_variants = (
                f"{day} 00:00:00-05:00",
                f"{day} 04:00:00+00:00",
                f"{day - timedelta(1)} 21:00:00-08:00",
            )
            text = (
                _MALFORMED_DATES[rng.integers(len(_MALFORMED_DATES))]
                if rng.random() < 0.05
                else date_variants[run_id % 3]
            )
            predictions = (
                closes.get(ticker, {}).get(day, 10.0) * rng.uniform(0.95, 1.05, HORIZON)
            ).tolist()
            if ticker in ("FLAT", "LATE"):
                predictions = [0.1] * HORIZON
            rows.append(
                (
                    run_id,
                    ticker,
                    len(rows),
                    text,
                    *_corrupt_values(rng, predictions, 0.05),
                )
            )
    rows += [
        (7, "FULL", 0, None, *[1.0] * HORIZON),
        (1, "ONE", 0, f"{SESSIONS[310]} 00:00:00-05:00", *[nan] * HORIZON),
    ]
    rows += [
        (run_id, "FULL", 0, text, *[1.0] * HORIZON)
        for run_id, text in enumerate(_EXTREME_DATES, 3)
    ]
    return _shuffle_rows(
        rng,
        rows
        + [(2, "FULL", 5, "2023-01-04 00:00:00-05:00", 50.0, 51.0, None, 49.0, 52.0)]
        * 900,
    )


def _make_quantile_forecasts(rng: np.random.Generator, closes: dict) -> list[tuple]:
    rows = []
    for key in product(
        (8, 9),
        (1, 4, 6),
        ("FULL", "FLAT", "ENDED", "nobody"),
        (-1, 40, 41, 50, 87),
        range(-1, 6),
    ):
        base_price = next(iter(closes.get(key[2], {0: 1.0}).values()))
        prices = (
            base_price * (1 + np.linspace(-0.2, 0.2, 7) + rng.normal(0, 0.04, 7))
        ).tolist()
        variants = (
            None,
            [],
            prices[:6],
            [*prices, 1.0],
            _corrupt_values(rng, prices, 0.02),
        )
        rows.append((*key, variants[min(rng.integers(40), 4)]))
    rows.append((10, 0, "FULL", 40, 0, [50.0] * 7))
    return _shuffle_rows(rng, rows + rows[::7] + rows[9:10] * 400)


def _make_network_checkpoints(rng: np.random.Generator) -> list[tuple]:
    shapes = {
        "T": (200, 16),
        "W": (800, 17),
        "U": (800, 200),
        **dict.fromkeys("QKV", (200, 200)),
        "O": (7, 201),
    }
    matrices = {
        name: rng.normal(0, shape[1] ** -0.5, shape).tolist()
        for name, shape in shapes.items()
    }
    rows = [
        (5, name, row_no, row)
        for name, matrix in matrices.items()
        for row_no, row in enumerate(matrix)
    ]
    return _shuffle_rows(rng, [*rows, (2, "T", 0, [1.0])])


def _make_ticker_embeddings(rng: np.random.Generator, closes: dict) -> list[tuple]:
    invalid_embeddings = {
        "FLAT": None,
        "PAUSED": [0.5] * 15,
        "GAPPY": [nan] * 16,
        "PENNY": [None] + [0.5] * 15,
    }
    rows = [
        (ticker, 5, invalid_embeddings.get(ticker, rng.normal(size=16).tolist()))
        for ticker in closes
        if ticker != "LATE"
    ]
    return [*rows, *rows[:2], ("LATE", 2, [0.5] * 16), ("late", 5, [0.5] * 16)]


def make_synthetic_rows() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    closes = _make_closes(rng)
    watchlists = {
        1: [*closes, None, "full", " FULL", "FULL", "BROKEN"],
        2: ["GAPPY", "DEAR"],
        3: ["FLAT"],
        4: [None, "nobody"],
        5: ["ENDED", "GAPPY", "FULL-B", "FULL"],
    }
    slots = [
        (watchlist_id, slot, ticker)
        for watchlist_id, tickers in watchlists.items()
        for slot, ticker in enumerate(tickers)
    ]
    cutoffs = (
        date(2023, 1, 3),
        None,
        date(2023, 1, 1),
        date(2023, 1, 3),
        date(2023, 2, 1),
    )
    hyperparams = (
        None,
        dict.fromkeys(_HYPERPARAMETER_TYPES),
        dict(zip(_HYPERPARAMETER_TYPES, (200, 4, 0.1, 1e-4))),
        {"hidden_size": 50},
    )
    sectors = (
        "Énergie",
        " ÉNERGIE  ",
        "",
        None,
        "  ",
        "all",
        "Unknown",
        "Food",
        "\tFood",
    )
    decay_weights = 0.5 ** np.arange(CONTEXT_LENGTH, 0, -1)
    return {
        "price_bars": _make_price_bars(rng, closes),
        "bar_updates": _make_bar_updates(rng, closes),
        "bar_files": _make_bar_files(),
        "securities": [
            (ticker, "Made Up Inc.", sector)
            for ticker, sector in zip(["nobody", *closes], sectors)
        ],
        "watchlists": slots + slots[::3],
        "model_runs": [
            (
                i,
                (1, 1, 5, 2, 4, 99, 1)[i % 7],
                cutoffs[i % 5],
                BASE_TIMESTAMP,
                hyperparams[i % 4],
            )
            for i in range(2, 40)
        ],
        "point_forecasts": _make_point_forecasts(rng, closes),
        "quantile_forecasts": _make_quantile_forecasts(rng, closes),
        "model_checkpoints": [
            (
                epoch,
                horizon,
                level,
                0.3 * (level - 0.5),
                (decay_weights + rng.normal(0, noise, CONTEXT_LENGTH)).tolist(),
            )
            for (epoch, noise), horizon, level in product(
                ((0, 0.1), (3, 0.01), (8, 0.03)), range(5), QUANTILE_LEVELS
            )
        ],
        "network_checkpoints": _make_network_checkpoints(rng),
        "ticker_embeddings": _make_ticker_embeddings(rng, closes),
    }


def write_synthetic_tables(data_dir: Path) -> str:
    return write_tables(data_dir, **make_synthetic_rows())
