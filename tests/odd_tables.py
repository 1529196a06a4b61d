"""A small synthetic export, far dirtier than real data and including corrupted messages.

One hot asset produces a third of all fact rows. The data has tied timestamps, clock errors,
dangling foreign keys, and cycles and deep chains in the asset hierarchy. Change messages can be
duplicated, out of order, malformed or truncated.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq

from plantroom.entities import (
    ASSETS,
    BUILDINGS,
    ENTITIES,
    EVENTS,
    SENSORS,
    SITES,
    TELEMETRY,
    Entity,
)
from plantroom.sources.logs import LOG_SCHEMA
from tests.builders import (
    Row,
    make_arrow_table,
    asset,
    at,
    make_change_message,
    event,
    message,
    reading,
    site,
)

HOT_ASSET = "A00"
HISTORY_START = at("2024-03-24 00:00")
LOG_START = at("2024-04-01 00:00")
WEEK = timedelta(days=7)

TIME_ZONES = ["Europe/Berlin", "Asia/Kathmandu", "CET", "Mars/Olympus", None]
MODES = ["running"] * 6 + [
    "idle",
    "idle",
    "stopped",
    "maintenance",
    "Running",
    "",
    None,
]
TEXTS = [
    "plain",
    "",
    " padded ",
    'a "quote" and \\',
    "two\nlines",
    "振動 🔧",
    "null",
    '"x":1.50,',
]
BAD_VALUES = ["", "n/a", "21,5", "NaN", "2024-04-31T10:00:00Z", 1711976542123, None]


def write_edge_case_tables(folder: Path, seed: int = 11) -> None:
    generator = _ExportGenerator(random.Random(seed))
    for entity in ENTITIES:
        snapshot_rows = generator.stored[entity]
        write_table(
            folder, entity.stored_name, make_arrow_table(entity.schema, snapshot_rows)
        )
        write_table(
            folder,
            entity.log_name,
            make_arrow_table(LOG_SCHEMA, generator.messages(entity)),
        )


def write_empty_tables(folder: Path) -> None:
    for entity in ENTITIES:
        write_table(folder, entity.stored_name, make_arrow_table(entity.schema, []))
        write_table(folder, entity.log_name, make_arrow_table(LOG_SCHEMA, []))


def write_table(folder: Path, name: str, table) -> None:
    """Write the table as four unevenly sized Parquet files to force merging of partial results."""
    (folder / f"{name}.parquet").mkdir()
    boundaries = [len(table) * percent // 100 for percent in (0, 7, 30, 43, 100)]
    for file_index, (start, end) in enumerate(pairwise(boundaries)):
        pq.write_table(
            table[start:end], folder / f"{name}.parquet" / f"part-{file_index}.parquet"
        )


def _make_parent_map() -> dict[str, str | None]:
    chain = {f"A{n:02d}": f"A{n - 1:02d}" if n else None for n in range(14)}
    cycle = {"L1": "L2", "L2": "L3", "L3": "L1", "K1": "K2", "K2": "L3", "K0": "K1"}
    edge_cases = {
        "self": "self",
        "self-child": "self",
        "O1": "gone",
        "O2": "O1",
        "O3": "gone",
    }
    return {
        **chain,
        **cycle,
        **edge_cases,
        "alone": None,
        "a01": "A00",
        "B1": "A00",
        "B2": "a01",
    }


class _ExportGenerator:
    """Generate snapshot rows and one week of change messages for every entity."""

    def __init__(self, rng: random.Random) -> None:
        self.dice = rng
        self.parents = _make_parent_map()
        self.makers: dict[Entity, Callable[[int, datetime], Row]] = {
            SITES: self._site,
            BUILDINGS: self._building,
            ASSETS: self._asset,
            SENSORS: self._sensor,
            TELEMETRY: self._reading,
            EVENTS: self._event,
        }
        row_counts = {SITES: 5, BUILDINGS: 4, ASSETS: len(self.parents), SENSORS: 30}
        row_counts |= {TELEMETRY: 2400, EVENTS: 900}
        self.stored = {
            entity: [
                self.makers[entity](row_id, HISTORY_START)
                for row_id in range(row_count)
            ]
            for entity, row_count in row_counts.items()
        }

    def messages(self, entity: Entity) -> list[Row]:
        deliveries = sorted(self._deliveries(entity), key=lambda delivery: delivery[0])
        return [
            message(offset, payload, msg_partition=row_id % 3, msg_time=msg_time)
            for offset, (msg_time, row_id, payload) in enumerate(deliveries)
        ]

    def _deliveries(self, entity: Entity) -> Iterator[tuple[datetime, int, str | None]]:
        rng = self.dice
        snapshot_rows = self.stored[entity]
        if not entity.is_fact:
            for row in snapshot_rows:
                yield LOG_START, row["id"], make_change_message(
                    row["id"], row, "r", LOG_START
                )
        change_count = 600 if entity.is_fact else 60
        for step in range(change_count):
            msg_time = LOG_START + WEEK * (step // 2 * 2) / change_count
            max_id = len(snapshot_rows) + step // (2 if entity.is_fact else 10)
            row_id = rng.choice([1, max_id, max_id, rng.randrange(max_id)])
            row = self.makers[entity](
                row_id, rng.choice([LOG_START] * 3 + [HISTORY_START])
            )
            op = rng.choice("ccuuuud")
            payload = self._damaged(
                make_change_message(1000 + step, self._spoiled(row), op, msg_time)
            )
            yield msg_time, row_id, payload
            if op == "d":
                yield msg_time, row_id, None
            if rng.random() < 0.1:
                yield msg_time + timedelta(
                    hours=rng.choice([0, 1, 40])
                ), row_id, payload

    def _spoiled(self, row: Row) -> Row:
        column = self.dice.choice(list(row))
        random_draw = self.dice.random()
        if random_draw < 0.12:
            return {**row, column: self.dice.choice(BAD_VALUES)}
        if random_draw < 0.16 and column != "id":
            return {
                key.upper() if key == column else key: value
                for key, value in row.items()
            }
        return row

    def _damaged(self, payload: str) -> str:
        corrupted_payloads = [
            payload[: len(payload) // 2],
            f'{{"schema":null,"payload":{payload}}}',
            f"[{payload}]",
            f"{payload} trailing",
            payload.replace('"op":"', '"op":"x'),
            payload.replace('"lsn":', '"lsn":0.'),
            "",
        ]
        return (
            self.dice.choice(corrupted_payloads)
            if self.dice.random() < 0.06
            else payload
        )

    def _sometimes(self, value, alternative=None):
        return value if self.dice.random() < 0.94 else alternative

    def _site(self, row_id: int, _: datetime) -> Row:
        name = self.dice.choice(TEXTS)
        timezone = TIME_ZONES[row_id % len(TIME_ZONES)]
        return site(row_id, f"S{row_id}", site_name=name, timezone=timezone)

    def _building(self, row_id: int, _: datetime) -> Row:
        return {
            "uuid": self._sometimes(f"u{row_id}"),
            "id": row_id,
            "building_id": f"B{row_id}",
            "building_name": self.dice.choice(TEXTS),
            "site_id": self._sometimes(f"S{row_id % 4}", "s1"),
            "floor_count": self._sometimes(row_id),
            "building_type": "office",
            "created_at": HISTORY_START,
        }

    def _asset(self, row_id: int, _: datetime) -> Row:
        """Build an asset row. IDs beyond the snapshot range reuse existing business keys."""
        asset_id = list(self.parents)[row_id % len(self.parents)]
        return asset(
            row_id,
            asset_id,
            self.parents[asset_id],
            asset_name=self.dice.choice(TEXTS),
            asset_type=["Pump", "Chiller", "pump"][row_id % 3],
            manufacturer=self._sometimes("maker"),
            site_id=self._sometimes(f"S{row_id % 4}", "nowhere"),
        )

    def _sensor(self, row_id: int, _: datetime) -> Row:
        return {
            "uuid": f"u{row_id}",
            "id": row_id,
            "sensor_id": f"{self._sender()}-{row_id}",
            "asset_id": self._sender(),
            "sensor_type": self._sometimes("thermal"),
            "unit": "°C",
            "installation_date": self._sometimes(HISTORY_START.date()),
            "created_at": HISTORY_START,
        }

    def _sender(self) -> str:
        if self.dice.random() < 1 / 3:
            return HOT_ASSET
        return self._sometimes(self.dice.choice(list(self.parents)[:-2]), "unlisted")

    def _times(self, start_time: datetime) -> dict[str, datetime]:
        """Generate coarse-grained timestamps around midnight to produce ties and boundary values."""
        rng = self.dice
        day = rng.choice([0, 1, 2, 4, 6, 7])
        minute = rng.randrange(-120, 120, 10)
        event_time = start_time + timedelta(
            days=day, minutes=minute, microseconds=self._sometimes(0, 1)
        )
        skewed_time = rng.choice(
            [at("1970-01-01 00:00"), event_time + timedelta(hours=3)]
        )
        delay = timedelta(minutes=rng.choice([0] * 8 + [-5, 60, 61, 3000]))
        device_time = self._sometimes(event_time, skewed_time)
        return {"timestamp": device_time, "ingested_at": event_time + delay}

    def _reading(self, row_id: int, start_time: datetime) -> Row:
        rng, asset_id = self.dice, self._sender()
        location_index = sum(asset_id.encode()) % 4
        return reading(
            row_id,
            asset=asset_id,
            site_id=self._sometimes(f"S{location_index}", "s1"),
            building_id=self._sometimes(f"B{location_index}", "B9"),
            sensor_id=f"{asset_id}-{self._sometimes(0, 1)}",
            temperature=self._sometimes(rng.choice([21.5] * 9 + [19.25, 30, -3, 850])),
            humidity=self._sometimes(rng.randrange(200, 800) / 10),
            pressure=1000,
            vibration=self._sometimes(self._sometimes(rng.randrange(1, 30) / 8, 99)),
            power_consumption=self._sometimes(rng.randrange(-8, 400) / 8),
            operating_mode=rng.choice(MODES),
            **self._times(start_time),
        )

    def _event(self, row_id: int, start_time: datetime) -> Row:
        return event(
            row_id,
            asset=self._sender(),
            event_type=self.dice.choice(["Fault"] * 3 + ["Alarm", "Warning", "FAULT"]),
            severity=self.dice.choice(["High", "Medium", "Low", "high"]),
            message=self._sometimes(self.dice.choice(TEXTS)),
            **self._times(start_time),
        )
