"""Small synthetic versions of the standard tables, covering the edge cases that their data contracts allow.

Harbours are on the antimeridian, at the north pole and at (0, 0). The data is skewed: one vessel id, one feed and one
file each account for about a third of their table. It includes ties, duplicates, nulls, non-finite numbers, intervals
exactly at the gap threshold, pre-1970 and sub-millisecond timestamps, and deliberately corrupted text.
"""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.building import at, write_parquet
from wakeline.functions.text import BYTE_ORDER_MARK
from wakeline.schemas import TABLE_SCHEMAS

HOT_KEY_MMSI = "000000000"
INVALID_LINES = (
    None,
    "",
    " \t",
    "17",
    "time,mmsi,latitude,longitude",
    "1614960000,1,2",
    "1614960000,1,NaN,2",
    "1614960000,1,1e999,2",
    "1614960000,1,1d,0x1p3",
    "1614960000,1,1\N{NO-BREAK SPACE},2",
    "1614960000,1,\N{ARABIC-INDIC DIGIT THREE},2",
    "1614960000,1,.,2",
    '"1614960000","1","1","2"',
    "1e30,1,1,2",
    "253402300800000,1,1,2",
    ",,,",
)
EDGE_CASE_LINES = (
    "60,1521642061,106.25,38.5,5.5,0",
    "-123456789.9,\t007 ,+.5,1.,café",
    "999999999,,1E0,-0.0",
    "-1,7,1,2",
)

_HARBOURS = ((-38.0, 179.999), (89.995, 20.0), (0.0005, -0.0005))
_VESSEL_IDS = (
    "",
    "007",
    "Ａ",
    "\U0001f6a2",
    "b",
    "B",
    *(f"2190000{n:02d}" for n in range(15)),
)
_FEEDS = ("relay", "relay", "relay", "north", "south", "east", "west", "Süd", "")
_METRES_PER_DEGREE = 111_125


def write_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    reports = _generate_reports(rng)
    backfill_rows = rng.sample(reports, 150)
    missing_seqs = {row[0] for row in backfill_rows[:120]}
    lines = _generate_lines(rng, reports)
    tables = {
        "position_fixes": [row for row in reports if row[0] not in missing_seqs],
        "backfill_fixes": backfill_rows + backfill_rows[::9],
        "feed_lines": lines,
        "landed_files": _files(rng, lines),
        "topic_records": _generate_records(rng, lines),
        "file_appends": _generate_appends(rng, lines),
        "fix_labels": [
            (
                rng.choice(reports)[0],
                rng.choice([True, False, False, None]),
                rng.choice(["transit", "moored", None]),
            )
            for _ in range(900)
        ],
        "vessel_labels": [
            (rng.choice(_VESSEL_IDS), rng.choice(["ferry", "yacht", None]))
            for _ in range(25)
        ],
    }
    for name, rows in tables.items():
        write_parquet(
            output_dir / f"{name}.parquet",
            rng.sample(rows, len(rows)),
            TABLE_SCHEMAS[name],
        )
    return str(output_dir)


def _offset_position(
    harbour: tuple[float, float], east_m: float, north_m: float
) -> tuple[float, float]:
    latitude, longitude = harbour
    if latitude > 89:
        north_m -= (90 - latitude) * _METRES_PER_DEGREE
        return 90 - math.hypot(east_m, north_m) / _METRES_PER_DEGREE, math.degrees(
            math.atan2(east_m, -north_m)
        )
    longitude += east_m / _METRES_PER_DEGREE / math.cos(math.radians(latitude))
    return latitude + north_m / _METRES_PER_DEGREE, math.remainder(longitude, 360)


def _generate_voyage(
    rng: random.Random,
    harbour: tuple[float, float],
    start_seconds: float,
    num_legs: int,
):
    """Yield (seconds, latitude, longitude) for a vessel that moors at berths and sails between them in arcs."""
    berths = [
        complex(rng.uniform(-250, 250), rng.uniform(-250, 250)) + offset
        for offset in (0, 1500 + 900j, -4200j)
    ]
    seconds, berth_index = start_seconds, 0
    for leg in range(num_legs):
        position = berths[berth_index]
        for _ in range(rng.randint(9, 14)):
            seconds += rng.choice([3, 60, 90, 120, 120, 120, 121.5])
            position += rng.choice([0, 0.3, 0.5, 0.5, 0.8]) * complex(
                rng.uniform(0.2, 0.9), 1
            )
            yield seconds, *_offset_position(harbour, position.real, position.imag)
        for interval in (130, 4, rng.choice([5, 16])):
            seconds += interval
            yield seconds, *_offset_position(harbour, position.real, position.imag)
        seconds = (seconds // 300 + 2) * 300 + (
            rng.choice([0] * 9 + [8100, 9000]) if leg else 0
        )
        berth_index = (berth_index + (rng.choice([1, 1, 2]) if leg else 1)) % 3
        displacement = berths[berth_index] - position
        arc_height = rng.uniform(0.3, 0.5)
        for step in range(1, 25):
            seconds += rng.choice([30, 30, 30, 29.75, 30.000125])
            waypoint = position + displacement * complex(
                step / 24, arc_height * math.sin(math.pi * step / 24)
            )
            yield seconds, *_offset_position(harbour, waypoint.real, waypoint.imag)


def _generate_reports(rng: random.Random) -> list[tuple]:
    before_midnight = 7 * 3600
    voyages = [
        (mmsi, _generate_voyage(rng, _HARBOURS[i % 3], before_midnight, 3))
        for i, mmsi in enumerate(_VESSEL_IDS)
    ]
    voyages += [
        (HOT_KEY_MMSI, _generate_voyage(rng, _HARBOURS[0], 0, 22)),
        (HOT_KEY_MMSI, _generate_voyage(rng, _HARBOURS[2], 3000, 2)),
    ]
    events = [
        (seconds, mmsi, *position)
        for mmsi, voyage in voyages
        for seconds, *position in voyage
    ]
    events += [(5000, HOT_KEY_MMSI, 10.0, 10.0)] * 250
    events += [(8100 * step, "exact", 1.0, 1.0 + step / 1000) for step in range(4)]

    arrivals = []
    for seconds, mmsi, latitude, longitude in events:
        row = [at(seconds), mmsi, latitude, longitude]
        if rng.random() < 0.03:
            column_index, value = rng.choice(
                [
                    (0, None),
                    (1, None),
                    (2, None),
                    (2, math.nan),
                    (3, math.inf),
                    (2, 91.0),
                    (3, 181.0),
                    (2, 5.0),
                ]
                + [
                    (
                        0,
                        datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc)
                        + timedelta(seconds=rng.randint(0, 99)),
                    )
                ]
            )
            row[column_index] = value
        for _ in range(rng.choice([1] * 30 + [2])):
            delay = rng.choice([rng.uniform(0, 40)] * 30 + [119, 125, 500, 9000])
            arrivals.append((round(seconds + delay, 3), rng.choice(_FEEDS), row))
    arrivals.sort(key=lambda arrival: arrival[0])
    return [
        (2**60 + 3 * i, feed, at(seconds), *row)
        for i, (seconds, feed, row) in enumerate(arrivals)
    ]


def _generate_lines(rng: random.Random, reports: list[tuple]) -> list[tuple]:
    rows = []
    for seq, feed, received_at, ts, mmsi, latitude, longitude in reports:
        if ts is None or rng.random() < 0.04:
            line = rng.choice(INVALID_LINES + EDGE_CASE_LINES)
        else:
            epoch = rng.choice(
                [
                    f"{ts.timestamp():.1f}",
                    f"{ts.timestamp() * 1000:.0f}",
                    f"{ts.timestamp():.9E}",
                ]
            )
            line = f"{epoch},{rng.choice(['', ' '])}{mmsi},{latitude!r},{longitude!r}{rng.choice(['', '', ',x'])}"
        rows += [
            (seq + i, feed, received_at, line)
            for i in range(rng.choice([1] * 12 + [2, 3]))
        ]
    return rows


def _join_lines(rng: random.Random, lines: list[str]) -> str:
    return "".join(
        line + rng.choice(["\n", "\r\n", "\r"]) for line in lines
    ) + rng.choice(["", "", "unfinished"])


def _files(rng: random.Random, lines: list[tuple]) -> list[tuple]:
    name_templates = (
        "{}.csv",
        "{}.csv",
        "_{}.csv",
        "{} a+b%20[1]:*.gz",
        "{}/" + "long" * 70,
        "{}å.csv",
    )
    files = [
        ("relay/empty.csv", "relay", at(0), ""),
        ("../mark.csv", "relay", at(1), BYTE_ORDER_MARK),
    ]
    for feed in sorted(set(_FEEDS)):
        feed_lines = [
            line
            for _, line_feed, _, line in lines
            if line_feed == feed and line is not None
        ]
        batch_size = 1000 if feed == "relay" else 90
        for start in range(0, len(feed_lines), batch_size):
            text = rng.choice(["", BYTE_ORDER_MARK]) + _join_lines(
                rng, feed_lines[max(start - 1, 0) : start + batch_size]
            )
            files.append(
                (
                    f"{feed}/{rng.choice(name_templates).format(f'{start:05d}')}",
                    feed,
                    at(rng.randint(0, 999)),
                    text,
                )
            )
    return files


def _generate_records(rng: random.Random, lines: list[tuple]) -> list[tuple]:
    rows, offsets = [], {}
    for _, feed, received_at, line in lines:
        topic_partition = rng.choice(["first"] * 20 + ["First", "probe"]), len(feed) % 3
        offsets[topic_partition] = offsets.get(topic_partition, 2**33) + rng.choice(
            [1] * 20 + [2, 50]
        )
        value = (
            None
            if line is None
            else line.encode() + rng.choice([b""] * 30 + [b",\xff", b"\r", b"\nmore"])
        )
        row = (
            *topic_partition,
            offsets[topic_partition],
            rng.choice([received_at] * 9 + [None]),
            None,
            value,
        )
        rows += [row] * rng.choice([1] * 20 + [0, 2])
    return rows


def _generate_appends(rng: random.Random, lines: list[tuple]) -> list[tuple]:
    texts = [line for *_, line in lines if line is not None] + ["", "€\U0001f6a2"] * 400
    contents = {
        f"logs/{i}.csv": _join_lines(
            rng, rng.sample(texts, 120 if i == 0 else 30)
        ).encode()
        for i in range(8)
    }
    contents |= {
        "logs/cr.csv": b"a\r\r",
        "logs/none.csv": b"no line end",
        "logs/bad.csv": b"\xe2\x82\n\xff\r\n",
    }
    rows = [("logs/empty.csv", 1, at(0), b"")]
    for path, content in contents.items():
        append_no = rng.randint(-3, 3)
        while content:
            chunk_size = rng.choice([0, 1, 1, 2, 7, 40, 150])
            append_no = append_no + rng.choice([1, 1, 4])
            rows += [
                (path, append_no, at(rng.randint(0, 99)), content[:chunk_size])
            ] * rng.choice([1] * 9 + [2])
            content = content[chunk_size:]
    return rows
