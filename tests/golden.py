"""A hand-built grid of station polls with known answers.

Poll ``k`` is at ``1483138800 + 1200 k`` (poll 0 is Friday 2016-12-30 23:00
UTC, poll 3 opens Saturday).  Report times are one minute before the poll
plus half a second, except station 42704, which repeats its first report
time at every poll.  Cells are bike counts: ``C`` marks a closed station,
``N`` a null count and ``-`` a missing poll.  All rows are made up.
"""

from __future__ import annotations

BASE = 1483138800
GRID = {
    1013: (30, "0 0 2 0 0 0 1 0"),
    2001: (20, "5 5 5 5 5 5 5 5"),
    5003: (23, "0 0C 0 4 4 4 4 4"),
    7001: (8, "0 3 3 3 3 3 3 3"),
    9004: (40, "1 0 N 0 - 0 2 2"),
    42704: (72, "0 0 0 0 0 0 0 0"),
}
REGISTRY = [(1013, "75001"), (2001, "75002"), (5003, "75005"), (9004, "75009")]
ELEVATED = [5003, 9004, 42704]


def poll_time(k: int) -> int:
    return BASE + 1200 * k


def poll_rows() -> list[tuple]:
    rows = []
    for number, (stands, cells) in GRID.items():
        for k, cell in enumerate(cells.split()):
            if cell == "-":
                continue
            status = "CLOSED" if cell.endswith("C") else "OPEN"
            bikes = None if cell == "N" else int(cell.rstrip("C"))
            dd = poll_time(k)
            lu = (poll_time(0) - 60) * 1000 + 500 if number == 42704 else (dd - 60) * 1000 + 500
            free = None if bikes is None else stands - bikes
            rows.append((number, status, stands, bikes, free, dd, lu, "Paris"))
    return rows


POLL_SCHEMA = ("number BIGINT, status STRING, bike_stands INT, available_bikes INT, available_bike_stands INT, "
               "download_date BIGINT, last_update BIGINT, contract_name STRING")


def frames(spark):
    polls = spark.createDataFrame(poll_rows(), POLL_SCHEMA)
    registry = spark.createDataFrame([(n, f"{n:05d} - STATION {n}", "1 Rue Exemple", cp, "48,85", "2,35", 20)
                                      for n, cp in REGISTRY],
                                     "number BIGINT, name STRING, address STRING, cp STRING, latitude STRING, "
                                     "longitude STRING, bike_stands INT")
    elevated = spark.createDataFrame([(n, "V+") for n in ELEVATED], "number BIGINT, station_type STRING")
    return polls, registry, elevated
