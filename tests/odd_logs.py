"""Small, dense synthetic logs with ties, duplicates, nulls, extreme values and malformed text."""

import random
from datetime import UTC, datetime
from pathlib import Path

from storepulse.functions.time import DAY, MIN_EPOCH_SECOND, HOUR, MAX_EPOCH_SECOND
from storepulse.sources import logs
from storepulse.sources.logs import Log
from tests.support import MIDNIGHT, append_log_file

INVALID_EPOCH_SECONDS = [
    None,
    MIN_EPOCH_SECOND - 1,
    MAX_EPOCH_SECOND + 1,
    2**63 - 1,
    -(2**63),
]
EDGE_CASE_IDS = [None, 0, -7, 2**63 - 1, -(2**63)]
# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TEXTS = [None, "", " ", "x" * 600, "ｐｖ", "😀"]

MALFORMED_TIMESTAMPS = [
    "30/02/2024:10:00:00",
    "29/02/23:10:00:00",
    "28/02/2024:24:00:00",
    "28/02/2024:23:59:60",
    "8/02/2024:10:00:00",
    "28/02/024:10:00:00",
    "28/02/0000:10:00:00",
    "28/02/2024:10:00:00\n",
    "[28/02/2024:10:00:00",
    "２8/02/2024:10:00:00",
    "",
]
EDGE_CASE_NUMBERS = [
    "",
    " 5",
    "+5",
    "-5",
    "5.0",
    "5\n",
    "５",
    "0" * 30 + "5",
    "2147483648",
    str(2**63),
    str(-(2**63)),
]


class EdgeCaseLogBuilder:
    """Generates rows for every log. With ``orderly``, events span one morning and arrive under five seconds late."""

    def __init__(self, seed: int, orderly: bool = False):
        self.random = random.Random(seed)
        self.orderly = orderly
        self.peaks = [
            MIDNIGHT,
            MIDNIGHT + 900,
            MIDNIGHT + 1800,
            MIDNIGHT + HOUR,
            MIDNIGHT + 3 * HOUR,
        ]
        if not orderly:
            self.peaks += [
                MIDNIGHT + DAY,
                MIDNIGHT + 2 * DAY,
                0,
                -40_000_000_000,
                MAX_EPOCH_SECOND - 2 * DAY,
            ]

    def pick(self, normal_values, edge_cases=EDGE_CASE_TEXTS):
        return self.random.choice(
            edge_cases if self.random.random() < 0.04 else normal_values
        )

    def id(self, max_id: int) -> int | None:
        return self.pick(range(1, max_id + 1), EDGE_CASE_IDS)

    def second(self) -> int:
        peak = self.random.choice([MIDNIGHT, self.random.choice(self.peaks)])
        return peak + self.random.randint(-20, 20)

    def arrival_ms(self, epoch_s: int) -> int:
        if self.orderly:
            return (epoch_s + self.random.randint(0, 4)) * 1000
        delay_s = self.pick([0, 0, 1, 5, 6, 11], [61, 130, 700, DAY])
        return (min(max(epoch_s, MIDNIGHT - 20), MIDNIGHT + 4 * DAY) + delay_s) * 1000

    def records(
        self, count: int, make_fields, units_per_second: int = 1
    ) -> list[tuple]:
        rows = []
        for _ in range(count):
            epoch_s = self.second()
            invalid_times = (
                INVALID_EPOCH_SECONDS
                if units_per_second == 1
                else [None, 2**63 - 1, -(2**63)]
            )
            event_time = self.pick(
                [
                    epoch_s * units_per_second
                    + self.random.choice([0, units_per_second // 2])
                ],
                invalid_times,
            )
            rows += [
                (*make_fields(), event_time, self.arrival_ms(epoch_s))
            ] * self.pick([1], [2, 5])
        return rows

    def access_lines(self) -> list[tuple]:
        rows = []
        for line_id in range(500):
            epoch_s = self.second()
            dt = datetime.fromtimestamp(epoch_s, UTC)
            year = (
                self.random.choice(["2024", "24"])
                if dt.year == 2024
                else f"{dt.year:04}"
            )
            timestamp = (
                MALFORMED_TIMESTAMPS[line_id]
                if line_id < len(MALFORMED_TIMESTAMPS)
                else f"{dt:%d/%m/{year}:%H:%M:%S}"
            )
            url = self.pick(
                ["/", "/", "/a", "/A", "/a/", "/a?b=1", "/ｚ", "/😀", "/c"],
                ["", "/" + "x" * 900],
            )
            line = f"{self.pick(['192.0.2.1', '192.0.2.2', '192.0.2.3'], [''])} - - {timestamp} +0800 GET {url}"
            malformed_lines = [
                None,
                "",
                line[:20],
                line.replace(" ", "\t"),
                line.replace(" ", "  ", 1),
            ]
            rows.append(
                (
                    line_id,
                    self.pick([line, f"{line} HTTP/1.1 200"], malformed_lines),
                    self.arrival_ms(epoch_s),
                )
            )
        return rows

    def csv_lines(self, rows_by_log: dict[Log, list[tuple]]) -> list[tuple]:
        rows = []
        for log, records in rows_by_log.items():
            for *values, arrival_ms in records[:250]:
                line = ",".join(
                    self.pick(["" if value is None else str(value)], EDGE_CASE_NUMBERS)
                    for value in values
                )
                malformed_lines = [
                    None,
                    "",
                    line.replace(",", ";"),
                    line.rpartition(",")[0],
                    f'"{line}"',
                    f"{line},a,b,c",
                ]
                feed = self.pick([log.name], [log.name.upper(), "refunds"])
                rows.append(
                    (len(rows), feed, self.pick([line], malformed_lines), arrival_ms)
                )
        return rows

    def build(self) -> dict[Log, list[tuple]]:
        pick, pick_id = self.pick, self.id
        tx_ids = ["hot"] * 40 + [f"t{i}" for i in range(60)]
        ips = [f"192.0.2.{host}" for host in range(4)]
        rows_by_log = {
            logs.USER_BEHAVIOR: self.records(
                1200,
                lambda: (pick_id(9), pick_id(9), pick([1, 2, 3], [None]), pick(["pv"])),
            )
            + self.records(
                2500,
                lambda: (
                    pick_id(60),
                    pick_id(2),
                    1,
                    pick(["pv", "cart", "buy"] * 3 + ["fav"]),
                ),
            ),
            logs.AD_CLICKS: self.records(
                900,
                lambda: (pick_id(25), pick_id(7), pick(["north", "south"]), pick("ab")),
            )
            + self.records(
                900,
                lambda: (pick_id(2), 1, pick(["north", "ｗ", "😀", None]), pick("ab")),
            ),
            logs.LOGINS: self.records(
                700, lambda: (pick_id(14), pick(ips), pick(["fail", "fail", "success"]))
            )
            + self.records(300, lambda: (99, pick(ips), pick(["fail"], ["success"]))),
            logs.ORDER_EVENTS: self.records(
                700,
                lambda: (
                    pick_id(pick([2, 250], [1])),
                    pick(["create", "pay"] * 5 + ["refund"]),
                    pick(tx_ids),
                ),
            ),
            logs.RECEIPTS: self.records(
                350, lambda: (pick([*tx_ids, "stray"]), pick(["card", "wallet"]))
            ),
        }
        stages = ["CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL"]
        return rows_by_log | {
            logs.APP_EVENTS: self.records(
                400, lambda: (pick("abcdefghijklmnop"), pick(stages), pick("xyz")), 1000
            ),
            logs.ACCESS_LOG: self.access_lines(),
            logs.CSV_LINES: self.csv_lines(rows_by_log),
            logs.CLICK_LABELS: [(user, pick([user < 6], [None])) for user in range(30)],
            logs.LOGIN_LABELS: [
                (*login[:4], pick([login[0] == 99], [None]))
                for login in rows_by_log[logs.LOGINS][::3]
            ],
        }


def write_logs(data_dir: Path, rows_by_log: dict[Log, list[tuple]]) -> str:
    """Write each log as two Parquet files under ``data_dir`` and return the directory path."""
    for log, rows in rows_by_log.items():
        append_log_file(data_dir, log, rows[::2])
        append_log_file(data_dir, log, rows[1::2])
    return str(data_dir)
