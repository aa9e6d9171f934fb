"""Business constants and run parameters.

No operator reads the clock: the planning date ``as_of`` and every constant
travel in one frozen :class:`PlanConfig`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Weekly routing map: production line -> routing codes it runs.  The dot in
# "LAS1." and the comma in "LASS1," belong to the values.
WEEKLY_LINES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("L1", ("D10", "D10R11", "D14R11", "D20", "D7R10", "FIMI", "FIMIR3B", "FIN", "IOWA", "L1")),
    ("LASS1,", ("LAS1.",)),
    ("P3", ("P3", "P3R1", "P3R6")),
    ("R1", ("R1", "R10", "R7")),
    ("R6", ("R11", "R2", "R3B", "R2B", "R6")),
)

# Weekly line default rates in tonnes per hour: line -> (prototype, series).
WEEKLY_LINE_RATES: tuple[tuple[str, float, float], ...] = (
    ("L1", 2.9, 5.43),
    ("LASS1,", 0.29, 0.42),
    ("P3", 1.16, 1.69),
    ("R1", 8.21, 16.67),
    ("R6", 10.12, 25.06),
)

# Daily default rates in tonnes per hour, keyed by routing:
# routings -> (prototype, series).  FIN, IOWA, R2B and P3R6 have none.
DAILY_ROUTING_RATES: tuple[tuple[tuple[str, ...], float, float], ...] = (
    (("D10", "D20", "D7R10", "FIMI", "FIMIR3B", "L1"), 4.15, 6.96),
    (("D10R11", "D14R11"), 4.15, 6.69),
    (("LAS1.",), 0.39, 0.7),
    (("P3", "P3R1"), 2.25, 2.5),
    (("R1", "R10", "R7"), 14.0, 23.2),
    (("R11", "R2", "R3B", "R6"), 15.8, 39.0),
)

# Sales types that mark a prototype order in the weekly rule.
PROTO_SALES_TYPES: tuple[str, ...] = ("AM Prototype Order", "AM Free Prototype")

# Prototype markers that mean "series" in the daily rule, besides null, empty
# and any text containing lower-case "nan".
SERIES_MARKERS: tuple[str, ...] = ("Nan", "NaN", "NAN")

# Level descriptions shown next to a match, by level.
LEVEL_DESCRIPTIONS: tuple[tuple[int, str], ...] = (
    (0, "Articles exactes"),
    (1, "Articles même client et même proto/serie et même dimentions"),
    (2, "Articles même client et même proto/serie et épaisseur"),
    (3, "Articles même client et même proto/serie"),
    (-1, "Aucune donnée similaire dans l'abaque"),
)
# Level 4 reads "Moyenne ligne <line>".
LINE_AVERAGE_DESCRIPTION = "Moyenne ligne "

BUCKETS: tuple[int, ...] = tuple(range(-1, 9))
BUCKET_COLUMNS: tuple[str, ...] = ("backlog", "w0", "w1", "w2", "w3", "w4", "w5", "w6", "w7", "w8")


@dataclass(frozen=True)
class PlanConfig:
    """Parameters of one planning run.

    ``dims`` chooses how level 1 compares dimensions: ``"crossed"`` compares
    demand length with run thickness and demand thickness with run length, as
    the plant's historical rule does; ``"aligned"`` compares like with like.
    ``shifts_per_day`` is how many shifts a line works in one day, for the
    forecast of work orders finished today.
    ``netting`` chooses how output is netted over earlier buckets:
    ``"carry"`` skips a bucket that output does not exceed, ``"fifo"`` uses
    output up bucket by bucket.
    """

    as_of: dt.date = dt.date(2026, 3, 18)
    plant_pattern: str = "ORVAL"
    hours_per_shift: float = 7.5
    shifts_per_day: int = 3
    laser_station: str = "LAS1"
    laser_rate_cap: float = 0.75
    trim_quantile: float = 0.9
    coverage_threshold: float = 80.0
    shift_divisor: float = 1.0
    min_backlog: float | None = None
    dims: str = "crossed"
    netting: str = "carry"
    weekly_lines: tuple = field(default=WEEKLY_LINES)
    weekly_line_rates: tuple = field(default=WEEKLY_LINE_RATES)
    daily_routing_rates: tuple = field(default=DAILY_ROUTING_RATES)
    quantile_accuracy: int = 10000

    def __post_init__(self) -> None:
        if self.dims not in ("crossed", "aligned"):
            raise ValueError(f"dims must be 'crossed' or 'aligned', not {self.dims!r}")
        if self.netting not in ("carry", "fifo"):
            raise ValueError(f"netting must be 'carry' or 'fifo', not {self.netting!r}")

    @property
    def week0(self) -> dt.date:
        """Monday of the week holding ``as_of``: the start of bucket 0."""
        return self.as_of - dt.timedelta(days=self.as_of.weekday())

    def week_start(self, bucket: int) -> dt.date:
        return self.week0 + dt.timedelta(days=7 * bucket)
