"""Edge-case test tables. All data, including the corrupted text, is synthetic."""

import csv
import io
import itertools
import math
import random
from datetime import datetime, timedelta

from tests.support import write_tables

HOT_LOCATION = (-73.783417, 40.646283)

_IDS = ["007", "7", "7 ", " 7", "", None, "é", "\U0001f695", "￥", "a,b", 'say "x"']
_EDGE_CASE_DEGREES = [
    0.0,
    -0.0,
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.5,
    -0.5,
    180.0,
    90.0,
    407.1,
    -181.0,
]
_EDGE_CASE_FIELDS = [
    "",
    " ",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x1p3",
    "N/A",
    " 40.5 ",
    "+.5",
    "5.",
    "4e1",
    "-0",
    "\t1",
    "٣",
    "2015-02-30 10:00:00",
    "2015-03-01",
    "2015-03-01T10:00:00",
    "2015-3-1 1:00:00",
    "2015-03-01 24:00:00",
    "2015-03-01 10:00:00 ",
    "2015-03-01 10:00:00.5",
    "0000-01-01 00:00:00",
    "2016-02-29 23:59:59",
]
_EDGE_CASE_CODES = [
    "",
    " 3 ",
    "+4",
    "-2",
    "0005",
    "2147483647",
    "2147483648",
    "1.0",
    "V1",
    "1e1",
]
_PRODUCTS = [
    "Loan",
    "LOAN",
    "Loan ",
    "Card",
    "Crédito",
    "İş",
    "ΟΔΟΣ",
    "Transfers, wallets",
    "",
    None,
    " ",
]
_DATES = [
    "2015-06-01",
    "2012-01-01",
    "2018-02-02",
    "2019-12-31",
    "201",
    "2020-01-01",
    " 2015-01-01",
    "",
    None,
]
_EDGE_CASE_TEXTS = [
    "",
    None,
    "   ",
    "12345",
    "the and of",
    "Жалоба",
    "İSTANBUL KelvinK naïve",
    "don't\tpay me",
    'He said "no",\nthen\n\n2017-01-01,left,again',
    "back\\slash\\",
    '"',
    "X" * 3000,
    "fee " * 2000,
]


def _random_trip_id(rng):
    draw = rng.random()
    return (
        "hot"
        if draw < 0.33
        else rng.choice(_IDS) if draw < 0.45 else str(rng.randrange(150))
    )


def _random_point(rng):
    if rng.random() < 0.33:
        return HOT_LOCATION
    return round(rng.gauss(-73.98, 0.003), 4), round(rng.gauss(40.75, 0.002), 4)


def _random_trip(rng):
    # Cover the DST gap in New York: clocks skip from 02:00 to 03:00 on 8 March 2015.
    base_time = rng.choice(
        [datetime(2015, 3, 8), datetime(2015, 2, 28, 22), datetime(1969, 12, 31, 22)]
    )
    start = base_time + timedelta(
        minutes=15 * rng.randrange(16), seconds=rng.choice([0, 0, 1, 899])
    )
    end = start + timedelta(
        seconds=rng.choice(
            [0, -60, 900, 900, 3600, 100_000, 200_000, rng.randrange(5000)]
        )
    )
    pickup = _random_point(rng)
    dropoff = rng.choice(
        [
            _random_point(rng),
            _random_point(rng),
            _random_point(rng),
            pickup,
            pickup[::-1],
            (-73.5, 41.5),
        ]
    )
    coordinates = [
        rng.choice(_EDGE_CASE_DEGREES) if rng.random() < 0.04 else value
        for value in (*pickup, *dropoff)
    ]
    timestamps = [None if rng.random() < 0.05 else ts for ts in (start, end)]
    return (
        _random_trip_id(rng),
        *timestamps,
        *coordinates,
        rng.choice([9.5, -3.0, 0.0, None, math.nan, math.inf, 1e6]),
    )


def _random_vendor_row(rng):
    return rng.choice([_random_trip_id(rng), str(rng.randrange(200))]), rng.choice(
        [1, 1, 1, 2, 3, -7, None]
    )


def _random_complaint(rng):
    vocabulary = [
        "".join(letters) for letters in itertools.product("bdfgkl", "aeiou", "mnprst")
    ]
    words = rng.choices(
        vocabulary,
        weights=[1 / rank for rank in range(1, len(vocabulary) + 1)],
        k=rng.randrange(1, 25),
    )
    base_text = " ".join(
        word + rng.choice(["", "", "", ",", " the", "\n"]) for word in words
    )
    text = rng.choice(
        [
            base_text,
            base_text.upper(),
            "A form letter: bam ban bam",
            rng.choice(_EDGE_CASE_TEXTS),
        ]
    )
    return rng.choice(_DATES[:4] * 3 + _DATES), rng.choice(_PRODUCTS), text


def _format_csv_record(values, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(values)
    return buffer.getvalue()[:-1]


def _make_malformed_line(rng, values, edge_case_fields):
    first, *rest = ["" if value is None else str(value) for value in values]
    fields = [
        first,
        *(
            rng.choice(edge_case_fields) if rng.random() < 0.4 / len(values) else field
            for field in rest
        ),
    ]
    fields = rng.choice(
        [fields] * 8
        + [fields[: rng.randrange(len(fields))], [*fields, "extra"], [*fields, ""]]
    )
    return _format_csv_record(
        fields, rng.choice([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL])
    )


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5)


def _make_line_archive(rng, records):
    """Split records into shuffled line rows from three interleaved files, with large gaps in the line ids."""
    lines, line_id = [], -(2**41)
    for record in records:
        file_name = rng.choice(["a.csv", "a.csv", "b c.csv", "ü.csv"])
        for line in record.split("\n"):
            line_id += rng.choice([1, 1, 1, 70_000, 2**37])
            lines.append((line_id, file_name, line))
    rng.shuffle(lines)
    return lines


def write_edge_case_tables(data_dir, seed=7):
    """Write edge-case tables that are skewed towards one id, one location, one file and one text."""
    rng = random.Random(seed)
    trip_records = [
        _make_malformed_line(rng, _random_trip(rng), _EDGE_CASE_FIELDS)
        for _ in range(500)
    ]
    vendor_records = [
        _make_malformed_line(rng, _random_vendor_row(rng), _EDGE_CASE_CODES)
        for _ in range(200)
    ]
    complaint_records = [_format_csv_record(_random_complaint(rng)) for _ in range(300)]
    complaints = _with_duplicates(rng, [_random_complaint(rng) for _ in range(400)])
    return write_tables(
        data_dir,
        trips=_with_duplicates(rng, [_random_trip(rng) for _ in range(700)]),
        trip_vendors=_with_duplicates(
            rng, [_random_vendor_row(rng) for _ in range(200)]
        ),
        complaints=[
            (index**3 - 1000, *complaint) for index, complaint in enumerate(complaints)
        ],
        trip_lines=_make_line_archive(
            rng,
            _with_duplicates(
                rng, [*trip_records, "id,start,end,a,b,c,d,cost", "9" * 9000]
            ),
        ),
        vendor_lines=_make_line_archive(
            rng, _with_duplicates(rng, [*vendor_records, "id,vendor", "#1,2"])
        ),
        complaint_lines=_make_line_archive(
            rng, [*complaint_records, "", "2015-01-01,Loan", "2015-01-01,Loan,bam,x"]
        ),
        stop_words=[("the",), ("and",), ("of",), ("t",), ("don't",)],
    )
