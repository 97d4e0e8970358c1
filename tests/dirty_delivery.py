"""Generate synthetic, deliberately corrupted CSV records for tests."""

import random

from stallbook.schema import TABLES, TIMESTAMP

_DIRTY_TIMESTAMPS = (
    "2018-02-28",
    "2017-10-15 00:30:00",
    "2018-02-30 00:00:00",
    "2018-01-01 24:00:00",
    "2018-01-01 23:59:60",
    "0000-00-00 00:00:00",
    "0000-01-01",
    "1500-02-28",
    "2018-1-1",
    "2018-01-01T10:00:00",
    "2018-01-01 10:00",
    " 2018-01-01",
    '"2018-01-01\n"',
    "now",
)
_DIRTY_NUMBERS = (
    *(
        "4.0",
        "04",
        "-0",
        "1.5",
        "0",
        "6",
        "32768",
        "-2147483648",
        "2147483648",
        "0.005",
        "-0.005",
    ),
    *(
        "99999999.994",
        "99999999.995",
        "9999999.999999995",
        "0." + "4" * 60,
        "0" * 60 + "7",
    ),
    *("9" * 50, "1e3", "+1", " 1", "1.", ".5", '"1,5"', '"3\n"', "٣", "nan"),
)
_DIRTY_STRINGS = (
    *(
        '"a,b"',
        '"say ""hi"""',
        '""""',
        'in"side',
        'back\\"',
        '"ends\\"',
        " padded ",
        "\ttab\r",
    ),
    *('"two\nlines"', '"\n\n"', "bare\nfeed", "ção", "😀😀", "x" * 101, "none", " NA"),
)
_DIRTY_COMMON_VALUES = (
    "",
    '""',
    "NA",
    '"N/A"',
    "NULL",
    "null",
    "NaN",
    '"open',
    '"shut"late',
    "one,more",
)


def _generate_field_value(rng, field):
    if field.name.endswith("_id") and field.type == "string":
        valid_value = f"k{rng.randrange(40)}"
        dirty_values = _DIRTY_STRINGS
    elif field.type == "string":
        valid_value = rng.choice(("AB", "01", '"ab"'))
        dirty_values = _DIRTY_STRINGS
    elif field.type == TIMESTAMP:
        valid_value = "2018-03-04 05:06:07"
        dirty_values = _DIRTY_TIMESTAMPS
    else:
        valid_value = rng.choice(("1", "1.0", "2"))
        dirty_values = _DIRTY_NUMBERS
    return rng.choices(
        (valid_value, rng.choice(dirty_values), rng.choice(_DIRTY_COMMON_VALUES)),
        (82, 14, 4),
    )[0]


def generate_dirty_records(seed, records_per_table=250):
    """Generate records for every table except category_translation, plus one unknown table."""
    rng = random.Random(seed)
    records = [("returns", "a,b", b"1,2")]
    for spec in TABLES.values():
        if spec.name == "category_translation":
            continue
        fields = list(spec.fields)
        layouts = [
            (spec.columns, fields),
            (
                [f"\t{field.name.upper()}\u00a0 " for field in fields[::-1]],
                fields[::-1],
            ),
            (
                ["extra", *spec.columns[:-1], spec.columns[0]],
                [fields[0], *fields[:-1], fields[0]],
            ),
        ]
        for _ in range(records_per_table):
            [(names, layout)] = rng.choices(layouts, (6, 3, 1))
            text = ",".join(_generate_field_value(rng, field) for field in layout)
            data = text.encode(spec.encoding, "replace")
            corrupted_variants = (
                data[: len(data) // 2],
                data + b"\xff",
                data + b"\xed\xa0\x80",
                b"",
            )
            data = rng.choice(corrupted_variants) if rng.random() < 0.05 else data
            records.append((spec.name, ",".join(names), data))
        records.append(
            (spec.name, ",".join(spec.columns), ",".join(spec.columns).encode())
        )
    ids = rng.sample(range(10**12), len(records))
    return [(record_id, *record) for record_id, record in zip(ids, records)]
