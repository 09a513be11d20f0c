from decimal import Decimal

from pyspark.sql.types import StructType

from quaymark.sources.json_lines import decode_lines
from tests.support import frame

# Synthetic lines, many deliberately invalid, mapped to their expected status and non-null values.
LINES = {
    None: ("blank",),
    "   ": ("blank",),
    "\t": ("malformed",),
    '{"id": 1} trailing': ("malformed",),
    '{"id": 1}, 5': ("malformed",),
    '{"id": 1}]': ("malformed",),
    '{"id": 1,}': ("malformed",),
    '{"id": 01}': ("malformed",),
    '{"rate": NaN}': ("malformed",),
    '{"name": "raw\ttab"}': ("malformed",),
    '﻿{"id": 1}': ("malformed",),
    '[{"id": 1}]': ("malformed",),
    '{"id": "1"}': ("bad_type",),
    '{"id": 1.0}': ("bad_type",),
    '{"id": 1e2}': ("bad_type",),
    '{"id": 2147483648}': ("bad_type",),
    '{"name": 5}': ("bad_type",),
    '{"name": {"id": 1}}': ("bad_type",),
    '{"rate": 9999.995}': ("bad_type",),
    '{"rate": 1e400}': ("bad_type",),
    "{}": ("loaded",),
    '{"ID": "x", "id": null, "more": {"id": "x"}}': ("loaded",),
    ' {"i\\u0064": -0, "name": "\\ud83c\\udfac"}\r\n': ("loaded", 0, "🎬"),
    '{"rate": -2.495}': ("loaded", Decimal("-2.50")),
    '{"rate": 100.5e-2}': ("loaded", Decimal("1.01")),
    '{"rate": 2.49499999999999999999999999}': ("loaded", Decimal("2.49")),
    '{"rate": 2.494' + "9" * 40 + "}": ("loaded", Decimal("2.49")),
    '{"name": "\\"1", "rate": -249.4'
    + "9" * 20
    + "e-2}": ("loaded", '"1', Decimal("-2.49")),
    '{"rate": 1e-999999999}': ("loaded", Decimal("0.00")),
    '{"rate": 3}': ("loaded", Decimal("3.00")),
}


def test_json_lines_are_parsed_strictly(spark):
    schema = StructType.fromDDL("id int, name string, rate decimal(6,2)")
    decoded = decode_lines(frame(spark, "line string", LINES), "line", schema).collect()
    assert {
        line: tuple(v for v in values if v is not None) for line, *values in decoded
    } == LINES
