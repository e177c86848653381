"""Fuzz the JSON and CSV readers with randomly corrupted synthetic text and compare with the standard library parsers."""

import csv
import json
import math
import random
import re

from pulseframe.schema import INPUTS, RECORD_COLUMNS, RECORD_TYPES
from pulseframe.sources.csv_lines import parse_lines
from pulseframe.sources.submissions import parse_bodies
from tests.made_up_tables import csv_line
from tests.support import (
    make_request_body,
    make_dataframe,
    line_rows,
    make_record,
    request_rows,
)


def generate_corrupted_texts(originals, alphabet, count):
    """Yield copies of the originals with up to three characters inserted, replaced or removed."""
    rng = random.Random(0)
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        yield text


def parse_request_body(text):
    """Parse each input field to None, a float or "unreadable". Return None if the body is not a JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    def parse_number(value):
        if value is None or value == "":
            return None
        try:
            return (
                float(value)
                if re.fullmatch(r"[-+.eE0-9\s]+", value, re.ASCII)
                else "unreadable"
            )
        except (TypeError, ValueError):
            return "unreadable"

    try:
        payload = json.loads(
            text, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return (
        [parse_number(payload.get(name)) for name in INPUTS]
        if isinstance(payload, dict)
        else None
    )


def parse_csv_line(text):
    """Parse a CSV line into typed values. Return None if it is malformed."""

    def parse_number(field, data_type):
        if not re.fullmatch(r'"[-+.0-9]*"| *[-+.0-9]* *', field):
            raise ValueError(field)
        (digits,) = next(csv.reader([field.strip() or '""']))
        if not digits or data_type == "double":
            return float(digits) if digits else None
        int(digits).to_bytes(4 if data_type == "int" else 8, signed=True)
        return int(digits)

    try:
        return [
            parse_number(field, data_type)
            for field, data_type in zip(
                text.split(","), RECORD_TYPES.values(), strict=True
            )
        ]
    except (ValueError, OverflowError):
        return None


def test_corrupted_json_bodies_match_reference_parser(spark):
    originals = [
        make_request_body(),
        make_request_body(
            weight="72.5",
            gluc=None,
            smoke=[1, {"a": "b"}],
            alco=True,
            note={"weight": "x"},
        ),
    ]
    originals += ['{"weight":"7","gluc":[1]}', '{"gluc":{"a":[]}}']
    bodies = list(generate_corrupted_texts(originals, '{}[]",:\\ \t\n-+.e0', 40_000))
    parsed = (
        parse_bodies(
            make_dataframe(spark, "api_requests", request_rows(bodies)), INPUTS
        )
        .toArrow()
        .to_pylist()
    )
    assert len(parsed) == len(bodies)
    for row in parsed:
        values = [
            "unreadable" if row[name] and math.isnan(row[name]) else row[name]
            for name in INPUTS
        ]
        text = bodies[row["request_id"]]
        assert (values if row["is_object"] else None) == parse_request_body(text), text


def test_corrupted_csv_lines_match_reference_parser(spark):
    unquoted_line = csv_line(make_record(age=2**31 - 1, gluc=None))
    lines = list(
        generate_corrupted_texts(
            [unquoted_line, '"' + unquoted_line.replace(",", '","') + '"'],
            '", \t\\#-+.e09',
            20_000,
        )
    )
    parsed = (
        parse_lines(
            make_dataframe(spark, "patient_lines", line_rows(lines)), RECORD_TYPES
        )
        .toArrow()
        .to_pylist()
    )
    assert len(parsed) == len(lines)
    for row in parsed:
        values = None if row["malformed"] else [row[name] for name in RECORD_COLUMNS]
        assert values == parse_csv_line(row["line_text"]), row["line_text"]
