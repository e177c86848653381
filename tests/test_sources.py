"""Tests for parsing CSV lines, request bodies and forms. All inputs, including malformed ones, are synthetic."""

import json

import pytest

from pulseframe.schema import RECORD_COLUMNS, RECORD_TYPES
from pulseframe.screening import submissions
from pulseframe.sources import files
from pulseframe.sources.csv_lines import infer_types, parse_lines
from tests.made_up_tables import csv_line
from tests.support import (
    BASE_INPUTS,
    make_request_body,
    form_rows,
    make_dataframe,
    line_rows,
    make_record,
    request_rows,
)


def parse(spark, lines):
    parsed_df = parse_lines(
        make_dataframe(spark, "patient_lines", line_rows(lines)), RECORD_TYPES
    )
    return {row.line_text: row for row in parsed_df.collect()}


def collect_errors(validated_df, sort_key="request_id"):
    return [
        (row.error_code, row.error_field)
        for row in validated_df.orderBy(sort_key).collect()
    ]


def test_headers_and_blank_lines_are_skipped(spark):
    assert not parse(
        spark, [",".join(RECORD_COLUMNS), '"id","age"', " id ,x", "id", "", "   "]
    )


def test_parses_valid_numeric_formats(spark):
    weights = {
        "72": 72,
        '"72.5"': 72.5,
        "  72 ": 72,
        "+072.": 72,
        "-.5": -0.5,
        "": None,
        '""': None,
        "  ": None,
    }
    lines = {
        csv_line(make_record(id=2**63 - 1, age=-(2**31), weight=text)): value
        for text, value in weights.items()
    }
    parsed = {
        text: (row.malformed, row.id, row.age, row.weight)
        for text, row in parse(spark, lines).items()
    }
    assert parsed == {
        text: (False, 2**63 - 1, -(2**31), weight) for text, weight in lines.items()
    }


@pytest.mark.parametrize("separator", [";", "\t", "|"])
def test_parses_with_custom_separator(spark, separator):
    lines = [
        separator.join(RECORD_COLUMNS),
        csv_line(make_record(age=None)).replace(",", separator),
        csv_line(make_record()),
    ]
    parsed_df = parse_lines(
        make_dataframe(spark, "patient_lines", line_rows(lines)),
        RECORD_TYPES,
        separator,
    ).orderBy("line_id")
    assert [(row.malformed, row.age, row.weight) for row in parsed_df.collect()] == [
        (False, None, 60),
        (True, None, None),
    ]


def test_empty_fields_parse_as_all_null_record(spark):
    (row,) = parse(spark, ["," * 12]).values()
    assert not row.malformed and all(row[name] is None for name in RECORD_COLUMNS)


def test_malformed_lines_keep_raw_text_and_have_null_fields(spark):
    valid_line = csv_line(make_record())
    overrides = [
        {"weight": text}
        for text in (
            "NA",
            "68kg",
            "68d",
            '"68,5"',
            "1e2",
            "NaN",
            '" 68"',
            "\t68",
            "9" * 400,
        )
    ]
    overrides += [
        {"height": "158.0"},
        {"height": "１５８"},
        {"age": 2**31},
        {"id": 2**63},
        {"cardio": '"1'},
    ]
    lines = [csv_line(make_record(**override)) for override in overrides]
    lines += [
        valid_line[:-2],
        valid_line + ",",
        valid_line + "\n",
        valid_line.replace(",", ";"),
        "identifier,age",
        "\t",
    ]
    parsed = parse(spark, lines)
    assert set(parsed) == set(lines)
    assert all(
        row.malformed and row.id is None and row.gender is None
        for row in parsed.values()
    )


def test_infers_narrowest_type_that_fits_all_values(spark):
    lines = [
        "a,b,c,d,e,f",
        "1, 2 ,3,4,,1",
        f'-1,{2**31},{2**63},"4,5","",1e3',
        "too,short",
    ]
    inferred_df = infer_types(
        make_dataframe(spark, "patient_lines", line_rows(lines)),
        list("abcdef"),
        ["file_name"],
    )
    assert sorted(tuple(row)[1:] for row in inferred_df.collect()) == [
        ("a", "int", 2, 0),
        ("b", "bigint", 2, 0),
        ("c", "double", 2, 0),
        ("d", "string", 2, 0),
        ("e", "string", 0, 2),
        ("f", "double", 2, 0),
    ]


def test_request_body_must_be_single_valid_json_object(spark):
    body = make_request_body()
    valid_bodies = [
        body,
        f" \n{body}\t",
        "{}",
        json.dumps(BASE_INPUTS, indent=2),
        make_request_body(seal="1", note="]}\"'" * 20_000),
    ]
    invalid_bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        '""',
        '"x"',
        "[]",
        f"[{body}]",
        body[:-1],
        body + "x",
        body + body,
    ]
    invalid_bodies += [
        f"{body},{body}",
        body + "]",
        body + ',{"seal":"1"}]',
        body[:-1] + ",}",
        body.replace('"', "'"),
    ]
    invalid_bodies += [
        '{"weight":NaN}',
        '{"weight":070}',
        "{weight:70}",
        '{"gluc":[1}]}',
        '{}],"items":[{},{}',
    ]
    parsed_df = submissions.parse_requests(
        make_dataframe(
            spark, "api_requests", request_rows(valid_bodies + invalid_bodies)
        )
    )
    flags = [row.is_object for row in parsed_df.orderBy("request_id").collect()]
    assert dict(zip(valid_bodies + invalid_bodies, flags)) == {
        **dict.fromkeys(valid_bodies, True),
        **dict.fromkeys(invalid_bodies, False),
    }


def test_uses_last_top_level_key_with_exact_name(spark):
    weights = {
        '{"weight":1,"weight":2}': 2,
        '{"weight":1,"weight":null}': None,
        '{"Weight":1}': None,
        '{"previous":{"weight":1}}': None,
        '{"w\\u0065ight":"\\u0037"}': 7,
        '{"weight":7.05E+1}': 70.5,
        '{"weight":123456789012345678901234567890}': 1.2345678901234568e29,
        '{"weight":1e999}': float("inf"),
    }
    parsed_df = submissions.parse_requests(
        make_dataframe(spark, "api_requests", request_rows(weights))
    )
    assert [row.weight for row in parsed_df.orderBy("request_id").collect()] == list(
        weights.values()
    )


def test_accepts_large_bodies_and_rejects_infinity_strings(spark):
    def make_body_with_member(member_json):
        return make_request_body()[:-1] + f", {member_json}}}"

    expected_errors = {
        make_body_with_member('"deep": ' + "[" * 1100 + "]" * 1100): (None, None),
        make_body_with_member('"long": ' + "7" * 1200): (None, None),
        make_body_with_member(
            f'"a": "\\\\", "{"k" * 60_000}\\"\\u00e9" : "{"v" * 300}"'
        ): (None, None),
        make_body_with_member('"weight": 70.' + "0" * 1200): (None, None),
        make_body_with_member(f'"{"k" * 60_000}\\x": 1'): ("body", None),
        make_body_with_member('"weight": ' + "7" * 1200): ("range", "weight"),
        make_body_with_member('"weight": -1e999'): ("range", "weight"),
        make_request_body(weight='"Infinity"'): ("format", "weight"),
        make_body_with_member('"weight": "\\u0022-Infinity\\u0022"'): (
            "format",
            "weight",
        ),
    }
    requests_df = make_dataframe(spark, "api_requests", request_rows(expected_errors))
    assert collect_errors(submissions.check_requests(requests_df)) == list(
        expected_errors.values()
    )


def test_each_rule_set_reports_its_first_validation_error(spark):
    no_error = (None, None)
    cases = [
        # Input overrides, then the expected errors from the service, predictor and form rule sets.
        ({"height": None}, ("missing", "height"), no_error, ("missing", "height")),
        (
            {"height": ""},
            ("missing", "height"),
            ("format", "height"),
            ("missing", "height"),
        ),
        (
            {"height": " "},
            ("format", "height"),
            ("format", "height"),
            ("missing", "height"),
        ),
        ({"age_years": 17}, ("range", "age_years"), no_error, no_error),
        ({"gender": "1.0"}, no_error, no_error, no_error),
        ({"gender": 1.5}, ("range", "gender"), ("range", "gender"), no_error),
        ({"gender": "F"}, ("format", "gender"), ("format", "gender"), no_error),
        ({"ap_lo": 110, "gluc": 4}, *[("pressure_order", "ap_lo")] * 3),
        ({"height": 150, "weight": 150}, no_error, no_error, ("bmi", "weight")),
        (
            {"age_years": 130, "weight": "abc"},
            ("range", "age_years"),
            ("range", "age_years"),
            ("format", "weight"),
        ),
        (
            {"age_years": 130, "active": None},
            ("missing", "active"),
            ("range", "age_years"),
            ("missing", "active"),
        ),
    ]
    overrides, service_errors, predictor_errors, form_errors = map(list, zip(*cases))
    requests_df = make_dataframe(
        spark,
        "api_requests",
        request_rows(make_request_body(**override) for override in overrides),
    )
    forms = form_rows({**BASE_INPUTS, **override} for override in overrides)
    assert collect_errors(submissions.check_requests(requests_df)) == service_errors
    assert (
        collect_errors(submissions.check_requests_with_defaults(requests_df))
        == predictor_errors
    )
    assert (
        collect_errors(
            submissions.check_forms(make_dataframe(spark, "intake_forms", forms)),
            "form_id",
        )
        == form_errors
    )


def test_json_round_trip_preserves_doubles_and_unicode(spark, tmp_path):
    document = {"numbers": [0.1 + 0.2, 5e-324, -1e300], "text": "huyết áp"}
    files.write_json(spark, f"{tmp_path}/new/document.json", document)
    assert files.read_json(spark, f"{tmp_path}/new/document.json") == document
    with pytest.raises(ValueError, match="not JSON compliant"):
        files.write_json(spark, f"{tmp_path}/new/document.json", [float("inf")])


def test_directory_is_unpublished_after_failed_rewrite(spark, tmp_path):
    output_dir = str(tmp_path)
    assert not files.is_published(spark, output_dir)
    with files.publishing(spark, output_dir):
        pass
    assert files.is_published(spark, output_dir)
    with pytest.raises(KeyError), files.publishing(spark, output_dir):
        raise KeyError
    assert not files.is_published(spark, output_dir)
