"""Flattening landed messages into visits: hand-made messages and a brute-force check on real lines."""

import json
import os

import pytest
from pyspark.sql import functions as F

from encounter_analytics.operators import explode_bundles, lines_to_visits
from encounter_analytics.plans.landing_checks import explode_message_bundles, message_field_profile, quarantine_malformed_lines
from encounter_analytics.schemas import VISIT_DATA_COLUMNS
from encounter_analytics.sources import read_messages

from conftest import data_dir

# Invented clinical messages, including a short bundle, shifted names, a code
# without coding, a bundle without entries and a broken line.
MESSAGES = [
    '{"id":"m1","transactions":{"entry":[{"entry":[{"resource":{"subscriberId":"INS-1"}},{"resource":{"identifier":[{"value":"P1"},{"value":"ALT"}],"name":[{"text":"Trần An"}],"gender":"male","birthDate":"1980","address":[{"text":"1 Main St"}]}},{"resource":{"identifier":[{"value":"MR1"}],"reasonCode":[{"text":"Hypertension"},{"text":"Cough"}]}},{"resource":{"name":[{"text":"Dr A"}]}},{"resource":{"name":"General"}},{"resource":{"name":"Cardiology"}},{"resource":{"name":"R1"}},{"resource":{"requester":{"display":"Dr A"},"code":{"coding":[{"display":"ECG"},{"display":"EKG"}]}}},{"resource":{"requester":{"display":"Dr B"},"code":{"coding":[{"display":"Blood test"}]}}}]},{"entry":[{"resource":{"name":[{"text":"Le Binh"}]}}]}]}}',
    '{"id":"m2","transactions":{"entry":[]}}',
    '{"id":"m3","transactions":{"entry":[{"entry":[{"resource":{"name":[{"text":"Vo Chi"}]}},{"resource":{"name":"General"}},{"resource":{"name":"Cardiology"}},{"resource":{"name":"R1"}}]}]}}',
    '{"id":"m4","transactions":{"entry":[{"entry":[{"resource":{"code":{"text":"no coding"}}}]},{}]}}',
    "{broken",
]


def _flat(spark, bodies):
    lines = spark.createDataFrame([(b,) for b in bodies], "body string")
    return lines_to_visits(lines).collect()


def test_hand_made_messages(spark):
    got = _flat(spark, MESSAGES)
    assert len(got) == 5
    full = [r for r in got if r.subscriber_id == "INS-1"][0].asDict()
    assert full == {
        "id": "m1", "subscriber_id": "INS-1", "patient_id": "P1", "medical_record": "MR1", "patient_name": "Trần An",
        "gender": "male", "birth_date": "1980", "address": "1 Main St", "doctor_name": "Dr A", "faculty": "Cardiology",
        "room": "R1", "hospital_name": "General", "diagnosis": "Hypertension", "requester": "Dr A",
        "services": ["ECG", "Blood test"],
    }
    short = [r for r in got if r.patient_name == "Le Binh"][0]
    assert short.services == [] and short.doctor_name is None
    shifted = [r for r in got if r.patient_name == "Vo Chi"][0]
    assert (shifted.hospital_name, shifted.faculty, shifted.room, shifted.doctor_name) == ("Cardiology", "R1", None, None)
    m4 = sorted((r for r in got if r.id == "m4"), key=lambda r: r.services is None)
    assert m4[0].services == [None]
    assert m4[1].services is None and all(m4[1][c] is None for c in VISIT_DATA_COLUMNS if c != "id")


def test_number_birth_dates_and_missing_id(spark):
    got = _flat(spark, ['{"transactions":{"entry":[{"entry":[{"resource":{"birthDate":1980,"name":[{}]}}]}]}}'])
    assert len(got) == 1 and got[0].id is None and got[0].birth_date == "1980" and got[0].patient_name is None


def test_damaged_parts_leave_the_rest_of_a_message_alone(spark):
    # Invented messages whose bundles, entries or codes are not objects.
    good = '{"entry":[{"resource":{"gender":"male","code":"plain text"}},{"resource":{"code":{"coding":[{"display":"ECG"}]}}}]}'
    bodies = ['{"id":"a","transactions":{"entry":[5,%s,null]}}' % good, '{"id":"b","transactions":{"entry":[{"entry":[5,{"resource":{"gender":"x"}}]},[5]]}}']
    got = sorted((r.id, r.gender or "", r.services) for r in _flat(spark, bodies))
    assert got == [("a", "", None), ("a", "", None), ("a", "male", [None, "ECG"]), ("b", "", None), ("b", "x", [])]
    lines = spark.createDataFrame([(1, bodies[0]), (2, bodies[1])], "line_id long, body string")
    sizes = sorted((r.line_id, r.bundle_index, -1 if r.n_resources is None else r.n_resources) for r in explode_message_bundles(lines).collect())
    assert sizes == [(1, 0, -1), (1, 1, 2), (1, 2, -1), (2, 0, 2), (2, 1, -1)]
    assert quarantine_malformed_lines(lines.selectExpr("*", "'f' source_file", "1 line_no")).count() == 0


def test_quarantine_reasons(spark):
    # The invented messages plus made-up malformed bodies.
    bodies = MESSAGES + ["", "  ", "null", "[]", '"text"', "{}", '{"id":"x"}', '{"transactions":null}']
    lines = spark.createDataFrame([(i, "f", i + 1, b) for i, b in enumerate(bodies)],
                                  "line_id long, source_file string, line_no int, body string")
    got = {r.body: r.reason for r in quarantine_malformed_lines(lines).collect()}
    assert got == {
        '{"id":"m2","transactions":{"entry":[]}}': "no_bundles", "{broken": "not_json_object",
        "": "not_json_object", "  ": "not_json_object", "null": "not_json_object", "[]": "not_json_object",
        '"text"': "not_json_object", "{}": "no_bundles", '{"id":"x"}': "no_bundles",
        '{"transactions":null}': "no_bundles",
    }


def test_json_file_reader_with_declared_schema(spark, scratch):
    path = f"{scratch}/landing.jsonl"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(MESSAGES[:4]) + "\n")
    messages = read_messages(spark, path)
    assert messages.where(F.size("message.transactions.entry") > 0).count() == 3
    assert explode_bundles(messages, keep=["source_file"]).count() == 5


# --- brute force: the same rules written as plain Python over json.loads --------


def _nth(values, k):
    present = [v for v in values if v is not None]
    return present[k] if len(present) > k else None


def _text(value):
    """A JSON field declared as text: strings as they are, anything else as compact JSON."""
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _first_text(name):
    try:
        parsed = json.loads(name) if name is not None else None
    except ValueError:
        return None
    if isinstance(parsed, list) and parsed and isinstance(parsed[0], dict):
        return _text(parsed[0].get("text"))
    return None


def _first(arr, field):
    if not isinstance(arr, list) or not arr or not isinstance(arr[0], dict):
        return None
    return _text(arr[0].get(field))


def brute_force_visits(body):
    try:
        msg = json.loads(body)
    except ValueError:
        return []
    if not isinstance(msg, dict) or not isinstance(msg.get("transactions"), dict):
        return []
    bundles = msg["transactions"].get("entry")
    if not isinstance(bundles, list):
        return []
    out = []
    for bundle in bundles:
        entries = bundle.get("entry") if isinstance(bundle, dict) else None
        if not isinstance(entries, list):
            out.append((_text(msg.get("id")),) + (None,) * 14)
            continue
        res = [e.get("resource") if isinstance(e, dict) else None for e in entries]
        res = [r if isinstance(r, dict) else {} for r in res]
        field = lambda f: [r.get(f) for r in res]
        names = [_text(n) for n in field("name")]
        idents = field("identifier")
        codes = [c for c in field("code") if c is not None]
        out.append((
            _text(msg.get("id")),
            _text(_nth(field("subscriberId"), 0)),
            _first(_nth(idents, 0), "value"),
            _first(_nth(idents, 1), "value"),
            _first_text(_nth(names, 0)),
            _text(_nth(field("gender"), 0)),
            _text(_nth(field("birthDate"), 0)),
            _first(_nth(field("address"), 0), "text"),
            _first_text(_nth(names, 1)),
            _nth(names, 3),
            _nth(names, 4),
            _nth(names, 2),
            _first(_nth(field("reasonCode"), 0), "text"),
            _text((_nth(field("requester"), 0) or {}).get("display")),
            tuple(_first(c.get("coding"), "display") for c in codes),
        ))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flatten_matches_brute_force(spark, scale):
    lines = spark.read.parquet(f"{data_dir(scale)}/landing_lines.parquet")
    expected = sorted((v for r in lines.select("body").collect() for v in brute_force_visits(r.body)), key=repr)
    got = sorted(
        (tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in lines_to_visits(lines).collect()), key=repr
    )
    assert got == expected


def test_landed_text_files_carry_their_path(spark, scratch):
    from encounter_analytics.sources import read_landed_text

    path = f"{scratch}/day/landing.jsonl"
    os.makedirs(f"{scratch}/day")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(MESSAGES) + "\n")
    lines = read_landed_text(spark, f"{scratch}/day")
    assert lines.columns == ["source_file", "body"]
    assert {r.source_file.removeprefix("file:") for r in lines.collect()} == {path}
    assert lines_to_visits(lines).count() == 5


@pytest.mark.parametrize("columns", [["services"], ["faculty", "diagnosis"], ["patient_id", "room", "requester"]])
def test_narrow_parse_gives_the_same_values(spark, columns):
    lines = spark.read.parquet(f"{data_dir('odd')}/landing_lines.parquet")
    full = lines_to_visits(lines).select("id", *columns)
    narrow = lines_to_visits(lines, columns=columns)
    assert narrow.columns == ["id", *columns]
    assert sorted(map(repr, narrow.collect())) == sorted(map(repr, full.collect()))


def test_field_profile_counts_lines_and_values(spark):
    # Made-up messages with mixed types, repeated names and lines that are not messages.
    bodies = ['{"a":[{"b":1},{"b":"x"},5,[null]],"c":{"d":true,"d":2}}', '{"a":[{"b":2.5}],"\\u0063":{}}', "[1]", "{", "{}"]
    lines = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "n int, body string").selectExpr(
        "timestamp_seconds(n) landed_at", "body"
    )
    got = message_field_profile(lines).selectExpr("path", "type", "lines", "occurrences", "unix_seconds(first_landed_at)", "unix_seconds(last_landed_at)")
    assert {tuple(r) for r in got.collect()} == {
        ("a", "list", 2, 2, 0, 1), ("a[]", "object", 2, 3, 0, 1), ("a[]", "number", 1, 1, 0, 0), ("a[]", "list", 1, 1, 0, 0),
        ("a[][]", "null", 1, 1, 0, 0), ("a[].b", "number", 2, 2, 0, 1), ("a[].b", "string", 1, 1, 0, 0),
        ("c", "object", 2, 2, 0, 1), ("c.d", "number", 1, 1, 0, 0),
    }
