"""Remittance parsing, flattening, validation and reconciliation on small bodies.

All message bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from carebook.operators import remit
from carebook.sources.tables import SCHEMAS

GOOD = {"claim_id": 11, "check_no": "C1", "payer": "P", "paid_date": "2024-03-01",
        "lines": [{"line": 1, "cpt": "A", "paid": 10.5, "adjustments": [{"code": "CO-45", "amount": 1.0},
                                                                        {"code": "PR-1", "amount": 2.0}]},
                  {"line": 2, "cpt": "B", "paid": "4.5", "adjustments": []}]}
NO_DATE = {"claim_id": 12, "check_no": "C2", "payer": "P", "lines": [{"line": 1, "cpt": "A", "paid": "x",
                                                                       "adjustments": []}],
           "remark_codes": ["N1"]}
NO_LINES = {"claim_id": 13, "check_no": "C3", "payer": "Q", "paid_date": "2024-02-30", "lines": []}
BODIES = [json.dumps(GOOD), json.dumps(NO_DATE), json.dumps(NO_LINES), '{"claim_id": 14, "lines": [',
          "<html><body>502 Bad Gateway</body></html>"]


@pytest.fixture()
def messages(spark):
    rows = [(i + 1, dt.datetime(2024, 3, 1, 0, i), "api", "P", b) for i, b in enumerate(BODIES)]
    return spark.createDataFrame(rows, SCHEMAS["remit_messages"])


def test_parse(messages):
    rows = {r.msg_id: r for r in remit.remit_parse(messages).collect()}
    assert rows[1].parsed and rows[1].claim_id == 11 and rows[1].paid_date == dt.date(2024, 3, 1)
    assert rows[1].line_count == 2 and rows[1].paid_total == pytest.approx(15.0) and rows[1].remark_codes is None
    assert rows[2].paid_date is None and rows[2].remark_codes == ["N1"] and rows[2].paid_total is None
    assert rows[3].paid_date is None and rows[3].line_count == 0 and rows[3].paid_total is None
    for k in (4, 5):
        assert not rows[k].parsed and rows[k].claim_id is None and rows[k].line_count is None


@pytest.mark.parametrize("body, claim_id", [
    ('{"claim_id": 7}', 7), (' {"claim_id": "7"}\n', 7), ('{"claim_id": 6, "claim_id": 7}', 7),
    ('{"claim_id": 7, "lines": 5}', 7), ("{}", None),
])
def test_valid_objects_are_parsed(spark, body, claim_id):
    row = remit.remit_parse(spark.createDataFrame([(1, None, "api", "P", body)], SCHEMAS["remit_messages"])).first()
    assert row.parsed and row.claim_id == claim_id


def test_anything_but_one_valid_object_is_malformed(spark):
    bad = ['{"claim_id": 1} junk', '{"claim_id": 1}{"b": 2}', '{"claim_id": 1}, {"b": 2}', "{'claim_id': 1}",
           '{"claim_id":2}],"end":1} junk', '{"claim_id":2}]}', '{"claim_id":2}],"more":[{}', '{"claim_id":2}],"list":[{}',
           '{"payer": "a\tb"}', '{"claim_id": NaN}', '{"claim_id": 1,}', '[{"claim_id": 1}]', "null", "1", '"x"', "", None]
    frame = spark.createDataFrame([(i, None, "api", "P", b) for i, b in enumerate(bad)], SCHEMAS["remit_messages"])
    assert not [bad[r.msg_id] for r in remit.remit_parse(frame).collect() if r.parsed or r.claim_id is not None]
    kept = {r.msg_id: r.corrupt_record for r in remit.remit_bad_records(frame).collect()}
    assert kept == dict(enumerate(bad))
    assert remit.remit_flatten(frame).isEmpty()


def test_amounts_are_plain_decimals(spark):
    body = json.dumps({"lines": [{"paid": "12d"}, {"paid": " 3.5 "}, {"paid": 1e-2}]})
    frame = spark.createDataFrame([(1, None, "api", "P", body)], SCHEMAS["remit_messages"])
    assert remit.remit_parse(frame).first().paid_total == pytest.approx(3.51)


def test_flatten(messages):
    rows = sorted((r.msg_id, r.line_pos, r.adj_pos, r.paid, r.adj_code) for r in remit.remit_flatten(messages).collect())
    assert rows == [(1, 0, 0, 10.5, "CO-45"), (1, 0, 1, 10.5, "PR-1"), (1, 1, None, 4.5, None), (2, 0, None, None, None)]


def test_adjustment_codes(messages):
    rows = {r.msg_id: r for r in remit.remit_adjustment_codes(messages).collect()}
    assert rows[1].all_codes == ["CO-45", "PR-1"] and rows[1].co_codes == ["CO-45"]
    assert rows[1].co_amount == 1.0 and rows[1].has_pr
    assert rows[3].all_codes == [] and rows[3].adjustments == 0 and rows[3].co_amount == 0.0 and not rows[3].has_pr
    assert set(rows) == {1, 2, 3}


def test_validation():
    valid = json.loads(json.dumps(GOOD))
    valid["lines"][1]["paid"] = 4.5
    assert remit.validate_body(json.dumps(valid)) == (True, [], [], [])
    assert remit.validate_body(json.dumps(GOOD)) == (True, [], [], ["lines"])  # a quoted amount is mistyped
    ok, missing, extra, mistyped = remit.validate_body(json.dumps(NO_DATE))
    assert ok and missing == ["paid_date"] and extra == ["remark_codes"] and mistyped == ["lines"]
    assert remit.validate_body(json.dumps(NO_LINES)) == (True, [], [], ["paid_date"])
    assert remit.validate_body(BODIES[3]) == (False, None, None, None)
    assert remit.validate_body("[1, 2]") == (False, None, None, None)


def test_validation_udf_and_reasons(messages):
    v = remit.remit_schema_validation(messages)
    rows = {r.msg_id: r for r in v.withColumn("reasons", remit.dead_letter_reasons(v)).collect()}
    assert not rows[1].valid and rows[1].reasons == ["bad_lines"] and rows[1].mistyped == ["lines"]
    assert rows[3].reasons == [] and rows[3].mistyped == ["paid_date"]
    assert rows[2].reasons == ["bad_lines"] and rows[5].reasons == ["not_json"] and rows[5].missing is None


def test_bad_records_modes(messages):
    perm = {r.msg_id: r for r in remit.remit_bad_records(messages).collect()}
    assert perm[4].corrupt_record == BODIES[3] and perm[1].corrupt_record is None and perm[1].check_no == "C1"
    assert remit.remit_bad_records(messages, "drop").count() == 3
    with pytest.raises(ValueError, match="message 4"):
        remit.remit_bad_records(messages, "fail")


def test_three_valued_all_any(spark, messages):
    claims = spark.createDataFrame([(11, 20.0), (11, 5.0), (12, 1.0), (13, 1.0), (99, 1.0), (11, None)],
                                   "claim_id long, charge double")
    got = sorted(((r.claim_id, r.charge, r.remit_lines, r.above_all, r.above_any)
                  for r in remit.charge_vs_remit_lines(claims, messages).collect()), key=repr)
    assert got == sorted([
        (11, 20.0, 2, True, True), (11, 5.0, 2, False, True), (12, 1.0, 1, None, None),
        (13, 1.0, 0, True, False), (99, 1.0, 0, True, False), (11, None, 2, None, None),
    ], key=repr)


def _body(claim_id, paid_date, lines):
    return json.dumps({"claim_id": claim_id, "check_no": "K", "payer": "P", "paid_date": paid_date, "lines": lines})


def _line(paid, *codes):
    return {"line": 1, "cpt": "A", "paid": paid, "adjustments": [{"code": c, "amount": 1.0} for c in codes]}


def test_denial_rate_trend_months_and_copies(spark):
    jan = _body(1, "2024-01-05", [_line(0, "CO-16"), _line(5, "CO-45")])
    rows = [
        (1, dt.datetime(2024, 1, 5), "api", "P", jan),
        (1, dt.datetime(2024, 1, 7), "api", "P", jan),  # redelivered copy
        (2, dt.datetime(2024, 3, 10), "sftp", "P",
         _body(2, "2024-03-10", [_line(0, "PI-204"), {"line": 2, "cpt": "B", "paid": 4}])),
        (3, dt.datetime(2024, 5, 1), "api", "P",
         _body(3, "2024-05-01", [_line(0, " OA-97 "), _line(1, "CO-1970"), _line(2, "PR-2")])),
        (4, dt.datetime(2024, 5, 2), "api", "P", '{"claim_id": 4, "lines": ['),
        (5, dt.datetime(2024, 1, 9), "api", "Q", _body(5, "2024-01-09", [])),
    ]
    got = sorted(tuple(r) for r in remit.payer_denial_rate_trend(
        spark.createDataFrame(rows, SCHEMAS["remit_messages"])).collect())
    assert [g[:4] for g in got] == [("P", dt.date(2024, 1, 1), 2, 1), ("P", dt.date(2024, 3, 1), 2, 1),
                                    ("P", dt.date(2024, 5, 1), 3, 1)]
    assert [g[4:] for g in got[:2]] == [(0.5, 0.5, 0.5), (0.5, 0.5, 0.5)]
    assert got[2][4:] == pytest.approx((1 / 3, (0.5 + 1 / 3) / 2, 2 / 5))


def test_payment_lag_cohorts(spark):
    d = dt.date
    claims = spark.createDataFrame([
        (1, d(2024, 1, 10), " acme ", d(2024, 1, 12), d(2024, 2, 11)),
        (2, d(2024, 1, 31), "ACME", d(2024, 2, 2), None),
        (3, d(2024, 1, 15), "ACME", None, d(2024, 3, 1)),
        (4, d(2024, 2, 3), "BETA", d(2024, 2, 5), d(2024, 2, 15)),
    ], "claim_id bigint, date_of_service date, primary_insurance_carrier_name string, "
       "primary_first_filed_date date, date_paid_in_full date")
    copy = _body(2, "2024-02-22", [_line(7)])
    msgs = spark.createDataFrame([
        (10, dt.datetime(2024, 1, 23), "api", "P", _body(1, "2024-01-22", [_line(5, "CO-45")])),
        (11, dt.datetime(2024, 1, 21), "api", "P", _body(1, "2024-01-20", [_line(0, "CO-16")])),  # pays nothing
        (12, dt.datetime(2024, 2, 2), "api", "P", _body(1, "2024-02-01", [_line("3")])),
        (13, dt.datetime(2024, 2, 23), "api", "P", copy),
        (13, dt.datetime(2024, 2, 25), "api", "P", copy),  # redelivered copy
        (14, dt.datetime(2024, 2, 1), "api", "P", _body(99, "2024-01-01", [_line(1)])),
        (15, dt.datetime(2024, 2, 1), "api", "P", "<html>502</html>"),
    ], SCHEMAS["remit_messages"])
    got = {(r.service_month, r.carrier): r for r in remit.claim_payment_lag_cohorts(claims, msgs).collect()}
    assert set(got) == {(d(2024, 1, 1), "ACME"), (d(2024, 2, 1), "BETA")}
    a = got[(d(2024, 1, 1), "ACME")]
    assert (a.claims, a.filed_claims, a.first_paid_claims, a.paid_in_full_claims) == (3, 2, 2, 1)
    assert (a.avg_days_to_first_payment, a.median_days_to_first_payment) == (15.0, 15.0)
    assert (a.avg_days_to_full_payment, a.median_days_to_full_payment) == (30.0, 30.0)
    assert a.paid_in_full_share == pytest.approx(1 / 3)
    b = got[(d(2024, 2, 1), "BETA")]
    assert (b.claims, b.filed_claims, b.first_paid_claims, b.avg_days_to_first_payment) == (1, 1, 0, None)
    assert (b.median_days_to_first_payment, b.median_days_to_full_payment, b.paid_in_full_share) == (None, 10.0, 1.0)


def test_per_claim_uses_earliest_copy(spark):
    good = _body(7, "2024-01-02", [_line(4), _line(None)])
    rows = [
        (1, dt.datetime(2024, 1, 1), "api", "P", '{"claim_id": 8, "lines": ['),  # earliest copy unreadable
        (1, dt.datetime(2024, 1, 3), "api", "P", _body(8, "2024-01-02", [_line(9)])),
        (2, dt.datetime(2024, 1, 2), "api", "P", good),
        (2, dt.datetime(2024, 1, 5), "api", "P", good),  # redelivered copy
        (3, dt.datetime(2024, 1, 2), "api", "P", _body(9, "2024-01-02", [])),
    ]
    got = {r.claim_id: tuple(r)[1:] for r in remit.remit_per_claim(
        spark.createDataFrame(rows, SCHEMAS["remit_messages"])).collect()}
    assert got == {7: (1, 2, 4.0, 4.0, 4.0, 1), 9: (1, None, None, None, None, None)}
