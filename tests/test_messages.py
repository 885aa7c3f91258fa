"""Tests for parsing message envelopes into rows."""

import json
from datetime import datetime

import pytest

from dewline.operators import messages, payload_fields
from tests.build import NOW, table
from tests.compare import values

pytestmark = pytest.mark.usefixtures("spark")

# All payloads, including the malformed ones, are synthetic.
ACCEPTED_PAYLOADS = {
    '{"timestamp_ingest":"2024-01-01T01:02:00+01:00","sensor_id":"outer",'
    '"metrics":{"sensor_id":"inner","metrics":{"value":12.50,"unit":"\\u00b0C"}}}': (
        datetime(2024, 1, 1, 0, 2),
        "inner",
        '{"unit":"°C","value":12.5}',
    ),
    '{"timestamp_ingest":null,"sensor_id":"a","metrics":{"sensor_id":null,"metrics":null}}': (
        NOW,
        "a",
        '{"metrics":null,"sensor_id":null}',
    ),
    '{"sensor_id":"a","metrics":{"sensor_id":"","metrics":""}}': (NOW, "", ""),
    '\n {"sensor_id": "a", "metrics": 70.0}\n': (NOW, "a", "70"),
    '{"sensor_id":"a","metrics":"7.0"}': (NOW, "a", "7.0"),
    '{"sensor_id":"a","metrics":[1e2,"\\"1.0",1.05]}': (
        NOW,
        "a",
        '[100,"\\"1.0",1.05]',
    ),
    '{"sensor_id":17,"Metrics":1}': (NOW, "17", "null"),
}
REJECTED_PAYLOADS = {
    "not json": "bad_json",
    "{'sensor_id':'a'}": "bad_json",
    '{"sensor_id":"a","metrics":NaN}': "bad_json",
    '{"sensor_id":"a"},{"sensor_id":"b"}': "bad_json",
    '{"sensor_id":"a"}]': "bad_json",
    '{"sensor_id":"a"},"end of text"] junk': "bad_json",
    '"{}"': "bad_json",
    '{"timestamp_ingest":""}': "bad_time",
    '{"timestamp_ingest":{},"sensor_id":"a"}': "bad_time",
    '{"Sensor_ID":"a","metrics":{"value":1}}': "no_sensor_id",
}


def make_raw_events(payloads):
    return table(
        "raw_sensor_events",
        [(message_id, 1, NOW, payload) for message_id, payload in enumerate(payloads)],
    )


def test_accepted_envelopes():
    accepted_df = messages.filter_accepted(
        messages.normalise(make_raw_events(ACCEPTED_PAYLOADS))
    )
    actual = values(accepted_df, "message_id", "event_time", "sensor_id", "metric")
    assert [row[1:] for row in actual] == list(ACCEPTED_PAYLOADS.values())


def test_rejected_envelopes():
    rejected_df = messages.filter_rejected(
        messages.normalise(make_raw_events(REJECTED_PAYLOADS))
    )
    assert dict(values(rejected_df, "payload", "reason")) == REJECTED_PAYLOADS


def test_long_metric_is_not_truncated():
    metric = {"note": 'a "1.0" b ' * 50_000, "value": 1}
    normalised_df = messages.normalise(
        make_raw_events([json.dumps({"sensor_id": "a", "metrics": metric})])
    )
    assert json.loads(normalised_df.first().metric) == metric


def test_payload_is_parsed_once(data):
    raw_df = messages.to_raw_rows(messages.normalise(data.messages))
    assert (
        raw_df._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
    )


def test_fields_are_profiled_at_any_depth():
    payload = '{"k":' * 40 + "[{}]" + "}" * 40
    fields = values(
        payload_fields.profile(make_raw_events([payload])), "field_path", "json_type"
    )
    assert len(fields) == 40
    assert fields[-1] == (".".join("k" * 40), "array")
