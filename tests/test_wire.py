"""Required fields of every feed, missing, of another JSON type or not a number; all messages are made up for the test."""

from __future__ import annotations

import copy
import json
from datetime import datetime

import pytest

from ladderlake.operators.messages import classify_messages
from ladderlake.operators.snapshots import parse_snapshots

TRADE = {"E": 1, "T": 2, "p": "1.5", "q": "2", "m": True}
GOOD = {
    "depth": {"E": 1, "u": 2, "U": 1, "pu": 0, "b": [["1.0", "2"]], "a": []},
    "trade": TRADE | {"t": 7},
    "aggTrade": TRADE | {"a": 7},
    "kline_1m": {"E": 1, "k": {"t": 1, "T": 2, "n": 3, "i": "1m", "o": "1", "h": "2", "l": "1", "c": "2", "v": "9", "x": False}},
    "forceOrder": {"E": 1, "o": {"s": "AB", "S": "BUY", "q": "1", "p": "2", "z": "1", "T": 5}},
    "markPrice": {"E": 1, "s": "AB", "p": "1", "i": "1", "r": "-0.0001"},
}
REQUIRED = {
    "depth": ["E", "u", "b", "a"],
    "trade": ["E", "T", "p", "q", "m", "t"],
    "aggTrade": ["E", "T", "p", "q", "m", "a"],
    "kline_1m": [f"k.{x}" for x in "tTniohlcvx"],
    "forceOrder": [f"o.{x}" for x in "SqpzT"],
    "markPrice": ["E", "s", "p", "i", "r"],
}


def wrong_values(value) -> list:
    if isinstance(value, bool):
        return ["true", 1, None]
    if isinstance(value, int):
        return [str(value), value + 0.7, True, None]
    if isinstance(value, list):
        return ["[]", {}, [[1, 2]], [["1"]], [["1", "NaN"]], None]
    numeric = value.lstrip("-").replace(".", "").isdigit()
    return [1.5, None, *(["NaN", "1e5", "", " 1", "1\n"] if numeric else [])]


def message(feed: str, data: dict) -> str:
    return json.dumps({"stream": f"ab@{feed}", "data": data})


def cases() -> list[tuple[str, str | None]]:
    out = []
    for feed, data in GOOD.items():
        out.append((message(feed, data), None))
        for path in REQUIRED[feed]:
            *outer, key = path.split(".")
            value = (data[outer[0]] if outer else data)[key]
            for wrong in [..., *wrong_values(value)]:
                changed = copy.deepcopy(data)
                at = changed[outer[0]] if outer else changed
                if wrong is ...:
                    del at[key]
                else:
                    at[key] = wrong
                out.append((message(feed, changed), "bad_field"))
    good = message("trade", GOOD["trade"])
    out += [(f" {good}\r\n\t", None)]
    out += [(x, "bad_json") for x in (
        good + '{"x":1}', good + ',{"x":1}', good + "]", good + ']{"x":1}', good + "] }", good + "}", good + ",", good + ",null",
        good[:-1], "﻿" + good, f"[{good}]", "", "5", '{"stream":5,"data":{}}', '{"stream":"ab@trade","data":[]}', "{}")]
    return out


def test_only_whole_messages_with_the_right_types_are_good(spark):
    want = dict(enumerate(cases()))
    rows = [(text, datetime(2024, 1, 1), seq, "c") for seq, (text, _) in want.items()]
    messages = spark.createDataFrame(rows, "value string, recv_ts timestamp, recv_seq long, conn_id string")
    thresholds = spark.createDataFrame([("AB", 1.0)], "ticker string, min_val_usd double")
    got = {r.recv_seq: r.reason for r in classify_messages(messages, thresholds).select("recv_seq", "reason").collect()}
    assert {k: (want[k][0], r) for k, r in got.items() if r != want[k][1]} == {}
    assert len(got) == len(want)


def test_a_filter_on_the_feed_parses_no_message_again(spark, tmp_path):
    columns = "value string, recv_ts timestamp, recv_seq long, conn_id string"
    landed = str(tmp_path / "landed")
    spark.createDataFrame([(message("trade", GOOD["trade"]), datetime(2024, 1, 1), 1, "c")], columns).write.parquet(landed)
    thresholds = spark.createDataFrame([("AB", 1.0)], "ticker string, min_val_usd double")
    classified = classify_messages(spark.read.schema(columns).parquet(landed), thresholds, ["trade"], distinct=False)

    def parses(df) -> int:
        return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")

    trades = classified.where("reason is null and feed = 'trade' and ticker is not null")
    assert trades.count() == 1
    assert parses(trades) == parses(classified) > 0


@pytest.mark.parametrize("body, reason", [
    ('{"lastUpdateId":5,"bids":[["1","2"]],"asks":[]}', None),
    ('{"lastUpdateId":5,"bids":[],"asks":[]}\n', None),
    ('{"lastUpdateId":5,"bids":[],"asks":[]}{"a":1}', "bad_json"),
    ('{"lastUpdateId":"5","bids":[],"asks":[]}', "bad_last_update_id"),
    ('{"lastUpdateId":5,"bids":[[1,2]],"asks":[]}', "bad_levels"),
])
def test_snapshots_are_read_strictly(spark, body, reason):
    df = spark.createDataFrame([("AB", "2024-01-01 00:00:00,000", body)], "ticker string, fetched_at string, body string")
    assert parse_snapshots(df).first().reason == reason
