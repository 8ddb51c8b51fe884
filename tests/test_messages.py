"""Queue messages: encoding in bounded batches, decoding, quarantine and replay.

Messages, ids and panel figures built here are made up for the tests.
"""

import datetime
import json

from cubewright import schemas
from cubewright.operators import messages as M
from cubewright.sources.queue import message_id, read_queue, send_messages
from tests.helpers import T0


def panel(spark, regions=("A", "B"), years=range(2000, 2003)):
    rows = [(r, k, y, 1, 2, 3, 4, None, 10 * k + y) for r in regions for k in (1, 2) for y in years]
    return spark.createDataFrame(
        rows,
        "region string, kon long, ar long, gifta long, ogifta long, skilda long, levande_fodda long, doda long, folkmangd long",
    )


def test_batches_are_bounded_ordered_and_decode_back(spark):
    df = panel(spark)
    msgs = M.encode_batches(df, "region", ["kon", "ar"], list(schemas.PANEL_FIELDS), max_records=4)
    got = sorted((r.shard, r.batch, r.record_count, r.value) for r in msgs.collect())
    assert [(s, b, n) for s, b, n, _ in got] == [("A", 1, 4), ("A", 2, 2), ("B", 1, 4), ("B", 2, 2)]
    decoded = [rec for _, _, _, v in got for rec in json.loads(v)]
    assert all("doda" in rec and rec["doda"] is None for rec in decoded)
    keys = [(rec["region"], rec["kon"], rec["ar"]) for rec in decoded]
    assert keys == sorted(keys)
    assert sorted(keys) == sorted((r.region, r.kon, r.ar) for r in df.collect())


def messages(spark, rows):
    """rows: (message_id, snapshot_id, shard, minutes, dequeue_count, value)."""
    data = [(m, s, sh, T0 + datetime.timedelta(minutes=t), d, v) for m, s, sh, t, d, v in rows]
    return spark.createDataFrame(data, schemas.PANEL_MESSAGES)


def record(region, kon, ar, folkmangd=None, **extra):
    rec = {"region": region, "kon": kon, "ar": ar, **extra}
    if folkmangd is not None:
        rec["folkmangd"] = folkmangd
    return rec


def test_shapes(spark):
    df = messages(
        spark,
        [
            ("m1", 1, "A", 0, 1, json.dumps([record("A", 1, 2000, 5)])),
            ("m2", 1, "A", 0, 1, "[]"),
            ("m3", 1, "A", 0, 1, '[{"region":"A","kon":1'),
            ("m4", 1, "A", 0, 1, '{"region":"A"}'),
            ("m5", 1, "A", 0, 1, "[1, 2]"),
            ("m6", 1, "A", 0, 1, '[{"a":1}, 3]'),
            ("m6", 1, "A", 0, 2, '[{"a":1}, 3]'),
            ("m7", 1, "A", 0, 1, "[null]"),
            ("m8", 1, "A", 0, 1, '[{"a":1}] more'),
            ("n1", 1, "A", 0, 1, '[{"a":1}]] more'),
            ("n2", 1, "A", 0, 1, '[{"a":1}],[{"a":1}]'),
            ("m9", 1, "A", 0, 1, '[{"a":1, "a":{"b":[2]}}]'),
        ],
    )
    poison = sorted((r.message_id, r.reason) for r in M.poison_messages(df).collect())
    assert poison == [("m2", "empty"), *((f"m{n}", "invalid") for n in range(3, 9)), ("n1", "invalid"), ("n2", "invalid")]


def test_newest_usable_snapshot_wins_and_replay_does_not_double(spark):
    old = json.dumps([record("A", 1, 2000, 5), record("A", 2, 2000, 6)])
    new = json.dumps([record("A", 1, 2000, 7), record("A", 2, 2000)])
    rows = [
        ("m1", 1, "A", 0, 1, old),
        ("m2", 2, "A", 10, 1, new),
        ("m2", 2, "A", 10, 2, new),
        ("m3", 3, "A", 20, 1, "[]"),
        ("m4", 3, "A", 20, 1, '[{"region"'),
        ("m0", 1, "B", 0, 1, json.dumps([record("B", 1, 2000, 1, gifta=3)])),
    ]
    df = messages(spark, rows)
    serving = sorted(tuple(r) for r in M.serving_rows(M.current_messages(df)).collect())
    expected = [("A", 2000, 1, 7, 2), ("A", 2000, 2, None, 2), ("B", 2000, 1, 1, 1)]
    assert serving == expected
    replayed = messages(spark, rows + rows[:1] + [("m1", 1, "A", 0, 2, old)])
    assert sorted(tuple(r) for r in M.serving_rows(M.current_messages(replayed)).collect()) == expected


def test_ties_go_to_larger_snapshot_then_message_id(spark):
    a = json.dumps([record("A", 1, 2000, 1)])
    b = json.dumps([record("A", 1, 2000, 2)])
    c = json.dumps([record("A", 1, 2000, 3)])
    df = messages(spark, [("m1", 5, "A", 0, 1, a), ("m3", 4, "A", 0, 1, b), ("m2", 5, "A", 0, 1, c)])
    assert [r.total_population for r in M.serving_rows(M.current_messages(df)).collect()] == [3]


def test_decode_keeps_copies_and_nulls_absent_fields(spark):
    v = json.dumps([record("A", 1, 2000, 5, extra=1), record("A", 2, 2000)])
    df = messages(spark, [("m1", 1, "A", 0, 1, v), ("m1", 1, "A", 0, 2, v), ("m2", 1, "A", 0, 1, "[{")])
    rows = M.explode_records(df, ["message_id", "dequeue_count"]).collect()
    assert len(rows) == 4
    assert sorted((r.kon, r.folkmangd, r.doda) for r in rows if r.dequeue_count == 1) == [(1, 5, None), (2, None, None)]


def test_queue_send_is_idempotent(spark, tmp_path):
    df = M.encode_batches(panel(spark), "region", ["kon", "ar"], list(schemas.PANEL_FIELDS), max_records=None)
    queue = str(tmp_path / "queue")
    send_messages(df, queue)
    first = sorted((r.message_id, r.shard, r.value) for r in read_queue(spark, queue).collect())
    send_messages(df, queue)
    again = sorted((r.message_id, r.shard, r.value) for r in read_queue(spark, queue).collect())
    assert first == again and len(first) == 2
    assert [mid for mid, _, _ in first] == sorted(message_id(shard, None, value) for _, shard, value in first)
    assert sorted(r["region"] for _, _, v in first for r in json.loads(v)) == ["A"] * 6 + ["B"] * 6


def _decoded(rows):
    return sorted(
        (rec["region"], rec["kon"], rec["ar"], rec["gifta"], rec["ogifta"], rec["skilda"], rec["levande_fodda"], rec["doda"], rec["folkmangd"])
        for r in rows
        for rec in json.loads(r.value)
    )


def test_panel_batches_decode_to_the_panel(spark, data_root):
    from cubewright.plans import panel_jobs

    tables = f"{data_root}/sf0.01"
    panel = sorted(tuple(r) for r in panel_jobs.build_panel(spark, tables).collect())
    batches = panel_jobs.encode_panel_batches(spark, tables).collect()
    assert all(1 <= r.record_count <= 50 for r in batches)
    assert _decoded(batches) == panel
    by_shard = {}
    for r in sorted(batches, key=lambda r: (r.shard, r.batch)):
        by_shard.setdefault(r.shard, []).extend((rec["kon"], rec["ar"]) for rec in json.loads(r.value))
    assert all(keys == sorted(keys) for keys in by_shard.values())


def test_published_messages_decode_to_the_panel(spark, data_root, tmp_path):
    from cubewright.plans import panel_jobs

    tables = f"{data_root}/sf0.01"
    panel = sorted(tuple(r) for r in panel_jobs.build_panel(spark, tables).collect())
    queue = str(tmp_path / "queue")
    sent = panel_jobs.publish_panel(spark, tables, queue).collect()
    assert len(sent) == len({r[0] for r in panel})
    assert _decoded(sent) == panel
    assert sorted(r.record_count for r in sent) == sorted(sum(1 for p in panel if p[0] == s) for s in {p[0] for p in panel})
    again = panel_jobs.publish_panel(spark, tables, queue).collect()
    assert len(again) == len(sent)


class ListingTransport:
    """A stand-in queue client made up for the test: one line per message."""

    def __init__(self, folder):
        self.folder = folder

    def send(self, mid, record):
        import os

        with open(os.path.join(self.folder, f"{mid}.line"), "w") as fh:
            fh.write(record["shard"])
        return True


def test_messages_go_through_any_transport(spark, tmp_path):
    df = M.encode_batches(panel(spark), "region", ["kon", "ar"], list(schemas.PANEL_FIELDS), max_records=4)
    send_messages(df, transport=ListingTransport(str(tmp_path)))
    shards = sorted(p.read_text() for p in tmp_path.glob("*.line"))
    assert shards == ["A", "A", "B", "B"]
