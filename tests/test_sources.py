"""The API fetcher with an offline transport, and JSON arrays as input."""

import json

import pytest

from cubewright import schemas
from cubewright.sources.cube_api import FolderTransport, HttpTransport, fetch_requests, response_id
from cubewright.sources.json_records import read_json_records
from cubewright.sources.tables import read_table


def test_fetch_lands_every_request_with_status_and_body(spark, data_root, tmp_path):
    requests = read_table(spark, f"{data_root}/sf0.001", "cube_requests")
    ids = [r.request_id for r in requests.select("request_id").collect()]
    answers = tmp_path / "answers"
    answers.mkdir()
    # Saved answers made up for the test: one success, one server error.
    (answers / f"{ids[0]}.json").write_text(json.dumps({"status": 200, "body": '{"data": []}'}))
    (answers / f"{ids[1]}.json").write_text(json.dumps({"status": 500, "body": "<html>error</html>"}))
    landed = fetch_requests(requests, FolderTransport(str(answers)), run_id="r1", partitions=3).collect()
    assert sorted(r.request_id for r in landed) == sorted(ids)
    by_id = {r.request_id: r for r in landed}
    assert (by_id[ids[0]].status, by_id[ids[0]].body) == (200, '{"data": []}')
    assert by_id[ids[1]].status == 500
    assert all(by_id[i].status == 404 for i in ids[2:])
    assert all(r.response_id == response_id("r1", r.request_id) for r in landed)


def test_unreachable_service_lands_errors_not_crashes(spark, data_root):
    requests = read_table(spark, f"{data_root}/sf0.001", "cube_requests").limit(3)
    # The catalogue's URLs use the reserved .invalid domain, so name lookup fails.
    landed = fetch_requests(requests, HttpTransport(timeout=2.0)).collect()
    assert len(landed) == 3 and all(r.status is None and r.error for r in landed)


def test_addresses_that_cannot_be_asked_land_errors():
    for url in ("http://a b.invalid/x", "no address", "http://[x"):
        status, body, error = HttpTransport(timeout=2.0).post(1, url, "{}")
        assert status is None and body is None and error


def test_indented_json_array_reads_as_records(spark, tmp_path):
    path = tmp_path / "panel.json"
    records = [{"region": "A", "kon": 1, "ar": 2000, "folkmangd": 5}, {"region": "A", "kon": 2, "ar": 2000, "folkmangd": None}]
    path.write_text(json.dumps(records, indent=4))
    schema = "region string, kon long, ar long, folkmangd long"
    got = read_json_records(spark, str(path), schema, multiline=True).collect()
    assert [tuple(r) for r in got] == [("A", 1, 2000, 5), ("A", 2, 2000, None)]
    assert schemas.PANEL_FIELDS[0] == "region"


class StoppingTransport:
    """Answers made up for the test: a line in a folder for each call, and a stop at some requests."""

    def __init__(self, folder, stop_at=()):
        self.folder, self.stop_at = str(folder), set(stop_at)

    def post(self, request_id, url, payload):
        if request_id in self.stop_at:
            raise RuntimeError("stopped")
        with open(f"{self.folder}/{request_id}", "a") as calls:
            calls.write("x")
        return 200, "{}", None


def test_a_stopped_fetch_posts_only_the_rest(spark, data_root, tmp_path):
    from cubewright.plans.fetch_jobs import fetch_cube_responses, fetch_pending_responses

    tables, landing, calls = f"{data_root}/sf0.01", str(tmp_path / "landing"), tmp_path / "calls"
    calls.mkdir()
    ids = sorted(r.request_id for r in read_table(spark, tables, "cube_requests").collect())
    with pytest.raises(Exception, match="stopped"):
        fetch_cube_responses(spark, tables, landing, StoppingTransport(calls, ids[-1:]), "r1", slice_requests=5)
    landed = fetch_cube_responses(spark, tables, landing, StoppingTransport(calls), "r1", slice_requests=5)
    assert sorted(r.request_id for r in landed.collect()) == ids
    posted = {int(file.name): len(file.read_text()) for file in calls.iterdir()}
    assert sorted(posted) == ids and 1 in posted.values() and max(posted.values()) <= 2
    assert sum(posted.values()) < 2 * len(ids)
    # A later run finds nothing left to fetch.
    assert fetch_pending_responses(spark, tables, landing, StoppingTransport(calls), "r2").count() == 0
