"""The report API client and the parallel fetch, without any network: the
responses, user and password below are made up for these tests."""

import datetime as dt
import io
import urllib.error

import pytest

from dayload import jobs
from dayload.session import new_workspace
from dayload.sources import report_api as api
from dayload.sources.report_source import ReportApiDataSource, ReportApiReader, load_to_log


class FakeResponse(io.BytesIO):
    status = 200

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_request_params():
    assert api.request_params(31, 97, dt.date(2024, 3, 5)) == {
        "action": "report_json", "userId": "31", "reportId": "97", "startDate": "05/03/2024", "endDate": "05/03/2024",
    }


def test_http_transport_ok_error_and_timeout(monkeypatch):
    seen = {}

    def ok(req, timeout):
        assert req.headers["Accept"] == "application/json"
        seen["url"], seen["auth"], seen["timeout"] = req.full_url, req.headers["Authorization"], timeout
        return FakeResponse(b'{"data": []}')

    transport = api.HttpTransport("https://reports.example/api", api.basic_credentials("user", "secret"), timeout=300)
    monkeypatch.setattr(api.urllib.request, "urlopen", ok)
    assert transport(api.request_params(1, 1, dt.date(2024, 1, 2))) == (200, '{"data": []}')
    assert seen["url"].startswith("https://reports.example/api?action=report_json&userId=1&reportId=1&startDate=02%2F01%2F2024")
    assert seen["auth"] == "Basic dXNlcjpzZWNyZXQ=" and seen["timeout"] == 300

    def bad(req, timeout):
        raise urllib.error.HTTPError(req.full_url, 503, "Service Unavailable", {}, io.BytesIO(b"<html>503</html>"))

    monkeypatch.setattr(api.urllib.request, "urlopen", bad)
    with pytest.raises(api.FetchError) as err:
        transport(api.request_params(1, 1, dt.date(2024, 1, 2)))
    assert (err.value.status, err.value.body) == (503, "<html>503</html>")

    def slow(req, timeout):
        raise TimeoutError("read timed out")

    monkeypatch.setattr(api.urllib.request, "urlopen", slow)
    with pytest.raises(api.FetchError) as err:
        transport(api.request_params(1, 1, dt.date(2024, 1, 2)))
    assert err.value.status is None and "TimeoutError" in str(err.value)


def recorded_transport(responses):
    """A transport that answers from ``responses``: report, user and day to status, body and error."""

    def transport(params):
        from dayload.sources.report_api import FetchError

        status, body, error = responses.get(
            (params["reportId"], params["userId"], params["startDate"]), (404, None, "HTTPError: 404 Not Found")
        )
        if error:
            raise FetchError(error, status, body)
        return status, body

    return transport


def test_fetch_to_log_records_every_outcome(spark):
    transport = recorded_transport({
        ("97", "5", "02/01/2024"): (200, '{"data": [[]]}', None),
        ("1", "5", "02/01/2024"): (504, "<html>504</html>", "HTTPError: 504"),
    })
    plan = spark.createDataFrame(
        [(5, 97, dt.date(2024, 1, 2)), (5, 1, dt.date(2024, 1, 2)), (5, 1, dt.date(2024, 1, 3))],
        "account_id bigint, report_id int, day date",
    )
    rows = api.fetch_to_log(spark, plan, transport, new_workspace(spark, "fetch-test")).collect()
    got = {(r.report_id, r.day.isoformat()): (r.http_status, r.body, r.error) for r in rows}
    assert got == {
        (97, "2024-01-02"): (200, '{"data": [[]]}', None),
        (1, "2024-01-02"): (504, "<html>504</html>", "HTTPError: 504"),
        (1, "2024-01-03"): (404, None, "HTTPError: 404 Not Found"),
    }
    assert len({r.request_id for r in rows}) == 3


def test_report_api_format_reads_one_partition_per_request(spark):
    transport = recorded_transport({("97", "9", "02/01/2024"): (200, '{"data": []}', None)})

    class RecordedReader(ReportApiReader):
        def transport(self):
            return transport

    class RecordedSource(ReportApiDataSource):
        def reader(self, schema):
            return RecordedReader(dict(self.options))

    rows = load_to_log(
        spark, new_workspace(spark, "source-test"), RecordedSource,
        accounts="9", reports="97,1", start="2024-01-01", end="2024-01-02",
    ).collect()
    got = sorted((r.report_id, r.day.isoformat(), r.http_status) for r in rows)
    assert got == [(1, "2024-01-01", 404), (1, "2024-01-02", 404), (97, "2024-01-01", 404), (97, "2024-01-02", 200)]


def test_stored_response_of_every_planned_request(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    got = jobs.report_fetch(spark, tables).collect()
    plan = jobs.request_plan(spark, tables).collect()
    stored = {(r.account_id, r.report_id, r.day): r for r in jobs.payload_latest(spark, tables).collect()}
    keys = [(r.account_id, r.report_id, r.day) for r in got]
    assert sorted(keys) == sorted((r.account_id, r.report_id, r.day) for r in plan)
    for key, row in zip(keys, got):
        if key in stored:
            assert row == stored[key]
        else:
            assert row.request_id is row.http_status is row.body is None
