"""Tests for remote sources and stores using mocked services. All credentials here are fake."""

import base64
import io
import json
import sys
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock
from urllib.request import HTTPHandler
from urllib.response import addinfourl

import pytest

from stockroom.operators.documents import feed_documents
from stockroom.operators.merge import count_upsert_changes
from stockroom.period import PERIOD_END, TRAINING_CUT_OFF
from stockroom.plans.catalog.snapshot import snapshot_catalog
from stockroom.plans.ingest.blobs import ingest_blobs
from stockroom.schema import FEED_COLUMNS
from stockroom.sinks.document_store import (
    MongoStore,
    OutboxStore,
    open_store,
    upsert_documents,
)
from stockroom.sinks.store_replies import Reply
from stockroom.sources import remote
from stockroom.sources.addresses import NOT_FOUND_MESSAGE, FetchError, Source
from stockroom.sources.blobs import BlobAccount
from stockroom.sources.collections import MongoCollection
from stockroom.sources.feeds import SourceNotFoundError, read_feed
from stockroom.sources.web import WebClient
from stockroom.task_files import whole_file
from tests.support import make_feed_df, rows_of, make_df


def test_staging_copies_exact_bytes_and_leaves_no_partial_file_on_failure(
    spark, tmp_path
):
    def fetch(request):
        yield "é\r\n".encode()
        if "broken" in request["source_uri"]:
            raise ConnectionError(f"lost {request['source_uri']}")
        yield b"\x00\xff"

    uris = [
        "https://host/a.json.gz?sig=secret",
        "https://reader:secret@host/broken",
        "/local/file.csv",
    ]
    requests_df = make_df(spark, "file_id bigint, source_uri string", enumerate(uris))
    manifest_df = remote.stage_remote_feeds(requests_df, str(tmp_path), fetch)
    results = rows_of(manifest_df.select("file_id", "status", "size_bytes", "error"))
    assert results == [(0, "staged", 6, None), (1, "failed", None, "ConnectionError")]
    staged_files = {
        path.name: path.read_bytes() for path in (tmp_path / "files").iterdir()
    }
    assert staged_files == {"0.gz": b"\xc3\xa9\r\n\x00\xff"}
    assert "secret" not in str(rows_of(manifest_df))


def test_http_feed_is_staged_by_executor_and_read_from_staging(spark):
    def fetch(request):
        if request["source_uri"].endswith("?token=secret"):
            yield b"a,b\n1,2\n"
        else:
            raise PermissionError(request["source_uri"])

    assert rows_of(
        read_feed(spark, Source.resolve("https://host/feed?token=secret"), fetch=fetch)
    ) == [("1", "2")]
    with pytest.raises(
        FetchError, match=r"^Couldn't fetch https://host/feed: PermissionError$"
    ):
        read_feed(spark, Source.resolve("https://host/feed?token=wrong"), fetch=fetch)


def test_download_sends_url_credentials_as_basic_auth_and_detects_truncated_body(
    monkeypatch,
):
    sent_requests, missing_bytes = [], 0

    def fake_http_open(_, request):
        sent_requests.append((request.full_url, request.get_header("Authorization")))
        response = addinfourl(io.BytesIO(b"body"), {}, request.full_url, 200)
        response.msg, response.length = "OK", missing_bytes
        return response

    monkeypatch.setattr(HTTPHandler, "http_open", fake_http_open)
    request = {"kind": "http", "source_uri": "HTTP://reader:p%40ss@host/feed.csv?v=1"}
    assert b"".join(remote.fetch_from_network(request)) == b"body"
    assert sent_requests == [
        (
            "http://host/feed.csv?v=1",
            f"Basic {base64.b64encode(b'reader:p@ss').decode()}",
        )
    ]
    missing_bytes = 3
    with pytest.raises(FetchError, match="closed"):
        list(remote.fetch_from_network(request, WebClient(pause_seconds=0)))


def test_blob_source_requires_connection_string(spark, monkeypatch):
    monkeypatch.delenv(remote.CONNECTION_STRING_VARIABLE, raising=False)
    with pytest.raises(FetchError, match=remote.CONNECTION_STRING_VARIABLE):
        read_feed(spark, Source.resolve("az://box/feed.csv"))
    with pytest.raises(FetchError, match=remote.CONNECTION_STRING_VARIABLE):
        list(
            remote.fetch_from_network(
                {"kind": "blob", "source_uri": "az://box/feed.csv"}
            )
        )


def test_blob_resolves_to_abfss_path_with_account_key():
    location, options = BlobAccount.parse(
        "AccountName=shop;AccountKey=bWFkZSB1cA==;"
    ).locate("az://box//in/feed.csv?x")
    assert location == "abfss://box@shop.dfs.core.windows.net/in/feed.csv"
    assert options == {"fs.azure.account.key.shop.dfs.core.windows.net": "bWFkZSB1cA=="}


@pytest.fixture
def documents(spark):
    rows = [
        {"inventory_id": "R1", "batch_number": None},
        {"inventory_id": "R2", "batch_number": ""},
    ]
    return feed_documents(
        make_feed_df(spark, *rows, *({"inventory_id": f"S{n}"} for n in range(5))),
        PERIOD_END,
    )


def test_upsert_sends_batches_with_native_datetimes_and_omits_nulls(
    documents, tmp_path
):
    output_dir = str(tmp_path)

    class RecordingStore:
        @contextmanager
        def connect(self):
            batches = []
            yield lambda batch: batches.append(batch) or Reply(
                ["matched"] * len(batch), [None] * len(batch), 1
            )
            Path(output_dir, "bulks.json").write_text(
                json.dumps(batches, default=lambda ts: {"time": ts.isoformat()})
            )

    result = upsert_documents(
        documents.coalesce(1).sortWithinPartitions("_id"), RecordingStore(), 3
    )
    assert (result.receipt.sent, result.receipt.written) == (7, 3)
    batches = json.loads((tmp_path / "bulks.json").read_text())
    assert list(map(len, batches)) == [3, 3, 1]
    assert "batch_number" not in batches[0][0] and batches[0][1]["batch_number"] == ""
    assert batches[0][0]["pipeline_loaded_at"] == {"time": "2026-03-30T00:00:00+00:00"}


def test_upsert_opens_no_connection_for_empty_partitions(documents):
    class UnreachableStore:
        def connect(self):
            raise AssertionError("connected")

    assert upsert_documents(
        documents.repartition(2).filter("rand() > 1"), UnreachableStore()
    ).receipt == (0, 0, 0, 0)


def test_upsert_is_idempotent(spark, documents, tmp_path):
    store = open_store(spark, str(tmp_path), "shop", "inventory")
    assert isinstance(store, OutboxStore)
    upsert_documents(documents, store)
    upsert_documents(documents, store)
    assert rows_of(store.received(spark)) == rows_of(documents)
    assert rows_of(count_upsert_changes(documents, store.received(spark), "_id")) == [
        (7, 0, 0, 7, 0)
    ]


def test_mongo_store_sends_unordered_upserts_and_redacts_uri(spark, monkeypatch):
    pymongo = MagicMock()
    monkeypatch.setitem(sys.modules, "pymongo", pymongo)
    client = pymongo.MongoClient.return_value.__enter__.return_value
    bulk_write = client.get_database.return_value.get_collection.return_value.bulk_write
    bulk_write.return_value = SimpleNamespace(
        bulk_api_result={"nUpserted": 2, "nModified": 3}
    )

    class BulkWriteError(Exception):
        details = {
            "nUpserted": 0,
            "nModified": 1,
            "writeErrors": [{"index": 0, "code": 121, "errmsg": "invalid"}],
        }

    pymongo.errors.BulkWriteError = BulkWriteError
    store = open_store(spark, "mongodb://loader:secret@host", "shop", "inventory")
    assert isinstance(store, MongoStore) and "secret" not in repr(store)
    with store.connect() as bulk_upsert:
        assert bulk_upsert([{"_id": "R1", "product_id": "P1"}]).written == 5
    pymongo.ReplaceOne.assert_called_once_with(
        {"_id": "R1"}, {"_id": "R1", "product_id": "P1"}, upsert=True
    )
    bulk_write.assert_called_once_with([pymongo.ReplaceOne.return_value], ordered=False)
    bulk_write.side_effect = BulkWriteError
    with store.connect() as bulk_upsert:
        assert bulk_upsert([{"_id": "R1"}, {"_id": "R2"}]) == (
            ["refused", "matched"],
            [[("$", "invalid")], None],
            1,
        )


def test_second_outbox_load_upserts_by_id(spark, documents, tmp_path):
    store = open_store(spark, str(tmp_path), "shop", "inventory")
    upsert_documents(documents, store)
    upsert_documents(
        feed_documents(make_feed_df(spark, {"available_stock": "3"}), TRAINING_CUT_OFF),
        store,
    )
    received_df = store.received(spark).select(
        "_id", "stock.available", "pipeline_loaded_at"
    )
    assert (
        rows_of(received_df)[:2]
        == [("R1", 3, TRAINING_CUT_OFF), ("R2", 10, PERIOD_END)]
        and received_df.count() == 7
    )


def test_sas_token_configures_direct_blob_read_and_is_redacted():
    for account_setting in (
        "AccountName=shop",
        "BlobEndpoint=https://shop.blob.core.windows.net/",
    ):
        account = BlobAccount.parse(
            f"{account_setting};SharedAccessSignature=?sv=1&sig=secret"
        )
        assert "secret" not in repr(account) and account.locate("az://box/feed.csv")[
            1
        ] == {
            "fs.azure.account.auth.type.shop.dfs.core.windows.net": "SAS",
            "fs.azure.sas.fixed.token.shop.dfs.core.windows.net": "sv=1&sig=secret",
        }
    with pytest.raises(FetchError, match="SharedAccessSignature"):
        BlobAccount.parse("AccountName=shop")


def test_direct_blob_read_raises_if_blob_is_missing(spark, tmp_path, monkeypatch):
    monkeypatch.setenv(
        remote.CONNECTION_STRING_VARIABLE,
        "AccountName=shop;SharedAccessSignature=sig=secret",
    )
    # Stub the storage account with a local directory.
    monkeypatch.setattr(
        BlobAccount,
        "locate",
        lambda _, uri: (uri.replace("az://box", str(tmp_path)), {}),
    )
    (tmp_path / "feed.csv").write_text("a\n1\n")
    assert rows_of(read_feed(spark, Source.resolve("az://box/feed.csv"))) == [("1",)]
    with pytest.raises(SourceNotFoundError, match="az://box/gone.csv"):
        read_feed(spark, Source.resolve("az://box/gone.csv"))


def test_custom_endpoint_blob_is_staged_and_raises_if_missing(spark, monkeypatch):
    class ServiceError(Exception):
        status_code = 404

    def fetch(request):
        if "gone" in request["source_uri"]:
            raise ServiceError("sig=secret")
        yield b"a\n1\n"

    connection_string = (
        "BlobEndpoint=https://cold.example:8443/depot;SharedAccessSignature=sig=secret"
    )
    monkeypatch.setenv(remote.CONNECTION_STRING_VARIABLE, connection_string)
    assert rows_of(
        read_feed(spark, Source.resolve("az://box/feed.csv"), fetch=fetch)
    ) == [("1",)]
    with pytest.raises(SourceNotFoundError):
        read_feed(spark, Source.resolve("az://box/gone.csv"), fetch=fetch)


def test_ingest_blobs_reports_status_per_blob_and_aborts_on_permission_error(
    spark, tmp_path
):
    header = ",".join(FEED_COLUMNS)
    row = "R1,P1,W1,1,1,1,1,2026-01-05,B1"
    blob_contents = {
        "a": f"{header}\n{row}\nR2\n",
        "b": f"{header}\r\n{row}",
        "empty": "",
        "other": "<a/>",
    }

    def fetch(request, account):
        name = request["address"].rpartition("/")[2]
        if account.secret != "secret":
            raise PermissionError(account.secret)
        if name not in blob_contents:
            raise FetchError(NOT_FOUND_MESSAGE)
        yield blob_contents[name].encode()

    rows = [
        (n - 1, f"az://box/{name}?x", {"other": "xml"}.get(name))
        for n, name in enumerate([*blob_contents, "gone"])
    ]
    requests_df = make_df(
        spark,
        "file_id bigint, source_uri string, source_format string",
        [*rows, (9, "/local", None)],
    )
    results_df = ingest_blobs(
        requests_df,
        f"{tmp_path}/documents",
        {"b.*": "AccountName=shop;AccountKey=secret"},
        fetch,
    )
    assert rows_of(results_df.drop("address", "credential")) == [
        (-1, "ok", 2, 1, 1),
        (0, "ok", 1, 0, 0),
        (1, "missing_columns", None, None, None),
        (2, "not_read", None, None, None),
        (3, "not_found", None, None, None),
    ]
    with pytest.raises(FetchError, match="PermissionError$"):
        ingest_blobs(
            requests_df,
            f"{tmp_path}/documents",
            {".*": "AccountName=shop;AccountKey=wrong"},
            fetch,
        )
    assert spark.read.json(f"{tmp_path}/documents").count() == 1


def test_snapshot_keeps_all_documents_and_is_preserved_on_read_failure(spark, tmp_path):
    partitions = {
        "first": [
            '{"_id": 7, "name": "Tee", "Price": 1, "tags": null}',
            '{"_id": "7", "price": "2.005"}',
        ],
        "second": ['{"_id": {"$oid": "ab"}}', '{"_id": 1.5}'],
    }

    class FakeCollection:
        def __init__(self, *names):
            self.names = names

        def ranges(self):
            return list(self.names)

        def documents(self, partition):
            return iter(partitions[partition])

    snapshot_df = snapshot_catalog(spark, FakeCollection(*partitions), str(tmp_path))
    assert rows_of(snapshot_df) == [
        (None, None, None, None, None, "", partitions["second"][1]),
        ("integer", "7", "Tee", None, None, "Price,tags", partitions["first"][0]),
        ("oid", "ab", None, None, None, "", partitions["second"][0]),
        ("string", "7", None, Decimal("2.01"), None, "", partitions["first"][1]),
    ]
    with pytest.raises(
        Exception, match="Couldn't read the collection: KeyError"
    ) as exc_info:
        snapshot_catalog(
            spark, FakeCollection("first", "reader:secret@host"), str(tmp_path)
        )
    assert "secret" not in str(exc_info.value) and snapshot_df.count() == 4
    assert len(list((tmp_path / "log").glob("*.json"))) == 1


def test_mongo_collection_read_is_range_partitioned_by_id_index(monkeypatch):
    pymongo = MagicMock()
    monkeypatch.setitem(sys.modules, "pymongo", pymongo)
    monkeypatch.setitem(sys.modules, "bson", SimpleNamespace(json_util=json))
    mock_collection = (
        pymongo.MongoClient.return_value.__enter__.return_value.get_database().get_collection()
    )
    mock_collection.estimated_document_count.return_value = 500_000
    mock_collection.aggregate.return_value = [{"_id": n} for n in range(32)] + [
        {"_id": "P1"}
    ]
    collection = MongoCollection("mongodb://reader:secret@host", "shop", "products")
    ranges = collection.ranges()
    assert list(map(json.loads, ranges)) == [
        [None, {"_id": 16}],
        [{"_id": 16}, {"_id": "P1"}],
        [{"_id": "P1"}, None],
    ]
    cursor = mock_collection.find().hint("_id_")
    cursor.min.return_value.max.return_value = [{"_id": 17}]
    assert list(collection.documents(ranges[1])) == [
        '{"_id": 17}'
    ] and "secret" not in repr(collection)
    cursor.min.assert_called_once_with([("_id", 16)])
    cursor.min.return_value.max.assert_called_once_with([("_id", "P1")])


def test_task_rejects_schemeless_path_that_would_be_executor_local(tmp_path):
    with pytest.raises(ValueError, match="no scheme"), whole_file(f"{tmp_path}/a.json"):
        pass
