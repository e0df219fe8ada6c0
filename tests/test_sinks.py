"""Check persistence and idempotency of the table, topic, delivery and image folder sinks."""

from __future__ import annotations

import hashlib
import io
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from cliplake.concurrency import run_concurrently
from cliplake.operators.snapshots import max_per_key
from cliplake.plans.hits import stream_forward
from cliplake.sinks.delivery import HttpSender
from cliplake.sinks.image_folder import read_image_files, write_image_files
from cliplake.sinks.tables import AppendTable, DailyTable, UpsertTable
from cliplake.sinks.topics import Outbox, to_messages
from cliplake.storage import (
    release_materialized,
    exists,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from tests.stand_ins import API_KEY, FakeSender
from tests.support import (
    configured,
    make_df,
    message,
    read_parquet_as_text,
    normalize_rows,
    write_tables,
)

NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def test_append_is_idempotent_per_tag_and_hides_uncommitted_writes(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), {"id": "bigint"})
    assert table.read().isEmpty()
    with configured(spark, NO_SUCCESS_MARKER_OPTIONS):
        spark.range(7, 9).write.parquet(f"{tmp_path}/epoch=0/commit=0000~first~crashed")
        table.append(spark.range(2), "first")

    assert normalize_rows(table.append(spark.range(5), "first")) == [(0,), (1,)]
    table.append(spark.range(1), "second")
    assert (table.tags(), normalize_rows(table.read())) == (
        ["first", "second"],
        [(0,), (0,), (1,)],
    )
    with pytest.raises(ValueError, match="tag"):
        table.append(spark.range(1), "../elsewhere")


@pytest.fixture
def short_epochs(monkeypatch):
    monkeypatch.setattr(AppendTable, "EPOCH_APPENDS", 2)
    monkeypatch.setattr(AppendTable, "FAN_IN", 3)


def test_file_count_stays_bounded_over_hundreds_of_appends(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), {"id": "bigint"}, key="id")
    file_counts = []
    for n in range(200):
        table.append(spark.range(n, n + 1, numPartitions=1), f"batch{n}")
        if n % 16 == 15:
            file_counts.append(len(table.read().inputFiles()))
    assert max(file_counts) < AppendTable.EPOCH_APPENDS + AppendTable.FAN_IN

    reopened = AppendTable(spark, str(tmp_path), {"id": "bigint"}, key="id")
    assert sorted(normalize_rows(reopened.read())) == [(n,) for n in range(200)]
    assert reopened.tags() == [f"batch{n}" for n in range(200)]
    assert normalize_rows(reopened.read_keys(spark.range(7, 8))) == normalize_rows(
        reopened.read(["batch7"])
    )
    assert reopened.read_after("batch150").count() == 49


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, short_epochs
):
    def open_table() -> AppendTable:
        return AppendTable(
            spark, str(tmp_path), {"id": "bigint", "half": "bigint"}, ["half"]
        )

    def open_failing_table(after_compaction: bool) -> AppendTable:
        def failing_write(df, folder: str, **options) -> None:
            if after_compaction and "_merged" in folder:
                return open_table()._write(df, folder, **options)
            df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy("half").parquet(
                folder
            )
            raise KeyboardInterrupt

        failing_table = open_table()
        failing_table._write = failing_write
        return failing_table

    for n in range(8):
        batch_df = spark.range(n, n + 1, numPartitions=1).selectExpr(
            "id", "id % 2 AS half"
        )
        for after_compaction in (False, True):
            with pytest.raises(KeyboardInterrupt):
                open_failing_table(after_compaction).append(batch_df, f"batch{n}")
        assert open_table().read().count() == n
        for _ in range(2):
            open_table().append(batch_df, f"batch{n}")
    assert normalize_rows(open_table().read()) == [(n, n % 2) for n in range(8)]
    assert sum("epochs=0to2" in file for file in open_table().read().inputFiles()) == 2


def test_upserts_are_reduced_by_key_during_compaction(spark, tmp_path, short_epochs):
    columns = {"key": "string", "value": "int"}
    table = UpsertTable(
        spark, str(tmp_path), columns, lambda df: max_per_key(["key"], df)
    )
    for n, row in enumerate([("a", 5), ("a", 2), ("b", 1), ("b", 3)]):
        table.upsert(make_df(spark, "key string, value int", [row]), f"batch{n}")
    table.upsert(make_df(spark, "key string, value int", [("a", 99)]), "batch0")
    assert normalize_rows(table.read()) == [("a", 5), ("b", 3)]
    assert normalize_rows(table.read_besides("batch3")) == [("a", 5), ("b", 1)]


@pytest.mark.parametrize("new_days", [[2], []])
def test_replace_clears_target_partitions_without_rows_and_preserves_others(
    spark, tmp_path, new_days
):
    def make_rows(days: list[int], value: str) -> list[tuple]:
        return [(date(2024, 1, day), value) for day in days]

    table = DailyTable(spark, str(tmp_path), {"day": "date", "value": "string"}, "day")
    table.replace(
        make_df(spark, "day date, value string", make_rows([1, 2, 3], "old")),
        lambda day: True,
    )
    table.replace(
        make_df(spark, "day date, value string", make_rows(new_days, "new")),
        lambda day: day.day > 1,
    )
    assert normalize_rows(table.read()) == make_rows([1], "old") + make_rows(
        new_days, "new"
    )


def test_outbox_publishes_and_relays_each_message_once(spark, tmp_path):
    outbox = Outbox(spark, f"{tmp_path}/outbox")
    broker_options = {"path": f"{tmp_path}/broker"}
    for values in (["1"], ["1", "2"], ["2"]):
        df = make_df(spark, "value string", [(value,) for value in values])
        outbox.publish(to_messages(df, "hits", lit("k"), col("value"), lit(0)))
        outbox.relay(broker_options, "lake.", sink="parquet")
    assert normalize_rows(spark.read.parquet(broker_options["path"])) == [
        ("lake.hits", "k", "1"),
        ("lake.hits", "k", "2"),
    ]


def test_failed_delivery_affects_one_row_and_api_key_is_never_stored(spark, tmp_path):
    events = [
        message(n, "h", keyword_id=1, title=title)
        for n, title in enumerate(["a", "poison", "b"])
    ]
    data_dir = write_tables(tmp_path / "data", hit_events=events)
    sender = FakeSender(tmp_path / "calls")
    for _ in range(2):
        assert (
            stream_forward(spark, data_dir, f"{tmp_path}/out", sender, API_KEY).count()
            == 3
        )

    sent = [
        (doc["id"], doc["title"], doc["keyword"], api_key)
        for doc, api_key in sender.calls()
    ]
    assert sorted(sent) == [
        ("s|h", title, None, API_KEY) for title in ("a", "b", "poison")
    ]
    receipts_df = spark.read.parquet(f"{tmp_path}/out/receipts").select(
        "msg_no", "delivered", "error"
    )
    expected_error = "ConnectionError: refused for ***"
    assert normalize_rows(receipts_df) == [
        (0, True, None),
        (1, False, expected_error),
        (2, True, None),
    ]
    assert API_KEY not in read_parquet_as_text(tmp_path / "out")


def test_http_sender_posts_json_with_api_key():
    requests = []

    def fake_opener(request, timeout):
        requests.append(request)
        return io.BytesIO()

    HttpSender("https://receiver.example/in", opener=fake_opener)(
        '{"title":"é"}', API_KEY
    )
    (request,) = requests
    assert (request.get_method(), request.data) == ("POST", '{"title":"é"}'.encode())
    assert request.headers == {"Content-type": "application/json"}
    assert request.unredirected_hdrs == {"X-api-key": API_KEY}


def test_image_files_round_trip_without_overwriting_existing_files(spark, tmp_path):
    folder = tmp_path / "my images"
    contents = [b"\x00\xff", b"a" * 100_000]
    images_df = make_df(
        spark,
        "content binary, content_type string",
        [(content,) for content in contents * 3],
    )
    assert write_image_files(images_df, str(folder)) == 2
    files = sorted(path for path in folder.rglob("*") if path.is_file())
    assert {f.name: f.read_bytes() for f in files} == {
        hashlib.sha256(c).hexdigest(): c for c in contents
    }

    files[0].write_bytes(b"changed by hand")
    assert write_image_files(images_df, str(folder)) == 0
    expected = [(str(path.relative_to(folder)), path.read_bytes()) for path in files]
    assert normalize_rows(read_image_files(spark, str(folder))) == expected
    assert expected[0][1] == b"changed by hand"


def test_scratch_path_requires_shared_storage_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs://shared/"})
    assert new_scratch_path(session, "x").startswith("hdfs://shared/cliplake-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")


def test_only_scratch_tables_are_deleted_on_release_or_scope_exit(spark, tmp_path):
    def get_first_file(df) -> str:
        return df.inputFiles()[0]

    spark.range(1).write.parquet(f"{tmp_path}/own")
    external_df = spark.read.parquet(f"{tmp_path}/own")
    unscoped_df = materialize(spark.range(1), "kept")
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(1), "passing")
        )
    assert [exists(spark, get_first_file(df)) for df in (unscoped_df, scoped_df)] == [
        True,
        False,
    ]
    release_materialized(external_df, unscoped_df)
    assert [exists(spark, get_first_file(df)) for df in (external_df, unscoped_df)] == [
        True,
        False,
    ]
