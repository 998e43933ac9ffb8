"""Test settings files, connector input and output schemas, and the CLI.

No broker or database is started. Their endpoints are tested on rows matching the connector schemas.
"""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id, unix_seconds

from tests.support import (
    START,
    append_table_files,
    make_broker_records,
    make_df,
    rows,
    read_parquet_rows,
)
from vitalsieve import cli, session
from vitalsieve.maintenance.publishing import publish_in_order
from vitalsieve.plans import streams
from vitalsieve.rules import BLANK_FEED_RULES
from vitalsieve.schema import BROKER_RECORD_SCHEMA, LINEAGE_SCHEMA
from vitalsieve.settings import SettingsError, load_settings
from vitalsieve.sources.endpoints import (
    DatabaseEndpoint,
    DocumentDatabaseEndpoint,
    KafkaEndpoint,
    create_endpoint,
)
from vitalsieve.sources.tables import MESSAGES, table_path
from vitalsieve.streaming.catalog import STREAM_JOB_SPECS
from vitalsieve.streaming.cleaner import CleanerSettings, StatisticsScope, cleaner_job
from vitalsieve.workspace import get_shared_folder

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"

# These addresses and credentials are dummy test values.
ENVIRONMENT = {
    "SHARED_FOLDER": "/shared",
    "CONNECTOR_PACKAGES": "made:up:1",
    "KAFKA_BROKERS": "broker.invalid:9092",
    "MONGODB_URI": "mongodb://someone:made-up-secret@documents.invalid",
    "CASSANDRA_HOSTS": "columns.invalid",
    "CASSANDRA_USER": "someone",
    "CASSANDRA_PASSWORD": "made-up-secret",
}
READING_JSON = '{"id": "a", "date": "2024-03-09", "hour": 1, "bpm": 60, "steps": 0}'
EXPORT_CSV = """\
,id,date,hour,temperature,calories,distance,bpm,steps,age,gender,bmi,remark
0,a,2024-03-09,3.0,-1,80,5,60,7.0,<30,unknown,<19,"late, but first in the file"
1,a,2024-03-09,1.0,-1,,5,60,7.0,<30,MALE,<19,before any calories
2,a,2024-03-09,2.0,-1,70,5,,7.0,<30,MALE,<19,
3,b,2024-03-09,2.5,-1,,5,90,7.0,<30,MALE,,
a broken line
"""


@pytest.fixture
def command(spark, monkeypatch, tmp_path):
    """Return a CLI runner that uses the test session, with ``WORK`` set to a temp directory."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    monkeypatch.setenv("WORK", str(tmp_path))
    return lambda *args: cli.main([str(arg) for arg in args])


def load_settings_from_text(text: str, directory: Path):
    (directory / "settings.toml").write_text(text)
    return load_settings(directory / "settings.toml", environment={})


def test_connection_settings_resolve_from_environment_and_repr_hides_secrets():
    settings = load_settings(EXAMPLES_DIR / "broker_to_databases.toml", ENVIRONMENT)
    cleaner = settings.cleaner()
    assert [*map(type, (cleaner.source, *cleaner.sinks))] == [
        KafkaEndpoint,
        DocumentDatabaseEndpoint,
        DatabaseEndpoint,
    ]
    assert (
        cleaner.source.options["kafka.bootstrap.servers"]
        == ENVIRONMENT["KAFKA_BROKERS"]
    )
    assert cleaner.sinks[0].options["connection.uri"] == ENVIRONMENT["MONGODB_URI"]
    assert settings.spark["spark.cassandra.auth.password"] == "made-up-secret"
    assert (cleaner.scope, cleaner.rules.capping.rank_error) == (
        StatisticsScope.MICRO_BATCH,
        0.01,
    )
    assert "made-up-secret" not in repr(settings) + repr(cleaner)


def test_rules_extend_preset_and_options_are_flattened_to_strings(tmp_path):
    text = 'rules = { preset = "blank_feed", filling.seed = 4 }\nspark = { spark.some.flag = true }'
    settings = load_settings_from_text(text, tmp_path)
    assert settings.rules == BLANK_FEED_RULES.with_filling(seed=4)
    assert settings.spark == {"spark.some.flag": "true"}


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('chekpoint = "x"', "unknown keys in the settings: chekpoint"),
        ("rules.capping.factor = 2", "unknown keys in rules.capping: factor"),
        ("rules.capping.rank_error = 5", "between 0 and 1"),
        ('rules.capping.iqr_columns = ["bpm"]', "one rule only"),
        ('scope = "week"', "unknown scope 'week'"),
        ('checkpoint = "${NOWHERE}"', "NOWHERE is not set"),
        ("source.options = {}", "needs a format"),
        ('checkpoint = "x"', "lack: source, sinks"),
        ("not toml", "cannot read"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(tmp_path, text, complaint):
    with pytest.raises(SettingsError, match=complaint):
        load_settings_from_text(text, tmp_path).cleaner()


def test_kafka_records_preserve_bytes_offset_and_timestamp(spark):
    kafka = create_endpoint("kafka")
    raw_df = spark.sql(
        """SELECT X'00' AS key, X'FF' AS value, 'vitals' AS topic, 0 AS partition,
        0L AS offset, TIMESTAMP '2024-03-09 00:00:00Z' AS timestamp, 0 AS timestampType"""
    )
    decoded_df = kafka.decode(raw_df)
    assert decoded_df.dtypes == make_df(spark, [], BROKER_RECORD_SCHEMA).dtypes
    assert rows(decoded_df) == make_broker_records([b"\xff"], msg_key=b"\x00")
    assert rows(kafka.encode(decoded_df)) == [{"key": b"\x00", "value": b"\xff"}]
    assert rows(kafka.encode(spark.range(1))) == [{"value": '{"id":0}'}]


def test_documents_use_lineage_ids_and_utc_timestamps(spark):
    reading = {
        "topic": "vitals",
        "msg_partition": 2,
        "msg_offset": 7,
        "pos": 1,
        "time": START,
    }
    collection = create_endpoint("mongodb")
    documents_df = collection.encode(
        make_df(spark, [reading], f"{LINEAGE_SCHEMA}, time timestamp_ntz")
    )
    assert documents_df.select("_id", unix_seconds("time")).first() == (
        "vitals/2/7/1",
        1709942400,
    )
    assert rows(collection.decode(documents_df)) == [reading]


def test_generic_spark_format_works_as_streaming_sink(spark, tmp_path):
    data_dir = append_table_files(
        tmp_path, reading_messages=make_broker_records([READING_JSON])
    )
    source = create_endpoint("parquet", {"path": table_path(data_dir, MESSAGES)})
    settings = CleanerSettings(
        source, (create_endpoint("console"),), str(tmp_path / "checkpoint")
    )
    progress = cleaner_job(spark, settings).drain().lastProgress
    assert progress.sink.numOutputRows == 1
    assert progress.observedMetrics["cleaned"].bpm_mean == 60.0


def test_caller_config_overrides_recommended_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_cluster_streams_use_rocksdb_and_restore_session_config(spark, monkeypatch):
    monkeypatch.setattr(session, "is_single_machine", lambda _: False)
    external_spark = spark.newSession()
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with session.sized_for_streams(external_spark):
        assert "RocksDB" in external_spark.conf.get(provider_key)
        assert external_spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert external_spark.conf.get(provider_key, None) is None


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_published_export_can_be_previewed_and_cleaned(command, tmp_path, capsys):
    (tmp_path / "export.csv").write_text(EXPORT_CSV)
    command("publish", tmp_path / "export.csv", EXAMPLES_DIR / "publish_to_folder.toml")
    files = sorted(
        (tmp_path / "outbox").glob("*.parquet"), key=lambda file: file.stat().st_mtime
    )
    assert [
        record["msg_time"].hour for file in files for record in read_parquet_rows(file)
    ] == [2, 3]

    command("preview", EXAMPLES_DIR / "folder_to_folder.toml", "--drain")
    assert "Micro-batch 0: 3 rows" in capsys.readouterr().out

    command("clean", EXAMPLES_DIR / "folder_to_folder.toml", "--drain")
    columns = ("time", "id", "calories", "bpm", "gender", "bmi")
    assert sorted(
        tuple(row[name] for name in columns)
        for row in read_parquet_rows(tmp_path / "store")
    ) == [
        (datetime(2024, 3, 9, 2), "a", 70.0, 90.0, "MALE", "<19"),
        (datetime(2024, 3, 9, 2), "b", 70.0, 90.0, "MALE", "<19"),
        (datetime(2024, 3, 9, 3), "a", 80.0, 60.0, "OTHER", "<19"),
    ]


def test_published_export_populates_dashboard(command, tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT_CSV)
    command("publish", tmp_path / "export.csv", EXAMPLES_DIR / "publish_to_folder.toml")
    command("dashboard", EXAMPLES_DIR / "folder_to_folder.toml", "--drain")
    [metrics] = read_parquet_rows(tmp_path / "dashboard")
    assert (metrics["readings"], metrics["wearers"], metrics["total_calories"]) == (
        3,
        2,
        220.0,
    )
    assert len(read_parquet_rows(tmp_path / "store")) == 3


def test_publishing_hundreds_of_hours_runs_few_spark_jobs(spark, tmp_path):
    records_df = make_df(spark, make_broker_records(["[]"] * 500), BROKER_RECORD_SCHEMA)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "publishing")
    publish_in_order(records_df, [create_endpoint("parquet", {"path": str(tmp_path)})])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [record["msg_offset"] for record in read_parquet_rows(tmp_path)] == list(
        range(500)
    )
    assert (
        0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("publishing")) < 10
    )


def test_each_topic_partition_is_written_in_order_by_one_task(spark, monkeypatch):
    sent_records = []

    def fake_append(kafka, df):
        sent_records.extend(
            rows(kafka.encode(df).withColumn("task", spark_partition_id()))
        )

    monkeypatch.setattr(KafkaEndpoint, "append", fake_append)
    records_df = make_df(
        spark, make_broker_records(f"{n:03}" for n in range(100)), BROKER_RECORD_SCHEMA
    )
    publish_in_order(records_df, [create_endpoint("kafka")], partitions=4)
    send_order = [(record["partition"], record["value"]) for record in sent_records]
    assert len(send_order) == 100 and send_order == sorted(send_order)
    assert {(record["partition"], record["task"]) for record in sent_records} == {
        (n, n) for n in range(4)
    }


def test_external_stores_job_reads_deployment_path_from_session_config(
    spark, monkeypatch, tmp_path
):
    append_table_files(tmp_path, reading_messages=make_broker_records([READING_JSON]))
    (tmp_path / "outbox").symlink_to(tmp_path / "reading_messages.parquet")
    monkeypatch.setenv("WORK", str(tmp_path))
    configured_spark = spark.newSession()
    configured_spark.conf.set(
        streams.DEPLOYMENT_CONF_KEY, str(EXAMPLES_DIR / "folder_to_folder.toml")
    )
    [row] = rows(streams.broker_to_external_stores(configured_spark, "unused"))
    assert (row["store"], row["gender"]) == ("parquet", "OTHER")


@pytest.mark.parametrize("name", STREAM_JOB_SPECS)
def test_streaming_job_accepts_its_declared_source_schema(spark, tmp_path, name):
    source = create_endpoint("parquet", {"path": str(tmp_path / "source")})
    spec = STREAM_JOB_SPECS[name]
    job = spec.build(source.read_stream(spark, spec.source_schema), str(tmp_path))
    assert job.result().isEmpty()


def test_streaming_job_reads_source_from_settings_file(command, tmp_path):
    append_table_files(
        tmp_path, reading_messages=make_broker_records([READING_JSON, "garbage"])
    )
    (tmp_path / "outbox").symlink_to(tmp_path / "reading_messages.parquet")
    command(
        "follow",
        "archive",
        EXAMPLES_DIR / "folder_to_folder.toml",
        tmp_path / "kept",
        "--drain",
    )
    assert len(read_parquet_rows(tmp_path / "kept" / "archive")) == 2


def test_jobs_are_listed_and_run_by_name(command, sample_dir, tmp_path, capsys):
    command("jobs")
    assert "wear_gaps" in capsys.readouterr().out
    command("run", "approx_heavy_senders", sample_dir, "--save", tmp_path / "senders")
    assert len(read_parquet_rows(tmp_path / "senders")) == 10


@pytest.mark.parametrize(
    ("call", "complaint"),
    [
        ("run wear_gaps {folder} --output-dir {folder}", "writes no tables"),
        ("run wear_gap {folder}", "did you mean wear_gaps?"),
        ("run wear_gaps {folder}", "Path does not exist"),
        ("run stream_hourly_vitals {folder}", "there is nothing at"),
        ("publish {folder} {folder} --partitions 0", "at least 1"),
    ],
)
def test_invalid_cli_arguments_exit_with_error_message(
    command, tmp_path, capsys, call, complaint
):
    with pytest.raises(SystemExit, match="2"):
        command(*(arg.format(folder=tmp_path) for arg in call.split()))
    assert complaint in capsys.readouterr().err
