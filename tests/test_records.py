"""Raw records: publish then decode gives the logs back; bad bytes are quarantined with a reason."""

import datetime as dt

from pyspark.sql import functions as F

from streamledger.functions.avro import field_kinds
from streamledger.plans import records, users as user_plans
from streamledger.sources.logs import dedup_copies
from streamledger.sources.tables import TOPIC_RECORDS, read_table

from .compare import spark_rows
from .test_avro import decode_body

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def as_topic(df, topic):
    return df.select(F.lit(topic).alias("topic"), "key", "value", "_partition", "_offset", F.lit(T0).alias("_ts"))


def test_users_round_trip(spark, odd):
    registry, log = read_table(spark, odd, "schema_registry"), read_table(spark, odd, "user_log")
    published = records.publish_user_records(log, registry).filter(F.col("key").isNotNull())
    decoded = records.decode_user_records(as_topic(published, "users"), registry).drop("_ts")
    unencodable = F.col("id").isNotNull() & (F.col("name").isNull() | F.col("last_updated").isNull())
    # A tombstone (null id) is published as a null value, so it decodes without payload.
    original = (
        dedup_copies(log).filter(F.col("key").isNotNull() & ~unencodable).drop("_ts")
        .withColumn("name", F.when(F.col("id").isNotNull(), F.col("name")))
        .withColumn("last_updated", F.when(F.col("id").isNotNull(), F.col("last_updated")))
    )
    assert spark_rows(decoded.select(*original.columns)) == spark_rows(original)
    assert records.unpublishable_user_records(log).count() == dedup_copies(log).filter(unencodable).count()


def test_transactions_round_trip(spark, sf):
    registry, tx = read_table(spark, sf, "schema_registry"), read_table(spark, sf, "user_transactions")
    published = records.publish_transaction_records(tx, registry)
    decoded = records.decode_transaction_records(as_topic(published, "user-transactions"), registry).drop("_ts")
    original = dedup_copies(tx).drop("_ts")
    assert spark_rows(decoded.select(*original.columns)) == spark_rows(original)


def test_money_records_re_encode_to_the_same_bytes(spark, odd):
    out = records.typed_roundtrip_query(spark, odd)
    assert out.count() > 0 and out.filter(~F.col("same")).count() == 0


def test_decoded_and_rejected_are_all_records(spark, odd):
    registry, raw = read_table(spark, odd, "schema_registry"), read_table(spark, odd, "topic_records")
    ids = ["topic", "_partition", "_offset"]
    decoded = (
        records.decode_text_records(raw).select(*ids)
        .unionByName(records.decode_money_records(raw, registry).select(F.lit("money-transactions").alias("topic"), "_partition", "_offset"))
        .unionByName(records.decode_user_records(raw, registry).select(F.lit("users").alias("topic"), "_partition", "_offset"))
        .unionByName(records.decode_transaction_records(raw, registry).select(F.lit("user-transactions").alias("topic"), "_partition", "_offset"))
    )
    rejected = records.record_decode_rejects(raw, registry).select(*ids)
    every = raw.select(*ids).distinct()
    assert decoded.count() + rejected.count() == every.count()
    assert spark_rows(decoded.unionByName(rejected).distinct()) == spark_rows(every)


def test_reject_reasons(spark, sf):
    registry = read_table(spark, sf, "schema_registry")
    good_body = bytes([0x02]) + b"a" + bytes([0x02]) + b"b" + bytes([0x02])

    def frame(sid, body):
        return bytes([0]) + sid.to_bytes(4, "big") + body

    # Made-up records, each broken in one way.
    rows = [
        ("money-transactions", None, frame(1, good_body), 1),
        ("money-transactions", b"\xff", frame(1, good_body), 2),
        ("money-transactions", b"k", None, 3),
        ("money-transactions", b"k", b"\x00\x00", 4),
        ("money-transactions", b"k", b"\x01" + frame(1, good_body)[1:], 5),
        ("money-transactions", b"k", frame(2, good_body), 6),
        ("money-transactions", b"k", frame(1, good_body[:-1]), 7),
        ("money-transactions", b"k", frame(1, good_body + b"\x00"), 8),
        ("money-transactions", b"k", frame(1, bytes([0x02, 0xFF]) + good_body[2:]), 9),
        ("money-transactions", b"k", frame(1, good_body), 10),
        ("users", b"\x00" * 7, None, 11),
        ("users", b"\x00" * 8, None, 12),
        ("votes", None, b"\xc3\x28", 13),
        ("votes", b"\xc3\x28", b"a,red", 14),
        ("votes", None, None, 15),
    ]
    raw = spark.createDataFrame([(t, k, v, 0, o, T0) for t, k, v, o in rows], TOPIC_RECORDS)
    got = {r._offset: r.reason for r in records.record_decode_rejects(raw, registry).collect()}
    assert got == {1: "bad_key", 2: "bad_key", 3: "null_value", 4: "bad_magic", 5: "bad_magic", 6: "unknown_schema",
                   7: "malformed", 8: "malformed", 9: "malformed", 11: "bad_key", 13: "bad_utf8", 14: "bad_key"}
    tomb = records.decode_user_records(raw, registry).collect()
    assert [(r.key, r.id, r.name) for r in tomb] == [(0, None, None)]
    text = {r._offset: r.value for r in records.decode_text_records(raw).collect()}
    assert text == {15: None}


def test_account_status_encoding(spark):
    registry = spark.createDataFrame(
        [(5, "account-status-value", 1, '{"type":"record","name":"S","fields":[{"name":"balance","type":"string"},{"name":"number_of_deposits","type":"int"},{"name":"last_transaction_timestamp","type":{"type":"long","logicalType":"timestamp-millis"}}]}')],
        "schema_id int, subject string, version int, schema string",
    )
    status = spark.createDataFrame([("ab", "-1.5", 3, dt.datetime(1970, 1, 1, 0, 0, 1, tzinfo=dt.timezone.utc))], "key string, balance string, number_of_deposits int, last_transaction_timestamp timestamp")
    r = records.encode_account_status(status, registry).first()
    assert bytes(r.key) == b"ab"
    assert bytes(r.value) == bytes([0, 0, 0, 0, 5, 0x08]) + b"-1.5" + bytes([0x06, 0xD0, 0x0F])


def test_enriched_encoding_decodes(spark, sf):
    registry = read_table(spark, sf, "schema_registry")
    tx, log = read_table(spark, sf, "user_transactions"), read_table(spark, sf, "user_log")
    enriched = user_plans.enrich_left(tx, log)
    enc = records.encode_enriched(enriched, registry, F.lit(b"k")).limit(200).collect()
    sid, schema = records.schema_id_of(registry, "complete-transactions-value")
    kinds = field_kinds(schema)
    for r in enc:
        frame, body = bytes(r.value[:5]), bytes(r.value[5:])
        assert frame == b"\x00" + sid.to_bytes(4, "big") and set(decode_body(body, kinds)) == {n for n, _ in kinds}


def test_avro_files_round_trip(spark, sf, tmp_path):
    from streamledger.plans import ledger

    registry = read_table(spark, sf, "schema_registry")
    statuses = ledger.account_balance(read_table(spark, sf, "money_transactions"))
    path = str(tmp_path / "statuses")
    records.write_avro_files(statuses.drop("key"), path, registry, "account-status-value", 1)
    back = records.read_avro_files(spark, path, registry, "account-status-value", 1)
    assert back.columns == ["balance", "number_of_deposits", "last_transaction_timestamp"]
    assert spark_rows(back) == spark_rows(statuses.drop("key"))


def test_two_sites_merge_into_one_topic(spark, odd, tmp_path):
    registry = read_table(spark, odd, "schema_registry")
    sites = {name: read_table(spark, odd, name) for name in ("topic_records", "money_records")}
    merged = records.write_merged_sites(sites, registry, str(tmp_path / "merged"), partitions=3)
    decoded = spark.read.parquet(str(tmp_path / "merged" / "decoded"))
    # Many small ranges number the records as one does.
    assert spark_rows(records.merge_sites(decoded, registry, 3, rows_per_range=5)) == spark_rows(merged)

    rows = sorted(merged.collect(), key=lambda r: (r._partition, r._offset))
    ends = {r._partition: r.end_offset for r in spark.read.parquet(str(tmp_path / "merged" / "end_offsets")).collect()}
    assert {p: [r._offset for r in rows if r._partition == p] for p in ends} == {p: list(range(n)) for p, n in ends.items()}
    assert len({(bytes(r.key), r._partition) for r in rows}) == len({bytes(r.key) for r in rows})
    last = {}
    for r in rows:
        lane = (bytes(r.key), r.source, r.source_partition)
        assert r.source_offset > last.get(lane, -1)
        last[lane] = r.source_offset

    fields = ["key", "value", "kind", "timestamp", "channel"]
    again = records.decode_money_records(merged.withColumn("topic", F.lit("money-transactions")), registry)
    assert {r.schema_id for r in again.select("schema_id").distinct().collect()} == {records.schema_id_of(registry, "money-transactions-value")[0]}
    back = again.select("_partition", "_offset", *fields).join(merged.select("source", "source_partition", "source_offset", "_partition", "_offset"), ["_partition", "_offset"])
    place = ["source", "source_partition", "source_offset", *fields]
    stored = [
        records.decode_money_records(log, registry).select(F.lit(site).alias("source"), F.col("_partition").alias("source_partition"), F.col("_offset").alias("source_offset"), *fields)
        for site, log in sites.items()
    ]
    assert len(rows) > 0 and spark_rows(back.select(*place)) == spark_rows(stored[0].unionByName(stored[1]))
    rejected = spark.read.parquet(str(tmp_path / "merged" / "rejects"))
    every = sum(log.filter(F.col("topic") == "money-transactions").select("_partition", "_offset").distinct().count() for log in sites.values())
    assert len(rows) + rejected.count() == every
