"""Raw topic records: decoding into typed logs, quarantining, and encoding back.

Topics hold bytes: keys are UTF-8 text or 8-byte big-endian integers, values
framed binary Avro (zero byte, 4-byte schema id, record) or UTF-8 text. Schemas
come from the registry table, never from the data. Records that cannot be
decoded go to a quarantine with the first reason that applies, so one bad
record never stops an ingest.

Text topics are decoded with Spark's UTF-8 validation; Avro topics, all in one scan,
by array operations on whole Arrow batches (the registry is a handful of rows and
travels in the task closure). Encoding is pure column expressions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.amounts import is_amount
from ..functions.avro import HEADER, Bodies, bytes_of, field_kinds, schema_ids
from ..functions.binary import encode_field, framed, int64_be, utf8
from ..operators.running import running_aggregates
from ..session import new_work_dir
from ..sources.logs import ROWS_PER_BUCKET, dedup_copies, offset_bucket_width, task_count
from ..sources.tables import read_table
from . import ledger, logs

TOPIC_ID = ["topic", "_partition", "_offset"]
TEXT_TOPICS = ["text-lines", "votes"]
MONEY_TOPIC, USERS_TOPIC, TRANSACTIONS_TOPIC = "money-transactions", "users", "user-transactions"
STATUS_SUBJECT, COMPLETE_SUBJECT = "account-status-value", "complete-transactions-value"

# The furthest time from the epoch, in milliseconds, that a timestamp column holds.
MAX_MILLIS = (2**63 - 1) // 1000

# Typed columns each Avro topic decodes to; timestamps arrive as epoch milliseconds.
AVRO_TOPICS = {
    MONEY_TOPIC: {
        "key": "text",
        "null_value": "reject",
        "fields": [("value", T.StringType()), ("kind", T.StringType()), ("timestamp", "millis"), ("channel", T.StringType())],
    },
    USERS_TOPIC: {
        "key": "int64",
        "null_value": "tombstone",
        "fields": [("id", T.LongType()), ("name", T.StringType()), ("last_updated", "millis")],
    },
    TRANSACTIONS_TOPIC: {
        "key": "int64",
        "null_value": "reject",
        "fields": [("id", T.LongType()), ("user_id", T.LongType()), ("transaction_value", T.StringType()), ("transaction_ts", "millis")],
    },
}


_ENRICHED_FIELDS = [
    ("transaction_id", T.LongType()), ("user_id", T.LongType()), ("user_name", T.StringType()),
    ("transaction_value", T.StringType()), ("transaction_ts", "millis"), ("last_updated", "millis"),
]
STATUS_TOPIC, INNER_TOPIC, LEFT_TOPIC = "account-status", "inner-joined-transactions", "left-joined-transactions"

# Avro topics that the jobs publish, read back by ``plans.published``.
PUBLISHED_TOPICS = {
    STATUS_TOPIC: {
        "key": "text",
        "null_value": "tombstone",
        "subject": STATUS_SUBJECT,
        "fields": [("balance", T.StringType()), ("number_of_deposits", T.IntegerType()), ("last_transaction_timestamp", "millis")],
    },
    INNER_TOPIC: {"key": "int64", "null_value": "reject", "subject": COMPLETE_SUBJECT, "fields": _ENRICHED_FIELDS},
    LEFT_TOPIC: {"key": "int64", "null_value": "reject", "subject": COMPLETE_SUBJECT, "fields": _ENRICHED_FIELDS},
}


def _topic_spec(topic: str) -> dict:
    return AVRO_TOPICS.get(topic) or PUBLISHED_TOPICS[topic]


def local_registry(registry: DataFrame) -> DataFrame:
    """The versions of the jobs' own subjects as a local table, so a stream does not rescan the registry every micro-batch."""
    own = registry.filter(F.col("subject").isin([*(f"{t}-value" for t in AVRO_TOPICS), STATUS_SUBJECT, COMPLETE_SUBJECT]))
    return registry.sparkSession.createDataFrame(own.collect(), registry.schema)


def subject_schemas(registry: DataFrame, subject: str) -> dict[int, str]:
    """``{schema id: schema json}`` of one subject: the versions of one record type."""
    return {r.schema_id: r.schema for r in registry.filter(F.col("subject") == subject).collect()}


def schema_id_of(registry: DataFrame, subject: str, version: int | None = None) -> tuple[int, str]:
    """Schema id and json of ``subject`` at ``version`` (default: the latest)."""
    rows = [r for r in registry.filter(F.col("subject") == subject).collect() if version is None or r.version == version]
    if not rows:
        raise ValueError(f"no schema for {subject} version {version}")
    r = max(rows, key=lambda r: r.version)
    return r.schema_id, r.schema


def raw_records(topic_records: DataFrame, topics: list[str]) -> DataFrame:
    """Records of these topics, copies once; a stream has to come without copies (see ``streaming.seen``)."""
    records = topic_records.filter(F.col("topic").isin(topics))
    return records if records.isStreaming else dedup_copies(records, TOPIC_ID)


# What the fields of Avro records arrive as from Python; texts are checked and cast by Spark.
_ARRIVES = {"millis": pa.int64(), T.LongType(): pa.int64(), T.IntegerType(): pa.int32(), T.StringType(): pa.binary()}
_SQL = {pa.int64(): "long", pa.int32(): "int", pa.binary(): "binary"}


def _valid_text(raw: Column) -> Column:
    return raw.isNull() | F.is_valid_utf8(raw.cast("string"))


def decode_avro_topics(topic_records: DataFrame, registry: DataFrame, topics: list[str], keep_raw: bool = False) -> DataFrame:
    """Every record of some Avro topics once, from one scan, with ``reason`` null or why it failed.

    The columns are those of all the topics; a record has null in the others'. Where
    topics have different keys, the text keys are in ``key`` and the numbers in ``id_key``.
    """
    layouts = {}
    for topic in topics:
        subject = _topic_spec(topic).get("subject", f"{topic}-value")
        layouts |= {(topic, sid): field_kinds(js) for sid, js in subject_schemas(registry, subject).items()}
    fields = dict(f for topic in topics for f in _topic_spec(topic)["fields"])
    arrow = {name: _ARRIVES[kind] for name, kind in fields.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, places = bytes_of(batch["value"])
            framed, ids = schema_ids(data, places)
            names = np.array(batch["topic"].to_pylist(), dtype=object)
            known, good = np.zeros(len(ids), dtype=bool), np.zeros(len(ids), dtype=bool)
            found = {name: [pa.nulls(len(ids), kind)] for name, kind in arrow.items()}
            order = {name: np.arange(len(ids)) for name in arrow}
            for (topic, sid), kinds in layouts.items():
                rows = np.flatnonzero(framed & (ids == sid) & (names == topic))
                known[rows] = True
                bodies = Bodies(data, places[rows] + HEADER, places[rows + 1])
                for name, column in bodies.record(kinds).items():
                    if name not in arrow:
                        continue
                    if fields[name] == "millis":
                        # Spark keeps times as microseconds in 64 bits.
                        bodies.good &= (column >= -MAX_MILLIS) & (column <= MAX_MILLIS)
                    # Each part's values follow those before; ``order`` says where a row's value is.
                    order[name][rows] = sum(map(len, found[name])) + np.arange(len(rows))
                    found[name].append(pa.array(column).cast(arrow[name], safe=False))
                good[rows] = bodies.good
            columns = [pa.chunked_array(parts).take(pa.array(order[name])).combine_chunks() for name, parts in found.items()]
            columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
            why = np.select([~framed, ~known, ~good], ["bad_magic", "unknown_schema", "malformed"], "")
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in carried], *columns, pa.array(ids, mask=~framed), pa.array(why.tolist(), type=pa.string())],
                names=[*carried, *arrow, "schema_id", "why"],
            )

    carried = ["topic", "_partition", "_offset", "_ts", "raw_key", "raw_value"]
    raw = raw_records(topic_records, topics).select("topic", "_partition", "_offset", "_ts", F.col("key").alias("raw_key"), F.col("value").alias("raw_value"), "value")
    shape = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in raw.schema if f.name in carried),
                       *(f"{name} {_SQL[kind]}" for name, kind in arrow.items()), "schema_id int, why string"])
    decoded = raw.mapInArrow(run, shape)

    of_kind = lambda kind: F.col("topic").isin([t for t in topics if _topic_spec(t)["key"] == kind])
    bad_key = F.when(of_kind("text"), F.col("raw_key").isNull() | ~_valid_text(F.col("raw_key"))).otherwise(
        F.coalesce(F.length("raw_key") != 8, F.lit(True))
    )
    tombstone = F.col("topic").isin([t for t in topics if _topic_spec(t)["null_value"] == "tombstone"])
    texts = [F.col(name) for name, kind in fields.items() if kind == T.StringType()]
    valid = reduce(Column.__and__, [_valid_text(c) for c in texts], F.lit(True))
    none = F.col("raw_value").isNull()
    reason = F.when(bad_key, "bad_key").when(none, F.when(~tombstone, "null_value")).when(F.col("why") != "", F.col("why")).when(~valid, "malformed")
    # A column of its own, so that it is worked out once for all that depend on it.
    decoded = decoded.withColumn("reason", reason)
    right = F.col("reason").isNull()
    as_column = lambda name, kind: F.timestamp_millis(F.col(name)) if kind == "millis" else F.col(name).cast(kind)
    keys = {"key": F.col("raw_key").cast("string"), "id_key": F.conv(F.hex("raw_key"), 16, -10).cast("long")}
    if len({_topic_spec(t)["key"] for t in topics}) == 1:
        keys = {"key": keys["key" if _topic_spec(topics[0])["key"] == "text" else "id_key"]}
        kinds = {"key": F.lit(True)}
    else:
        kinds = {"key": of_kind("text"), "id_key": of_kind("int64")}
    return decoded.select(
        *carried[:4], *[F.when(right & kinds[k], c).alias(k) for k, c in keys.items()],
        *[F.when(right, as_column(name, kind)).alias(name) for name, kind in fields.items()],
        F.when(~bad_key & ~none, F.col("schema_id")).alias("schema_id"), "reason", *(carried[4:] if keep_raw else []),
    )


def of_avro_topic(decoded: DataFrame, topic: str) -> DataFrame:
    """One topic's good records, in its own columns, out of several decoded together."""
    spec = _topic_spec(topic)
    key = "id_key" if "id_key" in decoded.columns and spec["key"] == "int64" else "key"
    return decoded.filter((F.col("topic") == topic) & F.col("reason").isNull()).select(
        "_partition", "_offset", "_ts", F.col(key).alias("key"), *[name for name, _ in spec["fields"]], "schema_id"
    )


def decode_avro_topic(topic_records: DataFrame, registry: DataFrame, topic: str, keep_raw: bool = False) -> DataFrame:
    """Every record of an Avro topic once, decoded, with ``reason`` null or why it failed."""
    return decode_avro_topics(topic_records, registry, [topic], keep_raw)


def decode_text_topics(topic_records: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Text topics: key and value must be valid UTF-8 (null stays null); nothing is trimmed."""
    raw = raw_records(topic_records, topics or TEXT_TOPICS)
    key_text, value_text = F.col("key").cast("string"), F.col("value").cast("string")
    reason = F.when(F.col("key").isNotNull() & ~F.is_valid_utf8(key_text), "bad_key").when(
        F.col("value").isNotNull() & ~F.is_valid_utf8(value_text), "bad_utf8"
    )
    return raw.select(
        "topic", "_partition", "_offset", "_ts",
        F.when(reason.isNull(), key_text).alias("key"),
        F.when(reason.isNull(), value_text).alias("value"),
        reason.alias("reason"),
    )


def decode_money_records(topic_records: DataFrame, registry: DataFrame) -> DataFrame:
    d = decode_avro_topic(topic_records, registry, MONEY_TOPIC)
    return d.filter(F.col("reason").isNull()).select(
        "_partition", "_offset", "_ts", "key", "value", "kind", "timestamp", "channel", "schema_id"
    )


def balance_rejects(decoded: DataFrame) -> DataFrame:
    """Money records, decoded with their raw bytes, that the balance job cannot apply: the
    undecodable ones, and deposits whose amount is not valid (``bad_amount``)."""
    bad_amount = (F.col("kind") == ledger.DEPOSIT_KIND) & ~is_amount(F.col("value"))
    reason = F.coalesce(F.col("reason"), F.when(bad_amount, "bad_amount"))
    return decoded.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "_partition", "_offset", F.col("raw_key").alias("key"), F.col("raw_value").alias("value"), "reason"
    )


def balance_app_rejects(sites: dict[str, DataFrame], registry: DataFrame) -> DataFrame:
    """The balance job's quarantine over the money topic of several sites, by site name."""
    rejects = [
        balance_rejects(decode_avro_topic(log, registry, MONEY_TOPIC, keep_raw=True)).select(F.lit(site).alias("source"), "*")
        for site, log in sites.items()
    ]
    return reduce(DataFrame.unionByName, rejects)


def decode_sites(sites: dict[str, DataFrame], registry: DataFrame) -> DataFrame:
    """The money topics of several sites, decoded with their raw bytes, and ``source``, the site's name."""
    decoded = [decode_avro_topic(log, registry, MONEY_TOPIC, keep_raw=True).select(F.lit(site).alias("source"), "*") for site, log in sites.items()]
    return reduce(DataFrame.unionByName, decoded)


def merge_sites(decoded: DataFrame, registry: DataFrame, partitions: int = logs.DEFAULT_PARTITIONS, rows_per_range: int = ROWS_PER_BUCKET) -> DataFrame:
    """One money topic out of several sites' (``decode_sites``), every record in the newest schema.

    A key's records go to one partition, chosen by the key's bytes; there they follow
    each other by site, source partition and source offset, so records that were in
    order stay so. Offsets run from 0 without gaps. Ranges of source offsets are
    numbered apart, so a partition or key that holds much of a site takes many tasks.
    """
    sid, schema = schema_id_of(registry, f"{MONEY_TOPIC}-value")
    value = encode_with_schema(sid, schema, {c: F.col(c) for c, _ in AVRO_TOPICS[MONEY_TOPIC]["fields"]})
    place = ["source", "source_partition", "source_offset"]
    good = decoded.filter(F.col("reason").isNull())
    width = offset_bucket_width(good, rows_per_range)
    rows = good.select(
        "source", F.col("_partition").alias("source_partition"), F.col("_offset").alias("source_offset"), "_ts",
        F.col("raw_key").alias("key"), value.alias("value"),
    )
    rows = logs.assign_partitions(rows, F.col("key"), partitions)
    ranges = [F.col("source"), F.col("source_partition"), F.expr(f"source_offset div {width}")]
    numbered = running_aggregates(rows, ["_partition"], place, ranges, [("n", "sum", F.lit(1).cast("long"))], tasks=task_count(decoded))
    return numbered.select(*place, "_partition", (F.col("n") - 1).alias("_offset"), "_ts", "key", "value")


def write_merged_sites(sites: dict[str, DataFrame], registry: DataFrame, out_dir: str, partitions: int = logs.DEFAULT_PARTITIONS) -> DataFrame:
    """Merge the money topics of several sites into ``out_dir``, and return the merged log.

    The folder gets ``decoded/`` (the input of the rest), ``records/`` (the merged log),
    ``rejects/`` (records that cannot be decoded, as stored and with the reason) and
    ``end_offsets/`` (where the next append to each partition starts).
    """
    spark = registry.sparkSession
    decode_sites(sites, registry).write.parquet(f"{out_dir}/decoded")
    decoded = spark.read.parquet(f"{out_dir}/decoded")
    rejects = decoded.filter(F.col("reason").isNotNull())
    rejects.select("source", "_partition", "_offset", "_ts", F.col("raw_key").alias("key"), F.col("raw_value").alias("value"), "reason").write.parquet(f"{out_dir}/rejects")
    merge_sites(decoded, registry, partitions).write.parquet(f"{out_dir}/records")
    merged = spark.read.parquet(f"{out_dir}/records")
    merged.groupBy("_partition").agg((F.max("_offset") + 1).alias("end_offset")).write.parquet(f"{out_dir}/end_offsets")
    return merged


def decode_user_records(topic_records: DataFrame, registry: DataFrame) -> DataFrame:
    d = decode_avro_topic(topic_records, registry, USERS_TOPIC)
    return d.filter(F.col("reason").isNull()).select("key", "id", "name", "last_updated", "_partition", "_offset", "_ts")


def decode_transaction_records(topic_records: DataFrame, registry: DataFrame) -> DataFrame:
    d = decode_avro_topic(topic_records, registry, TRANSACTIONS_TOPIC)
    return d.filter(F.col("reason").isNull()).select(
        "key", "id", "user_id", "transaction_value", "transaction_ts", "_partition", "_offset", "_ts"
    )


def decode_text_records(topic_records: DataFrame) -> DataFrame:
    return decode_text_topics(topic_records).filter(F.col("reason").isNull()).drop("reason")


def record_decode_rejects(topic_records: DataFrame, registry: DataFrame) -> DataFrame:
    """Every record of every topic that no decoder accepts, with the reason."""
    cols = ["topic", "_partition", "_offset", "reason"]
    parts = [decode_text_topics(topic_records).select(*cols), decode_avro_topics(topic_records, registry, list(AVRO_TOPICS)).select(*cols)]
    known = TEXT_TOPICS + list(AVRO_TOPICS)
    other = dedup_copies(topic_records.filter(~F.col("topic").isin(known)).select(*TOPIC_ID), TOPIC_ID).select("topic", "_partition", "_offset", F.lit("unknown_topic").alias("reason"))
    out = other
    for p in parts:
        out = out.unionByName(p)
    return out.filter(F.col("reason").isNotNull())


# --- encoding ------------------------------------------------------------------------------


def encode_with_schema(schema_id: int, schema_json: str, columns: dict[str, Column]) -> Column:
    """A framed Avro value of ``schema_json``, fields taken from ``columns`` in schema order."""
    import json

    fields = json.loads(schema_json)["fields"]
    return framed(schema_id, *[encode_field(columns[f["name"]], f["type"]) for f in fields])


def encode_account_status(statuses: DataFrame, registry: DataFrame) -> DataFrame:
    sid, schema = schema_id_of(registry, STATUS_SUBJECT, 1)
    value = encode_with_schema(sid, schema, {c: F.col(c) for c in ledger.STATUS_COLUMNS})
    return statuses.select(utf8(F.col("key")).alias("key"), value.alias("value"))


def _unencodable_user(user_log: DataFrame) -> Column:
    """A user record (not a tombstone) with a null field the non-nullable schema cannot carry."""
    return F.col("id").isNotNull() & (F.col("name").isNull() | F.col("last_updated").isNull())


def publish_user_records(user_log: DataFrame, registry: DataFrame) -> DataFrame:
    """Users as topic records: 8-byte key, framed Avro value, null value for a tombstone.

    Records that cannot be encoded (see ``unpublishable_user_records``) are left
    out rather than turned into tombstones.
    """
    sid, schema = schema_id_of(registry, f"{USERS_TOPIC}-value", 1)
    value = encode_with_schema(sid, schema, {c: F.col(c) for c in ["id", "name", "last_updated"]})
    return dedup_copies(user_log).filter(~_unencodable_user(user_log)).select(
        "_partition", "_offset", int64_be(F.col("key")).alias("key"), F.when(F.col("id").isNotNull(), value).alias("value")
    )


def unpublishable_user_records(user_log: DataFrame) -> DataFrame:
    """User records with a null name or last_updated but a non-null id: quarantined, not published."""
    return dedup_copies(user_log).filter(_unencodable_user(user_log)).withColumn("reason", F.lit("null_field"))


def publish_transaction_records(transactions: DataFrame, registry: DataFrame) -> DataFrame:
    sid, schema = schema_id_of(registry, f"{TRANSACTIONS_TOPIC}-value", 1)
    value = encode_with_schema(sid, schema, {c: F.col(c) for c in ["id", "user_id", "transaction_value", "transaction_ts"]})
    return dedup_copies(transactions).select("_partition", "_offset", int64_be(F.col("key")).alias("key"), value.alias("value"))


def enriched_value(registry: DataFrame) -> Column:
    """The framed record of an enriched transaction."""
    sid, schema = schema_id_of(registry, COMPLETE_SUBJECT, 1)
    return encode_with_schema(sid, schema, {c: F.col(c) for c, _ in _ENRICHED_FIELDS})


def encode_enriched(enriched: DataFrame, registry: DataFrame, key: Column) -> DataFrame:
    """Enriched transactions as the output topics hold them: ``key`` bytes and a framed record."""
    return enriched.select("_partition", "_offset", key.alias("key"), enriched_value(registry).alias("value"))


def typed_roundtrip(topic_records: DataFrame, registry: DataFrame) -> DataFrame:
    """Re-encode every decoded money record with its writer schema and compare with the stored bytes."""
    d = decode_avro_topic(topic_records, registry, MONEY_TOPIC, keep_raw=True).filter(F.col("reason").isNull())
    schemas = subject_schemas(registry, f"{MONEY_TOPIC}-value")
    columns = {c: F.col(c) for c in ["value", "kind", "timestamp", "channel"]}
    value = None
    for sid, js in schemas.items():
        enc = encode_with_schema(sid, js, columns)
        value = F.when(F.col("schema_id") == sid, enc) if value is None else value.when(F.col("schema_id") == sid, enc)
    same = (utf8(F.col("key")) == F.col("raw_key")) & F.coalesce(value == F.col("raw_value"), F.lit(False))
    return d.select("_partition", "_offset", same.alias("same"))


def _deposit_records(registry: DataFrame):
    sid, schema = schema_id_of(registry, f"{MONEY_TOPIC}-value", 1)
    value = encode_with_schema(sid, schema, {c: F.col(c) for c in ["value", "kind", "timestamp"]})
    return lambda published: published.select("seq", "_partition", "_offset", utf8(F.col("key")).alias("key"), value.alias("value"))


def deposit_producer(
    status: DataFrame, registry: DataFrame, n: int, seed: int, t0: dt.datetime, partitions: int = logs.DEFAULT_PARTITIONS, lo: int = 1, hi: int = 100
) -> DataFrame:
    """Seeded deposits published as framed Avro records keyed by customer, offsets from 0."""
    deposits = ledger.synthetic_deposits(status, n=n, seed=seed, t0=t0, lo=lo, hi=hi)
    return _deposit_records(registry)(logs.keyed_publish(deposits, "key", partitions))


def append_deposits(
    spark: SparkSession, status: DataFrame, registry: DataFrame, log_dir: str, n: int, seed: int, t0: dt.datetime,
    partitions: int = logs.DEFAULT_PARTITIONS, lo: int = 1, hi: int = 100, run_id: str | None = None,
) -> DataFrame:
    """The producer job: append seeded deposits to a log folder after its current end offsets, once per ``run_id``."""
    deposits = ledger.synthetic_deposits(status, n=n, seed=seed, t0=t0, lo=lo, hi=hi)
    return logs.append_to_log(spark, deposits, "key", log_dir, partitions, encode=_deposit_records(registry), run_id=run_id)


# Spark's Avro file source and sink, addressed by class name: the file format ships
# with Spark, while the ``from_avro``/``to_avro`` functions need the separate package.
AVRO_FILES = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro_files(df: DataFrame, path: str, registry: DataFrame, subject: str, version: int | None = None) -> None:
    """Write typed rows as Avro container files with the registry's writer schema for ``subject``."""
    _, schema = schema_id_of(registry, subject, version)
    df.write.mode("overwrite").format(AVRO_FILES).option("avroSchema", schema).save(path)


def read_avro_files(spark: SparkSession, path: str, registry: DataFrame, subject: str, version: int | None = None) -> DataFrame:
    """Read Avro container files with the registry's schema for ``subject`` as the reader schema."""
    _, schema = schema_id_of(registry, subject, version)
    return spark.read.format(AVRO_FILES).option("avroSchema", schema).load(path)


# --- runners ---------------------------------------------------------------------------


def _raw(spark, tables_dir):
    return read_table(spark, tables_dir, "topic_records"), read_table(spark, tables_dir, "schema_registry")


def decode_money_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_money_records(*_raw(spark, tables_dir))


def balance_app_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    sites = {name: read_table(spark, tables_dir, name) for name in ("topic_records", "money_records")}
    return balance_app_rejects(sites, read_table(spark, tables_dir, "schema_registry"))


def merge_money_sites_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The money topics of both sites as one topic that a single balance job can read."""
    sites = {name: read_table(spark, tables_dir, name) for name in ("topic_records", "money_records")}
    return write_merged_sites(sites, read_table(spark, tables_dir, "schema_registry"), new_work_dir(spark, "merged-money"))


def decode_user_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_user_records(*_raw(spark, tables_dir))


def decode_transaction_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_transaction_records(*_raw(spark, tables_dir))


def decode_text_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_text_records(read_table(spark, tables_dir, "topic_records"))


def record_decode_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_decode_rejects(*_raw(spark, tables_dir))


def typed_roundtrip_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_roundtrip(*_raw(spark, tables_dir))


def encode_account_status_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    money = read_table(spark, tables_dir, "money_transactions")
    return encode_account_status(ledger.account_balance(money), read_table(spark, tables_dir, "schema_registry"))


def publish_user_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_user_records(read_table(spark, tables_dir, "user_log"), read_table(spark, tables_dir, "schema_registry"))


def unpublishable_user_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unpublishable_user_records(read_table(spark, tables_dir, "user_log"))


def publish_transaction_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_transaction_records(
        read_table(spark, tables_dir, "user_transactions"), read_table(spark, tables_dir, "schema_registry")
    )


def deposit_producer_query(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Seeded deposit records published by customer; by default as many as the deposit log has."""
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    n = n if n is not None else read_table(spark, tables_dir, "money_transactions").count()
    return deposit_producer(
        read_table(spark, tables_dir, "account_status"), read_table(spark, tables_dir, "schema_registry"), n=n, seed=seed, t0=t0
    )
