-- One row per record identity, as stored.
SELECT DISTINCT ON (_partition, _offset) key, value, kind, timestamp, _partition, _offset, _ts FROM money_transactions
