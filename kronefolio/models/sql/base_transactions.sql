SELECT * RENAME (version AS transaction_version) FROM trades
