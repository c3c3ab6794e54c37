SELECT * EXCEPT (version), version AS transaction_version FROM {trades}
