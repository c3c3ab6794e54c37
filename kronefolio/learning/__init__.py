"""Models trained on the tables. Each is fitted by aggregation, and only its parameters are collected to the driver."""
