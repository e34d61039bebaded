"""Where rows come from and go to: Parquet folders, the warehouse store,
relational databases over JDBC, snapshots and demonstration rows."""
