"""DataFrame-to-DataFrame building blocks of the loads, reports and checks."""
