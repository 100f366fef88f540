"""Statistical models. Spark processes all the data; only parameters are collected to the driver."""
