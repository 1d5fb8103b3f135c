"""DataFrame -> DataFrame operators: joins, imputation, profiling, statistics, ranking."""
