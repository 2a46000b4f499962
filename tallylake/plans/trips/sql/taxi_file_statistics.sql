SELECT source_month, column_name, count(*) AS record_count, count(*) - count(x) AS null_count,
       count(*) FILTER (isnan(x)) AS nan_count,
       min(x) FILTER (NOT isnan(x)) AS lower_bound, max(x) FILTER (NOT isnan(x)) AS upper_bound
FROM ($double_values)
GROUP BY source_month, column_name
