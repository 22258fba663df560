WITH l AS (
  SELECT report, profile, run_date, m.metric AS metric, CASE WHEN isfinite(m.v) THEN m.v END AS v
  FROM (SELECT report, profile, run_date, unnest([struct_pack(metric := 'length', v := CAST(length AS DOUBLE)),
                struct_pack(metric := 'test_rmse', v := CAST(test_rmse AS DOUBLE)),
                struct_pack(metric := 'test_mape', v := CAST(test_mape AS DOUBLE)),
                struct_pack(metric := 'std_mape', v := CAST(std_mape AS DOUBLE)),
                struct_pack(metric := 'min_error_rate', v := CAST(min_error_rate AS DOUBLE)),
                struct_pack(metric := 'median_error_rate', v := CAST(median_error_rate AS DOUBLE)),
                struct_pack(metric := 'max_error_rate', v := CAST(max_error_rate AS DOUBLE)),
                struct_pack(metric := 'test_mape_98', v := CAST(test_mape_98 AS DOUBLE)),
                struct_pack(metric := 'total_run_time', v := CAST(total_run_time AS DOUBLE))]) AS m
        FROM accuracy_history
        WHERE run_date >= DATE '2000-01-01' AND run_date < DATE '2100-01-01'))
SELECT report, profile, run_date, metric, count(v) AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY report, profile, run_date, metric
