SELECT report, profile, run_date, count(*) AS series, avg(test_mape) AS mean_mape,
       avg(test_mape_98) AS mean_mape_98, avg(test_rmse) AS mean_rmse
FROM accuracy_history GROUP BY report, profile, run_date
