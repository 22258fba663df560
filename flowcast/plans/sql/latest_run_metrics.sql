WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY report, profile, source, application, target_address, location
    ORDER BY run_date DESC, test_rmse DESC, test_mape DESC) AS rn
  FROM accuracy_history)
SELECT report, profile, source, application, target_address, location, run_date,
       CASE WHEN isfinite(test_rmse) THEN round_even(test_rmse, 2) ELSE test_rmse END AS test_rmse,
       CASE WHEN isfinite(test_mape) THEN round_even(test_mape, 2) ELSE test_mape END AS test_mape
FROM r WHERE rn = 1
