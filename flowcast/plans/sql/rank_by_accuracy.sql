SELECT report, profile, source, application, target_address, location, run_date, test_mape, test_mape_98,
       CAST(rank() OVER (PARTITION BY report, profile, run_date ORDER BY test_mape ASC) AS INTEGER) AS rank
FROM accuracy_history
