SELECT report, profile, source, application, target_address, location, run_date, test_mape, test_rmse
FROM accuracy_history
ORDER BY report NULLS FIRST, profile NULLS FIRST, source NULLS FIRST, application NULLS FIRST,
         target_address NULLS FIRST, location NULLS FIRST, run_date NULLS FIRST
