SELECT count(DISTINCT time_stamp) AS n_stamps, epoch_ms(min(time_stamp)) AS first,
       epoch_ms(max(time_stamp)) AS last, epoch_ms(min(time_stamp)) + INTERVAL 60 DAY AS first_plus_60d
FROM appid_datapoint
