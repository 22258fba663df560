SELECT (SELECT count(*) FROM appid_datapoint) AS stored_rows,
       (SELECT max(time_stamp) FROM appid_datapoint) AS high_water,
       (SELECT count(DISTINCT time_stamp) FROM datapoint_backlog
        WHERE time_stamp > (SELECT max(time_stamp) FROM appid_datapoint)) AS pending_hours
