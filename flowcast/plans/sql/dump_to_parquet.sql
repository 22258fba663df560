WITH p AS (
  SELECT file_name, line_no, line, string_split(line, chr(9)) AS f
  FROM export_lines WHERE suffix(file_name, '.tsv')),
c AS (
  SELECT *,
    len(f) = 16
    AND list_bool_and([x = '\N' OR (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)
                       FOR x IN [f[1], f[7], f[8], f[9], f[10], f[11], f[12], f[13], f[14], f[15]]]) AS ok
  FROM p)
SELECT
  CAST(nullif(f[1], '\N') AS BIGINT) AS time_stamp, nullif(f[2], '\N') AS source, nullif(f[3], '\N') AS zone,
  nullif(f[4], '\N') AS target_address, nullif(f[5], '\N') AS application, nullif(f[6], '\N') AS applicationgroup,
  CAST(nullif(f[7], '\N') AS BIGINT) AS target_attribute_id, CAST(nullif(f[8], '\N') AS BIGINT) AS byte_count,
  CAST(nullif(f[9], '\N') AS BIGINT) AS tx_byte_count, CAST(nullif(f[10], '\N') AS BIGINT) AS rx_byte_count,
  CAST(nullif(f[11], '\N') AS BIGINT) AS flow_count, CAST(nullif(f[12], '\N') AS BIGINT) AS tx_flow_count,
  CAST(nullif(f[13], '\N') AS BIGINT) AS rx_flow_count, CAST(nullif(f[14], '\N') AS BIGINT) AS tcp_rsp_time,
  CAST(nullif(f[15], '\N') AS BIGINT) AS app_rsp_time, nullif(f[16], '\N') AS user_data
FROM c WHERE ok
