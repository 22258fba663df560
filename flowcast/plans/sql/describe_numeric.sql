WITH l AS (
  SELECT m.c AS "column", m.v AS v
  FROM (SELECT unnest([struct_pack(c := 'application_count', v := CAST(application_count AS DOUBLE)),
                struct_pack(c := 'client_count', v := CAST(client_count AS DOUBLE)),
                struct_pack(c := 'server_count', v := CAST(server_count AS DOUBLE)),
                struct_pack(c := 'byte_count', v := CAST(byte_count AS DOUBLE)),
                struct_pack(c := 'rx_byte_count', v := CAST(rx_byte_count AS DOUBLE)),
                struct_pack(c := 'tx_byte_count', v := CAST(tx_byte_count AS DOUBLE)),
                struct_pack(c := 'flow_count', v := CAST(flow_count AS DOUBLE)),
                struct_pack(c := 'rx_flow_count', v := CAST(rx_flow_count AS DOUBLE)),
                struct_pack(c := 'tx_flow_count', v := CAST(tx_flow_count AS DOUBLE)),
                struct_pack(c := 'tcp_rsp_time', v := CAST(tcp_rsp_time AS DOUBLE)),
                struct_pack(c := 'app_rsp_time', v := CAST(app_rsp_time AS DOUBLE))]) AS m FROM application_usage_default))
SELECT "column", count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY "column"
