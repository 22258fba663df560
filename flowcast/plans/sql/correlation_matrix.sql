WITH e AS (
  SELECT unnest([CASE WHEN application_count IS NOT NULL AND application_count IS NOT NULL THEN struct_pack(a := 'application_count', b := 'application_count', x := CAST(application_count AS DOUBLE), y := CAST(application_count AS DOUBLE)) END,
                CASE WHEN application_count IS NOT NULL AND client_count IS NOT NULL THEN struct_pack(a := 'application_count', b := 'client_count', x := CAST(application_count AS DOUBLE), y := CAST(client_count AS DOUBLE)) END,
                CASE WHEN application_count IS NOT NULL AND server_count IS NOT NULL THEN struct_pack(a := 'application_count', b := 'server_count', x := CAST(application_count AS DOUBLE), y := CAST(server_count AS DOUBLE)) END,
                CASE WHEN application_count IS NOT NULL AND byte_count IS NOT NULL THEN struct_pack(a := 'application_count', b := 'byte_count', x := CAST(application_count AS DOUBLE), y := CAST(byte_count AS DOUBLE)) END,
                CASE WHEN application_count IS NOT NULL AND rx_byte_count IS NOT NULL THEN struct_pack(a := 'application_count', b := 'rx_byte_count', x := CAST(application_count AS DOUBLE), y := CAST(rx_byte_count AS DOUBLE)) END,
                CASE WHEN application_count IS NOT NULL AND tx_byte_count IS NOT NULL THEN struct_pack(a := 'application_count', b := 'tx_byte_count', x := CAST(application_count AS DOUBLE), y := CAST(tx_byte_count AS DOUBLE)) END,
                CASE WHEN application_count IS NOT NULL AND flow_count IS NOT NULL THEN struct_pack(a := 'application_count', b := 'flow_count', x := CAST(application_count AS DOUBLE), y := CAST(flow_count AS DOUBLE)) END,
                CASE WHEN application_count IS NOT NULL AND rx_flow_count IS NOT NULL THEN struct_pack(a := 'application_count', b := 'rx_flow_count', x := CAST(application_count AS DOUBLE), y := CAST(rx_flow_count AS DOUBLE)) END,
                CASE WHEN application_count IS NOT NULL AND tx_flow_count IS NOT NULL THEN struct_pack(a := 'application_count', b := 'tx_flow_count', x := CAST(application_count AS DOUBLE), y := CAST(tx_flow_count AS DOUBLE)) END,
                CASE WHEN application_count IS NOT NULL AND tcp_rsp_time IS NOT NULL THEN struct_pack(a := 'application_count', b := 'tcp_rsp_time', x := CAST(application_count AS DOUBLE), y := CAST(tcp_rsp_time AS DOUBLE)) END,
                CASE WHEN application_count IS NOT NULL AND app_rsp_time IS NOT NULL THEN struct_pack(a := 'application_count', b := 'app_rsp_time', x := CAST(application_count AS DOUBLE), y := CAST(app_rsp_time AS DOUBLE)) END,
                CASE WHEN client_count IS NOT NULL AND client_count IS NOT NULL THEN struct_pack(a := 'client_count', b := 'client_count', x := CAST(client_count AS DOUBLE), y := CAST(client_count AS DOUBLE)) END,
                CASE WHEN client_count IS NOT NULL AND server_count IS NOT NULL THEN struct_pack(a := 'client_count', b := 'server_count', x := CAST(client_count AS DOUBLE), y := CAST(server_count AS DOUBLE)) END,
                CASE WHEN client_count IS NOT NULL AND byte_count IS NOT NULL THEN struct_pack(a := 'client_count', b := 'byte_count', x := CAST(client_count AS DOUBLE), y := CAST(byte_count AS DOUBLE)) END,
                CASE WHEN client_count IS NOT NULL AND rx_byte_count IS NOT NULL THEN struct_pack(a := 'client_count', b := 'rx_byte_count', x := CAST(client_count AS DOUBLE), y := CAST(rx_byte_count AS DOUBLE)) END,
                CASE WHEN client_count IS NOT NULL AND tx_byte_count IS NOT NULL THEN struct_pack(a := 'client_count', b := 'tx_byte_count', x := CAST(client_count AS DOUBLE), y := CAST(tx_byte_count AS DOUBLE)) END,
                CASE WHEN client_count IS NOT NULL AND flow_count IS NOT NULL THEN struct_pack(a := 'client_count', b := 'flow_count', x := CAST(client_count AS DOUBLE), y := CAST(flow_count AS DOUBLE)) END,
                CASE WHEN client_count IS NOT NULL AND rx_flow_count IS NOT NULL THEN struct_pack(a := 'client_count', b := 'rx_flow_count', x := CAST(client_count AS DOUBLE), y := CAST(rx_flow_count AS DOUBLE)) END,
                CASE WHEN client_count IS NOT NULL AND tx_flow_count IS NOT NULL THEN struct_pack(a := 'client_count', b := 'tx_flow_count', x := CAST(client_count AS DOUBLE), y := CAST(tx_flow_count AS DOUBLE)) END,
                CASE WHEN client_count IS NOT NULL AND tcp_rsp_time IS NOT NULL THEN struct_pack(a := 'client_count', b := 'tcp_rsp_time', x := CAST(client_count AS DOUBLE), y := CAST(tcp_rsp_time AS DOUBLE)) END,
                CASE WHEN client_count IS NOT NULL AND app_rsp_time IS NOT NULL THEN struct_pack(a := 'client_count', b := 'app_rsp_time', x := CAST(client_count AS DOUBLE), y := CAST(app_rsp_time AS DOUBLE)) END,
                CASE WHEN server_count IS NOT NULL AND server_count IS NOT NULL THEN struct_pack(a := 'server_count', b := 'server_count', x := CAST(server_count AS DOUBLE), y := CAST(server_count AS DOUBLE)) END,
                CASE WHEN server_count IS NOT NULL AND byte_count IS NOT NULL THEN struct_pack(a := 'server_count', b := 'byte_count', x := CAST(server_count AS DOUBLE), y := CAST(byte_count AS DOUBLE)) END,
                CASE WHEN server_count IS NOT NULL AND rx_byte_count IS NOT NULL THEN struct_pack(a := 'server_count', b := 'rx_byte_count', x := CAST(server_count AS DOUBLE), y := CAST(rx_byte_count AS DOUBLE)) END,
                CASE WHEN server_count IS NOT NULL AND tx_byte_count IS NOT NULL THEN struct_pack(a := 'server_count', b := 'tx_byte_count', x := CAST(server_count AS DOUBLE), y := CAST(tx_byte_count AS DOUBLE)) END,
                CASE WHEN server_count IS NOT NULL AND flow_count IS NOT NULL THEN struct_pack(a := 'server_count', b := 'flow_count', x := CAST(server_count AS DOUBLE), y := CAST(flow_count AS DOUBLE)) END,
                CASE WHEN server_count IS NOT NULL AND rx_flow_count IS NOT NULL THEN struct_pack(a := 'server_count', b := 'rx_flow_count', x := CAST(server_count AS DOUBLE), y := CAST(rx_flow_count AS DOUBLE)) END,
                CASE WHEN server_count IS NOT NULL AND tx_flow_count IS NOT NULL THEN struct_pack(a := 'server_count', b := 'tx_flow_count', x := CAST(server_count AS DOUBLE), y := CAST(tx_flow_count AS DOUBLE)) END,
                CASE WHEN server_count IS NOT NULL AND tcp_rsp_time IS NOT NULL THEN struct_pack(a := 'server_count', b := 'tcp_rsp_time', x := CAST(server_count AS DOUBLE), y := CAST(tcp_rsp_time AS DOUBLE)) END,
                CASE WHEN server_count IS NOT NULL AND app_rsp_time IS NOT NULL THEN struct_pack(a := 'server_count', b := 'app_rsp_time', x := CAST(server_count AS DOUBLE), y := CAST(app_rsp_time AS DOUBLE)) END,
                CASE WHEN byte_count IS NOT NULL AND byte_count IS NOT NULL THEN struct_pack(a := 'byte_count', b := 'byte_count', x := CAST(byte_count AS DOUBLE), y := CAST(byte_count AS DOUBLE)) END,
                CASE WHEN byte_count IS NOT NULL AND rx_byte_count IS NOT NULL THEN struct_pack(a := 'byte_count', b := 'rx_byte_count', x := CAST(byte_count AS DOUBLE), y := CAST(rx_byte_count AS DOUBLE)) END,
                CASE WHEN byte_count IS NOT NULL AND tx_byte_count IS NOT NULL THEN struct_pack(a := 'byte_count', b := 'tx_byte_count', x := CAST(byte_count AS DOUBLE), y := CAST(tx_byte_count AS DOUBLE)) END,
                CASE WHEN byte_count IS NOT NULL AND flow_count IS NOT NULL THEN struct_pack(a := 'byte_count', b := 'flow_count', x := CAST(byte_count AS DOUBLE), y := CAST(flow_count AS DOUBLE)) END,
                CASE WHEN byte_count IS NOT NULL AND rx_flow_count IS NOT NULL THEN struct_pack(a := 'byte_count', b := 'rx_flow_count', x := CAST(byte_count AS DOUBLE), y := CAST(rx_flow_count AS DOUBLE)) END,
                CASE WHEN byte_count IS NOT NULL AND tx_flow_count IS NOT NULL THEN struct_pack(a := 'byte_count', b := 'tx_flow_count', x := CAST(byte_count AS DOUBLE), y := CAST(tx_flow_count AS DOUBLE)) END,
                CASE WHEN byte_count IS NOT NULL AND tcp_rsp_time IS NOT NULL THEN struct_pack(a := 'byte_count', b := 'tcp_rsp_time', x := CAST(byte_count AS DOUBLE), y := CAST(tcp_rsp_time AS DOUBLE)) END,
                CASE WHEN byte_count IS NOT NULL AND app_rsp_time IS NOT NULL THEN struct_pack(a := 'byte_count', b := 'app_rsp_time', x := CAST(byte_count AS DOUBLE), y := CAST(app_rsp_time AS DOUBLE)) END,
                CASE WHEN rx_byte_count IS NOT NULL AND rx_byte_count IS NOT NULL THEN struct_pack(a := 'rx_byte_count', b := 'rx_byte_count', x := CAST(rx_byte_count AS DOUBLE), y := CAST(rx_byte_count AS DOUBLE)) END,
                CASE WHEN rx_byte_count IS NOT NULL AND tx_byte_count IS NOT NULL THEN struct_pack(a := 'rx_byte_count', b := 'tx_byte_count', x := CAST(rx_byte_count AS DOUBLE), y := CAST(tx_byte_count AS DOUBLE)) END,
                CASE WHEN rx_byte_count IS NOT NULL AND flow_count IS NOT NULL THEN struct_pack(a := 'rx_byte_count', b := 'flow_count', x := CAST(rx_byte_count AS DOUBLE), y := CAST(flow_count AS DOUBLE)) END,
                CASE WHEN rx_byte_count IS NOT NULL AND rx_flow_count IS NOT NULL THEN struct_pack(a := 'rx_byte_count', b := 'rx_flow_count', x := CAST(rx_byte_count AS DOUBLE), y := CAST(rx_flow_count AS DOUBLE)) END,
                CASE WHEN rx_byte_count IS NOT NULL AND tx_flow_count IS NOT NULL THEN struct_pack(a := 'rx_byte_count', b := 'tx_flow_count', x := CAST(rx_byte_count AS DOUBLE), y := CAST(tx_flow_count AS DOUBLE)) END,
                CASE WHEN rx_byte_count IS NOT NULL AND tcp_rsp_time IS NOT NULL THEN struct_pack(a := 'rx_byte_count', b := 'tcp_rsp_time', x := CAST(rx_byte_count AS DOUBLE), y := CAST(tcp_rsp_time AS DOUBLE)) END,
                CASE WHEN rx_byte_count IS NOT NULL AND app_rsp_time IS NOT NULL THEN struct_pack(a := 'rx_byte_count', b := 'app_rsp_time', x := CAST(rx_byte_count AS DOUBLE), y := CAST(app_rsp_time AS DOUBLE)) END,
                CASE WHEN tx_byte_count IS NOT NULL AND tx_byte_count IS NOT NULL THEN struct_pack(a := 'tx_byte_count', b := 'tx_byte_count', x := CAST(tx_byte_count AS DOUBLE), y := CAST(tx_byte_count AS DOUBLE)) END,
                CASE WHEN tx_byte_count IS NOT NULL AND flow_count IS NOT NULL THEN struct_pack(a := 'tx_byte_count', b := 'flow_count', x := CAST(tx_byte_count AS DOUBLE), y := CAST(flow_count AS DOUBLE)) END,
                CASE WHEN tx_byte_count IS NOT NULL AND rx_flow_count IS NOT NULL THEN struct_pack(a := 'tx_byte_count', b := 'rx_flow_count', x := CAST(tx_byte_count AS DOUBLE), y := CAST(rx_flow_count AS DOUBLE)) END,
                CASE WHEN tx_byte_count IS NOT NULL AND tx_flow_count IS NOT NULL THEN struct_pack(a := 'tx_byte_count', b := 'tx_flow_count', x := CAST(tx_byte_count AS DOUBLE), y := CAST(tx_flow_count AS DOUBLE)) END,
                CASE WHEN tx_byte_count IS NOT NULL AND tcp_rsp_time IS NOT NULL THEN struct_pack(a := 'tx_byte_count', b := 'tcp_rsp_time', x := CAST(tx_byte_count AS DOUBLE), y := CAST(tcp_rsp_time AS DOUBLE)) END,
                CASE WHEN tx_byte_count IS NOT NULL AND app_rsp_time IS NOT NULL THEN struct_pack(a := 'tx_byte_count', b := 'app_rsp_time', x := CAST(tx_byte_count AS DOUBLE), y := CAST(app_rsp_time AS DOUBLE)) END,
                CASE WHEN flow_count IS NOT NULL AND flow_count IS NOT NULL THEN struct_pack(a := 'flow_count', b := 'flow_count', x := CAST(flow_count AS DOUBLE), y := CAST(flow_count AS DOUBLE)) END,
                CASE WHEN flow_count IS NOT NULL AND rx_flow_count IS NOT NULL THEN struct_pack(a := 'flow_count', b := 'rx_flow_count', x := CAST(flow_count AS DOUBLE), y := CAST(rx_flow_count AS DOUBLE)) END,
                CASE WHEN flow_count IS NOT NULL AND tx_flow_count IS NOT NULL THEN struct_pack(a := 'flow_count', b := 'tx_flow_count', x := CAST(flow_count AS DOUBLE), y := CAST(tx_flow_count AS DOUBLE)) END,
                CASE WHEN flow_count IS NOT NULL AND tcp_rsp_time IS NOT NULL THEN struct_pack(a := 'flow_count', b := 'tcp_rsp_time', x := CAST(flow_count AS DOUBLE), y := CAST(tcp_rsp_time AS DOUBLE)) END,
                CASE WHEN flow_count IS NOT NULL AND app_rsp_time IS NOT NULL THEN struct_pack(a := 'flow_count', b := 'app_rsp_time', x := CAST(flow_count AS DOUBLE), y := CAST(app_rsp_time AS DOUBLE)) END,
                CASE WHEN rx_flow_count IS NOT NULL AND rx_flow_count IS NOT NULL THEN struct_pack(a := 'rx_flow_count', b := 'rx_flow_count', x := CAST(rx_flow_count AS DOUBLE), y := CAST(rx_flow_count AS DOUBLE)) END,
                CASE WHEN rx_flow_count IS NOT NULL AND tx_flow_count IS NOT NULL THEN struct_pack(a := 'rx_flow_count', b := 'tx_flow_count', x := CAST(rx_flow_count AS DOUBLE), y := CAST(tx_flow_count AS DOUBLE)) END,
                CASE WHEN rx_flow_count IS NOT NULL AND tcp_rsp_time IS NOT NULL THEN struct_pack(a := 'rx_flow_count', b := 'tcp_rsp_time', x := CAST(rx_flow_count AS DOUBLE), y := CAST(tcp_rsp_time AS DOUBLE)) END,
                CASE WHEN rx_flow_count IS NOT NULL AND app_rsp_time IS NOT NULL THEN struct_pack(a := 'rx_flow_count', b := 'app_rsp_time', x := CAST(rx_flow_count AS DOUBLE), y := CAST(app_rsp_time AS DOUBLE)) END,
                CASE WHEN tx_flow_count IS NOT NULL AND tx_flow_count IS NOT NULL THEN struct_pack(a := 'tx_flow_count', b := 'tx_flow_count', x := CAST(tx_flow_count AS DOUBLE), y := CAST(tx_flow_count AS DOUBLE)) END,
                CASE WHEN tx_flow_count IS NOT NULL AND tcp_rsp_time IS NOT NULL THEN struct_pack(a := 'tx_flow_count', b := 'tcp_rsp_time', x := CAST(tx_flow_count AS DOUBLE), y := CAST(tcp_rsp_time AS DOUBLE)) END,
                CASE WHEN tx_flow_count IS NOT NULL AND app_rsp_time IS NOT NULL THEN struct_pack(a := 'tx_flow_count', b := 'app_rsp_time', x := CAST(tx_flow_count AS DOUBLE), y := CAST(app_rsp_time AS DOUBLE)) END,
                CASE WHEN tcp_rsp_time IS NOT NULL AND tcp_rsp_time IS NOT NULL THEN struct_pack(a := 'tcp_rsp_time', b := 'tcp_rsp_time', x := CAST(tcp_rsp_time AS DOUBLE), y := CAST(tcp_rsp_time AS DOUBLE)) END,
                CASE WHEN tcp_rsp_time IS NOT NULL AND app_rsp_time IS NOT NULL THEN struct_pack(a := 'tcp_rsp_time', b := 'app_rsp_time', x := CAST(tcp_rsp_time AS DOUBLE), y := CAST(app_rsp_time AS DOUBLE)) END,
                CASE WHEN app_rsp_time IS NOT NULL AND app_rsp_time IS NOT NULL THEN struct_pack(a := 'app_rsp_time', b := 'app_rsp_time', x := CAST(app_rsp_time AS DOUBLE), y := CAST(app_rsp_time AS DOUBLE)) END]) AS p FROM application_usage_default),
s AS (
  SELECT p.a AS a, p.b AS b, count(*) AS n, covar_samp(p.x, p.y) AS cv, stddev_samp(p.x) AS sa, stddev_samp(p.y) AS sb
  FROM e WHERE p IS NOT NULL GROUP BY p.a, p.b),
r AS (
  SELECT a, b, CASE WHEN n >= 2 AND sa > 0 AND sb > 0 THEN CASE WHEN a = b THEN 1.0 ELSE cv / (sa * sb) END END AS corr
  FROM s),
names(c) AS (VALUES ('application_count'), ('client_count'), ('server_count'), ('byte_count'), ('rx_byte_count'), ('tx_byte_count'), ('flow_count'), ('rx_flow_count'), ('tx_flow_count'), ('tcp_rsp_time'), ('app_rsp_time')),
grid AS (
  SELECT x.c AS a, y.c AS b FROM names x, names y)
SELECT g.a AS col_a, g.b AS col_b, coalesce(r1.corr, r2.corr) AS corr
FROM grid g
LEFT JOIN r r1 ON r1.a = g.a AND r1.b = g.b
LEFT JOIN r r2 ON r2.a = g.b AND r2.b = g.a
