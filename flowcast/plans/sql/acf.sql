WITH s AS (
  SELECT source, application, epoch_ms(time_stamp) AS ds, CAST(sum(byte_count) AS DOUBLE) / 28800.0 AS y
  FROM appid_datapoint GROUP BY source, application, time_stamp),
v AS (SELECT * FROM s WHERE y IS NOT NULL),
c AS (SELECT source, application, ds, y - avg(y) OVER (PARTITION BY source, application) AS d FROM v),
p AS (
  SELECT source, application, d * d AS p0
       , d * lag(d, 1) OVER w AS p1
       , d * lag(d, 2) OVER w AS p2
       , d * lag(d, 3) OVER w AS p3
       , d * lag(d, 4) OVER w AS p4
       , d * lag(d, 5) OVER w AS p5
       , d * lag(d, 6) OVER w AS p6
       , d * lag(d, 7) OVER w AS p7
       , d * lag(d, 8) OVER w AS p8
       , d * lag(d, 9) OVER w AS p9
       , d * lag(d, 10) OVER w AS p10
       , d * lag(d, 11) OVER w AS p11
       , d * lag(d, 12) OVER w AS p12
       , d * lag(d, 13) OVER w AS p13
       , d * lag(d, 14) OVER w AS p14
       , d * lag(d, 15) OVER w AS p15
       , d * lag(d, 16) OVER w AS p16
       , d * lag(d, 17) OVER w AS p17
       , d * lag(d, 18) OVER w AS p18
       , d * lag(d, 19) OVER w AS p19
       , d * lag(d, 20) OVER w AS p20
       , d * lag(d, 21) OVER w AS p21
       , d * lag(d, 22) OVER w AS p22
       , d * lag(d, 23) OVER w AS p23
       , d * lag(d, 24) OVER w AS p24
       , d * lag(d, 25) OVER w AS p25
       , d * lag(d, 26) OVER w AS p26
       , d * lag(d, 27) OVER w AS p27
       , d * lag(d, 28) OVER w AS p28
       , d * lag(d, 29) OVER w AS p29
       , d * lag(d, 30) OVER w AS p30
       , d * lag(d, 31) OVER w AS p31
       , d * lag(d, 32) OVER w AS p32
       , d * lag(d, 33) OVER w AS p33
       , d * lag(d, 34) OVER w AS p34
       , d * lag(d, 35) OVER w AS p35
       , d * lag(d, 36) OVER w AS p36
       , d * lag(d, 37) OVER w AS p37
       , d * lag(d, 38) OVER w AS p38
       , d * lag(d, 39) OVER w AS p39
       , d * lag(d, 40) OVER w AS p40
  FROM c
  WINDOW w AS (PARTITION BY source, application ORDER BY ds)),
t AS (SELECT source, application, count(*) AS n, sum(p0) AS s0, sum(p1) AS s1, sum(p2) AS s2, sum(p3) AS s3, sum(p4) AS s4, sum(p5) AS s5, sum(p6) AS s6, sum(p7) AS s7, sum(p8) AS s8, sum(p9) AS s9, sum(p10) AS s10, sum(p11) AS s11, sum(p12) AS s12, sum(p13) AS s13, sum(p14) AS s14, sum(p15) AS s15, sum(p16) AS s16, sum(p17) AS s17, sum(p18) AS s18, sum(p19) AS s19, sum(p20) AS s20, sum(p21) AS s21, sum(p22) AS s22, sum(p23) AS s23, sum(p24) AS s24, sum(p25) AS s25, sum(p26) AS s26, sum(p27) AS s27, sum(p28) AS s28, sum(p29) AS s29, sum(p30) AS s30, sum(p31) AS s31, sum(p32) AS s32, sum(p33) AS s33, sum(p34) AS s34, sum(p35) AS s35, sum(p36) AS s36, sum(p37) AS s37, sum(p38) AS s38, sum(p39) AS s39, sum(p40) AS s40 FROM p GROUP BY source, application),
l AS (
  SELECT source, application, n, s0, unnest([struct_pack(lag := 0, s := s0), struct_pack(lag := 1, s := s1), struct_pack(lag := 2, s := s2), struct_pack(lag := 3, s := s3), struct_pack(lag := 4, s := s4), struct_pack(lag := 5, s := s5), struct_pack(lag := 6, s := s6), struct_pack(lag := 7, s := s7), struct_pack(lag := 8, s := s8), struct_pack(lag := 9, s := s9), struct_pack(lag := 10, s := s10), struct_pack(lag := 11, s := s11), struct_pack(lag := 12, s := s12), struct_pack(lag := 13, s := s13), struct_pack(lag := 14, s := s14), struct_pack(lag := 15, s := s15), struct_pack(lag := 16, s := s16), struct_pack(lag := 17, s := s17), struct_pack(lag := 18, s := s18), struct_pack(lag := 19, s := s19), struct_pack(lag := 20, s := s20), struct_pack(lag := 21, s := s21), struct_pack(lag := 22, s := s22), struct_pack(lag := 23, s := s23), struct_pack(lag := 24, s := s24), struct_pack(lag := 25, s := s25), struct_pack(lag := 26, s := s26), struct_pack(lag := 27, s := s27), struct_pack(lag := 28, s := s28), struct_pack(lag := 29, s := s29), struct_pack(lag := 30, s := s30), struct_pack(lag := 31, s := s31), struct_pack(lag := 32, s := s32), struct_pack(lag := 33, s := s33), struct_pack(lag := 34, s := s34), struct_pack(lag := 35, s := s35), struct_pack(lag := 36, s := s36), struct_pack(lag := 37, s := s37), struct_pack(lag := 38, s := s38), struct_pack(lag := 39, s := s39), struct_pack(lag := 40, s := s40)]) AS x FROM t)
SELECT source, application, CAST(x.lag AS INTEGER) AS lag,
       CASE WHEN s0 > 0 THEN CASE WHEN x.lag = 0 THEN 1.0 ELSE coalesce(x.s, 0.0) / s0 END END AS acf,
       1.96 / sqrt(n) AS band
FROM l WHERE x.lag <= n - 1
