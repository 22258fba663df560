SELECT file_name, line_no, string_split(line, chr(9))[1] AS raw,
  CASE WHEN string_split(line, chr(9))[1] = '\N' THEN NULL
       ELSE coalesce(
         CASE WHEN regexp_full_match(string_split(line, chr(9))[1], '[+-]?[0-9]+')
              THEN epoch_ms(TRY_CAST(string_split(line, chr(9))[1] AS BIGINT)) END,
         try_strptime(string_split(line, chr(9))[1], '%Y-%m-%d %H:%M:%S')) END AS ds
FROM export_lines WHERE suffix(file_name, '.tsv')
