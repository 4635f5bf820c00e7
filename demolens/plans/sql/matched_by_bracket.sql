SELECT b.bracket, CAST(coalesce(sum(r.cnt), 0) AS BIGINT) AS matched
FROM brackets b
LEFT JOIN report_rows r
  ON r.file_name = 'acc_check_251231.tsv' AND starts_with(r.filename, 'bndle_') AND ends_with(r.filename, '_' || b.bracket)
GROUP BY b.bracket
