SELECT file_name, filename, b.bracket AS true_bracket,
       CASE b.bracket WHEN '18' THEN p18 WHEN '25' THEN p25 WHEN '35' THEN p35
            WHEN '45' THEN p45 WHEN '55' THEN p55 ELSE p65 END AS share, cnt
FROM report_marginals CROSS JOIN brackets b
