SELECT file_name, filename, cnt, p18, p25, p35, p45, p55, p65 FROM report_marginals
